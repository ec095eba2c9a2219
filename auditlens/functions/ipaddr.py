"""IP address handling with built-in column functions.

Spark has no address type, so addresses are validated and normalised here:

* ``ip_family`` - ``"v4"``, ``"v6"`` or null for text that is not an address.
* ``ip_bits`` - the address as a 32- or 128-character string of ``0``/``1``,
  so prefix containment of any length is a substring comparison.
* ``ip_key`` - a canonical text for comparing addresses as addresses: dotted
  decimal for IPv4, fully expanded lower-case hex for IPv6 (so letter case and
  zero compression do not matter); other text compares as itself.
* ``ipv4_number`` - a 32-bit address as a long, for cheap range tests.

IPv4 text must be four decimal parts 0-255 without leading zeros. IPv6 text
may compress zeros with ``::`` and may end in an embedded dotted IPv4.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address classes used by the detection rules: only these two networks are internal.
DEFAULT_INTERNAL_NETWORKS = ("10.0.0.0/8", "192.168.0.0/16")

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_H = "[0-9a-fA-F]{1,4}"
# Pure hex IPv6 forms (RFC 4291 text), one alternative per position of "::".
IPV6_HEX_PATTERN = (
    "^(" + "|".join([
        rf"({_H}:){{7}}{_H}",
        rf"({_H}:){{1,7}}:",
        rf"({_H}:){{1,6}}:{_H}",
        rf"({_H}:){{1,5}}(:{_H}){{1,2}}",
        rf"({_H}:){{1,4}}(:{_H}){{1,3}}",
        rf"({_H}:){{1,3}}(:{_H}){{1,4}}",
        rf"({_H}:){{1,2}}(:{_H}){{1,5}}",
        rf"{_H}:(:{_H}){{1,6}}",
        rf":((:{_H}){{1,7}}|:)",
    ]) + r")\z"
)
_EMBEDDED_V4 = rf"^(.*:){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _v4_to_hex(col: Column) -> Column:
    """Replace a trailing dotted IPv4 inside IPv6 text by two hex groups."""
    head = F.regexp_extract(col, r"^(.*:)[0-9.]+\z", 1)
    quad = F.split(F.regexp_extract(col, r"^.*:([0-9.]+)\z", 1), r"\.")
    byte = lambda i: F.lpad(F.conv(quad.getItem(i), 10, 16), 2, "0")
    return F.concat(head, byte(0), byte(1), F.lit(":"), byte(2), byte(3))


def _v6_hex_text(text) -> Column:
    t = _c(text)
    return F.when(t.rlike(_EMBEDDED_V4), _v4_to_hex(t)).otherwise(t)


def ip_family(text) -> Column:
    t = _c(text)
    return (F.when(t.rlike(IPV4_PATTERN), F.lit("v4"))
            .when(t.contains(":") & _v6_hex_text(t).rlike(IPV6_HEX_PATTERN), F.lit("v6")))


def is_ip(text) -> Column:
    return F.coalesce(ip_family(text).isNotNull(), F.lit(False))


def _v6_groups(text) -> Column:
    """Eight 4-digit lower-case hex groups of a valid IPv6 text."""
    s = F.lower(_v6_hex_text(text))
    has_gap = s.contains("::")
    left = F.substring_index(s, "::", 1)
    right = F.substring_index(s, "::", -1)
    parts = lambda side: F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":"))
    missing = F.lit(8) - F.size(parts(left)) - F.size(parts(right))
    expanded = F.concat(parts(left), F.array_repeat(F.lit("0"), missing), parts(right))
    groups = F.when(has_gap, expanded).otherwise(F.split(s, ":"))
    return F.transform(groups, lambda g: F.lpad(g, 4, "0"))


def ip_bits(text) -> Column:
    """Binary digits of the address (32 or 128 characters); null if not an address."""
    t = _c(text)
    fam = ip_family(t)
    v4 = F.lpad(F.conv(ipv4_number(t).cast("string"), 10, 2), 32, "0")
    v6 = F.array_join(F.transform(_v6_groups(t), lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), "")
    return F.when(fam == "v4", v4).when(fam == "v6", v6)


def ip_key(text) -> Column:
    """Canonical comparison text: equal for equal addresses, the text itself otherwise."""
    t = _c(text)
    fam = ip_family(t)
    return (F.when(fam == "v4", F.concat(F.lit("v4:"), t))
            .when(fam == "v6", F.concat(F.lit("v6:"), F.array_join(_v6_groups(t), ":")))
            .otherwise(F.concat(F.lit("text:"), t)))


def ipv4_number(text) -> Column:
    """The IPv4 address as a long in [0, 2^32); null for anything else."""
    t = _c(text)
    parts = F.split(t, r"\.")
    num = F.lit(0).cast("long")
    for i in range(4):
        num = num * F.lit(256) + parts.getItem(i).cast("long")
    return F.when(t.rlike(IPV4_PATTERN), num)


def ipv4_network_bounds(cidr: str) -> tuple[int, int]:
    """Numeric ``[low, high]`` of an IPv4 CIDR parameter."""
    net = ipaddress.ip_network(cidr, strict=False)
    if net.version != 4:
        raise ValueError(f"not an IPv4 network: {cidr}")
    return int(net.network_address), int(net.broadcast_address)


def _octet_prefix(cidr: str) -> str | None:
    """Text prefix equivalent to an octet-aligned IPv4 network (``10.0.0.0/8`` -> ``10.``)."""
    net = ipaddress.ip_network(cidr, strict=False)
    if net.version != 4 or net.prefixlen % 8:
        return None
    octets = str(net.network_address).split(".")[: net.prefixlen // 8]
    return "".join(o + "." for o in octets)


def in_ipv4_networks(text, networks=DEFAULT_INTERNAL_NETWORKS) -> Column:
    """True when the text is an IPv4 address inside any of the networks; false otherwise.

    Octet-aligned networks reduce to a text prefix test on valid IPv4 text,
    which is much cheaper than parsing every address into a number.
    """
    t = _c(text)
    prefixes = [_octet_prefix(c) for c in networks]
    if networks and all(p is not None for p in prefixes):
        if "" in prefixes:
            inside = F.lit(True)
        else:
            inside = F.lit(False)
            for p in prefixes:
                inside = inside | t.startswith(p)
        return F.coalesce(inside & t.rlike(IPV4_PATTERN), F.lit(False))
    num = ipv4_number(t)
    cond = F.lit(False)
    for cidr in networks:
        low, high = ipv4_network_bounds(cidr)
        cond = cond | num.between(low, high)
    return F.coalesce(cond, F.lit(False))


def is_internal(text="user_ip", networks=DEFAULT_INTERNAL_NETWORKS) -> Column:
    return in_ipv4_networks(text, networks)


def is_external(text="user_ip", networks=DEFAULT_INTERNAL_NETWORKS) -> Column:
    """Non-null and not internal: other IPv4, every IPv6 and non-address text."""
    t = _c(text)
    return t.isNotNull() & ~in_ipv4_networks(t, networks)
