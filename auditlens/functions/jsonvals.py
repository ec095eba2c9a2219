"""Reading the free-form JSON ``details`` of an event.

``details`` stays JSON text in storage; these helpers read it at query time.

* ``has_key`` - the text is a JSON object with that top-level key, even when
  the key holds JSON null (``get_json_object`` alone cannot tell the two apart).
* ``whole_number`` - the key's value as a long: a JSON number or a JSON string
  of decimal digits gives the number, JSON null or absence gives null, and any
  other value fails the job instead of being silently dropped.
* ``value_json_type`` - the JSON type name of each top-level value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single(text) -> Column:
    """The text if it is exactly one JSON value, else null.

    Readers stop after the first value and ignore the rest. So the text is read
    as the only element of an array, and again with one more element behind it:
    text that closes the array itself fails to count one and then two.
    """
    t = _c(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    return F.when(alone & followed, t)


def json_path(key: str) -> str:
    """A JSONPath selecting one top-level member by exact name."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def top_level_keys(details="details") -> Column:
    """Array of top-level keys, null when the text is not a JSON object."""
    return F.json_object_keys(single(details))


def has_key(key: str, details="details") -> Column:
    return F.coalesce(F.array_contains(top_level_keys(details), F.lit(key)), F.lit(False))


def raw_value(key: str, details="details") -> Column:
    """The key's value as text (strings unquoted, nested values as JSON), null for JSON null."""
    return F.get_json_object(single(details), json_path(key))


def whole_number(key: str, details="details") -> Column:
    """The key's value as a long, failing the job on a value that is not a whole number."""
    text = raw_value(key, details)
    return (F.when(text.isNull(), F.lit(None).cast("long"))
            .when(text.rlike(WHOLE_NUMBER_PATTERN), text.cast("decimal(38,0)").cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit(f"details.{key} is not a whole number: "), text))
                       .cast("long")))


def whole_number_or_null(key: str, details="details") -> Column:
    """Like :func:`whole_number`, but other values give null instead of failing."""
    text = raw_value(key, details)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.cast("decimal(38,0)").cast("long"))


def string_value(key: str, details="details") -> Column:
    """The key's value when it is a JSON string, else null."""
    v = F.try_parse_json(single(details))
    member = F.try_variant_get(v, json_path(key), "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(v, json_path(key), "string"))


def number_value(key: str, details="details") -> Column:
    """The key's value as a double when it is a JSON number, else null (strings, booleans, objects)."""
    schema = T.StructType([T.StructField(key, T.DoubleType())])
    parsed = F.from_json(single(details), schema, {"allowNonNumericNumbers": "false"})
    return parsed.getField(key)


def variant_json_type(value: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", F.lit("null"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def members(details="details") -> Column:
    """Top-level members as ``map<string, variant>``; null unless the text is a JSON object."""
    return F.try_parse_json(single(details)).try_cast("map<string,variant>")
