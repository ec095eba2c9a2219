"""Named event predicates, each a ``Column`` over the audit event schema.

All comparisons are exact and case-sensitive, as the sources wrote the values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business hours are 06:00 to 18:59:59 UTC; anything before or after is off-hours.
FIRST_BUSINESS_HOUR = 6
LAST_BUSINESS_HOUR = 18
# ISO weekday numbers of Saturday and Sunday.
WEEKEND_DAYS = (6, 7)
# Account name conventions: service accounts start with "svc_", leavers' accounts
# end with "_old" or "_ex", and the platform itself writes as "SYSTEM".
SERVICE_PREFIX = "svc_"
LEAVER_SUFFIXES = ("_old", "_ex")
SYSTEM_ACCOUNT = "SYSTEM"


def failed_login() -> Column:
    """A LOGIN whose result is FAILURE, from any source type."""
    return (F.col("action") == "LOGIN") & (F.col("result") == "FAILURE")


def successful_login() -> Column:
    """A successful LOGIN recorded by an authentication source."""
    return ((F.col("source_type") == "authentication") & (F.col("action") == "LOGIN")
            & (F.col("result") == "SUCCESS"))


def off_hours(first_hour: int = FIRST_BUSINESS_HOUR, last_hour: int = LAST_BUSINESS_HOUR) -> Column:
    """``hour_utc`` before the first or after the last business hour."""
    return (F.col("hour_utc") < first_hour) | (F.col("hour_utc") > last_hour)


def business_hours(first_hour: int = FIRST_BUSINESS_HOUR, last_hour: int = LAST_BUSINESS_HOUR) -> Column:
    return F.col("hour_utc").between(first_hour, last_hour)


def weekend() -> Column:
    return F.col("dow_utc").isin(*WEEKEND_DAYS)


def service_account(col: str = "user_id") -> Column:
    """``svc_`` prefix, exact: ``svcdesk``, ``SVC_A`` and ``SYSTEM`` are not service accounts."""
    return F.coalesce(F.col(col).startswith(SERVICE_PREFIX), F.lit(False))


def leaver_account(suffixes: tuple[str, ...] = LEAVER_SUFFIXES, col: str = "user_id") -> Column:
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | F.coalesce(F.col(col).endswith(suffix), F.lit(False))
    return cond


def human_account(col: str = "user_id") -> Column:
    """Neither a service account nor the platform's own SYSTEM account."""
    return ~service_account(col) & ~F.coalesce(F.col(col) == SYSTEM_ACCOUNT, F.lit(False))
