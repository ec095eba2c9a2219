"""The test tables as DuckDB views, and rows in a form that can be compared."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

DATA_ENV = "TEST_DATA_DIR"


def data_root() -> str:
    root = os.environ.get(DATA_ENV)
    if not root:
        pytest.skip(f"{DATA_ENV} is not set")
    return root


TABLES = ["audit_events", "audit_raw", "log_lines", "staff_directory", "ip_ranges", "ip_watchlist", "ip_assignments",
          "staff_teams"]


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def norm_value(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("num", round(f, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm_value(x) for x in v))
    return ("str", str(v))


def norm_rows(rows):
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
