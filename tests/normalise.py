"""Turning Spark and DuckDB results into comparable, order-free Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with instants as naive UTC wall times (session time zone plays no part)."""
    from curbscan.functions.time import instant_to_utc_wall
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(instant_to_utc_wall(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(value(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(value(v) for v in r) for r in con.execute(sql).fetchall()]


def value(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(value(x) for x in v)
    if isinstance(v, dict):
        return tuple(value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(value(x) for x in v)
    return v


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: repr(r))
