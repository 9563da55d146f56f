"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    a, b = bag(spark_rows), bag(duck_rows)
    assert a == b, (f"{sum(a.values())} vs {sum(b.values())} rows; only Spark: {list((a - b).elements())[:3]}; "
                    f"only DuckDB: {list((b - a).elements())[:3]}")
