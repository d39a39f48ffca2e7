"""Comparison helpers for tests: Spark results against reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(map(_norm, v))
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, ref_rows, ordered=False):
    if ordered:
        assert spark_rows == ref_rows
    else:
        a, b = Counter(spark_rows), Counter(ref_rows)
        missing = b - a
        extra = a - b
        assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
