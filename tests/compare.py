"""Compares a Spark result with an independent DuckDB query as row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pandas as pd


def canon(value):
    """Engine-neutral form of one value: whole numbers exactly, others to 9 significant digits."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        d = Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
        if d == 0:
            return "0"
        if d.is_finite() and d == d.to_integral_value():
            return str(int(d))
        digits = d.adjusted()
        q = Decimal(1).scaleb(digits - 8)
        return str(d.quantize(q).normalize())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().isoformat()
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if hasattr(value, "tolist"):
        return tuple(canon(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in records)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql: str, show: int = 5) -> None:
    got = rows_of(spark_rows(df))
    want = rows_of(duck_rows(con, sql))
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"results differ: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"only in Spark: {extra}\nonly in DuckDB: {missing}"
        )
