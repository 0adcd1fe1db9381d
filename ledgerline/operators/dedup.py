"""Keeping one row per key.

Both helpers are aggregates rather than ``row_number`` windows, so Spark
combines rows map-side before the shuffle; ``latest_per_key`` stays a hash
aggregate whenever the columns it carries are fixed-width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)


def _fixed_width(dtype) -> bool:
    if isinstance(dtype, DecimalType):
        return dtype.precision <= 18
    return isinstance(
        dtype, (LongType, IntegerType, ShortType, ByteType, BooleanType, DateType, TimestampType, TimestampNTZType, DoubleType, FloatType)
    )


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, ties_are_copies: bool = True) -> DataFrame:
    """Keeps, per key, the row with the greatest ``order_col``.

    When rows sharing a key and ``order_col`` are copies (the feed's promise)
    and every other column is fixed-width, each column is taken with
    ``max_by(column, order_col)``: its buffer fits a hash aggregate, which
    combines map-side and never sorts. Otherwise the whole row is kept as the
    greatest struct ``(order_col, ...)``, which also breaks ties
    deterministically but runs as a sort-based aggregate.
    """
    others = [c for c in df.columns if c not in keys]
    rest = [c for c in others if c != order_col]
    if ties_are_copies and all(_fixed_width(df.schema[c].dataType) for c in others):
        picked = df.groupBy(*keys).agg(
            F.max(order_col).alias(order_col), *[F.max_by(c, order_col).alias(c) for c in rest]
        )
        return picked.select(*keys, *others)
    ordered = [order_col] + rest
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapses exact repeats: one row per key (the greatest, if they differ)."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])
