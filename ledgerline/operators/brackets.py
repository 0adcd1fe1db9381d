"""Bracket (range) lookups.

Values and brackets meet on their number of whole digits, with each bracket listed
once for every number of digits that it spans. So the join has a key and needs no
limit on the number of brackets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _digits(value: str | Column) -> Column:
    """Whole digits of a number; 0 below 1."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value < 1, 0).otherwise(F.length(F.floor(value).cast("string")))


def _by_digits(brackets: DataFrame) -> DataFrame:
    return brackets.withColumn("__digits", F.explode(F.sequence(_digits("low_value"), _digits("high_value"))))


def bracket_rows(ref: DataFrame, list_name: str) -> DataFrame:
    """``(low_value, high_value, rate)`` of one bracket list, inclusive bounds."""
    return (
        ref.where(F.col("list_name") == list_name)
        .select("code", "low_value", "high_value", "rate")
    )


def overlapping_brackets(brackets: DataFrame) -> DataFrame:
    """Brackets that overlap the previous one in ``low_value`` order.

    Brackets that overlap have a number of digits in common. Sorted by lower bound,
    two of them overlap exactly when one starts at or before the end of the one
    before it.
    """
    w = Window.partitionBy("__digits").orderBy("low_value", "high_value", "code")
    return (
        _by_digits(brackets.where("low_value <= high_value")).withColumn("__prev_high", F.lag("high_value").over(w))
        .withColumn("__prev_code", F.lag("code").over(w))
        .where(F.col("low_value") <= F.col("__prev_high"))
        .select("code", "low_value", "high_value", F.col("__prev_code").alias("overlaps_code"))
        .distinct()
    )


def check_brackets(brackets: DataFrame) -> None:
    """Raises when brackets overlap."""
    bad = overlapping_brackets(brackets).limit(5).collect()
    if bad:
        raise ValueError(f"overlapping brackets: {[tuple(r) for r in bad]}")


def with_bracket_rate(
    df: DataFrame,
    value: str | Column,
    brackets: DataFrame,
    fallback_low: int | None = None,
    rate_col: str = "rate",
) -> DataFrame:
    """Adds ``rate_col``: the rate of the bracket containing ``value``; when no
    bracket does (nulls included), the rate of the bracket starting at
    ``fallback_low``."""
    v = F.col(value) if isinstance(value, str) else value
    b = _by_digits(brackets.where("low_value <= high_value")).select(
        "__digits", F.col("low_value").alias("__lo"), F.col("high_value").alias("__hi"), F.col("rate").alias("__rate")
    )
    joined = df.join(b, (_digits(v) == F.col("__digits")) & v.between(F.col("__lo"), F.col("__hi")), "left")
    rate = F.col("__rate")
    if fallback_low is not None:
        fallback = brackets.where(F.col("low_value") == fallback_low).select(F.max("rate")).scalar()
        rate = F.coalesce(rate, fallback)
    return joined.withColumn(rate_col, rate).drop("__digits", "__lo", "__hi", "__rate")
