"""Set-based mutations that return a table's next version.

Parquet files are immutable, so each of these builds the next version as a
new DataFrame; writing it is the caller's (and never onto its own input).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_matching(target: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Drops target rows whose key appears in ``keys``."""
    return target.join(keys.select(*on).distinct(), on, "left_anti")


def upsert(target: DataFrame, new: DataFrame, on: list[str]) -> DataFrame:
    """Replaces target rows that share a key with ``new`` and keeps the rest."""
    return delete_matching(target, new, on).unionByName(new.select(*target.columns))


def update_where(
    target: DataFrame, keys: DataFrame, on: list[str], changes: dict[str, Column]
) -> DataFrame:
    """Sets ``changes`` (column -> expression over the old row) on rows whose
    key is in ``keys``; other rows keep their values."""
    flagged = target.join(keys.select(*on).distinct().withColumn("__hit", F.lit(True)), on, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    cols = [
        F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c)
        for c in target.columns
    ]
    return flagged.select(*cols)


def repeat_rows(df: DataFrame, count: str | Column, index: str = "i") -> DataFrame:
    """Emits ``count`` copies of each row numbered 1..count in ``index``; rows
    with a null or non-positive count emit nothing."""
    n = F.col(count) if isinstance(count, str) else count
    return df.where(n >= 1).withColumn(index, F.explode(F.sequence(F.lit(1).cast("bigint"), n.cast("bigint"))))
