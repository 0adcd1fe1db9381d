"""Data-quality building blocks: audits of declared constraints, defaults,
conforming with quarantine, and dense surrogate keys.

Parquet tables do not enforce keys, checks or defaults, so each declared
rule is a job over a DataFrame. Audits aggregate first and only then build
their text columns, so the work per table is one hash aggregate whose
partial combine absorbs a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ledgerline.sources.store import checkpoint


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def key_text(cols: list[str]) -> Column:
    """Key values as text joined by '|', a null part as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def primary_key_audit(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Keys with a null part (``null``) or held by several rows (``duplicate``)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("__null", any_null)
        .where(F.col("__null") | (F.col("rows") > 1))
    )
    out = per_key.groupBy(key_text(keys).alias("key_text")).agg(
        F.max("__null").alias("__null"), F.sum("rows").alias("rows")
    )
    return out.select(
        F.lit(table).alias("table_name"),
        "key_text",
        F.when(F.col("__null"), "null").otherwise("duplicate").alias("problem"),
        "rows",
    )


def unique_audit(df: DataFrame, rule: str, cols: list[str]) -> DataFrame:
    """Non-null values (all parts present) held by more than one row."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    per_value = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return per_value.select(F.lit(rule).alias("rule"), key_text(cols).alias("value_text"), "rows")


def foreign_key_audit(child: DataFrame, column: str, parent_keys: DataFrame, rule: str) -> DataFrame:
    """Non-null references with no parent row, with the count of child rows.

    Child values are counted first, so the anti-join sees each value once.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("value")).distinct()
    return values.join(parents, "value", "left_anti").select(F.lit(rule).alias("rule"), "value", "rows")


# Blank text: empty or only white space, Unicode spaces included.
BLANK_PATTERN = r"(?U)^\s*\z"


def missing_condition(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, StringType):
        return c.isNull() | c.rlike(BLANK_PATTERN)
    return c.isNull()


def not_null_audit(df: DataFrame, table: str) -> DataFrame:
    """Missing values of every column, in one pass over the table."""
    aggs = [F.count_if(missing_condition(df, c)).alias(c) for c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns])
    )
    return counts.select(F.col("__rows").alias("rows"), stacked.alias("m")).select(
        F.lit(table).alias("table_name"), "m.column_name", "m.missing", "rows"
    )


def check_audit(df: DataFrame, name: str, key: str, column: str, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; an unknown (null) result passes."""
    return df.where(~F.coalesce(predicate, F.lit(True))).select(
        F.lit(name).alias("check_name"),
        F.col(key).alias("row_key"),
        F.col(column).cast("string").alias("value_text"),
    )


def with_reasons(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """Adds ``reasons``: the sorted names of the failed tests (a null test passes)."""
    failed = [F.when(F.coalesce(failing, F.lit(False)), F.lit(name)) for name, failing in sorted(tests.items())]
    return df.withColumn("reasons", F.array_compact(F.array(*failed)))


def apply_defaults(df: DataFrame, schema: StructType, defaults: dict[str, object]) -> DataFrame:
    """Gives a load every declared column. A column the load omits takes its
    declared default (or null); a column it has keeps its values, explicit
    nulls included."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def dense_keys(values: DataFrame, column: str, start: int, step: int, partitions: int | None = None) -> DataFrame:
    """Numbers the distinct non-null values of ``column`` in ascending binary
    order as ``start + step * rank`` without moving all rows to one task.

    Values are range-partitioned and sorted within partitions; each row's
    rank is its position in its partition plus the number of rows in the
    partitions before it, taken from a table with one row per partition.
    The numbered rows are checkpointed, so a recomputation after a lost
    executor cannot renumber them.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    n = partitions or distinct.sparkSession.sparkContext.defaultParallelism
    placed = checkpoint(
        distinct.repartitionByRange(n, F.col(column).asc())
        .sortWithinPartitions(column)
        .select(column, F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__pos"))
    )
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    offsets = sizes.withColumn(
        "__before",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # One row per partition: a bounded table, safe to broadcast.
    ranked = placed.join(F.broadcast(offsets), "__part").withColumn(
        "__rank", F.col("__before") + F.col("__pos") - F.col("__first")
    )
    return ranked.select(column, (F.lit(start) + F.lit(step) * F.col("__rank")).cast("bigint").alias("key"))


def exclusive_subtypes(members: dict[str, DataFrame]) -> DataFrame:
    """Ids present in more than one subtype, with the sorted subtype names.

    ``members`` maps a subtype name to a one-column DataFrame of ids.
    """
    tagged = union_all(
        [df.select(F.col(df.columns[0]).alias("id")).where(F.col("id").isNotNull()).distinct()
         .withColumn("subtype", F.lit(name)) for name, df in members.items()]
    )
    return (
        tagged.groupBy("id")
        .agg(F.array_sort(F.collect_set("subtype")).alias("roles"))
        .where(F.size("roles") > 1)
    )


def empty_reasons() -> Column:
    """An empty list of reasons, as ``array<string>``."""
    return F.array().cast(ArrayType(StringType()))
