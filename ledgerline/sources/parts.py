"""Tables kept in parts, of which a run replaces only those it touches.

A part is a folder named by its key, such as a statement day or a range of card
numbers, with a folder for every version written. The last version of a part is its
content, so a write adds files, never changes or reads others, and is simply repeated
when it was stopped. Older versions stay until the folder's owner clears them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.store import new_run_id

VERSION = "part_version"


def write_parts(rows: DataFrame, path: str, part: str) -> None:
    """Replaces each part of the table in ``path`` that has ``rows`` (by the column
    ``part``) with them; all other parts stay as they are."""
    rows.withColumn(VERSION, F.lit(new_run_id())).write.mode("append").partitionBy(part, VERSION).parquet(path)


def read_parts(spark: SparkSession, path: str, columns: str, part: str, only: DataFrame | None = None) -> DataFrame:
    """The rows of every part, or of the parts that ``only`` lists; none before the
    first write. ``columns`` declares the table's columns, ``part`` included."""
    spark.createDataFrame([], f"{columns}, {VERSION} string").write.mode("ignore").partitionBy(part, VERSION).parquet(path)
    rows = spark.read.schema(f"{columns}, {VERSION} string").parquet(path)
    if only is not None:
        rows = rows.join(F.broadcast(only.select(part).distinct()), part, "left_semi")
    # A row per part, read from file footers; it then keeps older versions from being read.
    last = rows.groupBy(part).agg(F.max(VERSION).alias(VERSION))
    return rows.join(F.broadcast(last), [part, VERSION], "left_semi").drop(VERSION)
