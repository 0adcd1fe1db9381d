"""Mixes sources to target weights, counted in words.

Each source gets a target number of words from its weight. A target above the
source's size takes whole epochs first: every document that many times. What is
left is drawn without replacement, with documents of higher quality more likely:
each document has the key ``-ln(u) / weight`` with ``u`` uniform on (0, 1)
(Efraimidis and Spirakis), and the smallest keys are taken until their words fill
the rest. ``u`` comes from a hash of the document, so a rerun takes the same ones.

No source is sorted in one place. Keys fall into ``KEY_RANGES`` ranges; prefix
sums within a range and over the ranges' totals together give each document its
place, so a source that holds most of the rows is spread over as many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored, whole_rows

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
KEY_RANGES = 1024
#: Chance of documents by labelled quality, against 1 for those without a label.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``weight`` of labelled documents; of several labels the best counts."""
    best = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, QUALITY_WEIGHTS[1]).otherwise(QUALITY_WEIGHTS[0])
    return best.select(F.col("doc_id").alias("labelled_id"), weight.alias("weight"))


def weights_in_turn(sizes: DataFrame, turn: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gives sources, in the order of their code points and null last, the weights of ``turn`` again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("share", F.element_at(F.array(*map(F.lit, turn)), (place % len(turn) + 1).cast("int")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to ``source``, ``source_size`` and ``share``.

    The words of all sources are dealt out by share. No target exceeds
    ``MOST_EPOCHS`` times its source's size; what is above goes to the others by
    share until none is above. Each pass over the sources closes at least one, and
    only sums reach the driver.
    """
    sizes = stored(sizes, "mix-sources")
    most = F.col("source_size") * F.lit(float(MOST_EPOCHS))
    total = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    closed, level = -1, 0.0
    while True:
        full = most <= F.col("share") * F.lit(level)
        n, kept, free = sizes.agg(
            F.count_if(full), F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("share").cast("double")))
        ).first()
        if n == closed or not free:
            break
        closed, level = n, (total - kept) / free
    return sizes.withColumn("target", F.least(most, F.col("share") * F.lit(level)))


def _uniform(*of: Column) -> Column:
    """A number in (0, 1) from a hash."""
    return (F.shiftrightunsigned(F.xxhash64(*of), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def mix_sources(documents: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """How often and with how many words the mix takes each document.

    One row per row of ``documents``: ``doc_id``, ``size`` (words of its text, 0 for
    null), ``source_size``, ``target`` (of its source), ``taken`` (words taken, repeats
    counted), ``source``, ``copies`` and ``text_hash``. Documents are taken whole. The
    last gap of a source is closed with the one document left whose size fits best. A
    null source is a source of its own. Rows equal in id and text share one key.
    """
    rows = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(quality_weights(labels), F.col("doc_id") == F.col("labelled_id"), "left").drop("labelled_id")
    key = -F.log(_uniform(F.lit(seed), "doc_id", "text_hash")) / F.coalesce("weight", F.lit(1.0))
    rows = rows.withColumn("key", key).withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    rows = stored(rows.drop("weight"), "mix-documents")

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(weights_in_turn(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("range_end", F.sum("size").over(within))
    placed = _beside(_beside(placed, ranges.select("source", "range", "range_start"), "source", "range"), targets, "source")
    placed = stored(placed.withColumn("drawn", F.col("range_start") + F.col("range_end") <= F.col("rest")), "mix-places")

    drawn = placed.groupBy("source").agg(F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).alias("drawn_size"))
    left = _beside(placed.where(~F.col("drawn")), drawn, "source")
    gap = F.col("rest") - F.col("drawn_size")
    off = F.abs(F.col("size") - gap)
    last = left.where(off < gap).groupBy("source").agg(F.min(F.struct(off.alias("off"), "key", "doc_id")).alias("last"))
    closing = F.coalesce(F.col("key") == F.col("last.key"), F.lit(False)) & F.col("doc_id").eqNullSafe(F.col("last.doc_id"))
    copies = F.col("epochs") + F.when(F.col("drawn") | closing, 1).otherwise(0)
    return (
        _beside(placed, last, "source", how="left")
        .withColumn("copies", copies.cast("int"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", "text_hash")
    )


def _beside(rows: DataFrame, more: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``more`` for the same keys; null equals null."""
    more = more.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(more, same, how).drop(*(f"_{k}" for k in keys))


def mixed_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the mix takes, repeated as often as it takes them."""
    taken = mix_sources(documents, labels).where("copies > 0")
    taken = taken.groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    rows = whole_rows(documents).join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select("row.*")


def run_mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
