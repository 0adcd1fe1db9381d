"""Maintains the points detail incrementally from the card feed read as a stream.

The detail is kept in parts by a hash of ``(card_no, txn_no)``. Each micro-batch keeps
its latest delivery per transaction, prices it against the static cards, holders and
type list, merges it with the parts that it touches and writes these anew; all others
stay as they are. A redelivery replaces the earlier one whatever its batch, by
``ingested_at``, so a batch that is replayed after a restart changes nothing. Nothing
is dropped for lateness, so no watermark is used.

The feed may come as a folder of arrival files, one batch per day, which a stream
consumes as they appear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.dates import DEFAULT_AS_OF, in_current_year
from ledgerline.functions.schema import conform
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.lookup import with_label
from ledgerline.plans.cards import POINTS_DETAIL_COLUMNS, TXN_COLUMNS, points_rows
from ledgerline.sources.parts import read_parts, write_parts
from ledgerline.sources.store import checkpoint, new_run_id, shared_dir
from ledgerline.sources.tables import SCHEMAS, Tables, table_path

# Transactions out of the year or without a known holder are kept too, as a later
# delivery may bring them in or an earlier one may have been in.
DELIVERY_COLUMNS = (
    "card_no bigint, txn_no bigint, ingested_at timestamp_ntz, in_scope boolean, run bigint, "
    "dv string, txn_at timestamp_ntz, type_label string, amount decimal(18,2), points bigint"
)
PARTS = 64
PART = "part"
ARRIVAL_COLUMNS = SCHEMAS["card_txns"] + ", arrival_date date"


def price_batch(batch: DataFrame, cards: DataFrame, people: DataFrame, ref: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest delivery per transaction of one batch, priced, with ``in_scope``
    telling whether it belongs in the detail."""
    latest = latest_per_key(batch.select(*TXN_COLUMNS), ["card_no", "txn_no"], "ingested_at")
    typed = with_label(latest, ref, "txn_type", "type_code", "type_label")
    holders = cards.select("card_no", "person_id").join(
        people.select("person_id", "run", "dv"), "person_id", "inner"
    )
    priced = points_rows(typed.join(holders, "card_no", "left"))
    in_scope = in_current_year("txn_at", as_of, timestamp=True) & F.col("person_id").isNotNull()
    return conform(priced.withColumn("in_scope", F.coalesce(in_scope, F.lit(False))), DELIVERY_COLUMNS)


def merge_deliveries(new: DataFrame, detail_dir: str, parts: int) -> None:
    """Merges priced deliveries into the parts of the detail that they belong to."""
    part = F.pmod(F.hash("card_no", "txn_no"), F.lit(parts)).alias(PART)
    new = checkpoint(new.select("*", part))
    current = read_parts(new.sparkSession, detail_dir, f"{DELIVERY_COLUMNS}, {PART} int", PART, only=new)
    merged = latest_per_key(current.unionByName(new), ["card_no", "txn_no", PART], "ingested_at")
    write_parts(merged.repartition(parts, PART), detail_dir, PART)


def start_points_stream(
    spark: SparkSession,
    feed_path: str,
    tables: Tables,
    detail_dir: str,
    checkpoint_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    parts: int = PARTS,
) -> StreamingQuery:
    """Starts the stream over every file of the feed available now; it stops
    by itself once they are processed. Rerunning with the same checkpoint
    resumes after the last committed batch."""
    reader = spark.readStream.schema(SCHEMAS["card_txns"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_path)
    cards, people, ref = tables.cards, tables.people, tables.ref_codes

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(price_batch(batch, cards, people, ref, as_of), detail_dir, parts)

    return (
        feed.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def maintained_points_detail(spark: SparkSession, detail_dir: str) -> DataFrame:
    """The current points detail, as the last batch left it."""
    kept = read_parts(spark, detail_dir, f"{DELIVERY_COLUMNS}, {PART} int", PART)
    return conform(kept.where(F.col("in_scope")), POINTS_DETAIL_COLUMNS)


def card_points_streaming(
    spark: SparkSession,
    feed_path: str,
    tables: Tables,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumes all of the feed available now and returns the detail."""
    query = start_points_stream(
        spark, feed_path, tables, f"{root}/detail", f"{root}/checkpoint", as_of, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return maintained_points_detail(spark, f"{root}/detail")


def single_file_glob(path: str) -> str:
    """A file stream reads folders and globs, not a lone file; a glob naming
    only that file (``dir/{name}``) lets the stream read it."""
    head, name = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{{{name}}}"


def run_card_points_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    root = f"{shared_dir(spark)}/ledgerline/card_points_streaming/{new_run_id()}"
    tables = Tables(spark, base_dir)
    feed = single_file_glob(table_path(base_dir, "card_txns"))
    return card_points_streaming(spark, feed, tables, root)


# ------------------------------------------------------------ arrival files


def write_arrivals(card_txns: DataFrame, path: str) -> None:
    """Adds ``card_txns`` to the arrival files in ``path``: a folder per day of
    ``ingested_at``, which a stream over ``path`` consumes once it is there. Days with
    many rows get several files."""
    days = card_txns.withColumn("arrival_date", F.to_date("ingested_at"))
    balanced = card_txns.sparkSession.sql("SELECT /*+ REBALANCE(arrival_date) */ * FROM {days}", days=days)
    balanced.write.mode("append").partitionBy("arrival_date").parquet(path)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the arrival files, with their ``arrival_date``."""
    return spark.read.schema(ARRIVAL_COLUMNS).parquet(path)


CARD_ARRIVALS_SQL = "SELECT *, CAST(ingested_at AS DATE) AS arrival_date FROM card_txns"


def run_card_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Splits the whole card feed into arrival files and reads them back."""
    path = f"{shared_dir(spark)}/ledgerline/card_arrivals/{new_run_id()}"
    write_arrivals(Tables(spark, base_dir).card_txns, path)
    return read_arrivals(spark, path)
