"""Loads the raw card feed into a clean, deduplicated table partitioned by month.

Each ``(card_no, txn_no)`` is represented by its latest delivery; earlier
deliveries are superseded. A delivery missing its time, type or amount, with
an unknown type code, or on an unknown card goes to quarantine with every
reason that applies. The clean table and the quarantine are written as new
versions and published together, so a rerun, or a rerun after a stop,
publishes exactly what one uninterrupted run would have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.schema import conform
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.lookup import code_list
from ledgerline.sources.store import TableStore, checkpoint, job_store, new_run_id
from ledgerline.sources.tables import SCHEMAS, Tables

CLEAN_TABLE = "card_txns_clean"
QUARANTINE_TABLE = "card_txns_quarantine"
CLEAN_COLUMNS = SCHEMAS["card_txns"] + ", txn_month date"
QUARANTINE_COLUMNS = SCHEMAS["card_txns"] + ", reasons array<string>"


def validate_deliveries(card_txns: DataFrame, cards: DataFrame, ref: DataFrame) -> DataFrame:
    """Latest delivery per transaction with ``reasons``, the failed checks."""
    latest = latest_per_key(card_txns, ["card_no", "txn_no"], "ingested_at")
    types = code_list(ref, "txn_type").select(F.col("code").alias("__type"), F.lit(True).alias("__type_ok"))
    known_cards = cards.select(F.col("card_no").alias("__card")).withColumn("__card_ok", F.lit(True))
    checked = latest.join(types, latest.type_code == F.col("__type"), "left").join(
        known_cards, latest.card_no == F.col("__card"), "left"
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("txn_at").isNull(), F.lit("txn_at_missing")),
            F.when(F.col("type_code").isNull(), F.lit("type_code_missing")),
            F.when(F.col("amount").isNull(), F.lit("amount_missing")),
            F.when(F.col("type_code").isNotNull() & F.col("__type_ok").isNull(), F.lit("type_code_unknown")),
            F.when(F.col("__card_ok").isNull(), F.lit("card_unknown")),
        )
    )
    return checked.withColumn("reasons", reasons).drop("__type", "__type_ok", "__card", "__card_ok")


def clean_rows(validated: DataFrame) -> DataFrame:
    rows = validated.where(F.size("reasons") == 0).withColumn(
        "txn_month", F.trunc(F.to_date("txn_at"), "month")
    )
    return conform(rows, CLEAN_COLUMNS)


def quarantined_rows(validated: DataFrame) -> DataFrame:
    return conform(validated.where(F.size("reasons") > 0), QUARANTINE_COLUMNS)


def card_txn_ingest(tables: Tables, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Writes and publishes the clean table (by ``txn_month``) and the
    quarantine; returns the published clean table."""
    run_id = run_id or new_run_id()
    validated = checkpoint(validate_deliveries(tables.card_txns, tables.cards, tables.ref_codes))
    clean_path = store.write(clean_rows(validated), CLEAN_TABLE, run_id, partition_by=["txn_month"])
    quarantine_path = store.write(quarantined_rows(validated), QUARANTINE_TABLE, run_id)
    store.publish({CLEAN_TABLE: clean_path, QUARANTINE_TABLE: quarantine_path}, run_id)
    return conform(store.read(CLEAN_TABLE), CLEAN_COLUMNS)


CARD_TXN_INGEST_SQL = """
SELECT t.*, CAST(date_trunc('month', t.txn_at) AS DATE) AS txn_month
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY card_no, txn_no ORDER BY ingested_at DESC) AS rn
                     FROM card_txns) WHERE rn = 1) t
WHERE t.txn_at IS NOT NULL AND t.type_code IS NOT NULL AND t.amount IS NOT NULL
  AND t.type_code IN (SELECT code FROM ref_codes WHERE list_name = 'txn_type')
  AND t.card_no IN (SELECT card_no FROM cards)
"""


def run_card_txn_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = card_txn_ingest(Tables(spark, base_dir), job_store(spark, "card_txn_ingest"))
    return out
