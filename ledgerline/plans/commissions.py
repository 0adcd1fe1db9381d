"""Settles the commissions of sellers: earned, booked and still owed, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.schema import conform
from ledgerline.sources.tables import Tables

SETTLEMENT_COLUMNS = (
    "seller_id bigint, month date, documents bigint, earned decimal(28,2), booked decimal(28,2), "
    "unbooked bigint, balance decimal(28,2)"
)


def seller_commission_settlement(invoices: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per seller and month with documents. Each document earns the seller's rate,
    rounded by itself; ``balance`` is what was earned but not booked up to that month, and
    is negative when too much was booked.
    """
    sellers = staff.select(F.col("staff_id").alias("seller_id"), "seller_rate")
    documents = invoices.select("seller_id", "issued_on", "net_amount", "commission_amount").join(sellers, "seller_id")
    earned = F.coalesce(F.round(F.col("seller_rate") * F.col("net_amount"), 2), F.lit(0).cast("decimal(24,2)"))
    months = (
        documents.withColumn("earns", earned)
        .groupBy("seller_id", F.trunc("issued_on", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sum("earns").alias("earned"),
            F.coalesce(F.sum("commission_amount"), F.lit(0)).alias("booked"),
            F.count_if((F.col("earns") != 0) & F.col("commission_amount").isNull()).alias("unbooked"),
        )
    )
    so_far = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return conform(months.withColumn("balance", F.sum(F.col("earned") - F.col("booked")).over(so_far)), SETTLEMENT_COLUMNS)


SELLER_COMMISSION_SETTLEMENT_SQL = """
WITH d AS (SELECT seller_id, CAST(date_trunc('month', issued_on) AS DATE) AS month, commission_amount AS b,
                  CAST(coalesce(round(seller_rate * net_amount, 2), 0) AS DECIMAL(28,2)) AS e
           FROM invoices JOIN staff ON staff_id = seller_id),
m AS (SELECT seller_id, month, count(*) AS documents, sum(e) AS earned, coalesce(sum(b), 0) AS booked,
             count(*) FILTER (e != 0 AND b IS NULL) AS unbooked FROM d GROUP BY seller_id, month)
SELECT m.seller_id, m.month, m.documents, m.earned, m.booked, m.unbooked,
       (SELECT sum(e) - coalesce(sum(b), 0) FROM d WHERE d.seller_id = m.seller_id AND d.month <= m.month) AS balance
FROM m
"""


def run_seller_commission_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return seller_commission_settlement(t.invoices, t.staff)
