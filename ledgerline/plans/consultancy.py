"""Consultancy report: client companies rated by last year's engagements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF, in_previous_year, years_truncated
from ledgerline.functions.numbers import round_whole
from ledgerline.functions.schema import conform
from ledgerline.sources.tables import Tables

PREMIUM = "CLIENTE PREMIUM"
REGULAR = "CLIENTE"
INFREQUENT = "CLIENTE POCO CONCURRIDO"
# Promotions by tier; the premium one needs `FREE_FROM` finished engagements
# and the regular one exactly `REGULAR_BEST` for the better offer.
FREE_FROM, REGULAR_BEST = 7, 5
PROMOTIONS = {
    "free": "1 ASESORÍA GRATIS",
    "premium": "1 ASESORÍA 40% DE DESCUENTO",
    "regular_best": "1 ASESORÍA 30% DE DESCUENTO",
    "regular": "1 ASESORÍA 20% DE DESCUENTO",
    "other": "CAPTAR CLIENTE",
}
FINISHED = "TERMINADA"
VIEW_NAME = "company_advisory_tiers"

COLUMNS = (
    "company_rut string, company_name string, activity_start date, age_years int, vat decimal(18,2), "
    "n bigint, monthly_avg decimal(10,2), refund bigint, tier string, promotion string, year_consulted int"
)


def company_advisory_tiers(engagements: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per company (tax id, name, start and declared VAT as written on its
    engagements): engagements finished last year, monthly average, estimated
    VAT refund, tier and promotion, by company name."""
    finished = (F.col("status") == FINISHED) & in_previous_year("finished_on", as_of)
    groups = (
        engagements.where(F.col("activity_start").isNotNull())
        .groupBy("company_rut", "company_name", "activity_start", "declared_vat")
        .agg(F.count_distinct(F.when(finished, F.col("engagement_id"))).alias("n"))
    )
    n = F.col("n")
    monthly = F.round(n.cast("decimal(20,0)") / 12, 2)
    vat = F.coalesce(F.col("declared_vat"), F.lit(0).cast("decimal(18,2)"))
    out = groups.select(
        "company_rut",
        "company_name",
        "activity_start",
        years_truncated(F.lit(as_of), "activity_start").alias("age_years"),
        vat.alias("vat"),
        "n",
        monthly.alias("monthly_avg"),
        round_whole(vat * n / 1200).alias("refund"),
        F.when(monthly > 5, PREMIUM).when(monthly >= 3, REGULAR).otherwise(INFREQUENT).alias("tier"),
        F.when(monthly > 5, F.when(n >= FREE_FROM, PROMOTIONS["free"]).otherwise(PROMOTIONS["premium"]))
        .when(monthly >= 3, F.when(n == REGULAR_BEST, PROMOTIONS["regular_best"]).otherwise(PROMOTIONS["regular"]))
        .otherwise(PROMOTIONS["other"])
        .alias("promotion"),
        F.lit(as_of.year - 1).alias("year_consulted"),
    ).orderBy("company_name")
    return conform(out, COLUMNS)


def publish_view(df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Registers the result as a named view that later queries can use."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


COMPANY_ADVISORY_TIERS_SQL = """
WITH g AS (
  SELECT company_rut, company_name, activity_start, declared_vat,
         count(DISTINCT CASE WHEN status = 'TERMINADA' AND finished_on >= DATE '2025-01-01'
                              AND finished_on < DATE '2026-01-01' THEN engagement_id END) AS n
  FROM engagements WHERE activity_start IS NOT NULL
  GROUP BY company_rut, company_name, activity_start, declared_vat)
SELECT company_rut, company_name, activity_start,
       CAST(trunc((date_diff('month', activity_start, DATE '2026-07-01')
            - CASE WHEN day(DATE '2026-07-01') < day(activity_start) THEN 1 ELSE 0 END) / 12) AS INTEGER) AS age_years,
       CAST(coalesce(declared_vat, 0) AS DECIMAL(18,2)) AS vat, n,
       CAST(round(CAST(n AS DECIMAL(20,0)) / 12, 2) AS DECIMAL(10,2)) AS monthly_avg,
       CAST(round(coalesce(declared_vat, 0) * n / 1200, 0) AS BIGINT) AS refund,
       CASE WHEN n * 100 > 500 * 12 THEN 'CLIENTE PREMIUM' WHEN round(n / 12, 2) >= 3 THEN 'CLIENTE'
            ELSE 'CLIENTE POCO CONCURRIDO' END AS tier,
       CASE WHEN n * 100 > 500 * 12 THEN CASE WHEN n >= 7 THEN '1 ASESORÍA GRATIS' ELSE '1 ASESORÍA 40% DE DESCUENTO' END
            WHEN round(n / 12, 2) >= 3 THEN CASE WHEN n = 5 THEN '1 ASESORÍA 30% DE DESCUENTO' ELSE '1 ASESORÍA 20% DE DESCUENTO' END
            ELSE 'CAPTAR CLIENTE' END AS promotion,
       2025 AS year_consulted
FROM g
"""


def run_company_advisory_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_view(company_advisory_tiers(Tables(spark, base_dir).engagements))
