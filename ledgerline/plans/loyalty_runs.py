"""The loyalty job run month by month over one lasting reward table.

A month's run replaces the rewards of the customers who asked in that month and keeps
all others. Sums are those of the month's end, whenever the run happens. Because only
a customer's last month counts, several months can also run together in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import round_whole
from ledgerline.functions.schema import conform
from ledgerline.operators.mutate import upsert
from ledgerline.plans.loans import LOYALTY_RATE, LOYALTY_REQUEST_MATCH_SQL, loyalty_request_match
from ledgerline.sources.store import TableStore, lasting_folder, new_run_id
from ledgerline.sources.tables import Tables

REWARD_COLUMNS = "person_id bigint, run_month date, loans_total decimal(28,2), reward bigint"
REJECT_COLUMNS = "request_id bigint, run_month date, customer_name string, status string"
REWARD_TABLE, REJECT_TABLE = "monthly_rewards", "monthly_reward_rejects"


def matches_by_month(service_requests: DataFrame, people: DataFrame) -> DataFrame:
    """Loyalty requests matched to customers, with the first day of their month."""
    month = service_requests.select("request_id", F.trunc("received_at", "MM").alias("run_month"))
    return loyalty_request_match(service_requests, people).join(month, "request_id")


def month_end_rewards(matches: DataFrame, loan_requests: DataFrame) -> DataFrame:
    """One row per matched customer: the reward of the last month they asked in, from
    the loans they had requested by the end of that month."""
    asked = matches.where(F.col("status") == "ok").groupBy("person_id").agg(F.max("run_month").alias("run_month"))
    loans = loan_requests.select("person_id", "requested_on", "amount").join(asked, "person_id")
    totals = loans.where(F.col("requested_on") <= F.last_day("run_month")).groupBy("person_id").agg(F.sum("amount").alias("total"))
    total = F.coalesce("total", F.lit(0).cast("decimal(28,2)"))
    reward = F.when(total > 0, round_whole(total * F.lit(LOYALTY_RATE))).otherwise(F.lit(0))
    rows = asked.join(totals, "person_id", "left").select("person_id", "run_month", total.alias("loans_total"), reward.alias("reward"))
    return conform(rows, REWARD_COLUMNS)


def run_months(tables: Tables, store: TableStore, through: dt.date | None = None) -> DataFrame:
    """Runs every month from the last one in the reward table to that of ``through``
    (all months with requests, if none is given), and publishes the reward table and
    the unmatched and ambiguous requests of these months. Returns the reward table.

    Running the last month again is harmless, so a stopped run is simply repeated.
    """
    requests = tables.service_requests.where(F.col("kind") == "loyalty")
    month = F.trunc("received_at", "MM")
    target = tables.spark.createDataFrame([], REWARD_COLUMNS)
    if store.current_path(REWARD_TABLE):
        target = store.read(REWARD_TABLE)
        done = target.agg(F.max("run_month")).first()[0]
        if done and through and through < done:
            raise ValueError(f"months run in order, and {done:%Y-%m} has run")
        if done:
            requests = requests.where(month >= F.lit(done))
    if through:
        requests = requests.where(month <= F.lit(through))
    matches = matches_by_month(requests, tables.people)
    run_id = new_run_id()
    rewards = upsert(target, month_end_rewards(matches, tables.loan_requests), ["person_id"])
    versions = {
        REWARD_TABLE: store.write(rewards, REWARD_TABLE, run_id),
        REJECT_TABLE: store.write(conform(matches.where(F.col("status") != "ok"), REJECT_COLUMNS), REJECT_TABLE, run_id),
    }
    store.publish(versions, run_id)
    return conform(store.read(REWARD_TABLE), REWARD_COLUMNS)


LOYALTY_REWARD_MONTHLY_RUNS_SQL = f"""
WITH m AS (
  SELECT x.person_id, max(CAST(date_trunc('month', r.received_at) AS DATE)) AS run_month
  FROM ({LOYALTY_REQUEST_MATCH_SQL}) x JOIN service_requests r ON r.request_id = x.request_id
  WHERE x.status = 'ok' GROUP BY x.person_id),
t AS (
  SELECT m.person_id, m.run_month, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS loans_total
  FROM m LEFT JOIN loan_requests l ON l.person_id = m.person_id AND l.requested_on <= last_day(m.run_month)
  GROUP BY m.person_id, m.run_month)
SELECT *, CASE WHEN loans_total > 0 THEN CAST(round(loans_total * 0.03, 0) AS BIGINT) ELSE 0 END AS reward FROM t
"""


def run_loyalty_reward_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """All months with requests in ``base_dir``, over the reward table kept for it."""
    return run_months(Tables(spark, base_dir), TableStore(spark, lasting_folder(spark, "loyalty_reward_months", base_dir)))
