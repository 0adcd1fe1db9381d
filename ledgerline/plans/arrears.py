"""Loans in arrears: how many fall behind each month, who kept spending meanwhile, and
which coming instalments will probably be paid late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF
from ledgerline.functions.schema import conform
from ledgerline.operators.dedup import latest_per_key, one_row_per_key
from ledgerline.sources.tables import Tables

INSTALMENT_KEYS = ["loan_no", "instalment_no"]
ARREARS_COLUMNS = (
    "month_end date, overdue_before bigint, overdue_after bigint, loans bigint, overdue_value decimal(28,5)"
)
SPENDING_COLUMNS = (
    "person_id bigint, txns bigint, amount decimal(28,2), first_txn_at timestamp_ntz, max_overdue decimal(28,5)"
)
SCORE_COLUMNS = "loan_no bigint, instalment_no bigint, late_probability double"
# Loans of one type never count as more alike than this, so that a score stays below 1.
MOST_ALIKE = 0.99


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _steps(instalments: DataFrame, group: str, starts: Column, ends: Column) -> DataFrame:
    """What each instalment adds to its ``group`` when it becomes overdue (at ``starts``)
    and takes away when that is over (at ``ends``, null if it never is): rows
    ``(group, at, step, step_value)``. An instalment that ends before it starts has none."""
    value = F.coalesce("value", F.lit(0))
    begin = F.struct(starts.alias("at"), F.lit(1).alias("step"), value.alias("step_value"))
    end = F.struct(ends.alias("at"), F.lit(-1).alias("step"), (-value).alias("step_value"))
    late = instalments.where(starts.isNotNull() & (ends.isNull() | (ends > starts)))
    return late.select(group, F.inline(F.array(begin, end))).where(F.col("at").isNotNull())


def loan_arrears_monthly(loan_instalments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For each month that ended before ``as_of``: loans by their number of overdue
    instalments at the end of the month before and of this one, with the value overdue.

    Only months in which a loan changes make rows for it. Loans that stay as they are
    enter through sums over the months of each number of overdue instalments, so the work
    grows with the instalments, not with loans times months.
    """
    last_month = as_of.year * 12 + as_of.month - 2
    unique = one_row_per_key(loan_instalments.select(*INSTALMENT_KEYS, "due_date", "paid_date", "value"), INSTALMENT_KEYS)
    steps = _steps(unique, "loan_no", _month_number(F.col("due_date")), _month_number(F.col("paid_date")))
    changes = (
        steps.where(F.col("at") <= last_month)
        .groupBy("loan_no", "at")
        .agg(F.sum("step").alias("step"), F.sum("step_value").alias("step_value"))
    )
    in_time = Window.partitionBy("loan_no").orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        "at",
        F.lead("at").over(in_time).alias("until"),
        "step",
        F.sum("step").over(so_far).alias("after"),
        F.sum("step_value").over(so_far).alias("owed"),
    )
    changed = states.select("at", (F.col("after") - F.col("step")).alias("before"), "after", F.lit(1).alias("loans"), "owed")

    # A loan stays from the month after its change until the month before its next one.
    behind = states.where("after > 0").select(
        "after",
        F.inline(
            F.array(
                F.struct((F.col("at") + 1).alias("at"), F.lit(1).alias("loans"), F.col("owed")),
                F.struct(F.col("until").alias("at"), F.lit(-1).alias("loans"), (-F.col("owed")).alias("owed")),
            )
        ),
    )
    moves = behind.where(F.col("at") <= last_month).groupBy("after", "at").agg(F.sum("loans").alias("loans"), F.sum("owed").alias("owed"))
    in_time = Window.partitionBy("after").orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staying = (
        moves.select(
            "at",
            F.lead("at", 1, last_month + 1).over(in_time).alias("until"),
            "after",
            F.sum("loans").over(so_far).alias("loans"),
            F.sum("owed").over(so_far).alias("owed"),
        )
        .where("loans > 0")
        .select(F.explode(F.sequence("at", F.col("until") - 1)).alias("at"), F.col("after").alias("before"), "after", "loans", "owed")
    )
    out = (
        changed.where("before > 0 OR after > 0")
        .unionByName(staying)
        .groupBy("at", F.col("before").alias("overdue_before"), F.col("after").alias("overdue_after"))
        .agg(F.sum("loans").alias("loans"), F.sum("owed").alias("overdue_value"))
        .withColumn("month_end", F.last_day(F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))))
    )
    return conform(out, ARREARS_COLUMNS)


def card_spending_in_arrears(
    card_txns: DataFrame, cards: DataFrame, loan_requests: DataFrame, loan_instalments: DataFrame
) -> DataFrame:
    """Customers who used a card on days when a loan instalment of theirs was overdue: the
    number and amount of these transactions, the first one, and the highest sum overdue.

    An instalment is overdue from the day after it is due up to the day it is paid.
    Transactions are summed by card and day before they meet the debts, so a card with very
    many of them is one row a day. A person's days are then only sorted, not kept in tables
    of sums, and what is owed on a day includes all that changes on it.
    """
    unique = one_row_per_key(loan_instalments.select(*INSTALMENT_KEYS, "due_date", "paid_date", "value"), INSTALMENT_KEYS)
    owed = unique.join(loan_requests.select("loan_no", "person_id"), "loan_no")
    debts = _steps(owed, "person_id", F.date_add("due_date", 1), F.date_add("paid_date", 1))
    txns = latest_per_key(card_txns.select("card_no", "txn_no", "ingested_at", "txn_at", "amount"), ["card_no", "txn_no"], "ingested_at")
    daily = txns.groupBy("card_no", F.to_date("txn_at").alias("at")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"), F.min("txn_at").alias("first_txn_at")
    )
    spent = daily.join(cards.select("card_no", "person_id"), "card_no").drop("card_no")
    days = debts.unionByName(spent, allowMissingColumns=True).where(F.col("person_id").isNotNull() & F.col("at").isNotNull())
    so_far = Window.partitionBy("person_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        days.withColumns({"overdue": F.sum("step").over(so_far), "owed": F.sum("step_value").over(so_far)})
        .where("txns > 0 AND overdue > 0")
        .groupBy("person_id")
        .agg(
            F.sum("txns").alias("txns"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
            F.min("first_txn_at").alias("first_txn_at"),
            F.max("owed").alias("max_overdue"),
        )
    )
    return conform(out, SPENDING_COLUMNS)


def late_instalment_scores(loan_instalments: DataFrame, loan_requests: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The chance that each instalment still open at ``as_of`` and due from then on will be
    paid late, from what was known at ``as_of``.

    A loan's own late share is drawn towards that of its credit type (a beta-binomial
    prior). How far depends on how alike the instalments of one loan are within the type,
    which is measured by pairs of them: where the past of a loan tells nothing, its score is
    the type's share. Loans without a request form a type with those whose type is null.
    """
    day = F.lit(as_of)
    unique = one_row_per_key(loan_instalments.select(*INSTALMENT_KEYS, "due_date", "paid_date"), INSTALMENT_KEYS)
    types = loan_requests.select("loan_no", "credit_type")
    in_time = F.coalesce((F.col("paid_date") <= F.col("due_date")), F.lit(False))
    past = (
        unique.where(F.col("due_date") < day)
        .groupBy("loan_no")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if(~in_time).cast("double").alias("late"))
    )
    by_type = (
        past.join(types, "loan_no", "left")
        .groupBy("credit_type")
        .agg(
            F.sum("n").alias("type_n"),
            F.sum("late").alias("type_late"),
            F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs"),
            F.sum(F.col("late") * (F.col("late") - 1)).alias("late_pairs"),
        )
    )
    overall = past.agg(((F.coalesce(F.sum("late"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share")).scalar()
    coming = unique.where((F.col("due_date") >= day) & (F.col("paid_date").isNull() | (F.col("paid_date") >= day)))
    rows = coming.join(types, "loan_no", "left").join(past, "loan_no", "left")
    rows = rows.join(by_type.withColumnRenamed("credit_type", "known_type"), F.col("credit_type").eqNullSafe(F.col("known_type")), "left")
    rows = rows.na.fill(0, ["n", "late", "type_n", "type_late", "pairs", "late_pairs"]).withColumn("overall", overall)
    share = (F.col("type_late") + F.col("overall")) / (F.col("type_n") + 1)
    both_late = F.when(F.col("pairs") > 0, F.col("late_pairs") / F.col("pairs")).otherwise(0.0)
    rows = rows.withColumn("share", share).withColumn(
        "alike", F.least(F.greatest((both_late - share * share) / (share * (1 - share)), F.lit(0.0)), F.lit(MOST_ALIKE))
    )
    score = (F.col("share") * (1 - F.col("alike")) + F.col("late") * F.col("alike")) / (1 - F.col("alike") + F.col("n") * F.col("alike"))
    return conform(rows.withColumn("late_probability", score), SCORE_COLUMNS)


LOAN_ARREARS_MONTHLY_SQL = """
WITH i AS (SELECT DISTINCT loan_no, instalment_no, due_date, paid_date, value FROM loan_instalments),
m AS (SELECT last_day(CAST(d AS DATE)) AS month_end, last_day(CAST(d - INTERVAL 1 MONTH AS DATE)) AS previous
      FROM generate_series((SELECT date_trunc('month', min(due_date)) FROM i), DATE '2026-06-01', INTERVAL 1 MONTH) g(d)),
s AS (SELECT month_end, loan_no,
        count(*) FILTER (due_date <= previous AND (paid_date IS NULL OR paid_date > previous)) AS overdue_before,
        count(*) FILTER (due_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)) AS overdue_after,
        sum(value) FILTER (due_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)) AS owed
      FROM m CROSS JOIN i GROUP BY month_end, loan_no)
SELECT month_end, overdue_before, overdue_after, count(*) AS loans, CAST(coalesce(sum(owed), 0) AS DECIMAL(28,5)) AS overdue_value
FROM s WHERE overdue_before > 0 OR overdue_after > 0 GROUP BY month_end, overdue_before, overdue_after
"""

CARD_SPENDING_IN_ARREARS_SQL = """
WITH i AS (SELECT DISTINCT loan_no, instalment_no, due_date, paid_date, value FROM loan_instalments),
d AS (SELECT person_id, due_date, paid_date, value FROM i JOIN loan_requests USING (loan_no)),
x AS (SELECT card_no, txn_no, arg_max(struct_pack(t := txn_at, a := amount), ingested_at) AS r FROM card_txns GROUP BY card_no, txn_no),
t AS (SELECT person_id, card_no, txn_no, r.t AS txn_at, r.a AS amount FROM x JOIN cards USING (card_no)),
o AS (SELECT t.person_id, card_no, txn_no, txn_at, amount, sum(value) AS owed
      FROM t JOIN d ON d.person_id = t.person_id AND due_date < CAST(txn_at AS DATE)
        AND (paid_date IS NULL OR paid_date >= CAST(txn_at AS DATE))
      GROUP BY ALL)
SELECT person_id, count(*) AS txns, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       min(txn_at) AS first_txn_at, CAST(max(owed) AS DECIMAL(28,5)) AS max_overdue
FROM o GROUP BY person_id
"""


def run_loan_arrears_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_arrears_monthly(Tables(spark, base_dir).loan_instalments)


def run_card_spending_in_arrears(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return card_spending_in_arrears(t.card_txns, t.cards, t.loan_requests, t.loan_instalments)


def run_late_instalment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return late_instalment_scores(t.loan_instalments, t.loan_requests)
