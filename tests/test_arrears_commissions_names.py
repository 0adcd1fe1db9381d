import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import arrears, commissions, medical_centre, name_suggestions
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same

CASES = [
    (arrears.run_loan_arrears_monthly, arrears.LOAN_ARREARS_MONTHLY_SQL),
    (arrears.run_card_spending_in_arrears, arrears.CARD_SPENDING_IN_ARREARS_SQL),
    (commissions.run_seller_commission_settlement, commissions.SELLER_COMMISSION_SETTLEMENT_SQL),
    (name_suggestions.run_loyalty_request_suggestions, name_suggestions.LOYALTY_REQUEST_SUGGESTIONS_SQL),
    (medical_centre.run_medical_centre_load, medical_centre.MEDICAL_CENTRE_LOAD_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck, sql)


def test_arrears_carry_over_from_month_to_month(spark, sf_dir):
    rows = arrears.run_loan_arrears_monthly(spark, sf_dir).collect()
    after, before = {}, {}
    for r in rows:
        next_month_end = (r.month_end + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        after[next_month_end, r.overdue_after] = after.get((next_month_end, r.overdue_after), 0) + r.loans
        before[r.month_end, r.overdue_before] = before.get((r.month_end, r.overdue_before), 0) + r.loans
    last = max(r.month_end for r in rows)
    assert {k: n for k, n in after.items() if k[1] and k[0] <= last} == {k: n for k, n in before.items() if k[1]}


def _instalments(spark, rows):
    filled = [(loan, no, due, Decimal(100), paid, None, Decimal(0), None) for loan, no, due, paid in rows]
    return spark.createDataFrame(filled, SCHEMAS["loan_instalments"])


def test_spending_counts_from_the_day_after_due_to_the_day_of_payment(spark):
    day = dt.date(2026, 1, 10)
    owed = _instalments(spark, [(1, 1, day, day + dt.timedelta(days=2)), (2, 1, day, day)])
    loans = spark.createDataFrame([(1, 7, 1, None, day), (2, 8, 1, None, day)], SCHEMAS["loan_requests"])
    cards = spark.createDataFrame([(70, 7, day, "A"), (80, 8, day, "A")], SCHEMAS["cards"])
    at = [dt.datetime(2026, 1, d, 23, 59) for d in (10, 11, 12, 13)]
    feed = [(card, n, t, 101, None, None, None, t) for card in (70, 80) for n, t in enumerate(at)]
    out = arrears.card_spending_in_arrears(spark.createDataFrame(feed, SCHEMAS["card_txns"]), cards, loans, owed).collect()
    assert [tuple(r) for r in out] == [(7, 2, Decimal(0), at[1], Decimal(100))]


def test_days_of_spending_and_debt_are_sorted_and_not_held_in_a_table(spark, sf_dir, capsys):
    arrears.run_card_spending_in_arrears(spark, sf_dir).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not re.search(r"keys=\[person_id#\w+, at#", plan)


def _log_loss(rows, share):
    eps = 1e-12
    return rows.agg(F.avg(-F.ln(F.greatest(F.when(F.col("late"), share).otherwise(1 - share), F.lit(eps))))).first()[0]


def test_late_scores_are_no_worse_than_the_share_of_the_credit_type(spark, small_dir, sf_dir):
    t, day = Tables(spark, sf_dir), dt.date(2026, 1, 1)
    scores = arrears.late_instalment_scores(t.loan_instalments, t.loan_requests, day)
    rows = t.loan_instalments.distinct().join(t.loan_requests.select("loan_no", "credit_type"), "loan_no", "left")
    rows = rows.withColumn("late", F.coalesce(~(F.col("paid_date") <= F.col("due_date")), F.lit(True)))
    shares = rows.where(F.col("due_date") < day).groupBy(F.col("credit_type").alias("type")).agg(F.avg(F.col("late").cast("int")).alias("share"))
    scored = rows.where(F.col("due_date") < dt.date(2026, 4, 1)).join(scores, ["loan_no", "instalment_no"])
    scored = scored.join(shares, F.col("type").eqNullSafe(F.col("credit_type"))).cache()
    assert scored.count() > 100
    assert _log_loss(scored, F.col("late_probability")) <= 1.02 * _log_loss(scored, F.col("share"))


def test_later_payments_change_no_late_score(spark, sf_dir):
    t, day = Tables(spark, sf_dir), dt.date(2026, 1, 1)
    unpaid = t.loan_instalments.withColumn("paid_date", F.when(F.col("paid_date") < day, F.col("paid_date")))
    known, blind = (
        {(r.loan_no, r.instalment_no): r.late_probability for r in arrears.late_instalment_scores(i, t.loan_requests, day).collect()}
        for i in (t.loan_instalments, unpaid)
    )
    assert known == blind and all(0 <= p <= 1 for p in known.values())


def test_late_scores_without_any_past(spark):
    rows = _instalments(spark, [(1, 1, dt.date(2026, 8, 1), None), (1, 1, dt.date(2026, 8, 1), None)])
    none = spark.createDataFrame([], SCHEMAS["loan_requests"])
    assert [r.late_probability for r in arrears.late_instalment_scores(rows, none).collect()] == [0.5]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_all_names_within_the_edits_are_found(spark, most):
    import random

    draw = random.Random(5)
    names = sorted({"".join(draw.choices("AB ", k=draw.randrange(0, 9))).strip() for _ in range(150)})
    wanted, known = names[::2], names[1::2]
    near = name_suggestions._names_within(
        spark.createDataFrame([(n,) for n in wanted], "wanted string"), spark.createDataFrame([(n,) for n in known], "known string"), most
    )
    expected = {(w, k, _edits(w, k)) for w in wanted for k in known if _edits(w, k) <= most}
    assert sorted(map(tuple, near.collect())) == sorted(expected)


def test_clean_names(spark):
    # Names made up for the test, with composed and decomposed accents and odd spaces.
    rows = [("  José  Nuñez\t",), ("jose   Ñuñez",), (" ",), (None,)]
    out = spark.createDataFrame(rows, "n string").select(name_suggestions.clean_name(F.col("n"))).collect()
    assert [r[0] for r in out] == ["JOSE NUNEZ", "JOSE NUNEZ", "", None]


def test_medical_centre_tables_hold_the_accepted_rows(spark, sf_dir, tmp_path):
    store, t = TableStore(spark, str(tmp_path)), Tables(spark, sf_dir)
    rejected = medical_centre.medical_centre_load(t, store)
    lost = {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    rows = {r.table_name: r.rows for r in store.read("load_census").collect()}
    assert rows["paciente"] + lost["paciente"] == t.people.count()
    assert rows["atencion"] + lost["atencion"] == t.medical_visits.count()
    assert rows["pago"] + lost["pago"] == t.medical_visits.where("paid_at IS NOT NULL").count()
    assert store.read("atencion").join(store.read("paciente"), F.col("patient_id") == F.col("person_id"), "left_anti").count() == 0
