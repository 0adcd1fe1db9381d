import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loans
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same, rows_of

CASES = [
    (loans.run_loyalty_request_match, loans.LOYALTY_REQUEST_MATCH_SQL),
    (loans.run_instalment_deferral_rejects, loans.INSTALMENT_DEFERRAL_REJECTS_SQL),
    (loans.run_instalment_statement, loans.INSTALMENT_STATEMENT_SQL),
    (loans.run_instalment_statement_totals, loans.INSTALMENT_STATEMENT_TOTALS_SQL),
    (loans.run_last_instalment_per_loan, loans.LAST_INSTALMENT_PER_LOAN_SQL),
    (loans.run_customer_loan_activity, loans.CUSTOMER_LOAN_ACTIVITY_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck, sql)


def test_loyalty_upsert_is_idempotent(spark, duck, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    store = TableStore(spark, f"{scratch}/loyalty")
    first = loans.loan_loyalty_upsert(t, store)
    assert_same(first, duck, loans.LOAN_LOYALTY_UPSERT_SQL)
    again = loans.loan_loyalty_upsert(t, store)
    assert rows_of(again.collect()) == rows_of(first.collect())
    rejects = store.read(loans.LOYALTY_REJECT_TABLE)
    assert rejects.where(F.col("status") == "ok").count() == 0


def test_deferral_matches_duckdb(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    df = loans.instalment_deferral(t.service_requests, t.loan_requests, t.loan_instalments)
    assert_same(df, duck, loans.INSTALMENT_DEFERRAL_SQL)


def test_sequence_equals_batch_without_repeated_loans(spark, sf_dir):
    t = Tables(spark, sf_dir)
    reqs = t.service_requests
    dup = reqs.where(F.col("kind") == "deferral").groupBy("loan_no").count().where("count > 1")
    single = reqs.join(dup.select("loan_no"), "loan_no", "left_anti")
    seq = loans.deferral_requests_in_sequence(single, t.loan_requests, t.loan_instalments)
    batch = loans.instalment_deferral(single, t.loan_requests, t.loan_instalments)
    assert rows_of(seq.collect()) == rows_of(batch.collect())


def loan_fixture(spark):
    # Made-up loans and requests for the deferral rules.
    loans_rows = [
        (1, 10, 1, Decimal("100.00"), dt.date(2025, 3, 1)),   # mortgage of person 10
        (2, 10, 2, Decimal("50.00"), dt.date(2025, 4, 1)),    # consumer, also last year
        (3, 11, 3, Decimal("70.00"), dt.date(2020, 1, 1)),    # car
        (4, 11, 9, Decimal("70.00"), dt.date(2020, 1, 1)),    # unknown type
        (5, 11, 2, Decimal("70.00"), dt.date(2020, 1, 1)),    # no instalments
    ]
    inst = [
        (1, 1, dt.date(2026, 1, 31), Decimal("10.00000"), None, None, Decimal("10.00000"), None),
        (1, 2, dt.date(2026, 2, 28), Decimal("10.00000"), None, None, Decimal("10.00000"), None),
        (1, 2, dt.date(2026, 2, 28), Decimal("10.00000"), None, None, Decimal("10.00000"), None),
        (3, 1, dt.date(2026, 1, 30), Decimal("33.33333"), None, None, Decimal("33.33333"), None),
        (4, 1, dt.date(2026, 1, 30), Decimal("1.00000"), None, None, Decimal("1.00000"), None),
    ]
    ts = dt.datetime(2026, 6, 1)
    reqs = [
        (100, "deferral", ts, None, 10, 1, 2),
        (101, "deferral", ts, None, 11, 3, 1),
        (102, "deferral", ts, None, 10, 3, 1),     # not the owner
        (103, "deferral", ts, None, 11, 4, 1),     # unknown type
        (104, "deferral", ts, None, 11, 5, 1),     # no instalments
        (105, "deferral", ts, None, 11, 3, None),  # null count fails the type test
        (106, "loyalty", ts, "X", None, None, None),
    ]
    return (
        spark.createDataFrame(reqs, SCHEMAS["service_requests"]),
        spark.createDataFrame(loans_rows, SCHEMAS["loan_requests"]),
        spark.createDataFrame(inst, SCHEMAS["loan_instalments"]),
    )


def test_deferral_rules(spark):
    reqs, loan_rows, inst = loan_fixture(spark)
    rejects = {r.request_id: r.reason for r in loans.instalment_deferral_rejects(reqs, loan_rows, inst).collect()}
    # 101 and 102 and 105 name loan 3: all are duplicates.
    assert rejects == {101: "duplicate", 102: "duplicate", 105: "duplicate", 103: "-20005", 104: "no_instalments"}
    out = {(r.loan_no, r.instalment_no): r for r in loans.instalment_deferral(reqs, loan_rows, inst).collect()}
    # Person 10 borrowed twice last year: instalment 2 of loan 1 is waived.
    assert out[(1, 2)].paid_date == dt.date(2026, 2, 28) and out[(1, 2)].balance == 0 and out[(1, 2)].pay_method == 2
    assert out[(1, 3)].due_date == dt.date(2026, 3, 31) and out[(1, 4)].due_date == dt.date(2026, 4, 30)
    assert out[(1, 3)].value == Decimal("10.05000") and out[(1, 3)].paid_date is None
    assert len(out) == 6


def test_sequence_second_request_starts_from_the_first(spark):
    reqs, loan_rows, inst = loan_fixture(spark)
    ts = dt.datetime(2026, 6, 1)
    seq_reqs = spark.createDataFrame(
        [(201, "deferral", ts, None, 11, 3, 1), (202, "deferral", ts + dt.timedelta(hours=1), None, 11, 3, 1)],
        SCHEMAS["service_requests"],
    )
    out = {(r.loan_no, r.instalment_no): r for r in loans.deferral_requests_in_sequence(seq_reqs, loan_rows, inst).collect()}
    # Jan 30 + 1 month is Feb 28 (a month end), so the second deferral lands on Mar 31.
    assert out[(3, 2)].due_date == dt.date(2026, 2, 28)
    assert out[(3, 3)].due_date == dt.date(2026, 3, 31)
    assert out[(3, 2)].value == Decimal("34.00000") and out[(3, 3)].value == Decimal("34.68000")


def test_loan_batch_run(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    out = loans.loan_batch_run(t, TableStore(spark, f"{scratch}/loan-batch"))
    got = {(r.kind, r.status): r.requests for r in out.collect()}
    n = t.service_requests.where(F.col("kind").isin("loyalty", "deferral")).count()
    assert sum(got.values()) == n
    assert ("deferral", "accepted") in got and ("loyalty", "accepted") in got


def test_loan_batch_publishes_nothing_when_the_deferral_fails(spark, sf_dir, scratch, monkeypatch):
    def fail(*_):
        raise ValueError("made up for the test")

    store = TableStore(spark, f"{scratch}/loan-batch-failed")
    monkeypatch.setattr(loans, "instalment_deferral", fail)
    with pytest.raises(ValueError, match="made up"):
        loans.loan_batch_run(Tables(spark, sf_dir), store)
    assert store.current_path(loans.REWARD_TABLE) is None


def _brute_force_sequence(reqs, loan_rows, inst, as_of=dt.date(2026, 7, 1)):
    """Replays deferral requests one by one in plain Python."""
    import calendar

    def add_months(d, n):
        m = d.month - 1 + n
        y, m = d.year + m // 12, m % 12 + 1
        last = calendar.monthrange(y, m)[1]
        return dt.date(y, m, last) if d.day == calendar.monthrange(d.year, d.month)[1] else dt.date(y, m, min(d.day, last))

    loans_by_no = {r.loan_no: r for r in loan_rows}
    last_year = {}
    for r in loan_rows:
        if r.requested_on and r.requested_on.year == as_of.year - 1:
            last_year[r.person_id] = last_year.get(r.person_id, 0) + 1
    table = {}
    for r in inst:
        table[(r.loan_no, r.instalment_no)] = r.asDict()
    rates = {(1, 1): Decimal("0"), (1, 2): Decimal("0.005"), (2, 1): Decimal("0.01"), (3, 1): Decimal("0.02")}
    deferrals = sorted((r for r in reqs if r.kind == "deferral" and r.loan_no is not None),
                       key=lambda r: (r.received_at, r.request_id))
    for r in deferrals:
        loan = loans_by_no.get(r.loan_no)
        if loan is None or r.person_id is None or loan.person_id != r.person_id:
            continue
        rate = rates.get((loan.credit_type, r.n_instalments))
        if rate is None:
            continue
        mine = [k for k in table if k[0] == r.loan_no]
        if not mine:
            continue
        last_no = max(k[1] for k in mine)
        last_due = max(table[k]["due_date"] for k in mine)
        last = table[(r.loan_no, last_no)]
        if last_year.get(r.person_id, 0) > 1:
            last.update(paid_date=last["due_date"], paid_amount=last["value"], balance=Decimal("0"), pay_method=2)
        grown = (last["value"] * (1 + rate)).quantize(Decimal("0.00001"), rounding="ROUND_HALF_UP")
        for i in range(1, r.n_instalments + 1):
            table[(r.loan_no, last_no + i)] = dict(
                loan_no=r.loan_no, instalment_no=last_no + i, due_date=add_months(last_due, i), value=grown,
                paid_date=None, paid_amount=None, balance=grown, pay_method=None)
    return [tuple(v.values()) for v in table.values()]


def test_sequence_matches_brute_force_replay(spark, sf_dir):
    t = Tables(spark, sf_dir)
    reqs = t.service_requests
    # Give one loan several requests by repeating some requests an hour later.
    repeats = (reqs.where(F.col("kind") == "deferral").orderBy("request_id").limit(40)
               .withColumn("request_id", F.col("request_id") + 1_000_000)
               .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR")))
    all_reqs = spark.createDataFrame(reqs.unionByName(repeats).collect(), SCHEMAS["service_requests"])
    got = loans.deferral_requests_in_sequence(all_reqs, t.loan_requests, t.loan_instalments)
    want = _brute_force_sequence(all_reqs.collect(), t.loan_requests.collect(), t.loan_instalments.collect())
    assert rows_of(got.collect()) == rows_of(want)
