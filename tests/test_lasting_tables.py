"""Jobs whose tables last between runs, the requests in sequence, and the group position."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import national_id_key
from ledgerline.plans import cards, clinic, customers, group, loans, loyalty_runs, payroll, register
from ledgerline.sources.store import TableStore, new_run_id
from ledgerline.sources.tables import SCHEMAS, Tables
from ledgerline.streaming import card_points
from tests.compare import assert_same, rows_of
from tests.test_loans import _brute_force_sequence


def test_person_register_continues(spark, duck, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    own = register.PersonRegister(spark, f"{scratch}/register-{new_run_id()}")
    first = register.person_register(t.people, t.staff, own)
    assert_same(first, duck, register.PERSON_REGISTER_SQL)
    before, next_key = rows_of(first.collect()), own.next_key()
    assert rows_of(register.person_register(t.people, t.staff, own).collect()) == before and own.next_key() == next_key
    # made-up ids; a later load and a new session continue after the recorded key
    later = register.PersonRegister(spark, own.persons_path.rsplit("/", 1)[0])
    later.load_without_keys(spark.createDataFrame([(-5,), (-7,), (-5,), (None,)], "run bigint"), "staff")
    added = {r["run"]: r["person_id"] for r in later.persons().where("run < 0").collect()}
    assert added == {-7: next_key, -5: next_key + 1} and later.next_key() == next_key + 2
    with pytest.raises(ValueError, match="nothing loaded"):
        later.load_with_keys(spark.createDataFrame([(next_key, 1)], "person_id bigint, run bigint"), "people")


def test_register_of_nobody_starts_at_one(spark, scratch):
    people = spark.createDataFrame([], SCHEMAS["people"])
    one = spark.createDataFrame([(9, [4, None, 9]), (3, None)], "run bigint, dependant_runs array<bigint>")
    rows = register.person_register(people, one, register.PersonRegister(spark, f"{scratch}/register-{new_run_id()}")).collect()
    assert sorted(map(tuple, rows)) == [(1, 3, "staff"), (2, 9, "staff"), (3, 4, "dependant")]


def test_loyalty_months_in_one_go_or_one_by_one(spark, duck, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    whole = loyalty_runs.run_months(t, TableStore(spark, f"{scratch}/months-{new_run_id()}"))
    assert_same(whole, duck, loyalty_runs.LOYALTY_REWARD_MONTHLY_RUNS_SQL)
    wanted = rows_of(whole.collect())
    months = [r[0] for r in t.service_requests.where("kind = 'loyalty'").select(F.trunc("received_at", "MM").alias("m")).distinct().orderBy("m").collect()]
    root = f"{scratch}/months-{new_run_id()}"
    for month in [*months[:: len(months) // 4], months[-1], months[-1]]:  # each run in a store of its own, the last one twice
        table = loyalty_runs.run_months(t, TableStore(spark, root), through=month)
    assert rows_of(table.collect()) == wanted
    assert TableStore(spark, root).read(loyalty_runs.REJECT_TABLE).where("status = 'ok'").count() == 0
    with pytest.raises(ValueError, match="in order"):
        loyalty_runs.run_months(t, TableStore(spark, root), through=months[0])


def test_requests_in_sequence_match_a_replay(spark, small_dir):
    t = Tables(spark, small_dir)
    feeds = t.deferral_requests, t.loan_requests, t.loan_instalments
    got = loans.instalments_in_sequence(*feeds)
    requests = t.deferral_requests.withColumn("kind", F.lit("deferral")).collect()
    wanted = _brute_force_sequence(requests, t.loan_requests.collect(), t.loan_instalments.collect())
    assert rows_of(got.drop("added_by", "waived_by").collect()) == rows_of(wanted)
    assert "Python" not in got._jdf.queryExecution().toString() and "Pandas" not in got._jdf.queryExecution().toString()
    n = {r["request_id"]: r["n"] for r in loans.sequence_outcomes(*feeds, dt.date(2026, 7, 1)).where("reason IS NULL").collect()}
    added, waived = defaultdict(int), []
    for r in got.collect():
        if r["added_by"] is not None:
            added[r["added_by"]] += 1
        if r["waived_by"] is not None:
            waived.append(r["waived_by"])
            assert r["waived_by"] != r["added_by"] and r["balance"] == 0 and r["paid_date"] == r["due_date"]
    assert added == n and waived and len(set(waived)) == len(waived)


def test_every_spelling_of_an_id_is_one(spark):
    ids = ["12.345.678-K", "012345678-K", "12345678k", " 12345678 - k"]
    rows = spark.createDataFrame([(x,) for x in ids], "id string").select(national_id_key("id")).distinct().collect()
    assert [r[0] for r in rows] == ["12345678K"]


def test_group_position(spark, duck, sf_dir):
    assert_same(group.run_customer_group_position(spark, sf_dir), duck, group.CUSTOMER_GROUP_POSITION_SQL)


def test_people_who_share_an_id_each_get_its_invoices(spark):
    # made-up customers
    tables = {name: spark.createDataFrame([], ddl) for name, ddl in SCHEMAS.items()}
    fill = lambda name, rows: tables[name].sparkSession.createDataFrame(
        [tuple(r.get(c) for c in tables[name].columns) for r in rows], SCHEMAS[name]
    )
    people = fill("people", [dict(person_id=1, run=5, dv="k"), dict(person_id=2, run=5, dv="K"), dict(person_id=3, run=6, dv="1")])
    invoices = fill("invoices", [dict(doc_no=1, customer_rut="00.5-K", net_amount=Decimal(7)), dict(doc_no=2, customer_rut="5k"), dict(doc_no=3, net_amount=Decimal(1))])
    rest = [tables[x] for x in ("cards", "card_txns", "loan_requests", "loan_instalments", "medical_visits")]
    rows = {r[0]: tuple(r[1:3]) for r in group.customer_group_position(people, invoices, *rest).collect()}
    assert rows == {1: (2, 7), 2: (2, 7), 3: (0, 0)}


def files_under(path):
    return {os.path.join(top, name) for top, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_stream_stops_and_resumes_between_days(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    arrivals, root = f"{scratch}/arrivals-{new_run_id()}", f"{scratch}/stream-{new_run_id()}"
    day = F.to_date("ingested_at")
    for low, high in (("2000-01-01", "2025-11-05"), ("2025-11-05", "2026-05-20"), ("2026-05-20", "2100-01-01")):
        card_points.write_arrivals(t.card_txns.where((day >= low) & (day < high)), arrivals)
        detail = card_points.card_points_streaming(spark, arrivals, t, root)
    assert rows_of(detail.collect()) == rows_of(cards.card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes).collect())
    back = card_points.read_arrivals(spark, arrivals)
    assert rows_of(back.drop("arrival_date").collect()) == rows_of(t.card_txns.collect())
    assert back.where(day != F.col("arrival_date")).count() == 0

    # One redelivered transaction with another amount touches one part alone.
    before = files_under(f"{root}/detail")
    again = t.card_txns.where("txn_at >= '2026-01-01'").limit(1).withColumns({"ingested_at": F.lit("2099-01-01").cast("timestamp_ntz"), "amount": F.lit(7)})
    card_points.write_arrivals(again, arrivals)
    card_points.card_points_streaming(spark, arrivals, t, root)
    after = files_under(f"{root}/detail")
    assert before < after and len({os.path.dirname(f) for f in after - before}) == 1


def test_arrivals_hold_the_whole_feed(spark, duck, sf_dir):
    assert_same(card_points.run_card_arrivals(spark, sf_dir), duck, card_points.CARD_ARRIVALS_SQL)


def test_each_statement_day_is_stored_alone(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    path = f"{scratch}/payroll-{new_run_id()}"
    days = [dt.date(2026, 6, 1), dt.date(2026, 7, 1)]
    first, second = (payroll.payroll_load(t.staff, t.ref_codes, day) for day in days)
    payroll.store_payroll(first, path)
    before = files_under(path)
    payroll.store_payroll(second, path)
    payroll.store_payroll(second.where("staff_id % 2 = 0"), path)  # a rerun with other staff
    assert before < files_under(path)
    wanted = rows_of(first.collect()) + rows_of(second.where("staff_id % 2 = 0").collect())
    assert rows_of(payroll.stored_payroll(spark, path).collect()) == wanted


def test_domain_of_an_address_that_ends_at_the_sign(spark):
    # made-up addresses
    emails = {1: "x@", 2: "none", 3: None, 4: "a@b.cl"}
    one = dict.fromkeys([f.split()[0] for f in SCHEMAS["people"].split(", ")]) | {"state": "A", "credit_limit": Decimal(5)}
    people = spark.createDataFrame([tuple((one | {"person_id": i, "email": e}).values()) for i, e in emails.items()], SCHEMAS["people"])
    rows = customers.customer_credit_risk(people, spark.createDataFrame([], SCHEMAS["ref_codes"])).collect()
    assert {r["person_id"]: r["domain"] for r in rows} == {1: None, 2: "Sin dominio", 3: "Sin dominio", 4: "b.cl"}


@pytest.mark.parametrize("run, sql", [(clinic.run_application_emails, clinic.APPLICATION_EMAILS_SQL), (clinic.run_assignment_report, clinic.ASSIGNMENT_REPORT_SQL)])
def test_clinic_reports_match_duckdb(spark, duck, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck, sql)


def test_one_digit_of_a_card_number_tells_rows_apart():
    assert rows_of([(4000123412341234, Decimal("5.00"))]) == rows_of([(Decimal(4000123412341234), 5.0)])
    assert rows_of([(4000123412341234,)]) != rows_of([(4000123412341235,)])


def test_a_repeated_dimension_key_publishes_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/refresh-{new_run_id()}")
    rows, twice = spark.range(3), spark.createDataFrame([(1,), (1,)], "card_no bigint")
    for joined in ([(twice, "card_no")], None):
        with pytest.raises(ValueError, match="repeated keys"):
            cards.refresh_table(store, "t", rows.union(rows), ["id"], joined=joined)
    assert store.current_path("t") is None
    assert cards.refresh_table(store, "t", rows, ["id"], joined=[(twice.distinct(), "card_no")]).count() == 3
