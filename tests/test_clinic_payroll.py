import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import clinic, payroll
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same


def test_fines_match_duckdb(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    assert_same(clinic.late_payment_fines(t.medical_visits, t.people, t.ref_codes), duck, clinic.LATE_PAYMENT_FINES_SQL)


def test_assignment_matches_duckdb(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    out = clinic.physician_assignment(t.staff, t.medical_visits, t.ref_codes)
    assert_same(out.select(*[c.split()[0] for c in clinic.ASSIGNMENT_COLUMNS.split(", ")]), duck,
                clinic.PHYSICIAN_ASSIGNMENT_SQL)


def test_email_matches_duckdb(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    out = clinic.physician_institutional_email(clinic.physician_assignment(t.staff, t.medical_visits, t.ref_codes))
    assert_same(out, duck, clinic.PHYSICIAN_INSTITUTIONAL_EMAIL_SQL)


def test_payroll_matches_duckdb(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    load = payroll.payroll_load(t.staff, t.ref_codes)
    assert_same(load, duck, payroll.PAYROLL_LOAD_SQL)
    assert_same(payroll.payroll_statement(load), duck, payroll.PAYROLL_STATEMENT_SQL)


def test_fine_rules(spark):
    person = dict.fromkeys([f.split()[0] for f in SCHEMAS["people"].split(", ")])
    person.update(person_id=1, run=12345678, dv="5", first_name="a", surname="b", birth_date=dt.date(1955, 6, 30))
    people = spark.createDataFrame([tuple(person.values())], SCHEMAS["people"])
    ref = spark.createDataFrame([("specialty", 1, "Dermatología", None, None, None, None)], SCHEMAS["ref_codes"])
    ts = dt.datetime.fromisoformat
    visits = spark.createDataFrame([
        # 10.5 days late rounds to 11; age 70 at payment: 15% off; 11 x 1200 x 0.85
        (1, 1, 750, 1, ts("2025-03-01 09:00:00"), "general", Decimal("1.00"), dt.date(2025, 3, 31), ts("2025-04-10 12:00:00"), None),
        # under half a day late: no fine
        (2, 1, 750, 1, ts("2025-03-01 09:00:00"), "general", Decimal("1.00"), dt.date(2025, 3, 31), ts("2025-03-31 11:59:59"), None),
        # unknown specialty pays the default rate; paid this year: not fined
        (3, 1, 750, 9, ts("2025-03-01 09:00:00"), "general", Decimal("1.00"), dt.date(2025, 12, 1), ts("2026-01-02 00:00:00"), None),
        (4, 1, 750, 9, ts("2025-03-01 09:00:00"), "general", Decimal("1.00"), dt.date(2025, 12, 1), ts("2025-12-03 00:00:00"), None),
    ], SCHEMAS["medical_visits"])
    out = {r.visit_id: r for r in clinic.late_payment_fines(visits, people, ref).collect()}
    assert set(out) == {1, 4}
    assert out[1].days_late == 11 and out[1].fine == 11220 and out[1].specialty == "Dermatología"
    assert out[4].fine == 2 * 1000 * Decimal("0.85")


def test_destinations_and_email(spark):
    assert clinic.UNIT_RULES[0][1] == clinic.SAPU
    df = spark.createDataFrame(
        [("TRAUMATOLOGÍA ADULTO", 9), ("URGENCIA", 3), ("URGENCIA", 4), ("IMAGENOLOGÍA", 0), ("SALUD MENTAL", 1)],
        "unit string, visits bigint",
    )
    got = [r[0] for r in df.select(clinic.destination_for(F.col("unit"), F.col("visits"))).collect()]
    assert got == [clinic.SAPU, clinic.SAPU, clinic.HOSPITALS, clinic.UNRECOGNISED, clinic.CESFAM]
    people = spark.createDataFrame(
        [("  Imagenología ", "Pérez", 12345678), ("Urgencia", "Li", 1), ("Urgencia", "O", 987)],
        "unit_label string, surname string, run bigint",
    )
    emails = [r[0] for r in people.select(clinic.institutional_email()).collect()]
    assert emails == ["imre678@saludpublica.exam", "urli1@saludpublica.exampl", "urox987@saludpublica.exam"]


def test_clinic_batch_run(spark, sf_dir, scratch):
    store = TableStore(spark, f"{scratch}/clinic")
    out = {r.table_name: r for r in clinic.clinic_batch_run(Tables(spark, sf_dir), store).collect()}
    assert out["assignment_distribution"].value_total == out["physician_assignment"].row_count
    assert store.read("late_payment_fines").count() == out["late_payment_fines"].row_count


def test_payroll_rules_and_export(spark, scratch):
    member = dict.fromkeys([f.split()[0] for f in SCHEMAS["staff"].split(", ")])
    member.update(staff_id=1, run=9, dv="K", first_name="Ana", surname="Paz", base_salary=Decimal("1000000.50"),
                  commission_pct=Decimal("0.50"), contract_type_code=1)
    other = dict(member, staff_id=2, base_salary=Decimal("1000000.00"), commission_pct=None, contract_type_code=2,
                 first_name=None)
    staff = spark.createDataFrame([tuple(member.values()), tuple(other.values())], SCHEMAS["staff"])
    ref = spark.createDataFrame([("contract_type", 1, "Tiempo completo", None, None, None, None),
                                 ("contract_type", 2, "Part time", None, None, None, None)], SCHEMAS["ref_codes"])
    load = {r.staff_id: r for r in payroll.payroll_load(staff, ref).collect()}
    # 1,000,000.50 is above the first bound: 7%; the total rounds once.
    assert load[1].fee_pct == 7 and load[1].commission == 5000 and load[1].fee == 70000
    assert load[1].total_pay == round(Decimal("1000000.50") * Decimal("1.075") + 150000)
    assert load[2].fee_pct == 5 and load[2].commission == 0 and load[2].travel_bonus == 120000
    stmt = payroll.payroll_statement(payroll.payroll_load(staff, ref)).collect()
    assert [r.staff_id for r in stmt] == [1, 2]
    assert stmt[0].commission_pct_text == ".5%" and stmt[1].commission_pct_text is None
    assert stmt[0].salary_text == "$1,000,001"
    lines = payroll.payroll_fixed_width_lines(payroll.payroll_load(staff, ref))
    path = f"{scratch}/lines"
    payroll.export_fixed_width(lines, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    printed = text.splitlines()
    assert len(printed) == 2 and all(len(line) == 76 for line in printed)
    assert printed[1].startswith("9-K         " + " Paz" + " " * 26)
