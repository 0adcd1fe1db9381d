"""Clinic jobs: late-payment fines and the assignment of physicians to
public-health destinations, rebuilt together by the clinic batch."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import (
    DEFAULT_AS_OF,
    days_rounded,
    in_previous_year,
    years_truncated,
)
from ledgerline.functions.numbers import round_whole
from ledgerline.functions.schema import conform
from ledgerline.functions.text import char_from_end, ellipsis, fit, join_words, rut_text
from ledgerline.operators.lookup import with_label
from ledgerline.plans.cards import control_totals, refresh_table
from ledgerline.plans.payroll import export_fixed_width
from ledgerline.sources.store import TableStore, job_store, lasting_store, new_run_id
from ledgerline.sources.tables import Tables

log = logging.getLogger(__name__)

# Daily fine in pesos by specialty label; any other specialty pays the default.
DAILY_RATES = {
    1200: ("Cirugía General", "Dermatología"),
    1300: ("Ortopedia y Traumatología",),
    1700: ("Inmunología", "Otorrinolaringología"),
    1900: ("Fisiatría", "Medicina Interna"),
    1100: ("Medicina General",),
    2000: ("Psiquiatría Adultos",),
    2300: ("Cirugía Digestiva", "Reumatología"),
}
DEFAULT_DAILY_RATE = 1000
# Age discounts: (lowest age, discount), the highest reached applies.
AGE_DISCOUNTS = ((65, "0.15"), (75, "0.20"), (85, "0.25"))

FINE_COLUMNS = (
    "visit_id bigint, patient_id bigint, run bigint, dv string, due_on date, "
    "paid_at timestamp_ntz, days_late bigint, specialty string, fine bigint"
)


def daily_rate(specialty: Column) -> Column:
    rate = F.lit(DEFAULT_DAILY_RATE)
    for amount, labels in DAILY_RATES.items():
        rate = F.when(specialty.isin(*labels), F.lit(amount)).otherwise(rate)
    return rate


def age_discount(age: Column) -> Column:
    discount = F.lit(0).cast("decimal(3,2)")
    for lowest, pct in AGE_DISCOUNTS:
        discount = F.when(age >= lowest, F.lit(pct).cast("decimal(3,2)")).otherwise(discount)
    return F.coalesce(discount, F.lit(0).cast("decimal(3,2)"))


def late_payment_fines(
    visits: DataFrame, people: DataFrame, ref: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Fines on last year's payments made at least one (rounded) day late."""
    paid = visits.where(in_previous_year("paid_at", as_of, timestamp=True)).select(
        "visit_id", "patient_id", "specialty_code", "due_on", "paid_at",
        days_rounded("paid_at", "due_on").alias("days_late"),
    ).where(F.col("days_late") >= 1)
    patients = people.select(F.col("person_id").alias("patient_id"), "run", "dv", "birth_date")
    rows = paid.join(patients, "patient_id", "inner")
    rows = with_label(rows, ref, "specialty", "specialty_code", "specialty")
    age = years_truncated("paid_at", "birth_date")
    fine = F.col("days_late") * daily_rate(F.col("specialty")) * (F.lit(1) - age_discount(age))
    return conform(rows.withColumn("fine", round_whole(fine)), FINE_COLUMNS)


def late_payment_fine_totals(fines: DataFrame) -> DataFrame:
    out = fines.agg(
        F.count(F.lit(1)).alias("fines"), F.coalesce(F.sum("fine"), F.lit(0)).alias("fine_total")
    )
    return conform(out, "fines bigint, fine_total bigint")


_RATE_CASES = "\n".join(
    f"            WHEN s.label IN ({', '.join(repr(x) for x in labels)}) THEN {amount}"
    for amount, labels in DAILY_RATES.items()
)
_DAYS = (
    "(date_diff('day', v.due_on, CAST(v.paid_at AS DATE)) + "
    "CASE WHEN extract(epoch FROM (v.paid_at - CAST(CAST(v.paid_at AS DATE) AS TIMESTAMP))) >= 43200 THEN 1 ELSE 0 END)"
)
_AGE = (
    "trunc((date_diff('month', p.birth_date, CAST(v.paid_at AS DATE)) - CASE WHEN day(CAST(v.paid_at AS DATE)) < day(p.birth_date) "
    "AND NOT (CAST(v.paid_at AS DATE) = last_day(CAST(v.paid_at AS DATE)) AND p.birth_date = last_day(p.birth_date)) THEN 1 ELSE 0 END) / 12)"
)
LATE_PAYMENT_FINES_SQL = f"""
SELECT v.visit_id, v.patient_id, p.run, p.dv, v.due_on, v.paid_at, {_DAYS} AS days_late, s.label AS specialty,
       CAST(round({_DAYS} * CASE
{_RATE_CASES}
            ELSE 1000 END * (1 - CASE WHEN {_AGE} >= 85 THEN 0.25 WHEN {_AGE} >= 75 THEN 0.20
                                     WHEN {_AGE} >= 65 THEN 0.15 ELSE 0 END), 0) AS BIGINT) AS fine
FROM medical_visits v
JOIN people p ON p.person_id = v.patient_id
LEFT JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'specialty') s ON s.code = v.specialty_code
WHERE v.paid_at >= TIMESTAMP '2025-01-01' AND v.paid_at < TIMESTAMP '2026-01-01' AND {_DAYS} >= 1
"""

# Destinations of the physician assignment.
SAPU = "Servicio de Atención Primaria de Urgencia (SAPU)"
HOSPITALS = "Hospitales del área de la Salud Pública"
CESFAM = "Centros de Salud Familiar (CESFAM)"
UNRECOGNISED = "Por determinar - Unidad no reconocida"
FEW_VISITS = 3
# Unit rules in order, first match wins: (words in the unit, destination);
# None sends few-visit physicians to SAPU and the rest to hospitals.
UNIT_RULES = (
    (("ADULTO", "AMBULATORIA"), SAPU),
    (("URGENCIA",), None),
    (("CARDIOLOGÍA", "ONCOLÓGICA"), HOSPITALS),
    (("CIRUGÍA",), None),
    (("CRÍTICO",), HOSPITALS),
    (("PSIQUIATRÍA", "SALUD MENTAL"), CESFAM),
    (("TRAUMATOLOGÍA",), None),
)
DEFAULT_EMAIL_DOMAIN = "@saludpublica.example"

ASSIGNMENT_COLUMNS = "staff_id bigint, unit string, run_text string, visits bigint, destination string"


def destination_for(unit: Column, visits: Column) -> Column:
    by_visits = F.when(visits <= FEW_VISITS, F.lit(SAPU)).otherwise(F.lit(HOSPITALS))
    rule = None
    for words, dest in UNIT_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | unit.contains(w)
        value = by_visits if dest is None else F.lit(dest)
        rule = F.when(cond, value) if rule is None else rule.when(cond, value)
    return rule.otherwise(F.lit(UNRECOGNISED))


def physicians_with_visits(
    staff: DataFrame, visits: DataFrame, ref: DataFrame, as_of: dt.date
) -> DataFrame:
    physicians = with_label(staff, ref, "unit", "unit_code", "unit_label", how="inner")
    counts = (
        visits.where(in_previous_year("visited_at", as_of, timestamp=True))
        .groupBy(F.col("physician_id").alias("staff_id"))
        .agg(F.count(F.lit(1)).alias("__visits"))
    )
    return physicians.join(counts, "staff_id", "left").withColumn(
        "visits", F.coalesce("__visits", F.lit(0)).cast("bigint")
    )


def physician_assignment(
    staff: DataFrame, visits: DataFrame, ref: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Physicians with fewer visits last year than the busiest one, each sent
    to a destination by the words of their unit."""
    rows = physicians_with_visits(staff, visits, ref, as_of)
    busiest = rows.select(F.max("visits")).scalar()
    unit = F.upper(F.trim("unit_label"))
    out = rows.where(F.col("visits") < busiest).select(
        "staff_id",
        "surname",
        "run",
        "unit_label",
        unit.alias("unit"),
        rut_text().alias("run_text"),
        "visits",
        destination_for(unit, F.col("visits")).alias("destination"),
    )
    return out


def institutional_email(domain: str = DEFAULT_EMAIL_DOMAIN) -> Column:
    """Lower-cased first 2 letters of the trimmed unit, the third- and
    second-last letters of the surname (the whole of a 2-letter surname, a
    shorter one plus 'x'), the last 3 digits of the run, and the domain,
    cut to 25 characters."""
    surname = F.coalesce(F.col("surname"), F.lit(""))
    n = F.length(surname)
    part = (
        F.when(n > 2, F.concat(char_from_end(surname, 3), char_from_end(surname, 2)))
        .when(n == 2, surname)
        .otherwise(F.concat(surname, F.lit("x")))
    )
    run_text = F.col("run").cast("string")
    local = F.concat_ws("", F.lower(F.substring(F.trim("unit_label"), 1, 2)), F.lower(part), F.substring(run_text, -3, 3))
    return F.substring(F.concat(local, F.lit(domain)), 1, 25)


def physician_institutional_email(assignment: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    return conform(assignment.withColumn("email", institutional_email(domain)), "staff_id bigint, email string")


def application_emails(applications: DataFrame, ref: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """The institutional address of each physician who applies to a known unit. A run
    of fewer than 3 digits adds none to it."""
    rows = with_label(applications, ref, "unit", "unit_code", "unit_label", how="inner")
    rows = rows.withColumn("run", F.when(F.col("run") >= 100, F.col("run")))
    return conform(rows.withColumn("email", institutional_email(domain)), "application_id bigint, email string")


def assignment_report(assignment: DataFrame, staff: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """The printed list of assignments: one line of aligned fields per physician, in
    order of unit and national id. Long destinations end in an ellipsis."""
    names = ("first_name", "middle_name", "surname", "second_surname")
    named = staff.select("staff_id", join_words(*names).alias("full_name"))
    rows = assignment.withColumn("email", institutional_email(domain)).join(named, "staff_id")
    # Fields that are cut one short of their width stay apart from the next one.
    cut = lambda c, width: fit(F.substring(c, 1, width - 1), width, right=True)
    line = join_words(
        cut("unit", 25), fit("run_text", 15, right=True), cut("full_name", 35), cut("email", 25),
        fit(F.col("visits").cast("string"), 8, right=True), ellipsis("destination", 30),
    )
    return conform(rows.withColumn("line", line).orderBy("unit", "run_text"), "staff_id bigint, line string")


def assignment_distribution(assignment: DataFrame) -> DataFrame:
    out = (
        assignment.groupBy("destination")
        .agg(F.count(F.lit(1)).alias("physicians"))
        .orderBy(F.col("physicians").desc(), F.col("destination").asc())
    )
    return conform(out, "destination string, physicians bigint")


_VISITS = """(SELECT s.staff_id, s.surname, s.run, s.dv, u.label AS unit_label, coalesce(c.n, 0) AS visits
  FROM staff s
  JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'unit') u ON u.code = s.unit_code
  LEFT JOIN (SELECT physician_id, count(*) AS n FROM medical_visits
             WHERE visited_at >= TIMESTAMP '2025-01-01' AND visited_at < TIMESTAMP '2026-01-01'
             GROUP BY physician_id) c ON c.physician_id = s.staff_id)"""
_UNIT = "upper(trim(unit_label))"
PHYSICIAN_ASSIGNMENT_SQL = f"""
SELECT staff_id, {_UNIT} AS unit, coalesce(CAST(run AS VARCHAR), '') || '-' || coalesce(dv, '') AS run_text, visits,
  CASE WHEN contains({_UNIT}, 'ADULTO') OR contains({_UNIT}, 'AMBULATORIA') THEN '{SAPU}'
       WHEN contains({_UNIT}, 'URGENCIA') THEN CASE WHEN visits <= 3 THEN '{SAPU}' ELSE '{HOSPITALS}' END
       WHEN contains({_UNIT}, 'CARDIOLOGÍA') OR contains({_UNIT}, 'ONCOLÓGICA') THEN '{HOSPITALS}'
       WHEN contains({_UNIT}, 'CIRUGÍA') THEN CASE WHEN visits <= 3 THEN '{SAPU}' ELSE '{HOSPITALS}' END
       WHEN contains({_UNIT}, 'CRÍTICO') THEN '{HOSPITALS}'
       WHEN contains({_UNIT}, 'PSIQUIATRÍA') OR contains({_UNIT}, 'SALUD MENTAL') THEN '{CESFAM}'
       WHEN contains({_UNIT}, 'TRAUMATOLOGÍA') THEN CASE WHEN visits <= 3 THEN '{SAPU}' ELSE '{HOSPITALS}' END
       ELSE '{UNRECOGNISED}' END AS destination
FROM {_VISITS} v
WHERE visits < (SELECT max(visits) FROM {_VISITS} w)
"""


def clinic_batch_run(
    tables: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF, domain: str = DEFAULT_EMAIL_DOMAIN
) -> DataFrame:
    """Rebuilds fines, assignments (with e-mails) and their distribution; the
    three are published together only after the checks pass."""
    run_id = new_run_id()
    fines = late_payment_fines(tables.medical_visits, tables.people, tables.ref_codes, as_of)
    assignment = physician_assignment(tables.staff, tables.medical_visits, tables.ref_codes, as_of)
    assignment = conform(
        assignment.withColumn("email", institutional_email(domain)), ASSIGNMENT_COLUMNS + ", email string"
    )
    fines_path = store.write(fines, "late_payment_fines", run_id)
    assign_path = store.write(assignment, "physician_assignment", run_id)
    fines_w, assign_w = store.read_version(fines_path), store.read_version(assign_path)
    dist_path = store.write(assignment_distribution(assign_w), "assignment_distribution", run_id)
    dist_w = store.read_version(dist_path)

    totals = fines_w.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("fine"), F.lit(0)).alias("total"),
        F.count_if(F.col("fine") < 0).alias("negative"),
    ).first()
    assigned = assign_w.count()
    distributed = dist_w.agg(F.coalesce(F.sum("physicians"), F.lit(0))).first()[0]
    problems = []
    if totals["negative"]:
        problems.append(f"{totals['negative']} negative fines")
    if distributed != assigned:
        problems.append(f"distribution counts {distributed} physicians, assignment has {assigned}")
    if problems:
        raise ValueError("clinic checks failed, nothing published: " + "; ".join(problems))
    store.publish(
        {"late_payment_fines": fines_path, "physician_assignment": assign_path, "assignment_distribution": dist_path},
        run_id,
    )
    log.info("late-payment fines: %s rows, total %s", totals["n"], totals["total"])
    return control_totals(
        {
            "late_payment_fines": (fines_w, F.col("fine")),
            "physician_assignment": (assign_w, F.col("visits")),
            "assignment_distribution": (dist_w, F.col("physicians")),
        }
    )


def run_late_payment_fines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    fines = late_payment_fines(t.medical_visits, t.people, t.ref_codes)
    return refresh_table(lasting_store(spark, "late_payment_fines", base_dir), "late_payment_fines", fines, ["visit_id"])


def run_late_payment_fine_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return late_payment_fine_totals(late_payment_fines(t.medical_visits, t.people, t.ref_codes))


def run_physician_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = conform(physician_assignment(t.staff, t.medical_visits, t.ref_codes), ASSIGNMENT_COLUMNS)
    return refresh_table(lasting_store(spark, "physician_assignment", base_dir), "physician_assignment", out, ["staff_id"])


def run_physician_institutional_email(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return physician_institutional_email(physician_assignment(t.staff, t.medical_visits, t.ref_codes))


def run_application_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return application_emails(t.physician_applications, t.ref_codes)


def run_assignment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the report as text files, in its order, and returns its lines."""
    t = Tables(spark, base_dir)
    report = assignment_report(physician_assignment(t.staff, t.medical_visits, t.ref_codes), t.staff)
    export_fixed_width(report, f"{job_store(spark, 'assignment_report').root}/lines")
    return report


def run_assignment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return assignment_distribution(physician_assignment(t.staff, t.medical_visits, t.ref_codes))


def run_clinic_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinic_batch_run(Tables(spark, base_dir), job_store(spark, "clinic_batch_run"))


LATE_PAYMENT_FINE_TOTALS_SQL = f"""
SELECT count(*) AS fines, CAST(coalesce(sum(fine), 0) AS BIGINT) AS fine_total FROM ({LATE_PAYMENT_FINES_SQL}) f
"""

ASSIGNMENT_DISTRIBUTION_SQL = f"""
SELECT destination, count(*) AS physicians FROM ({PHYSICIAN_ASSIGNMENT_SQL}) a GROUP BY destination
"""

PHYSICIAN_INSTITUTIONAL_EMAIL_SQL = f"""
SELECT staff_id,
       substr(lower(substr(trim(unit_label), 1, 2))
              || lower(CASE WHEN length(surname) > 2 THEN substr(surname, length(surname) - 2, 2)
                            WHEN length(surname) = 2 THEN surname ELSE coalesce(surname, '') || 'x' END)
              || coalesce(right(CAST(run AS VARCHAR), 3), '') || '{DEFAULT_EMAIL_DOMAIN}', 1, 25) AS email
FROM {_VISITS} v
WHERE visits < (SELECT max(visits) FROM {_VISITS} w)
"""

APPLICATION_EMAILS_SQL = f"""
SELECT application_id,
       substr(lower(substr(trim(u.label), 1, 2))
              || lower(CASE WHEN length(surname) > 2 THEN substr(surname, length(surname) - 2, 2)
                            WHEN length(surname) = 2 THEN surname ELSE coalesce(surname, '') || 'x' END)
              || CASE WHEN run >= 100 THEN right(CAST(run AS VARCHAR), 3) ELSE '' END || '{DEFAULT_EMAIL_DOMAIN}', 1, 25) AS email
FROM physician_applications a
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'unit') u ON u.code = a.unit_code
"""

ASSIGNMENT_REPORT_SQL = f"""
SELECT staff_id,
       rpad(substr(unit, 1, 24), 25, ' ') || ' ' || rpad(run_text, 15, ' ') || ' '
       || rpad(substr(coalesce(first_name, '') || ' ' || coalesce(middle_name, '') || ' ' || coalesce(surname, '') || ' '
                      || coalesce(second_surname, ''), 1, 34), 35, ' ') || ' '
       || rpad(substr(email, 1, 24), 25, ' ') || ' ' || rpad(CAST(visits AS VARCHAR), 8, ' ') || ' '
       || CASE WHEN length(destination) > 30 THEN substr(destination, 1, 30) || '...' ELSE destination END AS line
FROM ({PHYSICIAN_ASSIGNMENT_SQL}) a JOIN ({PHYSICIAN_INSTITUTIONAL_EMAIL_SQL}) e USING (staff_id) JOIN staff USING (staff_id)
"""
