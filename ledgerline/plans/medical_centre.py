"""Loads the medical centre's linked tables of patients, physicians, visits and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.schema import conform
from ledgerline.operators.lookup import code_list
from ledgerline.operators.quality import union_all, with_reasons
from ledgerline.plans.loans import person_full_name
from ledgerline.sources.store import TableStore, lasting_store, new_run_id
from ledgerline.sources.tables import Tables

REJECT_COLUMNS = "table_name string, source_id bigint, reasons array<string>"
NAME_MAX, ADDRESS_MAX = 100, 200
VISIT_KINDS = ("general", "urgencia", "preventiva")


def _with_known_code(rows: DataFrame, ref: DataFrame, list_name: str, column: str) -> DataFrame:
    """Adds ``<column>_known``: true where the code is in the list, else null."""
    codes = code_list(ref, list_name).select(F.col("code").alias(column), F.lit(True).alias(f"{column}_known"))
    return rows.join(codes, column, "left")


def _unknown(column: str) -> Column:
    return F.col(column).isNotNull() & F.col(f"{column}_known").isNull()


def _with_sharing(rows: DataFrame) -> DataFrame:
    """Adds ``sharing``: how many rows bear the row's national id, null when it has none."""
    rows = rows.withColumn("id_digit", F.upper("dv"))
    ids = rows.where("run IS NOT NULL AND id_digit IS NOT NULL").groupBy("run", "id_digit").agg(F.count(F.lit(1)).alias("sharing"))
    return rows.join(ids.where("sharing > 1"), ["run", "id_digit"], "left")


def checked_patients(people: DataFrame, ref: DataFrame) -> DataFrame:
    """All people as patients, each with the ``reasons`` that keep it out."""
    rows = _with_sharing(_with_known_code(people, ref, "commune", "commune_code")).withColumn("full_name", person_full_name())
    tests = {
        "missing": F.col("birth_date").isNull() | F.col("commune_code").isNull(),
        "unknown_code": _unknown("commune_code"),
        "too_long": (F.length("full_name") > NAME_MAX) | (F.length("address") > ADDRESS_MAX),
        "duplicate": F.col("sharing") > 1,
    }
    return with_reasons(rows, tests).select("person_id", "run", "dv", "full_name", "birth_date", "commune_code", "address", "reasons")


def checked_physicians(staff: DataFrame, ref: DataFrame) -> DataFrame:
    """Staff of the clinic's units as physicians, each with the ``reasons`` that keep it out."""
    units = code_list(ref, "unit").select(F.col("code").alias("unit_code"))
    rows = staff.join(units, "unit_code", "left_semi")
    for list_name, column in (("pension_fund", "pension_code"), ("health", "health_code")):
        rows = _with_known_code(rows, ref, list_name, column)
    rows = _with_sharing(rows).withColumn("full_name", person_full_name())
    tests = {
        "missing": F.col("hire_date").isNull() | F.col("pension_code").isNull() | F.col("health_code").isNull(),
        "unknown_code": _unknown("pension_code") | _unknown("health_code"),
        "too_long": F.length("full_name") > NAME_MAX,
        "duplicate": F.col("sharing") > 1,
    }
    return with_reasons(rows, tests).select(
        "staff_id", "run", "dv", "full_name", "hire_date", "unit_code", "pension_code", "health_code", "reasons"
    )


def checked_visits(visits: DataFrame, patients: DataFrame, physicians: DataFrame) -> DataFrame:
    """All visits, each with the ``reasons`` that keep it out; ``patients`` and
    ``physicians`` are the loaded tables. A visit without one of them passes."""
    loaded_patients = patients.select(F.col("person_id").alias("patient_id"), F.lit(True).alias("patient_id_known"))
    loaded_physicians = physicians.select(F.col("staff_id").alias("physician_id"), F.lit(True).alias("physician_id_known"))
    rows = visits.join(loaded_patients, "patient_id", "left").join(loaded_physicians, "physician_id", "left")
    tests = {
        "bad_kind": ~F.col("kind").isin(*VISIT_KINDS),
        "parent_not_loaded": _unknown("patient_id") | _unknown("physician_id"),
    }
    return with_reasons(rows, tests).select(*visits.columns, "reasons")


def medical_centre_load(tables: Tables, store: TableStore) -> DataFrame:
    """Loads ``paciente``, ``medico``, ``atencion`` and ``pago``, parents first, and returns
    the rejected rows with all their reasons.

    The four tables, ``rejected`` and the row counts in ``load_census`` are published
    together, so readers never see visits without their patients.
    """
    run_id = new_run_id()
    accepted = F.size("reasons") == 0
    paths: dict[str, str] = {}
    rejects: list[DataFrame] = []

    def load(table: str, checked: DataFrame, key: str) -> DataFrame:
        """Stores the checked rows once, splits them by their outcome, and returns the accepted."""
        rows = store.read_version(store.write(checked, f"{table}_checked", run_id))
        rejects.append(rows.where(~accepted).select(F.lit(table).alias("table_name"), F.col(key).alias("source_id"), "reasons"))
        paths[table] = store.write(rows.where(accepted).drop("reasons"), table, run_id)
        return store.read_version(paths[table])

    patients = load("paciente", checked_patients(tables.people, tables.ref_codes), "person_id")
    physicians = load("medico", checked_physicians(tables.staff, tables.ref_codes), "staff_id")
    visit_columns = tables.medical_visits.drop("due_on", "paid_at").columns
    checked = checked_visits(tables.medical_visits, patients, physicians)
    load("atencion", checked.select(*visit_columns, "reasons"), "visit_id")
    refused = F.when(accepted, F.array().cast("array<string>")).otherwise(F.array(F.lit("parent_not_loaded")))
    payments = checked.where(F.col("paid_at").isNotNull()).select("visit_id", "amount", "due_on", "paid_at", refused.alias("reasons"))
    load("pago", payments, "visit_id")

    paths["rejected"] = store.write(union_all(rejects), "rejected", run_id)
    counts = [store.read_version(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows") for table, path in paths.items()]
    paths["load_census"] = store.write(union_all(counts), "load_census", run_id)
    store.publish(paths, run_id)
    return conform(store.read_version(paths["rejected"]), REJECT_COLUMNS)


def _in_list(list_name: str) -> str:
    return f"(SELECT code FROM ref_codes WHERE list_name = '{list_name}')"


_NAME_SQL = "length(coalesce(first_name, '') || ' ' || coalesce(middle_name, '') || ' ' || coalesce(surname, '') || ' ' || coalesce(second_surname, ''))"
_SHARED_SQL = "run IS NOT NULL AND dv IS NOT NULL AND count(*) OVER (PARTITION BY run, upper(dv)) > 1"

MEDICAL_CENTRE_LOAD_SQL = f"""
WITH p AS (SELECT person_id AS id, list_filter([
    CASE WHEN {_SHARED_SQL} THEN 'duplicate' END,
    CASE WHEN birth_date IS NULL OR commune_code IS NULL THEN 'missing' END,
    CASE WHEN {_NAME_SQL} > 100 OR length(address) > 200 THEN 'too_long' END,
    CASE WHEN commune_code NOT IN {_in_list("commune")} THEN 'unknown_code' END], lambda x: x IS NOT NULL) AS reasons FROM people),
m AS (SELECT staff_id AS id, list_filter([
    CASE WHEN {_SHARED_SQL} THEN 'duplicate' END,
    CASE WHEN hire_date IS NULL OR pension_code IS NULL OR health_code IS NULL THEN 'missing' END,
    CASE WHEN {_NAME_SQL} > 100 THEN 'too_long' END,
    CASE WHEN pension_code NOT IN {_in_list("pension_fund")} OR health_code NOT IN {_in_list("health")} THEN 'unknown_code' END],
    lambda x: x IS NOT NULL) AS reasons FROM staff WHERE unit_code IN {_in_list("unit")}),
a AS (SELECT visit_id AS id, paid_at, list_filter([
    CASE WHEN kind NOT IN ('general', 'urgencia', 'preventiva') THEN 'bad_kind' END,
    CASE WHEN patient_id NOT IN (SELECT id FROM p WHERE len(reasons) = 0)
           OR physician_id NOT IN (SELECT id FROM m WHERE len(reasons) = 0) THEN 'parent_not_loaded' END],
    lambda x: x IS NOT NULL) AS reasons FROM medical_visits)
SELECT 'paciente' AS table_name, id AS source_id, reasons FROM p WHERE len(reasons) > 0
UNION ALL SELECT 'medico', id, reasons FROM m WHERE len(reasons) > 0
UNION ALL SELECT 'atencion', id, reasons FROM a WHERE len(reasons) > 0
UNION ALL SELECT 'pago', id, ['parent_not_loaded'] FROM a WHERE len(reasons) > 0 AND paid_at IS NOT NULL
"""


def run_medical_centre_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return medical_centre_load(Tables(spark, base_dir), lasting_store(spark, "medical_centre_load", base_dir))
