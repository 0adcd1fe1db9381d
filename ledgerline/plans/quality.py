"""The domain's declared constraints and the jobs that audit, conform, key
and count its tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.dates import DEFAULT_AS_OF, years_rounded
from ledgerline.functions.numbers import round_whole
from ledgerline.functions.schema import conform
from ledgerline.functions.text import char_from_end, join_text, join_words
from ledgerline.operators import quality as q
from ledgerline.operators.lookup import code_list, with_label
from ledgerline.sources.store import TableStore, checkpoint, job_store, lasting_store, new_run_id
from ledgerline.sources.tables import DOMAIN_TABLES, SCHEMAS, Tables

# Declared primary keys of the domain tables.
PRIMARY_KEYS = {
    "people": ["person_id"],
    "staff": ["staff_id"],
    "ref_codes": ["list_name", "code"],
    "cards": ["card_no"],
    "card_txns": ["card_no", "txn_no"],
    "loan_requests": ["loan_no"],
    "loan_instalments": ["loan_no", "instalment_no"],
    "invoices": ["doc_no"],
    "products": ["product_id"],
    "medical_visits": ["visit_id"],
    "service_requests": ["request_id"],
    "engagements": ["engagement_id"],
}

# Declared unique columns: (table, columns).
UNIQUE_RULES = (
    ("people", ["run"]),
    ("staff", ["run"]),
    ("people", ["email"]),
    ("ref_codes", ["list_name", "label"]),
)

# Declared references: (child table, child column, parent table, parent column)
# where a parent table "ref_codes:<list>" means the codes of that list.
FOREIGN_KEYS = (
    ("cards", "person_id", "people", "person_id"),
    ("loan_requests", "person_id", "people", "person_id"),
    ("medical_visits", "patient_id", "people", "person_id"),
    ("card_txns", "card_no", "cards", "card_no"),
    ("loan_instalments", "loan_no", "loan_requests", "loan_no"),
    ("service_requests", "loan_no", "loan_requests", "loan_no"),
    ("invoices", "seller_id", "staff", "staff_id"),
    ("medical_visits", "physician_id", "staff", "staff_id"),
    ("card_txns", "type_code", "ref_codes:txn_type", "code"),
    ("products", "supplier_code", "ref_codes:supplier", "code"),
    ("staff", "pension_code", "ref_codes:pension_fund", "code"),
)

VISIT_KINDS = ("general", "urgencia", "preventiva")

# Declared range and enumeration checks: (name, table, column, predicate builder).
CHECKS = (
    ("salary_min", "staff", "base_salary", lambda: F.col("base_salary") >= 400_000),
    ("seller_rate_range", "staff", "seller_rate", lambda: F.col("seller_rate").between(0, 0.25)),
    ("active_flag", "staff", "active", lambda: F.col("active").isin("S", "N")),
    ("price_nonnegative", "products", "unit_price", lambda: F.col("unit_price") >= 0),
    ("min_stock_min", "products", "min_stock", lambda: F.col("min_stock") >= 3),
    ("visit_kind", "medical_visits", "kind", lambda: F.col("kind").isin(*VISIT_KINDS)),
)

# Declared product defaults for columns a load omits.
PRODUCT_DEFAULTS = {"stock": 0, "min_stock": 0}


def primary_key_audit(tables: Tables, keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    parts = [q.primary_key_audit(tables.table(t), t, k) for t, k in keys.items()]
    return conform(q.union_all(parts), "table_name string, key_text string, problem string, rows bigint")


def unique_audit(tables: Tables, rules=UNIQUE_RULES) -> DataFrame:
    parts = [q.unique_audit(tables.table(t), f"{t}.{'|'.join(cols)}", cols) for t, cols in rules]
    return conform(q.union_all(parts), "rule string, value_text string, rows bigint")


def _parent_keys(tables: Tables, parent: str, column: str) -> DataFrame:
    if parent.startswith("ref_codes:"):
        return code_list(tables.ref_codes, parent.split(":", 1)[1]).select(F.col("code"))
    return tables.table(parent).select(column)


def foreign_key_audit(tables: Tables, rules=FOREIGN_KEYS) -> DataFrame:
    parts = [
        q.foreign_key_audit(tables.table(child), col, _parent_keys(tables, parent, pcol), f"{child}.{col}")
        for child, col, parent, pcol in rules
    ]
    return conform(q.union_all(parts), "rule string, value bigint, rows bigint")


def not_null_audit(tables: Tables, names: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    parts = [q.not_null_audit(tables.table(t), t) for t in names]
    return conform(q.union_all(parts), "table_name string, column_name string, missing bigint, rows bigint")


def check_audit(tables: Tables, checks=CHECKS) -> DataFrame:
    parts = []
    for name, table, column, predicate in checks:
        df = tables.table(table)
        parts.append(q.check_audit(df, name, df.columns[0], column, predicate()))
    return conform(q.union_all(parts), "check_name string, row_key bigint, value_text string")


def table_census(tables: Tables, names: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """One labelled row count per table, repeated rows included."""
    parts = [tables.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in names]
    return conform(q.union_all(parts), "table_name string, row_count bigint")


def subtype_exclusivity_audit(invoices: DataFrame, visits: DataFrame) -> DataFrame:
    """Staff acting both as sellers and as physicians."""
    out = q.exclusive_subtypes(
        {"seller": invoices.select("seller_id"), "physician": visits.select("physician_id")}
    ).withColumnRenamed("id", "staff_id")
    return conform(out, "staff_id bigint, roles array<string>")


# ----------------------------------------------------------- conform visits

# Declared limits of a clinic visit.
DIAGNOSIS_MAX_CHARS = 500
KIND_MAX_CHARS = 20
VISIT_TARGET_COLUMNS = (
    "visit_id bigint, patient_id bigint, physician_id bigint, specialty_code bigint, "
    "visited_at timestamp_ntz, kind string, amount decimal(8,2), due_on date, "
    "paid_at timestamp_ntz, diagnosis string"
)


def visit_tests() -> dict[str, F.Column]:
    kind = F.col("kind")
    return {
        "diagnosis_too_long": F.length("diagnosis") > DIAGNOSIS_MAX_CHARS,
        "kind_not_allowed": (F.length(kind) > KIND_MAX_CHARS) | ~kind.isin(*VISIT_KINDS),
        "amount_too_large": F.col("amount").isNotNull() & F.col("amount").try_cast("decimal(8,2)").isNull(),
    }


def conform_visits(visits: DataFrame) -> DataFrame:
    """Each visit with ``reasons``, the declared limits it breaks."""
    return q.with_reasons(visits, visit_tests())


def conform_and_quarantine(visits: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Writes accepted visits cast to the declared types and quarantined ones
    with their reasons, then returns one outcome row per input row."""
    run_id = run_id or new_run_id()
    checked = checkpoint(conform_visits(visits))
    accepted = conform(checked.where(F.size("reasons") == 0), VISIT_TARGET_COLUMNS)
    rejected = checked.where(F.size("reasons") > 0)
    acc_path = store.write(accepted, "medical_visits_accepted", run_id)
    rej_path = store.write(rejected, "medical_visits_quarantine", run_id)
    store.publish({"medical_visits_accepted": acc_path, "medical_visits_quarantine": rej_path}, run_id)
    out = store.read_version(acc_path).select(
        "visit_id", F.lit(True).alias("accepted"), q.empty_reasons().alias("reasons")
    ).unionByName(store.read_version(rej_path).select("visit_id", F.lit(False).alias("accepted"), "reasons"))
    return conform(out, "visit_id bigint, accepted boolean, reasons array<string>")


# ----------------------------------------------------------- account codes

ACCOUNT_COLUMNS = "staff_id bigint, run bigint, dv string, display_name string, user_name string, account_code string"


def surname_letters(label: F.Column, surname: F.Column) -> F.Column:
    """Two lower-case surname letters chosen by marital status."""
    s = F.coalesce(surname, F.lit(""))
    first_two = F.substring(s, 1, 2)
    first_last = F.concat(F.substring(s, 1, 1), char_from_end(s, 1))
    third_second_last = F.concat(char_from_end(s, 3), char_from_end(s, 2))
    last_two = F.concat(char_from_end(s, 2), char_from_end(s, 1))
    letters = (
        F.when(label.isin("CASADO", "ACUERDO DE UNION CIVIL"), first_two)
        .when(label.isin("SOLTERO", "DIVORCIADO"), first_last)
        .when(label == "VIUDO", third_second_last)
        .when(label == "SEPARADO", last_two)
        .otherwise(F.lit("xx"))
    )
    return F.lower(letters)


def staff_account_codes(staff: DataFrame, ref: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A user name and an initial account code per staff member with a known
    marital status. The code is derived from personal data and is only an
    identifier: it must never serve as a password."""
    rows = with_label(staff, ref, "marital", "marital_code", "marital_label", how="inner")
    salary = round_whole("base_salary")
    years = years_rounded(F.lit(as_of), "hire_date")
    first = F.col("first_name")
    user = join_text(
        F.lower(F.substring("marital_label", 1, 1)),
        F.lower(F.substring(first, 1, 3)),
        F.length(first).cast("string"),
        "*",
        F.substring(salary.cast("string"), -1, 1),
        F.col("dv"),
        years.cast("string"),
        F.when(years < 10, F.lit("X")),
    )
    code = join_text(
        F.substring(F.col("run").cast("string"), 3, 1),
        (F.year("birth_date") + 2).cast("string"),
        F.substring((salary - 1).cast("string"), -3, 3),
        surname_letters(F.col("marital_label"), F.col("surname")),
        F.col("staff_id").cast("string"),
        F.lit(as_of.strftime("%m%Y")),
    )
    out = rows.select(
        "staff_id",
        "run",
        "dv",
        F.substring(join_words("first_name", "middle_name", "surname"), 1, 60).alias("display_name"),
        F.substring(user, 1, 20).alias("user_name"),
        F.substring(code, 1, 20).alias("account_code"),
    )
    return conform(out, ACCOUNT_COLUMNS)


def account_codes_reconciliation(staff: DataFrame, codes: DataFrame) -> DataFrame:
    """Expected staff rows, account rows produced, and staff left without one."""
    lost = staff.select("staff_id").join(codes.select("staff_id"), "staff_id", "left_anti")
    expected = staff.agg(F.count(F.lit(1)).alias("expected"))
    actual = codes.agg(F.count(F.lit(1)).alias("actual"))
    lost_n = lost.agg(F.count(F.lit(1)).alias("lost"))
    out = (
        expected.select("expected", actual.select("actual").scalar().alias("actual"), lost_n.select("lost").scalar().alias("lost"))
        .withColumn("ok", F.col("expected") == F.col("actual"))
    )
    return conform(out, "expected bigint, actual bigint, ok boolean, lost bigint")


def publish_account_codes(tables: Tables, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Full refresh of the account table, published only when the written
    rows equal the eligible staff rows."""
    run_id = new_run_id()
    codes = staff_account_codes(tables.staff, tables.ref_codes, as_of)
    path = store.write(codes, "staff_account_codes", run_id)
    written = store.read_version(path).count()
    eligible = tables.staff.join(
        code_list(tables.ref_codes, "marital").select(F.col("code").alias("marital_code")), "marital_code", "left_semi"
    ).count()
    if written != eligible:
        raise ValueError(f"account codes: wrote {written} rows for {eligible} eligible staff; not published")
    store.publish({"staff_account_codes": path}, run_id)
    return conform(store.read_version(path), ACCOUNT_COLUMNS)


# ----------------------------------------------------------- keys, defaults


def apply_product_defaults(load: DataFrame) -> DataFrame:
    """A product load with every declared column; omitted stock columns take 0."""
    schema = StructType.fromDDL(SCHEMAS["products"])
    return q.apply_defaults(load, schema, PRODUCT_DEFAULTS)


SURROGATE_START, SURROGATE_STEP = 5050, 3


def company_keys(engagements: DataFrame, start: int = SURROGATE_START, step: int = SURROGATE_STEP) -> DataFrame:
    out = q.dense_keys(engagements, "company_rut", start, step).withColumnRenamed("key", "company_key")
    return conform(out, "company_rut string, company_key bigint")


def assign_company_keys(
    engagements: DataFrame, store: TableStore, start: int = SURROGATE_START, step: int = SURROGATE_STEP
) -> DataFrame:
    """Writes the company keys and records the next free key for a later load."""
    run_id = new_run_id()
    keys = company_keys(engagements, start, step)
    keys_path = store.write(keys, "company_keys", run_id)
    written = store.read_version(keys_path)
    state = written.agg(F.count(F.lit(1)).alias("assigned")).select(
        "assigned", (F.lit(start) + F.lit(step) * F.col("assigned")).cast("bigint").alias("next_key"),
        F.lit(step).cast("bigint").alias("step"),
    )
    state_path = store.write(state, "company_key_sequence", run_id)
    store.publish({"company_keys": keys_path, "company_key_sequence": state_path}, run_id)
    return conform(written, "company_rut string, company_key bigint")


SURROGATE_KEYS_SQL = """
SELECT company_rut, 5050 + 3 * (row_number() OVER (ORDER BY company_rut COLLATE "binary") - 1) AS company_key
FROM (SELECT DISTINCT company_rut FROM engagements WHERE company_rut IS NOT NULL)
"""


# ----------------------------------------------------------- store catalogue load

PRODUCT_NAME_MAX = 100
CATALOG_SUMMARY_COLUMNS = "step string, table_name string, rows bigint"


def store_catalog_load(tables: Tables, store: TableStore) -> DataFrame:
    """Loads the store catalogue and staff: fills product defaults, keys the
    products densely by id, quarantines rows breaking the declared checks,
    audits keys and references of the loaded tables, and writes a census.
    Returns one summary row per step and table."""
    run_id = new_run_id()
    products = apply_product_defaults(tables.products)
    product_tests = {name: ~pred() for name, table, _, pred in CHECKS if table == "products"}
    product_tests["name_too_long"] = F.length("name") > PRODUCT_NAME_MAX
    checked = q.with_reasons(products, product_tests)
    keyed = checked.join(
        q.dense_keys(checked, "product_id", 1, 1).withColumnRenamed("key", "product_key"), "product_id", "left"
    )
    staff_tests = {name: ~pred() for name, table, _, pred in CHECKS if table == "staff"}
    staff_checked = q.with_reasons(tables.staff, staff_tests)
    paths = {
        "products": store.write(keyed.where(F.size("reasons") == 0).drop("reasons"), "products", run_id),
        "products_quarantine": store.write(keyed.where(F.size("reasons") > 0), "products_quarantine", run_id),
        "staff": store.write(staff_checked.where(F.size("reasons") == 0).drop("reasons"), "staff", run_id),
        "staff_quarantine": store.write(staff_checked.where(F.size("reasons") > 0), "staff_quarantine", run_id),
    }
    loaded = {name: store.read_version(p) for name, p in paths.items()}
    audits = q.union_all(
        [
            q.primary_key_audit(loaded["products"], "products", ["product_id"]),
            q.primary_key_audit(loaded["staff"], "staff", ["staff_id"]),
        ]
    )
    refs = q.union_all(
        [
            q.foreign_key_audit(loaded["products"], "supplier_code", code_list(tables.ref_codes, "supplier").select("code"), "products.supplier_code"),
            q.foreign_key_audit(tables.invoices, "seller_id", loaded["staff"].select("staff_id"), "invoices.seller_id"),
        ]
    )
    paths["key_audit"] = store.write(audits, "key_audit", run_id)
    paths["reference_audit"] = store.write(refs, "reference_audit", run_id)
    census = q.union_all(
        [store.read_version(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("census").alias("step"), F.lit(n).alias("table_name"), "rows") for n, p in paths.items()]
    )
    paths["census"] = store.write(census, "census", run_id)
    store.publish(paths, run_id)
    return conform(store.read_version(paths["census"]), CATALOG_SUMMARY_COLUMNS)


# ----------------------------------------------------------- reference SQL

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in DOMAIN_TABLES
)

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {" || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)} AS key_text,
       CASE WHEN max(CASE WHEN {' OR '.join(f'{k} IS NULL' for k in keys)} THEN 1 ELSE 0 END) = 1 THEN 'null' ELSE 'duplicate' END AS problem,
       count(*) AS rows
FROM {t} GROUP BY 2
HAVING count(*) > 1 OR max(CASE WHEN {' OR '.join(f'{k} IS NULL' for k in keys)} THEN 1 ELSE 0 END) = 1"""
    for t, keys in PRIMARY_KEYS.items()
)

UNIQUE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{"|".join(cols)}' AS rule, {" || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)} AS value_text,
       count(*) AS rows
FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} HAVING count(*) > 1"""
    for t, cols in UNIQUE_RULES
)


def _duck_parent(parent: str, col: str) -> str:
    if parent.startswith("ref_codes:"):
        return f"(SELECT code FROM ref_codes WHERE list_name = '{parent.split(':', 1)[1]}')"
    return f"(SELECT {col} FROM {parent} WHERE {col} IS NOT NULL)"


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS rule, {col} AS value, count(*) AS rows
FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN {_duck_parent(parent, pcol)} GROUP BY {col}"""
    for child, col, parent, pcol in FOREIGN_KEYS
)

CHECK_AUDIT_SQL = """
SELECT 'salary_min' AS check_name, staff_id AS row_key, CAST(base_salary AS VARCHAR) AS value_text FROM staff WHERE NOT base_salary >= 400000
UNION ALL SELECT 'seller_rate_range', staff_id, CAST(seller_rate AS VARCHAR) FROM staff WHERE NOT seller_rate BETWEEN 0 AND 0.25
UNION ALL SELECT 'active_flag', staff_id, active FROM staff WHERE NOT active IN ('S', 'N')
UNION ALL SELECT 'price_nonnegative', product_id, CAST(unit_price AS VARCHAR) FROM products WHERE NOT unit_price >= 0
UNION ALL SELECT 'min_stock_min', product_id, CAST(min_stock AS VARCHAR) FROM products WHERE NOT min_stock >= 3
UNION ALL SELECT 'visit_kind', visit_id, kind FROM medical_visits WHERE NOT kind IN ('general', 'urgencia', 'preventiva')
"""

SUBTYPE_EXCLUSIVITY_AUDIT_SQL = """
SELECT DISTINCT seller_id AS staff_id, ['physician', 'seller'] AS roles FROM invoices
WHERE seller_id IN (SELECT physician_id FROM medical_visits)
"""

CONFORM_AND_QUARANTINE_SQL = """
SELECT visit_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT visit_id, list_filter([
      CASE WHEN abs(amount) >= 1000000 THEN 'amount_too_large' END,
      CASE WHEN length(diagnosis) > 500 THEN 'diagnosis_too_long' END,
      CASE WHEN length(kind) > 20 OR kind NOT IN ('general', 'urgencia', 'preventiva') THEN 'kind_not_allowed' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM medical_visits)
"""

ACCOUNT_CODES_RECONCILIATION_SQL = """
SELECT expected, actual, expected = actual AS ok, lost FROM (
  SELECT (SELECT count(*) FROM staff) AS expected,
         (SELECT count(*) FROM staff WHERE marital_code IN (SELECT code FROM ref_codes WHERE list_name = 'marital')) AS actual,
         (SELECT count(*) FROM staff WHERE marital_code IS NULL
            OR marital_code NOT IN (SELECT code FROM ref_codes WHERE list_name = 'marital')) AS lost)
"""

# ----------------------------------------------------------- runners


def run_primary_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return primary_key_audit(Tables(spark, base_dir))


def run_unique_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_audit(Tables(spark, base_dir))


def run_foreign_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return foreign_key_audit(Tables(spark, base_dir))


def run_not_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return not_null_audit(Tables(spark, base_dir))


def run_check_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_audit(Tables(spark, base_dir))


def run_table_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_census(Tables(spark, base_dir))


def run_subtype_exclusivity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return subtype_exclusivity_audit(t.invoices, t.medical_visits)


def run_conform_and_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return conform_and_quarantine(t.medical_visits, job_store(spark, "conform_and_quarantine"))


def run_staff_account_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_account_codes(Tables(spark, base_dir), lasting_store(spark, "staff_account_codes", base_dir))


def run_account_codes_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return account_codes_reconciliation(t.staff, staff_account_codes(t.staff, t.ref_codes))


def run_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return assign_company_keys(t.engagements, job_store(spark, "surrogate_keys"))


def run_store_catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_catalog_load(Tables(spark, base_dir), job_store(spark, "store_catalog_load"))
