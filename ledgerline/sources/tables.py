"""Declared schemas of the domain tables and a reader bound to one folder.

Tables are read with their declared schema rather than an inferred one, so a
scan never has to open file footers to plan, and a file that drifts from the
declaration fails loudly instead of changing a job's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every domain table, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "people": (
        "person_id bigint, run bigint, dv string, first_name string, middle_name string, "
        "surname string, second_surname string, birth_date date, enrolled_on date, "
        "profession_code bigint, client_type_code bigint, income decimal(18,2), mobile bigint, "
        "email string, commune_code bigint, credit_limit decimal(18,2), balance decimal(18,2), "
        "prev_credit_limit decimal(18,2), state string, address string"
    ),
    "staff": (
        "staff_id bigint, run bigint, dv string, first_name string, middle_name string, "
        "surname string, second_surname string, birth_date date, hire_date date, "
        "base_salary decimal(12,2), manager_bonus decimal(12,2), commission_pct decimal(5,2), "
        "seller_rate decimal(5,4), active string, marital_code bigint, marital_until date, "
        "pension_code bigint, health_code bigint, region_code bigint, branch_code bigint, "
        "category string, unit_code bigint, profession_code bigint, contract_type_code bigint, "
        "shift_start string, shift_end string, dependant_runs array<bigint>"
    ),
    "ref_codes": (
        "list_name string, code bigint, label string, parent_code bigint, "
        "low_value decimal(18,2), high_value decimal(18,2), rate decimal(7,4)"
    ),
    "cards": "card_no bigint, person_id bigint, opened_on date, status string",
    "card_txns": (
        "card_no bigint, txn_no bigint, txn_at timestamp_ntz, type_code bigint, "
        "amount decimal(18,2), total_amount decimal(18,2), merchant string, "
        "ingested_at timestamp_ntz"
    ),
    "loan_requests": (
        "loan_no bigint, person_id bigint, credit_type bigint, amount decimal(18,2), "
        "requested_on date"
    ),
    "loan_instalments": (
        "loan_no bigint, instalment_no bigint, due_date date, value decimal(18,5), "
        "paid_date date, paid_amount decimal(18,5), balance decimal(18,5), pay_method bigint"
    ),
    "invoices": (
        "doc_no bigint, doc_kind string, customer_rut string, seller_id bigint, issued_on date, "
        "pay_code bigint, net_amount decimal(18,2), commission_amount decimal(18,2)"
    ),
    "products": (
        "product_id bigint, name string, brand_code bigint, category_code bigint, "
        "supplier_code bigint, origin string, usd_cost decimal(18,2), unit_price decimal(12,2), "
        "stock bigint, min_stock bigint"
    ),
    "medical_visits": (
        "visit_id bigint, patient_id bigint, physician_id bigint, specialty_code bigint, "
        "visited_at timestamp_ntz, kind string, amount decimal(10,2), due_on date, "
        "paid_at timestamp_ntz, diagnosis string"
    ),
    "service_requests": (
        "request_id bigint, kind string, received_at timestamp_ntz, customer_name string, "
        "person_id bigint, loan_no bigint, n_instalments bigint"
    ),
    "engagements": (
        "engagement_id bigint, company_id bigint, company_rut string, company_name string, "
        "activity_start date, declared_vat decimal(18,2), finished_on date, status string"
    ),
    "deferral_requests": (
        "request_id bigint, received_at timestamp_ntz, person_id bigint, loan_no bigint, n_instalments bigint"
    ),
    "physician_applications": "application_id bigint, run bigint, surname string, unit_code bigint",
    # Catalogue of parts; the rental statistics use it as a stand-in property list.
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
}

# The business domain's own tables, in the order the census lists them.
DOMAIN_TABLES: tuple[str, ...] = (
    "people",
    "staff",
    "ref_codes",
    "cards",
    "card_txns",
    "loan_requests",
    "loan_instalments",
    "invoices",
    "products",
    "medical_visits",
    "service_requests",
    "engagements",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazily reads the tables of one folder; ``tables.people`` and so on."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
