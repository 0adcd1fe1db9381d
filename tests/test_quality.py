import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality as q
from ledgerline.plans import consultancy, quality
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same, rows_of

CASES = [
    (quality.run_primary_key_audit, quality.PRIMARY_KEY_AUDIT_SQL),
    (quality.run_unique_audit, quality.UNIQUE_AUDIT_SQL),
    (quality.run_foreign_key_audit, quality.FOREIGN_KEY_AUDIT_SQL),
    (quality.run_check_audit, quality.CHECK_AUDIT_SQL),
    (quality.run_table_census, quality.TABLE_CENSUS_SQL),
    (quality.run_subtype_exclusivity_audit, quality.SUBTYPE_EXCLUSIVITY_AUDIT_SQL),
    (quality.run_account_codes_reconciliation, quality.ACCOUNT_CODES_RECONCILIATION_SQL),
    (consultancy.run_company_advisory_tiers, consultancy.COMPANY_ADVISORY_TIERS_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck, sql)


def test_keys_and_conform_with_store(spark, duck, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    store = TableStore(spark, f"{scratch}/quality")
    assert_same(quality.assign_company_keys(t.engagements, store), duck, quality.SURROGATE_KEYS_SQL)
    state = store.read("company_key_sequence").first()
    assert state.next_key == 5050 + 3 * state.assigned
    outcome = quality.conform_and_quarantine(t.medical_visits, store)
    assert_same(outcome, duck, quality.CONFORM_AND_QUARANTINE_SQL)
    assert outcome.count() == t.medical_visits.count()


def test_dense_keys_across_many_partitions(spark):
    values = spark.createDataFrame([(f"k{i:05d}",) for i in range(0, 3000, 3)] + [(None,), ("k00000",)], "v string")
    got = {r.v: r.key for r in q.dense_keys(values, "v", 10, 2, partitions=7).collect()}
    assert len(got) == 1000
    assert [got[k] for k in sorted(got)] == list(range(10, 10 + 2 * 1000, 2))


def test_not_null_audit_counts_blank_text(spark):
    # Made-up rows: blank, unicode-space and tab-only text count as missing.
    df = spark.createDataFrame(
        [(1, "", [1]), (2, "  ", None), (3, " x ", []), (None, "\t\n", [None]), (5, None, [2])],
        "id bigint, txt string, arr array<bigint>",
    )
    got = {r.column_name: (r.missing, r.rows) for r in q.not_null_audit(df, "t").collect()}
    assert got == {"id": (1, 5), "txt": (4, 5), "arr": (1, 5)}


def test_primary_key_audit_null_and_duplicate(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, None), (2, 3)], "a bigint, b bigint")
    got = {(r.key_text, r.problem, r.rows) for r in q.primary_key_audit(df, "t", ["a", "b"]).collect()}
    assert got == {("1|1", "duplicate", 2), ("1|", "null", 1)}


def test_apply_defaults_only_fills_omitted_columns(spark, sf_dir):
    t = Tables(spark, sf_dir)
    load = t.products.drop("stock", "min_stock")
    filled = quality.apply_product_defaults(load)
    assert filled.columns == t.products.columns
    assert filled.where((F.col("stock") != 0) | (F.col("min_stock") != 0)).count() == 0
    same = quality.apply_product_defaults(t.products)
    assert rows_of(same.collect()) == rows_of(t.products.collect())


def test_account_codes(spark):
    member = dict.fromkeys([f.split()[0] for f in SCHEMAS["staff"].split(", ")])
    member.update(staff_id=750, run=12345678, dv="k", first_name="María", middle_name=None, surname="Ruiz",
                  base_salary=Decimal("850000.50"), birth_date=dt.date(1990, 5, 1), hire_date=dt.date(2020, 1, 1),
                  marital_code=4)
    other = dict(member, staff_id=753, marital_code=None)
    staff = spark.createDataFrame([tuple(member.values()), tuple(other.values())], SCHEMAS["staff"])
    ref = spark.createDataFrame([("marital", 4, "VIUDO", None, None, None, None)], SCHEMAS["ref_codes"])
    rows = quality.staff_account_codes(staff, ref).collect()
    assert len(rows) == 1
    r = rows[0]
    # 850,000.50 rounds to 850,001; 6.5 years of service round to 7.
    assert r.user_name == "vmar5*1k7X"
    # third run digit, birth year + 2, last 3 of (salary - 1), letters, id, MMyyyy
    assert r.account_code == "31992000ui750072026"
    assert r.display_name == "María  Ruiz"
    rec = quality.account_codes_reconciliation(staff, quality.staff_account_codes(staff, ref)).first()
    assert (rec.expected, rec.actual, rec.ok, rec.lost) == (2, 1, False, 1)


def test_store_catalog_load(spark, sf_dir, scratch):
    out = quality.store_catalog_load(Tables(spark, sf_dir), TableStore(spark, f"{scratch}/catalog"))
    got = {r.table_name: r.rows for r in out.collect()}
    t = Tables(spark, sf_dir)
    assert got["products"] + got["products_quarantine"] == t.products.count()
    assert got["staff"] + got["staff_quarantine"] == t.staff.count()
