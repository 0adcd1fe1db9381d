import pytest
from pyspark.sql import functions as F

from ledgerline.plans import store
from tests.compare import assert_same

CASES = [
    (store.run_invoice_classification, store.INVOICE_CLASSIFICATION_SQL),
    (store.run_seller_commissions, store.SELLER_COMMISSIONS_SQL),
    (store.run_monthly_sales, store.MONTHLY_SALES_SQL),
    (store.run_product_stock_pricing, store.PRODUCT_STOCK_PRICING_SQL),
    (store.run_product_name_search, store.PRODUCT_NAME_SEARCH_SQL),
    (store.run_critical_stock, store.CRITICAL_STOCK_SQL),
    (store.run_suppliers_by_region, store.SUPPLIERS_BY_REGION_SQL),
    (store.run_price_segments, store.PRICE_SEGMENTS_SQL),
    (store.run_product_supplier_search, store.PRODUCT_SUPPLIER_SEARCH_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, sf_dir, run, sql):
    assert_same(run(spark, sf_dir), duck, sql)


def test_invoice_order_and_bands(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [
        (1, "F", "1234567-K", 750, dt.date(2025, 3, 1), 1, Decimal("50000.00"), None),
        (2, "F", None, 750, dt.date(2025, 3, 1), 5, Decimal("50000.50"), None),
        (3, "F", "123456789012", 750, dt.date(2025, 3, 1), None, None, None),
        (4, "B", "1", 750, dt.date(2025, 3, 1), 1, Decimal("10.00"), None),
        (5, "F", "1", 750, dt.date(2024, 12, 31), 1, Decimal("10.00"), None),
        (6, "F", "1", 750, dt.date(2025, 12, 31), 2, Decimal("-0.50"), None),
    ]
    from ledgerline.sources.tables import SCHEMAS

    inv = spark.createDataFrame(rows, SCHEMAS["invoices"])
    out = store.invoice_classification(inv).collect()
    assert [r.doc_no for r in out] == [6, 3, 2, 1]
    by = {r.doc_no: r for r in out}
    assert by[1].band == "BAJO" and by[2].band == "MEDIO" and by[3].band == "MUY ALTO"
    assert by[3].rut_padded == "1234567890" and by[2].rut_padded is None
    assert by[1].rut_padded == "01234567-K"
    assert by[2].net_rounded == 50001 and by[6].net_rounded == -1
    assert by[2].pay_label == "FORMA NO ESPECIFICADA" and by[3].pay_label == "FORMA NO ESPECIFICADA"
    assert by[1].gross == 59500 and by[1].date_text == "01/03/2025" and by[1].month_text == "2025-03"


def test_scan_prunes_and_pushes_year_filter(spark, sf_dir, capsys):
    df = store.run_invoice_classification(spark, sf_dir)
    df.explain("formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("issued_on" in line and "GreaterThanOrEqual" in line for line in pushed)
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "commission_amount" not in read[0] and "seller_id" not in read[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.select(F.count("*")).first()[0] > 0


def test_rent_uses_average_of_ratios(spark):
    props = spark.createDataFrame(
        [("A", 3000.0, 1.0), ("A", 1000.0, 10.0), ("B", 10.0, 10.0)], "p_type string, rent double, area double"
    )
    out = store.rent_by_property_type(props).collect()
    assert len(out) == 1 and out[0].p_type == "A"
    assert out[0].avg_rent_m2 == 1550.0 and out[0].price_class == "Económico"
