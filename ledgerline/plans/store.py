"""Store reports: invoices, sales documents and the product catalogue."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF, in_previous_year
from ledgerline.functions.numbers import mean_rounded, round_whole
from ledgerline.functions.schema import conform
from ledgerline.functions.text import join_text
from ledgerline.operators.lookup import with_label
from ledgerline.sources.tables import Tables

# ---------------------------------------------------------------- invoices

INVOICE_CLASSIFICATION_COLUMNS = (
    "doc_no bigint, rut_padded string, net_rounded bigint, date_text string, band string, "
    "pay_label string, gross bigint, month_text string"
)

# Payment code labels of the invoice report.
PAYMENT_LABELS = {1: "EFECTIVO", 2: "TARJETA DEBITO", 3: "TARJETA CREDITO", 4: "CHEQUE"}
PAYMENT_DEFAULT = "FORMA NO ESPECIFICADA"
VAT_FACTOR = Decimal("1.19")


def invoice_classification(invoices: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Last year's invoices (kind ``F``) with amount band, payment label, gross
    amount with VAT and formatted keys, newest first then largest net."""
    net = F.col("net_amount")
    pay = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in PAYMENT_LABELS.items() for x in kv]), F.col("pay_code")),
        F.lit(PAYMENT_DEFAULT),
    )
    out = (
        invoices.where((F.col("doc_kind") == "F") & in_previous_year("issued_on", as_of))
        .select(
            "doc_no",
            "issued_on",
            "net_amount",
            F.lpad("customer_rut", 10, "0").alias("rut_padded"),
            round_whole(net).alias("net_rounded"),
            F.date_format("issued_on", "dd/MM/yyyy").alias("date_text"),
            F.when(net <= 50000, "BAJO")
            .when(net <= 100000, "MEDIO")
            .when(net <= 200000, "ALTO")
            .otherwise("MUY ALTO")
            .alias("band"),
            pay.alias("pay_label"),
            round_whole(net * F.lit(VAT_FACTOR)).alias("gross"),
            F.date_format("issued_on", "yyyy-MM").alias("month_text"),
        )
        .orderBy(F.col("issued_on").desc(), F.col("net_amount").desc_nulls_first())
    )
    return conform(out, INVOICE_CLASSIFICATION_COLUMNS)


INVOICE_CLASSIFICATION_SQL = """
SELECT doc_no,
       CASE WHEN customer_rut IS NULL THEN NULL
            WHEN length(customer_rut) >= 10 THEN substr(customer_rut, 1, 10)
            ELSE lpad(customer_rut, 10, '0') END AS rut_padded,
       CAST(round(net_amount, 0) AS BIGINT) AS net_rounded,
       strftime(issued_on, '%d/%m/%Y') AS date_text,
       CASE WHEN net_amount <= 50000 THEN 'BAJO' WHEN net_amount <= 100000 THEN 'MEDIO'
            WHEN net_amount <= 200000 THEN 'ALTO' ELSE 'MUY ALTO' END AS band,
       CASE pay_code WHEN 1 THEN 'EFECTIVO' WHEN 2 THEN 'TARJETA DEBITO'
            WHEN 3 THEN 'TARJETA CREDITO' WHEN 4 THEN 'CHEQUE'
            ELSE 'FORMA NO ESPECIFICADA' END AS pay_label,
       CAST(round(net_amount * 1.19, 0) AS BIGINT) AS gross,
       strftime(issued_on, '%Y-%m') AS month_text
FROM invoices
WHERE doc_kind = 'F' AND issued_on >= DATE '2025-01-01' AND issued_on < DATE '2026-01-01'
"""


SELLER_COMMISSIONS_COLUMNS = (
    "doc_no bigint, date_text string, seller string, pay_method string, "
    "net_amount decimal(18,2), commission decimal(20,2)"
)


def seller_commissions(
    invoices: DataFrame, staff: DataFrame, ref: DataFrame, sellers: tuple[int, ...] = (750, 756)
) -> DataFrame:
    """Sales documents of the chosen sellers with the commission each earns."""
    docs = invoices.where(F.col("seller_id").isin(list(sellers)))
    # The seller list is a parameter, so the staff side is as small as the list.
    seller_rows = staff.where(F.col("staff_id").isin(list(sellers))).select(
        "staff_id", "first_name", "surname", "seller_rate"
    )
    joined = docs.join(F.broadcast(seller_rows), docs.seller_id == seller_rows.staff_id, "inner")
    joined = with_label(joined, ref, "pay_method", "pay_code", "pay_method", how="inner")
    out = joined.select(
        "doc_no",
        F.date_format("issued_on", "dd/MM/yyyy").alias("date_text"),
        join_text(F.col("first_name"), " ", F.col("surname")).alias("seller"),
        "pay_method",
        "net_amount",
        F.round(F.col("seller_rate") * F.col("net_amount"), 2).alias("commission"),
    ).orderBy(F.col("net_amount").desc_nulls_first())
    return conform(out, SELLER_COMMISSIONS_COLUMNS)


SELLER_COMMISSIONS_SQL = """
SELECT i.doc_no, strftime(i.issued_on, '%d/%m/%Y') AS date_text,
       coalesce(s.first_name, '') || ' ' || coalesce(s.surname, '') AS seller,
       r.label AS pay_method, i.net_amount,
       CAST(round(s.seller_rate * i.net_amount, 2) AS DECIMAL(20,2)) AS commission
FROM invoices i
JOIN staff s ON s.staff_id = i.seller_id
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'pay_method') r ON r.code = i.pay_code
WHERE i.seller_id IN (750, 756)
"""


MONTHLY_SALES_COLUMNS = (
    "month_text string, documents bigint, total decimal(28,2), avg_net decimal(20,2), "
    "max_net decimal(18,2), min_net decimal(18,2)"
)


def monthly_sales(
    invoices: DataFrame,
    date_from: dt.date = dt.date(2025, 9, 1),
    date_to: dt.date = dt.date(2025, 9, 30),
) -> DataFrame:
    """Monthly count, total, average, maximum and minimum of sales documents."""
    net = F.col("net_amount")
    out = (
        invoices.where(F.col("issued_on").between(F.lit(date_from), F.lit(date_to)))
        .groupBy(F.date_format("issued_on", "MM/yyyy").alias("month_text"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sum(net).alias("total"),
            mean_rounded(net.cast("decimal(18,2)")).alias("avg_net"),
            F.max(net).alias("max_net"),
            F.min(net).alias("min_net"),
        )
        .orderBy(F.col("month_text").desc())
    )
    return conform(out, MONTHLY_SALES_COLUMNS)


MONTHLY_SALES_SQL = """
SELECT strftime(issued_on, '%m/%Y') AS month_text, count(*) AS documents,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total,
       CAST(round(avg(net_amount::DECIMAL(18,2)), 2) AS DECIMAL(20,2)) AS avg_net,
       max(net_amount) AS max_net, min(net_amount) AS min_net
FROM invoices
WHERE issued_on BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
GROUP BY 1
"""

# ---------------------------------------------------------------- products

PRODUCT_STOCK_PRICING_COLUMNS = (
    "product_id bigint, name string, usd_cost decimal(18,2), cost_pesos decimal(22,2), "
    "stock bigint, stock_alert string, final_price decimal(16,4), margin_pct decimal(20,2)"
)


def product_stock_pricing(
    products: DataFrame, fx: int = 950, low: int = 40, high: int = 60
) -> DataFrame:
    """Imported shoe products: peso cost, stock alert, stock-based price and margin."""
    stock = F.col("stock")
    price = F.col("unit_price")
    cost = (F.col("usd_cost") * F.lit(Decimal(str(fx)))).alias("cost_pesos")
    rows = products.where(
        F.upper("name").contains("ZAPATO")
        & (F.upper("origin") == "I")
        & (stock.isNull() | (stock >= 0))
    ).select("product_id", "name", "usd_cost", "unit_price", "stock", cost)
    cp = F.col("cost_pesos")
    out = rows.select(
        "product_id",
        "name",
        "usd_cost",
        "cost_pesos",
        "stock",
        F.when(stock.isNull(), " Sin datos de stock")
        .when(stock == 0, "STOCK AGOTADO")
        .when(stock < low, " ¡ALERTA stock muy bajo!")
        .when(stock.between(low, high), "Reabastecer pronto")
        .when(stock.between(high + 1, 100), "Stock adecuado")
        .otherwise("Stock óptimo")
        .alias("stock_alert"),
        F.when(stock > 100, price * F.lit(Decimal("0.85")))
        .when(stock > 80, price * F.lit(Decimal("0.90")))
        .when(stock < 20, price * F.lit(Decimal("1.10")))
        .otherwise(price)
        .alias("final_price"),
        F.round((price - cp) * 100 / cp, 2).alias("margin_pct"),
    ).orderBy(F.col("product_id").desc())
    return conform(out, PRODUCT_STOCK_PRICING_COLUMNS)


PRODUCT_STOCK_PRICING_SQL = """
SELECT product_id, name, usd_cost, CAST(usd_cost * 950 AS DECIMAL(22,2)) AS cost_pesos, stock,
       CASE WHEN stock IS NULL THEN ' Sin datos de stock' WHEN stock = 0 THEN 'STOCK AGOTADO'
            WHEN stock < 40 THEN ' ¡ALERTA stock muy bajo!'
            WHEN stock BETWEEN 40 AND 60 THEN 'Reabastecer pronto'
            WHEN stock BETWEEN 61 AND 100 THEN 'Stock adecuado' ELSE 'Stock óptimo' END AS stock_alert,
       CAST(CASE WHEN stock > 100 THEN unit_price * 0.85 WHEN stock > 80 THEN unit_price * 0.90
            WHEN stock < 20 THEN unit_price * 1.10 ELSE unit_price END AS DECIMAL(16,4)) AS final_price,
       CAST(round((unit_price::DECIMAL(38,10) - usd_cost * 950) * 100 / (usd_cost * 950), 2) AS DECIMAL(20,2)) AS margin_pct
FROM products
WHERE upper(name) LIKE '%ZAPATO%' AND upper(origin) = 'I' AND (stock IS NULL OR stock >= 0)
"""


PRODUCT_NAME_SEARCH_COLUMNS = (
    "product_id bigint, name string, brand string, category string, "
    "unit_price decimal(12,2), stock bigint"
)


def any_word(col: str, words: tuple[str, ...]):
    cond = F.lit(False)
    for w in words:
        cond = cond | F.col(col).contains(w)
    return cond


def product_name_search(
    products: DataFrame, ref: DataFrame, words: tuple[str, ...] = ("Leche", "Jugo", "Agua")
) -> DataFrame:
    """Products whose name contains any word (case-sensitive), with brand and category."""
    rows = products.where(any_word("name", words))
    rows = with_label(rows, ref, "brand", "brand_code", "brand", how="inner")
    rows = with_label(rows, ref, "category", "category_code", "category", how="inner")
    out = rows.orderBy(F.col("stock").desc_nulls_first())
    return conform(out, PRODUCT_NAME_SEARCH_COLUMNS)


PRODUCT_NAME_SEARCH_SQL = """
SELECT p.product_id, p.name, b.label AS brand, c.label AS category, p.unit_price, p.stock
FROM products p
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'brand') b ON b.code = p.brand_code
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'category') c ON c.code = p.category_code
WHERE contains(p.name, 'Leche') OR contains(p.name, 'Jugo') OR contains(p.name, 'Agua')
"""


CRITICAL_STOCK_COLUMNS = "product_id bigint, name string, stock bigint, min_stock bigint, state string"


def critical_stock(products: DataFrame) -> DataFrame:
    """Products at or below twice their minimum stock: critical, low or normal."""
    stock, minimum = F.col("stock"), F.col("min_stock")
    out = (
        products.where(stock <= minimum * 2)
        .withColumn(
            "state",
            F.when(stock <= minimum, "🟥 CRÍTICO")
            .when(stock <= minimum * F.lit(1.5), "🟨 BAJO")
            .otherwise("🟩 NORMAL"),
        )
        .orderBy(stock.asc())
    )
    return conform(out, CRITICAL_STOCK_COLUMNS)


CRITICAL_STOCK_SQL = """
SELECT product_id, name, stock, min_stock,
       CASE WHEN stock <= min_stock THEN '🟥 CRÍTICO' WHEN stock <= min_stock * 1.5 THEN '🟨 BAJO'
            ELSE '🟩 NORMAL' END AS state
FROM products WHERE stock <= min_stock * 2
"""


SUPPLIERS_BY_REGION_COLUMNS = "supplier_code bigint, supplier string, region string"


def suppliers_by_region(
    ref: DataFrame, regions: tuple[str, ...] = ("Región Metropolitana", "Región de Valparaíso")
) -> DataFrame:
    """Suppliers whose region label is one of ``regions``, by region then name."""
    suppliers = ref.where(F.col("list_name") == "supplier").select(
        F.col("code").alias("supplier_code"), F.col("label").alias("supplier"), "parent_code"
    )
    region_rows = ref.where(
        (F.col("list_name") == "region") & F.col("label").isin(list(regions))
    ).select(F.col("code").alias("region_code"), F.col("label").alias("region"))
    out = suppliers.join(
        region_rows, suppliers.parent_code == region_rows.region_code, "inner"
    ).orderBy("region", "supplier")
    return conform(out, SUPPLIERS_BY_REGION_COLUMNS)


SUPPLIERS_BY_REGION_SQL = """
SELECT s.code AS supplier_code, s.label AS supplier, r.label AS region
FROM (SELECT DISTINCT code, label, parent_code FROM ref_codes WHERE list_name = 'supplier') s
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'region') r ON r.code = s.parent_code
WHERE r.label IN ('Región Metropolitana', 'Región de Valparaíso')
"""


PRICE_SEGMENTS_COLUMNS = (
    "product_id bigint, category string, name string, brand string, "
    "unit_price decimal(12,2), stock bigint, segment string"
)


def price_segments(
    products: DataFrame,
    ref: DataFrame,
    category_word: str = "Lácteos",
    price_from: int = 400,
    price_to: int = 1500,
) -> DataFrame:
    """Dairy products in a price range, segmented by price."""
    categories = ref.where(
        (F.col("list_name") == "category") & F.col("label").contains(category_word)
    ).select(F.col("code").alias("cat_code"), F.col("label").alias("category"))
    price = F.col("unit_price")
    rows = products.where(price.between(price_from, price_to))
    rows = rows.join(categories, rows.category_code == categories.cat_code, "inner")
    rows = with_label(rows, ref, "brand", "brand_code", "brand", how="inner")
    out = rows.withColumn(
        "segment",
        F.when(price < 1000, "ECONÓMICO").when(price.between(1000, 2000), "MEDIO").otherwise("PREMIUM"),
    ).orderBy(price.desc())
    return conform(out, PRICE_SEGMENTS_COLUMNS)


PRICE_SEGMENTS_SQL = """
SELECT p.product_id, c.label AS category, p.name, b.label AS brand, p.unit_price, p.stock,
       CASE WHEN p.unit_price < 1000 THEN 'ECONÓMICO' WHEN p.unit_price BETWEEN 1000 AND 2000 THEN 'MEDIO'
            ELSE 'PREMIUM' END AS segment
FROM products p
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'category') c ON c.code = p.category_code
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'brand') b ON b.code = p.brand_code
WHERE contains(c.label, 'Lácteos') AND p.unit_price BETWEEN 400 AND 1500
"""


PRODUCT_SUPPLIER_SEARCH_COLUMNS = (
    "product_id bigint, name string, supplier string, region string, "
    "unit_price decimal(12,2), stock bigint"
)


def product_supplier_search(
    products: DataFrame,
    ref: DataFrame,
    words: tuple[str, ...] = ("Leche", "Yogurt"),
    regions: tuple[int, ...] = (1, 2),
    price_from: int = 400,
    price_to: int = 1000,
    min_stock: int = 10,
) -> DataFrame:
    """Milk and yogurt products in a price range and in stock, from suppliers
    located in the chosen region codes."""
    suppliers = ref.where(
        (F.col("list_name") == "supplier") & F.col("parent_code").isin(list(regions))
    ).select(
        F.col("code").alias("sup_code"), F.col("label").alias("supplier"), "parent_code"
    )
    suppliers = with_label(suppliers, ref, "region", "parent_code", "region", how="inner")
    rows = products.where(
        any_word("name", words)
        & F.col("unit_price").between(price_from, price_to)
        & (F.col("stock") > min_stock)
    )
    out = rows.join(suppliers, rows.supplier_code == suppliers.sup_code, "inner").orderBy(
        F.col("unit_price").asc()
    )
    return conform(out, PRODUCT_SUPPLIER_SEARCH_COLUMNS)


PRODUCT_SUPPLIER_SEARCH_SQL = """
SELECT p.product_id, p.name, s.label AS supplier, r.label AS region, p.unit_price, p.stock
FROM products p
JOIN (SELECT DISTINCT code, label, parent_code FROM ref_codes WHERE list_name = 'supplier') s ON s.code = p.supplier_code
JOIN (SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'region') r ON r.code = s.parent_code
WHERE (contains(p.name, 'Leche') OR contains(p.name, 'Yogurt'))
  AND p.unit_price BETWEEN 400 AND 1000 AND p.stock > 10 AND s.parent_code IN (1, 2)
"""


RENT_BY_PROPERTY_TYPE_COLUMNS = (
    "p_type string, properties bigint, avg_rent double, avg_area double, "
    "avg_rent_m2 double, price_class string"
)


def rent_by_property_type(properties: DataFrame, min_rent_m2: int = 1000) -> DataFrame:
    """Rental statistics per property type from ``(p_type, rent, area)`` rows.

    The per-square-metre figure is the average of each property's own ratio,
    not a ratio of averages; types at or below ``min_rent_m2`` are dropped.
    """
    out = (
        properties.groupBy("p_type")
        .agg(
            F.count(F.lit(1)).alias("properties"),
            F.avg("rent").alias("avg_rent"),
            F.avg("area").alias("avg_area"),
            F.avg(F.col("rent") / F.col("area")).alias("avg_rent_m2"),
        )
        .where(F.col("avg_rent_m2") > min_rent_m2)
        .withColumn(
            "price_class",
            F.when(F.col("avg_rent_m2") < 5000, "Económico")
            .when(F.col("avg_rent_m2") <= 10000, "Medio")
            .otherwise("Alto"),
        )
        .orderBy(F.col("avg_rent_m2").desc())
    )
    return conform(out, RENT_BY_PROPERTY_TYPE_COLUMNS)


# ---------------------------------------------------------------- runners


def run_invoice_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_classification(Tables(spark, base_dir).invoices)


def run_seller_commissions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return seller_commissions(t.invoices, t.staff, t.ref_codes)


def run_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sales(Tables(spark, base_dir).invoices)


def run_product_stock_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_stock_pricing(Tables(spark, base_dir).products)


def run_product_name_search(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return product_name_search(t.products, t.ref_codes)


def run_critical_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return critical_stock(Tables(spark, base_dir).products)


def run_suppliers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppliers_by_region(Tables(spark, base_dir).ref_codes)


def run_price_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return price_segments(t.products, t.ref_codes)


def run_product_supplier_search(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return product_supplier_search(t.products, t.ref_codes)
