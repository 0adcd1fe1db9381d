"""Card jobs: loyalty points, the regulatory levy on cash advances, their
monthly summaries, the month-end run and feed diagnostics.

The card feed is the largest table. Every job first keeps the latest delivery
of each ``(card_no, txn_no)`` with a hash aggregate on that pair (the hot
corporate card is spread by ``txn_no``), then filters the year, which the latest
delivery decides, and only then joins cards and holders, which Spark broadcasts when they are small and otherwise joins by sort-merge with
adaptive skew splitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.dates import DEFAULT_AS_OF, in_current_year
from ledgerline.functions.numbers import round_whole
from ledgerline.functions.schema import conform
from ledgerline.operators.brackets import bracket_rows, check_brackets, with_bracket_rate
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.lookup import code_list, with_label
from ledgerline.sources.store import TableStore, checkpoint, job_store, lasting_store, new_run_id
from ledgerline.sources.tables import Tables

# Transaction type labels (list 'txn_type') that the points and levy rules use.
PURCHASE = "Compras Tiendas Retail o Asociadas"
ADVANCE = "Avance en Efectivo"
SUPER_ADVANCE = "Súper Avance en Efectivo"
ADVANCE_TYPES = (ADVANCE, SUPER_ADVANCE)

# Purchase points by amount band (inclusive bounds); other amounts earn the base.
PURCHASE_BANDS = ((20_000, 50_000, 300), (50_001, 100_000, 550))
PURCHASE_TOP_FROM, PURCHASE_TOP_POINTS = 100_001, 700
BASE_POINTS = 250
ADVANCE_POINTS = 250

# The levy bracket used when an amount falls in no bracket.
LEVY_FALLBACK_LOW = 600_001

POINTS_DETAIL_COLUMNS = (
    "run bigint, dv string, card_no bigint, txn_no bigint, txn_at timestamp_ntz, "
    "type_label string, amount decimal(18,2), points bigint"
)
POINTS_MONTHLY_COLUMNS = (
    "month_key string, purchase_amount decimal(28,2), purchase_points bigint, "
    "advance_amount decimal(28,2), advance_points bigint, super_advance_amount decimal(28,2), "
    "super_advance_points bigint"
)
LEVY_DETAIL_COLUMNS = (
    "run bigint, dv string, card_no bigint, txn_no bigint, txn_at timestamp_ntz, "
    "type_label string, total_amount decimal(18,2), levy bigint"
)
LEVY_MONTHLY_COLUMNS = (
    "month_key string, type_label string, total_amount_sum decimal(28,2), levy_sum bigint"
)
CONTROL_COLUMNS = "table_name string, row_count bigint, value_total bigint"

TXN_COLUMNS = ["card_no", "txn_no", "ingested_at", "txn_at", "type_code", "amount", "total_amount"]


def current_deliveries(card_txns: DataFrame, columns: list[str] = TXN_COLUMNS) -> DataFrame:
    """One row per ``(card_no, txn_no)``: its latest delivery."""
    return latest_per_key(card_txns.select(*columns), ["card_no", "txn_no"], "ingested_at")


def year_transactions(card_txns: DataFrame, ref: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest deliveries with ``txn_at`` in the year of ``as_of``, with type label."""
    txns = current_deliveries(card_txns).where(in_current_year("txn_at", as_of, timestamp=True))
    return with_label(txns, ref, "txn_type", "type_code", "type_label")


def with_holder(txns: DataFrame, cards: DataFrame, people: DataFrame) -> DataFrame:
    """Keeps transactions of a known card whose holder is a known person,
    adding the holder's ``run`` and ``dv``."""
    holders = cards.select("card_no", "person_id").join(
        people.select("person_id", "run", "dv"), "person_id", "inner"
    )
    return txns.join(holders, "card_no", "inner")


def points_for(label: Column, amount: Column) -> Column:
    purchase = F.when(amount.between(*PURCHASE_BANDS[0][:2]), PURCHASE_BANDS[0][2])
    for lo, hi, pts in PURCHASE_BANDS[1:]:
        purchase = purchase.when(amount.between(lo, hi), pts)
    purchase = purchase.when(amount >= PURCHASE_TOP_FROM, PURCHASE_TOP_POINTS).otherwise(BASE_POINTS)
    return (
        F.when(label == PURCHASE, purchase)
        .when(label.isin(*ADVANCE_TYPES), ADVANCE_POINTS)
        .otherwise(0)
        .cast("bigint")
    )


def points_rows(txns: DataFrame) -> DataFrame:
    """Adds ``points`` to transactions that carry ``type_label`` and ``amount``."""
    return txns.withColumn("points", points_for(F.col("type_label"), F.col("amount")))


def card_points_detail(
    card_txns: DataFrame,
    cards: DataFrame,
    people: DataFrame,
    ref: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Points for each current-year transaction of a known holder."""
    txns = with_holder(year_transactions(card_txns, ref, as_of), cards, people)
    return conform(points_rows(txns), POINTS_DETAIL_COLUMNS)


def _type_sum(c: str, label: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("type_label") == label, F.col(c))), F.lit(0))


def card_points_monthly(points_detail: DataFrame) -> DataFrame:
    """Monthly amount and points per rewarded type, from the points detail."""
    out = points_detail.groupBy(F.date_format("txn_at", "MMyyyy").alias("month_key")).agg(
        _type_sum("amount", PURCHASE).alias("purchase_amount"),
        _type_sum("points", PURCHASE).alias("purchase_points"),
        _type_sum("amount", ADVANCE).alias("advance_amount"),
        _type_sum("points", ADVANCE).alias("advance_points"),
        _type_sum("amount", SUPER_ADVANCE).alias("super_advance_amount"),
        _type_sum("points", SUPER_ADVANCE).alias("super_advance_points"),
    )
    return conform(out, POINTS_MONTHLY_COLUMNS)


def levy_brackets(ref: DataFrame) -> DataFrame:
    return bracket_rows(ref, "levy_bracket")


def levy_rows(advances: DataFrame, brackets: DataFrame) -> DataFrame:
    """Adds ``levy`` = total_amount x bracket rate / 100, rounded to a peso."""
    rated = with_bracket_rate(advances, "total_amount", brackets, fallback_low=LEVY_FALLBACK_LOW)
    return rated.withColumn("levy", round_whole(F.col("total_amount") * F.col("rate") / 100))


def advance_levy_detail(
    card_txns: DataFrame,
    cards: DataFrame,
    people: DataFrame,
    ref: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    checked: bool = False,
) -> DataFrame:
    """The bracketed levy on each current-year cash advance of a known holder.

    Fails before any work when the bracket list overlaps.
    """
    brackets = levy_brackets(ref)
    if not checked:
        check_brackets(brackets)
    advances = year_transactions(card_txns, ref, as_of).where(F.col("type_label").isin(*ADVANCE_TYPES))
    rows = levy_rows(with_holder(advances, cards, people), brackets)
    return conform(rows, LEVY_DETAIL_COLUMNS)


def advance_levy_months(
    card_txns: DataFrame, cards: DataFrame, people: DataFrame, ref: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The monthly totals of :func:`advance_levy_monthly` in one pass over the feed."""
    brackets = levy_brackets(ref)
    check_brackets(brackets)
    advances = year_transactions(card_txns, ref, as_of).where(F.col("type_label").isin(*ADVANCE_TYPES))
    holders = cards.select("card_no", "person_id").join(people.select("person_id"), "person_id").select("card_no", F.lit(True).alias("known"))
    rows = levy_rows(advances.join(holders, "card_no", "left"), brackets)
    out = rows.groupBy(F.date_format("txn_at", "MMyyyy").alias("month_key"), "type_label").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_amount_sum"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("levy"))), F.lit(0)).alias("levy_sum"),
    )
    return conform(out, LEVY_MONTHLY_COLUMNS)


def advance_levy_monthly(year_txns: DataFrame, levy_detail: DataFrame) -> DataFrame:
    """Per month and advance type: total transaction amounts (all advances,
    known holder or not) and the sum of the already-rounded levies."""
    month = F.date_format("txn_at", "MMyyyy").alias("month_key")
    amounts = (
        year_txns.where(F.col("type_label").isin(*ADVANCE_TYPES))
        .groupBy(month, "type_label")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_amount_sum"))
    )
    levies = levy_detail.groupBy(month, "type_label").agg(F.sum("levy").alias("levy_sum"))
    out = amounts.join(levies, ["month_key", "type_label"], "left").withColumn(
        "levy_sum", F.coalesce("levy_sum", F.lit(0))
    )
    return conform(out, LEVY_MONTHLY_COLUMNS)


def card_txn_redeliveries(card_txns: DataFrame) -> DataFrame:
    """Transactions delivered more than once, with version counts and whether
    the amount changed between deliveries."""
    out = (
        card_txns.groupBy("card_no", "txn_no")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("versions") > 1)
        .withColumn("amount_changed", F.col("distinct_amounts") > 1)
    )
    return conform(
        out,
        "card_no bigint, txn_no bigint, versions bigint, distinct_amounts bigint, "
        "first_ingested_at timestamp_ntz, last_ingested_at timestamp_ntz, amount_changed boolean",
    )


CARD_TXN_REDELIVERIES_SQL = """
SELECT card_no, txn_no, count(*) AS versions, count(DISTINCT amount) AS distinct_amounts,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT amount) > 1 AS amount_changed
FROM card_txns GROUP BY card_no, txn_no HAVING count(*) > 1
"""

def card_month_restatement(card_txns: DataFrame) -> DataFrame:
    """What late and corrected deliveries changed in each month's totals after it closed.

    A transaction counts in the month of its latest delivery. The closed view of a month
    knows only the deliveries that came before the next month began. A delivery is the
    latest one at a month's close if the delivery after it came later than that, so
    both views come from one pass over each transaction's deliveries.
    """
    month = F.trunc(F.to_date("txn_at"), "month")
    closes = F.add_months("month", 1).cast("timestamp_ntz")
    following = F.lead("ingested_at").over(Window.partitionBy("card_no", "txn_no").orderBy("ingested_at"))
    deliveries = (
        card_txns.select("card_no", "txn_no", "ingested_at", "amount", month.alias("month"), following.alias("following"))
        .withColumn("current", F.col("following").isNull())
        .withColumn("closed", (F.col("ingested_at") < closes) & (F.col("current") | (F.col("following") >= closes)))
    )
    txns = (
        deliveries.where("closed OR current")
        .groupBy("card_no", "txn_no", "month")
        .agg(
            F.max("closed").alias("in_closed"),
            F.max("current").alias("in_current"),
            F.max(F.when(F.col("closed"), F.col("amount"))).alias("before"),
            F.max(F.when(F.col("current"), F.col("amount"))).alias("after"),
        )
    )
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    out = txns.groupBy("month").agg(
        F.count_if("in_closed").alias("closed_txns"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("closed_amount"),
        F.count_if("in_current").alias("current_txns"),
        F.coalesce(F.sum("after"), F.lit(0)).alias("current_amount"),
        F.count_if(F.col("in_current") & ~F.col("in_closed")).alias("late_txns"),
        F.count_if(F.col("in_current") & F.col("in_closed") & changed).alias("corrected_txns"),
    )
    return conform(
        out,
        "month date, closed_txns bigint, closed_amount decimal(28,2), current_txns bigint, "
        "current_amount decimal(28,2), late_txns bigint, corrected_txns bigint",
    )


CARD_MONTH_RESTATEMENT_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', txn_at) AS DATE) AS month FROM card_txns),
known AS (
    SELECT m.month, t.card_no, t.txn_no, arg_max({'at': t.txn_at, 'amount': t.amount}, t.ingested_at) AS d
    FROM months m JOIN card_txns t ON t.ingested_at < m.month + INTERVAL 1 MONTH GROUP BY ALL
),
closed AS (SELECT * FROM known WHERE date_trunc('month', d.at) = month),
latest AS (
    SELECT card_no, txn_no, arg_max({'at': txn_at, 'amount': amount}, ingested_at) AS d FROM card_txns GROUP BY ALL
),
present AS (SELECT CAST(date_trunc('month', d.at) AS DATE) AS month, * FROM latest)
SELECT month, count(c.card_no) AS closed_txns, CAST(coalesce(sum(c.d.amount), 0) AS DECIMAL(28,2)) AS closed_amount,
       count(p.card_no) AS current_txns, CAST(coalesce(sum(p.d.amount), 0) AS DECIMAL(28,2)) AS current_amount,
       count(*) FILTER (c.card_no IS NULL) AS late_txns,
       count(*) FILTER (c.card_no IS NOT NULL AND p.card_no IS NOT NULL AND c.d.amount IS DISTINCT FROM p.d.amount) AS corrected_txns
FROM closed c FULL JOIN present p USING (month, card_no, txn_no) GROUP BY month
"""

# Relative standard deviation asked of the distinct-count sketch. The rows
# must be within 5%; HyperLogLog++ at 1% keeps that with a wide margin, and
# small groups are counted exactly by its sparse form.
ACTIVE_CARDS_RSD = 0.01


def approx_monthly_active_cards(card_txns: DataFrame, rsd: float = ACTIVE_CARDS_RSD) -> DataFrame:
    """Rows and approximate distinct cards per month and transaction type."""
    out = card_txns.groupBy(
        F.trunc(F.to_date("txn_at"), "month").alias("month_start"), "type_code"
    ).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.approx_count_distinct("card_no", rsd).alias("active_cards"),
    )
    return conform(out, "month_start date, type_code bigint, txn_rows bigint, active_cards bigint")


# --------------------------------------------------------------- reference SQL

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_no, txn_no
                ORDER BY ingested_at DESC) AS rn FROM card_txns) WHERE rn = 1)"""
_TYPES = "(SELECT DISTINCT code, label FROM ref_codes WHERE list_name = 'txn_type')"
CARD_POINTS_DETAIL_SQL = f"""
SELECT p.run, p.dv, t.card_no, t.txn_no, t.txn_at, ty.label AS type_label, t.amount,
       CAST(CASE WHEN ty.label = 'Compras Tiendas Retail o Asociadas' THEN
                   CASE WHEN t.amount BETWEEN 20000 AND 50000 THEN 300
                        WHEN t.amount BETWEEN 50001 AND 100000 THEN 550
                        WHEN t.amount >= 100001 THEN 700 ELSE 250 END
                 WHEN ty.label IN ('Avance en Efectivo', 'Súper Avance en Efectivo') THEN 250
                 ELSE 0 END AS BIGINT) AS points
FROM {_LATEST} t
JOIN cards c ON c.card_no = t.card_no
JOIN people p ON p.person_id = c.person_id
LEFT JOIN {_TYPES} ty ON ty.code = t.type_code
WHERE t.txn_at >= TIMESTAMP '2026-01-01' AND t.txn_at < TIMESTAMP '2027-01-01'
"""

CARD_POINTS_MONTHLY_SQL = f"""
SELECT strftime(txn_at, '%m%Y') AS month_key,
  CAST(coalesce(sum(CASE WHEN type_label = 'Compras Tiendas Retail o Asociadas' THEN amount END), 0) AS DECIMAL(28,2)) AS purchase_amount,
  CAST(coalesce(sum(CASE WHEN type_label = 'Compras Tiendas Retail o Asociadas' THEN points END), 0) AS BIGINT) AS purchase_points,
  CAST(coalesce(sum(CASE WHEN type_label = 'Avance en Efectivo' THEN amount END), 0) AS DECIMAL(28,2)) AS advance_amount,
  CAST(coalesce(sum(CASE WHEN type_label = 'Avance en Efectivo' THEN points END), 0) AS BIGINT) AS advance_points,
  CAST(coalesce(sum(CASE WHEN type_label = 'Súper Avance en Efectivo' THEN amount END), 0) AS DECIMAL(28,2)) AS super_advance_amount,
  CAST(coalesce(sum(CASE WHEN type_label = 'Súper Avance en Efectivo' THEN points END), 0) AS BIGINT) AS super_advance_points
FROM ({CARD_POINTS_DETAIL_SQL}) d GROUP BY 1
"""

_BRACKETS = "(SELECT DISTINCT code, low_value, high_value, rate FROM ref_codes WHERE list_name = 'levy_bracket')"
ADVANCE_LEVY_DETAIL_SQL = f"""
SELECT p.run, p.dv, t.card_no, t.txn_no, t.txn_at, ty.label AS type_label, t.total_amount,
       CAST(round(t.total_amount * coalesce(b.rate, (SELECT max(rate) FROM {_BRACKETS} WHERE low_value = 600001)) / 100, 0) AS BIGINT) AS levy
FROM {_LATEST} t
JOIN cards c ON c.card_no = t.card_no
JOIN people p ON p.person_id = c.person_id
JOIN {_TYPES} ty ON ty.code = t.type_code
LEFT JOIN {_BRACKETS} b ON t.total_amount BETWEEN b.low_value AND b.high_value
WHERE t.txn_at >= TIMESTAMP '2026-01-01' AND t.txn_at < TIMESTAMP '2027-01-01'
  AND ty.label IN ('Avance en Efectivo', 'Súper Avance en Efectivo')
"""

ADVANCE_LEVY_MONTHLY_SQL = f"""
WITH a AS (
  SELECT strftime(t.txn_at, '%m%Y') AS month_key, ty.label AS type_label,
         CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(28,2)) AS total_amount_sum
  FROM {_LATEST} t JOIN {_TYPES} ty ON ty.code = t.type_code
  WHERE t.txn_at >= TIMESTAMP '2026-01-01' AND t.txn_at < TIMESTAMP '2027-01-01'
    AND ty.label IN ('Avance en Efectivo', 'Súper Avance en Efectivo')
  GROUP BY 1, 2),
l AS (SELECT strftime(txn_at, '%m%Y') AS month_key, type_label, sum(levy) AS levy_sum
      FROM ({ADVANCE_LEVY_DETAIL_SQL}) d GROUP BY 1, 2)
SELECT a.month_key, a.type_label, a.total_amount_sum, CAST(coalesce(l.levy_sum, 0) AS BIGINT) AS levy_sum
FROM a LEFT JOIN l ON l.month_key = a.month_key AND l.type_label = a.type_label
"""

APPROX_MONTHLY_ACTIVE_CARDS_SQL = """
SELECT CAST(date_trunc('month', txn_at) AS DATE) AS month_start, type_code, count(*) AS txn_rows,
       count(DISTINCT card_no) AS active_cards
FROM card_txns GROUP BY 1, 2
"""

# --------------------------------------------------------------- month-end run


def _sum_or_zero(df: DataFrame, expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint")


def control_totals(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """One row per table: its row count and the sum of its value column."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(value), F.lit(0)).alias("value_total"))
        .select(F.lit(name).alias("table_name"), "row_count", F.col("value_total").cast("bigint"))
        for name, (df, value) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, CONTROL_COLUMNS)


def reconcile_points(detail: DataFrame, monthly: DataFrame) -> list[str]:
    """Differences between the monthly points totals and the detail's sums."""
    d = detail.agg(
        *[
            _type_sum(c, label).alias(f"{c}_{i}")
            for i, label in enumerate((PURCHASE, ADVANCE, SUPER_ADVANCE))
            for c in ("amount", "points")
        ]
    ).first()
    m = monthly.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in (
                "purchase_amount",
                "purchase_points",
                "advance_amount",
                "advance_points",
                "super_advance_amount",
                "super_advance_points",
            )
        ]
    ).first()
    return [f"{name}: detail {dv} != monthly {mv}" for name, dv, mv in zip(m.asDict(), d, m) if dv != mv]


def reconcile_levy(detail: DataFrame, monthly: DataFrame) -> list[str]:
    d = detail.agg(F.coalesce(F.sum("levy"), F.lit(0))).first()[0]
    m = monthly.agg(F.coalesce(F.sum("levy_sum"), F.lit(0))).first()[0]
    return [] if d == m else [f"levy: detail {d} != monthly {m}"]


def card_month_end_run(
    tables: Tables,
    store: TableStore,
    as_of: dt.date = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuilds the points and levy detail and summary tables for ``as_of``.

    The four tables are written as new versions; they are published together
    only when the brackets do not overlap and each summary reconciles with
    its detail. Otherwise nothing is published and the run raises. Returns
    the control totals of the published versions.
    """
    run_id = run_id or new_run_id()
    ref = tables.ref_codes
    brackets = levy_brackets(ref)
    check_brackets(brackets)

    # One pass over the feed: the year's latest deliveries, cut from their
    # lineage in the shared folder so the four tables do not each re-read it.
    year_txns = checkpoint(year_transactions(tables.card_txns, ref, as_of))
    known = with_holder(year_txns, tables.cards, tables.people)

    points_path = store.write(conform(points_rows(known), POINTS_DETAIL_COLUMNS), "card_points_detail", run_id)
    points_detail = store.read_version(points_path)
    advances = known.where(F.col("type_label").isin(*ADVANCE_TYPES))
    levy_path = store.write(
        conform(levy_rows(advances, brackets), LEVY_DETAIL_COLUMNS), "advance_levy_detail", run_id
    )
    levy_detail = store.read_version(levy_path)
    pm_path = store.write(card_points_monthly(points_detail), "card_points_monthly", run_id)
    lm_path = store.write(advance_levy_monthly(year_txns, levy_detail), "advance_levy_monthly", run_id)
    points_monthly, levy_monthly = store.read_version(pm_path), store.read_version(lm_path)

    problems = reconcile_points(points_detail, points_monthly) + reconcile_levy(levy_detail, levy_monthly)
    if problems:
        raise ValueError("month-end checks failed, nothing published: " + "; ".join(problems))
    store.publish(
        {
            "card_points_detail": points_path,
            "card_points_monthly": pm_path,
            "advance_levy_detail": levy_path,
            "advance_levy_monthly": lm_path,
        },
        run_id,
    )
    return control_totals(
        {
            "card_points_detail": (points_detail, F.col("points")),
            "card_points_monthly": (
                points_monthly,
                F.col("purchase_points") + F.col("advance_points") + F.col("super_advance_points"),
            ),
            "advance_levy_detail": (levy_detail, F.col("levy")),
            "advance_levy_monthly": (levy_monthly, F.col("levy_sum")),
        }
    )


def has_repeated_keys(df: DataFrame, keys: list[str]) -> bool:
    return not df.groupBy(*keys).count().where(F.col("count") > 1).isEmpty()


def refresh_table(
    store: TableStore,
    table: str,
    df: DataFrame,
    keys: list[str],
    run_id: str | None = None,
    joined: list[tuple[DataFrame, str]] | None = None,
) -> DataFrame:
    """Full refresh of one table: writes a new version, checks that ``keys``
    identify its rows, then publishes it and returns the published rows.

    A job whose feed has one row per key already can repeat a row only by joining a
    table that repeats its own key. Given as ``joined`` (table and key), these smaller
    tables are checked before the write instead of the result after it.
    """
    run_id = run_id or new_run_id()
    repeated = any(has_repeated_keys(other, [key]) for other, key in joined or [])
    if not repeated:
        path = store.write(df, table, run_id)
        repeated = joined is None and has_repeated_keys(store.read_version(path), keys)
    if repeated:
        raise ValueError(f"{table}: repeated keys {keys}, previous version kept")
    store.publish({table: path}, run_id)
    return store.read_version(path)


def _card_dimensions(t: Tables) -> list[tuple[DataFrame, str]]:
    return [(t.cards, "card_no"), (t.people, "person_id"), (code_list(t.ref_codes, "txn_type"), "code")]


# --------------------------------------------------------------- runners


def run_card_points_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    detail = card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes)
    return refresh_table(lasting_store(spark, "card_points_detail", base_dir), "card_points_detail", detail, ["card_no", "txn_no"], joined=_card_dimensions(t))


def run_card_points_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    monthly = card_points_monthly(card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes))
    return refresh_table(lasting_store(spark, "card_points_monthly", base_dir), "card_points_monthly", monthly, ["month_key"])


def run_advance_levy_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    detail = advance_levy_detail(t.card_txns, t.cards, t.people, t.ref_codes)
    return refresh_table(lasting_store(spark, "advance_levy_detail", base_dir), "advance_levy_detail", detail, ["card_no", "txn_no"], joined=_card_dimensions(t))


def run_advance_levy_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    monthly = advance_levy_months(t.card_txns, t.cards, t.people, t.ref_codes)
    store = lasting_store(spark, "advance_levy_monthly", base_dir)
    return refresh_table(store, "advance_levy_monthly", monthly, ["month_key", "type_label"])


def run_card_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_month_end_run(Tables(spark, base_dir), job_store(spark, "card_month_end_run"))


def run_card_month_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_month_restatement(Tables(spark, base_dir).card_txns)


def run_card_txn_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_txn_redeliveries(Tables(spark, base_dir).card_txns)


def run_approx_monthly_active_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_monthly_active_cards(Tables(spark, base_dir).card_txns)
