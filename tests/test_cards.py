import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import cards
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same, rows_of


def test_points_detail(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    df = cards.card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes)
    assert_same(df, duck, cards.CARD_POINTS_DETAIL_SQL)


def test_points_monthly(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    df = cards.card_points_monthly(cards.card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes))
    assert_same(df, duck, cards.CARD_POINTS_MONTHLY_SQL)


def test_levy_detail_and_monthly(spark, duck, sf_dir):
    t = Tables(spark, sf_dir)
    detail = cards.advance_levy_detail(t.card_txns, t.cards, t.people, t.ref_codes)
    assert_same(detail, duck, cards.ADVANCE_LEVY_DETAIL_SQL)
    year = cards.year_transactions(t.card_txns, t.ref_codes, dt.date(2026, 7, 1))
    assert_same(cards.advance_levy_monthly(year, detail), duck, cards.ADVANCE_LEVY_MONTHLY_SQL)


def test_redeliveries(spark, duck, sf_dir):
    assert_same(cards.run_card_txn_redeliveries(spark, sf_dir), duck, cards.CARD_TXN_REDELIVERIES_SQL)


def test_month_restatement(spark, duck, sf_dir):
    assert_same(cards.run_card_month_restatement(spark, sf_dir), duck, cards.CARD_MONTH_RESTATEMENT_SQL)


def test_month_restatement_of_late_and_moved_transactions(spark):
    """Rows made up for the test: one corrected after the close, one late, one moved to another month."""
    rows = [
        (1, 1, "2026-01-05", "2026-01-06", 10), (1, 1, "2026-01-05", "2026-02-01", 12),
        (1, 2, "2026-01-31", "2026-02-01", None),
        (1, 3, "2026-01-07", "2026-01-08", 5), (1, 3, "2026-02-07", "2026-02-08", 5), (1, 3, "2026-02-07", "2026-02-08", 5),
    ]
    txns = spark.createDataFrame(rows, "card_no long, txn_no long, txn_at string, ingested_at string, amount int")
    txns = txns.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("txn_at", "ingested_at")})
    got = [tuple(r)[1:] for r in cards.card_month_restatement(txns).orderBy("month").collect()]
    assert got == [(2, 15, 2, 12, 1, 1), (1, 5, 1, 5, 0, 0)]


def test_approx_active_cards_within_five_percent(spark, duck, sf_dir):
    got = {(r.month_start, r.type_code): (r.txn_rows, r.active_cards)
           for r in cards.run_approx_monthly_active_cards(spark, sf_dir).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck.execute(cards.APPROX_MONTHLY_ACTIVE_CARDS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, (rows, exact) in want.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - exact) <= 0.05 * exact


def ref_rows(brackets):
    rows = [
        ("txn_type", 101, cards.PURCHASE, None, None, None, None),
        ("txn_type", 102, cards.ADVANCE, None, None, None, None),
        ("txn_type", 103, cards.SUPER_ADVANCE, None, None, None, None),
        ("txn_type", 104, "Pago de Cuentas", None, None, None, None),
    ]
    for code, lo, hi, rate in brackets:
        rows.append(("levy_bracket", code, f"T{code}", None, Decimal(lo), Decimal(hi), Decimal(rate)))
    return rows


BRACKETS = [(1, "10000", "100000", "1"), (2, "100001", "600000", "3"), (3, "600001", "800000", "7")]


def small_feed(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    txns = [
        # purchase on a band edge, delivered twice with a corrected amount
        (1, 1, ts("2026-02-03 10:00:00"), 101, Decimal("50000.50"), Decimal("1.00"), "m", ts("2026-02-03 11:00:00")),
        (1, 1, ts("2026-02-03 10:00:00"), 101, Decimal("50001.00"), Decimal("1.00"), "m", ts("2026-02-05 11:00:00")),
        (1, 2, ts("2026-02-04 10:00:00"), 102, Decimal("5000.00"), Decimal("5000.00"), None, ts("2026-02-04 11:00:00")),
        (1, 3, ts("2026-03-04 10:00:00"), 103, Decimal("700000.00"), Decimal("700000.00"), None, ts("2026-03-04 11:00:00")),
        (1, 4, ts("2026-03-05 10:00:00"), 104, Decimal("10.00"), Decimal("10.00"), "x", ts("2026-03-05 11:00:00")),
        (1, 5, ts("2025-12-31 23:59:59"), 101, Decimal("10.00"), Decimal("10.00"), "x", ts("2026-01-01 11:00:00")),
        (2, 1, ts("2026-04-01 00:00:00"), 102, None, None, None, ts("2026-04-01 11:00:00")),  # unknown card
        (1, 6, ts("2026-04-06 10:00:00"), None, Decimal("150000.00"), None, "y", ts("2026-04-06 11:00:00")),
    ]
    card_txns = spark.createDataFrame(txns, SCHEMAS["card_txns"])
    card_rows = spark.createDataFrame([(1, 10, dt.date(2020, 1, 1), "A")], SCHEMAS["cards"])
    person = dict.fromkeys([f.split()[0] for f in SCHEMAS["people"].split(", ")])
    person.update(person_id=10, run=777, dv="k", first_name="a", surname="b")
    people = spark.createDataFrame([tuple(person.values())], SCHEMAS["people"])
    return card_txns, card_rows, people


def test_points_and_levy_rules(spark):
    card_txns, card_rows, people = small_feed(spark)
    ref = spark.createDataFrame(ref_rows(BRACKETS), SCHEMAS["ref_codes"])
    pts = {r.txn_no: r for r in cards.card_points_detail(card_txns, card_rows, people, ref).collect()}
    assert set(pts) == {1, 2, 3, 4, 6}
    assert pts[1].points == 550 and pts[1].amount == Decimal("50001.00")
    assert pts[2].points == 250 and pts[3].points == 250 and pts[4].points == 0 and pts[6].points == 0
    assert pts[6].type_label is None and pts[1].run == 777
    levy = {r.txn_no: r.levy for r in cards.advance_levy_detail(card_txns, card_rows, people, ref).collect()}
    # 5,000 is in no bracket: the 600,001 bracket (7%) applies.
    assert levy == {2: 350, 3: 49000}
    monthly = {r.month_key: r for r in cards.card_points_monthly(
        cards.card_points_detail(card_txns, card_rows, people, ref)).collect()}
    assert set(monthly) == {"022026", "032026", "042026"}
    assert monthly["042026"].purchase_points == 0 and monthly["022026"].purchase_points == 550


def test_overlapping_brackets_fail(spark):
    card_txns, card_rows, people = small_feed(spark)
    bad = BRACKETS + [(4, "90000", "100500", "2")]
    ref = spark.createDataFrame(ref_rows(bad), SCHEMAS["ref_codes"])
    with pytest.raises(ValueError, match="overlapping"):
        cards.advance_levy_detail(card_txns, card_rows, people, ref)


def test_month_end_run_publishes_all_or_nothing(spark, sf_dir, scratch):
    store = TableStore(spark, f"{scratch}/month-end")
    t = Tables(spark, sf_dir)
    control = {r.table_name: r for r in cards.card_month_end_run(t, store).collect()}
    assert set(control) == {"card_points_detail", "card_points_monthly", "advance_levy_detail", "advance_levy_monthly"}
    assert control["card_points_detail"].value_total == control["card_points_monthly"].value_total
    assert control["advance_levy_detail"].value_total == control["advance_levy_monthly"].value_total
    first = store.current_path("card_points_detail")
    detail = store.read("card_points_detail")
    assert detail.count() == control["card_points_detail"].row_count

    # A run with overlapping brackets fails and leaves the published versions alone.
    class Overlapping:
        def __getattr__(self, name):
            if name == "ref_codes":
                extra = spark.createDataFrame(
                    [("levy_bracket", 99, "x", None, Decimal("1"), Decimal("999999"), Decimal("1"))], SCHEMAS["ref_codes"])
                return t.ref_codes.unionByName(extra)
            return getattr(t, name)

    with pytest.raises(ValueError):
        cards.card_month_end_run(Overlapping(), store)
    assert store.current_path("card_points_detail") == first


def test_writes_never_target_an_input(spark, sf_dir, scratch):
    store = TableStore(spark, f"{scratch}/guard")
    t = Tables(spark, sf_dir)
    path = store.write(t.cards, "cards_copy", "r1")
    # A new version may read the previous one, but never the folder it replaces.
    store.write(spark.read.parquet(path), "cards_copy", "r2")
    with pytest.raises(ValueError, match="refusing"):
        store.write(spark.read.parquet(path), "cards_copy", "r1")
