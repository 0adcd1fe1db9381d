import os
import shutil

from pyspark.sql import functions as F

from ledgerline.plans import card_ingest, cards
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Tables, table_path
from ledgerline.streaming import card_points
from tests.compare import assert_same, rows_of


def test_ingest_clean_table(spark, duck, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    store = TableStore(spark, f"{scratch}/ingest")
    clean = card_ingest.card_txn_ingest(t, store)
    assert_same(clean, duck, card_ingest.CARD_TXN_INGEST_SQL)
    quarantine = store.read(card_ingest.QUARANTINE_TABLE)
    keys = t.card_txns.select("card_no", "txn_no").distinct().count()
    assert clean.count() + quarantine.count() == keys
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    # The clean table is partitioned by month on disk.
    path = store.current_path(card_ingest.CLEAN_TABLE).replace("file:", "")
    assert any(name.startswith("txn_month=") for name in os.listdir(path))
    # A rerun publishes the same table.
    again = card_ingest.card_txn_ingest(t, store)
    assert rows_of(again.collect()) == rows_of(clean.collect())


def test_stream_over_whole_feed_equals_batch(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    feed = card_points.single_file_glob(table_path(sf_dir, "card_txns"))
    got = card_points.card_points_streaming(spark, feed, t, f"{scratch}/stream-one")
    want = cards.card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stream_restart_with_late_and_redelivered_rows(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    feed = t.card_txns
    # Cut the table into three arrival slices by ingested_at.
    bounds = feed.select(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), [0.4, 0.8])).first()[0]
    stamp = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    slices = [stamp < bounds[0], (stamp >= bounds[0]) & (stamp < bounds[1]), stamp >= bounds[1]]
    staging = f"{scratch}/feed-slices"
    for i, cond in enumerate(slices):
        feed.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{staging}/part{i}")
    live = f"{scratch}/feed-live"
    os.makedirs(live)

    def arrive(i):
        src = f"{staging}/part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(live, f"slice{i}-{name}"))

    root = f"{scratch}/stream-restart"
    arrive(0)
    arrive(1)
    first = card_points.card_points_streaming(spark, live, t, root, max_files_per_trigger=1)
    assert first.count() > 0
    arrive(2)
    got = card_points.card_points_streaming(spark, live, t, root, max_files_per_trigger=1)
    want = cards.card_points_detail(t.card_txns, t.cards, t.people, t.ref_codes)
    assert rows_of(got.collect()) == rows_of(want.collect())
