"""Rates documents by how likely a language model finds their text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing, trained
on the whole text of documents labelled as good. Its symbols are ``CLASSES`` classes of
bytes, and it looks ``ORDER`` - 1 symbols back. N-grams of all texts are counted; joins
of each order's counts with its contexts and with the order below give every n-gram's
cost in bits. These tables grow with the corpus and are spread over the cluster.

N-grams that make up at least 1 / ``COMMON`` of all text are looked up on the spot: there
can't be more than ``COMMON`` of them, 200 MB at worst, and usually far fewer hold nearly
all text. The rest of a document's n-grams are joined with the table of costs, where none
of them can be frequent enough to crowd a task.

A document is rejected when its perplexity is above the ``KEPT`` quantile of trusted
documents in its language, times ``MARGIN``. These are trusted documents that the model
was not trained on, one in ``HELD_OUT``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored, whole_rows
from ledgerline.llm.words import text_bytes

CLASSES = 48
ORDER = 6
COMMON = 1 << 24
HELD_OUT = 4
KEPT = 0.99
MARGIN = 1.15
#: Trusted documents that a language needs for a threshold of its own.
LEAST_TRUSTED = 30
#: Each text is scored as if so many symbols of average difficulty came with it, so that a few odd ones don't condemn a short text.
STEADY = 60
PIECE = 4 << 20
#: Counts of n-grams travel in so many shards, a prime number to make them even.
SHARDS = 4093
#: N-grams that a task holds before it passes their counts on.
HELD = 2_000_000

#: Class 0 is blank space, 1 a line break, 2 to 27 the letters a to z; then capitals, digits and kinds of marks.
_CLASS = np.zeros(256, np.uint8)
_CLASS[10] = 1
_CLASS[97:123] = np.arange(2, 28)
_CLASS[65:91] = 28
_CLASS[48:58] = 29
for _marks, _class in ((".", 30), (",;:", 31), ("!?", 32), ("'\"()-/", 33), ("#$%&*+<=>@[\\]^_`{|}~", 34)):
    _CLASS[list(_marks.encode())] = _class
_CLASS[128:192] = 35 + np.arange(64) % 11
_CLASS[192:224] = 46
_CLASS[224:256] = 47


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte. Before a text stands blank space."""
    symbols = _CLASS[data].astype(np.int64)
    out = symbols.copy()
    starts, ends = bounds[:-1], bounds[1:]
    for back in range(1, ORDER):
        part = np.zeros_like(symbols)
        part[back:] = symbols[:-back]
        for k in range(back):
            at = starts[starts + k < ends] + k
            part[at] = 0
        out += part * CLASSES**back
    return out


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts ``low`` to ``high`` at a time: their bounds, their distinct n-grams, and which of these ends at each byte."""
    data, bounds = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + PIECE, side="right")) - 1)
        own = bounds[low : high + 1] - bounds[low]
        found = pa.array(grams(data[bounds[low] : bounds[high]], own)).dictionary_encode()
        yield low, high, own, found.dictionary.to_numpy(), found.indices.to_numpy()
        low = high


def _summed(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("gram").aggregate([("used", "sum"), ("n", "sum")])


def _by_shard(counts: pa.Table) -> pa.RecordBatch:
    """One row per shard: far smaller to shuffle than a row per n-gram. Equal counts stand together, as they compress best so."""
    gram, used, n = (counts[name].to_numpy() for name in ("gram", "used_sum", "n_sum"))
    order = np.lexsort((gram, n, used, gram % SHARDS))
    shards, starts = np.unique(gram[order] % SHARDS, return_index=True)
    bounds = np.append(starts, len(gram)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(bounds, x[order]) for x in ((gram // SHARDS).astype(np.int32), used, n)]
    return pa.RecordBatch.from_arrays([pa.array(shards), *lists], ["shard", "high", "used", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False)
        for low, high, bounds, distinct, which in _pieces(batch["text"]):
            used = np.bincount(which, minlength=len(distinct))
            n = np.bincount(which[np.repeat(learn[low:high], np.diff(bounds))], minlength=len(distinct))
            held.append(pa.table({"gram": distinct, "used": used, "n": n}))
            if sum(map(len, held)) > HELD:
                merged = _summed(held)
                held = [merged.rename_columns(["gram", "used", "n"])]
                if len(merged) > HELD // 2:
                    yield _by_shard(merged)
                    held = []
    if held:
        yield _by_shard(_summed(held))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What counts of 1, 2 and more lose, from how many n-grams have each count."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    steps = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    return tuple(min(k, max(0.1, k - (k + 1) * y * b / a)) if a else 0.5 * k for k, a, b in steps)


def gram_costs(texts: DataFrame) -> DataFrame:
    """Every n-gram in ``texts`` (``text``, ``learn``): ``gram``, ``used`` (how often it occurs)
    and ``bits`` (what its last symbol costs after the others, by the texts to ``learn`` from)."""
    shards = texts.select("text", "learn").mapInArrow(_count, "shard long, high array<int>, used array<long>, n array<long>")
    counts = shards.repartition("shard").select("shard", F.inline(F.arrays_zip("high", "used", "n")))
    counts = counts.select((F.col("high") * F.lit(SHARDS).cast("long") + F.col("shard")).alias("gram"), "used", "n")
    levels = [stored(counts.groupBy("gram").agg(F.sum("used").alias("used"), F.sum("n").alias("n")), "gram-counts")]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the symbols seen before an n-gram
        shorter = levels[-1].groupBy((F.col("gram") % CLASSES**order).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(stored(shorter, f"gram-counts-{order}"))
    costs = None
    for order, level in enumerate(reversed(levels), 1):
        one, two, more = _discounts(level)
        loss = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        rows = level.withColumn("context", F.floor(F.col("gram") / CLASSES)).withColumn("loss", loss)
        rows = rows.join(rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("loss").alias("left")), "context")
        if costs is None:
            rows = rows.withColumn("lower", F.lit(1 / CLASSES))
        else:
            shorter = costs.select(F.col("gram").alias("ending"), F.col("chance").alias("lower"))
            rows = rows.join(shorter, F.col("gram") % CLASSES ** (order - 1) == F.col("ending"))
        chance = (F.col("n") - F.col("loss") + F.col("left") * F.col("lower")) / F.col("total")
        costs = rows.withColumn("chance", F.when(F.col("total") > 0, chance).otherwise(F.col("lower")))
    return stored(costs.select("gram", "used", (-F.log2("chance")).alias("bits")), "gram-costs")


def _score(shared_costs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, costs = shared_costs.value
        for batch in batches:
            others = batch.drop_columns(["text"])
            for low, high, bounds, distinct, which in _pieces(batch["text"]):
                place = np.searchsorted(common[:-1], distinct)
                hit = common[place] == distinct
                total = np.concatenate(([0.0], np.cumsum(np.where(hit, costs[place], 0.0)[which], dtype=np.float64)))
                rare = np.flatnonzero(~hit[which])
                more = [
                    pa.array(total[bounds[1:]] - total[bounds[:-1]]),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(np.searchsorted(rare, bounds).astype(np.int32), distinct[which[rare]]),
                ]
                yield pa.RecordBatch.from_arrays([*others.slice(low, high - low).columns, *more], [*others.schema.names, "bits", "symbols", "rare"])

    return run


def with_cost(documents: DataFrame, costs: DataFrame, common: int = COMMON) -> DataFrame:
    """``documents`` with ``bits``, the cost of the whole text, and ``symbols``, its length
    in bytes, instead of ``text``. ``costs`` must hold all their n-grams."""
    total = costs.agg(F.sum("used")).first()[0] or 0
    frequent = costs.where(F.col("used") >= total / common).select("gram", "bits").toArrow().sort_by("gram")
    # a last entry that no n-gram equals, for those above all others
    table = np.append(frequent["gram"].to_numpy(), -1), np.append(frequent["bits"].to_numpy(), 0.0).astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast(table)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    scored = documents.mapInArrow(_score(shared), f"{schema}, bits double, symbols long, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-costs")
    rare = scored.select("row", F.explode("rare").alias("gram")).join(costs.select("gram", F.col("bits").alias("cost")), "gram")
    rare = rare.groupBy("row").agg(F.sum("cost").alias("cost"))
    whole = F.col("bits") + F.coalesce("cost", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").withColumn("bits", whole).drop("row", "cost")


def _held_out(doc_id: str) -> Column:
    """Whether the model is not to learn from this document. A null id counts as not held out."""
    return F.pmod(F.xxhash64(doc_id), F.lit(HELD_OUT)) == 0


def rate_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``lang``, ``perplexity`` (by symbol),
    ``threshold`` (of the language), ``keep`` and ``text_hash``.

    Null and empty texts have no perplexity and are rejected. A null language is a
    language of its own; one with few trusted documents takes the threshold of all.
    Without any trusted document everything with text is kept.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("good_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # labels grow with the corpus, so their ids are merged with the documents' at every size; texts that are held out anyway stay where they are
    learned = texts.where(~_held_out("doc_id")).join(good.hint("merge"), F.col("doc_id") == F.col("good_id"), "left")
    learned = learned.select("text", F.col("good_id").isNotNull().alias("learn"))
    costs = gram_costs(learned.union(texts.where(_held_out("doc_id")).select("text", F.lit(False))))
    slim = documents.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), "text")
    rows = stored(with_cost(slim, costs), "document-costs")
    known = stored(rows.where("symbols > 0").join(good.where(_held_out("good_id")), F.col("doc_id") == F.col("good_id"), "left_semi"), "trusted-costs")
    usual, n_known = known.agg(F.sum("bits") / F.sum("symbols"), F.count("*")).first()
    usual = usual or 0.0
    perplexity = F.pow(F.lit(2.0), (F.col("bits") + usual * STEADY) / (F.col("symbols") + STEADY))
    limit = F.percentile_approx(perplexity, F.lit(KEPT), F.lit(10000)) * MARGIN
    overall = known.agg(limit).first()[0] if n_known else float("inf")
    limits = known.groupBy(F.col("lang").alias("_lang")).agg(limit.alias("_limit"), F.count("*").alias("_n")).where(F.col("_n") >= LEAST_TRUSTED)
    rows = rows.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    rows = rows.withColumn("perplexity", F.when(F.col("symbols") > 0, perplexity)).withColumn("threshold", F.coalesce("_limit", F.lit(overall)))
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return rows.select("doc_id", "lang", "perplexity", "threshold", keep.alias("keep"), "text_hash")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    rejected = rate_documents(documents, labels).where("NOT keep").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.col("text_hash").alias("_hash")
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & F.col("row.lang").eqNullSafe(F.col("_lang")) & (F.xxhash64("row.text") == F.col("_hash"))
    return whole_rows(documents).join(rejected, same, "left_anti").select("row.*")


def run_rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rating of every document."""
    return rate_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
