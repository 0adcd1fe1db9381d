"""Finds benchmark passages in training documents, also with replaced words.

Spaced seeds: a mask such as ``1101100111`` slides over the words and hashes only
the marked ones, so a replaced word under a gap does not hide a match. The
documents' hashes are joined with the benchmark's; each hit places a document on
an item, and the words around it are compared one by one. A stretch counts as a
leak when it scores ``MIN_SCORE``: 1 for each equal word, ``-MISMATCH`` for each
other. Items too short for that score count when they are there as a whole, from
``MIN_SCORE`` words on also with one word replaced; those shorter than every mask are
found by a hash of all their words.

A filter of fixed size made from all benchmark hashes lets the scan of the
documents pass on only stretches that can match, so the joins see few rows. It
never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored, whole_rows
from ledgerline.llm.words import WordHasher, mix

MASKS = ("11101011", "1101100111", "110010100111")
MIN_SCORE = 10
#: Words that a passage must have for its document to go: shorter ones are found anywhere.
EVIDENCE = 5
MISMATCH = 3
#: Bits of the filter of benchmark hashes: 16 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 27
#: Words kept on either side of the first and last hit of a stretch.
MARGIN = 24


def seed_hashes(words: np.ndarray, mask: str, number: int) -> np.ndarray:
    """A hash for each place where the mask fits, over all words in a row."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, number + 1, np.uint64)
    for place in (i for i, kept in enumerate(mask) if kept == "1"):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[place : place + n]
    return mix(out)


def whole_mask(n_words: int) -> tuple[int, str]:
    """Number and mask of the hash of all words of an item that is shorter than every mask."""
    return len(MASKS) + n_words, "1" * n_words


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose two bits are set."""
    slots = hashes & np.uint64(FILTER_BITS - 1)
    found = np.flatnonzero((bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1))
    slots = (hashes[found] >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)
    return found[((bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)) == 1]


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        words, bounds = hasher.words(batch["text"])
        for i, item in enumerate(batch["item_id"]):
            own = words[bounds[i] : bounds[i + 1]]
            whole = len(own) if len(own) < min(map(len, MASKS)) else 0
            hashes = [seed_hashes(own, mask, k) for k, mask in ([whole_mask(whole)] if whole else enumerate(MASKS))]
            places = np.concatenate([np.arange(len(x), dtype=np.int32) for x in hashes])
            n = len(places)
            yield pa.RecordBatch.from_pydict(
                {
                    "item_id": pa.array([item.as_py()] * n, pa.int64()),
                    "seed": np.concatenate(hashes).view(np.int64),
                    "item_at": places,
                    "whole": np.full(n, whole, np.int32),
                }
            )


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        words, bounds = hasher.words(batch["text"])
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), words.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["item_id"], lists], ["item_id", "item_words"])


def benchmark_filter(seeds: DataFrame) -> np.ndarray:
    """The filter of all benchmark hashes: at most ``FILTER_BITS`` / 64 rows reach the driver."""
    both = seeds.select(F.explode(F.array("seed", F.shiftrightunsigned("seed", 32))).alias("hash"))
    slots = both.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("slot"))
    rows = (
        slots.groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _stretches(shared_filter, whole: list[int]):
    """Cuts out of each document the stretches that hold hashes of the benchmark, which
    has items of ``whole`` words that are hashed as a whole."""
    masks = [*enumerate(MASKS), *map(whole_mask, whole)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = WordHasher(), shared_filter.value
        for batch in batches:
            words, bounds = hasher.words(batch["text"])
            places, seeds = [], []
            for k, mask in masks:
                hashes = seed_hashes(words, mask, k)
                found = _in_filter(bits, hashes)
                text = np.searchsorted(bounds, found, side="right") - 1
                inside = found + len(mask) <= bounds[text + 1]
                places.append(found[inside])
                seeds.append(hashes[found[inside]])
            at, seed = np.concatenate(places), np.concatenate(seeds)
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order]
            text = np.searchsorted(bounds, at, side="right") - 1
            apart = np.flatnonzero((np.diff(at) > MARGIN) | (np.diff(text) > 0)) + 1
            rows: dict[str, list] = {"doc_id": [], "start": [], "words": [], "seeds": []}
            for a, b in zip([0, *apart], [*apart, len(at)]) if len(at) else ():
                t = int(text[a])
                low = max(int(bounds[t]), int(at[a]) - MARGIN)
                high = min(int(bounds[t + 1]), int(at[b - 1]) + 2 * MARGIN)
                rows["doc_id"].append(batch["doc_id"][t].as_py())
                rows["start"].append(low - int(bounds[t]))
                rows["words"].append(words[low:high].view(np.int64))
                rows["seeds"].append(
                    [{"seed": s, "at": p} for s, p in zip(seed[a:b].view(np.int64).tolist(), (at[a:b] - low).tolist())]
                )
            yield pa.RecordBatch.from_pydict(rows, schema=_STRETCH)

    return run


_STRETCH = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "words": pa.list_(pa.int64()),
        "seeds": pa.list_(pa.struct({"seed": pa.int64(), "at": pa.int32()})),
    }
)


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int, int]:
    """The best stretch of ``words`` laid on ``item`` with ``item[0]`` at ``words[shift]``:
    its score, its first place in ``words``, its length and its number of equal words."""
    low, high = max(shift, 0), min(shift + len(item), len(words))
    if high <= low:
        return 0, 0, 0, 0
    same = words[low:high] == item[low - shift : high - shift]
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -MISMATCH))))
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    begin = int(np.argmin(total[: end + 1]))
    return int(total[end] - total[begin]), low + begin, end - begin, int(same[begin:end].sum())


def short_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Place, length and number of equal words of an item too short to score
    ``MIN_SCORE`` with a word replaced, if ``words`` have it as a whole at ``shift``."""
    n = len(item)
    if n >= MIN_SCORE + MISMATCH + 1 or shift < 0 or shift + n > len(words):
        return None
    same = int((words[shift : shift + n] == item).sum())
    return (shift, n, same) if same >= n - (n >= MIN_SCORE) else None


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"doc_id": [], "item_id": [], "doc_word": [], "n_words": [], "n_same": []}
        for r in batch.to_pylist():
            laid = np.array(r["words"]), np.array(r["item_words"]), r["shift"]
            score, *best = best_overlap(*laid)
            if found := best if score >= MIN_SCORE else short_overlap(*laid):
                at, length, same = found
                for name, value in zip(rows, (r["doc_id"], r["item_id"], r["start"] + at, length, same)):
                    rows[name].append(value)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in rows.items()})


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    ``doc_id``, ``item_id``, ``doc_word`` (first word of the passage in the document,
    from 0), ``n_words`` and ``n_same`` (its words, and those equal to the item's).

    Null and empty texts share nothing. Items shorter than ``MIN_SCORE`` words are
    found only when copied whole, so an item of one word is found wherever that word is. Repeated rows give one result; of several passages from one item
    the one with most equal words is given, then the first. A null id stays null.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    seeds = stored(items.mapInArrow(_benchmark_seeds, "item_id long, seed long, item_at int, whole int"), "benchmark-seeds")
    shared_filter = spark.sparkContext.broadcast(benchmark_filter(seeds))
    whole = [r["whole"] for r in seeds.where("whole > 0").select("whole").distinct().collect()]
    stretches = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(
        _stretches(shared_filter, whole),
        "doc_id long, start long, words array<long>, seeds array<struct<seed: long, at: int>>",
    )
    stretches = stored(stretches.withColumn("stretch", F.xxhash64("doc_id", "start", "words")), "benchmark-stretches")
    hits = (
        stretches.select("stretch", F.inline("seeds"))
        .join(seeds, "seed")
        .select("stretch", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    candidates = (
        hits.join(stretches.select("stretch", "doc_id", "start", "words"), "stretch")
        .join(items.mapInArrow(_word_lists, "item_id long, item_words array<long>"), "item_id")
        .select("doc_id", "item_id", "start", "shift", "words", "item_words")
    )
    found = candidates.mapInArrow(_compare, "doc_id long, item_id long, doc_word long, n_words long, n_same long")
    best = F.max(F.struct("n_same", (-F.col("doc_word")).alias("before"), "n_words")).alias("best")
    return (
        found.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.before")).alias("doc_word"), "best.n_words", "best.n_same")
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage of ``EVIDENCE`` words with the benchmark, all
    columns kept. Rows with the id of a document that does, go with it."""
    leaks = benchmark_overlaps(documents, benchmark).where(F.col("n_words") >= EVIDENCE).select(F.col("doc_id").alias("leaked_id")).distinct()
    return whole_rows(documents).join(leaks, F.col("row.doc_id").eqNullSafe(F.col("leaked_id")), "left_anti").select("row.*")


def run_benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in ``documents``."""
    return benchmark_overlaps(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
