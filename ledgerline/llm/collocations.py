"""Phrases whose words stand together far more often than apart.

Frequent phrases are found in two steps, so that the many rare ones are never written
out. First every run of words is hashed (a Rabin-Karp fingerprint: the difference of two
prefix sums of a polynomial), and fingerprints are counted with a pointer to the chunk
of text they come from. Then the frequent ones go back to the chunks they point to,
which read the phrases off their texts. Phrases are summed by their words, so two
phrases with the same fingerprint stay apart and every count is exact.

Fingerprints travel sorted and packed, and chunks and shards have a fixed size, so the
memory of a task does not grow with the corpus or with the frequency of a phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored
from ledgerline.llm.words import mix, powers

#: Words in the longest phrase.
LONGEST = 3
#: Occurrences that make a phrase a candidate.
LEAST = 10
#: Percentage of a phrase's occurrences inside one longer phrase from which it is dropped.
COVERED = 50
#: Phrases reported for each language.
TOP = 2000
#: Characters of text in a chunk, and bytes of text whose fingerprints one shard counts.
CHUNK, SHARD = 4 << 20, 16 << 20
#: Bits of a fingerprint.
BITS = 48

#: What each byte is: part of a word, a blank between words, or a stop that ends a piece.
WORD, BLANK, STOP = range(3)
_KIND = np.array([STOP if b in b".,;:!?\n\x0b\x0c\r" else BLANK if b in b" \t" else WORD for b in range(256)], np.uint8)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: all lowest bytes first, then all second ones, and so
    on. The high bytes of small numbers are zeros, which then compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Phrases:
    """Every distinct phrase of some texts in one language, with its fingerprint."""

    def __init__(self, texts: list[str], lang: str):
        data = np.frombuffer(("\n".join(texts) + "\n").encode().lower(), np.uint8)  # lowers A to Z alone
        kind = _KIND[data]
        word = kind == WORD
        after = np.concatenate(([False], word[:-1])) & ~word
        last = np.flatnonzero(after) - 1
        keep = word | after
        #: the words in their order with one space after each
        self.line = np.where(word, data, np.uint8(32))[keep]
        ends = np.flatnonzero(self.line == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
        piece = np.cumsum(kind == STOP)[last]
        self.n_words = len(ends)
        self.start, self.end, self.times, self.size = self._distinct(starts, ends, piece)
        self.prints = self._prints(lang)

    def _distinct(self, starts: np.ndarray, ends: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
        bounds = pa.py_buffer(np.append(starts, len(self.line)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(self.line)])
        words = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        at, key, found = np.arange(len(words)), words, []
        for size in range(1, LONGEST + 1):
            _, first, number, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            first = at[first]
            found.append((starts[first], ends[first + size - 1], times, np.full(len(first), size)))
            longer = at + size < len(words)
            at, number = at[longer], number[longer]
            whole = piece[at] == piece[at + size]
            at = at[whole]
            key = number[whole] << 32 | words[at + size]
        return [np.concatenate(x) for x in zip(*found)]

    def _prints(self, lang: str) -> np.ndarray:
        up, down = powers(len(self.line) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.line * up[: len(self.line)])))
        value = (sums[self.end] - sums[self.start]) * down[self.start]
        return mix(value + np.uint64(zlib.crc32(lang.encode()))) >> np.uint64(64 - BITS)

    def texts(self, chosen: np.ndarray) -> list[str]:
        line = self.line.tobytes()
        return [line[a:b].decode() for a, b in zip(self.start[chosen].tolist(), self.end[chosen].tolist())]


def _by_language(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, Phrases]]:
    for lang in pc.unique(table["lang"]).to_pylist():
        yield lang, Phrases(table.filter(pc.equal(table["lang"], lang))["text"].to_pylist(), lang)


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        before = size + np.concatenate(([0], np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False))))
        size = int(before[-1])
        yield pa.RecordBatch.from_arrays([pa.array(chunk + before[:-1] // CHUNK, pa.int64()), *batch.columns], ["chunk", *batch.schema.names])


def _count_prints(n_shards: int) -> Callable:
    limits = np.array([(k << BITS) // n_shards for k in range(1, n_shards)], np.uint64)

    def counted(chunk: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = [p for _, p in _by_language(pa.Table.from_batches(parts))]
        prints, times = (np.concatenate([getattr(p, x) for p in found]) for x in ("prints", "times"))
        order = np.argsort(prints)
        cuts = np.searchsorted(prints[order], limits)
        rows = [
            (k, chunk, packed(np.diff(own, prepend=own.dtype.type(0))), packed(n.astype(np.int32)))
            for k, (own, n) in enumerate(zip(np.split(prints[order], cuts), np.split(times[order], cuts)))
            if len(own)
        ]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["shard", "chunk", "prints", "times"]) if rows else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts = None, []
        for batch in batches:
            numbers = batch["chunk"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(bounds, bounds[1:]):
                if a < b and chunk != numbers[a]:
                    if parts and (made := counted(chunk, parts)):
                        yield made
                    chunk, parts = int(numbers[a]), []
                parts.append(batch.slice(a, b - a))
        if parts and (made := counted(chunk, parts)):
            yield made

    return run


def _frequent_prints(least: int) -> Callable[[pa.Table], pa.Table]:
    def run(shard: pa.Table) -> pa.Table:
        """The fingerprints that all chunks together hold ``least`` times, back to each chunk."""
        own = [np.cumsum(unpacked(x, np.uint64)) for x in shard["prints"].to_pylist()]
        times = np.concatenate([unpacked(x, np.int32) for x in shard["times"].to_pylist()])
        _, number = np.unique(np.concatenate(own), return_inverse=True)
        frequent = np.split((np.bincount(number, times) >= least)[number], np.cumsum([len(x) for x in own])[:-1])
        kept = [packed(np.diff(x[f], prepend=np.uint64(0))) for x, f in zip(own, frequent)]
        return pa.table({"chunk": shard["chunk"], "prints": pa.array(kept, pa.binary())})

    return run


def _read_off(texts: pa.Table, prints: pa.Table) -> pa.Table:
    """The phrases of a chunk's texts that have a frequent fingerprint, with their counts,
    and per language the number of words as the phrase null."""
    frequent = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(unpacked(x, np.uint64)) for x in prints["prints"].to_pylist())])
    columns = [[], [], [], []]
    for lang, own in _by_language(texts):
        chosen = np.flatnonzero(np.isin(own.prints, frequent))
        rows = [lang] * (len(chosen) + 1), [None, *own.texts(chosen)], [0, *own.size[chosen].tolist()], [own.n_words, *own.times[chosen].tolist()]
        for column, values in zip(columns, rows):
            column.extend(values)
    kinds = {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values())], list(kinds))


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` (its words with single spaces), ``size`` (number of words) and
    ``n`` for all phrases of up to ``LONGEST`` words that occur ``least`` times in their
    language, overlapping occurrences included. The phrase null has the number of words
    in the language.

    A to Z are lower-cased; a phrase never spans a stop or the end of a line. Documents
    without a language are one of their own, ``und``. Null and empty texts have no words,
    and the phrases of a repeated row count again.
    """
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = stored(rows.mapInArrow(_in_chunks, "chunk long, lang string, text string"), "phrase-texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = texts.mapInArrow(_count_prints(1 + size // SHARD), "shard long, chunk long, prints binary, times binary")
    frequent = counted.groupBy("shard").applyInArrow(_frequent_prints(least), "chunk long, prints binary")
    read = texts.groupBy("chunk").cogroup(frequent.groupBy("chunk")).applyInArrow(_read_off, "lang string, phrase string, size int, n long")
    return read.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))


def _covered(phrases: DataFrame) -> DataFrame:
    """Phrases that one longer phrase holds in ``COVERED`` percent of their occurrences or more."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    most = longer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return phrases.join(most, ["lang", "phrase"]).where(100 * F.col("most") >= COVERED * F.col("n")).select("lang", "phrase")


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (words in the language)
    and ``score``, a * a / (l * r) in millionths.

    A phrase is cut where that gives the lowest score, the first such place. Phrases that
    mostly occur inside one longer phrase are left out.
    """
    counts = stored(frequent_phrases(documents, least), "phrases")
    phrases = counts.where("phrase IS NOT NULL")
    cut = phrases.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    for part, n in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    # the products may pass 64 bits; decimals hold 38 digits
    wide = {x: F.col(x).cast("decimal(19,0)") for x in "alr"}
    cut = cut.withColumn("above", wide["a"] * wide["a"] * F.lit(1_000_000)).withColumn("below", wide["l"] * wide["r"])
    lowest = cut.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("x"))
    scored = lowest.select("lang", "phrase", "x.*").join(_covered(phrases), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase IS NULL").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language in ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
