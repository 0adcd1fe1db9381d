"""Finds documents whose sets of five-word shingles have a Jaccard similarity of ``SIMILAR``.

Chosen-path join (Christiani and Pagh, 2017): a set chooses about 1 / (``SIMILAR`` * size)
of its shingles by a hash, then splits again along each of them, ``depth`` times. The
shingles chosen on the way are a path, and sets with the same path share a bucket.
Similar sets share most shingles and so at least one path with a known chance; others
almost never do. Buckets that are still large, such as those of a passage that many texts
share, are split again along ``FURTHER`` more steps. Independent runs are repeated until
the chance to miss a pair is below 1 - ``RECALL``, even when all its buckets are split again.

Texts with equal sets are one text from the start. In every bucket the one-bit sketches
of all members are compared with one another, and members with similar ones form
families; within a family all sets are compared exactly. Families and buckets that stay
large, as those of many near copies do, are compared in tiles, so that no task holds one of them. Only counts and one link per text
leave a tile, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.shared import stored, whole_rows
from ledgerline.llm.words import WordHasher, distinct_by_text, mix, shingles

SIMILAR = 0.8
RECALL = 0.99
#: Steps by which the paths of large buckets go on.
FURTHER = 2
#: Buckets of up to so many texts compare their sketches in a join. Larger ones are split
#: again, and compared in tiles of up to ``SKETCH_TILE`` if they stay large.
SMALL_BUCKET = 32
SKETCH_TILE = 8192
#: 64-bit words in a sketch, and the bits in which the sketches of one family may differ. Of
#: 128 bits, sets of similarity ``SIMILAR`` differ in 13 on average (more than 28 in one pair
#: of 30,000), sets that share a third of their shingles in 43, others in 64.
SKETCH_WORDS = 2
SKETCH_GAP = 28
LEAST_TILE, MOST_TILE = 128, 4096
PIECE = 1 << 19


def depth_for(n_texts: int) -> int:
    """Deeper paths for more texts, so that buckets stay small."""
    return max(3, math.ceil(math.log(max(n_texts, 1), 100)))


def runs_for(depth: int, recall: float = RECALL) -> int:
    """Runs until two sets of similarity ``SIMILAR`` share a path with chance ``recall``.
    On average they share one more step of each path, so sharing dies out like a family
    with one child on average."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _split(values: np.ndarray, bounds: np.ndarray, path: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Splits the set ``owner`` of each path along the shingles that it chooses there:
    the longer paths, and the place of the path that each goes on from."""
    n = np.diff(bounds)[owner]
    most = np.minimum(2.0**64 / (SIMILAR * np.maximum(n, 1)), 2.0**64 - 2048).astype(np.uint64)
    ends = np.cumsum(n)
    element = values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[owner] - (ends - n), n)]
    drawn = element ^ np.repeat(path, n)
    drawn *= np.uint64(0x9E3779B97F4A7C15)
    drawn ^= drawn >> np.uint64(29)
    drawn *= np.uint64(0xD6E8FEB86659FD93)
    chosen = np.flatnonzero(drawn < np.repeat(most, n))
    parent = np.searchsorted(ends, chosen, side="right")
    return mix(drawn[chosen] + path[parent] * np.uint64(3)), parent


def paths(values: np.ndarray, bounds: np.ndarray, depth: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The paths of one run and the set that each belongs to; then the paths that are
    ``FURTHER`` steps longer and the place of the path that each goes on from."""
    owner = np.flatnonzero(np.diff(bounds))
    path = np.full(len(owner), mix(np.array([run + 1], np.uint64))[0])
    for _ in range(depth):
        path, parent = _split(values, bounds, path, owner)
        owner = owner[parent]
    longer, start = path, np.arange(len(path))
    for _ in range(FURTHER):
        longer, parent = _split(values, bounds, longer, owner[start])
        start = start[parent]
    return path, owner, longer, start


def path_lists(values: np.ndarray, bounds: np.ndarray, depth: int, runs: int) -> pa.ListArray:
    """For each set, the paths of all runs, each with the longer ones (``longer``) that begin with it."""
    found = [paths(values, bounds, depth, run) for run in range(runs)]
    path, owner, longer = (np.concatenate([f[k] for f in found]) for k in range(3))
    before = np.cumsum([0] + [len(f[0]) for f in found])
    start = np.concatenate([f[3] + n for f, n in zip(found, before)])
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    start = place[start]
    inner = np.argsort(start, kind="stable")
    inner_bounds = np.searchsorted(start[inner], np.arange(len(order) + 1)).astype(np.int32)
    longer = pa.ListArray.from_arrays(inner_bounds, longer[inner].view(np.int64))
    both = pa.StructArray.from_arrays([pa.array(path[order].view(np.int64)), longer], ["path", "longer"])
    return pa.ListArray.from_arrays(np.searchsorted(owner[order], np.arange(len(bounds))).astype(np.int32), both)


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One bit of the least of each of 64 * ``SKETCH_WORDS`` hashes of a set; 0 for empty sets."""
    out = np.zeros((len(bounds) - 1, SKETCH_WORDS), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        factors = mix(np.arange(1, 64 * SKETCH_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
        for bit, factor in enumerate(factors):
            least = np.minimum.reduceat(values * factor, bounds[full])
            out[full, bit // 64] |= (mix(least) & np.uint64(1)) << np.uint64(bit % 64)
    return out


def _describe(depth: int, runs: int):
    """For each text: a hash and the size of its set, its sketch and its paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            values, bounds = distinct_by_text(*shingles(*hasher.words(batch["text"])))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + PIECE, side="right")) - 1)
                own, limits = values[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
                sketch = sketches(own, limits).view(np.int64).ravel()
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(own * np.uint64(5)))))
                whole = mix(total[limits[1:]] - total[limits[:-1]])
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        rows["text_hash"],
                        pa.array(whole.view(np.int64), mask=np.diff(limits) == 0),
                        pa.ListArray.from_arrays(np.arange(0, len(sketch) + 1, SKETCH_WORDS, dtype=np.int32), sketch),
                        path_lists(own, limits, depth, runs),
                    ],
                    ["doc_id", "text_hash", "content", "sketch", "paths"],
                )
                low = high

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        values, bounds = distinct_by_text(*shingles(*hasher.words(batch["text"])))
        lists = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["content"], batch["family"], lists], ["content", "family", "shingles"])


def _tile_pairs(rows: DataFrame, key: str, tiles: Column, *columns: str) -> GroupedData:
    """Deals the texts of each ``key`` into ``tiles`` tiles, and groups them by pairs of
    tiles: ``one`` tells whether a group is a single tile, to be compared with itself."""
    tiled = rows.withColumn("tiles", F.ceil(tiles)).withColumn("tile", F.pmod(F.xxhash64("content"), F.col("tiles")))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    return paired.select(
        key,
        F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"),
        "tile",
        (F.col("tile") == F.col("other")).alias("one"),
        "content",
        *columns,
    ).groupBy(key, "low", "high")


def _buckets(members: DataFrame) -> DataFrame:
    """The members of every ``path`` that texts share, with their number ``n``."""
    shared = members.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    return stored(members.join(shared, "path"), "buckets")


def _candidates(texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts of one bucket with similar sketches: each
    such pair of a small bucket, and one link per text from each pair of tiles of a larger one."""
    first = _buckets(texts.select("content", "sketch", F.inline("paths")))
    again = _buckets(first.where(F.col("n") > SMALL_BUCKET).select("content", "sketch", F.explode("longer").alias("path")))
    small = first.drop("longer").unionByName(again).where(F.col("n") <= SMALL_BUCKET)
    a, b = (small.select("path", F.col("content").alias(x), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
    gaps = [F.bit_count(F.col("a_sketch")[k].bitwiseXOR(F.col("b_sketch")[k])) for k in range(SKETCH_WORDS)]
    pairs = a.join(b, "path").where("a > b").where(sum(gaps, F.lit(0)) <= SKETCH_GAP).select("a", "b")
    large = _tile_pairs(again.where(F.col("n") > SMALL_BUCKET), "path", F.col("n") / SKETCH_TILE, "sketch")
    return pairs.union(large.applyInArrow(_alike, "a long, b long")).distinct()


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the least place that each place is connected with, after links from ``a`` to ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def _alike(table: pa.Table) -> pa.Table:
    """For the texts of one pair of tiles, the least text that similar sketches connect each with."""
    tile, content = table["tile"].to_numpy(), table["content"].to_numpy()
    sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(content), -1).T
    first = tile == tile.min()
    rows = np.flatnonzero(first)
    columns = rows if table["one"][0].as_py() else np.flatnonzero(~first)
    root = np.arange(len(content))
    for at in range(0, len(rows), 256):
        part = rows[at : at + 256]
        close = sum(np.bitwise_count(word[part][:, None] ^ word[columns]) for word in sketch) <= SKETCH_GAP
        a, b = np.nonzero(close & (root[part][:, None] != root[columns]))
        root = _connect(root, part[a], columns[b])
    found = root != np.arange(len(root))
    return pa.table({"a": content[found], "b": content[root[found]]})


def linked(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, as a matrix."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(*values)
    both = np.zeros((len(left), len(right)), np.float32)
    places = []
    for side, flat, size in zip((left, right), values, sizes):
        row = np.repeat(np.arange(len(side)), size)
        column = np.searchsorted(shared, flat)
        known = column < len(shared)
        known[known] = shared[column[known]] == flat[known]
        order = np.argsort(column[known], kind="stable")
        places.append((row[known][order], column[known][order]))
    for at in range(0, len(shared), 4096):
        parts = []
        for (row, column), side in zip(places, (left, right)):
            a, b = np.searchsorted(column, (at, at + 4096))
            part = np.zeros((len(side), min(4096, len(shared) - at)), np.float32)
            part[row[a:b], column[a:b] - at] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    return both >= SIMILAR * (sizes[0][:, None] + sizes[1][None, :] - both) - 1e-3


def _compare(table: pa.Table) -> pa.Table:
    """For the texts of one pair of tiles: how many others each is similar to, and the
    least text that links connect it with."""
    table = table.combine_chunks()
    tile, content = table["tile"].to_numpy(), table["content"].to_numpy()
    lists = table["shingles"].combine_chunks()
    flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
    sets = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    first = tile == tile.min()
    one = table["one"][0].as_py()
    rows = np.flatnonzero(first)
    columns = rows if one else np.flatnonzero(~first)
    if not len(columns):
        return _LINKS.empty_table()
    links = linked([sets[i] for i in rows], [sets[i] for i in columns])
    if one:
        np.fill_diagonal(links, False)
    n = np.zeros(len(sets), np.int64)
    n[rows] = links.sum(1)
    if not one:
        n[columns] = links.sum(0)
    a, b = np.nonzero(links)
    root = _connect(np.arange(len(sets)), rows[a], columns[b])
    found = n > 0
    return pa.table({"a": content[found], "b": content[root[found]], "n": n[found]}, schema=_LINKS)


_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64(), "n": pa.int64()})


def _links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``n`` of :func:`_compare` for all pairs of tiles of all families."""
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    tile_size = F.greatest(F.lit(LEAST_TILE), F.least(F.lit(MOST_TILE), F.col("size") / 24))
    paired = _tile_pairs(sets.join(sizes, "family"), "family", F.col("size") / tile_size, "shingles")
    return paired.applyInArrow(_compare, "a long, b long, n long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``class_id``, ``links``, ``copies`` and ``text_hash``.

    Documents that links connect, directly or through others, share ``class_id``, the
    least id among them. ``links`` is the number of different texts that are similar to
    this one, and ``copies`` the number of rows with its very shingles, itself included.
    Case and punctuation don't count. Texts of one to four words have one shingle of all
    their words; null texts and texts without words are classes of their own. A class in
    which no row has an id has a null ``class_id``.
    """
    n = documents.count()
    depth = depth_for(n)
    source = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"), F.xxhash64("text").alias("text_hash"))
    rows = stored(
        source.mapInArrow(
            _describe(depth, runs_for(depth + FURTHER)),
            "doc_id long, text_hash long, content long, sketch array<long>, paths array<struct<path:long,longer:array<long>>>",
        ),
        "described-texts",
    )
    texts = rows.where("content IS NOT NULL").groupBy("content").agg(
        F.count("*").alias("copies"), F.min("text_hash").alias("text_hash"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")
    )
    texts = stored(texts, "distinct-texts")
    families = components(_candidates(texts)).withColumnsRenamed({"node": "content", "root": "family"})
    wanted = texts.select("content", F.col("text_hash").alias("_hash")).join(families, "content")
    chosen = source.join(wanted, F.col("text_hash") == F.col("_hash")).select("content", "family", "text")
    sets = chosen.mapInArrow(_sets, "content long, family long, shingles array<long>").dropDuplicates(["content"])
    links = stored(_links(sets, families), "links")
    classes = components(links.select("a", "b")).withColumnsRenamed({"node": "content", "root": "class"})
    counted = links.groupBy(F.col("a").alias("content")).agg(F.sum("n").alias("links"))
    texts = texts.select("content", "copies").join(counted, "content", "left").join(classes, "content", "left")
    texts = texts.withColumn("class", F.coalesce("class", "content"))
    slim = rows.select("doc_id", "text_hash", "content").join(texts, "content", "left")
    slim = stored(slim, "classed-documents")
    ids = slim.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return slim.join(ids, "class", "left").select(
        "doc_id",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        "text_hash",
        "class",
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id, with all its columns."""
    rows = similar_documents(documents)
    grouped = rows.where("class IS NOT NULL").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    )
    kept = grouped.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    kept = kept.union(rows.where("class IS NULL").select("doc_id", "text_hash")).distinct()
    keyed = whole_rows(documents).select("row", "row.doc_id", F.xxhash64("row.text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class and links of every document."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_hash", "class")
