"""Exact search for the vectors with the highest inner product.

Vectors are whole numbers: each component x becomes ``floor(1024 * x)``. A few of them
serve as pivots, and every vector joins the cell of its nearest pivot. Each cell is
summed up by its size and its radius, which bound the inner product of a query with any
of its vectors: ``q.pivot - |q| * radius`` to ``q.pivot + |q| * radius``. A query takes
part only in cells that can hold one of its best ``k``, found without looking at a
single vector. Cells are dealt out in blocks, so that a crowded one is many tasks, and
queries in slices; each pair of a block and a slice is solved by itself, and the best of
all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored

SCALE = 1024
PIVOTS = 64
#: Vectors in a block, and queries in a slice.
BLOCK = 8192
SLICE = 2048


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` as whole numbers. Vectors that are null or hold null or
    values that are not finite are left out."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.select(F.col("vec_id").cast("long"), F.transform(value, lambda x: F.floor(x * SCALE).cast("long")).alias("vector"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of lists; shorter ones are filled with 0."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat, bounds = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    bounds = bounds - bounds[0]
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(bounds[:-1], sizes)] = flat
    return out


def _fit(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows: in floating point while no sum can exceed its whole numbers."""
    width = max(a.shape[1], b.shape[1])
    a, b = _fit(a, width), _fit(b, width)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _into_cells(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["vector"]).astype(float)
            width = max(own.shape[1], pivots.shape[1])
            own, centres = _fit(own, width), _fit(pivots, width).astype(float)
            far = (own**2).sum(1)[:, None] - 2 * own @ centres.T + (centres**2).sum(1)
            cell = far.argmin(1)
            distance = np.sqrt(((own - centres[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cell.astype(np.int32)), pa.array(distance)],
                ["vec_id", "vector", "cell", "distance"],
            )

    return run


def needed_cells(queries: np.ndarray, pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """For each query and cell, whether the cell can hold one of its ``k`` best. The
    query's own vector may be in any cell, so one more is counted."""
    width = max(queries.shape[1], pivots.shape[1])
    queries, pivots = _fit(queries, width).astype(float), _fit(pivots, width).astype(float)
    middle, reach = queries @ pivots.T, np.sqrt((queries**2).sum(1))[:, None] * radii
    slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
    least, most = middle - reach - slack, middle + reach + slack
    order = np.argsort(-least, axis=1)
    seen = np.cumsum(sizes[order], axis=1) > k
    place = np.where(seen.any(1), seen.argmax(1), len(sizes) - 1)
    sure = np.take_along_axis(least, np.take_along_axis(order, place[:, None], 1), 1)
    sure[~seen.any(1)] = -np.inf
    return (most >= sure) & (sizes > 0)


def _to_blocks(pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, blocks: np.ndarray, k: int):
    """Sends each query to the blocks of the cells that it needs."""
    first = np.cumsum(blocks) - blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, cell = np.nonzero(needed_cells(matrix(batch["vector"]), pivots, sizes, radii, k))
            n = blocks[cell]
            ends = np.cumsum(n)
            block = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - n - first[cell], n)
            rows = pa.array(np.repeat(query, n))
            for at in range(0, len(rows), 20_000):
                part = rows[at : at + 20_000]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(part), batch["slice"].take(part), pa.array(block[at : at + 20_000]), batch["vector"].take(part)],
                    ["query_id", "slice", "block", "vector"],
                )

    return run


def _solve(k: int):
    """The best ``k`` vectors of one block for each query of one slice."""

    def run(data: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if data.num_rows and queries.num_rows:
            data = data.sort_by("vec_id")
            ids, vectors = data["vec_id"].to_numpy(), matrix(data["vector"])
            asked, wanted = queries["query_id"].to_numpy(), matrix(queries["vector"])
            for low in range(0, len(asked), 256):
                scores = products(wanted[low : low + 256], vectors)
                for query, row in zip(asked[low : low + 256].tolist(), scores):
                    other = np.flatnonzero(ids != query)
                    row = row[other]
                    if len(row) > k:
                        limit = np.partition(row, len(row) - k)[len(row) - k]
                        above = np.flatnonzero(row > limit)
                        level = np.flatnonzero(row == limit)[: k - len(above)]
                        best = np.concatenate((above, level))
                    else:
                        best = np.arange(len(row))
                    found.append((np.full(len(best), query), ids[other[best]], row[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its
    rows. A vector never finds its own id. Vectors that are null or hold null or values
    that are not finite take no part, nor do rows without an id; missing components of
    short vectors count as 0. Of rows that repeat an id and vector one takes part.
    """
    usable = whole_vectors(vectors).where("vec_id IS NOT NULL").distinct()
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    if not chosen.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = matrix(chosen["vector"])
    placed = stored(
        usable.mapInArrow(_into_cells(pivots), "vec_id long, vector array<long>, cell int, distance double"), "vector-cells"
    )
    sizes, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for row in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        sizes[row["cell"]], radii[row["cell"]] = row["n"], row["radius"]
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    asked = placed.where(is_query)
    slices = max(1, -(-asked.count() // SLICE))
    at = lambda values: F.element_at(F.array(*(F.lit(int(x)) for x in values)), F.col("cell") + 1)
    data = placed.select(
        "vec_id",
        "vector",
        (at(first) + F.pmod(F.xxhash64("vec_id"), at(np.maximum(blocks, 1)))).cast("long").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
    )
    sent = asked.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice")).mapInArrow(
        _to_blocks(pivots, sizes, radii, blocks, k), "query_id long, slice int, block long, vector array<long>"
    )
    best = (
        data.groupBy("block", "slice")
        .cogroup(sent.groupBy("block", "slice"))
        .applyInArrow(_solve(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all ``embeddings``."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
