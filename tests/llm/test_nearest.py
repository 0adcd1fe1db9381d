"""Vector search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import nearest
from ledgerline.llm.components import components


def test_nearest_is_exact(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)) + 4 * rng.integers(0, 3, size=(300, 1))
    vectors[20:60] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8), (5, rows[5][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = []
    for q in range(0, 300, 25):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:10]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    found = nearest.nearest(frame, F.col("vec_id") % 25 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert nearest.nearest(frame.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3
    assert nearest.nearest(frame.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7), (200, 200)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100}
