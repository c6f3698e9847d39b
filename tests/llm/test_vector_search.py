"""Vector search gives what a comparison of all pairs gives."""

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import vector_search

VECTORS = "vec_id long, vector array<long>, shard string"


def best(rows, asked, k):
    out = []
    for query, vector in asked:
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i) for i, other in rows if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, asked, k):
    frame = lambda part: spark.createDataFrame([(i, v, "x") for i, v in part], VECTORS)
    return sorted(map(tuple, vector_search.top_inner_products(frame(rows), frame(asked), k).collect()))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    random = np.random.default_rng(5)
    near = random.integers(-90, 90, (6, 8))[random.integers(0, 6, 500)] + random.integers(-2, 3, (500, 8))
    rows = [(int(i), v.tolist()) for i, v in zip(random.permutation(500), near, strict=True)]
    rows += [(1000 + i, [7] * 8) for i in range(60)]   # equal vectors: ties go to smaller ids
    asked = rows[::11]
    assert search(spark, rows, asked, 5) == best(rows, asked, 5)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [(1 << 29) + i, -i]) for i in range(40)]
    assert search(spark, rows, rows[:5], 3) == best(rows, rows[:5], 3)


def test_few_short_and_missing_vectors(spark):
    rows = [(1, [2, 3]), (2, [4]), (3, []), (4, None), (None, [1, 1]), (1, [2, 3])]
    usable = [(1, [2, 3]), (2, [4, 0]), (3, [0, 0])]
    assert search(spark, rows, rows, 5) == best(usable, usable, 5)
    assert search(spark, rows, [], 5) == search(spark, [], rows, 5) == []


def test_scaling_leaves_out_unusable_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), ([None],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(vector_search.scaled(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
