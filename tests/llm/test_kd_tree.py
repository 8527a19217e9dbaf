import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm.kd_tree import build, largest_products

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING, rank INT"


def brute_force(rows, neighbours, width):
    usable = {}
    for i, v in rows:
        if i is not None and v and len(v) == width and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = [math.floor(64 * x) for x in v]
    out = []
    for i, v in usable.items():
        if i % 5 == 0:
            scores = {j: sum(a * b for a, b in zip(v, w, strict=True)) for j, w in usable.items() if j != i}
            ranked = sorted((-max(-(2**63), min(2**63 - 1, s)), j) for j, s in scores.items())
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(ranked[:neighbours], 1)]
    return sorted(out)


def search(spark, rows, **options):
    out = largest_products(spark.createDataFrame([(i, v, "clash", 0) for i, v in rows], SCHEMA), F.col("vec_id") % 5 == 0, **options)
    assert out.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("shard_rows", [70, 10_000])
def test_equals_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 6))
    vectors[50:200] = vectors[50]
    vectors[200:260] = np.round(vectors[200:260])
    rows = list(enumerate(vectors.tolist()))
    rows += [(1000, None), (1005, []), (1010, [0.0] * 6), (1015, [None] + [1.0] * 5), (1020, [math.nan] * 6), (1025, [1.0] * 3), (1030, [math.inf] * 6)]
    expected = brute_force(rows, 7, 6)
    assert search(spark, [*rows, rows[0], rows[55], (None, [1.0] * 6)], neighbours=7, shard_rows=shard_rows) == expected


def test_products_beyond_doubles(spark):
    rows = [(i, [3e8 + i / 64, -2e7, float(i)]) for i in range(40)] + [(45, [1e300, 0.0, 1.0])]
    assert search(spark, rows, neighbours=5, shard_rows=15) == brute_force(rows, 5, 3)


def test_few_and_no_vectors(spark):
    assert search(spark, [(0, [1.0, 0.0]), (5, [0.5, 1.0])]) == [(0, 1, 5, 2048), (5, 1, 0, 2048)]
    assert search(spark, [(0, [1.0])]) == [] and search(spark, []) == [] and search(spark, [(0, None)]) == []


def test_leaves_are_even_and_boxes_tight():
    vectors = np.ones((1000, 3))
    vectors[:300] = np.random.default_rng(1).normal(size=(300, 3))
    tree = build(vectors, np.arange(1000), leaf_rows=100)
    leaves = slice(len(tree.first) // 2, None)
    assert set((tree.last - tree.first)[leaves].tolist()) <= {62, 63} and sorted(tree.ids) == list(range(1000))
    for a, b, low, high in zip(tree.first, tree.last, tree.low, tree.high, strict=True):
        assert (tree.vectors[a:b].min(axis=0) == low).all() and (tree.vectors[a:b].max(axis=0) == high).all()
