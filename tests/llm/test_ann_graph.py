import numpy as np
from pyspark.sql import functions as F

from tickwise.llm.ann_graph import nearest

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING, rank INT"


def brute_force(rows, neighbours):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 16}
    answers = {}
    for i, v in usable.items():
        if i % 5 == 0:
            ranked = sorted((-float((w * v).sum()), j) for j, w in usable.items() if j != i)
            answers[i] = [(j, -s) for s, j in ranked[:neighbours]]
    return answers


def test_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, size=(900, 1))).astype(np.float32)
    # Many equal vectors, and many that nearly are.
    vectors[100:160] = vectors[100]
    vectors[200:400] = vectors[200] + rng.normal(size=(200, 16)) * 1e-3
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(1000, None), (1005, []), (1010, [0.0] * 16), (1015, [None] + [1.0] * 15), (1020, [float("nan")] * 16), (1025, [1.0] * 3)]
    frame = spark.createDataFrame([(i, v, "clash", 0) for i, v in rows], SCHEMA)
    found = {}
    out = nearest(frame, F.col("vec_id") % 5 == 0, neighbours=10, shard_rows=300)
    assert out.columns == ["query_id", "rank", "vec_id", "score"]
    for row in sorted(out.collect()):
        answers = found.setdefault(row.query_id, [])
        answers.append((row.vec_id, row.score))
        assert row["rank"] == len(answers)
    expected = brute_force([(i, v) for i, v in rows], 10)
    assert found.keys() == expected.keys()
    hits = 0
    for query, answers in found.items():
        assert answers == sorted(answers, key=lambda a: (-a[1], a[0])) and len(answers) == 10
        hits += sum(a[0] in {b[0] for b in expected[query]} for a in answers)
    assert hits >= 0.95 * 10 * len(found)
    # Of equal neighbours the smallest ids are reported.
    assert [a[0] for a in found[100]] == [a[0] for a in expected[100]]


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], None, None), (5, [0.5, 1.0], None, None), (7, [2.0, 1.0], None, None)], SCHEMA)
    rows = nearest(frame, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows] == [(0, 1, 7, 2.0), (0, 2, 5, 0.5), (5, 1, 7, 2.0), (5, 2, 0, 0.5)]
    assert nearest(frame.limit(0), F.lit(True)).collect() == [] and nearest(frame.limit(1), F.lit(True)).collect() == []
