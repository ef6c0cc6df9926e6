import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm import neighbours


def expected(rows, k):
    good = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in good:
        if q % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_same_as_comparing_everything(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 3)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(6)]) for i in range(900)]
    rows += [(900 + i, [1.0, 0.0, 2.0, 0.5, 0.0, 0.0]) for i in range(120)]  # ties
    rows += [(2000, None), (2001, [1.0, None, 1.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2100, []), (2004, [9.0]), (None, [1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, query string")
    got = neighbours.nearest(vectors, F.col("vec_id") % 100 == 0).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 10)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    assert neighbours.nearest(few.where("false"), F.col("vec_id") == 0).collect() == []


def test_large_components_stay_exact():
    a = np.array([[2**40 + 1, 3]], dtype=np.int64)
    assert neighbours.inner(a, np.array([[2**20 + 1], [1]], dtype=np.int64)).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3]]
