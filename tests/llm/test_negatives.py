"""Hard negatives against a plain search, and the recursive product against numpy's."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import negatives
from tillflow.llm.negatives import Heaps, hard_negatives, multiply

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 17, 17), (33, 64, 95), (70, 35, 129), (0, 5, 3)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-1 << 40, 1 << 40, shape[:2]), rng.integers(-1 << 15, 1 << 15, shape[1:])
    assert (multiply(a, b) == a @ b).all()


def test_heaps_merge_like_one_sorted_list():
    rng, heaps = np.random.default_rng(2), Heaps(3, 4)
    scores, ids = rng.integers(0, 5, (3, 40)), np.tile(rng.permutation(40), (3, 1))
    for i in range(0, 40, 7):
        heaps.merge(scores[:, i:i + 7], ids[:, i:i + 7])
    for row in range(3):
        best = sorted(zip(-scores[row], ids[row]))[:4]
        assert [(-s, i) for s, i in zip(heaps.scores[row], heaps.ids[row])] == best


def expected(rows, every):
    whole = {i: ([math.floor(256 * x) for x in v], c) for i, v, c, *_ in rows}
    out = []
    for a in (i for i in whole if i % every == 0):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i) for i, (v, _) in whole.items() if i != a)
        for p, i in [x for x in ranked if whole[x[1]][1] == whole[a][1]][:5]:
            near = [x for x in ranked if whole[x[1]][1] != whole[a][1] and -80 * p <= -100 * x[0] <= -100 * p][:5]
            out += [(a, i, k + 1, n, -p, -s) for k, (s, n) in enumerate(near)]
    return sorted(out)


def made(count, size=20):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(count, size)) + 1, 1).astype(np.float32).astype(float)
    vectors[count // 2:count // 2 + 20] = vectors[0]                             # ties
    return [(i, v.tolist(), int(rng.integers(3)), "", "") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("blocks", [(2048, 32768, 1024), (8, 60, 32)])
def test_equals_a_plain_search(spark, monkeypatch, blocks):
    for name, value in zip(("ANCHORS", "ROWS", "TILE"), blocks):
        monkeypatch.setattr(negatives, name, value)
    rows = made(300)
    odd = [(1000, None, 1, "", ""), (1010, [1.0] * 20, None, "", ""), (1020, [None] + [1.0] * 19, 1, "", ""),
           (1030, [float("nan")] * 20, 1, "", ""), (1040, [float("inf")] * 20, 1, "", ""), (1050, [1.0], 1, "", ""), (None, [1.0] * 20, 1, "", "")]
    data = spark.createDataFrame(rows + odd + rows[:40], SCHEMA)
    assert sorted(map(tuple, hard_negatives(data, F.col("vec_id") % 10 == 0).collect())) == expected(rows, 10)


def test_few_rows(spark):
    anchors = F.col("vec_id") % 10 == 0
    for rows in ([], [(10, [1.0], 1, "", "")], [(10, None, 1, "", "")], [(1, [1.0], 1, "", ""), (2, [1.0], 2, "", "")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), anchors).collect() == []
    rows = [(10, [0.0], 1, "", ""), (11, [0.0], 1, "", ""), (12, [5.0], 2, "", "")]
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), anchors).collect()] == [(10, 11, 1, 12, 0, 0)]
