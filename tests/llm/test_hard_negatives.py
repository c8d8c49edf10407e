"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom.llm import hard_negatives


def plain(rows, is_anchor, positives=5, negatives=10):
    codes = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, _, v in rows}
    label = {i: own for i, own, _ in rows}
    for a in filter(is_anchor, codes):
        score = {i: int(codes[a] @ codes[i]) for i in codes if i != a and len(codes[i]) == len(codes[a])}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a]][:positives]:
            fit = [i for i in ranked if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            yield from ((a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives], 1))


@pytest.mark.parametrize("block", [16_384, 40])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives.closest, "__defaults__", (block,))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=20)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, i % 3, rows[0][2]) for i in range(300, 360)]  # one very common vector
    rows += [(i, i % 2, [0.5, -0.25, 1.0]) for i in range(400, 430)]  # a shorter length
    odd = [(900, None, [1.0] * 20), (None, 1, [1.0] * 20), (901, 1, None), (902, 1, []), (903, 1, [math.nan] * 20), (904, 1, [None] * 20), (905, 1, [math.inf] * 20)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows + odd + rows[:9]], "vec_id long, label int, embedding array<float>, part int, side string")
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, lambda i: i % 10 == 0))
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
