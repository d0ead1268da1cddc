"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.llm import hard_negatives
from geomarts.llm.hard_negatives import mine

SCHEMA = "vec_id long, label int, embedding array<double>, id long, score double, slab string, size int"


def brute_force(rows, k=5):
    usable = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v, *_ in rows
                     if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)})
    found = []
    for a, a_label, va in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, label, v in usable if len(v) == len(va))
        for p, positive, _ in [x for x in scored if x[2] == a_label and x[1] != a][:k]:
            hard = [(-s, i) for s, i, label in scored if label != a_label and 80 * -p <= 100 * -s <= 100 * -p][:k]
            found += [(a, positive, r, i, -p, s) for r, (s, i) in enumerate(hard, 1)]
    return sorted(found)


@pytest.fixture
def rows():
    chance = np.random.default_rng(7)
    centres = chance.normal(size=(6, 8))
    made = [(k, int(chance.integers(0, 4)), (centres[k % 6] + chance.normal(size=8) * 0.3).tolist()) for k in range(600)]
    made += [(k, k % 3, centres[0].tolist()) for k in range(600, 800)]  # many equal vectors
    made += [(k, k % 2, [0.5, float(k % 5)]) for k in range(800, 830)]  # another length
    made += [(830, 1, None), (840, None, [1.0] * 8), (850, 1, [None] * 8), (860, 1, [float("nan")] * 8), (870, 1, [float("inf")] * 8),
             (880, 1, [0.0] * 8), (890, 1, []), (None, 1, [1.0] * 8)]
    return [(*r, 1, 0.5, "x", 2) for r in [*made, made[0], made[10]]]


@pytest.mark.parametrize("slab_rows, bucket_rows", [(8192, 2048), (100, 16)])
def test_equals_scoring_every_pair(spark, rows, monkeypatch, slab_rows, bucket_rows):
    monkeypatch.setattr(hard_negatives, "SLAB_ROWS", slab_rows)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    found = mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine(table.where("false"), F.lit(True)).count() == 0
    assert mine(table, F.lit(False)).count() == 0


def test_focus_ranges_leave_out_rows_but_no_match():
    chance = np.random.default_rng(8)
    vectors = chance.normal(size=(2000, 16))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 1000)  # equally long
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000), vectors)
    anchor = vectors[3] + chance.integers(-9, 9, 16)
    scores = vectors @ anchor
    for needed in np.sort(scores)[[-1, -5, -50]]:
        rows = bucket.candidates(anchor, math.sqrt((anchor**2).sum()), needed)
        assert rows is None or set(np.flatnonzero(scores >= needed)) <= set(rows)
    assert len(bucket.candidates(anchor, math.sqrt((anchor**2).sum()), np.sort(scores)[-1])) < 500
    assert len(bucket.candidates(anchor, 1.0, 10**9)) == 0
