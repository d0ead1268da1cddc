"""Vector links against brute force; shard sizes."""

import numpy as np
import pytest

from geomarts.llm.sharding import assign_shards
from geomarts.llm.vectors import link_vectors


@pytest.mark.parametrize("block", [4096, 64])
def test_links_equal_brute_force(spark, monkeypatch, block):
    from geomarts.llm import vectors

    monkeypatch.setattr(vectors, "BLOCK", block)
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(40, 24))
    x = centres[chance.integers(0, 40, 600)] * chance.uniform(0.5, 2, (600, 1)) + chance.normal(size=(600, 24)) * 0.3
    x[500:] = x[0]  # copies
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan"), *[1.0] * 23], [float("inf")] * 24, [1.0, 2.0]]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(x)] + [(1000 + k, v, "clash") for k, v in enumerate(odd)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rep string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = np.array([got[k].n_links for k in range(600)])
    assert (links <= near.sum(axis=1) - 1).all()
    assert links.sum() >= 0.9 * (near.sum() - 600)
    for k in range(len(odd)):
        assert (got[1000 + k].n_links, got[1000 + k].component_id, got[1000 + k].kept) == (0, 1000 + k, True)
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_shards_fit(spark, docs, no_docs):
    rows = spark.createDataFrame([(k if k % 3 else 0, "x" * (k % 50)) for k in range(2000)], "doc_id long, text string")
    got = assign_shards(rows, 1000).collect()
    assert len(got) == 2000
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    for shard, members in by_shard.items():
        assert sum(r.n_bytes for r in members) == members[0].shard_bytes <= 1000
        assert len(members) == members[0].shard_rows
        assert not any(other != shard and other.startswith(shard) for other in by_shard)
    large = [r for r in assign_shards(docs, 5000).collect() if r.shard_bytes > 5000]
    assert [r.doc_id for r in large] == [6]
    assert assign_shards(no_docs, 10).count() == 0
