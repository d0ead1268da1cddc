"""Suffix arrays and passage removal against counting all strings."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from geomarts.llm import suffix_array
from geomarts.llm.repeated_passages import remove_repeated

from .conftest import prose


def plain_result(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [suffix_array.SHARD_BYTES, 2048])
def test_repeated_starts(monkeypatch, shard):
    monkeypatch.setattr(suffix_array, "SHARD_BYTES", shard)
    chance = np.random.default_rng(1)
    for _ in range(40):
        length, base = int(chance.choice([7, 20, 200])), chance.integers(97, 97 + int(chance.choice([1, 2, 20])), 800).astype(np.uint8)
        pieces = [base[a : a + chance.integers(0, 800)] for a in chance.integers(0, 700, chance.integers(0, 9))]
        times = Counter(bytes(p[i : i + length]) for p in pieces for i in range(len(p) - length + 1))
        for piece, found in zip(pieces, suffix_array.repeated_starts(pieces, length), strict=True):
            assert found.tolist() == [i + length <= len(piece) and times[bytes(piece[i : i + length])] > 1 for i in range(len(piece))]


def test_removal_equals_counting(spark):
    passage, other = prose(1, 80), prose(2, 50)
    texts = [f"{prose(k, 60)} {passage[k * 5 :]} {prose(k + 50, 30)} {other if k % 2 else ''}" for k in range(10, 30)]
    texts += [None, "", "é" * 300, prose(7, 20), prose(8, 90), prose(8, 90), "line of text\n" * 60, prose(9, 40) + "日本語" * 90]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.row.doc_id: r.result for r in remove_repeated(rows).collect()}
    for k, expected in enumerate(plain_result(texts, 200)):
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans, got[k].kept_sha256) == expected


def test_odd_rows(docs, no_docs):
    got = remove_repeated(docs, with_text=True).collect()
    assert len(got) == 13
    assert {r.row.doc_id for r in got if r.result.n_removed} == {7, 8, 9, 10}
    assert {r.result.text for r in got if r.row.doc_id == 10} == {" tail"} or all(r.result.n_removed >= 200 for r in got if r.row.doc_id == 10)
    assert remove_repeated(no_docs).count() == 0
