"""Shingle sets and the similarity join against plain Python."""

import random
import re

import pyarrow as pa

from geomarts.llm.shingles import shingle_sets
from geomarts.llm.similar_texts import similar_groups
from geomarts.llm.text import utf8

from .conftest import prose


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, width, percent):
    sets, root = [(i, plain_set(t, width)) for i, t in rows], {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(a), top(i)) for i, a in sets}


def test_shingle_sets():
    chance = random.Random(3)
    texts = ["".join(chance.choices(["a", "B", " ", "  ", "\n", "the", "É", "x\ty"], k=chance.randint(0, 14))) for _ in range(800)]
    seen = {}
    for text, own in zip(texts, shingle_sets(*utf8(pa.array(texts)), 4), strict=True):
        expected = frozenset(plain_set(text, 4))
        assert len(own) == len(expected)
        assert seen.setdefault(frozenset(own.tolist()), expected) == expected


def test_groups_equal_plain_join(spark):
    chance, rows = random.Random(5), []
    passage = prose(99, 60)
    for base in range(12):
        words = prose(base, chance.randint(8, 200)).split()
        for _ in range(chance.randint(1, 8)):
            copy = [prose(len(rows) * 1000 + k, 1) if chance.random() < 0.02 else w for k, w in enumerate(words)]
            rows.append((len(rows), " ".join(copy) + (" " + passage if base % 3 == 0 else "")))
    chance.shuffle(rows)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, 4, 85)


def test_large_region_is_dealt_in_blocks(spark, monkeypatch):
    from geomarts.llm import similar_texts

    monkeypatch.setattr(similar_texts, "_TASK_MEMBERS", 20)
    words = prose(1, 150).split()
    rows = [(k, " ".join([*words[:k], f"edit{k}", *words[k + 1 :]])) for k in range(70)]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85).collect()
    assert {r.component_id for r in got} == {0}


def test_odd_rows(docs, no_docs):
    got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    assert got == {**{k: k for k in range(11)}, 8: 7, 10: 9}
    assert similar_groups(docs).count() == 13
    assert similar_groups(no_docs).count() == 0
