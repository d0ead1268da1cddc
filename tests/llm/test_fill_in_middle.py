"""Fill-in-middle: cuts at drawn ranks, and texts that come back whole."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from geomarts.llm import fill_in_middle as fim


def test_skip_list_equals_a_running_sum():
    chance = np.random.default_rng(5)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = chance.integers(1, 9, n)
        units, sums = fim.SkipList(widths), [0, *np.cumsum(widths).tolist()]
        for rank in {0, n, n // 2, *chance.integers(0, n + 1, 40).tolist()}:
            assert units.code_points_before(rank) == sums[rank]


def test_units_cover_the_text():
    words = re.compile(r"\S+\s*")
    assert fim.unit_widths("  one two\n three", words).tolist() == [6, 5, 5]
    assert fim.unit_widths("", words).tolist() == []
    assert fim.unit_widths("né日", None).tolist() == [1, 1, 1]
    assert fim.unit_widths("   ", words).tolist() == [3]


def expected(text, key):
    """The rule written out plainly for code points."""
    n, h = len(text), hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    return (n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 20 else (n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_texts_come_back(spark, docs, no_docs):
    chance = random.Random(6)
    made = [(k, "".join(chance.choices(["a", " ", "<", "S>", "P>", "<M", "é", "日", "😀", "<S>", "\n"], weights=[9, 9, 3, 3, 3, 3, 3, 3, 3, 0.2, 3], k=chance.randint(0, 40)))) for k in range(2000)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    cut = rows.select("doc_id", "text", fim.rearranged()(F.col("text"), F.col("doc_id")).alias("cut"))
    found = cut.select("doc_id", "text", "cut", fim.restored(F.col("cut.output"), F.col("cut.form")).alias("back")).collect()
    assert {r.cut.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.cut) == expected(r.text or "", r.doc_id)
        assert r.back == (r.text or "")
    assert no_docs.select(fim.rearranged()(F.col("text"), F.col("doc_id"))).count() == 0


def test_cuts_between_words(docs):
    cut = docs.select("text", fim.rearranged(percent=100, unit=r"\S+\s*")(F.col("text"), F.col("doc_id")).alias("cut"))
    for r in cut.where("cut.form != 'plain'").collect():
        starts = {0, len(r.text), *(m.start() for m in re.finditer(r"\S+\s*", r.text))}
        assert {r.cut.prefix_chars, r.cut.prefix_chars + r.cut.middle_chars} <= starts
