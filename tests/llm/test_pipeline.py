"""Stages of the corpus pipeline on rows without labels or ids of their own."""

import hashlib

import corpus_pipeline

from .conftest import prose

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_any_language_label_stay(spark):
    texts = [prose(1, 20), "É", "слово", None, "", "12 + 3 ?!"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2}


def test_one_row_of_each_similar_group_stays(spark):
    a, b, c, d = (prose(k, 100) for k in range(4))
    rows = [
        (5, a), (None, a), (None, a),  # copies without an id
        (None, b), (None, b),
        (1, c), (7, c + " tail"), (7, d), (7, prose(9, 100)),  # an id shared by different texts
        (3, d), (3, d),
    ]
    docs = spark.createDataFrame([(k, t, "en") for k, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.text, r.doc_id) for r in kept.collect()]
    assert len(got) == 5
    assert set(got) == {(a, 5), (b, None), (c, 1), (d, 3), (prose(9, 100), 7)}


ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, row string"


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame([(1, prose(1, 50), "en", "s", 3, "mine", "too"), (2, prose(1, 50), "en", "s", 3, "x", "y")], ODD_SCHEMA)
    (kept,) = corpus_pipeline.one_of_similar(spark, docs, "").collect()
    assert (kept.doc_id, kept.row_key, kept.row) == (1, "mine", "too")


def test_whole_pipeline(spark, tmp_path):
    leaked, passage = prose(50, 40), prose(60, 80)
    texts = [prose(1, 100), prose(1, 100), f"{prose(2, 60)} {leaked}", f"{prose(3, 60)} {passage}", f"{prose(4, 60)} {passage}", "12 + 3", None, ""]
    rows = [(k, t, "en", "s", len(t or ""), "mine", "too") for k, t in enumerate(texts)]
    items = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    for name, docs in (("some", spark.createDataFrame(rows, ODD_SCHEMA)), ("none", spark.createDataFrame([], ODD_SCHEMA))):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        items.write.parquet(str(tmp_path / name / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path / "some")).collect()}
    assert sorted(got) == [0, 3, 4]
    assert got[0].decoded_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()
    assert got[3].n_tokens < got[0].n_tokens  # its passage is gone
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
