"""SentencePiece ids against the library."""

import hashlib
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from geomarts.llm import sentence_pieces

PARTS = ["a", "b", " ", "  ", "\n", "\t", "the", " The", "'s", "é", "12", "!!", "\xa0", "日本", "<s>", "<0x0A>", "▁", " ▁", "\0", "😀", "aaa"]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model()


def test_ids_equal_the_library(model):
    chance = random.Random(4)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 30))) for _ in range(5000)]
    texts += ["a" * 3000, " " * 70 + "x", "", " ", "日本語" * 500]
    pieces = sentence_pieces.Pieces(model)
    assert pieces.encode(texts) == pieces.library.encode(texts)


def test_recent_words_outlive_a_full_table():
    made = []
    words = sentence_pieces.RecentWords(lambda w: made.append(w) or [len(w)], size=3)
    for word in ["often", "a", "b", "often", "c", "often", "d", "e", "often"]:
        assert words[word] == [len(word)]
    assert made.count("often") == 1


def test_a_model_that_merges_otherwise_is_refused(model, monkeypatch):
    pieces = sentence_pieces.Pieces(model)
    monkeypatch.setattr(pieces, "merge", lambda word: [0])
    with pytest.raises(ValueError, match="merge by score"):
        pieces.encode(["some words"])


def test_columns(docs, no_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = docs.select("text", sentence_pieces.encoded(model)(F.col("text")).alias("found")).select("text", "found.*").collect()
    assert len(rows) == 13
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.ids)
    assert no_docs.select(sentence_pieces.encoded(model)(F.col("text"))).count() == 0


def test_document_pieces(spark, docs, model, tmp_path):
    docs.dropna(subset=["text"]).dropDuplicates(["doc_id"]).select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    got = sentence_pieces.document_pieces(spark, str(tmp_path)).where("doc_id = 4").first()
    ids = sentencepiece.SentencePieceProcessor(model_proto=model).encode("word", add_eos=True)
    assert got.n_tokens == len(ids)
    assert got.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
