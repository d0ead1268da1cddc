"""Packing, token files and byte-level BPE against the tokenizer libraries."""

import hashlib
import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from geomarts.llm import bpe, simple8b, token_files
from geomarts.llm.wordwise import WordwiseEncoder

PARTS = ["a", "b", " ", "  ", "\n", "\t", "the", " The", "'s", "é", "12", "!!", "\x1c", "\xa0", "日本", "<|endoftext|>", "aaa"]


def mixed_texts(n):
    chance = random.Random(4)
    return ["".join(chance.choices(PARTS, k=chance.randint(0, 30))) for _ in range(n)] + ["a" * 3000, " " * 70 + "x", ""]


def test_packed_integers_come_back():
    chance = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 3000):
        for bits in (1, 3, 16, 30, 60, 61, 64):
            values = np.where(chance.random(n) < 0.5, chance.integers(0, 2**63, n, dtype=np.uint64) * 2 >> np.uint64(64 - bits), 0).astype(np.uint64)
            assert (simple8b.unpack(*simple8b.pack(values), n) == values).all()


def test_bpe_equals_tiktoken():
    merges = bpe.Merges(bpe.read_rank_file())
    encoder = WordwiseEncoder(merges.encode_pieces)
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=merges.ranks, special_tokens={})
    texts = mixed_texts(3000)
    ids, starts = encoder.ids(encoder.words(texts))
    for k, text in enumerate(texts):
        assert ids[starts[k] : starts[k + 1]].tolist() == reference.encode_ordinary(text)


def test_bpe_with_merges_out_of_order():
    # Merging "bc" makes "abc", which has a lower rank than the other pairs "bc".
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"cb", b"bcb"]
    import base64

    merges = bpe.Merges(b"\n".join(base64.b64encode(t) + b" %d" % r for r, t in enumerate(tokens)))
    reference = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=merges.ranks, special_tokens={})
    chance = random.Random(2)
    words = ["".join(chance.choices("abc", k=chance.randint(1, 12))) for _ in range(500)]
    ids, counts = merges.encode_words([w.encode() for w in words])
    assert ids.tolist() == [i for w in words for i in reference.encode_ordinary(w)]
    assert counts.sum() == len(ids)


def test_bpe_operator(docs, no_docs):
    rows = bpe.encode(docs, bpe.read_rank_file(), keep=("text",)).collect()
    assert len(rows) == 13
    for r in rows:
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert len(r.ids) == 4 * r.n_tokens
    assert bpe.encode(no_docs, bpe.read_rank_file()).count() == 0


def test_token_files(spark, docs, no_docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        blob = f.read()
    reference = Tokenizer.from_str(blob)
    token_files.write_token_files(docs, str(tmp_path / "ids"), blob)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted([*texts, 0, 7])
    at = 0
    for r in rows:
        ids = [*reference.encode(texts[r.doc_id], add_special_tokens=False).ids, token_files.END_ID]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    token_files.write_token_files(no_docs, str(tmp_path / "none"), blob)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_ids_stay_right_when_words_are_forgotten():
    merges = bpe.Merges(bpe.read_rank_file())
    small, large = (WordwiseEncoder(merges.encode_pieces, max_words=n) for n in (40, 10**6))
    texts = [f"the {k} {k % 7} cat {t}" for k, t in enumerate(mixed_texts(600))]
    for at in range(0, len(texts), 20):
        (a, a_starts), (b, b_starts) = (e.ids(e.words(texts[at : at + 20])) for e in (small, large))
        assert a.tolist() == b.tolist() and a_starts.tolist() == b_starts.tolist()
    assert small.words([]) == []
