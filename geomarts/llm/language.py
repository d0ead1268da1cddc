"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three UTF-8 bytes, word edges included), most frequent first. A document gets
the same list of its own, and the language whose profile is nearest by
out-of-place distance: how far each n-gram's rank is from its rank in the
profile, with the profile's length for n-grams that it lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm.memory import give_back
from geomarts.llm.text import in_fold, row_of_byte, row_ranges, utf8

PROFILE_LENGTH = 400
#: Stands for no language.
UNKNOWN = "und"
_PIECE = 1 << 19
#: Upper-case ASCII letters become lower-case; other ASCII characters than
#: letters become a space; bytes of other characters stay.
_FOLD = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def gram_counts(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``owner << 24 | gram`` in ascending order, and their counts.

    ``owner`` tells for each byte whose text it belongs to. Works through the
    bytes in pieces, so one very long text needs no more memory than many short.
    """
    keys, counts = [], []
    for at in range(0, len(data), _PIECE):
        text = _FOLD[data[at : at + _PIECE + 2]].astype(np.int64)
        who = owner[at : at + _PIECE + 2].astype(np.int64)
        n = min(_PIECE, len(data) - at)
        letter = text != 32
        one = (who << 24 | text)[:n][letter[:n]]
        a, b = slice(0, min(n, len(text) - 1)), slice(1, min(n, len(text) - 1) + 1)
        pair = (who[a] << 24 | text[a] << 8 | text[b])[(who[a] == who[b]) & (letter[a] | letter[b])]
        m = max(0, min(n, len(text) - 2))
        a, b, c = slice(0, m), slice(1, m + 1), slice(2, m + 2)
        triple = (who[a] << 24 | text[a] << 16 | text[b] << 8 | text[c])[(who[a] == who[c]) & letter[b]]
        found = np.sort(np.concatenate([one, pair, triple]))
        first = np.flatnonzero(np.diff(found, prepend=-1))
        keys.append(found[first])
        counts.append(np.diff(first, append=len(found)))
    if len(keys) == 1:
        return keys[0], counts[0]
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        coded = batch.column("lang").dictionary_encode()
        langs = np.asarray(coded.indices, np.int64)
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, b in row_ranges(offsets, _PIECE):
            parts.append(gram_counts(data[offsets[a] : offsets[b]], np.repeat(langs[a:b], np.diff(offsets[a : b + 1]))))
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
        yield pa.record_batch({
            "lang": coded.dictionary.take(pa.array(keys >> 24)),
            "gram": pa.array(keys & 0xFFFFFF, pa.int64()),
            "n": pa.array(counts, pa.int64()),
        })


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The n-grams of each language, most frequent first, over all given rows.

    Rows without text or language teach nothing. Ties go to the smaller n-gram.
    The result is as small as the number of languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = rows.dropna().mapInArrow(_count_by_language, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE_LENGTH)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for r in top.collect():
        profiles.setdefault(r["lang"], []).append((r["rank"], r["gram"]))
    return {lang: np.array([g for _, g in sorted(grams)]) for lang, grams in sorted(profiles.items())}


def nearest_profile(data: np.ndarray, offsets: np.ndarray, grams: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of the nearest profile, and 1 minus its distance
    as a share of the largest possible one. ``ranks[i, l]`` is the rank of
    ``grams[i]`` (ascending) in profile l."""
    texts = len(offsets) - 1
    keys, counts = gram_counts(data, row_of_byte(offsets))
    # By text, then falling count, then n-gram: 13, 26 and 24 bits.
    order = np.sort((keys >> 24 << 50) | ((1 << 26) - 1 - np.minimum(counts, (1 << 26) - 1)) << 24 | keys & 0xFFFFFF)
    text = order >> 50
    rank = np.arange(len(order)) - np.searchsorted(text, text)
    top = rank < PROFILE_LENGTH
    text, rank, gram = text[top], rank[top], order[top] & 0xFFFFFF
    at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
    apart = np.where((grams[at] == gram)[:, None], np.abs(rank[:, None] - ranks[at]), PROFILE_LENGTH)
    distance = np.stack([np.bincount(text, apart[:, l], texts) for l in range(ranks.shape[1])], axis=1)
    best = distance.argmin(axis=1)
    most = np.bincount(text, minlength=texts) * PROFILE_LENGTH
    return best, 1 - distance[np.arange(texts), best] / np.maximum(most, 1)


def language_of(profiles: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A function of a text column: lang_pred, and score from 0 to 1.

    ``lang_pred`` is ``und``, with score 0, for a text that is null or has no
    letter, and for every text if there are no profiles. A text equally near to
    several languages gets the first of them in alphabetical order.
    """
    langs = list(profiles)
    grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)])).astype(np.int64)
    ranks = np.full((len(grams), len(langs)), PROFILE_LENGTH)
    for k, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(grams, profile), k] = np.arange(len(profile))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        best, score, known = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for a, b in row_ranges(offsets, _PIECE) if langs else ():
            for c in range(a, b, 1 << 13):  # a text's number has 13 bits
                d = min(b, c + (1 << 13))
                part = offsets[c : d + 1]
                own, part = data[part[0] : part[-1]], part - part[0]
                best[c:d], score[c:d] = nearest_profile(own, part, grams, ranks)
                letters = np.concatenate([[0], np.cumsum((_FOLD[own] != 32) & (own < 128))])
                known[c:d] = letters[part[1:]] > letters[part[:-1]]
        for i in np.flatnonzero(~known & (np.diff(offsets) > 0)) if langs else ():
            known[i] = any(map(str.isalpha, texts[int(i)].as_py()))
        give_back()
        names = np.array([*langs, UNKNOWN], object)[np.where(known, best, len(langs))]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, np.clip(score, 0, 1), 0.0))], ["lang_pred", "score"])

    return predict


def held_out(id_col: str = "doc_id"):
    """A quarter of all documents, from which no profile learns."""
    return in_fold(id_col, 4, 2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, profiles learnt from three quarters."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(profiles)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
