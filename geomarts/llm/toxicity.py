"""Toxicity scores from confirmed toxic examples and unlabelled text.

A logistic classifier over the words and word beginnings of a text is trained by
non-negative positive-unlabelled learning. Unlabelled text holds toxic documents
too, so its loss as clean text is corrected by the share of toxic documents (the
class prior); a corrected loss below zero means overfitting, and is then undone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.sampling import about
from geomarts.llm.text import in_fold

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def word_features(word: str) -> list[int]:
    """Hashes of a word and, for its inflected forms, of its first letters."""
    return [zlib.crc32(f.encode()) for f in (word, *(word[:n] + "-" for n in range(4, min(8, len(word)))))]


class Model:
    """Feature weights of a trained classifier."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self._known: dict[str, tuple[int, ...]] = {}  # features with a weight, of words seen before

    def _features(self, word: str) -> tuple[int, ...]:
        if len(self._known) > 500_000:
            self._known.clear()
        found = self._known[word] = tuple(f for f in word_features(word) if f in self.weights)
        return found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; for an empty one too."""
        known = self._known
        found = {f for w in distinct_words(text) for f in (known[w] if w in known else self._features(w))}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -30, 30))))


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray], size: int, least_z: float = 5) -> np.ndarray:
    """Features likelier in toxic texts by at least five standard errors, so that
    hardly any of many thousand gets in by chance; at most ``size``."""
    in_positive, a = np.unique(np.concatenate(positive), return_counts=True)
    in_unlabelled, counts = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(in_unlabelled, in_positive), len(in_unlabelled) - 1)
    b = np.where(in_unlabelled[at] == in_positive, counts[at], 0)
    p, u = len(positive), len(unlabelled)
    mean = (a + b + 1) / (p + u + 2)
    z = (a / p - b / u) / np.sqrt(mean * (1 - mean) * (1 / p + 1 / u))
    found = np.flatnonzero((a >= 3) & (z >= least_z))
    return np.sort(in_positive[found[np.argsort(-z[found], kind="stable")][:size]])


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, size: int = 500,
          epochs: int = 200, rate: float = 0.05, penalty: float = 1e-4) -> Model:
    """Fit by gradient steps on the non-negative risk estimate.

    A text is an array of distinct features. Without toxic or unlabelled texts,
    or telling features, every text scores the prior.
    """
    prior = float(np.clip(prior, 1e-3, 0.999))
    w, b = np.zeros(0), float(np.log(prior / (1 - prior)))
    columns = _telling(positive, unlabelled, size) if any(map(len, positive)) and any(map(len, unlabelled)) else w
    if not len(columns):
        return Model({}, b)

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.isin(columns, t) for t in texts]).astype(np.float32)

    p, u = matrix(positive), matrix(unlabelled)
    w = np.zeros(len(columns))
    moment, scale = np.zeros(len(w) + 1), np.zeros(len(w) + 1)

    def slope(x: np.ndarray, by_text: np.ndarray) -> np.ndarray:
        return np.append(by_text.astype(np.float32) @ x, by_text.sum()) / len(x)

    for step in range(1, epochs + 1):
        at_p, at_u = p @ w.astype(np.float32) + b, u @ w.astype(np.float32) + b
        # Logistic losses: log(1 + e^-z) for a toxic text, log(1 + e^z) for a clean one.
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        toxic_p, toxic_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        clean_slope = slope(u, toxic_u) - prior * slope(p, toxic_p)
        gradient = prior * slope(p, toxic_p - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient[:-1] += penalty * w
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], float(b - change[-1])
    return Model(dict(zip(columns.tolist(), w.tolist(), strict=True)), b)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [distinct_words(t.as_py()) for t in batch.column("text")]
        yield pa.record_batch({
            # Copies, near ones too, mostly share their longest words.
            "copy": pa.array([zlib.crc32(" ".join(sorted(t, key=lambda w: (-len(w), w))[:3]).encode()) for t in texts], pa.int64()),
            "features": pa.array([sorted({f for w in t for f in word_features(w)}) for t in texts], pa.list_(pa.int64())),
        })


def learn(docs: DataFrame, labels: DataFrame, max_positive: int = 4000, max_unlabelled: int = 12000,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on a random sample of the given documents, of about the sizes given.

    Toxic examples are documents labelled 1; unlabelled ones are drawn from all
    documents, whatever their label. Of copies, one counts. The class prior is
    the share of 1 among all labels. Null ids, texts and labels are ignored; an
    id with several labels has the highest.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()

    def sample(ids: DataFrame, n: int) -> list[np.ndarray]:
        # Ids are chosen first, so that only the sample's texts are looked at.
        chosen = about(ids.select("id").distinct(), n, "id")
        found = rows.join(F.broadcast(chosen), "id").select("text").mapInArrow(_featurize, "copy long, features array<long>").toArrow()
        features = found["features"].combine_chunks()
        _, one_each = np.unique(found["copy"].to_numpy(), return_index=True)
        return [features[int(i)].values.to_numpy() for i in one_each]

    ids = docs.select(F.col(id_col).alias("id")).dropna()
    return train(sample(known.where("label = 1").join(ids, "id", "left_semi"), max_positive), sample(ids, max_unlabelled), prior)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, score (0 to 1), predicted (1 from 0.5 up).

    The whole text counts; a null text scores like an empty one.
    """
    weights, bias = model.weights, model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(weights, bias)
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                [id_col, "score", "predicted"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out fifth of them."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 5, 0)
    model = learn(docs.where(~held_out), labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
