"""Fill-in-middle: move a piece of each text to its end, for models that learn to
complete a gap from both sides.

A text is a row of units: code points by default, or the matches of a pattern, such
as words. An indexable skip list over the units finds where a cut falls. Its lowest
lane has a link for every unit, and each lane above has one link for ``FAN`` links of
the lane below. Every link carries how many units and how many code points it spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16
_RESULT = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"


class SkipList:
    """Units of the given numbers of code points, indexed by their rank."""

    def __init__(self, widths: np.ndarray):
        units, points = np.ones(len(widths), np.int64), widths
        self._lanes = [(units, points)]
        while len(units) > FAN:
            firsts = np.arange(0, len(units), FAN)
            units, points = np.add.reduceat(units, firsts), np.add.reduceat(points, firsts)
            self._lanes.append((units, points))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        link = passed = before = 0
        for units, points in reversed(self._lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                before += int(points[link])
                link += 1
        return before


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit. A unit reaches up to the next match; what comes
    before the first match belongs to the first unit."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return np.diff([0, *starts[1:], len(text)]) if text else np.zeros(0, np.int64)


def _rearrange(text: str, key: str, seed: int, percent: int, suffix_first: int, unit: re.Pattern | None) -> dict:
    widths = unit_widths(text, unit)
    n = len(widths)
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or h3 % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return {"n": n, "form": "plain", "output": text}
    units = SkipList(widths)
    a, b = (units.code_points_before(r) for r in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    spm = h4 % 100 < suffix_first
    output = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if spm else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return {"n": n, "form": "spm" if spm else "psm", "prefix_chars": a, "middle_chars": b - a, "output": output}


def rearranged(seed: int = 1, percent: int = 90, suffix_first: int = 20, unit: str | None = None) -> Callable[[Column, Column], Column]:
    """A function of a text and its key: n (units), form, prefix_chars, middle_chars
    (code points) and output.

    ``percent`` of the texts are cut at two ranks drawn from the key, which is the
    same in every run; of these, ``suffix_first`` percent have the suffix first (form
    ``spm``), the others the prefix (``psm``). The rest, null and empty texts, and
    texts that hold a marker already stay as they are (``plain``). A null text counts
    as empty, and a null key as an empty one, so texts with the same key are cut at
    the same ranks if they are equally long.
    """
    pattern = re.compile(unit) if unit else None

    @F.arrow_udf(_RESULT)
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [_rearrange(t.as_py() or "", k.as_py() or "", seed, percent, suffix_first, pattern) for t, k in zip(texts, keys, strict=True)]
        kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
        return pa.StructArray.from_arrays([pa.array([r.get(name) for r in rows], kind) for name, kind in kinds.items()], list(kinds))

    return lambda text, key: cut(text, key.cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged."""
    head = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    first, second = (lambda mark: F.substring_index(head, mark, -1)), (lambda mark, then: F.substring_index(F.substring_index(head, then, 1), mark, -1))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(second(PREFIX, SUFFIX), middle, first(SUFFIX)))
            .otherwise(F.concat(first(PREFIX), middle, second(SUFFIX, PREFIX))))


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document was cut, with hashes of its new form and of the text
    restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    cut = docs.select("doc_id", rearranged()(F.col("text"), F.col("doc_id")).alias("cut"))
    return cut.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars", F.sha2("cut.output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("cut.output"), F.col("cut.form")), 256).alias("restored_sha256"))
