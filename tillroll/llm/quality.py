"""Quality classifier: logistic regression on hashed word n-grams.

A text is read as words. Each gives two codes: its lower-cased form, and its shape (small
letters, capitals, a capital first or anything else, and the marks it ends in; a word that
repeats the one before has a shape of its own). Features are the words and their pairs, and the
shapes and their runs of two and three, hashed into a fixed number of weights; a text's vector
holds the share of each, so that the length of all but the shortest doesn't matter.

Training uses follow-the-regularised-leader steps per coordinate, on shards of the labelled
texts whose weights are then averaged. A score is the sparse dot product through the logistic
function. Null and empty texts have no features and score by the intercept alone.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18  # 2^18 weights for n-grams, and one more for the intercept
_SCALE = 30.0  # of the shares, so that weights stay small
_LEAN = 20  # n-grams that count as unknown: texts of a few words lean to the intercept
_REPEAT = zlib.crc32(b"repeat")
_WORDS_KEPT = 1 << 18


class _Codes(dict):
    """Code of each word's form and shape, both in one number; emptied when full."""

    def __missing__(self, word: str) -> int:
        case = "A" if word.isupper() else "a" if word.islower() else "Aa" if word.istitle() else "0"
        shape = case if word[-1].isalnum() else case + word[-2:].lstrip(string.ascii_letters)
        code = zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape.encode())
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = code
        return code


_codes = _Codes()


def features(text: str | None) -> np.ndarray:
    """Indices of all n-grams of a text, repeats included, as 64-bit integers."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    forms, shapes = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    shapes[1:][codes[1:] == codes[:-1]] = _REPEAT
    found = []
    for salt, units, longest in ((1, forms, 2), (2, shapes, 3)):
        grams = units + np.uint64(salt << 33)
        for n in range(longest):
            if n:
                grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + units[n:]
            mixed = grams * np.uint64(0xD6E8FEB86659FD93)
            found.append((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64)


def _vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    index, count = np.unique(features(text), return_counts=True)
    return np.append(index, 1 << BITS), np.append(count * (_SCALE / (_LEAN + count.sum())), 1.0)


def fit_leader(
    texts: list[str | None], labels: list[int], passes: int = 2,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.0, l2: float = 0.01,
) -> np.ndarray:
    """Weights after ``passes`` rounds of follow-the-regularised-leader over the texts."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    vectors = [_vector(t) for t in texts]

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for (at, x), label in zip(vectors, labels, strict=True):
            w = weights(at)
            gradient = (1 / (1 + math.exp(-max(-35.0, min(35.0, float(w @ x))))) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def train(
    labelled: DataFrame, text: str, label: str, most_rows: int = 8_192, shards: int = 8, id_col: str | None = None
) -> np.ndarray:
    """Fit on rows with a label of 0 or 1; other rows are left out.

    Of more than ``most_rows`` rows about that many are used, chosen by a hash of ``id_col`` and the
    text, so that copies of a text are chosen and spread like other rows. Rows without ids of their own
    are told apart by their text only: copies are then chosen together, which can exceed ``most_rows``.
    Only one weight vector per shard reaches the driver."""
    own = F.lit(None) if id_col is None else F.col(id_col)
    rows = labelled.select(own.alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, most_rows / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("id", "text", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "text", F.lit(2)), F.lit(shards)))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["text", "label"]).sample(frac=1, random_state=0)  # any order, but always the same
        found = fit_leader(group["text"].tolist(), group["label"].tolist())
        return pd.DataFrame({"n": [len(group)], "weights": [found.astype(np.float32).tobytes()]})

    fitted = rows.groupBy("shard").applyInPandas(fit, "n long, weights binary").collect()
    total = sum(r["n"] for r in fitted)
    if not total:
        return np.zeros((1 << BITS) + 1, np.float32)
    return sum(np.frombuffer(r["weights"], np.float32) * (r["n"] / total) for r in fitted).astype(np.float32)


def score_text(text: str | None, weights: np.ndarray) -> float:
    found = features(text)
    total = float(weights[-1])
    if len(found):
        total += _SCALE * float(weights[found].sum(dtype=float)) / (_LEAN + len(found))
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, total))))


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text has label 1 (double, never null)."""
    packed = weights.tobytes()

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = np.frombuffer(packed, np.float32)
        for texts in batches:
            yield pa.array([score_text(t.as_py(), w) for t in texts], pa.float64())

    return scores(text)
