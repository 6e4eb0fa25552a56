"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of words that repeats with a smallest period q, four times or more (and has six
words or more), and that no neighbouring word continues. Words q apart are equal in it, over three
periods at least. So a run of period q leaves two equal stretches of words, q apart, of a guaranteed
length. Periods are taken in bands from 2^j to 2^(j+1) - 1, and for each band:

* k-grams of the length that the band's shortest period guarantees are indexed by what they say;
* pairs of occurrences in the text are seeds, each with its distance as the lag. The length k is at
  least the lag, so two occurrences that a run's period separates have no third between them, and
  pairs of neighbours are enough: there are never more seeds than words;
* a seed is extended to both sides along its diagonal, unless what was covered on this lag before
  goes beyond it.

k-grams get numbers that are equal only for equal words, put together from those of half the length,
so no hash can mislead. Once all k-grams of a band differ, so do those of all longer bands.

Words are what stands between ASCII white space. Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_TIMES, LEAST_WORDS = 4, 6
_RUN = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The same number for the same pair of numbers."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def _seeds(grams: np.ndarray, low: int, high: int) -> tuple[list[int], list[int]]:
    """Places of equal k-grams that follow each other at a distance from ``low`` to ``high``, and these distances."""
    order = np.argsort(grams, kind="stable")
    lags = np.diff(order)
    near = np.flatnonzero((np.diff(grams[order]) == 0) & (lags >= low) & (lags <= high))
    near = near[np.argsort(order[near])]
    return order[near].tolist(), lags[near].tolist()


def _extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which each word equals the one ``lag`` further on."""
    start, end, step = at, at, 64
    while end < len(words) - lag:
        differ = np.flatnonzero(words[end : end + step][: len(words) - lag - end] != words[end + lag : end + lag + step])
        if differ.size:
            end += int(differ[0])
            break
        end, step = min(end + step, len(words) - lag), 2 * step
    step = 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if differ.size:
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of numbered words, by start, then period."""
    found, n, low = [], len(words), 1
    half, halves = 1, words  # numbers of all stretches of ``half`` words
    while n >= max(LEAST_WORDS, LEAST_TIMES * low):
        size = max(LEAST_WORDS - low, (LEAST_TIMES - 1) * low)
        while 2 * half <= size:
            half, halves = 2 * half, _numbered(halves[:-half], halves[half:])
        # Two such stretches that overlap cover a k-gram.
        grams = _numbered(halves[: n - size + 1], halves[size - half :])
        if int(grams.max()) + 1 == len(grams):
            break
        covered: dict[int, int] = {}
        for at, lag in zip(*_seeds(grams, low, 2 * low - 1), strict=True):
            if at < covered.get(lag, 0):
                continue
            start, covered[lag] = _extended(words, at, lag)
            length = covered[lag] - start + lag
            if length >= max(LEAST_WORDS, LEAST_TIMES * lag):
                found.append((start, length, lag))
        low *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _read(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """All runs of a text, and its words without the repeats."""
    own = (text or "").encode().split()  # bytes are split at ASCII white space only
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(w, len(known)) for w in own), np.int64, len(own))
    found = runs(words) if len(known) < len(own) else []
    kept = np.ones(len(own), bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return found, b" ".join(own if not found else [own[i] for i in np.flatnonzero(kept)]).decode()


def find(text: Column) -> Column:
    """``runs`` (start, length and period in words, by start, then period) and ``collapsed``: the text's
    words, joined by one space, with only the first period of each run. Never null."""

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [_read(t.as_py()) for t in texts]
        own = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found, _ in rows]
        return pa.StructArray.from_arrays([pa.array(own, pa.list_(_RUN)), pa.array([c for _, c in rows], pa.string())], fields=list(_FOUND))

    return found(text)
