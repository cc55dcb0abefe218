"""Periodic runs: stretches of a text in which the same words come round again and again.

For each text a suffix array over its words is built by prefix doubling. Its neighbours are then
united in the order of the longest common prefix (LCP), longest first, as Kruskal's algorithm unites
the nodes of a tree; each set holds its positions in order. Two positions that become neighbours in
a set, at a distance that fits into their common prefix often enough, are the start of a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices

#: Least number of words in a run, and least number of times that its period fits into it.
WORDS = 6
REPEATS = 4
_RUNS = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _repeats_a_sequence(ids: np.ndarray, n: int) -> bool:
    """Whether some ``n`` words in a row occur twice; may say yes wrongly, but never no."""
    if len(ids) <= n:
        return False
    mixed = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[i:len(ids) - n + 1 + i].astype(np.uint64)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def _suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and how many words each has in common with the next."""
    n = len(ids)
    ranks = [np.append(np.unique(ids, return_inverse=True)[1], -1)]  # ranks[k] orders the sequences of 2**k words
    while ranks[-1].max() < n - 1:
        last, step = ranks[-1], 1 << len(ranks) - 1
        later = np.zeros(n, np.int64)
        later[:max(n - step, 0)] = last[step:n] + 1
        ranks.append(np.append(np.unique(last[:n] * (n + 1) + later, return_inverse=True)[1], -1))
    order = np.empty(n, np.int64)
    order[ranks[-1][:n]] = np.arange(n)
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(ranks))):
        equal = (ranks[k][one] == ranks[k][two]) << k
        common, one, two = common + equal, one + equal, two + equal
    return order, common


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All maximal runs of ``words`` as (start, length, smallest period), ordered by start, then period."""
    # In a run of WORDS words or more, the words before its last period start another copy of its beginning.
    least = min(p * (REPEATS - 1) if p * REPEATS >= WORDS else WORDS - p for p in range(1, WORDS + 1))
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
    if not _repeats_a_sequence(ids, least):
        return []
    order, common = _suffix_array(ids)
    pairs = np.flatnonzero(common >= least)
    pairs = pairs[np.argsort(-common[pairs], kind="stable")]
    sets: dict[int, list[int]] = {}
    runs = []

    def meet(i: int, j: int, prefix: int) -> None:
        period = j - i
        if (prefix >= period * (REPEATS - 1) and prefix + period >= WORDS
                and (i == 0 or words[i - 1] != words[j - 1])):
            runs.append((i, prefix + period, period))

    for one, two, prefix in zip(order[pairs].tolist(), order[pairs + 1].tolist(), common[pairs].tolist()):
        large, small = sets.setdefault(one, [one]), sets.setdefault(two, [two])
        if len(large) < len(small):
            large, small = small, large
        above = -1
        for k in range(len(small) - 1, -1, -1):
            x = small[k]
            at = bisect_left(large, x)
            if at < len(large) and large[at] != above:
                meet(x, large[at], prefix)
            if at and (k == 0 or small[k - 1] < large[at - 1]):
                meet(large[at - 1], x, prefix)
            large.insert(at, x)
            sets[x] = large
            above = x
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = [(text or b"").split() for text in part.column("text").cast(pa.large_binary()).to_pylist()]
            runs = [find_runs(w) for w in words]
            collapsed = pa.array([collapse(*x) for x in zip(words, runs)], pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([[dict(zip(("start", "length", "period"), r)) for r in found]
                                               for found in runs], _ARROW_RUNS),
                 collapsed.cast(pa.large_string()).cast(pa.string())], ["key", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of each text and cut them down to their first period.

    Returns one row per input row: ``key``, ``runs`` (arrays of start, length and period, counted in
    words from 0) and ``collapsed``, the text without the repetitions and with single spaces. A run has at
    least six words and four times its period, and no neighbouring word continues it. Words end at ASCII
    white space and are compared exactly. Null and empty texts have no runs and collapse to an empty text;
    repeated rows and null keys are treated like others. Other columns are not read.
    """
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _texts, f"key {documents.schema[key].dataType.simpleString()}, runs {_RUNS}, collapsed string",
    ).withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; ties go to the smallest start, then period. Null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    return F.array_min(ranked)
