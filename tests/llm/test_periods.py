"""Periodic runs on small made-up word sequences, compared with a search through all periods."""

import random
import re
from fractions import Fraction

from strata.llm import periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def search(words):
    """All runs as (start, length, smallest period), found period by period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_through_all_periods():
    chance = random.Random(5)
    total = 0
    for _ in range(4000):
        words = [b"%d" % chance.randrange(chance.randrange(1, 4)) for _ in range(chance.randrange(60))]
        if words and chance.random() < 0.6:
            at, unit = chance.randrange(len(words)), words[:chance.randrange(1, 9)]
            words[at:at] = (unit * 12)[:chance.randrange(60)]
        want = search(words)
        assert periods.find_runs(words) == want
        total += len(want)
    assert total > 1000


def test_long_periodic_texts():
    assert periods.find_runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    assert periods.find_runs([b"%d" % (i % 9000) for i in range(50_000)]) == [(0, 50_000, 9000)]


def test_documents(spark):
    texts = [None, "", "\n", "ha " * 9, "Ha ha " * 9, "to be or not " * 5 + "x x x x x x", "a b c d e f g", "é a " * 6,
             "one " + "row of words\t" * 5 + "end", "ha " * 9]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, key int")
    found = periods.periodic_runs(frame).withColumn("top", periods.strongest_run("runs"))
    for row in found.collect():
        words = WORD.findall(texts[row.doc_id] or "")
        want = search(words)
        assert [tuple(r) for r in row.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        top = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.top and (row.top.start, row.top.length, row.top.period)) == top
    assert found.where("size(runs) > 0").count() >= 6


def test_empty_table(spark):
    assert periods.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
