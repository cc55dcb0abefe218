"""Laws of the comparisons between deliveries and of the running maximum, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.windows import running_max
from strata.plans.reconcile import compare_keys

ROWS = [("A ", 1, None, "t1"), ("a", 2, "x", "t1"), ("a", 2, "x", "t1"), ("b", None, "x", "t1"), (None, 5, "y", "t1"), ("c", 7, "z", "t1")]
SCHEMA = "k string, v int, w string, stamp string"


def counts(spark, old, new):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (old, new)]
    return tuple(compare_keys(*frames, ["k"], ignore=("stamp",)).first())


def test_a_table_compared_with_itself_is_unchanged(spark):
    shuffled = [(k and k.upper() + " ", v, w, "later") for k, v, w, _ in reversed(ROWS)]
    assert counts(spark, ROWS, ROWS) == counts(spark, ROWS, shuffled) == (0, 0, 0, 4)
    assert counts(spark, [], []) == (0, 0, 0, 0)


@pytest.mark.parametrize("rows", [ROWS[1:], ROWS[:2] + ROWS[3:], [("b", 0, "x", "t1"), *ROWS[:3], *ROWS[4:]],
                                  [("b", None, None, "t1"), *ROWS[:3], *ROWS[4:]]])
def test_one_row_less_or_other_changes_its_key_only(spark, rows):
    """Also when only a repeat is missing, or NULL stands for a value."""
    assert counts(spark, ROWS, rows) == counts(spark, rows, ROWS) == (0, 0, 1, 3)


def test_swapping_sides_swaps_added_and_removed(spark):
    assert counts(spark, ROWS, ROWS[3:]) == (0, 1, 0, 3)
    assert counts(spark, ROWS[3:], ROWS) == (1, 0, 0, 3)


def test_running_max_matches_a_loop(spark):
    """One file holds most lines, so it is spread over many partitions."""
    chance = random.Random(4)
    rows = [(None if f == 0 else f"f{f}", i, chance.choice([None, chance.randrange(i + 5)]))
            for f, n in enumerate([40, 3000, 1, 200]) for i in range(n)]
    want, top = {}, {}
    for f, i, v in rows:
        want[f, i] = top.get(f)
        top[f] = max(filter(lambda x: x is not None, (top.get(f), v)), default=None)
    chance.shuffle(rows)
    found = running_max(spark.createDataFrame(rows, "f string, i int, v int"), "f", "i", "v", "before").collect()
    assert {(r.f, r.i): r.before for r in found} == want and len(found) == len(rows)


def test_running_max_spreads_a_large_key(spark):
    rows = spark.range(20_000).select(F.lit("one").alias("f"), F.col("id").alias("i"), F.col("id").alias("v"))
    plan = running_max(rows, "f", "i", "v", "before")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_range_bucket" in plan and "SinglePartition" not in plan
