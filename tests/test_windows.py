"""The ordered operators against brute-force answers, with a hot key, ties, repeats and NULLs."""

import datetime as dt
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import windows


def sample_rows(seed, n=3000):
    """Made-up versions: one key holds about a third of the rows; NULL keys, dates and repeats included."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < 0.34 else (None if rng.random() < 0.03 else f"K{rng.randrange(200)}")
        day = None if rng.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(400))
        rows.append((rng.randrange(50), key, day, rng.choice([None, "a", "b", " a"]), rng.randrange(3)))
        if rng.random() < 0.02:
            rows.append(rows[-1])
    return rows


SCHEMA = "id int, k string, d date, s string, v int"


@pytest.fixture(autouse=True)
def many_range_partitions(spark):
    """Keep small inputs spread over many range partitions so partition boundaries are exercised."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_assign_surrogate_keys_matches_row_number(spark):
    df = spark.createDataFrame(sample_rows(1), SCHEMA).repartition(7)
    order = ["k", "d", "id", "s", "v"]
    got = windows.assign_surrogate_keys(df, "sk", order)
    want = df.withColumn("sk", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, want.select("sk", *df.columns).collect()), key=lambda r: r[0])
    keys = [r.sk for r in got.select("sk").collect()]
    assert sorted(keys) == list(range(1, df.count() + 1))


def test_surrogate_keys_stable_under_partitioning(spark):
    base = spark.createDataFrame(sample_rows(2), SCHEMA)
    order = ["d", "k", "id", "s", "v"]
    a = {tuple(r) for r in windows.assign_surrogate_keys(base.repartition(3), "sk", order).collect()}
    b = {tuple(r) for r in windows.assign_surrogate_keys(base.repartition(11, "v"), "sk", order).collect()}
    assert a == b


@pytest.mark.parametrize("hot_rows", [windows.HOT_KEY_ROWS, 50, 0])
def test_close_intervals_matches_lead(spark, hot_rows):
    """With no key, the largest keys, or all keys spread over range partitions."""
    df = spark.createDataFrame(sample_rows(3), SCHEMA).repartition(5)
    got = windows.close_intervals(df, key="k", start="d", tie_break=["id", "s", "v"], end_out="end", hot_rows=hot_rows)
    buckets = windows.stage_by_range(df, ["k", "d", "id", "s", "v"]).select("_range_bucket").distinct().count()
    assert buckets > 8
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ["d", "id", "s", "v"]])
    want = df.withColumn("end", F.date_sub(F.lead("d").over(w), 1))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_close_intervals_examples(spark):
    rows = [(1, "P", dt.date(2023, 3, 1)), (2, "P", dt.date(2024, 3, 1)), (3, "Q", dt.date(2024, 1, 1)),
            (4, "Q", dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "id int, k string, d date")
    got = {r.id: r.end for r in windows.close_intervals(df, "k", "d", ["id"], "end").collect()}
    assert got == {1: dt.date(2024, 2, 29), 2: None, 3: dt.date(2023, 12, 31), 4: None}


def test_latest_per_key_matches_row_number(spark):
    df = spark.createDataFrame(sample_rows(4), SCHEMA).where(F.col("k").isNotNull()).repartition(6)
    got = windows.latest_per_key(df, ["k"], newest="d")
    rank = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ["id", "s", "v"]])
    want = df.withColumn("rn", F.row_number().over(rank)).where("rn = 1").drop("rn")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_latest_per_key_examples(spark):
    rows = [(1, dt.date(2020, 5, 1), "x"), (1, dt.date(2021, 5, 1), "y"), (1, None, "z"),
            (2, dt.date(2022, 1, 1), "b"), (2, dt.date(2022, 1, 1), "a")]
    df = spark.createDataFrame(rows, "id int, d date, v string")
    got = {r.id: r.v for r in windows.latest_per_key(df.repartition(3), ["id"], "d").collect()}
    assert got == {1: "y", 2: "a"}


def test_upsert_latest_equals_recompute(spark):
    rows = sample_rows(5)
    df = spark.createDataFrame(rows, SCHEMA).where(F.col("k").isNotNull())
    old, new = df.where("v = 0"), df.where("v <> 0")
    current = windows.latest_per_key(old, ["k"], "d")
    merged = windows.upsert_latest(current, new, ["k"], "d")
    again = windows.upsert_latest(merged, new, ["k"], "d")
    want = windows.latest_per_key(df, ["k"], "d")
    as_set = lambda x: sorted(map(tuple, x.collect()), key=repr)
    assert as_set(merged) == as_set(want) == as_set(again)


def test_copies_spread_and_numbered(spark):
    """A group of identical rows holding a third of the table is split over partitions and numbered 1..N."""
    rows = [(1, "same")] * 2000 + [(i, f"v{i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(4)
    staged = windows.stage_by_range(df, ["a", "b"])
    biggest = staged.groupBy("_range_bucket").count().agg(F.max("count")).first()[0]
    assert biggest < 2000
    keys = sorted(r.sk for r in windows.assign_surrogate_keys(df, "sk", ["a", "b"]).collect())
    assert keys == list(range(1, 6001))


def test_latest_per_key_on_timestamps(spark):
    rows = [(1, dt.datetime(2024, 3, 31, 2, 30), "x"), (1, dt.datetime(2024, 3, 31, 3, 30), "y"),
            (2, None, "a"), (2, dt.datetime(2020, 1, 1, 0, 0, 0, 5), "b")]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz, v string")
    got = {r.id: r.v for r in windows.latest_per_key(df, ["id"], "t").collect()}
    assert got == {1: "y", 2: "b"}


def test_salted_left_join_equals_plain_join(spark):
    """A right-side key holding a third of the rows is split, and the join result is unchanged."""
    from strata.operators.joins import salted_left_join

    rng = random.Random(8)
    left = spark.createDataFrame([(f"k{i % 50}", i) for i in range(300)] + [(None, -1), ("hot", -2), ("hot", -3)],
                                 "lk string, lv int")
    right_rows = [("hot", i) for i in range(3000)] + [(f"k{rng.randrange(60)}", i) for i in range(6000)]
    right = spark.createDataFrame(right_rows + [(None, 0)], "rk string, rv int")
    got = salted_left_join(left, right, "lk", "rk", hot_rows=500)
    want = left.join(right, F.col("lk") == F.col("rk"), "left")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_rank_within_groups_matches_row_number(spark):
    df = spark.createDataFrame(sample_rows(6), SCHEMA).repartition(5)
    got = windows.rank_within_groups(df, ["k"], ["d", "id", "s", "v"], "rn")
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ["d", "id", "s", "v"]])
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_ordinary_keys_are_shuffled_once(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS k", "date_add(DATE '2024-01-01', CAST(id AS INT)) AS d", "id")
    plan = windows.close_intervals(rows, "k", "d", ["id"], "end")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(k") == 1 == plan.count("Exchange")
