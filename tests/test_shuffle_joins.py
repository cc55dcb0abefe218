"""With broadcasting ruled out, the star schema still equals its SQL (the large-dimension path)."""

from pyspark.sql import functions as F

from strata import testing
from strata.operators import joins
from strata.plans import gold, history, partial, silver
from strata.schemas import RAW_TABLES
from strata.session import materialize


def shuffled_rows(df):
    """Rows that the exchanges of an executed query without adaptive planning have written."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_star_without_broadcast(spark, sf001):
    spark.conf.set("spark.strata.broadcastLimitBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = {t: silver.cleaned(spark, sf001, t) for t in silver.CLEANERS}
        star = gold.build_star(cleaned)
        fact = gold.build_fact_sales(star.sales, star.dim_products, star.dim_customers)
        assert "BroadcastHashJoin" not in fact._jdf.queryExecution().executedPlan().toString()
        point_in_time = history.versions_on_order_date(star.sales, star.products)
        for df, sql in ((star.fact_sales, gold.FACT_SALES_SQL), (star.dim_customers, gold.DIM_CUSTOMERS_SQL),
                        (star.dim_products, gold.DIM_PRODUCTS_SQL),
                        (point_in_time, history.FACT_SALES_POINT_IN_TIME_SQL)):
            _, want = testing.rows_of_duckdb(sql, sf001, RAW_TABLES)
            extra, missing = testing.multiset_diff(testing.rows_of_spark(df), want)
            assert not extra and not missing
    finally:
        for key in ("spark.strata.broadcastLimitBytes", "spark.sql.autoBroadcastJoinThreshold",
                    "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)


def test_frequent_keys_are_spread_in_shuffle_joins(spark):
    """No join partition gathers the rows of a frequent key or those without one; the rows are those of a plain join."""
    fact = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.lit(None)).when(F.col("id") % 4 < 3, 7)
                                    .otherwise(F.col("id")).cast("long").alias("key"))
    side = spark.range(0, 4000, 3).select(F.col("id").alias("of")).union(spark.createDataFrame([(7,), (7,)], "of long"))
    spark.conf.set("spark.strata.broadcastLimitBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for how in ("left", "inner"):
            joined = joins.join_dimension(fact, "key", side, "of", how, hot_rows=100)
            want = fact.join(side, F.col("key") == F.col("of"), how)
            assert sorted(map(str, joined.collect())) == sorted(map(str, want.collect()))
            parts = joined.groupBy(F.spark_partition_id()).count()
            assert parts.agg(F.max("count")).first()[0] < 0.3 * joined.count()
    finally:
        for key in ("spark.strata.broadcastLimitBytes", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"):
            spark.conf.unset(key)


def test_large_shuffle_joins_use_more_tasks(spark):
    """However few shuffle partitions a session has, no join task takes many more fact rows than it may; rows stay the same."""
    fact = spark.range(40_000).select("id", (F.col("id") % 3001).alias("key"))
    with_frequent = fact.withColumn("key", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("key")))
    side = spark.range(0, 3001, 2).select(F.col("id").alias("of"))
    spark.conf.set("spark.strata.broadcastLimitBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (fact, with_frequent):
            joined = joins.join_dimension(rows, "key", side, "of", hot_rows=100, task_rows=1000)
            parts = joined.groupBy(F.spark_partition_id()).count()
            assert parts.agg(F.max("count")).first()[0] < 3000
            assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
            want = rows.join(side, F.col("key") == F.col("of"), "left")
            assert sorted(map(str, joined.collect())) == sorted(map(str, want.collect()))
    finally:
        for key in ("spark.strata.broadcastLimitBytes", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"):
            spark.conf.unset(key)


def test_replacing_keys_moves_only_rows_that_may_match(spark):
    """With too many delivered keys to broadcast, stored rows of other keys aren't shuffled; the rows are those of a plain join."""
    stored = materialize(spark.range(20_000).select(
        F.when(F.col("id") % 50 > 0, F.concat(F.lit("SO"), F.col("id"))).alias("k"), "id"))
    delivered = materialize(spark.range(19_000, 22_000).select(F.concat(F.lit("so"), F.col("id"), F.lit(" ")).alias("k"), -F.col("id")))
    spark.conf.set("spark.strata.broadcastLimitBytes", "60000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        replaced = partial.replace_keys(stored, delivered.toDF("k", "id"), "k")
        want = [(k, i) for k, i in stored.collect() if k is None or i < 19_000] + list(map(tuple, delivered.collect()))
        assert sorted(map(tuple, replaced.collect()), key=repr) == sorted(map(tuple, want), key=repr)
        assert shuffled_rows(replaced) < 7000
    finally:
        for key in ("spark.strata.broadcastLimitBytes", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"):
            spark.conf.unset(key)


def test_short_strings_are_measured_before_a_side_is_shuffled(spark):
    """A side is broadcast when its real strings fit the limit, and never when they don't."""
    side = spark.range(1000).select("id", F.col("id").cast("string").alias("name"))
    wide = side.withColumn("name", F.repeat(F.lit("x"), 100))
    assert joins.bounded_broadcast(side, limit_bytes=50_000) is not side
    assert joins.bounded_broadcast(wide, limit_bytes=50_000) is wide
    assert joins.bounded_broadcast(side, limit_bytes=30_000) is side
