"""Customer deliveries are merged in place: only the buckets that they touch change."""

from pyspark.sql import functions as F

from strata.plans import delivery, silver
from strata.sources.raw import read_raw
from strata.sources.store import TableStore, new_run_id


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_touched_buckets_are_written(spark, sf001, tmp_path):
    raw = read_raw(spark, sf001, "crm_cust_info")
    table = delivery.customer_table(TableStore(spark, str(tmp_path)))
    delivery.merge_customers(table, raw, new_run_id(), replace=True)
    assert rows(delivery.cleaned_customers(table)) == rows(silver.clean_customers(raw))

    before = table.published()
    some = [r.cst_id for r in raw.where("cst_id IS NOT NULL").select("cst_id").distinct().orderBy("cst_id").limit(3).collect()]
    newer = raw.where(F.col("cst_id").isin(some)).withColumns(
        {"cst_create_date": F.lit("2024-12-31").cast("date"), "cst_firstname": F.lit(" Newer ")})
    arrived = newer.unionByName(newer.withColumn("cst_id", F.lit(None).cast("long"))).unionByName(
        newer.limit(1).withColumn("cst_id", F.lit(-7).cast("long")))
    touched = delivery.merge_customers(table, arrived, new_run_id())
    after = table.published()
    assert 0 < len(touched) <= 4
    assert {b for b in after if after[b] != before[b]} == set(touched)
    want = rows(silver.clean_customers(raw.unionByName(arrived)))
    assert rows(delivery.cleaned_customers(table)) == want
    delivery.merge_customers(table, arrived, new_run_id())
    assert rows(delivery.cleaned_customers(table)) == want
    assert delivery.merge_customers(table, arrived.limit(0), new_run_id()) == []
