"""Streaming jobs equal their batch rules whatever the arrival order, and restarts neither lose nor repeat."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata import testing
from strata.plans import silver
from strata.sources.raw import read_raw
from strata.sources.store import TableStore
from strata.streaming import customers, sales


def split_table(sf001, name, folder, parts):
    """Write a raw table as several files in shuffled row order, so they arrive in several batches."""
    table = pq.read_table(f"{sf001}/{name}.parquet")
    order = list(range(table.num_rows))
    order = order[1::2] + order[::2]
    table = table.take(order)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{parts - i:03d}.parquet")


def same_rows(a, b):
    extra, missing = testing.multiset_diff(testing.rows_of_spark(a), testing.rows_of_spark(b))
    return not extra and not missing


@pytest.fixture()
def sales_dir(sf001, tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    split_table(sf001, "crm_sales_details", folder, 4)
    return str(folder)


def test_stream_silver_sales_in_batches(spark, sf001, sales_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    out = sales.stream_silver_sales(spark, sales_dir, store=store, file_glob="*.parquet", max_files_per_trigger=1)
    assert same_rows(out, silver.cleaned(spark, sf001, "crm_sales_details"))
    again = sales.stream_silver_sales(spark, sales_dir, store=store, file_glob="*.parquet", max_files_per_trigger=1)
    assert again.count() == out.count()


def test_stream_dedup_and_totals_in_batches(spark, sf001, sales_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    dedup = sales.stream_dedup_sales_lines(spark, sales_dir, store=store, file_glob="*.parquet", max_files_per_trigger=1)
    assert same_rows(dedup, read_raw(spark, sf001, "crm_sales_details").distinct())
    totals = sales.stream_daily_sales_totals(spark, sales_dir, store=store, file_glob="*.parquet",
                                             max_files_per_trigger=1)
    cleaned = silver.cleaned(spark, sf001, "crm_sales_details")
    want = cleaned.groupBy("sls_order_dt").agg({"*": "count", "sls_quantity": "sum", "sls_sales": "sum"})
    assert sorted(map(tuple, totals.collect()), key=repr) == sorted(
        map(tuple, want.select("sls_order_dt", "count(1)", "sum(sls_quantity)", "sum(sls_sales)").collect()), key=repr)


def test_stream_customer_latest_in_batches(spark, sf001, tmp_path):
    folder = tmp_path / "customers"
    folder.mkdir()
    split_table(sf001, "crm_cust_info", folder, 3)
    store = TableStore(spark, str(tmp_path / "wh"))
    out = customers.stream_customer_latest(spark, str(folder), store=store, file_glob="*.parquet",
                                           max_files_per_trigger=1)
    assert same_rows(out, silver.cleaned(spark, sf001, "crm_cust_info"))


def test_restart_picks_up_new_files_only(spark, sf001, tmp_path):
    """Half the files arrive, the job stops, the rest arrive; the restarted job adds exactly the new lines."""
    staging = tmp_path / "all"
    staging.mkdir()
    split_table(sf001, "crm_sales_details", staging, 4)
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    files = sorted(os.listdir(staging))
    store = TableStore(spark, str(tmp_path / "wh"))
    for name in files[:2]:
        os.link(staging / name, arrivals / name)
    first = sales.stream_dedup_sales_lines(spark, str(arrivals), store=store, file_glob="*.parquet").count()
    for name in files[2:]:
        os.link(staging / name, arrivals / name)
    out = sales.stream_dedup_sales_lines(spark, str(arrivals), store=store, file_glob="*.parquet")
    assert first < out.count()
    assert same_rows(out, read_raw(spark, sf001, "crm_sales_details").distinct())
    fact = sales.stream_silver_sales(spark, str(arrivals), store=store, file_glob="*.parquet")
    assert same_rows(fact, silver.cleaned(spark, sf001, "crm_sales_details"))


def test_dedup_stream_keeps_no_state_and_replaces_a_replayed_batch(spark, sales_dir, tmp_path):
    """Lines seen are looked up in the table itself; a batch whose commit was lost runs again without repeating lines."""
    store = TableStore(spark, str(tmp_path / "wh"))
    run = lambda: sales.stream_dedup_sales_lines(spark, sales_dir, store=store, file_glob="*.parquet", max_files_per_trigger=2)
    first = run().count()
    assert not list((tmp_path / "wh").rglob("state"))
    commits = next((tmp_path / "wh").rglob("commits"))
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    again = run()
    assert again.count() == again.distinct().count() == first


def test_stream_reads_a_table_folder(spark, sf001, tmp_path):
    """A raw table stored as a folder of parts streams like a single-file table."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    read_raw(spark, sf001, "crm_sales_details").repartition(3).write.parquet(str(raw_dir / "crm_sales_details.parquet"))
    store = TableStore(spark, str(tmp_path / "wh"))
    out = sales.stream_dedup_sales_lines(spark, str(raw_dir), store=store)
    assert same_rows(out, read_raw(spark, sf001, "crm_sales_details").distinct())


def test_streams_with_nothing_arrived(spark, tmp_path):
    """With no files yet, the upsert and totals jobs return empty tables with their columns."""
    empty_dir = tmp_path / "nothing"
    empty_dir.mkdir()
    store = TableStore(spark, str(tmp_path / "wh"))
    latest = customers.stream_customer_latest(spark, str(empty_dir), store=store, file_glob="*.parquet")
    totals = sales.stream_daily_sales_totals(spark, str(empty_dir), store=store, file_glob="*.parquet")
    assert latest.count() == 0 and "cst_id" in latest.columns
    assert totals.count() == 0 and totals.columns == ["order_date", "line_count", "total_quantity", "total_sales"]
    cleaned = sales.stream_silver_sales(spark, str(empty_dir), store=store, file_glob="*.parquet")
    assert cleaned.count() == 0 and cleaned.columns[0] == "sls_order_num"


def test_restarts_keep_what_arrived_before(spark, sf001, tmp_path):
    """Nothing, then lines, then more after a restart, then nothing: each run equals the batch answer so far."""
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    lines = spark.read.parquet(f"{sf001}/crm_sales_details.parquet")
    parts = [lines.where("sls_quantity = 1"), lines.where("sls_quantity > 1")]
    seen = 0
    for step in (None, 0, 1, None):
        if step is not None:
            staged = tmp_path / f"staged{step}"
            parts[step].coalesce(1).write.parquet(str(staged))
            next(staged.glob("part-*.parquet")).rename(arriving / f"{step}.parquet")
            seen += parts[step].count()
        store = TableStore(spark, str(tmp_path / "wh"))
        totals = sales.stream_daily_sales_totals(spark, str(arriving), store=store, file_glob="*.parquet")
        assert (totals.agg({"line_count": "sum"}).first()[0] or 0) == seen


def test_read_errors_are_not_taken_for_missing_tables(spark, tmp_path):
    """The log is deliberately corrupted text made up for this test."""
    store = TableStore(spark, str(tmp_path))
    log = tmp_path / "_published" / "layer" / "table"
    log.mkdir(parents=True)
    (log / "part-0.parquet").write_text("not a Parquet file")
    assert store.path_of("layer", "other") is None
    with pytest.raises(Exception, match="(?i)parquet"):
        store.path_of("layer", "table")


def test_fact_stream_keeps_its_dimensions(spark, data_root, tmp_path):
    """Customers delivered after the first run would shift the keys; later lines still get the keys of that run."""
    raw = tmp_path / "raw"
    shutil.copytree(os.path.join(data_root, "sf0.001"), raw)
    raw.chmod(0o755)  # the copy of a read-only folder is read-only too
    first = spark.read.parquet(f"{raw}/crm_cust_info.parquet").where("cst_id IS NOT NULL").agg({"cst_id": "min"}).first()[0]
    store = TableStore(spark, str(tmp_path / "wh"))
    before = sales.stream_fact_sales(spark, str(raw), store=store)
    keys = {r.customer_key for r in before.select("customer_key").distinct().collect()}

    customers_now = spark.read.parquet(f"{raw}/crm_cust_info.parquet")
    earlier = customers_now.where(f"cst_id = {first}").withColumn("cst_id", F.lit(first - 1).cast("long"))
    customers_now.unionByName(earlier).coalesce(1).write.parquet(str(tmp_path / "new"))
    os.replace(next((tmp_path / "new").glob("part-*.parquet")), raw / "crm_cust_info.parquet")
    again = sales.stream_fact_sales(spark, str(raw), store=TableStore(spark, store.root))
    assert {r.customer_key for r in again.select("customer_key").distinct().collect()} == keys
    stored = store.versions("stream_dimensions", next(iter(os.listdir(tmp_path / "wh" / "stream_dimensions"))))
    assert all(w.read(spark).where(f"customer_id = {first - 1}").count() == 0 for w in stored.values() if "customer" in w.path)
