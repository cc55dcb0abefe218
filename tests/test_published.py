"""A refresh publishes all tables at once; checks, reports and views read what was published."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, partial, published, warehouse
from strata.schemas import RAW_TABLES
from strata.sources import extract
from strata.sources.store import TableStore, new_run_id

FINAL = [("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")]


def content(snapshot, keys):
    return {key: sorted(map(tuple, snapshot.read(*key).collect()), key=repr) for key in keys}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    """A warehouse refreshed twice: from typed raw tables, then from extract lines."""
    found = TableStore(spark, str(tmp_path_factory.mktemp("published")))
    warehouse.refresh_from_raw_tables(spark, small, store=found)
    warehouse.refresh_warehouse(spark, small, store=found)
    return found


def write_files(lines, folder, most):
    """Write extract lines as CSV files of at most ``most`` data lines, each with its header."""
    files = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name, []).append(row.line)
    for name, (header, *data) in files.items():
        for i in range(0, max(1, len(data)), most):
            target = folder / name.replace(".csv", f"_{i}.csv")
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_text("\n".join([header, *data[i:i + most]]) + "\n", encoding="utf-8", newline="")
    (folder / "notes.txt").write_text("not an extract\nof any table\n")


def test_csv_files_give_the_same_tables(spark, small, store, tmp_path):
    """However the extracts are split into files, and with other files beside them."""
    write_files(extract.read_extract_lines(spark, small), tmp_path / "in", 40)
    other = TableStore(spark, str(tmp_path / "wh"))
    sizes = {(r.layer, r.table_name): r.row_count
             for r in warehouse.refresh_from_csv_folder(spark, str(tmp_path / "in"), store=other).collect()}
    keys = [(layer, t) for layer in ("bronze", "silver") for t in RAW_TABLES] + FINAL
    found = other.snapshot()
    assert content(found, keys) == content(store.snapshot(), keys)
    assert sizes == {key: found.read(*key).count() for key in [*keys, ("bronze", "extract_rejects")]}


@pytest.mark.parametrize("failing", ["crm_prd_info", "dim_products", "fact_sales"])
def test_a_failing_table_stops_the_refresh(spark, small, store, monkeypatch, failing):
    """Whichever table fails, its name is in the error and no table changes."""
    before, write = store.snapshot(), TableStore.write

    def broken(self, layer, table, df, run_id, publish=True):
        if table == failing:
            df = df.withColumn(df.columns[0], F.raise_error(F.lit("made-up failure")).cast(df.dtypes[0][1]))
        return write(self, layer, table, df, run_id, publish)

    monkeypatch.setattr(TableStore, "write", broken)
    with pytest.raises(RuntimeError, match=failing):
        warehouse.refresh_warehouse(spark, small, store=store)
    assert store.snapshot() == before


def test_checks_read_the_published_tables(spark, small, store, tmp_path):
    """A repeated key put into the published customer dimension shows in the check of that key and nowhere else."""
    own = TableStore(spark, str(tmp_path))
    warehouse.refresh_warehouse(spark, small, store=own)
    before = {r.check_name: r.result_rows for r in published.check_published_warehouse(spark, own).collect()}
    customers = own.read("gold", "dim_customers")
    own.write("gold", "dim_customers", customers.unionByName(customers.orderBy("customer_key").limit(1)), new_run_id())
    after = {r.check_name: r.result_rows for r in published.check_published_warehouse(spark, own).collect()}
    assert {name: n - before[name] for name, n in after.items() if n != before[name]} == {"dim_customer_key_duplicates": 1}


def test_reports_agree_with_the_fact(spark, store):
    first = {r.report_name: r for r in published.publish_sales_reports(spark, store).collect()}
    total = store.snapshot().read("gold", "fact_sales").agg(F.sum("sales_amount")).first()[0]
    assert {first[n].total_sales for n in ("sales_by_month", "sales_by_country_year", "sales_by_category")} == {total}
    assert first == {r.report_name: r for r in published.publish_sales_reports(spark, store).collect()}
    assert spark.newSession().table("reports.sales_by_month").count() == first["sales_by_month"].row_count


def test_views_serve_other_sessions_and_stay_put(spark, small, sf001, store):
    store.publish_views()
    size = store.snapshot()["gold", "fact_sales"].row_count
    gold.fact_sales(spark, sf001)  # names a view of this session only
    assert spark.newSession().table("star.fact_sales").count() == size == spark.table("star.fact_sales").count()


def test_restoring_takes_back_one_refresh(spark, small, tmp_path):
    own = TableStore(spark, str(tmp_path))
    with pytest.raises(LookupError):
        warehouse.restore_previous_refresh(spark, own)
    warehouse.refresh_from_raw_tables(spark, small, store=own)
    first = own.snapshot()
    with pytest.raises(LookupError):
        warehouse.restore_previous_refresh(spark, own)
    assert own.snapshot() == first
    warehouse.refresh_warehouse(spark, small, store=own)
    assert own.snapshot()["gold", "fact_sales"] != first["gold", "fact_sales"]
    warehouse.restore_previous_refresh(spark, own)
    restored = own.snapshot()
    assert all(restored[key] == first[key] for key in first.tables) and restored.refresh == first.refresh


def test_the_raw_load_scans_the_lines_once(spark, small):
    plan = extract.classify_all(extract.read_extract_lines(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_a_partial_delivery_applied_twice_changes_nothing(spark, small, tmp_path):
    own, lines = TableStore(spark, str(tmp_path)), extract.read_extract_lines(spark, small)
    warehouse.refresh_from_raw_tables(spark, small, store=own)
    keys = [("bronze", "crm_cust_info"), *(("silver", t) for t in RAW_TABLES), *FINAL]
    report = partial.apply_partial_delivery(spark, lines, store=own).collect()
    first = content(own.snapshot(), keys)
    assert {(r.layer, r.table_name): r.rows_after for r in report} == {k: len(first[k]) for k in keys[1:]}
    again = partial.apply_partial_delivery(spark, lines, store=own).collect()
    assert content(own.snapshot(), keys) == first and all(r.rows_before == r.rows_after for r in again)


def test_delivered_rows_replace_their_key(spark):
    stored = spark.createDataFrame([("A ", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    found = partial.replace_keys(stored, spark.createDataFrame([("a", 9), ("c", 8), (None, 7)], "k string, v int"), "k")
    assert sorted(map(tuple, found.collect()), key=repr) == [("a", 9), ("b", 3), ("c", 8), (None, 4)]
