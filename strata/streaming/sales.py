"""Sales lines as a stream: cleaned lines, fact rows, deduplicated raw lines and daily totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..operators.joins import bounded_broadcast
from ..plans import gold
from ..plans.gold import FACT_SALES_SQL
from ..plans.silver import CLEAN_SALES_SQL, clean_sales
from ..session import materialize
from ..sources.store import TableStore, Written, empty_version, new_run_id
from .common import append_to_files, arrived, job_folder, raw_stream, run_to_end


def stream_silver_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean sales lines as they arrive and append them to the cleaned sales table; return the table."""
    store = store or TableStore(spark)
    folder = job_folder(store, "silver_sales", raw_dir, file_glob, as_of)
    lines = raw_stream(spark, raw_dir, "crm_sales_details", file_glob, max_files_per_trigger)
    return append_to_files(clean_sales(lines, as_of), folder, "stream_silver_sales")


def _fixed_dimensions(spark: SparkSession, raw_dir: str, as_of: str, store: TableStore, job: str) -> list[Written]:
    """The product and customer dimensions that a job started with; its first call builds and stores them."""
    names = [f"{job}/dim_products", f"{job}/dim_customers"]
    if not store.versions("stream_dimensions", job):
        star, run = gold.star_schema(spark, raw_dir, as_of), new_run_id()
        store.publish([store.write("stream_dimensions", name, df, run, publish=False)
                       for name, df in zip(names, (star.dim_products, star.dim_customers))], run)
    stored = store.versions("stream_dimensions", job)
    return [stored["stream_dimensions", name] for name in names]


def stream_fact_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Give arriving sales lines the dimension keys and append them to the fact table.

    The dimensions are stored when the job first runs. Later runs use the same ones, whatever
    has been delivered since, so one key means the same in the whole fact table.
    """
    store = store or TableStore(spark)
    folder = job_folder(store, "fact_sales", raw_dir, file_glob, as_of)
    products, customers = _fixed_dimensions(spark, raw_dir, as_of, store, folder.rsplit("/", 1)[1])
    lines = clean_sales(raw_stream(spark, raw_dir, "crm_sales_details", file_glob, max_files_per_trigger), as_of)
    facts = gold.build_fact_sales(lines, products.read(spark), customers.read(spark),
                                  product_rows=products.row_count, customer_rows=customers.row_count,
                                  counted=arrived(spark, raw_dir, "crm_sales_details", file_glob))
    return append_to_files(facts, folder, "stream_fact_sales")


def _unseen(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct lines of ``batch`` that ``known`` doesn't hold; NULLs equal each other.

    ``known`` is read but moves only where the batch is too large to broadcast the hashes of its lines.
    """
    digest = F.xxhash64(*batch.columns)
    arriving = bounded_broadcast(materialize(batch.select(digest.alias("_line")).distinct()))
    return batch.subtract(known.join(arriving, digest == F.col("_line"), "left_semi"))


def stream_dedup_sales_lines(spark: SparkSession, raw_dir: str, store: TableStore | None = None,
                             file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each first-seen raw sales line (all nine columns compared) to a deduplicated table.

    The table itself tells which lines have been seen, so no streaming state is kept and a repeat arriving
    much later is still dropped. Each micro-batch adds one part, compared with the parts before it: a batch
    that is replayed after a restart replaces its own part and neither loses nor repeats lines.
    """
    store = store or TableStore(spark)
    folder = job_folder(store, "dedup_sales_lines", raw_dir, file_glob)
    layer, table = "dedup_sales_lines", folder.rsplit("/", 1)[1]
    lines = raw_stream(spark, raw_dir, "crm_sales_details", file_glob, max_files_per_trigger)

    def stored(before: str | None = None) -> DataFrame | None:
        parts = [w.path for (_, name), w in store.versions(layer, table).items()
                 if w.row_count and (before is None or name < before)]
        return spark.read.schema(lines.schema).parquet(*parts) if parts else None

    def append(batch: DataFrame, epoch: int) -> None:
        part = f"{table}/{epoch:012d}"
        known = stored(before=part)
        store.write(layer, part, batch.distinct() if known is None else _unseen(batch, known), new_run_id())

    run_to_end(lines.writeStream.queryName("stream_dedup_sales_lines").option("checkpointLocation", f"{folder}/_seen")
               .foreachBatch(append).trigger(availableNow=True).start())
    found = stored()
    return spark.createDataFrame([], lines.schema) if found is None else found


def stream_daily_sales_totals(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None,
                              file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-order-date line counts, units and revenue of cleaned lines up to date as lines arrive.

    Totals are streaming state (one row per order date, NULL included) with no
    watermark, so late lines still count; each micro-batch's changed dates replace
    their rows in the totals table.
    """
    store = store or TableStore(spark)
    folder = job_folder(store, "daily_sales_totals", raw_dir, file_glob, as_of)
    table = folder.rsplit("/", 1)[1]
    lines = clean_sales(raw_stream(spark, raw_dir, "crm_sales_details", file_glob, max_files_per_trigger), as_of)
    totals = lines.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
        F.sum("sls_sales").cast("long").alias("total_sales"),
    )

    published = {"yes": store.path_of("daily_sales_totals", table) is not None}

    def merge(batch: DataFrame, epoch: int) -> None:
        current = store.read("daily_sales_totals", table) if published["yes"] else None
        merged = batch if current is None else current.join(
            batch.select(F.col("order_date").alias("_d")), F.col("order_date").eqNullSafe(F.col("_d")), "left_anti"
        ).unionByName(batch)
        store.write("daily_sales_totals", table, merged, f"{epoch:012d}-{uuid.uuid4().hex[:8]}")
        published["yes"] = True

    query = (totals.writeStream.outputMode("update").queryName("stream_daily_sales_totals")
             .option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(merge)
             .trigger(availableNow=True).start())
    run_to_end(query)
    if not published["yes"]:
        store.write("daily_sales_totals", table, totals.sparkSession.createDataFrame([], totals.schema), empty_version())
    return store.read("daily_sales_totals", table)


# Reference SQL (DuckDB dialect): what each table holds once the whole raw table has arrived.
STREAM_SILVER_SALES_SQL = CLEAN_SALES_SQL
STREAM_FACT_SALES_SQL = FACT_SALES_SQL
STREAM_DEDUP_SALES_LINES_SQL = "SELECT DISTINCT * FROM crm_sales_details"
STREAM_DAILY_SALES_TOTALS_SQL = f"""
WITH silver_sales AS ({CLEAN_SALES_SQL})
SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM silver_sales GROUP BY 1
"""
