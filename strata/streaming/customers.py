"""Customer records as a stream, upserted so the cleaned table always holds the current record per id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import AS_OF
from ..plans.delivery import cleaned_customers, customer_table, merge_customers
from ..plans.silver import CLEAN_CUSTOMERS_SQL
from ..sources.store import TableStore
from .common import job_folder, raw_stream, run_to_end


def stream_customer_latest(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch of customer records into the stored customers by id; return the cleaned table.

    A batch rewrites only the buckets that hold one of its ids. The rule is a minimum over a total
    order, so the result does not depend on arrival order and a replayed batch changes nothing.
    """
    store = store or TableStore(spark)
    folder = job_folder(store, "customer_latest", raw_dir, file_glob, as_of)
    table = customer_table(store, folder.rsplit("/", 1)[1])

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_customers(table, batch, f"{epoch:012d}-{uuid.uuid4().hex[:8]}", as_of)

    stream = raw_stream(spark, raw_dir, "crm_cust_info", file_glob, max_files_per_trigger)
    query = (stream.writeStream.queryName("stream_customer_latest")
             .option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(merge)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return cleaned_customers(table)


# Reference SQL (DuckDB dialect): the cleaned customers once the whole raw table has arrived.
STREAM_CUSTOMER_LATEST_SQL = CLEAN_CUSTOMERS_SQL
