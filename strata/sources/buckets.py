"""A stored table that takes in deliveries without being rewritten: only the buckets they touch change.

Rows are split by a hash of their key. Merging a delivery reads and writes the buckets that hold one of
its keys, all others keep their files, and one log entry publishes the new buckets together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .store import TableStore, Written

#: Choose so many that one bucket's rows fit one task comfortably.
BUCKETS = 64


class BucketedTable:
    """``<layer>/<table>`` in a store, with the columns of ``schema``, split by ``key``."""

    def __init__(self, store: TableStore, layer: str, table: str, key: str, schema: StructType, buckets: int = BUCKETS):
        self.store, self.layer, self.table, self.schema, self.buckets = store, layer, table, schema, buckets
        self.key = key

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def published(self) -> dict[int, Written]:
        """The current version of each bucket."""
        return {int(name.rsplit("/", 1)[1]): w for (_, name), w in self.store.versions(self.layer, self.table).items()}

    def _read(self, versions: list[Written]) -> DataFrame:
        paths = [w.path for w in versions if w.row_count]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(list(self.published().values()))

    def merge(self, delivery: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], run_id: str,
              replace: bool = False) -> list[int]:
        """Replace the buckets that hold keys of ``delivery`` by ``combine(their rows, delivery)``.

        Returns the buckets written. If ``combine`` gives the same rows when it is applied twice, so does a
        repeated merge. With ``replace`` the table starts anew from the delivery.
        """
        touched = set(range(self.buckets)) if replace else {
            r.b for r in delivery.select(self._bucket().alias("b")).distinct().collect()}
        if not touched:
            return []
        stored = {} if replace else self.published()
        merged = combine(self._read([w for b, w in stored.items() if b in touched]), delivery)
        folder = f"{self.store.root}/{self.layer}/{self.table}/v={run_id}"
        (merged.select(*self.schema.names, self._bucket().alias("bucket")).repartition("bucket")
         .write.partitionBy("bucket").mode("errorifexists").parquet(folder))
        written = self.store.spark.read.schema(StructType([*self.schema, StructField("bucket", IntegerType())])).parquet(folder)
        sizes = {r.bucket: r["count"] for r in written.groupBy("bucket").count().collect()}
        self.store.publish([Written(self.layer, f"{self.table}/{b}", f"{folder}/bucket={b}", sizes.get(b, 0), 0.0,
                                    self.schema.json()) for b in sorted(touched)], run_id)
        return sorted(touched)
