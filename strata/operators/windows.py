"""Ordered operators: newest row per key, validity intervals and gap-free surrogate keys.

None of them gathers a large key's rows in one task. The newest row per key is an
aggregate with a map-side partial step. Surrogate keys, and the intervals of keys with very
many versions, range-partition on the full sort order, so a key holding a third of all rows
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .joins import HOT_KEY_ROWS, bounded_broadcast

_BUCKET = "_range_bucket"
_POS = "_range_pos"
_SALT = "_range_salt"


def _descending_key(df: DataFrame, col: str) -> Column:
    """A value that sorts ascending exactly as ``col`` sorts descending (non-NULL values)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return -c.cast("decimal(21,0)")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    raise TypeError(f"cannot order {col} of type {dtype.simpleString()} newest first")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str) -> DataFrame:
    """Keep one whole row per key: the latest ``newest`` value, NULL ranking last.

    Remaining ties go to the row whose other columns, in table order, sort first
    ascending with NULL first, so the winner does not depend on partitioning.
    Planned as a min over a struct, which Spark pre-aggregates before the shuffle; it holds
    each column once, besides the rank of ``newest``.
    """
    others = [c for c in df.columns if c not in keys and c != newest]
    rank = F.struct(
        F.col(newest).isNull().alias("_null_last"),
        _descending_key(df, newest).alias("_newest_first"),
        *others, newest,
    )
    best = df.groupBy(*keys).agg(F.min(rank).alias("_best"))
    return best.select(*[c if c in keys else F.col(f"_best.{c}") for c in df.columns])


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]


def stage_by_range(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition on the full order, sort each partition and record where each row sits.

    Adds the partition index and a position that rises along the order inside each
    partition, then checkpoints, because range bounds are sampled and the callers
    read the same partitions more than once. A random last sort key spreads rows
    that tie on the whole order (copies) over several partitions; ``order`` should
    be total apart from such copies, which are interchangeable. The rows are stored before
    they get that key, so a task that is run again draws the same keys for the same rows.
    """
    df = materialize(df)
    sort = _order_columns(order) + [F.col(_SALT).asc()]
    staged = (
        df.withColumn(_SALT, F.rand(17))
        .repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .drop(_SALT)
    )
    return materialize(staged)


def _bucket_offsets(staged: DataFrame) -> DataFrame:
    """Rows before each partition in the global order; one row per partition."""
    sizes = staged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_BUCKET, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def assign_surrogate_keys(df: DataFrame, name: str, order: Sequence[str | Column]) -> DataFrame:
    """Number rows 1..N without gaps in ``order`` (ascending, NULL first), as column ``name`` first.

    Same result as ``row_number()`` over a global order, without moving every row
    to one partition: rows are range-partitioned, counted per partition, and each
    partition's offset (one row per partition, so bounded) is broadcast back.
    """
    cols = df.columns
    staged = stage_by_range(df, order)
    offsets = _bucket_offsets(staged)
    keyed = staged.join(F.broadcast(offsets), _BUCKET)
    return keyed.select((F.col("_offset") + F.col(_POS) + 1).alias(name), *cols)


def close_intervals(df: DataFrame, key: str, start: str, tie_break: Sequence[str], end_out: str,
                    hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """End date = next version's start minus one day, among rows sharing ``key``.

    Versions are ordered by ``start`` (NULL first) then ``tie_break``; NULL keys form
    one group. The last version, or one followed by a NULL start, gets NULL.
    Rows are shuffled once, by key. Only the keys with more than ``hot_rows`` versions, which
    a count finds first, are spread over range partitions instead.
    """
    counts = df.groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_hn"))
    hot = materialize(counts.where(F.col("_hn") > hot_rows).select("_hk"))
    any_hot = bool(hot.take(1))
    is_hot = F.col(key).eqNullSafe(F.col("_hk"))
    ordinary = df.join(bounded_broadcast(hot), is_hot, "left_anti") if any_hot else df
    versions = Window.partitionBy(key).orderBy(*_order_columns([start, *tie_break]))
    closed = ordinary.select(*df.columns, F.date_sub(F.lead(start).over(versions).cast("date"), 1).alias(end_out))
    if not any_hot:
        return closed
    large = df.join(bounded_broadcast(hot), is_hot, "left_semi")
    return closed.unionByName(_close_by_range(large, key, start, tie_break, end_out))


def _close_by_range(df: DataFrame, key: str, start: str, tie_break: Sequence[str], end_out: str) -> DataFrame:
    """``close_intervals`` for keys with very many versions.

    The next row is looked up within each range partition; a partition's last row
    reads the first row of the next partition, a table of one row per partition.
    """
    order = [key, start, *tie_break]
    staged = stage_by_range(df, order)
    k = F.col(key)

    w = Window.partitionBy(_BUCKET).orderBy(F.col(_POS))
    with_next = staged.withColumns({
        "_next_key": F.lead(k).over(w),
        "_next_key_null": F.lead(k.isNull()).over(w),
        "_next_start": F.lead(F.col(start)).over(w),
        "_has_next": F.lead(F.lit(True)).over(w),
    })

    firsts = staged.groupBy(_BUCKET).agg(
        F.min(F.struct(F.col(_POS), k.alias("k"), k.isNull().alias("k_null"), F.col(start).alias("s"))).alias("_f")
    )
    following = Window.orderBy(_BUCKET)
    boundary = firsts.select(
        _BUCKET,
        F.lead("_f.k").over(following).alias("_b_key"),
        F.lead("_f.k_null").over(following).alias("_b_key_null"),
        F.lead("_f.s").over(following).alias("_b_start"),
        F.lead(F.lit(True)).over(following).alias("_b_has"),
    )
    joined = with_next.join(F.broadcast(boundary), _BUCKET, "left")

    def same_key(other: Column, other_null: Column) -> Column:
        return F.when(k.isNull(), other_null == F.lit(True)).otherwise(other == k)

    inside = F.col("_has_next") & same_key(F.col("_next_key"), F.col("_next_key_null"))
    across = F.col("_has_next").isNull() & F.col("_b_has") & same_key(F.col("_b_key"), F.col("_b_key_null"))
    next_start = F.when(inside, F.col("_next_start")).when(across, F.col("_b_start"))
    return joined.select(*df.columns, F.date_sub(next_start.cast("date"), 1).alias(end_out))


def running_max(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add as ``name`` the largest ``value`` among the rows of the same ``key`` that come before a row in ``order``.

    Rows are range-partitioned by key and order. Each partition looks back within itself only, and the
    largest value of a key's earlier partitions comes from a table of one row per partition and key.
    """
    staged = stage_by_range(df, [key, order])
    parts = staged.groupBy(_BUCKET, F.col(key).alias("_rk")).agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy("_rk").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col(_BUCKET).alias("_rb"), "_rk", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy(_BUCKET, key).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    joined = staged.withColumn("_within", F.max(value).over(within)).join(
        carried, (F.col(_BUCKET) == F.col("_rb")) & F.col(key).eqNullSafe(F.col("_rk")), "left")
    return joined.select(*df.columns, F.greatest("_within", "_carried").alias(name))


def upsert_latest(current: DataFrame, delivery: DataFrame, keys: Sequence[str], newest: str) -> DataFrame:
    """Merge delivered rows into a one-row-per-key table under the ``latest_per_key`` rule.

    Keys absent from the delivery keep their row untouched; for delivered keys the
    stored row and the delivered rows compete. The rule is a minimum over a total
    order, so merging equals recomputing over all rows, and applying the same
    delivery again changes nothing.
    """
    delivered = delivery.select(*current.columns)
    for k in keys:
        delivered = delivered.where(F.col(k).isNotNull())
    touched = delivered.select(*keys).distinct()
    cols = current.columns
    untouched = current.join(touched, list(keys), "left_anti").select(*cols)
    contested = current.join(touched, list(keys), "left_semi").select(*cols).unionByName(delivered)
    return untouched.unionByName(latest_per_key(contested, keys, newest)).select(*cols)


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """1-based position of each row within its group (NULL keys form a group) in ``order``.

    Derived from the global numbering: a row's position minus its group's first
    position. The group minimum is pre-aggregated per partition, so a group holding
    a third of all rows is numbered by many tasks, not one.
    """
    cols = df.columns
    ranked = assign_surrogate_keys(df, "_global_pos", [*keys, *order])
    firsts = ranked.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.min("_global_pos").alias("_first"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    joined = ranked.join(firsts, cond)
    return joined.select(*cols, (F.col("_global_pos") - F.col("_first") + 1).alias(name))
