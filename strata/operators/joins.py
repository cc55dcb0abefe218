"""Joins of the star-schema build and the integrity checks.

Keys that come from different systems are matched ignoring letter case and
trailing spaces. A side is broadcast only when its size has been checked; above
the limit the join stays a shuffle join and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import match_key
from ..session import materialize

# Default ceiling for broadcasting a checked side, in estimated bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough in-memory width of a row: fixed types by size, strings and others at 64 bytes."""
    return 16 + sum(_WIDTH.get(type(f.dataType), 64) for f in schema.fields)


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.strata.broadcastLimitBytes", None)
    return int(value) if value else BROADCAST_LIMIT_BYTES


def measured_bytes(df: DataFrame, rows: int) -> int:
    """In-memory size of ``rows`` rows as ``estimated_row_bytes`` has it, but with each string at its real length."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = T.StructType([f for f in df.schema.fields if f.name not in text])
    length = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in text), F.lit(16 * len(text)))
    return rows * estimated_row_bytes(fixed) + (df.agg(F.sum(length)).first()[0] or 0 if text else 0)


def bounded_broadcast(df: DataFrame, rows: int | None = None, limit_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if its measured size fits the limit.

    ``rows`` is the side's row count when already known; otherwise it is counted,
    so pass a materialised or cheap side. Strings are measured only where that can decide.
    """
    limit = limit_bytes if limit_bytes is not None else broadcast_limit(df)
    n = df.count() if rows is None else rows
    least = n * estimated_row_bytes(T.StructType([f for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]))
    fits = n * estimated_row_bytes(df.schema) <= limit or (least <= limit and measured_bytes(df, n) <= limit)
    return F.broadcast(df) if fits else df


def without_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``keys``, a stored table of one column; NULL is in no table.

    Keys that are too many to broadcast are first told by a bit map of their hashes, which always fits the limit.
    Rows whose bit isn't set match no key and stay where they are; only the others are shuffled and compared.
    ``df`` is read twice then.
    """
    name = keys.columns[0]
    marked = bounded_broadcast(keys)
    if marked is not keys:
        return df.join(marked, key == F.col(name), "left_anti")
    words = max(1, broadcast_limit(df) // estimated_row_bytes(T.StructType().add("word", "long").add("mask", "long")))

    def bit(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(64 * words))

    bits = F.broadcast(materialize(
        keys.select(bit(F.col(name)).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 AS int)))").alias("_mask"))))
    possible = (F.shiftright(bit(key), 6) == F.col("_word")) & (F.getbit("_mask", bit(key) % 64) == 1)
    compared = df.join(bits, possible, "left_semi").join(keys, key == F.col(name), "left_anti")
    return df.join(bits, possible, "left_anti").unionByName(compared)


# Right-side rows per salted task above which a join key counts as hot.
HOT_KEY_ROWS = 100_000


# Rows that one task groups at a time when nearly every row is a group of its own.
GROUPED_ROWS = 1_000_000


def deal_by_key(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """Deal rows over tasks by ``keys``, about ``GROUPED_ROWS`` each, before they are grouped by keys that seldom repeat.

    Adding up per partition first saves nothing for such keys, but holds a group for every row of a file split in memory.
    A grouping by ``keys`` needs no further shuffle. ``rows`` is the row count if known; else it is counted.
    """
    tasks = -(-(df.count() if rows is None else rows) // GROUPED_ROWS)
    return df.repartition(tasks, *keys) if tasks > 1 else df


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``, with hot right-side keys split.

    Adaptive execution can split only the preserved side of a left join, so keys
    that hold many right-side rows are salted: their right rows are spread over
    ceil(rows / ``hot_rows``) salts and the matching left rows are repeated once per
    salt. Hot keys are found by a count pre-aggregated per partition; without any, this
    is a plain join. Every left-right pair is produced exactly once, also when a task is
    run again: the right side is stored before its rows draw their salts.
    """
    counts = right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_hk")).agg(
        F.count(F.lit(1)).alias("_hn"))
    hot = counts.where(F.col("_hn") > hot_rows).select(
        "_hk", F.ceil(F.col("_hn") / F.lit(hot_rows)).cast("int").alias("_salts"))
    hot = materialize(hot)
    if not hot.take(1):
        return left.join(right, F.col(left_key) == F.col(right_key), "left")
    hot, right = bounded_broadcast(hot), materialize(right)
    salted_right = right.join(hot, F.col(right_key) == F.col("_hk"), "left").withColumn(
        "_salt", F.when(F.col("_salts").isNotNull(), F.floor(F.rand(23) * F.col("_salts")).cast("int"))
        .otherwise(F.lit(0))).drop("_hk", "_salts")
    salted_left = left.join(hot, F.col(left_key) == F.col("_hk"), "left").withColumn(
        "_lsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))).drop("_hk", "_salts")
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_lsalt") == F.col("_salt"))
    return salted_left.join(salted_right, cond, "left").drop("_lsalt", "_salt")


def integrate_sources(master: DataFrame, master_key: str,
                      sources: Sequence[tuple[DataFrame, str, Mapping[str, str]]]) -> DataFrame:
    """Left-join the master table to each source on a case- and trailing-space-insensitive key.

    ``sources`` holds ``(df, key, {output name: source column})``. A master row with no
    match keeps NULLs; several matches give several rows; source-only keys drop out.
    Source keys holding very many rows are salted (``salted_left_join``).
    """
    out = master.withColumn("_mk", match_key(F.col(master_key)))
    for i, (src, key, cols) in enumerate(sources):
        side = src.select(match_key(F.col(key)).alias(f"_sk{i}"), *[F.col(c).alias(n) for n, c in cols.items()])
        out = salted_left_join(out, side, "_mk", f"_sk{i}").drop(f"_sk{i}")
    return out.drop("_mk")


def lookup_attributes(df: DataFrame, on: str, lookup: DataFrame, lookup_key: str,
                      cols: Mapping[str, str]) -> DataFrame:
    """Left-join attributes from a lookup table; misses keep NULL attributes."""
    side = lookup.select(match_key(F.col(lookup_key)).alias("_lk"), *[F.col(c).alias(n) for n, c in cols.items()])
    joined = df.join(bounded_broadcast(side), match_key(F.col(on)) == F.col("_lk"), "left")
    return joined.drop("_lk")


# Largest number of keys that one join spreads, and of keys that are tracked to find them.
FREQUENT_KEYS, TRACKED_KEYS = 1_000, 16_384

# Fact rows that one task of a shuffle join takes at most, frequent keys aside.
JOINED_ROWS = 1_000_000


def frequent_keys(df: DataFrame, key: Column, hot_rows: int = HOT_KEY_ROWS) -> tuple[int, dict]:
    """The number of rows, and the keys (NULL included) that hold more than ``hot_rows`` of them, with approximate counts.

    One pass over the key column with a sketch of fixed size per partition. A key that the sketch misses is merely not spread.
    """
    found = df.select(key.alias("k")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(k, {FREQUENT_KEYS}, {TRACKED_KEYS})").alias("top")).first()
    return found.rows, {x["item"]: x["count"] for x in found.top or [] if x["count"] > hot_rows}


def join_dimension(fact: DataFrame, fact_key: str, side: DataFrame, side_key: str, how: str = "left",
                   side_rows: int | None = None, counted: tuple[DataFrame, Column] | None = None,
                   hot_rows: int = HOT_KEY_ROWS, task_rows: int = JOINED_ROWS) -> DataFrame:
    """Join ``side`` to the fact rows on ``fact_key = side_key`` (``left`` or ``inner``), whatever rows one key holds.

    A side that is too large to broadcast is shuffled with the fact, over more tasks than the session's usual number
    where these would get over ``task_rows`` fact rows each. Fact rows of a frequent key, and those without a
    key, are then dealt over as many salts as their number needs, and the few side rows of such keys are repeated
    once per salt. A row's salt follows from its values, so a task that runs again deals it the same way. ``counted``
    gives rows and a key column to count instead of the fact's own, for a fact that is costly to compute or a stream.
    """
    marked = bounded_broadcast(side, side_rows)
    if marked is not side:
        return fact.join(marked, F.col(fact_key) == F.col(side_key), how)
    rows, frequent = frequent_keys(*(counted or (fact, F.col(fact_key))), hot_rows)
    tasks = -(-rows // task_rows)
    enough = tasks <= int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = lambda df, *keys: df if enough else df.repartition(tasks, *keys)
    if not frequent:
        return deal(fact, fact_key).join(deal(side, side_key), F.col(fact_key) == F.col(side_key), how)
    salts, keys = -(-max(frequent.values()) // hot_rows), [k for k in frequent if k is not None]
    spread = F.col(fact_key).isNull() | F.col(fact_key).isin(keys)
    salted = fact.withColumn("_salt", F.when(spread, F.pmod(F.xxhash64(*fact.columns), F.lit(salts))).otherwise(0).cast("int"))
    repeated = side.withColumn("_side_salt", F.explode(
        F.when(F.col(side_key).isin(keys), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    on = (F.col(fact_key) == F.col(side_key)) & (F.col("_salt") == F.col("_side_salt"))
    return deal(salted, fact_key, "_salt").join(deal(repeated, side_key, "_side_salt"), on, how).drop("_salt", "_side_salt")


def resolve_surrogate_key(fact: DataFrame, natural: str | Column, dim: DataFrame, dim_natural: str,
                          surrogate: str, dim_rows: int | None = None, text_key: bool = False,
                          counted: DataFrame | None = None) -> DataFrame:
    """Left-join a dimension's surrogate key onto the fact by its natural key.

    A miss keeps the fact row with a NULL key; several matches give several rows.
    ``text_key`` matches ignoring letter case and trailing spaces. Frequent keys are looked for in
    ``counted``, rows that have the natural key too, if it is given (``join_dimension``).
    """
    nat = F.col(natural) if isinstance(natural, str) else natural
    dk = match_key(F.col(dim_natural)) if text_key else F.col(dim_natural)
    fk = match_key(nat) if text_key else nat
    side = dim.where(F.col(dim_natural).isNotNull()).select(dk.alias("_dk"), F.col(surrogate))
    joined = join_dimension(fact.withColumn("_fk", fk), "_fk", side, "_dk", side_rows=dim_rows,
                            counted=(counted, fk) if counted is not None else None)
    return joined.drop("_fk", "_dk")


def missing_references(df: DataFrame, key: str | Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL key matches no non-NULL parent key (case and trailing spaces ignored).

    A NULL parent key never hides anything, unlike ``NOT IN``.
    """
    k = F.col(key) if isinstance(key, str) else key
    parents = parent.where(F.col(parent_key).isNotNull()).select(match_key(F.col(parent_key)).alias("_pk")).distinct()
    child = df.where(k.isNotNull()).withColumn("_ck", match_key(k))
    return child.join(parents, F.col("_ck") == F.col("_pk"), "left_anti").drop("_ck")


def unmatched_keys(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``other``; NULL keys on either side match nothing."""
    keys = other.where(F.col(other_key).isNotNull()).select(F.col(other_key).alias("_ok")).distinct()
    return df.join(keys, F.col(key) == F.col("_ok"), "left_anti")


def orphan_facts(fact: DataFrame, dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose key misses any of the dimensions; ``dims`` holds (fact key, dim, dim key)."""
    out = fact
    conds = []
    for i, (fk, dim, dk) in enumerate(dims):
        keys = dim.where(F.col(dk).isNotNull()).select(F.col(dk).alias(f"_d{i}"), F.lit(True).alias(f"_hit{i}")).distinct()
        out = out.join(keys, F.col(fk) == F.col(f"_d{i}"), "left")
        conds.append(F.col(f"_hit{i}").isNull())
    miss = conds[0]
    for c in conds[1:]:
        miss = miss | c
    return out.where(miss).select(*fact.columns)
