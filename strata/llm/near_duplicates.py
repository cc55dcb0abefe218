"""Near-duplicate documents: tensored MinHash tables find candidates, full shingle sets confirm them.

A plain MinHash index with T tables needs T times K hash functions. Here two collections of
``HALVES`` short keys are computed, and table (i, j) is keyed by key i of the first and key j
of the second. That gives HALVES**2 tables for the price of 2 * HALVES keys. A pair at
similarity 0.75 shares no table with a probability of about 1e-4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graphs import connected_components
from strata.llm.words import mix, shingles, slices, word_hashes
from strata.operators.joins import bounded_broadcast
from strata.session import materialize

HALVES = 12
#: MinHash values that make up one short key.
VALUES = 2
#: 64-bit words in a set's parity sketch.
SKETCH = 16
_FACTORS = mix(np.arange(1, 2 * HALVES * VALUES + 1, dtype=np.uint64)) | np.uint64(1)
BUCKET = ["i", "j", "bucket"]
_SIGNED = "id binary, n_shingles long, keys array<long>"


def _names(found: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 128-bit name for each shingle set: sums of its hashes, which no order or copy changes."""
    filled = np.flatnonzero(np.diff(offsets))
    digest = np.zeros((len(offsets) - 1, 2), np.uint64)
    if len(filled):
        digest[filled, 0] = np.add.reduceat(found, offsets[:-1][filled])
        digest[filled, 1] = np.add.reduceat(mix(found), offsets[:-1][filled])
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(digest), [None, pa.py_buffer(digest)]).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each text's shingle set and compute its short keys."""
    for batch in batches:
        for part in slices(batch, "text"):
            found, offsets = shingles(*word_hashes(part.column("text")))
            counts = np.diff(offsets)
            filled = np.flatnonzero(counts)
            keys = np.zeros((len(counts), 2 * HALVES), np.uint64)
            if len(filled):
                starts = offsets[:-1][filled]
                for i, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(found * factor, starts)
                    keys[filled, i // VALUES] = mix(keys[filled, i // VALUES] ^ least)
            lists = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * 2 * HALVES,
                                             keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), _names(found, offsets), pa.array(counts), lists],
                ["key", "id", "n_shingles", "keys"])


def _sketches(found: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A parity sketch for each shingle set: every shingle flips one of 64 * SKETCH bits.

    Shingles that two sets share cancel out, so the sketches differ in no more bits than the sets in shingles.
    """
    filled = np.flatnonzero(np.diff(offsets))
    sketch = np.zeros((len(offsets) - 1, SKETCH), np.uint64)
    bit, word = np.uint64(1) << (found & np.uint64(63)), (found >> np.uint64(6)) % np.uint64(SKETCH)
    if len(filled):
        for k in range(SKETCH):
            sketch[filled, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), offsets[:-1][filled])
    return pa.ListArray.from_arrays(np.arange(len(offsets), dtype=np.int32) * SKETCH, sketch.view(np.int64).ravel())


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return the name, the full shingle set and its sketch for each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            found, offsets = shingles(*word_hashes(part.column("text")))
            sets = pa.ListArray.from_arrays(offsets.astype(np.int32), found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [_names(found, offsets), sets, _sketches(found, offsets)], ["id", "shingles", "sketch"])


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``n``, the size of each set, and ``common``, how many of its shingles other sets have too.

    Sets that have too many shingles of their own to be ``percent`` similar to any other are dropped.
    """
    owner = F.xxhash64("id")
    own = (sets.select(owner.alias("owner"), F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor("owner").alias("owner")).where("n = 1")
           .groupBy("owner").agg(F.count("*").alias("own")))
    return (sets.withColumn("owner", owner).join(own, "owner", "left").withColumn("n", F.size("shingles"))
            .select("id", "shingles", "sketch", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))
            .where(F.col("common") * 100 >= F.col("n") * percent))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", shared)
            .where(F.col("shared") * 100 >= percent * (F.size("left") + F.size("right") - F.col("shared")))
            .select("a", "b"))


def _first_match(start: int) -> Column:
    """Position of the first short key that two documents share in the collection that begins at ``start``."""
    return F.coalesce(*(F.when(F.col(f"left{k}") == F.col(f"right{k}"), k) for k in range(start, start + HALVES)))


def _apart(tables: DataFrame, nodes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a table but are in different components so far, each from one table only.

    One of the two is always outside the table's largest component, so only those few are
    matched with the table's members. A pair is left out when the shingles that its two sets
    share with any others are too few for a link, or when their sketches show too many differences.
    """
    members = materialize(tables.join(found, F.col("id") == F.col("node"), "left")
                          .select(*BUCKET, "id", F.coalesce("component", "id").alias("component")))
    sizes = members.groupBy(*BUCKET, "component").count()
    mixed = sizes.groupBy(BUCKET).agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    members = (members.join(mixed.where("parts > 1").select(*BUCKET, F.col("main.component").alias("main")), BUCKET)
               .join(nodes.select("id", "keys", "sketch", "n", "common"), "id"))
    members = materialize(members)
    keys = lambda side: [F.col("keys")[k].alias(f"{side}{k}") for k in range(2 * HALVES)]
    one = members.where("component <> main").select(
        *BUCKET, F.col("id").alias("a"), F.col("component").alias("one"),
        F.col("n").alias("n1"), F.col("common").alias("common1"),
        F.col("sketch").alias("sketch1"), *keys("left"))
    other = members.select(*BUCKET, F.col("id").alias("b"), F.col("component").alias("other"),
                           F.col("n").alias("n2"), F.col("common").alias("common2"),
                           F.col("sketch").alias("sketch2"), *keys("right"),
                           (F.col("component") == F.col("main")).alias("inside"))
    first = (F.col("i") == _first_match(0)) & (F.col("j") == _first_match(HALVES))
    most = F.least("common1", "common2")
    possible = most * 100 >= (F.col("n1") + F.col("n2") - most) * percent
    apart = sum(F.bit_count(F.col("sketch1")[k].bitwiseXOR(F.col("sketch2")[k])) for k in range(SKETCH))
    similar = apart * (100 + percent) <= (F.col("n1") + F.col("n2")) * (100 - percent)
    once = F.col("inside") | (F.col("a") < F.col("b"))
    return (one.join(other, BUCKET).where((F.col("one") != F.col("other")) & once & possible & first & similar)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` similar (Jaccard).

    Returns one row per input row: ``key``, ``n_shingles``, ``component_id`` (the smallest key
    that is reachable over links, its own included) and ``kept`` (whether that is its own key).
    Rows with equal sets form one node, so copies and repeated rows cost nothing further. In a
    table with many documents, each is first compared with the most typical one only; what is
    still apart from the table's main group is then compared with every member, so no link is
    lost and no group of near copies is expanded into all pairs.

    Null texts, and texts without words, have an empty set and stand alone: their component is
    their own key. A null key is ignored when others in its group have one. Other columns of
    ``documents`` are not read.
    """
    rows = materialize(documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                       .mapInArrow(_signatures, f"key {documents.schema[key].dataType.simpleString()}, {_SIGNED}"))
    nodes = rows.where("n_shingles > 0").groupBy("id").agg(F.first("keys").alias("keys"))
    halves = nodes.select("id", F.posexplode("keys").alias("at", "half"))
    common = halves.groupBy("at", "half").count().where("count > 1")
    shared = halves.join(common, ["at", "half"])
    # Only a document with shared keys in both collections can meet another in a table.
    typical = shared.groupBy("id").agg(
        F.collect_list(F.when(F.col("at") < HALVES, F.struct("at", "half"))).alias("first"),
        F.collect_list(F.when(F.col("at") >= HALVES, F.struct("at", "half"))).alias("second"),
        F.sum("count").alias("weight")).where("size(first) > 0 and size(second) > 0")
    tables = materialize(
        typical.select("id", "weight", F.explode("first").alias("x"), "second")
        .select("id", "weight", "x", F.explode("second").alias("y"))
        .select("id", "weight", F.col("x.at").alias("i"), F.col("y.at").alias("j"),
                F.xxhash64("x", "y").alias("bucket")))
    met = tables.groupBy(BUCKET).count().where("count > 1")
    tables = materialize(tables.join(met, BUCKET, "left_semi"))

    # The candidates' full sets, found again by one key of each set.
    wanted = (rows.join(tables.select("id").distinct(), "id").groupBy("id").agg(F.min("key").alias("wanted"))
              .select("wanted").distinct())
    wanted = bounded_broadcast(materialize(wanted))
    sets = materialize(
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(wanted, F.col("key").eqNullSafe(F.col("wanted")), "left_semi")
        .select("text").mapInArrow(_sets, "id binary, shingles array<long>, sketch array<long>")
        .groupBy("id").agg(F.first("shingles").alias("shingles"), F.first("sketch").alias("sketch")))
    sets = materialize(_linkable(sets, percent))
    tables = tables.join(sets.select("id"), "id", "left_semi")
    leaders = tables.groupBy(BUCKET).agg(F.max(F.struct("weight", "id")).alias("leader"), F.count("*").alias("n"))
    tables = materialize(tables.join(leaders.where("n > 1").select(*BUCKET, F.col("leader.id").alias("b")), BUCKET))
    pairs = materialize(tables.where("id <> b").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
                        .distinct())
    links = materialize(_confirmed(pairs, sets, percent))
    found = connected_components(links)
    nodes = nodes.join(sets.drop("shingles"), "id")
    late = materialize(_apart(tables.drop("b", "n", "weight"), nodes, found, percent)
                       .join(pairs, ["a", "b"], "left_anti"))
    late = materialize(_confirmed(late, sets, percent))
    found = connected_components(links.unionByName(late)) if late.take(1) else found

    rows = rows.drop("keys").join(found, F.col("id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "id"))
    # Stored, so that the rows of a very large component can be dealt to several tasks of the join.
    least = materialize(rows.where("n_shingles > 0").groupBy("component").agg(F.min("key").alias("least")))
    return (rows.join(least, "component", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("key")))
            .select(F.col("key").alias(key), "n_shingles", "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
