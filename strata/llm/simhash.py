"""Near-duplicate documents by SimHash: 64-bit fingerprints of texts that differ in at most three bits.

Fingerprints are found through an index of their bytes at their positions. Three differing bits
touch at most three of the eight bytes, so two linked fingerprints share at least five. A posting
list for each single byte would hold 1/256 of all fingerprints, so lists are kept for combinations of
four positions: 14 of these, one around any three bytes, suffice. Pairs from one list are then kept if
they share enough bytes, and finally compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import read_documents
from strata.llm.graphs import connected_components
from strata.llm.words import slices
from strata.operators.joins import bounded_broadcast
from strata.session import materialize

SHINGLE = 3
#: Differing bits at which two fingerprints still count as linked.
BITS = 3
SHARED_BYTES = 8 - BITS
SEED = 42
#: Fingerprints in a posting list that are compared in pairs; longer lists are first split by further digits.
LIST = 64
#: Four of eight digits, so chosen that any three digits lie outside exactly one choice.
CHOICES = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]


def _fingerprint(text: bytes | None) -> int:
    """Each bit is the majority of that bit in the hashes of the text's shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(SHINGLE)] if len(words) >= SHINGLE else [[w] for w in words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*parts))), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = [_fingerprint(t) for t in part.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(mask: int) -> list[int]:
    """Extend ``mask`` by half of the bits that it leaves free, once for each choice of four out of eight digits."""
    free = [b for b in range(64) if not mask >> b & 1]
    width = len(free) // 8
    return [mask | sum(1 << b for d in choice for b in free[d * width:(d + 1) * width]) for choice in CHOICES]


def shared_bytes(a: Column, b: Column) -> Column:
    """Number of byte positions at which two 64-bit values agree."""
    differing = a.bitwiseXOR(b)
    return sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links between distinct ``fingerprint`` values, as pairs (``a``, ``b``) with a < b; none is lost.

    A list with more than ``LIST`` fingerprints, as from thousands of edited copies of one text, is not
    compared in pairs: its free bits are cut into eight digits again, and the same rule splits it up
    into lists that agree in half of those as well. After four steps at most 16 fingerprints agree.
    """
    spark = fingerprints.sparkSession
    masks, rows, found = [0], fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")), None
    while True:
        finer = {mask: _finer(mask) for mask in masks}
        steps = spark.createDataFrame([(_signed(m), [_signed(x) for x in to]) for m, to in finer.items()],
                                      "mask long, to array<long>")
        lists = materialize(rows.join(F.broadcast(steps), "mask").select("fingerprint", F.explode("to").alias("mask"))
                            .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask"))).distinct())
        sizes = materialize(lists.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1"))
        short = materialize(lists.join(sizes.where(F.col("n") <= LIST), ["mask", "part"]).drop("n"))
        a, b = short.withColumnRenamed("fingerprint", "a"), short.withColumnRenamed("fingerprint", "b")
        links = a.join(b, ["mask", "part"]).where(
            (F.col("a") < F.col("b")) & (shared_bytes(F.col("a"), F.col("b")) >= SHARED_BYTES)
            & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= BITS)).select("a", "b")
        found = links if found is None else found.unionByName(links)
        long = sizes.where(F.col("n") > LIST)
        masks = [m.mask & (1 << 64) - 1 for m in long.select("mask").distinct().collect()]
        if not masks:
            return materialize(found.distinct())
        rows = lists.join(long, ["mask", "part"]).select("fingerprint", "mask")


def group_by_fingerprint(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits.

    Returns one row per input row: ``key``, ``fingerprint`` (long) and ``component_id``, the smallest
    key that is reachable over links, its own included. Letters A-Z count as a-z, words end at ASCII
    white space. Null texts and texts without words have fingerprint 0 and are linked like others; a
    null key is ignored when others in its group have one. Other columns are not read.
    """
    rows = materialize(documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _fingerprints, f"key {documents.schema[key].dataType.simpleString()}, fingerprint long"))
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("least"), F.count("*").alias("n")))
    links = linked_fingerprints(nodes.select("fingerprint"))
    found = nodes.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    # Most fingerprints belong to one document only, whose own key is its component.
    shared = materialize(found.where("n > 1 or node is not null").join(least, "component").select(
        F.col("fingerprint").alias("of"), "component_id"))
    return (rows.join(bounded_broadcast(shared), F.col("fingerprint") == F.col("of"), "left")
            .select(F.col("key").alias(key), "fingerprint", F.coalesce("component_id", "key").alias("component_id")))


def link_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash groups of the whole ``documents`` table, fingerprints in hexadecimal."""
    found = group_by_fingerprint(read_documents(spark, sf_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
