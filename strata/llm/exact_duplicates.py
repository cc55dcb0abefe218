"""Exact duplicates by naming blocks: equal texts, and only those, end with the same integer.

Texts are cut into fixed-size blocks. All distinct blocks are sorted and numbered; then
adjacent numbers are paired, and the distinct pairs are sorted and numbered in turn, until
each text has a single number. Blocks are compared as text, not only by hash, so the names
are free of collisions. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import ascii_lower, read_documents, without
from strata.session import materialize

#: Characters in a block; a text of n characters needs log2(n / BLOCK) rounds of pairing.
BLOCK = 16_384


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("x"), F.xxhash64(block, F.lit(seed)).alias("y"))


def _numbered(distinct: DataFrame, name: str = "name") -> DataFrame:
    """Sort distinct rows over all partitions and number them in that order."""
    ordered = distinct.repartitionByRange(*distinct.columns).sortWithinPartitions(*distinct.columns)
    return materialize(ordered.withColumn(name, F.monotonically_increasing_id()))


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK,
                     fingerprint: Callable[[Column, int], Column] = _fingerprint) -> DataFrame:
    """Group the documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``key``, ``keep_id`` (the largest key of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Null texts count as empty ones. Of rows that
    repeat the key as well, one is kept. A null key is only kept when its group has no other.
    Other columns are not read.

    Blocks travel once, to be told apart, and are afterwards known by a 128-bit fingerprint;
    should two different blocks share one, the next seed is tried.
    """
    body = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    blocks = F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    cut = documents.select(F.col(key).alias("key"), body.alias("body"))
    contents = cut.select(F.explode(blocks).alias("block")).distinct()
    seed = 0
    while True:
        names = _numbered(contents.select(fingerprint(F.col("block"), seed).alias("print")))
        if names.select("print").distinct().count() == names.count():
            break
        seed += 1
    rows = materialize(cut.select(
        F.monotonically_increasing_id().alias("row"), "key", F.sha2("body", 256).alias("text_sha256"),
        F.transform(blocks, lambda b: fingerprint(b, seed)).alias("prints")))

    parts = rows.select("row", F.size("prints").alias("length"), F.posexplode("prints").alias("at", "print"))
    parts = materialize(parts.join(names, "print").select("row", "length", F.col("length").alias("left"), "at", "name"))
    done = parts.where("left = 1")
    while (parts := parts.where("left > 1")).take(1):
        side = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = materialize(parts.groupBy("row", "length", "left", F.floor(F.col("at") / 2).alias("half"))
                            .agg(side(0).alias("one"), side(1).alias("two")))
        names = _numbered(pairs.select("one", "two").distinct())
        parts = materialize(pairs.join(names, ["one", "two"]).select(
            "row", "length", F.ceil(F.col("left") / 2).alias("left"), F.col("half").alias("at"), "name"))
        done = done.unionByName(parts.where("left = 1"))

    named = rows.select("row", "key", "text_sha256").join(done.select("row", "length", "name"), "row")
    # Stored, so that the rows of a very large group can be dealt to several tasks of the join.
    groups = materialize(named.groupBy("length", "name").agg(
        F.max(F.struct("key", "row")).alias("keep"), F.count("*").alias("group_size")))
    return named.join(groups, ["length", "name"]).select(
        F.col("key").alias(key), F.col("keep.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of exact copies, with all its columns."""
    found = materialize(exact_duplicates(documents, key, text))
    once = found.where("kept").select(key)
    kept = without(documents, found.where("not kept").join(once, key, "left_anti"), key)
    again = found.groupBy(key).count().where("count > 1").select(key)
    if not again.take(1):
        return kept
    # Some keys repeat: among their rows only those with equal texts are copies.
    repeated = kept.join(again, key, "left_semi").withColumn("_body", ascii_lower(F.coalesce(text, F.lit(""))))
    return kept.join(again, key, "left_anti").unionByName(repeated.dropDuplicates([key, "_body"]).drop("_body"))


def group_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact-duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(read_documents(spark, sf_dir))
