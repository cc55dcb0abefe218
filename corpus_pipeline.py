"""The corpus pipeline: from raw documents to a weighted training mix.

Each stage takes a session, the documents so far and the folder with the source tables, and
returns a DataFrame. Every stage's result is written before the next one reads it. An empty table
stays empty, and columns beyond those of ``documents`` are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.contamination import drop_contaminated
from strata.llm.documents import read_documents, without
from strata.llm.exact_duplicates import drop_exact_duplicates
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.resampling import drop_rejected
from strata.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents unlike those labelled good.

    Null texts count as empty. Repeated rows share one decision.
    """
    return drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal documents, the one with the largest ``doc_id``.

    Null texts equal empty ones. Of rows that repeat the ``doc_id`` too, one stays.
    """
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates, the one with the smallest ``doc_id``.

    Texts without words, null ones included, are nobody's duplicates and stay.
    """
    return without(docs, near_duplicates(docs).where("not kept"))


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain benchmark items. Null and empty texts contain none."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size`` and ``taken``, a document's words and how many the mix takes, and leave out documents it never takes.

    Texts without words are never taken. A null source is a source of its own. Rows that share a
    ``doc_id`` get the largest of their figures. Earlier columns of the two names are replaced.
    """
    taken = materialize(mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(
        F.max("size").alias("size"), F.max("taken").alias("taken")))
    return docs.drop("size", "taken").join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).drop("_taken_id")


STAGES = [
    ("quality resampling", keep_good),
    ("exact deduplication", keep_one_copy),
    ("near deduplication", keep_one_version),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("source mixing", weigh_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
