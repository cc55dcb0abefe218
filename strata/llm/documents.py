"""Helpers for tables of documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import materialize


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever other letters the text holds."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def without(documents: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """Remove the documents whose key is in ``dropped``; the keys are broadcast only while they are few."""
    gone = bounded_broadcast(materialize(dropped.select(F.col(key).alias("_gone")).distinct()))
    return documents.join(gone, F.col(key) == F.col("_gone"), "left_anti")
