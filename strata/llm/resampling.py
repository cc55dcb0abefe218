"""Quality by importance resampling: keep the documents that read like the target set.

Two generative models over hashed words and word pairs are counted, one on documents labelled
good and one on all documents. A document's importance weight is the ratio of its probabilities
under the two. Documents are drawn without replacement in proportion to their weights by adding
Gumbel noise to the logarithms and taking the largest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import read_documents, without
from strata.llm.words import mix, slices, word_hashes
from strata.operators.joins import bounded_broadcast
from strata.session import materialize

#: Hash buckets of the two models; both fit in a few megabytes whatever the corpus size.
BUCKETS = 1 << 19
#: Counts at which a bucket's own evidence outweighs the prior.
PRIOR = 1.0
#: A bucket only counts when target and corpus differ by this many standard errors. Else the sum of a
#: long document would be made of many meaningless small terms. The ratio itself has no lower limit: when
#: much of the corpus is good, no word can be many times as frequent in good documents as in all.
ERRORS = 3.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and adjacent pairs, and each text's offset.

    From its fifth time in a row on, a word counts as a stutter, whatever the word. Before, a word
    that follows itself counts as nothing, so stutters don't pass for frequent words.
    """
    words, offsets = word_hashes(texts)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    again = words == before
    stutter = again.copy()
    for k in (1, 2, 3):
        stutter[k:] &= again[:-k]
    both = np.stack([words, mix(before * np.uint64(3) + words)], axis=1) % np.uint64(BUCKETS - 2) + np.uint64(2)
    both[again] = 0
    both[stutter] = 1
    return both.ravel().astype(np.int64), offsets * 2


def _distinct(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, so that one text that repeats itself doesn't pass for common usage."""
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found[low:high].sort()
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return found[first], np.concatenate([[0], np.cumsum(first)])[offsets]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count this partition's buckets over all documents and over the good ones."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            found, offsets = _distinct(*_features(part.column("text")))
            good = np.repeat(part.column("good").to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            counts[0] += np.bincount(found, minlength=BUCKETS)
            counts[1] += np.bincount(found[good], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0, used], counts[1, used])],
                                     ["bucket", "corpus", "target"])


def _ratios(counts: DataFrame) -> pd.DataFrame:
    """Logarithm of target over corpus probability for the buckets where the two clearly differ."""
    counts = materialize(counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")))
    corpus, target = counts.agg(F.sum("corpus"), F.sum("target")).first()
    expected = F.col("corpus") * ((target or 0) / (corpus or 1))
    ratio = F.log((F.col("target") + PRIOR) / (expected + PRIOR))
    clear = F.abs(F.col("target") - expected) > ERRORS * F.sqrt(expected + 1)
    return counts.where(clear & (F.col("bucket") > 0)).select("bucket", ratio.cast("float").alias("ratio")).toPandas()


def _scorer(model: pd.DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = np.zeros(BUCKETS, np.float32)
        ratios[model["bucket"]] = model["ratio"]
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = _features(part.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(ratios[found], dtype=np.float64)])
                weight = sums[offsets[1:]] - sums[offsets[:-1]]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(weight), part.column("label")],
                                                 ["key", "weight", "label"])
    return score


def importance_weights(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       seed: int = 17) -> DataFrame:
    """Score every document: ``key``, ``weight`` (log ratio), ``label`` (good or not, null if unlabelled), ``draw``.

    ``draw`` is the weight plus Gumbel noise that depends on the key and ``seed`` only.
    """
    marks = labels.select(F.col(key).alias("_key"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
                          .alias("label")).where("label is not null").groupBy("_key").agg(F.min("label").alias("label"))
    marks = bounded_broadcast(materialize(marks))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        marks, F.col("key") == F.col("_key"), "left").select(
        "key", "text", "label", F.coalesce("label", F.lit(False)).alias("good"))
    ratios = _ratios(rows.select("text", "good").mapInArrow(_counts, "bucket long, corpus long, target long"))
    kind = documents.schema[key].dataType.simpleString()
    scored = rows.select("key", "text", "label").mapInArrow(
        _scorer(ratios), f"key {kind}, weight double, label boolean")
    uniform = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return materialize(scored.withColumn("draw", F.col("weight") - F.log(-F.log(uniform))))


def _best_cut(scored: DataFrame) -> float:
    """The weight that parts good from bad labelled documents with the fewest errors."""
    bins = scored.where("label is not null").groupBy(
        F.round(F.greatest(F.least("weight", F.lit(100.0)), F.lit(-100.0)), 1).alias("at")).agg(
        F.sum(F.col("label").cast("long")).alias("good"), F.count("*").alias("all")).orderBy("at").toPandas()
    if bins.empty:
        return float("-inf")
    lost = np.concatenate([[0], bins["good"].cumsum()])
    passed = np.concatenate([[0], (bins["all"] - bins["good"]).cumsum()])
    errors = lost + passed[-1] - passed
    best = int(np.flatnonzero(errors == errors.min())[0])
    return float("-inf") if best == 0 else float(bins["at"][best - 1]) + 0.05


def top_draws(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``draw``, found by counting ever finer ranges, not by a global sort."""
    low, high = scored.agg(F.min("draw"), F.max("draw")).first()
    if low is None or k <= 0:
        return scored.limit(0)
    above = 0
    for _ in range(6):
        width = (high - low) / 1000
        if not width:
            break
        at = F.least(F.floor((F.col("draw") - low) / width), F.lit(999))
        inside = scored.where((F.col("draw") >= low) & (F.col("draw") <= high))
        for row in inside.groupBy(at.alias("at")).count().orderBy(F.desc("at")).collect():
            if above + row["count"] >= k:
                low, high = low + row["at"] * width, low + (row["at"] + 1) * width
                break
            above += row["count"]
    return scored.where(F.col("draw") >= low)


def resample(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             seed: int = 17) -> DataFrame:
    """Draw the documents that resemble those labelled good: ``key``, ``weight``, ``draw``.

    As many are drawn as have a weight above the cut that best parts the labelled documents. Equal
    draws at the boundary stay together. Null and empty texts have weight 0. Rows that repeat a
    key get equal noise. Without labels nothing can be told apart and all documents stay.
    """
    scored = importance_weights(documents, labels, key, text, seed)
    k = scored.where(F.col("weight") > _best_cut(scored)).count()
    return top_draws(scored, k).select(F.col("key").alias(key), "weight", "draw")


def drop_rejected(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the documents that the resampling draws, with all their columns."""
    drawn = materialize(resample(documents, labels, key))
    return without(documents, documents.select(key).join(drawn.select(key).distinct(), key, "left_anti"), key)


def draw_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the whole ``documents`` table towards its documents labelled good."""
    return resample(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
