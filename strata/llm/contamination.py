"""Benchmark passages in documents, also when reworded: latent semantic search, then alignment.

Benchmark passages are cut into stretches as long as a window. These are weighted by TF-IDF over hashed words, with document frequencies counted on
the whole corpus, where copies of one passage count once, and a randomised singular value decomposition gives their main directions.
Overlapping windows of every document are projected on these and compared by cosine with all
passages. A candidate counts when its longest common subsequence with the passage is long enough.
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
from strata.session import materialize

BUCKETS = 1 << 16
WINDOW, STEP = 48, 16
COSINE = 0.3
#: Words in more than this share of the documents say nothing about a passage.
COMMON = 0.05
#: Share of a passage's words that must appear in order; the lower one also needs the answer.
SURE, LIKELY = 0.8, 0.6
#: Words at the end of a passage that hold its answer.
ANSWER = 6
#: Stretches of benchmark items, on average, that share one latent space and one pass over the documents.
#: The space has a direction for each stretch of the block, so the projection loses nothing of it.
BLOCK = 256
#: Sketches of 32 bits that count a word's neighbourhoods, with an error of about a quarter.
SKETCHES = 8
_SEEN = [f"seen{i}" for i in range(SKETCHES // 2)]
_FREQUENCIES = ", ".join(f"{name} long" for name in ["bucket", "documents", *_SEEN])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count in how many of this partition's documents each bucket occurs, and sketch between which words.

    A sketch sets one bit for every neighbourhood of a word, lower ones more often, so that equal
    neighbourhoods count once, in whatever partitions they are.
    """
    counts, total = np.zeros(BUCKETS, np.int64), 0
    seen = np.zeros(BUCKETS * SKETCHES * 32, bool)
    for batch in batches:
        for part in slices(batch, "text"):
            words, offsets = word_hashes(part.column("text"))
            buckets = (words & np.uint64(BUCKETS - 1)).astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            pairs = np.sort(owner * BUCKETS + buckets)
            once = np.diff(pairs, prepend=-1) != 0
            counts += np.bincount(pairs[once] % BUCKETS, minlength=BUCKETS)
            total += part.num_rows
            around = words * np.uint64(3)
            inside = owner[1:] == owner[:-1]
            around[1:] += np.where(inside, words[:-1], np.uint64(0)) * np.uint64(5)
            around[:-1] += np.where(inside, words[1:], np.uint64(0)) * np.uint64(7)
            around = mix(around)
            level = around >> np.uint64(32) | np.uint64(1 << 31)
            level = np.log2((level & (~level + np.uint64(1))).astype(np.float64)).astype(np.int64)
            seen[(buckets * SKETCHES + (around % np.uint64(SKETCHES)).astype(np.int64)) * 32 + level] = True
    used = np.flatnonzero(counts)
    bits = np.packbits(seen.reshape(BUCKETS, -1)[used], axis=1, bitorder="little").view(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array([*used, -1]), pa.array([*counts[used], total]), *(pa.array([*x, 0]) for x in bits.T)],
        ["bucket", "documents", *_SEEN])


def _neighbourhoods(bits: np.ndarray) -> np.ndarray:
    """Number of distinct neighbourhoods that set so many bits of a sketch on average."""
    counts = np.geomspace(1, 1e11, 1000)
    chances = 0.5 ** np.arange(1, 32) / SKETCHES
    return np.interp(bits, SKETCHES * -np.expm1(counts[:, None] * np.log1p(-chances)).sum(axis=1), counts)


def _rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket, 0 for common ones.

    A word that mostly occurs between the same neighbours belongs to a copied passage. It counts
    once for each neighbourhood, as its copies would make it look common.
    """
    counts = documents.select("text").mapInArrow(_frequencies, _FREQUENCIES)
    counts = counts.groupBy("bucket").agg(F.sum("documents").alias("documents"), sum(
        F.bit_count(F.bit_or(x)) for x in _SEEN).alias("bits")).toPandas().set_index("bucket")
    found = np.zeros(BUCKETS)
    total = int(counts["documents"].get(-1, 0))
    counts = counts.drop(index=-1, errors="ignore")
    apart = _neighbourhoods(counts["bits"].to_numpy(np.float64))
    found[counts.index] = np.where(apart < 0.7 * counts["documents"], apart, counts["documents"])
    return np.where(found > COMMON * total + 1, 0, np.log((total + 2) / (found + 1))).astype(np.float32)


def _multiplier(rarity: np.ndarray, place: np.ndarray,
                basis: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Multiply this partition's rows of the TF-IDF matrix with the basis, and their transpose with that."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(batch.column("text"))
            buckets = (words & np.uint64(BUCKETS - 1)).astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            values = rarity[buckets][:, None]
            image = np.zeros((batch.num_rows, basis.shape[1]), np.float32)
            np.add.at(image, owner, basis[place[buckets]] * values)
            used, at = np.unique(place[buckets], return_inverse=True)
            back = np.zeros((len(used), basis.shape[1]), np.float32)
            np.add.at(back, at, image[owner] * values)
            ends = np.arange(len(used) + 1, dtype=np.int32) * basis.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.ListArray.from_arrays(ends, back.ravel())],
                                             ["row", "sums"])
    return multiply


def latent_directions(passages: DataFrame, rarity: np.ndarray, directions: int, rounds: int = 3,
                      seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Main right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    Returns the buckets that the passages use and the vectors' values there. The matrix stays
    distributed; the driver adds up one row per bucket used by the BLOCK passages at hand.
    """
    used = passages.select("text").mapInArrow(_frequencies, _FREQUENCIES).select("bucket")
    used = np.sort(used.where("bucket >= 0").distinct().toPandas()["bucket"].to_numpy(np.int64))
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    basis = np.random.default_rng(seed).standard_normal((len(used), directions)).astype(np.float32)
    for _ in range(rounds):
        parts = passages.select("text").mapInArrow(_multiplier(rarity, place, basis), "row int, sums array<float>")
        found = parts.toArrow().combine_chunks()
        image = np.zeros(basis.shape)
        if found.num_rows:
            sums = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1])
            np.add.at(image, found["row"].to_numpy(), sums)
        basis = np.linalg.qr(image)[0].astype(np.float32)
    return used, basis


def _in_order(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of the passage."""
    masks: dict[int, int] = {}
    for i, word in enumerate(passage):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in words:
        if hit := row & masks.get(word, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(passage) - row.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _searcher(items: pd.DataFrame, used: np.ndarray, basis: np.ndarray,
              rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search documents for all benchmark items in the latent space that ``basis`` spans."""
    telling = rarity[used] > 0
    space = basis[telling] * rarity[used[telling]][:, None]
    known = np.zeros(BUCKETS, bool)
    known[used[telling]] = True
    place = np.cumsum(known) - 1
    energy = rarity.astype(np.float64) ** 2
    words, offsets = word_hashes(pa.array(items["text"], pa.string()))
    # Long items are searched for by their stretches of WINDOW words, and aligned whole.
    stretches = [(i, offsets[i] + s) for i, starts in enumerate(items["starts"]) for s in starts]
    buckets = (words & np.uint64(BUCKETS - 1)).astype(np.int64)
    inside = [buckets[s:min(s + WINDOW, offsets[i + 1])] for i, s in stretches]
    targets = np.array([space[place[x[known[x]]]].sum(axis=0) for x in inside], np.float32).reshape(-1, basis.shape[1])
    lengths = np.linalg.norm(targets, axis=1)
    targets, of = _unit(targets).T.copy(), np.array([i for i, _ in stretches], np.int64)
    passages = [words[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    names = items["item"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                words, offsets = word_hashes(part.column("text"))
                if not len(words) or not len(of):
                    continue
                # Sums over STEP words each; a window is WINDOW / STEP of them in a row.
                counts = np.diff(offsets)
                steps = -(-counts // STEP)
                first = np.cumsum(steps) - steps
                starts = np.repeat(offsets[:-1] - first * STEP, steps) + np.arange(steps.sum()) * STEP
                buckets = (words & np.uint64(BUCKETS - 1)).astype(np.int64)
                owner = np.repeat(np.arange(part.num_rows), steps)
                step = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
                norms = np.bincount(step, energy[buckets], len(starts))
                telling = np.flatnonzero(known[buckets])
                sums = np.zeros((len(starts), space.shape[1]), np.float32)
                rank = np.arange(len(telling)) - np.searchsorted(step[telling], step[telling])
                for k in range(STEP):
                    turn = telling[rank == k]  # at most one word of each step
                    sums[step[turn]] += space[place[buckets[turn]]]
                window, whole = sums.copy(), norms.copy()
                for k in range(1, WINDOW // STEP):
                    same = np.flatnonzero(owner[k:] == owner[:-k])
                    window[same] += sums[same + k]
                    whole[same] += norms[same + k]
                window /= np.sqrt(np.maximum(whole, 1e-9))[:, None]
                # The length of a projection bounds its cosine with any passage.
                rich = np.flatnonzero(np.einsum("ij,ij->i", window, window) >= COSINE ** 2)
                close = window[rich] @ targets
                close[close * np.sqrt(whole[rich])[:, None] < lengths / 2] = 0  # holds less than half of the passage
                near, item = np.nonzero(close >= COSINE)
                near, item = np.divmod(np.unique(rich[near] * len(passages) + of[item]), len(passages))
                hits: dict[tuple[int, int], tuple[float, bool]] = {}
                for at, i in zip(near.tolist(), item.tolist()):
                    row, passage = int(owner[at]), passages[i]
                    if hits.get((row, i)) == (1.0, True):
                        continue
                    margin = len(passage) + STEP
                    region = words[max(offsets[row], starts[at] - margin):
                                   min(offsets[row + 1], starts[at] + WINDOW + margin)].tolist()
                    share = _in_order(passage, region) / len(passage)
                    if share < LIKELY:
                        continue
                    answer = passage[-ANSWER:]
                    answered = _in_order(answer, region) >= 0.8 * len(answer)
                    if share >= SURE or answered:
                        hits[row, i] = max(hits.get((row, i), (0.0, False)), (share, answered))
                if hits:
                    rows, found = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array(rows)), pa.array(names[list(found)]),
                         pa.array([x for x, _ in hits.values()]), pa.array([x for _, x in hits.values()])],
                        ["key", "item", "share", "answered"])
    return search


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", passage: str = "text") -> DataFrame:
    """Find the documents that contain a benchmark item, word for word or reworded.

    Returns ``key``, ``item``, ``share`` (of the item's words found in order) and ``answered``
    (whether its last words, which hold the answer, are there too): one row per key and item found.
    Every window of every document is searched. Items are cut into stretches of WINDOW words and
    these taken in blocks of about BLOCK, each searched for in one pass. Null and empty texts match nothing on either side; equal rows give
    equal results. Other columns are not read.
    """
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.col(passage).alias("text")).distinct().withColumn(
        "words", F.filter(F.split("text", r"\s+"), lambda word: word != "")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - WINDOW // 2 - 1, F.lit(0))
    items = materialize(items.select("*", F.xxhash64("item", "text").alias("id"),
                                     F.sequence(F.lit(0), last, F.lit(WINDOW)).alias("starts")))
    kinds = f"key {documents.schema['key'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}"
    schema = f"{kinds}, share double, answered boolean"
    rarity = _rarity(documents)
    blocks = -(-(items.agg(F.sum(F.size("starts"))).first()[0] or 0) // BLOCK)
    found = documents.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = items.withColumn("starts", F.filter(
            "starts", lambda s: F.pmod(F.xxhash64("id", s), F.lit(blocks)) == block)).where(F.size("starts") > 0)
        stretches = chosen.select(F.explode(F.transform(
            "starts", lambda s: F.array_join(F.slice("words", s + 1, WINDOW), " "))).alias("text"))
        local = chosen.select("item", "text", "starts").toPandas()
        space = latent_directions(stretches, rarity, int(local["starts"].str.len().sum()))
        found = found.unionByName(documents.mapInArrow(_searcher(local, *space, rarity), schema))
    best = found.groupBy("key", "item").agg(F.max(F.struct("share", "answered")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.share", "best.answered")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Remove the documents that contain a benchmark item."""
    return without(documents, benchmark_passages(documents, benchmark, key), key)


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search the whole ``documents`` table for the items of ``benchmark``."""
    return benchmark_passages(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
