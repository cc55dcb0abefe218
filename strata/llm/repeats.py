"""Long passages that occur more than once, within or across documents.

Every string of ``WIDTH`` bytes belongs to its minimiser, the short piece inside it with the
smallest hash. Equal strings have equal minimisers, so only strings whose minimiser occurs twice
can repeat. Neighbouring strings mostly share one minimiser and form a stretch. Stretches with
equal content settle all their strings at once. The others are cut into blocks of ``BLOCK`` strings,
counted from the minimiser. Blocks with equal content are settled too, and blocks whose common
middle occurs nowhere else hold no repeat. Only the few blocks left, where a copied passage begins
or ends, are compared string by string. No step needs more of the text than one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import read_documents
from strata.llm.words import mix, powers, slices, text_bytes
from strata.session import materialize

WIDTH = 400
#: Bytes in a minimiser.
PIECE = 128
#: Strings in a block.
BLOCK = 16
_MULTIPLIER = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))
_UP = powers(np.uint64(_MULTIPLIER), 1 << 20)
_DOWN = powers(np.uint64(pow(_MULTIPLIER, -1, 1 << 64)), 1 << 20)
_HIGH = np.uint64(0xFFFFFFFF00000000)
#: Strings of one document that follow each other: ``lead`` bytes after the first string's start, their
#: minimiser begins. Parts can share strings only within a ``group``; parts with equal ``content`` share all.
_PART = "digest long, start long, count long, lead long, group long, content long"


class _Hasher:
    """Hashes of any substring of some bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        up, self.down = (_UP, _DOWN) if n <= len(_UP) else (
            powers(np.uint64(_MULTIPLIER), n), powers(np.uint64(pow(_MULTIPLIER, -1, 1 << 64)), n))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[data] * up[:n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text's strings into stretches with one minimiser: where they start, how many, and hashes."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 19):
            data, offsets = text_bytes(part.column("text"))
            if len(data) < WIDTH:
                continue
            hasher = _Hasher(data)
            at = np.arange(len(data) - PIECE + 1)
            # The place in the low bits makes the leftmost of equal pieces the smallest.
            least = (hasher(at, at + PIECE) & _HIGH) | at.astype(np.uint64)
            span, reach = WIDTH - PIECE + 1, 1
            while reach * 2 <= span:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if span > reach:
                least = np.minimum(least[:reach - span], least[span - reach:])
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))[:len(least)]
            starts = np.flatnonzero(np.arange(len(least)) + WIDTH <= offsets[owner + 1])
            if not len(starts):
                continue
            place = (least[starts] & ~_HIGH).astype(np.int64)
            first = np.flatnonzero(np.diff(place, prepend=-1) | (np.diff(owner[starts], prepend=-1) != 0))
            count = np.diff(np.append(first, len(starts)))
            begin, place = starts[first], place[first]
            content = hasher(begin, begin + count + WIDTH - 1) + mix((place - begin).astype(np.uint64))
            rows = owner[begin]
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(rows)), part.column("digest").take(pa.array(rows)),
                 pa.array(begin - offsets[rows]), pa.array(count), pa.array(place - begin),
                 pa.array(hasher(place, place + PIECE).view(np.int64)), pa.array(content.view(np.int64))],
                ["key", "digest", "start", "count", "lead", "group", "content"])


def _divider(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the listed parts into blocks of ``size`` strings, counted from the minimiser."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, _ = text_bytes(batch.column("text").slice(i, 1))
                hasher, parts = _Hasher(data), batch.column("parts")[i].values
                start, count, lead, group = (
                    parts.field(name).to_numpy() for name in ("start", "count", "lead", "group"))
                low = -lead // size
                blocks = (count - lead - 1) // size - low + 1
                part = np.repeat(np.arange(len(start)), blocks)
                block = (low - np.cumsum(blocks) + blocks)[part] + np.arange(len(part))
                place, edge = (start + lead)[part], block * size
                first = np.maximum(edge, -lead[part])
                number = np.minimum(edge + size, (count - lead)[part]) - first
                begin = place + first
                # Every string of a block holds the block's middle.
                middle = hasher(place + edge + size - 1, place + edge + WIDTH)
                content = hasher(begin, begin + number + WIDTH - 1) + mix((first - edge).astype(np.uint64))
                groups = mix(group[part].view(np.uint64) + middle) + mix(block.astype(np.uint64))
                one = pa.array(np.zeros(len(part), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(i, 1).take(one), batch.column("digest").slice(i, 1).take(one),
                     pa.array(begin), pa.array(number), pa.array(-first), pa.array(groups.view(np.int64)),
                     pa.array(content.view(np.int64)), parts.field("known").take(pa.array(part))],
                    ["key", "digest", "start", "count", "lead", "group", "content", "known"])

    return divide


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the listed spans from each text and describe what stays."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, removed, runs, at, kept = (text.as_py() or "").encode(), 0, 0, 0, hashlib.sha256()
            end = -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if span[0] > end:
                    runs += 1
                    kept.update(data[at:span[0]])
                    end = span[0]
                removed += max(0, span[1] - end)
                end = at = max(end, span[1])
            kept.update(data[at:])
            out.append((len(data), removed, runs, kept.hexdigest()))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
            ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _settle(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of parts that occur again as a whole, and per document the parts to divide further.

    Of equal parts one stands for all. It is ``known`` when its strings are settled and only serve to
    find those of other parts.
    """
    contents = parts.groupBy("group", "content").agg(F.count("*").alias("copies"))
    groups = contents.groupBy("group").agg(F.sum("copies").alias("all"), F.count("*").alias("contents"))
    found = materialize(parts.join(contents.join(groups.where("all > 1").drop("all"), "group"), ["group", "content"]))
    spans = found.where("copies > 1 and not known").select(
        "key", "digest", "start", (F.col("start") + F.col("count") + WIDTH - 1).alias("end"))
    rest = (found.where("contents > 1").groupBy("group", "content")
            .agg(F.min(F.struct("key", "digest", "start", "count", "lead")).alias("one"),
                 F.max(F.col("known") | (F.col("copies") > 1)).alias("known"))
            .groupBy("one.key", "one.digest")
            .agg(F.collect_list(F.struct("one.start", "one.count", "one.lead", "group", "known")).alias("parts")))
    return spans, rest


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Byte spans of ``rows`` (``key``, ``digest``, ``text``) that are covered by repeated strings, with overlaps."""
    kind = f"key {rows.schema['key'].dataType.simpleString()}, {_PART}"
    stretches = materialize(rows.mapInArrow(_stretches, kind))
    spans, rest = _settle(stretches.withColumn("known", F.lit(False)))
    for size in (BLOCK, 1):
        divided = materialize(
            rows.join(rest, ["key", "digest"]).dropDuplicates(["key", "digest"]).select("key", "digest", "text", "parts")
            .mapInArrow(_divider(size), f"{kind}, known boolean"))
        more, rest = _settle(divided)
        spans = spans.unionByName(more)
    return spans


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of WIDTH bytes that starts anywhere else too.

    Returns one row per input row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept_sha256``. Strings never cross documents, and are judged on the input. Null texts are
    empty. Rows that repeat a key are documents of their own. Other columns are not read.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    spans = repeated_spans(rows).groupBy("key", "digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(spans, ["key", "digest"], "left").select("key", "text", "spans").mapInArrow(
        _cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("key", key)


def cut_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table."""
    return remove_repeats(read_documents(spark, sf_dir))
