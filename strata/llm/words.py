"""Word hashing over whole Arrow batches of text.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return; letters A-Z count as a-z. Every word of a batch gets a 64-bit hash
with a handful of numpy passes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the temporary arrays at about 30 bytes each.
PIECE = 1 << 18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte, equal for both cases of a letter."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = powers(_MULTIPLIER, PIECE), powers(_INVERSE, PIECE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of an array's texts and the offset of each; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words of ``texts`` in order, and the offset of each text's first word."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = inside[1:] != inside[:-1]
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends and the next that starts without a space
    marks = np.flatnonzero(edge)
    starts, ends = marks[::2], marks[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE, side="right")))
        piece = data[low:ends[to - 1]]
        up, down = (_UP, _DOWN) if len(piece) <= PIECE else (powers(x, len(piece)) for x in (_MULTIPLIER, _INVERSE))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * up[:len(piece)], out=sums[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[last] - sums[first]) * down[first]  # as if each word began the piece
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, column: str, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about ``size`` bytes of text each, at least one row."""
    lengths = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(lengths, lengths[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def shingles(words: np.ndarray, offsets: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``n``-word sequences and the offset of each text's first.

    A text with fewer words has one sequence, of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    rolled = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for i in range(n):
        rolled = rolled * _MULTIPLIER + padded[i:i + len(words)]
    lengths = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # Position i of the result is word sequence i - starts of its text, which begins at that text's word offset.
    found = rolled[np.arange(ends[-1]) + np.repeat(offsets[:-1] - starts, lengths)]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(n):
            whole = whole * _MULTIPLIER + np.where(i < counts[short], padded[offsets[short] + i], np.uint64(i + 1))
        found[starts[short]] = whole
    found = mix(found)
    for low, high in zip(starts.tolist(), ends.tolist()):
        found[low:high].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[starts[lengths > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])]
