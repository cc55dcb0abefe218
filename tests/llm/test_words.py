"""Hashing of long batches of text."""

import tracemalloc

import pyarrow as pa

from strata.llm.near_duplicates import _signatures


def test_memory_does_not_follow_the_size_of_a_batch():
    texts = [" ".join(f"word{i * 7 + k}" for k in range(300)) for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _signatures([batch])) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
