"""Tests for per-task memory usage when deserializing the binary blocks of a ratings tile."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelwise.functions.arrays import from_bytes, to_binary_array


def measure_peak_memory(function, *args):
    tracemalloc.start()
    result = function(*args)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak_bytes


def test_from_bytes_copies_data_once():
    values = np.arange(100_000.0)
    blocks = to_binary_array(values, np.full(10, 10_000))
    decoded, peak_bytes = measure_peak_memory(
        from_bytes, pa.chunked_array([blocks[1:4], blocks[:0], blocks[4:]])
    )
    assert (decoded == values[10_000:]).all() and peak_bytes < 1.2 * decoded.nbytes
