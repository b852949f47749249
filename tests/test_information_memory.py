"""Peak memory usage of a mutual information task stays close to the size of its input."""

import tracemalloc

import numpy as np
import pyarrow as pa

from foldsmith.operators import mutual_information


def test_range_sums_peak_memory_is_under_150_bytes_per_value():
    rng, n = np.random.default_rng(0), 400_000
    columns = {"value": rng.normal(size=n), "noise": rng.integers(1 << 51, size=n)}
    table = pa.table(
        {"position": np.zeros(n, np.int32), "class": (np.arange(n) < 1000).astype(int)}
        | columns
    )
    tracemalloc.start()
    try:
        results = list(
            mutual_information._range_sums(
                {0: {0: n - 1000, 1: 1000}}, 3, table.to_batches(10_000)
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(results) == 2 and peak_bytes < 150 * n
