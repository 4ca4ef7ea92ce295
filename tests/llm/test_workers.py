"""Tests for the memory usage of batch processing. All texts are synthetic."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from tillhouse.llm import workers
from tillhouse.llm.simhash import fingerprints


def test_fingerprint_peak_memory_does_not_scale_with_batch_size():
    text = " ".join(f"word{i}" for i in range(1_000))

    def measure_peak_memory(batch_size: int) -> int:
        texts = pa.array([text] * batch_size)
        tracemalloc.start()
        try:
            assert (
                fingerprints(texts, 4).to_pylist()
                == fingerprints(texts[:1], 4).to_pylist() * batch_size
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(600) < 1.2 * measure_peak_memory(150)


@pytest.mark.parametrize(
    "sizes", [[], [None], [0, None, 3], [4, 4, 4, None, 35, 0, 9, 1]]
)
def test_slicing_preserves_texts_and_order(monkeypatch, sizes):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = pa.array(
        [None if size is None else "é" * size for size in sizes], pa.string()
    )
    assert workers.in_slices(lambda chunk: chunk, texts) == texts
