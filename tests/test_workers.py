"""Tests for conversion between Arrow record batches and Python rows."""

from __future__ import annotations

import pyarrow as pa

from gamereach import workers


def test_iter_rows_is_independent_of_slice_size(monkeypatch):
    rows = [
        {
            "n": 2**62 + 1,
            "text": "é\x00",
            "raw": b"\x00",
            "items": [{"a": 1, "b": [True]}, None],
        },
        {"n": None, "text": None, "raw": None, "items": None},
        {"n": 3, "text": "x" * 500, "raw": b"", "items": [{"a": None, "b": []}]},
    ] * 3
    batch = pa.RecordBatch.from_pylist(rows)
    for slice_bytes in (1, 700, 10**6):
        monkeypatch.setattr(workers, "SLICE_BYTES", slice_bytes)
        actual = workers.iter_rows([batch.slice(0, 0), batch])
        assert list(actual) == [tuple(row.values()) for row in rows]
        assert all(
            s.nbytes <= slice_bytes or len(s) == 1
            for s in workers.slice_batches([batch])
        )
