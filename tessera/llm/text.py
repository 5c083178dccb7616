"""Reading string columns of Arrow batches as flat byte arrays, a few megabytes at a time.

Every text function of this package works on whole texts. A chunk holds whole rows; a single row
longer than the chunk size makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"


def row_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` take about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(starts[:-1], starts[1:]):
        yield batch.slice(int(a), int(b - a))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and where each text starts (one more entry than
    texts). A null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """A copy with A-Z lowered and every other byte kept."""
    return flat + (((flat - np.uint8(65)) < 26).astype(np.uint8) << 5)


def word_bounds(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run of bytes other than ASCII white space), and the
    number of words before each text's start, with the total at the end."""
    inside = np.ones(len(flat) + 1, bool)
    inside[:-1] = (flat != 32) & ((flat - np.uint8(9)) > 4)
    inside[-1] = False
    before = np.zeros(len(flat) + 1, bool)
    before[1:] = inside[:-1]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = ~inside
    after[bounds] = True
    ends = np.flatnonzero(after[1:] & inside[:-1]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_TABLE[flat] * _powers(_BASE, len(flat)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(flat) + 1)[starts])
