"""Vectorised access to the texts of Arrow batches: UTF-8 bytes, word spans and span hashes.

The text operators work on the bytes of many documents laid end to end, so that
NumPy does the work per byte. A slice holds about ``SLICE_BYTES`` of whole texts
(a longer text is a slice of its own), which bounds the memory of a task by the
longest text rather than by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end and their n + 1 offsets; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of whole texts: the rows, their bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                   offsets[start:end + 1] - offsets[start])
            start = end


def byte_table(word: str) -> np.ndarray:
    """Lookup over byte values, true for those in the regular-expression class ``word``."""
    import re

    pattern = re.compile(word.encode("latin-1"))
    return np.array([bool(pattern.fullmatch(bytes([b]))) for b in range(256)])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes within each text, and n + 1 offsets of the texts' runs."""
    filled = np.flatnonzero(np.diff(offsets))
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[offsets[filled]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[offsets[filled + 1] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(name: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[name] = known
    return known


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, equal for equal bytes wherever they stand.

    Differences of one running polynomial sum give all spans at once.
    """
    n = len(data) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _MULTIPLIER, n)[:n - 1], out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power("down", pow(_MULTIPLIER, -1, 2**64), n)[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` between consecutive offsets; 0 for empty texts."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return out


LETTERS = np.where(byte_table(r"[0-9A-Za-z\x80-\xff]"), lower_ascii(np.arange(256)), 32).astype(np.uint8)


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words of each text with single spaces between, and the texts' offsets."""
    text = LETTERS[data]
    word = text != 32
    before = np.ones(len(data), bool)
    before[1:] = word[:-1]
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = False
    keep = word | before
    length = np.zeros(len(offsets), np.int64)
    if len(filled):
        length[filled + 1] = np.add.reduceat(keep, offsets[filled], dtype=np.int64)
    return text[keep], np.cumsum(length)
