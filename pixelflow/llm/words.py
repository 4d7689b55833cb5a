"""Vectorised word hashing over Arrow text columns.

Text is read as UTF-8 bytes.  A 256-entry table says which bytes separate
words and folds A-Z to a-z, so one numpy pass finds and hashes every word of
many documents.  Hashes are 64 bits and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_M = np.uint64(0x9E3779B97F4A7C15 | 1)
_M_INV = np.uint64(pow(int(_M), -1, 1 << 64))
_BLOCK = 1 << 20
SLICE_BYTES = 1 << 21

#: Separators are space and the control characters tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


def fold_table(separators: bytes) -> np.ndarray:
    """Value of each byte inside a word (A-Z as a-z); 0 for separators."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all 64 bits of each value (a finaliser of multiply and xor-shift steps)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWERS: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(_M, n), _powers(_M_INV, n)]
    return _POWERS[0], _POWERS[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the ``values`` from each start to its end; the place of a span doesn't matter."""
    up, down = _power_tables(len(values) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], dtype=np.uint64)))
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offset in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of at most ``rows`` rows and about SLICE_BYTES of text, so working memory stays small."""
    _, offsets = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        end = min(end, start + rows)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (one more entry than rows)."""
    data, offsets = text_buffers(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(len(data), at + _BLOCK)
        while end < len(data) and table[data[end]]:  # a block ends at a separator or at a row's end
            nxt = offsets[np.searchsorted(offsets, end)]
            gap = np.flatnonzero(table[data[end : min(nxt, end + _BLOCK)]] == 0)
            end = int(end + gap[0]) if len(gap) else int(min(nxt, end + _BLOCK))
            if end == nxt:
                break
        values = table[data[at:end]]
        inside = values != 0
        edge = np.zeros(len(values) + 1, bool)
        edge[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at] = True
        before = np.concatenate(([False], inside[:-1]))
        first = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False]))
        last = np.flatnonzero(inside & (~after | edge[1:])) + 1
        up, down = _power_tables(len(values) + 1)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)))
        hashes.append(mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; a shorter, non-empty sequence is one run."""
    if len(hashes) == 0:
        return hashes
    n = min(n, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out + hashes[i : len(hashes) - n + 1 + i]) * _M
    return mix(out)
