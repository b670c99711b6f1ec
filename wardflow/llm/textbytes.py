"""Vectorised reading of Arrow text batches as UTF-8 bytes.

An Arrow text column already is one run of bytes with an offset per text.  ``Block``
works on that run directly, so splitting, counting and hashing cost a few numpy
passes over a batch instead of Python steps for every word.  Nulls count as empty
texts.  ``blocks`` hands out a few megabytes of texts at a time, which bounds the
memory of the temporary arrays; a single longer text is one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_K = 0x9E3779B97F4A7C15
_BYTE_IDS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_table(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACES = byte_table(b" \t\n\x0b\x0c\r")
PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended on demand.

    Each process builds its own tables; they are not sent along with a job.
    """

    def __init__(self):
        self.tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __reduce__(self):
        return _Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) <= n:
            steps = [np.full(max(n + 1, BLOCK_BYTES), base, np.uint64) for base in (_K, pow(_K, -1, 1 << 64))]
            for s in steps:
                s[0] = 1
            self.tables = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
        return self.tables


_POWERS = _Powers()


class Block:
    """Some consecutive texts: their bytes, and where each text begins and ends."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) \
            else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[edges[0]:edges[-1]]
        self.edges = edges - edges[0]
        self.size = len(texts)
        self._sums: np.ndarray | None = None

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Sum per text of a value per byte."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.edges[1:]] - total[self.edges[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each maximal run of flagged bytes in one text."""
        n = len(self.data)
        if not n:
            return (np.zeros(0, np.int64),) * 3
        first, last = np.zeros(n, bool), np.zeros(n, bool)
        first[0] = last[-1] = True
        first[1:], last[:-1] = ~inside[:-1], ~inside[1:]
        cuts = self.edges[(self.edges > 0) & (self.edges < n)]
        first[cuts] = last[cuts - 1] = True
        starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
        return starts, ends, np.searchsorted(self.edges, starts, "right") - 1

    def words(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~separators[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each run, the same wherever the run stands."""
        power, inverse = _POWERS.upto(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_IDS[self.data] * power[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES, rows: int = 10_000) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Cut batches into slices of about ``limit`` text bytes and at most ``rows`` texts, each with its ``Block``."""
    for batch in batches:
        whole = Block(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(whole.edges, whole.edges[at] + limit, "right")) - 1)
            part = batch.slice(at, min(end, at + rows, batch.num_rows) - at)
            yield part, Block(part.column(column))
            at += part.num_rows


def shingles(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words, and the index of each one's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - n + 1
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = mix(total + hashes[i:i + count])
    at = np.flatnonzero(text[:count] == text[n - 1:])
    return total[at], at
