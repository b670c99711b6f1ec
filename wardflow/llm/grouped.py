"""Walk through sorted rows group by group inside a task.

Rows are range-partitioned and sorted by ``(group key, unique rest)``, so even a group
that holds a third of all rows spreads over many tasks.  ``group_blocks`` reads one such
partition a block at a time and never cuts a group between two blocks.  Only the first
and the last group of a partition can continue in its neighbours; they are flagged
``open``, and callers pass them on to a later step instead of deciding them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 400_000


def starts_of(*keys: np.ndarray) -> np.ndarray:
    """True where a sorted row's key differs from the row before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def group_blocks(batches: Iterable[pa.RecordBatch], keys: int,
                 rows: int = BLOCK_ROWS) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield ``(columns, open)``: whole groups of equal first ``keys`` columns, and each row's open flag."""
    held: list[list[np.ndarray]] = []
    n, first = 0, None

    def joined() -> list[np.ndarray]:
        return [np.concatenate(c) for c in zip(*held)]

    def is_open(columns: list[np.ndarray], key: tuple) -> np.ndarray:
        return np.all([c == k for c, k in zip(columns, key)], axis=0)

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        first = first or tuple(c[0] for c in columns[:keys])
        held.append(columns)
        n += batch.num_rows
        if n >= rows:
            columns = joined()
            cut = int(np.flatnonzero(starts_of(*columns[:keys]))[-1])
            if cut:
                done = [c[:cut] for c in columns]
                yield done, is_open(done, first)
            held = [[c[cut:].copy() for c in columns]]
            n -= cut
    if held:
        columns = joined()
        yield columns, is_open(columns, first) | is_open(columns, tuple(c[-1] for c in columns[:keys]))
