"""Groups of rows that arrive sorted, read one after the other.

A group may be larger than memory: it is handed on in the batches in which it
arrives, and never put together here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """The rows with equal values of the ``keys`` (whole numbers, never null), which
    stand side by side: the values, and their rows in batches."""
    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
            changes = np.zeros(batch.num_rows - 1, bool)
            for column in columns:
                changes |= column[1:] != column[:-1]
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                yield tuple(int(column[a]) for column in columns), batch.slice(a, b - a)

    for values, group in groupby(pieces(), key=lambda piece: piece[0]):
        yield values, (piece for _, piece in group)
