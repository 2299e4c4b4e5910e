"""Working through Arrow batches in small parts.

Spark hands thousands of rows at once to a Python worker.  What is made of them, such as the
words of every post, can take many times their room; made and given back part by part, it
does not add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

ROWS_AT_ONCE = 100

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)


def in_parts(batches: Iterator[Batch], rows: int = ROWS_AT_ONCE) -> Iterator[Batch]:
    """The batches' rows in order, at most ``rows`` at a time, without copying them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
