"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def giving_back(run: Run) -> Run:
    """``run``, which afterwards returns the memory that Arrow holds in reserve to the system.

    A worker lives on for later tasks, which may be of other jobs, and would
    keep as much as its largest batches ever took.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task
