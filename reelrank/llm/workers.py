"""Memory of Python workers, which outlive their tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def return_memory() -> None:
    """Give memory that is free in this process back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in the GNU C library only
    if trim:
        trim(0)


def returns_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task function after which its worker returns memory.

    Spark keeps idle workers for the next task. Allocators keep what a task has freed, so without
    this each idle worker holds about as much as its largest task used, beside the JVM and the
    workers that run.
    """
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        return_memory()

    return run
