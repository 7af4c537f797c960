"""What Python workers hold between tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system; Arrow and the C library keep it for themselves otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def giving_back(compute: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over all batches of a task that returns its memory to the system at the end.

    Python workers live on for other tasks. Until then what they hold is missing
    from the memory of their machine, also while Spark sorts and joins without them.
    """

    @wraps(compute)
    def run(parts: Iterator) -> Iterator:
        yield from compute(parts)
        give_back()

    return run
