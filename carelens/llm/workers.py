"""Care for the Python workers that Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes

import pyarrow


def free_memory() -> None:
    """Give back the memory that Arrow and the C library keep for later use.

    To be called at the end of a task that held large texts, so that idle workers stay small.
    """
    pyarrow.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # only some C libraries have it
        trim(0)
