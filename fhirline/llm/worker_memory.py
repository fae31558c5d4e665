"""What a Python worker keeps between its tasks.

Spark runs many tasks in one worker process, so a model or the words seen before can stay open from task
to task. Only one such thing is kept at a time: opening another frees it, and hands the memory back to
the system, which allocators would otherwise hold for a worker that may wait idle from then on.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")
_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], Kept]) -> Kept:
    """What `make` returned for this name earlier in this worker; what other names keep is freed."""
    if name not in _kept:
        free()
        _kept[name] = make()
    return _kept[name]


def free() -> None:
    """Forget what earlier tasks kept in this worker."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in GNU's C library
    if trim:
        trim(0)
