"""What Python workers keep between tasks.

A worker serves one operator after another, and would hold the memos of all of
them. Large ones are marked as droppable; an operator that needs the memory
itself makes room as its task starts.
"""

from __future__ import annotations

import pyarrow as pa

_marked = []


def droppable(cached):
    """Mark a function under `lru_cache`, or another memo with `cache_clear`, as one whose results may be dropped between tasks."""
    _marked.append(cached)
    return cached


def make_room(*kept) -> None:
    """Drop what other operators have left in this worker, but for the memos `kept`; a task that still uses one keeps its own reference.

    Memory that Arrow holds for later batches goes back to the system too.
    """
    for cached in _marked:
        if not any(cached is k for k in kept):
            cached.cache_clear()
    pa.default_memory_pool().release_unused()
