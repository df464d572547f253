"""Finding the newest of files or folders that are numbered without gaps."""

from __future__ import annotations

from collections.abc import Callable


def newest(exists: Callable[[int], bool]) -> int | None:
    """The largest n for which 0 to n exist, found by doubling and halving instead of listing them all."""
    if not exists(0):
        return None
    above = 1
    while exists(above):
        above *= 2
    below = above // 2
    while above - below > 1:
        middle = (below + above) // 2
        below, above = (middle, above) if exists(middle) else (below, middle)
    return below
