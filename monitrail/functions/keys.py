"""Lexicographic comparison of sample keys ``(ts, sequence_number, signal_id)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_greater(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """``left > right`` compared element by element, like a tuple comparison.

    A NULL element on the right (a cursor saved without a sequence number, say) makes every left
    value with an equal prefix count as greater, so nothing at that instant is skipped.
    """
    left = [_c(c) for c in left]
    right = [_c(c) for c in right]
    cond = None
    for i in range(len(left) - 1, -1, -1):
        here = (left[i] > right[i]) | right[i].isNull()
        if cond is not None:
            here = (left[i] > right[i]) | (right[i].isNull()) | ((left[i] == right[i]) & cond)
        cond = here
    return cond


def key_not_greater(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """``left <= right`` for keys whose left side has no NULLs."""
    return ~key_greater(left, right)
