"""Cutting an ordered table into consecutive buckets at stored bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounds_below(bounds: Sequence[Sequence[int]], *key: Column) -> Column:
    """How many of the sorted ``bounds`` are smaller than ``key``; a null counts as the smallest value.

    Bounds and key are compared part by part.  Bounds are arrays and are searched
    by halves, so the expression stays small however many there are.
    """
    if not bounds:
        return F.lit(0)
    # Written as text and parsed when the query is planned: one literal instead of one for each bound.
    parts = [F.from_json(F.lit(str([b[i] for b in bounds])), "array<bigint>") for i in range(len(key))]
    values = [F.coalesce(k.cast("bigint"), F.lit(-(1 << 63))) for k in key]

    def smaller(at: Column) -> Column:
        found = F.lit(False)
        for part, value in reversed(list(zip(parts, values))):
            bound = F.get(part, at)
            found = (bound < value) | ((bound == value) & found)
        return found

    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when((n + step <= len(bounds)) & smaller(n + step - 1), n + step).otherwise(n))
