"""Binary search in sorted arrays, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_up_to(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``."""
    if not bounds:
        return F.when(value.isNull(), 0).otherwise(0)  # a plain literal could not be grouped by
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds).cast("array<bigint>")
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when((at + step <= len(bounds)) & (F.get(table, at + step - 1) <= value), at + step).otherwise(at),
    )
