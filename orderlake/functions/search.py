"""Binary search over sorted literal arrays, for bucketing values without a join."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integers(values: Iterable[int]) -> Column:
    """Build a constant BIGINT array. Unlike ``lit``, this stays fast for many thousands of elements."""
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), "ARRAY<BIGINT>")


def bucket_index(value: Column, boundaries: Column) -> Column:
    """Count the ascending ``boundaries`` that are <= ``value`` using binary search. A null value returns 0."""
    bit_positions = F.sequence(
        F.floor(F.log2(F.greatest(F.size(boundaries), F.lit(1)))).cast("INT"), F.lit(0)
    )

    def search_step(index: Column, bit_position: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit_position)
        return F.when(F.get(boundaries, next_index - 1) <= value, next_index).otherwise(
            index
        )

    return F.aggregate(bit_positions, F.lit(0), search_step)
