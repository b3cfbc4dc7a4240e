"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= `value` by binary search. `sorted_array` must have at most `max_length` elements."""
    strides = lit(
        [1 << bit for bit in reversed(range(max(1, max_length).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
