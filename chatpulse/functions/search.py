"""Binary search as a column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than `value` in a sorted array of at most `max_size` elements."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    steps = [2**power for power in range(max_size.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)
