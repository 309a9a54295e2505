"""Vector operations on array columns. Indices are zero-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Return the sum of the array elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def argmax(values: Column) -> Column:
    """Return the index of the maximum element, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def one_hot_encode(label: Column, num_classes: int) -> Column:
    """One-hot encode a class label, returning null if it is outside 0 to `num_classes` - 1."""
    indicators = F.array(
        *((label == index).cast("float") for index in range(num_classes))
    )
    return F.when(label.between(0, num_classes - 1), indicators)


def count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements less than `bound` in an ascending array using binary search."""
    top_bit = F.floor(F.log2(F.greatest(F.size(sorted_values), F.lit(1)) + 0.5)).cast(
        "int"
    )

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, candidate - 1) < bound, candidate).otherwise(
            acc
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step)


def sorted_quantile(sorted_values: Column, probability: float) -> Column:
    """Return a quantile of an ascending array, interpolating linearly between adjacent elements."""
    index = (F.size(sorted_values) - 1) * float(probability)
    low, high = (
        F.get(sorted_values, round_func(index).cast("int"))
        for round_func in (F.floor, F.ceil)
    )
    return F.when(low == high, low).otherwise((1 - index % 1) * low + index % 1 * high)
