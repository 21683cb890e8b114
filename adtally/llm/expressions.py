"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes, like this package, treat only the six ASCII whitespace characters as whitespace.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""
    top_bit = F.floor(F.log2(F.size(sorted_array) + 1)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), advance)
