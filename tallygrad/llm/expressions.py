"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

# A word is a run of characters delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise inline it into the lambdas in `func` and recompute it for every element.
    """
    return transform(array(value), func)[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to `stop` inclusive, or an empty array if `stop` is below 1."""
    return when(stop >= 1, sequence(lit(1), stop)).otherwise(array().cast("array<int>"))


def prefix_sums(numbers: Column) -> Column:
    """Return an array's inclusive prefix sums. Doubling the stride at each step costs O(n log n) instead of O(n^2)."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step - 1)
        return transform(
            sums,
            lambda total, i: when(i >= stride, total + get(sums, i - stride)).otherwise(
                total
            ),
        )

    def scan(values: Column) -> Column:
        n_steps = ceil(log2(size(values))).cast("int")
        return aggregate(sequence_from_one(n_steps), values, scan_step)

    return bind_once(numbers, scan)
