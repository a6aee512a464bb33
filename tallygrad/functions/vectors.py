"""Arithmetic on `array<double>` columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

# Expressions on short vectors are unrolled so they stay in whole-stage codegen. Longer ones
# would exceed the JVM's method size limit for compilation, so they use higher-order functions.
MAX_UNROLLED_SIZE = 16


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two array columns of `size` elements."""
    if 0 < size <= MAX_UNROLLED_SIZE:
        return expr(" + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(size)))
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    )


def build_array(size: int, element: str) -> Column:
    """Build an array from the SQL expression template `element`, where `{k}` is the zero-based index."""
    if 0 < size <= MAX_UNROLLED_SIZE:
        return expr(f"array({', '.join(element.format(k=k) for k in range(size))})")
    return expr(
        f"transform(array_repeat(0, {size}), (_, _k) -> {element.format(k='_k')})"
    )


def all_finite(vector: str) -> Column:
    """Return false if the array column is null or empty, or contains a null, NaN or infinite value."""
    # `array_contains` returns null instead of false when the array contains a null.
    checks = (
        f"NOT array_contains({vector}, double('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    return expr(f"nvl(array_size({vector}) > 0 AND {' AND '.join(checks)}, false)")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Passing it as JSON takes one JVM call, whereas `lit` takes several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
