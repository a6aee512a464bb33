"""Numeric column expressions shared by the training algorithms."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    unix_micros,
    when,
)

# Margins are clipped to this magnitude, so a probability is never exactly 0 or 1.
MARGIN_LIMIT = 20.0

_MICROS_PER_DAY = 86_400_000_000


def sigmoid(margin: Column | str) -> Column:
    """Clip the margin and convert it to a probability with the logistic function."""
    clipped = greatest(lit(-MARGIN_LIMIT), least(lit(MARGIN_LIMIT), margin))
    return 1 / (1 + exp(-clipped))


def log_loss(y: Column, probability: Column) -> Column:
    """Return the negative log-likelihood of the 0/1 target `y`."""
    return -log(when(y == 1, probability).otherwise(1 - probability))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(F.round(midnight_micros / _MICROS_PER_DAY).cast("int"))
