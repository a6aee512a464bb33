"""Per-pass and per-step learning rate schedules."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, when

from tallygrad.functions.vectors import literal_array
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.plans.ranks import with_position

_NEGLIGIBLE_RATE = 1e-300


@dataclass(frozen=True)
class ConstantRateSchedule:
    """A constant learning rate for one pass, with weight decay applied once per example."""

    rate: float
    ticks_per_label = False

    def rates(
        self, last_rate: float, step_nos: np.ndarray, shard_size: int
    ) -> np.ndarray:
        """Return the learning rates for a shard's next steps."""
        return np.full(len(step_nos), self.rate)


@dataclass(frozen=True)
class LegacyRateSchedule:
    """The legacy schedule, used to reproduce legacy models by retraining from scratch.

    The rate is divided by the squared pass number at every example rather than once per pass, each
    pass starts one example early, and weights decay once per example and label. A shard contains all
    its passes concatenated, each with `pass_size` examples. By default it is a single pass.
    """

    rate: float
    pass_size: int | None = None
    ticks_per_label = True

    def rates(
        self, last_rate: float, step_nos: np.ndarray, shard_size: int
    ) -> np.ndarray:
        """Return the learning rates for a shard's next steps."""
        return np.divide.accumulate(
            np.append(
                last_rate, (1.0 + step_nos // (self.pass_size or shard_size)) ** 2
            )
        )[1:]


Schedule = ConstantRateSchedule | LegacyRateSchedule


def build_constant_rate_schedules(
    settings: RegressionSettings,
) -> list[ConstantRateSchedule]:
    """Build one constant-rate schedule per pass."""
    return [
        ConstantRateSchedule(settings.rate_in_pass(pass_no))
        for pass_no in range(1, settings.passes + 1)
    ]


def rate_schedule(
    examples: DataFrame, order: str, settings: RegressionSettings
) -> DataFrame:
    """Return `step_no` (within the file), `rate` and `legacy_rate` for each example and pass."""
    steps = with_position(examples.select("file_name", order), ["file_name"], [order])
    steps = steps.withColumn("pass_no", explode(sequence(lit(1), lit(settings.passes))))
    size = col("group_size")
    step_no = (col("pass_no") - 1) * size + col("position") + 1

    # Before legacy pass t the rate has been divided by (t - 1)! ^ (2 * size). Each step then divides it by t^2.
    prev_passes = floor(step_no / size).cast("int")
    factorials = literal_array(
        (math.prod(range(1, n + 1), start=1.0) for n in range(settings.passes + 1)),
        "double",
    )
    legacy = (
        settings.rate
        * F.pow(factorials[prev_passes], -2 * size)
        * F.pow(prev_passes + 1, -2 * (step_no % size + 1))
    )
    return steps.select(
        order,
        "pass_no",
        "file_name",
        step_no.alias("step_no"),
        (settings.rate / F.pow("pass_no", 2)).alias("rate"),
        when(legacy >= _NEGLIGIBLE_RATE, legacy).otherwise(0.0).alias("legacy_rate"),
    )
