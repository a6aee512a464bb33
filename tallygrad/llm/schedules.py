"""Source mixture weights, and schedules that average to those weights over training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, greatest, lit

from tallygrad.errors import SettingsError
from tallygrad.llm.curriculum import source_key
from tallygrad.llm.frames import materialize
from tallygrad.plans.ranks import with_position


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    sources = with_position(
        materialize(docs.select("source", source_key()).distinct()), [], ["source_key"]
    )
    cycle_index = (col("position") % len(weight_cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(weight_cycle)), cycle_index).alias("weight")
    )


def build_sharpening_schedule(weights: DataFrame, swing: float = 0.5) -> DataFrame:
    """Build a schedule from (source, weight) that starts shifted toward a uniform mix and ends equally shifted away.

    Averaged over training, each source keeps exactly its weight. `swing` is the interpolation factor toward
    the uniform mix, from 0 to 1. It is capped so that no final weight is negative.
    """
    if not 0 <= swing <= 1:
        raise SettingsError("the swing must lie between 0 and 1")
    min_weight, mean_weight = (
        value or 0.0 for value in weights.agg(F.min("weight"), avg("weight")).first()
    )
    if min_weight < mean_weight:
        swing = min(swing, min_weight / (mean_weight - min_weight))
    weight = col("weight")
    shift = swing * (mean_weight - col("weight"))
    return weights.select(
        "source",
        array(weight + shift, greatest(weight - shift, lit(0.0))).alias("weights"),
    )
