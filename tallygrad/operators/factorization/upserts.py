"""Upsert vector updates from training workers into a factor table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from tallygrad.functions.vectors import all_finite
from tallygrad.operators.factorization.matrix import explode_sides
from tallygrad.sources.quarantine import OK


def update_status(rank: int) -> Column:
    """Return a column that is `ok` for a valid update and the rejection reason otherwise."""
    return (
        when(col("vec").isNull(), "no_vector")
        .when(size("vec") != rank, "wrong_length")
        .when(~all_finite("vec"), "not_finite")
        .when(col("user_id").isNull() & col("movie_id").isNull(), "no_id")
        .otherwise(OK)
    )


def get_rejected_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Return the invalid updates that `merge_updates` skips, with a `reason` column."""
    return updates.withColumn("reason", update_status(rank)).filter(col("reason") != OK)


def merge_updates(factors: DataFrame, updates: DataFrame, rank: int) -> DataFrame:
    """Upsert `(update_id, round_no, user_id, movie_id, vec)` rows into a factor table.

    For each key, keep the row with the highest `round_no`, breaking ties by the highest `update_id`. The result
    retains both columns, so that a late or duplicate update cannot overwrite a newer one in a subsequent merge.
    `origin` indicates whether a vector was `kept`, `replaced` or `added` by this merge.
    """
    valid_updates = updates.filter(update_status(rank) == OK).select(
        explode_sides(), "vec", "round_no", "update_id"
    )
    existing = factors.drop("origin").withColumn("is_stored", lit(True))
    all_versions = existing.unionByName(
        valid_updates.filter(col("id").isNotNull()), allowMissingColumns=True
    )
    latest = all_versions.groupBy("side", "id").agg(
        F.max(struct("round_no", "update_id", "is_stored", "vec")).alias("winner"),
        F.max("is_stored").alias("was_stored"),
    )
    origin = (
        when(col("winner.is_stored"), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("added")
    )
    return latest.select(
        "side",
        "id",
        "winner.vec",
        "winner.round_no",
        "winner.update_id",
        origin.alias("origin"),
    )
