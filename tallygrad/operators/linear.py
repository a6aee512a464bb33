"""Sparse-dense matrix multiplication shared by both text classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode_outer, xxhash64

from tallygrad.plans.joins import get_broadcast_threshold, fits_broadcast, salted_join
from tallygrad.plans.scratch import materialize
from tallygrad.plans.sums import sum_vectors

_SAMPLE_FRACTION = 0.01


def sum_feature_weights(
    documents: DataFrame, weights: DataFrame, width: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the weight vectors of each document's features, once per occurrence.

    `documents` has an array column `features`; its other columns identify the document and are preserved.
    `weights` has one row per `feature` (and `extra_keys` columns) with an array `weights` of `width`
    numbers, and should be materialized. The sum is returned as `weights`. Unmatched features
    contribute zero.

    A small weight table is broadcast, so documents are aggregated map-side and one row per document
    is shuffled. For a large table, only the most frequent features are broadcast. They account for
    most of any text, so only occurrences of rare features need a shuffle join. If even the frequent
    features exceed the broadcast threshold, a salted join is used.
    """
    id_cols = [name for name in documents.columns if name != "features"]
    join_keys = [*extra_keys, "feature"]
    occurrences = _explode_features(documents)
    if fits_broadcast(weights.select(*join_keys), more_bytes_per_row=8 * width):
        return sum_vectors(
            occurrences.join(broadcast(weights), join_keys, "left"),
            id_cols,
            "weights",
            width,
        )

    frequent_df = materialize(
        _frequent_features(documents, join_keys, width).join(weights, join_keys, "left")
    )
    if fits_broadcast(frequent_df):
        rare_df = occurrences.filter(col("feature").isNotNull()).join(
            broadcast(frequent_df.select(*join_keys)), join_keys, "anti"
        )
        joined_df = occurrences.join(
            broadcast(frequent_df), join_keys, "left"
        ).unionByName(rare_df.join(weights.hint("merge"), join_keys))
    else:
        joined_df = salted_join(
            occurrences.withColumn("_document", xxhash64(*id_cols)),
            weights,
            join_keys,
            "_document",
            "left",
        )
    return sum_vectors(joined_df, id_cols, "weights", width)


def _explode_features(documents: DataFrame) -> DataFrame:
    return documents.withColumn("feature", explode_outer("features")).drop("features")


def _frequent_features(
    documents: DataFrame, join_keys: Sequence[str], width: int
) -> DataFrame:
    """Return the most frequent features in a sample, limited to about half of the broadcast threshold."""
    n_features = max(get_broadcast_threshold(documents.sparkSession), 0) // (
        2 * (64 + 8 * width)
    )
    counts = (
        _explode_features(documents.sample(_SAMPLE_FRACTION, seed=0))
        .groupBy(*join_keys)
        .count()
    )
    return counts.orderBy(desc("count"), *join_keys).limit(n_features).drop("count")
