"""Updates to a stored weight table, using joins and aggregations that scale to any model size.

Regularization is lazy: `last_step` records the step up to which a weight has been decayed,
and pending decay is applied the next time its bucket occurs in a document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    explode_outer,
    inline,
    lit,
    row_number,
    try_divide,
    when,
    zip_with,
)

from tallygrad.functions.hashing import word_bucket
from tallygrad.functions.numeric import sigmoid
from tallygrad.operators.corpus import with_buckets
from tallygrad.operators.labels import LabelSet
from tallygrad.operators.logistic.scoring import RegressionScorer
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.scratch import materialize
from tallygrad.plans.sums import sum_vectors


def latest_step(weights: DataFrame) -> int:
    """Return the maximum `last_step`, or 0 for an empty model."""
    return weights.agg(F.max("last_step")).first()[0] or 0


def _decay_to_step(
    weights: DataFrame, step: Column, settings: RegressionSettings
) -> DataFrame:
    decayed = col("weight") * F.pow(settings.decay(), step - col("last_step"))
    return weights.select(
        "label",
        "bucket_no",
        decayed.alias("weight"),
        step.cast("bigint").alias("last_step"),
    )


def apply_pending_decay(weights: DataFrame, settings: RegressionSettings) -> DataFrame:
    """Decay every weight up to the model's latest step."""
    return _decay_to_step(weights, lit(latest_step(weights)), settings)


def decay_active_weights(
    weights: DataFrame, documents: DataFrame, settings: RegressionSettings
) -> DataFrame:
    """Decay each weight up to the last step at which its bucket occurs in a document.

    Each batch of documents is one step, in ascending `batch_no` order after the model's latest step.
    """
    # The unpartitioned window only processes one row per batch.
    step = latest_step(weights) + row_number().over(Window.orderBy("batch_no")).cast(
        "bigint"
    )
    steps = materialize(
        documents.select("batch_no").distinct().withColumn("step", step)
    )
    last_seen = F.max("batch_no").alias("batch_no")
    words = (
        documents.select("batch_no", explode_outer("tokens").alias("word"))
        .groupBy("word")
        .agg(last_seen)
    )
    buckets = (
        words.dropna()
        .groupBy(word_bucket("word", settings.n_buckets).alias("bucket_no"))
        .agg(last_seen)
    )
    weights_with_step = weights.join(
        lookup_join(buckets, steps, ["batch_no"], "bucket_no"), "bucket_no", "left"
    )
    return _decay_to_step(weights_with_step, coalesce("step", "last_step"), settings)


def minibatch_step(
    weights: DataFrame,
    examples: DataFrame,
    example_id: str,
    labels: LabelSet,
    settings: RegressionSettings,
) -> DataFrame:
    """Apply one descent step using the mean gradient of `examples`. Buckets not in the batch are unchanged."""
    step = lit(latest_step(weights) + 1).cast("bigint")
    hashed = materialize(
        with_buckets(examples.select(example_id, "y", "tokens"), settings.n_buckets)
    )
    scorer = RegressionScorer(
        _decay_to_step(weights, step, settings), labels, settings.n_buckets
    )
    margins = scorer.bucket_margins(hashed.drop("y"))
    errors = hashed.join(margins, example_id).select(
        "features",
        zip_with("y", "margins", lambda y, margin: y - sigmoid(margin)).alias("error"),
    )
    token_errors = errors.select(explode("features").alias("bucket_no"), "error")
    sums = sum_vectors(token_errors, ["bucket_no"], "error", len(labels))
    label_errors = sums.select(
        "bucket_no", inline(arrays_zip(labels.as_array().alias("label"), "error"))
    )

    decayed = coalesce(
        col("weight") * F.pow(settings.decay(), step - col("last_step")), lit(0.0)
    )
    updated = decayed + settings.rate * try_divide("error", lit(hashed.count()))
    return weights.join(label_errors, ["label", "bucket_no"], "full").select(
        "label",
        "bucket_no",
        coalesce(updated, "weight").alias("weight"),
        when(col("error").isNull(), col("last_step"))
        .otherwise(step)
        .alias("last_step"),
    )
