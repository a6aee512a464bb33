"""Evaluation metrics and model inspection for logistic regression.

*Predictions* have one row per example and label, with the target `y` and the `probability`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    min_by,
    struct,
    try_divide,
)

from tallygrad.functions.hashing import word_bucket
from tallygrad.functions.numeric import log_loss, total
from tallygrad.operators.corpus import word_totals
from tallygrad.operators.labels import LabelSet
from tallygrad.plans.ranks import top_k, with_running_totals


def _pad_missing_labels(df: DataFrame, labels: LabelSet) -> DataFrame:
    """Add a row of nulls per label so that every label appears when grouping by label."""
    labels_df = df.sparkSession.range(1).select(
        explode(labels.as_array()).alias("label")
    )
    return df.unionByName(labels_df, allowMissingColumns=True)


def compute_confusion_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix at threshold 0.5, accuracy and mean log loss per label."""
    actual = col("y") == 1
    predicted = col("probability") > 0.5
    return predictions.groupBy("label").agg(
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
        avg((predicted == actual).cast("double")).alias("accuracy"),
        avg(log_loss(col("y"), col("probability"))).alias("log_loss"),
    )


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed positive rate per label and probability bin."""
    bin_no = floor(n_bins * col("probability")).cast("int").alias("bin_no")
    return predictions.groupBy("label", bin_no).agg(
        count("*").alias("n_examples"),
        avg("probability").alias("mean_probability"),
        avg("y").alias("positive_rate"),
    )


def _threshold_curve(predictions: DataFrame) -> DataFrame:
    """Count positives and negatives per label: at each distinct probability, at or above it, and in total."""
    counts = predictions.groupBy("label", "probability").agg(
        count_if(col("y") == 1).alias("positives"),
        count_if(col("y") == 0).alias("negatives"),
    )
    return with_running_totals(
        counts, ["label"], [desc("probability")], ["positives", "negatives"]
    )


def compute_roc_auc(predictions: DataFrame, labels: LabelSet) -> DataFrame:
    """Compute exact ROC AUC per label: the fraction of correctly ranked positive-negative pairs, ties counting half."""
    negatives_below = (
        col("total_negatives") - col("running_negatives") + col("negatives") / 2
    )
    sums = (
        _pad_missing_labels(_threshold_curve(predictions), labels)
        .groupBy("label")
        .agg(
            total("positives").alias("n_positive"),
            total("negatives").alias("n_negative"),
            F.sum(col("positives") * negatives_below).alias("auc"),
        )
    )
    return sums.withColumn(
        "auc", try_divide("auc", col("n_positive").cast("double") * col("n_negative"))
    )


def find_best_thresholds(predictions: DataFrame) -> DataFrame:
    """Find the threshold that maximizes F1 for each label with positives. Ties go to the higher threshold."""
    candidates = _threshold_curve(predictions).filter(col("total_positives") > 0)
    n_predicted = col("running_positives") + col("running_negatives")
    f1_scores = candidates.select(
        "label",
        col("probability").alias("threshold"),
        n_predicted.alias("n_predicted"),
        col("running_positives").alias("n_correct"),
        (2 * col("running_positives") / (n_predicted + col("total_positives"))).alias(
            "f1"
        ),
    )
    return top_k(f1_scores, ["label"], [desc("f1"), desc("threshold")], 1).drop("place")


def top_scoring_negatives(predictions: DataFrame, example_id: str, k: int) -> DataFrame:
    """Return the `k` negative examples with the highest predicted probability per label."""
    negatives = predictions.filter(col("y") == 0).select(
        "label", example_id, "probability"
    )
    top_negatives = top_k(negatives, ["label"], [desc("probability"), example_id], k)
    return top_negatives.select("label", "place", example_id, "probability")


def compare_decisions(
    decisions: DataFrame, first_col: str, second_col: str, labels: LabelSet
) -> DataFrame:
    """Count, per label, how often both, only one or neither of two boolean columns matches `y`."""
    first_correct, second_correct = (
        col(name) == (col("y") == 1) for name in (first_col, second_col)
    )
    return (
        _pad_missing_labels(decisions, labels)
        .groupBy("label")
        .agg(
            count_if(first_correct & second_correct).alias("both_right"),
            count_if(first_correct & ~second_correct).alias(f"only_{first_col}_right"),
            count_if(~first_correct & second_correct).alias(f"only_{second_col}_right"),
            count_if(~first_correct & ~second_correct).alias("both_wrong"),
        )
    )


def top_weighted_words(
    weights: DataFrame, documents: DataFrame, n_buckets: int, k: int
) -> DataFrame:
    """Return the top `k` buckets by absolute weight per label, with each bucket's most frequent word.

    Only buckets that occur in `documents` are considered.
    """
    buckets = (
        word_totals(documents)
        .groupBy(word_bucket("word", n_buckets).alias("bucket_no"))
        .agg(
            min_by("word", struct(-col("n"), "word")).alias("top_word"),
            count("*").alias("n_words"),
        )
    )
    top_weights = top_k(
        weights.join(buckets, "bucket_no"),
        ["label"],
        [F.abs("weight").desc(), "bucket_no"],
        k,
    )
    return top_weights.select(
        "label", "place", "bucket_no", "weight", "top_word", "n_words"
    )
