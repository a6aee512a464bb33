"""Preprocess documents with a `label_field` and a `body` into tokens, topics, targets and hashed features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from tallygrad.functions.hashing import word_bucket, word_hash
from tallygrad.functions.numeric import total
from tallygrad.functions.text import TOPIC_PATTERN, split_label_field, tokens, topics
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.labels import LabelSet
from tallygrad.sources.labeled_text import parse_labeled_lines
from tallygrad.sources.quarantine import filter_accepted


def tokenize(documents: DataFrame) -> DataFrame:
    """Replace `body` with its `tokens`."""
    return documents.withColumn("tokens", tokens("body")).drop("body")


def match_topics(documents: DataFrame, pattern: str = TOPIC_PATTERN) -> DataFrame:
    """Replace `label_field` with its `topics`, preserving duplicates."""
    return documents.withColumn("topics", topics("label_field", pattern)).drop(
        "label_field"
    )


def encode_targets(
    documents: DataFrame, labels_col: str, labels: LabelSet
) -> DataFrame:
    """Replace the array column `labels_col` with `y`, its multi-hot encoding over `labels`."""
    multi_hot = transform(
        labels.as_array(), lambda label: array_contains(labels_col, label).cast("int")
    )
    return documents.withColumn("y", multi_hot).drop(labels_col)


def parse_example_lines(lines: DataFrame, labels: LabelSet) -> DataFrame:
    """Parse training lines whose labels are a comma-separated list, and add the targets `y`.

    A line with any label outside `labels` gets the status `unknown_label`, with the offending
    values in `unknown_labels`. A line with no labels is a negative example for every label.
    """
    parsed = (
        parse_labeled_lines(lines)
        .withColumn("listed", split_label_field("label_field"))
        .drop("label_field")
    )
    parsed = parsed.withColumn(
        "unknown_labels", array_except("listed", labels.as_array())
    )
    status = when(array_size("unknown_labels") > 0, "unknown_label").otherwise(
        col("status")
    )
    return encode_targets(parsed.withColumn("status", status), "listed", labels)


def parse_labeled_examples(lines: DataFrame, labels: LabelSet) -> DataFrame:
    """Return the valid training lines, with `y` and `tokens` in place of `raw_line`."""
    return tokenize(filter_accepted(parse_example_lines(lines, labels)))


def word_totals(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each word in the documents' `tokens`, as `(word, n)`."""
    words = documents.select(explode_outer("tokens").alias("word")).filter(
        col("word").isNotNull()
    )
    return words.groupBy("word").agg(count("*").alias("n"))


def with_buckets(documents: DataFrame, n_buckets: int) -> DataFrame:
    """Replace `tokens` with `features`, the hash bucket of each token."""
    buckets = transform("tokens", lambda word: word_bucket(word, n_buckets))
    return documents.withColumn("features", buckets).drop("tokens")


def hash_features(
    documents: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Return each document's term frequency per hash bucket, as `(keys, bucket_no, tf)`.

    Counts come from run-length encoding each document's sorted buckets, which avoids a shuffle.
    """
    run_ends = "array_compact(transform(features, (bucket, at) -> if(bucket = get(features, at + 1), null, at + 1)))"
    return (
        with_buckets(documents, n_buckets)
        .withColumn("features", sort_array("features"))
        .withColumn("run_ends", expr(run_ends))
        .select(
            *keys,
            "features",
            "run_ends",
            posexplode_outer("run_ends").alias("run_no", "run_end")
        )
        .filter(col("run_end").isNotNull())
        .selectExpr(
            *keys,
            "features[run_end - 1] AS bucket_no",
            "run_end - nvl(get(run_ends, run_no - 1), 0L) AS tf"
        )
    )


def collision_report(documents: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Report how many words and tokens would have hash collisions, with one row per bucket count in `sizes`."""
    words = word_totals(documents).select(word_hash("word").alias("hash"), "n")
    buckets = (
        words.withColumn("n_buckets", explode(literal_array(sizes, "int")))
        .groupBy("n_buckets", col("hash") % col("n_buckets"))
        .agg(count("*").alias("words"), F.sum("n").alias("tokens"))
        .select("n_buckets", "words", "tokens")
    )
    default_rows = documents.sparkSession.range(1).select(
        explode(literal_array(sizes, "int")).alias("n_buckets")
    )
    has_collision = col("words") > 1
    return (
        buckets.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("n_buckets")
        .agg(
            total("words").alias("n_words"),
            count("words").alias("buckets_used"),
            total(when(has_collision, col("words"))).alias("colliding_words"),
            total(when(has_collision, col("tokens"))).alias("colliding_tokens"),
            coalesce(F.max("words"), lit(0)).alias("fullest_bucket"),
        )
    )
