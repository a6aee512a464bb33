"""Training, merging and auditing count tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from tallygrad.functions.numeric import total
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.scratch import materialize, create_small_df
from tallygrad.sources.count_files import CORPUS, DOCS, TOKENS, WORD

COUNT_KEYS = ("kind", "topic", "word")

# Sentinels appended to a document's tokens to compute the totals. Real tokens never contain `#`.
_DOCS_MARK, _TOKENS_MARK = "#docs", "#tokens"


def count_for_kind(kind: str) -> Column:
    """Return `n` for rows of the given kind, otherwise null."""
    return when(col("kind") == kind, col("n"))


def train_counts(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all four count kinds in one scan and one shuffle, with one model per value of `by`.

    A document is counted in full for each entry in its `topics`. Without `by`, the corpus count
    is emitted even for empty input.
    """
    # The extra null topic counts each document once toward the corpus total.
    per_topic = documents.select(
        *by, "tokens", explode(array_append("topics", lit(None))).alias("topic")
    )
    tokens_with_sentinels = when(col("topic").isNull(), lit([_DOCS_MARK])).otherwise(
        concat("tokens", lit([_TOKENS_MARK, _DOCS_MARK]))
    )
    # The tokens sentinel directly follows the last token, so its position equals the token count.
    terms = per_topic.select(
        *by, "topic", posexplode(tokens_with_sentinels).alias("position", "term")
    )
    n = when(col("term") == _TOKENS_MARK, col("position")).otherwise(1)
    terms = terms.select(*by, "topic", "term", n.alias("n"))
    if not by:
        default_row = documents.sparkSession.range(1, numPartitions=1).select(
            lit(None), lit(_DOCS_MARK), lit(0)
        )
        terms = terms.union(default_row)

    term = col("term")
    kind = (
        when(col("topic").isNull(), CORPUS)
        .when(term == _DOCS_MARK, DOCS)
        .when(term == _TOKENS_MARK, TOKENS)
    )
    return (
        terms.groupBy(*by, "topic", "term")
        .agg(F.sum("n").alias("n"))
        .withColumn("kind", kind.otherwise(WORD))
        .select(
            *by, "kind", "topic", when(col("kind") == WORD, term).alias("word"), "n"
        )
    )


def empty_counts(spark: SparkSession) -> DataFrame:
    """Return the count table of an empty corpus."""
    return create_small_df(
        spark,
        [(CORPUS, None, None, 0)],
        "kind string, topic string, word string, n bigint",
    )


def word_counts(counts: DataFrame) -> DataFrame:
    """Return the word rows of a count table as `(topic, word, n)`."""
    return counts.filter(col("kind") == WORD).drop("kind")


def topic_totals(counts: DataFrame) -> DataFrame:
    """Pivot the per-topic totals of a count table into `(topic, n_docs, n_tokens)`."""
    return (
        counts.filter(col("kind").isin(DOCS, TOKENS))
        .groupBy("topic")
        .agg(
            total(count_for_kind(DOCS)).alias("n_docs"),
            total(count_for_kind(TOKENS)).alias("n_tokens"),
        )
    )


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep positive counts for topics that have both documents and tokens; a corrupt model may lack either."""
    counts = materialize(counts.filter(col("n") > 0))
    valid_topics = materialize(
        topic_totals(counts).filter("n_docs > 0 AND n_tokens > 0").select("topic")
    )
    return lookup_join(counts, valid_topics, ["topic"], "word")


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Sum count tables by key. Equivalent to training on all of their documents together."""
    rows = reduce(DataFrame.union, (table.select(*COUNT_KEYS, "n") for table in tables))
    return rows.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def merge_runs(lines: DataFrame) -> DataFrame:
    """Sum count lines across runs and add `n_runs`, the number of runs containing each key."""
    return lines.groupBy(*COUNT_KEYS).agg(
        F.sum("n").alias("n"), count_distinct("run_name").alias("n_runs")
    )


def add_counts(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge like `merge_counts`, also returning `n_before` and `n_added` (null where that input lacks the key)."""
    existing_rows = existing.select(*COUNT_KEYS, "n", col("n").alias("n_before"))
    delta_rows = delta.select(*COUNT_KEYS, "n", col("n").alias("n_added"))
    return (
        existing_rows.unionByName(delta_rows, allowMissingColumns=True)
        .groupBy(*COUNT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_before", "n_added")))
    )


def audit_runs(lines: DataFrame) -> DataFrame:
    """Check per run and topic that totals exist, word counts sum to the token total and no key is duplicated."""
    per_key = (
        lines.filter(col("kind") != CORPUS)
        .groupBy("run_name", *COUNT_KEYS)
        .agg(F.sum("n").alias("n"), count("*").alias("n_lines"))
    )
    audit = per_key.groupBy("run_name", "topic").agg(
        F.sum(count_for_kind(DOCS)).alias("n_docs"),
        F.sum(count_for_kind(TOKENS)).alias("n_tokens"),
        total(count_for_kind(WORD)).alias("word_sum"),
        count_if(col("n_lines") > 1).alias("n_repeated_keys"),
    )
    totals_match = col("n_tokens").eqNullSafe(col("word_sum"))
    return audit.withColumn(
        "sound",
        col("n_docs").isNotNull() & totals_match & (col("n_repeated_keys") == 0),
    )
