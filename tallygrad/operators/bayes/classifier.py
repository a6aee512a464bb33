"""Naive Bayes document classification using a count table.

A topic's score is its log prior plus, per known token, ln((n + a) / (N + a V)), where n is the
word's count in the topic, N the topic's token count, V the vocabulary size and a the smoothing
constant. That term equals ln(1 + n/a) - ln(N/a + V). The first part depends on the word and is
summed with a single join per topic group; the second only needs the number of known tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    size,
    struct,
    transform,
)

from tallygrad.functions.numeric import total
from tallygrad.functions.vectors import build_array, literal_array
from tallygrad.operators.bayes.counts import topic_totals, word_counts
from tallygrad.operators.labels import (
    LabelSet,
    iter_label_groups,
    pivot_labels,
    union_label_groups,
)
from tallygrad.operators.linear import sum_feature_weights
from tallygrad.plans.scratch import materialize
from tallygrad.plans.sums import sum_vectors

# Scores within this tolerance are tied; ties go to the first topic in byte order.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TopicGroup:
    """A batch of topics, their totals, and a table mapping every known word to its per-topic count array `n`."""

    topics: list[str]
    n_docs: Column
    n_tokens: Column
    words: DataFrame

    @classmethod
    def of(cls, totals: list[Row], counts: DataFrame) -> TopicGroup:
        topics = [row.topic for row in totals]
        n_docs, n_tokens = (
            literal_array((row[name] for row in totals), "bigint")
            for name in ("n_docs", "n_tokens")
        )
        return cls(
            topics,
            n_docs,
            n_tokens,
            materialize(
                pivot_labels(word_counts(counts), ["word"], "topic", "n", topics)
            ),
        )


@dataclass(frozen=True)
class TopicModel:
    """A count table prepared for scoring. Topics are grouped in byte order, and only the first group is cached."""

    counts: DataFrame
    n_topics: int
    n_docs: int
    vocabulary: int
    first_group: TopicGroup

    @classmethod
    def from_counts(cls, counts: DataFrame) -> TopicModel:
        """Build a model from a count table, summing rows with duplicate keys."""
        counts = materialize(counts)
        group = TopicGroup.of(next(iter_label_groups(topic_totals(counts))), counts)
        n_topics, n_docs = topic_totals(counts).agg(count("*"), total("n_docs")).first()
        return cls(counts, n_topics, n_docs, group.words.count(), group)

    def groups(self) -> Iterator[TopicGroup]:
        yield self.first_group
        for totals in islice(iter_label_groups(topic_totals(self.counts)), 1, None):
            yield TopicGroup.of(totals, self.counts)

    def scores(self, group: TopicGroup, evidence: Column, alpha: Column) -> Column:
        return topic_scores(
            evidence,
            col("n_known"),
            group.n_docs,
            group.n_tokens,
            lit(self.vocabulary),
            alpha,
        )

    def best_topics(self, score_group: Callable[[TopicGroup], DataFrame]) -> DataFrame:
        """Return each document's top `topic` and its `score`, both null if the model has no topics.

        `score_group` returns the documents with a `scores` array for one group. All other columns form the document key.
        """
        if self.n_topics == len(self.first_group.topics):
            candidates = _with_top_candidates(
                score_group(self.first_group), self.first_group.topics
            )
        else:
            candidates = union_label_groups(
                _with_top_candidates(score_group(group), group.topics)
                for group in self.groups()
            )
            candidates = candidates.groupBy(
                *candidates.drop("_highest", "_leaders").columns
            ).agg(
                F.max("_highest").alias("_highest"),
                flatten(collect_list("_leaders")).alias("_leaders"),
            )
        best = array_min(
            F.filter(
                "_leaders",
                lambda candidate: candidate["score"] >= col("_highest") - TIE_TOLERANCE,
            )
        )
        return (
            candidates.withColumn("_best", best)
            .select("*", "_best.*")
            .drop("_highest", "_leaders", "_best")
        )


def word_log_weights(n_topics: int, alpha: float) -> Column:
    """Compute ln(1 + n/a) for each topic from a word's count array `n`."""
    return build_array(n_topics, f"log1p(n[{{k}}] / {float(alpha)}D)")


def sum_word_log_weights(
    documents: DataFrame,
    words: DataFrame,
    log_weights: Column,
    width: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace `tokens` with `evidence`, the sum of `log_weights` over tokens in `words`, and their count `n_known`."""
    weights = words.select(
        *by,
        col("word").alias("feature"),
        array_append(log_weights, 1.0).alias("weights"),
    )
    sums = sum_feature_weights(
        documents.withColumnRenamed("tokens", "features"), weights, width + 1, by
    )
    output_cols = {
        "evidence": F.slice("weights", 1, width),
        "n_known": get("weights", width),
    }
    return sums.withColumns(output_cols).drop("weights")


def topic_scores(
    evidence: Column,
    n_known: Column,
    n_docs: Column,
    n_tokens: Column,
    vocab_size: Column,
    alpha: Column,
) -> Column:
    """Return the array of topic scores, omitting the ln(sum of n_docs) normalizer. Topics with no documents score null."""

    def score_topic(topic_evidence: Column, index: Column) -> Column:
        log_denominator = log(greatest(n_tokens[index] / alpha + vocab_size, lit(1.0)))
        return log(n_docs[index]) + topic_evidence - n_known * log_denominator

    return transform(evidence, score_topic)


def _with_top_candidates(scored: DataFrame, topics: list[str]) -> DataFrame:
    """Replace `scores` with the maximum, `_highest`, and `_leaders`: each distinct tied score with its first topic."""

    def to_candidate(score: Column) -> Column:
        topic = element_at(
            literal_array(topics, "string"), array_position("scores", score).cast("int")
        )
        return struct(topic.alias("topic"), score.alias("score"))

    ties = array_distinct(
        F.filter("scores", lambda score: score >= col("_highest") - TIE_TOLERANCE)
    )
    candidates = scored.withColumn("_highest", array_max("scores")).withColumn(
        "_leaders", transform(ties, to_candidate)
    )
    return candidates.drop("scores")


def classify(
    documents: DataFrame,
    model: TopicModel,
    alpha: float = 1.0,
    count_tokens: bool = False,
) -> DataFrame:
    """Replace each document's `tokens` with its most probable `topic` and that topic's `score`.

    If `count_tokens` is set, also add `n_tokens` and `n_unknown`, the number of out-of-vocabulary tokens.
    """
    if count_tokens:
        documents = documents.withColumn("n_tokens", size("tokens").cast("bigint"))

    def score_group(group: TopicGroup) -> DataFrame:
        sums = sum_word_log_weights(
            documents,
            group.words,
            word_log_weights(len(group.topics), alpha),
            len(group.topics),
        )
        return sums.withColumn(
            "scores", model.scores(group, col("evidence"), lit(alpha))
        ).drop("evidence")

    predictions = model.best_topics(score_group).withColumn(
        "score", col("score") - math.log(max(model.n_docs, 1))
    )
    if count_tokens:
        predictions = predictions.withColumn(
            "n_unknown", col("n_tokens") - col("n_known").cast("bigint")
        )
    return predictions.drop("n_known")


def score_one_vs_rest(
    examples: DataFrame, documents: DataFrame, topics: LabelSet
) -> DataFrame:
    """Return one row per document and topic, with the `log_odds` that the document has that topic.

    Each topic gets its own binary classifier, trained on the `examples` whose target `y` is 1 versus the rest.
    """
    width = len(topics)
    # Append a 1 to `y` to get overall counts alongside the per-topic ones, and a null word to count each example once.
    exploded_word = explode(array_append("tokens", None)).alias("word")
    occurrences = examples.select(array_append("y", 1).alias("n"), exploded_word)
    counts = materialize(sum_vectors(occurrences, ["word"], "n", width + 1))
    is_word = col("word").isNotNull()
    flagged_counts = counts.select(
        is_word.alias("is_word"), expr("array_append(n, 1L) AS n")
    )
    totals = dict(sum_vectors(flagged_counts, ["is_word"], "n", width + 2).collect())
    (*n_docs, _), (*n_tokens, vocab_size) = (
        totals.get(flag, [0] * (width + 2)) for flag in (False, True)
    )

    def compute_log_ratios(sums: list[int], smoothing: int) -> Column:
        *positives, overall = sums
        return literal_array(
            (
                math.log(n + smoothing) - math.log(overall - n + smoothing)
                for n in positives
            ),
            "double",
        )

    log_weights = build_array(
        width, f"log((n[{{k}}] + 1) / (n[{width}] - n[{{k}}] + 1))"
    )
    per_topic = arrays_zip(
        topics.as_array().alias("topic"),
        col("evidence").alias("_words"),
        compute_log_ratios(n_docs, 1).alias("_prior"),
        compute_log_ratios(n_tokens, max(vocab_size, 1)).alias("_per_token"),
    )
    log_odds = col("_prior") + col("_words") - col("n_known") * col("_per_token")
    return (
        sum_word_log_weights(documents, counts.filter(is_word), log_weights, width)
        .select("*", inline(per_topic))
        .select(*documents.drop("tokens").columns, "topic", log_odds.alias("log_odds"))
    )
