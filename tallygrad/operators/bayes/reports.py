"""Reports on a count table: summaries, probabilities, discriminative words and vocabulary pruning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log, try_divide

from tallygrad.functions.numeric import total
from tallygrad.operators.bayes.counts import count_for_kind, topic_totals, word_counts
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.ranks import top_k
from tallygrad.plans.scratch import materialize
from tallygrad.sources.count_files import CORPUS, DOCS, TOKENS, WORD

UNSEEN_WORD = "*"
POOLED_WORD = "<other>"


def topic_summary(counts: DataFrame) -> DataFrame:
    """Return each topic's document, token and distinct word counts, its prior, and the corpus size."""
    totals = materialize(
        counts.groupBy("topic").agg(
            total(count_for_kind(DOCS)).alias("n_docs"),
            total(count_for_kind(TOKENS)).alias("n_tokens"),
            count(count_for_kind(WORD)).alias("n_words"),
            total(count_for_kind(CORPUS)).alias("n_corpus"),
        )
    )
    n_corpus, n_topic_assignments = totals.agg(
        total("n_corpus"), total("n_docs")
    ).first()
    return totals.filter(col("topic").isNotNull()).withColumns(
        {
            "n_corpus": lit(n_corpus).cast("bigint"),
            "prior": try_divide("n_docs", lit(n_topic_assignments)),
        }
    )


def word_probabilities(counts: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Return `(topic, word, n, log_prob)` with additive smoothing.

    Only words observed in a topic get their own row; the topic's `*` row applies to each unseen word.
    """
    counts = materialize(counts)
    words = word_counts(counts)
    totals = materialize(topic_totals(counts))
    vocab_size = words.select("word").distinct().count()
    unseen = totals.select("topic", lit(UNSEEN_WORD).alias("word"), lit(0).alias("n"))
    probability = try_divide(col("n") + alpha, col("n_tokens") + alpha * vocab_size)
    rows = lookup_join(words.unionByName(unseen), totals, ["topic"], "word")
    return rows.select("topic", "word", "n", log(probability).alias("log_prob"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """Return each topic's top `k` words, ranked by their count in the topic relative to all other topics."""
    # Aggregated counts have at most one row per word and topic, so frequent words do not skew this window.
    n_other = F.sum("n").over(Window.partitionBy("word")) - col("n")
    words = word_counts(counts).withColumn("n_other", n_other)
    words = words.withColumn("ratio", (col("n") + 1) / (col("n_other") + 1))
    ranked = top_k(words, ["topic"], [desc("ratio"), desc("n"), "word"], k)
    return ranked.select("topic", "place", "word", "n", "n_other", "ratio")


def prune_vocabulary(counts: DataFrame, n_words: int) -> DataFrame:
    """Return `(topic, word, n)` for the `n_words` most frequent words, aggregating the rest into `<other>`."""
    words = materialize(word_counts(counts))
    most_frequent = (
        words.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "word")
        .limit(n_words)
    )
    vocabulary = materialize(
        most_frequent.select("word", col("word").alias("kept_word"))
    )
    return (
        lookup_join(words, vocabulary, ["word"], "topic", "left")
        .groupBy("topic", coalesce("kept_word", lit(POOLED_WORD)).alias("word"))
        .agg(F.sum("n").alias("n"))
    )
