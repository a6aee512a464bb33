"""Self-training: assign topics to unlabeled documents by iteratively retraining on pseudo-labels."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, size

from tallygrad.operators.bayes.classifier import TopicModel, classify
from tallygrad.operators.bayes.counts import train_counts
from tallygrad.operators.corpus import word_totals
from tallygrad.plans.scratch import materialize
from tallygrad.sources.count_files import WORD


def self_train(documents: DataFrame, id_col: str, iterations: int) -> DataFrame:
    """Return the final iteration's `(id_col, topic, score)` predictions for the unlabeled documents.

    The first iteration trains on the labeled documents. Each later one adds the unlabeled
    documents, using the previous predictions as labels. Labeled documents are counted only once,
    and only counts for words that occur in unlabeled documents are carried across iterations.
    """
    has_topics = size("topics") > 0
    unlabeled = materialize(documents.filter(~has_topics).select(id_col, "tokens"))
    unlabeled_vocab = word_totals(unlabeled).select("word", lit(True).alias("needed"))
    labeled_counts = materialize(
        train_counts(documents.filter(has_topics)).join(unlabeled_vocab, "word", "left")
    )
    is_unused_word = (col("kind") == WORD) & col("needed").isNull()
    n_unused_words = (
        labeled_counts.filter(is_unused_word).select("word").distinct().count()
    )
    base_counts = materialize(labeled_counts.filter(~is_unused_word).drop("needed"))

    def predict(counts: DataFrame) -> DataFrame:
        model = TopicModel.from_counts(counts)
        return materialize(
            classify(
                unlabeled, replace(model, vocabulary=model.vocabulary + n_unused_words)
            )
        )

    predictions = predict(base_counts)
    for _ in range(iterations - 1):
        pseudo_labeled = unlabeled.join(predictions, id_col).select(
            "tokens", array("topic").alias("topics")
        )
        previous = predictions
        predictions = predict(base_counts.unionByName(train_counts(pseudo_labeled)))
        if predictions.join(previous, [id_col, "topic"], "anti").isEmpty():
            # Converged: unchanged predictions yield the same model in every later iteration.
            break
    return predictions
