"""Naive Bayes queries on the news corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col

from tallygrad.functions.text import tokens
from tallygrad.jobs import bayes as jobs
from tallygrad.operators.bayes import (
    classifier,
    counts,
    reports,
    self_training,
    sketches,
    validation,
)
from tallygrad.operators.corpus import encode_targets, word_totals
from tallygrad.operators.labels import LabelSet, union_label_groups
from tallygrad.plans.parallel import repartition_if_needed
from tallygrad.plans.scratch import new_scratch_path
from tallygrad.queries.inputs import read_stories, write_and_read_back
from tallygrad.sources.archive import archived_line_ids, restore_files
from tallygrad.sources.count_files import count_key, parse_count_lines, read_count_files
from tallygrad.sources.filesystem import SharedPath
from tallygrad.sources.quarantine import filter_accepted
from tallygrad.sources.tables import read_table
from tallygrad.streaming.bayes import CountTrainer, DailyTopicCounter, StoryRouter
from tallygrad.streaming.replay import replay_lines, replay_rows


def _news_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.train_counts(read_stories(spark, folder))


def _news_model(spark: SparkSession, folder: str) -> classifier.TopicModel:
    return classifier.TopicModel.from_counts(_news_counts(spark, folder))


def _read_test_stories(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_stories(spark, folder, "news_test_lines").select(
        "line_id", "tokens", *columns
    )


def _restore_count_files(spark: SparkSession, folder: str) -> SharedPath:
    return restore_files(
        read_table(spark, folder, "count_lines").withColumnRenamed(
            "run_name", "file_name"
        )
    )


def trained_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the news files, write sorted count files, and read them back."""
    input_path = restore_files(read_table(spark, folder, "news_lines"))
    output_path = new_scratch_path(spark, "counts")
    jobs.train(
        spark, input_path, output_path, n_files=spark.sparkContext.defaultParallelism
    )
    return filter_accepted(read_count_files(spark, output_path)).select(
        count_key(), "n"
    )


def merged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the count files from all previous runs into a single model."""
    model = jobs.merge(
        spark, _restore_count_files(spark, folder), new_scratch_path(spark, "merged")
    )
    return model.select(count_key(), "kind", "topic", "word", "n", "n_runs")


def updated_model(spark: SparkSession, folder: str) -> DataFrame:
    """Add the news batches to the counts from previous runs and return the counts before and after."""
    stories_path = restore_files(
        read_table(spark, folder, "news_lines"), by_delivery=True
    )
    model = jobs.update(
        spark,
        _restore_count_files(spark, folder),
        stories_path,
        new_scratch_path(spark, "model"),
    )
    return model.select(count_key(), "n_before", "n_added", col("n").alias("n_after"))


def audited_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the counts for each run and topic to detect corrupt files before merging."""
    return counts.audit_runs(
        filter_accepted(parse_count_lines(read_table(spark, folder, "count_lines")))
    )


def counts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the counts for a language classifier directly from the documents table."""
    documents = repartition_if_needed(read_table(spark, folder, "documents"), "doc_id")
    stories = documents.select(
        array_compact(array("lang")).alias("topics"), tokens("text").alias("tokens")
    )
    return counts.train_counts(stories).withColumnRenamed("topic", "lang").fillna("*")


def topic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document count, token count, vocabulary size and prior for each topic."""
    return reports.topic_summary(_news_counts(spark, folder))


def word_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the smoothed log probability of each word given each topic."""
    return write_and_read_back(
        reports.word_probabilities(_news_counts(spark, folder)), "probabilities"
    )


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most discriminative words for each topic."""
    return reports.top_words(_news_counts(spark, folder), 20)


def pruned_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the word counts with the vocabulary pruned to the 10,000 most frequent words."""
    return write_and_read_back(
        reports.prune_vocabulary(_news_counts(spark, folder), 10_000), "pruned"
    )


def classified_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most probable topic for each test story."""
    return classifier.classify(
        _read_test_stories(spark, folder), _news_model(spark, folder)
    )


def stories_classified_by_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test story files using count files from previous runs, without any training text."""
    test_lines = read_table(spark, folder, "news_test_lines")
    output_path = new_scratch_path(spark, "topics")
    predictions = jobs.classify_files(
        spark,
        _restore_count_files(spark, folder),
        restore_files(test_lines),
        output_path,
        skip_empty_topics=True,
    )
    predictions_with_ids = predictions.join(
        archived_line_ids(test_lines), ["file_name", "line_no"]
    )
    return predictions_with_ids.select(
        "line_id", "topic", "score", "n_tokens", "n_unknown"
    )


def precision_and_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's precision and recall per topic on the test stories."""
    return validation.precision_and_recall(
        _read_test_stories(spark, folder, "topics"), _news_model(spark, folder)
    )


def topic_log_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-vs-rest log odds per topic, so a test story can be assigned several topics or none."""
    stories = read_stories(spark, folder)
    test_stories = _read_test_stories(spark, folder)
    return union_label_groups(
        classifier.score_one_vs_rest(
            encode_targets(stories, "topics", topics), test_stories, topics
        )
        for topics in LabelSet.groups_in(stories, "topics")
    )


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy per batch using leave-one-batch-out cross-validation."""
    return validation.cross_validate(read_stories(spark, folder), "batch_no", "line_id")


def smoothing_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test accuracy for five values of the smoothing parameter."""
    stories = _read_test_stories(spark, folder, "topics")
    return validation.smoothing_sweep(
        stories, _news_model(spark, folder), [0.01, 0.1, 0.5, 1.0, 2.0]
    )


def self_trained_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Predict topics for unlabeled stories using five iterations of self-training."""
    return self_training.self_train(read_stories(spark, folder), "line_id", 5)


def vocabulary_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the vocabulary size per topic and overall, to size a model before training it."""
    return sketches.estimate_vocabulary_sizes(read_stories(spark, folder))


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that account for at least 0.2% of a topic's tokens, using bounded memory."""
    return sketches.frequent_words(read_stories(spark, folder), 0.002)


def sketched_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate training counts for the words in the test stories from a stored count-min sketch."""
    sketch = sketches.CountMinSketch()
    sketch_table = write_and_read_back(
        sketch.build(read_stories(spark, folder)), "sketch"
    )
    return sketch.estimate(sketch_table, word_totals(_read_test_stories(spark, folder)))


def streamed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the news files as a stream and return the final counts."""
    job = CountTrainer(spark, new_scratch_path(spark, "stream"))
    replay_lines(job, read_table(spark, folder, "news_lines"))
    return job.state().select(count_key(), "n")


def streamed_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed stories and tokens by topic and date written, to monitor drift in the priors."""
    job = DailyTopicCounter(spark, new_scratch_path(spark, "stream"))
    replay_rows(job, read_table(spark, folder, "news_lines"), col("batch_no"))
    return job.state()


def routed_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the test stories as a stream and route each to its most probable topic."""
    job = StoryRouter(
        spark, new_scratch_path(spark, "stream"), _news_model(spark, folder)
    )
    replay_rows(job, read_table(spark, folder, "news_test_lines"), col("batch_no"))
    return job.stories().select("line_id", "batch_no", "topic")
