"""Queries that load and preprocess the text corpora."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    count,
    inline,
    lit,
    posexplode,
    size,
)

from tallygrad.jobs import ingest
from tallygrad.operators import corpus
from tallygrad.operators.logistic.settings import N_BUCKETS
from tallygrad.plans.scratch import new_scratch_path
from tallygrad.queries.inputs import read_documents, read_languages
from tallygrad.sources.archive import restore_files
from tallygrad.sources.labeled_text import parse_labeled_documents, parse_labeled_lines
from tallygrad.sources.quarantine import filter_accepted, write_quarantine
from tallygrad.sources.ratings_csv import parse_rating_lines
from tallygrad.sources.tables import read_table


def loaded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the news files into a document table, and return every line with its file, line number and status."""
    input_path = restore_files(read_table(spark, folder, "news_lines"))
    lines = ingest.load_documents(
        spark, input_path, new_scratch_path(spark, "documents")
    ).all_lines()
    return lines.select(
        "file_name", "line_no", "status", "doc_no", "label_field", "body"
    )


def line_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines by input table, file and parse status, to find bad files before a run."""
    parsers = {
        "news_lines": parse_labeled_lines,
        "abstract_lines": partial(
            corpus.parse_example_lines, labels=read_languages(spark, folder)
        ),
        "rating_lines": parse_rating_lines,
    }
    status_dfs = (
        parse(read_table(spark, folder, table)).select(
            lit(table).alias("table_name"), "file_name", "status"
        )
        for table, parse in parsers.items()
    )
    lines = reduce(DataFrame.union, status_dfs)
    return lines.groupBy("table_name", "file_name", "status").agg(
        count("*").alias("n_lines")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's tokens, using the tokenization shared by both text classifiers."""
    stories = read_documents(spark, folder, "news_lines")
    return stories.select(
        "line_id",
        size("tokens").alias("n_tokens"),
        array_join("tokens", " ").alias("tokens"),
    )


def topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the topics from each story's label field, in order."""
    stories = corpus.match_topics(
        parse_labeled_documents(read_table(spark, folder, "news_lines"))
    )
    return stories.select("line_id", posexplode("topics").alias("match_no", "topic"))


def language_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a binary target per abstract and language. Abstracts with unknown labels are quarantined."""
    languages = read_languages(spark, folder)
    parsed = corpus.parse_example_lines(
        read_table(spark, folder, "abstract_lines"), languages
    )
    write_quarantine(parsed, new_scratch_path(spark, "quarantine"))
    return filter_accepted(parsed).select(
        "line_id", inline(arrays_zip(languages.as_array().alias("lang_code"), "y"))
    )


def hashed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count each abstract's tokens per hash bucket."""
    return corpus.hash_features(
        read_documents(spark, folder, "abstract_lines"), ["line_id"], N_BUCKETS
    )


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report word hash collisions at four candidate bucket counts."""
    return corpus.collision_report(
        read_documents(spark, folder, "abstract_lines"),
        [1000, 10_000, 100_000, 1_000_000],
    )
