"""Readers that load the input tables with the schemas the operators expect."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallygrad.operators.corpus import parse_labeled_examples, match_topics, tokenize
from tallygrad.operators.factorization.factors import union_factors
from tallygrad.operators.factorization.matrix import filter_complete_entries
from tallygrad.operators.labels import LabelSet
from tallygrad.plans.parallel import repartition_if_needed
from tallygrad.plans.scratch import new_scratch_path
from tallygrad.sources.filesystem import Location, SharedPath, publish_table
from tallygrad.sources.labeled_text import parse_labeled_documents
from tallygrad.sources.tables import read_table

logger = logging.getLogger(__name__)

SEED = 0
STORED_RANK = 8

_output_location: ContextVar[Location | None] = ContextVar("kept_in", default=None)


def read_corpus_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table of text lines, repartitioning if needed to parallelize tokenization."""
    return repartition_if_needed(read_table(spark, folder, table), "line_id")


def read_documents(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the lines that contain a tab delimiter and parse them into `label_field` and `tokens`."""
    return tokenize(parse_labeled_documents(read_corpus_lines(spark, folder, table)))


def read_stories(
    spark: SparkSession, folder: str, table: str = "news_lines"
) -> DataFrame:
    """Read news stories with their `topics` and `tokens`."""
    return match_topics(read_documents(spark, folder, table))


def read_languages(spark: SparkSession, folder: str) -> LabelSet:
    """Read the language codes used as logistic regression labels."""
    return LabelSet.from_table(read_table(spark, folder, "language_codes"))


def read_examples(
    spark: SparkSession, folder: str, languages: LabelSet, table: str = "abstract_lines"
) -> DataFrame:
    """Read abstracts labeled only with known languages, with their targets `y` and `tokens`."""
    return parse_labeled_examples(read_corpus_lines(spark, folder, table), languages)


def read_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored logistic regression weights."""
    return read_table(spark, folder, "lr_weights").withColumnRenamed(
        "lang_code", "label"
    )


def rename_label_to_language(df: DataFrame) -> DataFrame:
    """Rename `label` to `lang_code` to match the source tables."""
    return df.withColumnRenamed("label", "lang_code")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full ratings table, including incomplete rows."""
    return read_table(spark, folder, "ratings")


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ratings that have a user ID, a movie ID and a rating value."""
    return filter_complete_entries(read_ratings(spark, folder))


def read_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored user and movie factors as a single DataFrame."""
    return union_factors(
        read_table(spark, folder, "user_factors"),
        read_table(spark, folder, "movie_factors"),
    )


def read_vectors(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the stored user or movie factors as `(id, vec)`."""
    return read_table(spark, folder, table).toDF("id", "vec")


@contextmanager
def keeping_tables(folder: Location | None) -> Iterator[None]:
    """Make queries in this context write their models, reports and sketches to named subfolders of `folder`."""
    token = _output_location.set(folder)
    try:
        yield
    finally:
        _output_location.reset(token)


def write_and_read_back(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new table and read it back, using a scratch path unless `keeping_tables` sets a folder."""
    spark = df.sparkSession
    folder = _output_location.get()
    path = SharedPath(spark, folder) / name if folder else new_scratch_path(spark, name)
    logger.info("writing %s", path)
    return publish_table(df, path, partition_by)
