"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage consumes the output of the previous one. `sf_dir` is the directory of the corpus tables,
from which stages read `labels` and `benchmark`. Every stage handles nulls in any column, empty and
very long texts, duplicate rows and empty tables, and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrad.llm import decontamination, jaccard, line_chunks, toxicity
from tallygrad.llm.curriculum import Curriculum
from tallygrad.llm.frames import materialize, workspace
from tallygrad.llm.schedules import assign_cyclic_weights, build_sharpening_schedule
from tallygrad.llm.tables import read_documents, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop toxic documents. Without labels, nothing is dropped."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_severity_to_flags(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, recompute `n_chars` for modified texts, and drop documents left empty."""
    return line_chunks.drop_repeated_chunks(docs, length_column="n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster. Documents with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with `epoch` and `position`. Source weights cycle through 1, 2, 3.

    The mix has the same word count as its input. A document appears up to three times; documents with
    no words are excluded.
    """
    return Curriculum(
        docs, build_sharpening_schedule(assign_cyclic_weights(docs))
    ).training_order()


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output as Parquet to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
