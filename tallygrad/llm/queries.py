"""Predefined queries over a directory of corpus tables. Each applies one operator to a full table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    get,
    sha2,
    size,
    transform,
)

from tallygrad.llm import (
    decontamination,
    jaccard,
    language_model,
    line_chunks,
    personal_data,
    toxicity,
    warc,
)
from tallygrad.llm.curriculum import Curriculum
from tallygrad.llm.schedules import assign_cyclic_weights, build_sharpening_schedule
from tallygrad.llm.tables import read_documents, read_table
from tallygrad.plans.scratch import new_scratch_path


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_components(read_documents(spark, data_dir))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the trigram counts of all other documents (leave-one-out)."""
    return language_model.score_documents(read_documents(spark, data_dir))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-grade severity model on the labelled documents, then grade every document."""
    docs = read_documents(spark, data_dir)
    return toxicity.grade_documents(
        docs,
        toxicity.fit_severity_to_flags(docs, read_table(spark, data_dir, "labels")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using round-robin weights 1, 2, 3 and return the documents ordered by first position in the mix."""
    docs = read_documents(spark, data_dir)
    report = Curriculum(
        docs, build_sharpening_schedule(assign_cyclic_weights(docs))
    ).report()
    report = report.withColumns(
        {"n_copies": size("positions"), "first_position": get("positions", 0)}
    )
    return report.drop("positions").orderBy(asc_nulls_last("first_position"), "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to dictionary-compressed WARC files, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = warc.read_archives(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return line_chunks.remove_repeated_chunks(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
