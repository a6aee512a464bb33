"""Jobs to ingest text files into typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number
from pyspark.sql.types import StructType

from tallygrad.plans.ranks import with_running_totals
from tallygrad.sources.filesystem import Location, SharedPath, publishing
from tallygrad.sources.labeled_text import parse_labeled_lines
from tallygrad.sources.quarantine import (
    OK,
    filter_accepted,
    write_quarantine,
    read_parsed_lines,
    filter_rejected,
)
from tallygrad.sources.ratings_csv import parse_rating_lines, with_rating_ids

DOCUMENT_SCHEMA = (
    "doc_no bigint, file_name string, line_no bigint, label_field string, body string"
)
RATING_SCHEMA = "rating_id bigint, file_name string, line_no bigint, user_id bigint, movie_id bigint, rating bigint"

_LINES_PER_CHUNK = 4096


@dataclass(frozen=True)
class LoadResult:
    """The accepted and quarantined rows of a load. Every input line is in exactly one of the two tables."""

    table: DataFrame
    quarantined: DataFrame

    def all_lines(self) -> DataFrame:
        """Return the union of both tables, with a `status` column."""
        rejected = self.quarantined.withColumnRenamed("reason", "status")
        return self.table.withColumn("status", lit(OK)).unionByName(
            rejected, allowMissingColumns=True
        )


def _write_with_quarantine(
    parsed: DataFrame,
    table: DataFrame,
    table_name: str,
    schema: str,
    output: SharedPath,
) -> LoadResult:
    spark = parsed.sparkSession
    with publishing(spark, output) as staging:
        write_quarantine(parsed, staging / "quarantine")
        table.to(StructType.fromDDL(schema)).write.parquet(str(staging / table_name))
    return LoadResult(
        spark.read.schema(schema).parquet(str(output / table_name)),
        spark.read.schema(filter_rejected(parsed).schema).parquet(
            str(output / "quarantine")
        ),
    )


def _with_doc_no(documents: DataFrame) -> DataFrame:
    """Add a global `doc_no`: the row number within each file chunk, offset by the row count of all earlier chunks."""
    chunk_keys = ["file_name", "stretch"]
    documents = documents.withColumn("stretch", expr(f"line_no div {_LINES_PER_CHUNK}"))
    running_totals = with_running_totals(
        documents.groupBy(*chunk_keys).count(), [], chunk_keys, ["count"]
    )
    index_in_chunk = (
        row_number().over(Window.partitionBy(*chunk_keys).orderBy("line_no")) - 1
    )
    return documents.join(running_totals, chunk_keys).withColumn(
        "doc_no", col("running_count") - col("count") + index_in_chunk
    )


def load_documents(
    spark: SparkSession,
    input_folder: Location,
    output_folder: Location,
    strict: bool = False,
) -> LoadResult:
    """Load `labels<TAB>body` files into the `documents` and `quarantine` tables.

    `doc_no` is a zero-based sequential id, ordered by file name and line number.
    """
    output = SharedPath(spark, output_folder)
    output.require_absent()
    parsed = read_parsed_lines(spark, input_folder, parse_labeled_lines, strict)
    return _write_with_quarantine(
        parsed,
        _with_doc_no(filter_accepted(parsed)),
        "documents",
        DOCUMENT_SCHEMA,
        output,
    )


def load_ratings(
    spark: SparkSession,
    input_folder: Location,
    output_folder: Location,
    strict: bool = False,
) -> LoadResult:
    """Load `user,movie,rating` files into the tables `ratings` and `quarantine`."""
    output = SharedPath(spark, output_folder)
    output.require_absent()
    parsed = read_parsed_lines(spark, input_folder, parse_rating_lines, strict)
    return _write_with_quarantine(
        parsed,
        with_rating_ids(filter_accepted(parsed)),
        "ratings",
        RATING_SCHEMA,
        output,
    )
