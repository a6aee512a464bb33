"""Filtering and quarantining of invalid input lines.

Parsers keep every line and assign it a `status`: either `ok` or the rejection reason.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallygrad.errors import MalformedInputError
from tallygrad.sources.filesystem import Location, SharedPath, publish_table
from tallygrad.sources.lines import read_numbered_lines

OK = "ok"

_QUARANTINE_COLUMNS = (
    "file_name",
    "line_no",
    "line_id",
    "batch_no",
    "raw_line",
    "unknown_labels",
)
_MAX_EXCERPT_LENGTH = 200


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the lines whose status is `ok`."""
    return parsed.filter(col("status") == OK).drop(
        "status", "raw_line", "unknown_labels"
    )


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, raw text and `reason`."""
    columns = [name for name in _QUARANTINE_COLUMNS if name in parsed.columns]
    # Rebalance to avoid writing one small file per input split.
    return (
        parsed.filter(col("status") != OK)
        .select(*columns, col("status").alias("reason"))
        .hint("rebalance")
    )


def require_no_rejects(parsed: DataFrame) -> None:
    """Enforce strict mode: raise an error identifying the first rejected line, if any."""
    rejected = filter_rejected(parsed)
    for row in rejected.orderBy(*rejected.columns).take(1):
        location = (
            f"{row.file_name}, line {row.line_no}"
            if "line_no" in rejected.columns
            else row.file_name
        )
        raise MalformedInputError(
            f"{location}: {row.reason}: {row.raw_line!r:.{_MAX_EXCERPT_LENGTH}}"
        )


def read_parsed_lines(
    spark: SparkSession,
    folder: Location,
    parse: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> DataFrame:
    """Read, number and parse text files once. Only rejected lines keep their `raw_line`."""
    rejected_text = when(col("status") != OK, col("raw_line"))
    parsed = read_numbered_lines(
        spark, folder, lambda lines: parse(lines).withColumn("raw_line", rejected_text)
    )
    if strict:
        require_no_rejects(parsed)
    return parsed


def write_quarantine(parsed: DataFrame, folder: Location) -> None:
    """Write the rejected lines to a quarantine table. Skip the write if it exists, as when resuming a run."""
    if not SharedPath(parsed.sparkSession, folder).exists():
        publish_table(filter_rejected(parsed), folder)
