"""Restore the jobs' input text files from tables of archived lines.

An archive has one row per line: `line_id` (ascending within a file), `file_name`, `batch_no`
(the ingestion batch) and `raw_line`. Restore an archive to rerun a job on past batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    row_number,
    spark_partition_id,
    when,
)

from tallygrad.plans.ranks import with_position
from tallygrad.plans.scratch import new_scratch_path
from tallygrad.sources.filesystem import SharedPath
from tallygrad.sources.lines import HIVE_DEFAULT_PARTITION, is_default_partition_name

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _escape_leading_bom(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Double any byte order mark (BOM) that starts a part file, because text readers strip the first one."""
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.withColumn("part", spark_partition_id()).repartitionById(
        n_partitions, "part"
    )
    line = col("raw_line")
    is_first = (
        row_number().over(
            Window.partitionBy("part", *partition_cols).orderBy("line_id")
        )
        == 1
    )
    bom_prefix = when(
        is_first & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return lines.withColumn("raw_line", concat(bom_prefix, line))


def restore_files(archive: DataFrame, by_delivery: bool = False) -> SharedPath:
    """Write the archived files to a new scratch directory and return its path.

    Each file becomes a directory of ordered part files, so large files are written in parallel. Null
    lines become empty lines, and embedded line breaks are replaced with spaces.
    """
    output_path = new_scratch_path(archive.sparkSession, "files")
    partition_cols = ["batch_no", "file_name"] if by_delivery else ["file_name"]
    text = coalesce("raw_line", lit(""))
    for line_break in "\r\n":
        text = replace(text, lit(line_break), lit(" "))
    escaped_name = concat(
        when(is_default_partition_name(), HIVE_DEFAULT_PARTITION).otherwise(""),
        "file_name",
    )
    lines = archive.repartitionByRange(*partition_cols, "line_id").withColumns(
        {"file_name": escaped_name, "raw_line": text}
    )
    if not archive.filter(col("raw_line").startswith(_BYTE_ORDER_MARK)).isEmpty():
        lines = _escape_leading_bom(lines, partition_cols)
    sorted_lines = lines.sortWithinPartitions(*partition_cols, "line_id")
    sorted_lines.select(*partition_cols, "raw_line").write.partitionBy(
        *partition_cols
    ).text(str(output_path))
    return output_path


def archived_line_ids(archive: DataFrame) -> DataFrame:
    """Return `(file_name, line_no, line_id)`, mapping each line of the restored files to its archived id."""
    positions = with_position(
        archive.select("file_name", "line_id"), ["file_name"], ["line_id"]
    )
    return positions.select(
        "file_name", (col("position") + 1).alias("line_no"), "line_id"
    )
