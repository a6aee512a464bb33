"""Text readers that return one row per line, with source file metadata.

`file_name` is the file's path relative to the input directory. A file too large for one writer
may instead be stored as a Hive-style partition: a `file_name=<name>` directory of numbered
part files. Files in a `batch_no=<n>` directory belong to input batch n.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, replace, substr, when

from tallygrad.plans.joins import lookup_join
from tallygrad.plans.scratch import ScratchTable, materialize
from tallygrad.sources.filesystem import Location, SharedPath

# Spark's placeholder for an empty partition value. Names made up only of it are escaped with one extra copy.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_default_partition_name() -> Column:
    """Check whether `file_name` consists of zero or more repetitions of `HIVE_DEFAULT_PARTITION`."""
    return replace("file_name", lit(HIVE_DEFAULT_PARTITION)) == ""


def _url_decode(col_name: str) -> Column:
    return expr(
        f"if(contains({col_name}, '%'), url_decode(replace({col_name}, '+', '%2B')), {col_name})"
    )


def _partition_value_sql(path: str, key: str) -> str:
    """Build SQL that extracts the value of the path's last `key=<value>` directory, or null if there is none."""
    return f"if(contains({path}, '/{key}='), substring_index(substring_index({path}, '/{key}=', -1), '/', 1), null)"


def _with_file_name(
    df: DataFrame, folder: Location, top_level: bool = False
) -> DataFrame:
    """Derive `file_name` from `uri`. This can run for every line, so it avoids regular expressions."""
    depth = SharedPath(df.sparkSession, folder).depth
    rel_path = f"substr(uri, length(substring_index(uri, '/', {depth} + if(contains(uri, '://'), 3, 1))) + 2)"
    if top_level:
        rel_path = f"substring_index({rel_path}, '/', 1)"
    name = expr(
        f"coalesce({_partition_value_sql('uri', 'file_name')}, nullif({rel_path}, ''), substring_index(uri, '/', -1))"
    )
    # Partition values are escaped twice: once by the writer, and again in the URI.
    is_partitioned = col("uri").contains("/file_name=")
    is_escaped = is_partitioned & is_default_partition_name()
    unescaped = substr("file_name", lit(len(HIVE_DEFAULT_PARTITION) + 1))
    return (
        df.withColumn("file_name", name)
        .withColumn("file_name", _url_decode("file_name"))
        .withColumn(
            "file_name",
            when(is_partitioned, _url_decode("file_name")).otherwise(col("file_name")),
        )
        .withColumn(
            "file_name", when(is_escaped, unescaped).otherwise(col("file_name"))
        )
    )


def _with_file_metadata(
    df: DataFrame, folder: Location, top_level: bool = False
) -> DataFrame:
    lines = _with_file_name(
        df.selectExpr("_metadata.file_path AS uri", "value AS raw_line"),
        folder,
        top_level,
    )
    return lines.selectExpr(
        "file_name",
        f"try_cast({_partition_value_sql('uri', 'batch_no')} AS int) AS batch_no",
        "raw_line",
    )


def read_lines(
    spark: SparkSession,
    folder: Location,
    batch_numbers: list[int] | None = None,
    top_level: bool = False,
) -> DataFrame:
    """Read `(file_name, batch_no, raw_line)` from all files under `folder`, or only from the given batches.

    With `top_level`, files in a subdirectory use the top-level subdirectory's name as their `file_name`.
    """
    paths = (
        [str(folder)]
        if batch_numbers is None
        else [f"{folder}/batch_no={batch_no}" for batch_no in batch_numbers]
    )
    return _with_file_metadata(
        spark.read.text(paths, recursiveFileLookup=True), folder, top_level
    )


def stream_lines(spark: SparkSession, folder: Location, **options: str) -> DataFrame:
    """Stream the files that arrive under `folder`, with the same schema as `read_lines`."""
    # By default Spark silently skips files that are a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d").options(**options)
    return _with_file_metadata(
        reader.text(str(folder), recursiveFileLookup=True), folder
    )


def read_numbered_lines(
    spark: SparkSession,
    folder: Location,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    separator: str | None = None,
) -> DataFrame:
    """Read `(file_name, line_no, raw_line)`, with 1-based line numbers within each file.

    The text is not shuffled and large files are still read in parallel: each input split numbers
    its own lines, which are then offset by the line count of the file's preceding splits.
    `parse` may add or change columns but must keep every row. It runs once, however often the
    result is used. If given, `separator` replaces the newline as the line delimiter.
    """
    scan = spark.read.text(
        str(folder), lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_no",
        "value AS raw_line",
    )
    # Materialize the scan: a second one could use different splits if the cluster were resized in between.
    rows = ScratchTable(parse(scan)).read()
    split_keys = ["uri", "split_start"]
    cumulative_window = Window.partitionBy("file_name").orderBy(
        length("uri"), *split_keys
    )
    split_stats = rows.groupBy(*split_keys).agg(
        F.max("row_no").alias("last_row"), count("*").alias("n_lines")
    )
    offset = F.sum("n_lines").over(cumulative_window) - col("last_row")
    split_offsets = _with_file_name(split_stats, folder).select(
        *split_keys, "file_name", offset.alias("shift")
    )
    return lookup_join(rows, materialize(split_offsets), split_keys, "row_no").select(
        "file_name",
        (col("row_no") + col("shift")).alias("line_no"),
        *rows.drop(*split_keys, "row_no").columns,
    )
