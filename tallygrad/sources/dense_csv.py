"""Dense factor matrices as headerless CSV, where a vector's 1-based position is its id."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    expr,
    format_string,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallygrad.errors import MalformedInputError, SparseIdsError
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.parallel import choose_partition_count
from tallygrad.plans.ranks import with_running_totals
from tallygrad.plans.scratch import materialize
from tallygrad.sources.filesystem import (
    Location,
    SharedPath,
    publishing,
    write_text_fragments,
)
from tallygrad.sources.lines import read_numbered_lines

logger = logging.getLogger(__name__)

# Scientific notation with 18 decimal places, so doubles round-trip exactly.
NUMBER_FORMAT = "%.18e"
EXCLUDED_IDS_TABLE = "_left_out"

# Ids are too sparse if the output would exceed a million vectors with under 1% of them populated.
_ALWAYS_DENSE_IDS, _MIN_FILL = 1_000_000, 0.01
_MIN_FILE_NUMBERS = 20_000
_MAX_FILE_NUMBERS = 10_000_000
# Spark pads part file numbers to five digits; longer numbers would not sort lexicographically.
_MAX_FILES = 100_000
_PIECE_FIELDS = 256


@dataclass(frozen=True)
class DenseExport:
    """Export summary: `n_ids` vectors written, and `n_left_out` ids below 1 recorded in the `_left_out` table."""

    n_ids: int
    n_left_out: int


def check_density(ids: DataFrame) -> DenseExport:
    """Return the dense export size for these distinct ids. Raise if the output would be almost all padding."""
    is_valid_id = col("id") >= 1
    n_valid, n_excluded, max_id = ids.agg(
        count_if(is_valid_id), count_if(~is_valid_id), F.max("id")
    ).first()
    n_ids = max_id if n_valid else 0
    if n_ids > _ALWAYS_DENSE_IDS and n_valid < _MIN_FILL * n_ids:
        raise SparseIdsError(
            f"the ids are too sparse for a dense file: {n_valid} vectors, but ids up to {n_ids}; "
            "recode the ids first, or use the factor table"
        )
    return DenseExport(n_ids, n_excluded)


def densify(vectors: DataFrame, rank: int, n_ids: int) -> DataFrame:
    """Return `(id, vec)` for every id from 1 to `n_ids`, filling missing ids with zero vectors."""
    missing_ids = vectors.sparkSession.range(1, n_ids + 1).join(vectors, "id", "anti")
    in_range_vectors = vectors.filter(col("id").between(1, n_ids)).select("id", "vec")
    return in_range_vectors.union(
        missing_ids.select("id", array_repeat(lit(0.0), rank))
    )


def _format_numbers(numbers: Column | str) -> Column:
    """Format an array as CSV fields. Formatting is slow, so padding zeros use a precomputed string."""

    def format_value(value: Column) -> Column:
        return when(value == 0, NUMBER_FORMAT % 0).otherwise(
            format_string(NUMBER_FORMAT, value)
        )

    return array_join(transform(numbers, format_value), ",")


def _partition_by_line_range(
    lines: DataFrame, n_lines: int, n_values: int
) -> DataFrame:
    """Repartition by consecutive ranges of `line`, which must be 0-based and contiguous."""
    n_files = choose_partition_count(
        lines.sparkSession, n_values, _MIN_FILE_NUMBERS, _MAX_FILE_NUMBERS
    )
    n_files = max(1, min(n_files, n_lines, _MAX_FILES))
    file_no = expr(f"int(line div {max(1, math.ceil(n_lines / n_files))})")
    return lines.withColumn("file_no", file_no).repartitionById(n_files, "file_no")


def _report_excluded_ids(
    vectors: DataFrame, export: DenseExport, staging: SharedPath, folder: Location
) -> None:
    if export.n_left_out:
        vectors.filter(col("id") < 1).select("id").write.parquet(
            str(staging / EXCLUDED_IDS_TABLE)
        )
        logger.warning(
            "%d ids below 1 have no place in the matrix; see %s/%s",
            export.n_left_out,
            folder,
            EXCLUDED_IDS_TABLE,
        )


def write_vectors_as_rows(
    vectors: DataFrame, rank: int, folder: Location
) -> DenseExport:
    """Write W, with the vector for id i on line i. Reading the files in name order preserves line order."""
    export = check_density(vectors)
    dense = densify(vectors, rank, export.n_ids)
    lines = _partition_by_line_range(
        dense.withColumn("line", col("id") - 1), export.n_ids, export.n_ids * rank
    )
    with publishing(vectors.sparkSession, folder) as staging:
        lines.sortWithinPartitions("line").select(_format_numbers("vec")).write.text(
            str(staging)
        )
        _report_excluded_ids(vectors, export, staging, folder)
    return export


def write_vectors_as_columns(
    vectors: DataFrame, rank: int, folder: Location
) -> DenseExport:
    """Write H, with one line per factor and the value for id j in field j.

    Line fragments are formatted in parallel and streamed to the file, so no task holds a full line in memory.
    """
    export = check_density(vectors)
    chunks = densify(vectors, rank, export.n_ids).groupBy(
        expr(f"(id - 1) div {_PIECE_FIELDS}").alias("piece_no")
    )
    chunks = chunks.agg(
        sort_array(collect_list(struct("id", "vec")))["vec"].alias("vecs")
    )
    terminator = when(
        col("piece_no") == (export.n_ids - 1) // _PIECE_FIELDS, "\n"
    ).otherwise(",")
    factor_fragments = transform(
        sequence(lit(0), lit(rank - 1)),
        lambda factor: concat(
            _format_numbers(transform("vecs", lambda vec: vec[factor])), terminator
        ),
    )
    fragments = chunks.select(
        "piece_no", posexplode_outer(factor_fragments).alias("line", "piece")
    )
    fragments = _partition_by_line_range(
        fragments, rank, export.n_ids * rank
    ).sortWithinPartitions("line", "piece_no")
    with publishing(vectors.sparkSession, folder) as staging:
        write_text_fragments(fragments.select("file_no", "piece"), staging)
        _report_excluded_ids(vectors, export, staging, folder)
    return export


def _with_file_offsets(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Join `files` to `cells` on `file_name` and add `lines_before`, the total line count of preceding files."""
    offsets = with_running_totals(files, [], ["file_name"], ["lines"])
    offsets = offsets.select(
        *files.columns, (col("running_lines") - col("lines")).alias("lines_before")
    )
    return lookup_join(cells, materialize(offsets), ["file_name"], "line_no")


def read_matrix(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a matrix with short lines, such as W, as `(line_no, field_no, cell)` rows with 1-based indices."""
    # Numbered lines are materialized, so parse first to avoid writing a second copy of the text to disk.
    numbers = split("raw_line", ",").cast("array<double>")
    lines = read_numbered_lines(
        spark, folder, lambda df: df.withColumn("numbers", numbers).drop("raw_line")
    )
    cells = _with_file_offsets(
        lines, lines.groupBy("file_name").agg(count("*").alias("lines"))
    ).select(
        (col("lines_before") + col("line_no")).alias("line_no"),
        posexplode("numbers").alias("position", "cell"),
    )
    return cells.selectExpr("line_no", "position + 1L AS field_no", "cell")


def read_wide_matrix(spark: SparkSession, folder: Location) -> DataFrame:
    """Like `read_matrix`, but for arbitrarily long lines, as in H. All lines must have the same field count.

    Files are split on commas, so multiple tasks can read one line. A fragment containing a newline holds
    the last value of one line and the first value of the next.
    """
    fragments = read_numbered_lines(spark, folder, separator=",").withColumn(
        "commas_before", col("line_no") - 1
    )
    fragments = fragments.withColumn(
        "numbers", array_remove(split("raw_line", "\n"), "")
    )
    newline_offset = when(size("numbers") > 1, col("commas_before"))
    file_stats = fragments.groupBy("file_name").agg(
        (F.sum(size("numbers") - 1) + 1).alias("lines"),
        coalesce(F.min(newline_offset), F.max("commas_before")).alias("commas"),
        (coalesce(F.sum(newline_offset), lit(0)) + F.max("commas_before")).alias(
            "line_ends"
        ),
    )
    file_stats = materialize(file_stats)
    for file in file_stats.filter("2 * line_ends != commas * lines * (lines + 1)").take(
        1
    ):
        raise MalformedInputError(
            f"{file.file_name}: the lines of the matrix differ in their numbers of fields"
        )
    cells = _with_file_offsets(fragments, file_stats).select(
        "*", posexplode_outer("numbers").alias("place", "text")
    )
    cells = cells.withColumn(
        "line", expr("greatest(commas_before - 1, 0) div greatest(commas, 1)")
    )
    return cells.filter("text IS NOT NULL").selectExpr(
        "lines_before + line + place + 1 AS line_no",
        "if(place > 0, 1, commas_before - line * commas + 1) AS field_no",
        "double(text) AS cell",
    )


def vectors_from_cells(cells: DataFrame, id_col: str, factor_col: str) -> DataFrame:
    """Assemble `read_matrix` cells into non-zero `(id, vec)` rows, keyed by `id_col` and indexed by `factor_col`."""
    vec = sort_array(collect_list(struct(factor_col, "cell")))["cell"].alias("vec")
    return (
        cells.groupBy(col(id_col).alias("id"))
        .agg(vec)
        .filter(exists("vec", lambda x: x != 0))
    )
