"""Schemas and reader for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

_LINES = "line_id bigint, file_name string, batch_no int, raw_line string"
_DATED_LINES = "line_id bigint, file_name string, batch_no int, written_at timestamp, raw_line string"

SCHEMAS = {
    "news_lines": _DATED_LINES,
    "news_test_lines": _DATED_LINES,
    "abstract_lines": _LINES,
    "abstract_test_lines": _LINES,
    "abstract_pass_lines": "line_id bigint, file_name string, pass_size int, raw_line string",
    "rating_lines": _LINES,
    "count_lines": "line_id bigint, run_name string, raw_line string",
    "documents": "doc_id bigint, text string, lang string",
    "language_codes": "lang_code string, train_pos int, print_pos int",
    "lr_weights": "lang_code string, bucket_no int, weight double, last_step bigint",
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp, batch_no int",
    "user_factors": "user_id bigint, vec array<double>",
    "movie_factors": "movie_id bigint, vec array<double>",
    "factor_updates": "update_id bigint, round_no int, user_id bigint, movie_id bigint, vec array<double>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, either a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
