"""The sparse matrix format: headerless `user,movie,rating` lines of integers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    sort_array,
    split,
    when,
)

from tallygrad.functions.hashing import seeded_random_bits
from tallygrad.sources.quarantine import OK

_FIELDS = ("user_id", "movie_id", "rating")
_INTEGER = r"\s*+[+-]?+\d++\s*+"
_INTEGER_LIST = rf"\A{_INTEGER}(?:,{_INTEGER})*+\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and, for `ok` lines, `user_id`, `movie_id` and `rating`.

    Every field, including any after the third, must fit a 64-bit integer; surrounding whitespace, a sign
    and leading zeros are allowed. Invalid lines are marked `blank`, `too_few_fields` or `not_integer`.
    Spark's CSV reader is unsuitable here because it interprets quotes and accepts empty fields.
    """
    line = col("raw_line")
    fields = split("raw_line", ",")
    numbers = when(line.rlike(_INTEGER_LIST), fields.try_cast("array<bigint>"))
    is_valid = (array_size("_numbers") >= len(_FIELDS)) & get(
        sort_array("_numbers"), 0
    ).isNotNull()
    status = (
        when(is_valid, OK)
        .when(coalesce(line, lit("")) == "", "blank")
        .when(size(fields) < len(_FIELDS), "too_few_fields")
        .otherwise("not_integer")
    )
    # The single-element explode blocks predicate pushdown, which would repeat the parse for each filtered column.
    return (
        lines.withColumn("_numbers", explode(array(numbers)))
        .withColumn("status", status)
        .withColumns(
            {name: when(is_valid, get("_numbers", i)) for i, name in enumerate(_FIELDS)}
        )
        .drop("_numbers")
    )


def with_rating_ids(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Add a `rating_id` hashed from file name and line number. Training sorts by it to get a pseudorandom order."""
    return ratings.withColumn(
        "rating_id", seeded_random_bits(seed, "order", "file_name", "line_no")
    )
