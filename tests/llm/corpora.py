"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallygrad.plans.scratch import create_small_df

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "DECISION",
    "size",
    "spans",
    "grade",
    "first",
    "end",
    "sketch",
    "page",
    "payload",
    "a.b",
)


def make_df(
    spark, rows, schema: str = "doc_id bigint, text string", n_partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame with extra passthrough columns that operators must neither use nor drop."""
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return (
        create_small_df(spark, list(rows), schema)
        .withColumns(extra_columns)
        .repartition(n_partitions)
    )


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, rows: list
) -> None:
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def words(rng: random.Random, n: int, alphabet: str = "bcdfgjkqvwxz") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(n)]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
