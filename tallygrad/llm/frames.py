"""Helpers for keying documents, joining decisions back to them, and materializing intermediate tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from tallygrad.plans.scratch import ScratchTable

DOC_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def doc_key(content_columns: Sequence[str] = ("text",)) -> Column:
    """Return `doc`, a composite key of id and content hash that distinguishes rows even with null or duplicate ids."""
    content_hash = xxhash64(*(xxhash64(name) for name in content_columns))
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    ).alias("doc")


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join two tables that both grow with the corpus, using a sort-merge join at every size.

    Spark would otherwise broadcast `right` based on its file size, although the files compress tenfold or more.
    """
    return left.join(right.hint("merge"), keys, how)


def apply_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    update_fn: Callable[[Column], dict[str, Column]] | None = None,
    content_columns: Sequence[str] = ("text",),
    drop_repeats: bool = False,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Join `docs` to `decisions`, which are keyed by `doc`, and return the columns of `docs`.

    `update_fn` receives the matching decision as a struct and returns the columns to add or replace. `keep`
    receives the same struct and returns a filter condition. With `drop_repeats`, `docs` is first deduplicated by key.
    """
    key_col = _unique_column_name(docs, "doc")
    decision_col = _unique_column_name(docs, "decision")
    keyed_df = docs.withColumn(key_col, doc_key(content_columns))
    if drop_repeats:
        tiebreaker = to_json(
            struct(
                *(
                    _quoted_col(name)
                    for name in docs.columns
                    if name not in content_columns
                )
            )
        )
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker)
        )
        keyed_df = (
            keyed_df.withColumn(decision_col, row_number)
            .filter(col(decision_col) == 1)
            .drop(decision_col)
        )
    joined_df = shuffle_join(
        keyed_df,
        decisions.select(col("doc").alias(key_col), struct("*").alias(decision_col)),
        key_col,
        how,
    )
    if keep:
        joined_df = joined_df.filter(keep(col(decision_col)))
    return (
        joined_df.withColumns(update_fn(col(decision_col))) if update_fn else joined_df
    ).drop(key_col, decision_col)


def _write_checkpoint(df: DataFrame) -> ScratchTable:
    """Write the DataFrame to the shared checkpoint directory, and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return ScratchTable(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and store it in a table that survives executor loss."""
    return _write_checkpoint(df).read()


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a function like `materialize`, whose tables are dropped when the context exits."""
    tables = []

    def checkpoint(df: DataFrame) -> DataFrame:
        tables.append(_write_checkpoint(df))
        return tables[-1].read()

    try:
        yield checkpoint
    finally:
        for table in tables:
            table.drop()
