"""Classifier label sets and helpers for processing labels in groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
)

from tallygrad.errors import SettingsError
from tallygrad.functions.vectors import MAX_UNROLLED_SIZE, build_array, literal_array
from tallygrad.plans.scratch import ScratchTable
from tallygrad.plans.sums import sum_vectors

# Maximum labels per group. A document's scores for one group are held in a single array.
LABELS_AT_ONCE = 1000


def iter_label_groups(df: DataFrame) -> Iterator[list[Row]]:
    """Collect a table with one row per label in groups, ordered by its first column.

    An empty table yields one empty group.
    """
    label, remaining_df = col(df.columns[0]), df
    while (
        len(rows := remaining_df.orderBy(label).take(LABELS_AT_ONCE + 1))
        > LABELS_AT_ONCE
    ):
        yield rows[:-1]
        remaining_df = df.filter(label >= rows[-1][0])
    yield rows


def union_label_groups(results: Iterable[DataFrame]) -> DataFrame:
    """Union the results of all label groups.

    Multiple results are written to scratch tables one at a time, so no query plan contains all labels.
    """
    results = iter(results)
    first, second = next(results), next(results, None)
    if second is None:
        return first
    return reduce(
        DataFrame.unionByName,
        (ScratchTable(result).read() for result in chain([first, second], results)),
    )


def pivot_labels(
    df: DataFrame, keys: list[str], label: str, value: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with `value` as an array of sums for each of `labels`. Other labels are ignored."""
    indexed_df = df.select(
        *keys,
        value,
        array_position(literal_array(labels, "string"), col(label)).alias("_place"),
    )
    if len(labels) <= MAX_UNROLLED_SIZE:
        one_hot = build_array(len(labels), f"if(_place = {{k}} + 1, {value}, 0)")
        return sum_vectors(
            indexed_df.select(*keys, one_hot.alias(value)), keys, value, len(labels)
        )
    sums = indexed_df.groupBy(*keys, "_place").agg(F.sum(value).alias(value))
    sums = sums.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("_place", value))).alias("_sums")
    )
    return sums.select(
        *keys,
        build_array(len(labels), "nvl(try_element_at(_sums, {k} + 1L), 0)").alias(
            value
        ),
    )


@dataclass(frozen=True)
class LabelSet:
    """Label names in training order (`names`) and in score file order (`print_order`)."""

    names: tuple[str, ...]
    print_order: tuple[str, ...]

    def __post_init__(self):
        if len(set(self.names)) != len(self.names) or sorted(self.names) != sorted(
            self.print_order
        ):
            raise SettingsError(
                f"{self.names} and {self.print_order} must list the same labels, each once"
            )

    @classmethod
    def of(cls, *names: str) -> LabelSet:
        return cls(names, names)

    @classmethod
    def from_table(cls, codes_df: DataFrame) -> LabelSet:
        """Build a label set from a settings table `(lang_code, train_pos, print_pos)`."""
        rows = codes_df.orderBy("train_pos").collect()
        print_rows = sorted(rows, key=lambda row: row.print_pos)
        return cls(
            tuple(row.lang_code for row in rows),
            tuple(row.lang_code for row in print_rows),
        )

    @classmethod
    def groups_in(cls, documents: DataFrame, array_col: str) -> Iterator[LabelSet]:
        """Yield the distinct values of an array column in byte order, as one label set per group."""
        for rows in iter_label_groups(documents.select(explode(array_col)).distinct()):
            yield cls.of(*(row[0] for row in rows))

    def __str__(self) -> str:
        return ",".join(self.names)

    def __len__(self) -> int:
        return len(self.names)

    def as_array(self) -> Column:
        return literal_array(self.names, "string")


# The fourteen translation languages, in training order and in score file order.
LANGUAGES = LabelSet(
    names=(
        "ca",
        "de",
        "el",
        "es",
        "fr",
        "ga",
        "hu",
        "hr",
        "nl",
        "pl",
        "pt",
        "ru",
        "sl",
        "tr",
    ),
    print_order=(
        "nl",
        "el",
        "ru",
        "sl",
        "pl",
        "ca",
        "fr",
        "tr",
        "hu",
        "de",
        "hr",
        "es",
        "ga",
        "pt",
    ),
)
