"""Read and write the Naive Bayes model format: `key<TAB>count` lines.

kind     key        counts
corpus   Y=*        all documents
docs     Y=t        documents of topic t
tokens   Y=t,W=*    tokens under topic t
word     Y=t,W=w    occurrences of word w under topic t
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    substr,
    substring_index,
    when,
)

from tallygrad.errors import SettingsError
from tallygrad.sources.filesystem import Location, SharedPath
from tallygrad.sources.lines import read_lines
from tallygrad.sources.quarantine import OK

CORPUS = "corpus"
DOCS = "docs"
TOKENS = "tokens"
WORD = "word"

_KEY = r"Y=(?:\*|\w++(?:,W=(?:\*|\w++))?)"
_COUNT = r"\d{1,15}"


def count_key() -> Column:
    """Build the serialized count key from the `kind`, `topic` and `word` columns."""
    kind = col("kind")
    return (
        when(kind == CORPUS, "Y=*")
        .when(kind == DOCS, concat(lit("Y="), "topic"))
        .when(kind == TOKENS, concat(lit("Y="), "topic", lit(",W=*")))
        .otherwise(concat(lit("Y="), "topic", lit(",W="), "word"))
        .alias("count_key")
    )


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Add `status` (`ok`, `blank`, `no_tab`, `bad_key`, `bad_count`), `kind`, `topic`, `word` and `n`."""
    line = coalesce("raw_line", lit(""))
    key = substring_index(line, "\t", 1)
    status = (
        when(line.rlike(rf"\A{_KEY}\t{_COUNT}\z"), OK)
        .when(line == "", "blank")
        .when(~line.contains("\t"), "no_tab")
        .when(line.rlike(rf"\A{_KEY}\t"), "bad_count")
        .otherwise("bad_key")
    )
    kind = (
        when(key == "Y=*", CORPUS)
        .when(key.endswith("*"), TOKENS)
        .when(key.contains(","), WORD)
        .otherwise(DOCS)
    )
    return lines.withColumns({"status": status, "kind": kind}).withColumns(
        {
            "topic": when(
                col("kind") != CORPUS, substr(substring_index(key, ",", 1), lit(3))
            ),
            "word": when(col("kind") == WORD, substring_index(key, "=", -1)),
            "n": substring_index(line, "\t", -1).try_cast("bigint"),
        }
    )


def read_count_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Parse all count files under `folder`. Each top-level file or subdirectory gets its own `run_name`."""
    lines = read_lines(spark, folder, top_level=True).drop("batch_no")
    return parse_count_lines(lines.withColumn("run_name", col("file_name")))


def write_count_files(counts: DataFrame, folder: Location, n_files: int) -> None:
    """Write exactly `n_files` files, hash-partitioned by key and sorted by key within each file."""
    if n_files < 1:
        raise SettingsError(
            f"the number of count files must be at least 1, not {n_files}"
        )
    keyed_counts = (
        counts.select(count_key(), "n")
        .repartition(n_files, "count_key")
        .sortWithinPartitions("count_key")
    )
    keyed_counts.select(concat_ws("\t", "count_key", "n")).write.mode("append").text(
        str(folder)
    )

    # Spark writes no file for an empty partition, so create the missing part files.
    output_path = SharedPath(counts.sparkSession, folder)
    written_partitions = {
        int(name.split("-")[1])
        for name in output_path.children()
        if name.startswith("part-")
    }
    for partition_id in set(range(n_files)) - written_partitions:
        (output_path / f"part-{partition_id:05d}-empty.txt").write_bytes(b"")
