"""Parsers for the corpus format: one document per line, as `labels<TAB>body`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, instr, substr, substring_index, when

from tallygrad.sources.quarantine import OK, filter_accepted


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Add `status` (`ok`, `blank` or `no_tab`) and, for `ok` lines, `label_field` and `body`.

    Each line is split on its first tab. Later tabs stay in the body, and whitespace is not trimmed.
    """
    line = col("raw_line")
    has_tab = line.contains("\t")
    return lines.withColumns(
        {
            "status": when(has_tab, OK).when(line != "", "no_tab").otherwise("blank"),
            "label_field": when(has_tab, substring_index(line, "\t", 1)),
            "body": when(has_tab, substr(line, instr(line, "\t") + 1)),
        }
    )


def parse_labeled_documents(lines: DataFrame) -> DataFrame:
    """Return the valid documents, with `raw_line` replaced by `label_field` and `body`."""
    return filter_accepted(parse_labeled_lines(lines))
