"""Column expressions for tokenizing documents and parsing their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
)

# A topic is a maximal sequence of ASCII word characters that ends in CAT.
TOPIC_PATTERN = r"(?<!\w)\w*CAT(?!\w)"


def tokens(text: Column | str) -> Column:
    """Split on ASCII whitespace, remove characters outside `A-Za-z0-9_`, and drop empty tokens.

    Case is preserved, and removed characters are not delimiters: `Don't` becomes `Dont`. Null yields an empty array.
    """
    cleaned = regexp_replace(coalesce(text, lit("")), r"[^\w\s]+", "")
    return array_remove(split(cleaned, r"\s"), "")


def topics(label_field: Column | str, pattern: str = TOPIC_PATTERN) -> Column:
    """Extract all matches of `pattern` from the label field, preserving order and duplicates."""
    return regexp_extract_all(label_field, lit(pattern), 0)


def split_label_field(label_field: Column | str) -> Column:
    """Split the label field on commas and drop empty items, without trimming or normalizing."""
    return array_remove(split(label_field, ","), "")
