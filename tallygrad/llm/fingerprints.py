"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), as column expressions.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a text's shingles.
A text with fewer than k shingles keeps all of its hashes, so estimates for such texts are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallygrad.errors import SettingsError
from tallygrad.llm.expressions import bind_once, sequence_from_one, null_to_empty

SKETCH_SIZE = 128
SHINGLE_WIDTH = 5

_MAX_HASH = (1 << 63) - 1


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. Splitting on one literal character is several times faster than using a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def build_sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WIDTH
) -> Column:
    """Build the sketch of a full text of any length. Words are case-sensitive and split on ASCII whitespace.

    A text with fewer than `width` words forms a single shingle. A null text, or one without words,
    produces an empty sketch.
    """
    if k < 2 or width < 1:
        raise SettingsError(
            "a sketch needs at least two hashes, and a shingle one word"
        )

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(size(words) - (width - 1), least(size(words), lit(1)))
        return transform(
            sequence_from_one(n_shingles),
            lambda i: xxhash64(*(get(words, i + (j - 1)) for j in range(width))),
        )

    word_hashes = transform(
        _split_words(null_to_empty(text)), lambda word: xxhash64(word)
    )
    return _bottom_k(bind_once(word_hashes, hash_shingles), k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets.

    Merging the sketches of chunks that overlap by `width - 1` words gives exactly the sketch of the full text.
    """
    return _bottom_k(concat(left, right), k)


def merge_sketches_by_key(
    sketches: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge any number of sketches into one (`key`, sketch) row per key, including the null key.

    Spark limits each key to its k smallest hashes in every task before the shuffle, which avoids hot keys.
    """
    hashes = sketches.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
    )
    bottom_k_df = hashes.withColumn("place", row_number).filter(col("place") <= k)
    return (
        bottom_k_df.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """Return the hash value up to which the sketch contains every hash in its set."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    hash_space_fraction = _sketch_threshold(sketch, k) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch)).otherwise((k - 1) / hash_space_fraction)


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in `sketch` that are at or below the threshold of `other`."""
    return size(F.filter(sketch, lambda value: value <= _sketch_threshold(other, k)))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, from 0 to 1. Returns 1 if both are empty."""

    def compute_similarity(n_intersection: Column) -> Column:
        n_union = (
            _count_comparable_hashes(left, right, k)
            + _count_comparable_hashes(right, left, k)
            - n_intersection
        )
        return coalesce(try_divide(n_intersection, n_union), lit(1.0))

    return bind_once(size(array_intersect(left, right)), compute_similarity)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that are also in `reference`. Returns 1 for an empty query.

    Returns null if the query is so much smaller that all of its hashes exceed the reference sketch's threshold.
    """
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(fingerprint: Column) -> Column:
    """Decode a sketch that was encoded with `to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Map each (doc_id, text) row to (doc_id, sketch, n_shingles) without a shuffle. Ids may be null or duplicated."""
    sketches = docs.select("doc_id", build_sketch("text", k, width).alias("sketch"))
    return sketches.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))
