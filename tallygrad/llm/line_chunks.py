"""Deduplication of repeated runs of lines across a corpus, using content-defined chunking.

A rolling hash over pairs of adjacent line hashes assigns a value to each line break. A text is split at
breaks whose hash is a local minimum or is unique in the corpus. Multiline chunks are then grouped by
their bytes, and only the first occurrence in each group is kept. A passage-length line, such as a
paragraph of unwrapped text, also forms a chunk of its own.

If the break next to a passage is not unique, the passage shares a chunk with its neighbouring lines.
To handle this, every sliding window of the minimum removable length between unique breaks is also compared
by its bytes. A repeated passage is covered by repeated windows regardless of the surrounding lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallygrad.errors import SettingsError
from tallygrad.llm.expressions import bind_once, sequence_from_one
from tallygrad.llm.frames import (
    Materializer,
    apply_decisions,
    doc_key,
    materialize,
    shuffle_join,
    workspace,
)

RADIUS = 2
MIN_LINES = 2
PASSAGE_WORDS = 50

_EMPTY_INT_ARRAY = "cast(array() as array<int>)"


def _split_lines() -> Column:
    return split("text", "\n")


def _rolling_hashes(lines: Column) -> Column:
    """Return a cyclic polynomial hash per line break; element i (1-based) combines the hashes of lines i and i + 1."""

    def hash_breaks(line_hashes: Column) -> Column:
        def hash_break(i: Column) -> Column:
            rotated = shiftleft(line_hashes[i - 1], 1).bitwiseOR(
                shiftrightunsigned(line_hashes[i - 1], 63)
            )
            return rotated.bitwiseXOR(line_hashes[i])

        return transform(sequence_from_one(size(line_hashes) - 1), hash_break)

    return bind_once(transform(lines, lambda line: xxhash64(line)), hash_breaks)


def _local_minima(values: Column, radius: int) -> Column:
    """Flag each value that is less than the previous `radius` values and no greater than the next `radius` values."""

    def flag_minimum(value: Column, i: Column) -> Column:
        min_before = array_min(
            array(*(get(values, i - offset) for offset in range(1, radius + 1)))
        )
        min_after = array_min(
            array(*(get(values, i + offset) for offset in range(1, radius + 1)))
        )
        is_minimum = coalesce((value < min_before) & (value <= min_after), lit(False))
        return struct(value.alias("value"), is_minimum.alias("low"))

    return transform(values, flag_minimum)


def _hash_long_lines(lines: Column, passage_words: int) -> Column:
    """Return the 1-based line number (`place`) and hash (`value`) of each line with more than `passage_words` words."""
    long_line_pattern = rf"^\s*+(?:\S++\s++){{{passage_words}}}+\S"
    line_numbers = F.filter(
        sequence_from_one(size(lines)), lambda i: lines[i - 1].rlike(long_line_pattern)
    )
    return transform(
        line_numbers,
        lambda i: struct(i.alias("place"), xxhash64(lines[i - 1]).alias("value")),
    )


def _find_unique_positions(hashes: DataFrame, output_column: str) -> DataFrame:
    """Given rows (doc, place, value), collect each document's positions whose value is unique in the corpus."""
    # A value that occurs once has a single position, so no join on value is needed and hot keys add no cost.
    by_value = hashes.select("doc.*", "place", "value").groupBy("value")
    by_value = by_value.agg(
        count("*").alias("n"),
        *(F.max(name).alias(name) for name in ("doc_id", "content", "place")),
    )
    unique_by_doc = by_value.filter("n = 1").groupBy(
        struct("doc_id", "content").alias("doc")
    )
    return unique_by_doc.agg(collect_list("place").alias(output_column))


def _single_line_spans(line_numbers: Column) -> Column:
    return transform(
        line_numbers,
        lambda number: struct((number - 1).alias("after"), number.alias("last")),
    )


def _is_multiline(span: Column) -> Column:
    return span["last"] - span["after"] > 1


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _chunk_spans(
    docs: DataFrame, radius: int, passage_words: int, store: Materializer
) -> DataFrame:
    """Return (doc, spans, stretches) for documents with candidate duplicate chunks.

    A span (after, last) covers the 1-based lines `after + 1` through `last`. `spans` holds the chunks,
    and `stretches` holds the segments between unique breaks.
    """

    def hash_lines(lines: Column) -> Column:
        flagged_breaks = bind_once(
            _rolling_hashes(lines), lambda values: _local_minima(values, radius)
        )
        return array(
            struct(
                flagged_breaks.alias("breaks"),
                _hash_long_lines(lines, passage_words).alias("long"),
            )
        )

    breaks = docs.select(doc_key(), inline_outer(bind_once(_split_lines(), hash_lines)))
    breaks = store(
        breaks.selectExpr("doc", "breaks.value AS values", "breaks.low AS lows", "long")
    )
    break_hashes = breaks.select("doc", posexplode("values")).selectExpr(
        "doc", "pos + 1 AS place", "col AS value"
    )
    candidates = (
        breaks.filter("size(lows) + size(long) > 0")
        .selectExpr("doc", "lows", "long.place AS long")
        .distinct()
    )
    candidates = shuffle_join(
        candidates, _find_unique_positions(break_hashes, "unique"), "doc", "left"
    )
    candidates = shuffle_join(
        candidates,
        _find_unique_positions(breaks.select("doc", inline("long")), "unique_long"),
        "doc",
        "left",
    )

    n_lines = size("lows") + 1
    boundaries = concat(
        array(lit(0), n_lines), coalesce("unique", expr(_EMPTY_INT_ARRAY))
    )
    minima = F.filter(sequence_from_one(size("lows")), lambda i: col("lows")[i - 1])
    # Ignore minima near a passage boundary, since they depend on the lines surrounding the passage.
    near_boundary = flatten(
        transform(
            boundaries, lambda boundary: sequence(boundary - radius, boundary + radius)
        )
    )
    cut_points = sort_array(
        array_union(boundaries, array_except(minima, near_boundary))
    )

    def to_multiline_spans(ends: Column) -> Column:
        spans = transform(
            ends,
            lambda end, i: struct(get(ends, i - 1).alias("after"), end.alias("last")),
        )
        return F.filter(spans, _is_multiline)

    repeated_long_lines = array_except(
        "long", coalesce("unique_long", expr(_EMPTY_INT_ARRAY))
    )
    spans = concat(
        bind_once(cut_points, to_multiline_spans),
        _single_line_spans(repeated_long_lines),
    )
    candidates = candidates.filter(
        (size(boundaries) <= n_lines) | (size(repeated_long_lines) > 0)
    )
    return store(
        candidates.select(
            "doc",
            spans.alias("spans"),
            bind_once(sort_array(boundaries), to_multiline_spans).alias("stretches"),
        )
    )


def _window_spans(lines: Column, min_lines: int) -> Column:
    """Return every minimal span with `min_lines` non-blank lines within the segments in `stretches`."""

    def build_windows(non_blank: Column) -> Column:
        def window_at(i: Column) -> Column:
            return struct(
                (non_blank[i - 1] - 1).alias("after"),
                non_blank[i + min_lines - 2].alias("last"),
            )

        return transform(sequence_from_one(size(non_blank) - min_lines + 1), window_at)

    def segment_windows(segment: Column) -> Column:
        line_numbers = sequence(segment["after"] + 1, segment["last"])
        return bind_once(
            F.filter(line_numbers, lambda i: _is_non_blank(lines[i - 1])), build_windows
        )

    return flatten(transform("stretches", segment_windows))


def _slice_spans(lines: Column, min_lines: int) -> Column:
    """Return (span, is_window, lines) for each chunk in `spans` and each sliding window."""

    def slice_all(spans: Column, is_window: bool) -> Column:
        def slice_span(span: Column) -> Column:
            span_lines = F.slice(lines, span["after"] + 1, span["last"] - span["after"])
            return struct(
                span.alias("span"),
                lit(is_window).alias("is_window"),
                span_lines.alias("lines"),
            )

        return transform(spans, slice_span)

    return concat(
        slice_all(col("spans"), False), slice_all(_window_spans(lines, min_lines), True)
    )


def _make_spans_disjoint(chunks: Column, windows: Column) -> Column:
    """Return disjoint spans: multiline chunks, then additional runs covered by windows, then remaining single lines."""

    def merge_consecutive(line_numbers: Column) -> Column:
        run_starts = array_except(
            line_numbers, transform(line_numbers, lambda number: number + 1)
        )
        run_ends = array_except(
            line_numbers, transform(line_numbers, lambda number: number - 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct((first - 1).alias("after"), last.alias("last")),
        )

    multiline_chunks = F.filter(chunks, _is_multiline)
    window_only_lines = sort_array(
        array_except(_line_numbers(windows), _line_numbers(multiline_chunks))
    )
    single_lines = array_except(
        chunks["last"], _line_numbers(concat(multiline_chunks, windows))
    )
    return concat(
        multiline_chunks,
        bind_once(window_only_lines, merge_consecutive),
        _single_line_spans(single_lines),
    )


def _find_duplicate_spans(
    docs: DataFrame, radius: int, min_lines: int, passage_words: int
) -> DataFrame:
    """Return (doc, spans) for chunks and windows that duplicate an earlier one. A document's spans do not overlap."""
    if radius < 1 or passage_words < 1 or min_lines < 2:
        raise SettingsError(
            "radius and passage_words must be at least 1, and min_lines at least 2"
        )
    with workspace() as store:
        texts = shuffle_join(
            docs.select(doc_key(), "text"),
            _chunk_spans(docs, radius, passage_words, store),
            "doc",
        )
        slices = texts.select(
            "doc",
            inline_outer(
                bind_once(_split_lines(), lambda lines: _slice_spans(lines, min_lines))
            ),
        )
        slices = slices.filter(
            (size("lines") == 1) | (size(F.filter("lines", _is_non_blank)) >= min_lines)
        )
        slices = store(
            slices.select(
                "doc", "span", "is_window", array_join("lines", "\n").alias("bytes")
            )
        )
        first_occurrence = F.min(struct(isnull("doc.doc_id"), "doc", "span")).alias(
            "first"
        )
        originals = (
            slices.groupBy(xxhash64("bytes"), "bytes")
            .agg(first_occurrence)
            .select("first.doc", "first.span", "bytes")
        )

        # Identical windows can overlap, e.g. across three identical lines. A window only counts as a
        # duplicate if it starts after the first occurrence ends.
        join_key = struct("doc", unhex(md5("bytes")).alias("digest"))
        originals = originals.select(
            join_key.alias("first_key"), col("span.last").alias("first_end")
        )
        overlaps_original = (col("key") == col("first_key")) & (
            col("span.after") < col("first_end")
        )
        duplicates = slices.select(join_key.alias("key"), "span", "is_window").join(
            originals.hint("merge"), overlaps_original, "left_anti"
        )
        duplicates = duplicates.groupBy(col("key.doc").alias("doc")).agg(
            collect_set(when(~col("is_window"), col("span"))).alias("chunks"),
            collect_set(when(col("is_window"), col("span"))).alias("windows"),
        )
        return materialize(
            duplicates.select(
                "doc",
                _make_spans_disjoint(col("chunks"), col("windows")).alias("spans"),
            )
        )


def _line_numbers(spans: Column) -> Column:
    return flatten(
        transform(spans, lambda span: sequence(span["after"] + 1, span["last"]))
    )


def _remove_spans(spans: Column) -> Column:
    """Return the text with the lines in `spans` removed, or unchanged if `spans` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence_from_one(size(lines)), _line_numbers(spans)
        )
        return array_join(transform(remaining_numbers, lambda i: lines[i - 1]), "\n")

    return when(spans.isNull(), col("text")).otherwise(
        bind_once(_split_lines(), join_remaining)
    )


def remove_repeated_chunks(
    docs: DataFrame,
    radius: int = RADIUS,
    min_lines: int = MIN_LINES,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove duplicate passages from each text and report how much was removed.

    Returns one row (doc_id, n_chunks_removed, n_lines_removed, text) for each row (doc_id, text) of `docs`.

    Lines are split on line feeds and compared byte by byte. Within a repeated passage, a chunk has
    about `2 * radius + 1` lines; each run of removed lines outside such chunks counts as one more chunk.
    A passage with at least `min_lines` non-blank lines, or a line with more than `passage_words` words,
    is removed if it occurred earlier. A shorter line on its own is kept regardless of its frequency.
    Occurrences are ordered by doc_id, then by position in the text, so a line's first occurrence is
    always kept. Null ids sort last, and ties on id are broken by a hash of the text.

    Null and empty texts are returned unchanged, and texts of any length are searched in full.
    Rows with the same id and text are treated as one document and produce identical output.
    """
    spans = col("spans")
    duplicates = _find_duplicate_spans(docs, radius, min_lines, passage_words)
    texts = shuffle_join(docs.select(doc_key(), "text"), duplicates, "doc", "left")
    return texts.select(
        "doc.doc_id",
        coalesce(array_size(spans), lit(0)).alias("n_chunks_removed"),
        coalesce(array_size(_line_numbers(spans)), lit(0)).alias("n_lines_removed"),
        _remove_spans(spans).alias("text"),
    )


def drop_repeated_chunks(
    docs: DataFrame,
    radius: int = RADIUS,
    min_lines: int = MIN_LINES,
    passage_words: int = PASSAGE_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate texts as in `remove_repeated_chunks`, preserving all columns and dropping rows with no lines left.

    If given, `length_column` is updated to the new character count in rows that had lines removed.
    """
    duplicates = _find_duplicate_spans(docs, radius, min_lines, passage_words)

    def build_updates(decision: Column) -> dict[str, Column]:
        updates = {"text": _remove_spans(decision["spans"])}
        if length_column:
            updates[length_column] = when(
                decision.isNull(), col(length_column)
            ).otherwise(length(updates["text"]))
        return updates

    def has_lines_left(decision: Column) -> Column:
        return decision.isNull() | (
            size(_line_numbers(decision["spans"])) < size(_split_lines())
        )

    return apply_decisions(docs, duplicates, "left", build_updates, keep=has_lines_left)
