"""Detect benchmark questions in documents, even if their numbers, names or units were changed.

Both sides are canonicalized into templates, whose token windows are hashed and joined. Windows that
match at the same offset form one occurrence. An occurrence counts only if its slots are filled
consistently: the question's values must map one-to-one to the document's.
Complete copies of a question are also matched verbatim, however short the question is.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallygrad.errors import SettingsError
from tallygrad.llm.expressions import bind_once
from tallygrad.llm.frames import apply_decisions, doc_key, materialize, workspace
from tallygrad.llm.templates import (
    CASELESS,
    LITERAL,
    NAME,
    NAMED,
    CANONICAL_FORMS,
    VERBATIM,
    Templates,
    canonicalize,
)
from tallygrad.llm.words import split_batches_by_size, mix64, ngram_hashes
from tallygrad.plans.joins import fits_broadcast

# Bloom filter bits per benchmark window, capped at 32 MB in total. A fuller filter only sends more false positives to the join.
_BLOOM_BITS_PER_WINDOW = 1 << 10
_MAX_BLOOM_BITS = 1 << 28
# Every benchmark window becomes a row, so the benchmark is processed in small batches.
_BENCHMARK_BATCH_BYTES = 1 << 18
# The low bits of a slot store its token kind.
_KIND_BITS = 3
_WINDOW_COLUMNS = (
    "reading int, n_tokens bigint, hash bigint, start bigint, slots array<bigint>"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have `window` tokens; a shorter item is a single window. A window with fewer than
    `min_literals` non-placeholder words matches only with the item's original values. An occurrence
    must reach `min_consistency`, the fraction of its slot value pairs that map one-to-one. Together,
    occurrences must cover `min_coverage` of the item's tokens, or `min_tokens` of a long item.

    Values can coincide by chance, so the consistent windows of an occurrence below `min_consistency`
    still count if they cover `min_tokens`. Multiple mismatches that include a name indicate a different
    question, in which case only contiguous runs of `min_tokens` with the item's original names count.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.9
    min_coverage: float = 0.6
    min_tokens: int = 13

    def __post_init__(self):
        if not 1 <= self.min_literals <= self.window:
            raise SettingsError(
                "min_literals must lie between 1 and the length of a window"
            )


def _hash_windows(
    templates: Templates, width: int, min_literals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the window ending at each token, and whether that window allows value substitution."""
    is_literal = templates.kinds == LITERAL
    n_literals = np.cumsum(is_literal)
    n_literals[width:] = n_literals[width:] - n_literals[:-width]
    allows_substitution = n_literals >= min_literals
    # Hash windows with few literals by value; otherwise they would join to every list of numbers in the corpus.
    hashes = ngram_hashes(templates.values, templates.counts, width)
    if not is_literal.all():
        hashes = np.where(
            allows_substitution,
            ngram_hashes(templates.symbols, templates.counts, width),
            hashes,
        )
    return hashes, allows_substitution


def _extract_windows(
    texts: DataFrame,
    window_specs: Sequence[tuple[int, int]],
    min_literals: int,
    bloom_filter: Broadcast | None,
) -> DataFrame:
    """Extract template windows from (id, text) rows. `slots` holds each placeholder's value hash, and 0 for literals.

    `window_specs` are (canonical form, width) pairs. If `bloom_filter` is given, only windows that pass it are emitted.
    """

    def emit_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            split_batches_by_size(batches)
            if bloom_filter
            else split_batches_by_size(batches, _BENCHMARK_BATCH_BYTES)
        ):
            for form, templates in enumerate(canonicalize(batch["text"])):
                text_ends = np.cumsum(templates.counts)
                for width in (
                    width for spec_form, width in window_specs if spec_form == form
                ):
                    hashes, allows_substitution = _hash_windows(
                        templates, width, min_literals
                    )
                    hashes = mix64(hashes + np.uint64(form)).view(np.int64)
                    end_indices = (
                        np.flatnonzero(_might_contain(bloom_filter.value, hashes))
                        if bloom_filter
                        else np.arange(len(hashes))
                    )
                    row_indices = np.searchsorted(text_ends, end_indices, side="right")
                    starts = (
                        end_indices
                        - width
                        + 1
                        - (text_ends - templates.counts)[row_indices]
                    )
                    end_indices, row_indices, starts = (
                        column[starts >= 0]
                        for column in (end_indices, row_indices, starts)
                    )
                    token_indices = (
                        end_indices[:, None] + np.arange(1 - width, 1)
                    ).ravel()
                    is_slot = (templates.kinds[token_indices] != LITERAL) & np.repeat(
                        allows_substitution[end_indices], width
                    )
                    slots = (
                        templates.values[token_indices].view(np.int64) & ~_KIND_BITS
                        | templates.kinds[token_indices]
                    ) * is_slot
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(row_indices),
                            "reading": np.full(len(row_indices), form, np.int32),
                            "n_tokens": templates.counts[row_indices],
                            "hash": hashes[end_indices],
                            "start": starts,
                            "slots": pa.ListArray.from_arrays(
                                np.arange(len(end_indices) + 1) * width, slots
                            ),
                        }
                    )

    return texts.mapInArrow(
        emit_windows,
        f"id {texts.schema['id'].dataType.simpleString()}, {_WINDOW_COLUMNS}",
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of bounded size that sets one bit per window hash."""
    n_bits = min(_MAX_BLOOM_BITS, _BLOOM_BITS_PER_WINDOW << n_windows.bit_length())
    bit_indices = windows.select(col("hash").bitwiseAND(n_bits - 1).alias("bit"))
    cells = bit_indices.groupBy(shiftright("bit", 6).alias("cell")).agg(
        expr("bit_or(shiftleft(1L, bit & 63)) AS bits")
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    nonzero_cells = cells.toArrow()
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bloom_filter[(hashes >> 6) & (len(bloom_filter) - 1)] >> (hashes & 63) & 1


def _count_mismatches(substitutions: Column) -> Column:
    """Count the distinct (old, new) pairs in excess of a one-to-one mapping."""
    return size(substitutions) - least(
        *(size(array_distinct(substitutions[side])) for side in ("old", "new"))
    )


def _is_consistent(substitutions: Column, rules: MatchRules) -> Column:
    consistency = try_divide(
        size(substitutions) - _count_mismatches(substitutions), size(substitutions)
    )
    return coalesce(consistency, lit(1.0)) >= rules.min_consistency


def _filter_consecutive_runs(positions: Column, min_length: int) -> Column:
    """Filter distinct positions to those in a run of at least `min_length` consecutive values."""

    def find_run_starts(sorted_positions: Column) -> Column:
        return F.filter(
            sorted_positions,
            lambda position, i: get(sorted_positions, i + min_length - 1)
            == position + min_length - 1,
        )

    runs = transform(
        bind_once(sort_array(positions), find_run_starts),
        lambda start: sequence(start, start + min_length - 1),
    )
    return array_distinct(flatten(runs))


def _match_occurrences(
    doc_windows: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the item's validly `covered` tokens (or null) and whether any slot `changed`, per document, item and offset."""
    items = item_windows.select(
        "hash", struct("id", "n_tokens", "start", "slots").alias("item")
    )
    matches = doc_windows.join(
        items.hint("broadcast" if fits_broadcast(item_windows) else "shuffle_hash"),
        "hash",
    )
    slot_pairs = zip_with(
        "item.slots",
        "slots",
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    window_substitutions = array_distinct(
        F.filter(slot_pairs, lambda pair: pair["old"] != 0)
    )
    matched_tokens = matches.select(
        col("id").alias("doc"),
        col("item.id").alias("item"),
        "reading",
        "item.n_tokens",
        "item.start",
        (col("start") - col("item.start")).alias("offset"),
        bind_once(
            window_substitutions,
            lambda substitutions: _is_consistent(substitutions, rules),
        ).alias("is_sound"),
        slot_pairs.alias("pairs"),
    ).select("*", posexplode("pairs"))
    token_index = col("start") + col("pos")
    substitutions = col("fillings")
    occurrences = matched_tokens.groupBy(
        "doc", "item", "reading", "n_tokens", "offset"
    ).agg(
        collect_set(token_index).alias("matched"),
        collect_set(when(col("is_sound"), token_index)).alias("sound"),
        collect_set(when(col("col.old") != 0, col("col"))).alias("fillings"),
    )
    name_substitutions = F.filter(
        substitutions, lambda pair: pair["old"].bitwiseAND(_KIND_BITS) == NAME
    )
    is_chance_mismatch = (col("reading") == NAMED) & (
        (_count_mismatches(name_substitutions) == 0)
        | (_count_mismatches(substitutions) == 1)
    )
    # Tokens in the verbatim form can be single characters, so only a match of the whole item counts there.
    covered = (
        when(
            col("reading") == VERBATIM,
            when(size("matched") == col("n_tokens"), col("matched")),
        )
        .when(_is_consistent(substitutions, rules), col("matched"))
        .when(is_chance_mismatch & (size("sound") >= rules.min_tokens), col("sound"))
        .when(
            col("reading") == CASELESS,
            _filter_consecutive_runs(col("sound"), rules.min_tokens),
        )
    )
    has_changed_slot = exists(substitutions, lambda pair: pair["old"] != pair["new"])
    return occurrences.withColumns({"covered": covered, "changed": has_changed_slot})


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one (doc, item_id, coverage, reparameterized) row for each benchmark item found in each document.

    `docs` must have doc_id and text, and `benchmark` item_id and text. `doc` is the key built by `frames.doc_key`.
    """
    items = benchmark.select(
        struct("item_id", xxhash64("text").alias("content")).alias("id"), "text"
    ).distinct()
    with workspace() as checkpoint:
        window_specs = [
            (form, width)
            for form in CANONICAL_FORMS
            for width in range(1, rules.window + 1)
        ]
        item_windows, width = _extract_windows(
            items, window_specs, rules.min_literals, None
        ), size("slots")
        item_windows = checkpoint(
            item_windows.filter(width == least("n_tokens", lit(rules.window)))
        )
        n_windows, window_specs = item_windows.agg(
            count("*"), collect_set(struct("reading", width))
        ).first()
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows, n_windows)
        )

        doc_windows = _extract_windows(
            docs.select(doc_key().alias("id"), "text"),
            window_specs,
            rules.min_literals,
            bloom_filter,
        )
        occurrences = _match_occurrences(doc_windows, item_windows, rules)
        covered = occurrences.withColumn("token", explode("covered")).groupBy(
            "doc", "item", "reading", "n_tokens"
        )
        covered = covered.agg(
            count_distinct("token").alias("n_covered"),
            F.max("changed").alias("changed"),
        )
        coverage = col("n_covered") / col("n_tokens")
        leaks = covered.filter(
            (coverage >= rules.min_coverage) | (col("n_covered") >= rules.min_tokens)
        )
        best_match = F.max(
            struct(coverage.alias("coverage"), (~col("changed")).alias("verbatim"))
        )
        leaks = leaks.groupBy("doc", "item").agg(
            best_match["coverage"].alias("coverage"),
            best_match["verbatim"].alias("verbatim"),
        )
        leaks = materialize(
            leaks.selectExpr(
                "doc", "item.item_id", "coverage", "NOT verbatim AS reparameterized"
            )
        )
    bloom_filter.destroy()
    return leaks


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one (doc_id, contaminated, n_items, item_id, coverage, reparameterized) row for each row of `docs`.

    The last three columns describe the item with the highest coverage, with ties broken by smallest item_id.
    It is `reparameterized` if a number, name or unit differs. Clean documents get null, 0 and false.

    Null and empty documents are clean. Null, empty and punctuation-only items match nothing.
    Every other item is detected wherever its words appear verbatim, even if it is a single word.
    Texts are searched in full regardless of length. Ids may be null or duplicated. Duplicate documents
    get identical rows, and duplicate items count once. With an empty benchmark every document is clean.
    """
    best_match = F.min(
        struct(
            (-col("coverage")).alias("rank"), "item_id", "coverage", "reparameterized"
        )
    )
    leaks = (
        find_contamination(docs, benchmark, rules)
        .groupBy("doc")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    flagged = docs.select(doc_key()).join(leaks, "doc", "left")
    return flagged.select(
        "doc.doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterized", lit(False)).alias("reparameterized"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contamination` would flag, keeping all columns."""
    return apply_decisions(
        docs, find_contamination(docs, benchmark, rules).select("doc"), "left_anti"
    )
