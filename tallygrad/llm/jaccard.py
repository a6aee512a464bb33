"""Exact Jaccard similarity self-join of documents on word n-grams, using a distributed prefix tree.

1. Count shingle frequencies across the corpus and apply a prefix filter: two similar sets must share
   a shingle in their prefixes (their rarest shingles). Most documents share no prefix shingle and need
   no further work. Identical sets are deduplicated.
2. Store each remaining set in the subtree of its most frequent prefix shingle, and use it to probe
   the other subtrees in which one of its prefix shingles occurs.
3. Split the subtrees and their probes into chunks of bounded size, which tasks search as tries.
   Tasks return a spanning forest and link counts, never the matching pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallygrad.errors import SettingsError
from tallygrad.llm.blocks import Block, build_word_blocks
from tallygrad.llm.components import connected_components
from tallygrad.llm.count_join import aggregate_corpus_counts, read_totals
from tallygrad.llm.frames import (
    DOC_KEY_TYPE,
    Materializer,
    apply_decisions,
    materialize,
    workspace,
)
from tallygrad.llm.prefix_tree import find_similar_sets
from tallygrad.llm.words import (
    distinct_pairs,
    mix64,
    ngram_hashes,
    group_indices,
    positions_in_group,
)
from tallygrad.plans.joins import lookup_join

# Approximate upper bounds on the number of sets and shingles in one chunk of a subtree.
MAX_CHUNK_SETS = 1 << 10
MAX_CHUNK_SHINGLES = 1 << 18

_PROFILE_SCHEMA = (
    f"row_id bigint, block_id bigint, doc {DOC_KEY_TYPE}, size bigint, "
    "hash_sum bigint, mixed_sum bigint, prefix array<bigint>"
)
_SET_KEY = ["size", "hash_sum", "mixed_sum"]


def _build_shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles and its distinct (document index, shingle index) pairs."""
    doc_indices = group_indices(block.counts)
    positions = positions_in_group(block.counts)
    is_complete = positions >= np.minimum(block.counts, width)[doc_indices] - 1
    shingles, shingle_indices = np.unique(
        ngram_hashes(block.words, block.counts, width)[is_complete], return_inverse=True
    )
    return shingles, *distinct_pairs(doc_indices[is_complete], shingle_indices)


def _count_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_indices = _build_shingle_sets(block, width)
    return shingles, np.bincount(shingle_indices)


def _build_profiles(
    blocks: DataFrame, frequencies: DataFrame, width: int, percent: int
) -> DataFrame:
    """Compute each document's set size, 128-bit set fingerprint, and prefix shingles shared with other documents."""

    def profile_block(block_rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block.from_row(block_rows)
        n_docs = len(block.counts)
        shingles, doc_indices, shingle_indices = _build_shingle_sets(block, width)
        shingles = shingles[shingle_indices]
        doc_freq = read_totals(totals)[shingle_indices]
        sizes = np.bincount(doc_indices, minlength=n_docs)
        hash_sums = np.zeros((2, n_docs), np.uint64)
        np.add.at(hash_sums[0], doc_indices, mixed := mix64(shingles))
        np.add.at(hash_sums[1], doc_indices, mix64(mixed))

        prefix_slots = (
            sizes * (100 - percent) // 100
            + 1
            - np.bincount(doc_indices[doc_freq == 1], minlength=n_docs)
        )
        shared = np.flatnonzero((doc_freq > 1) & (prefix_slots > 0)[doc_indices])
        shared = shared[np.lexsort((doc_freq[shared], doc_indices[shared]))]
        prefix = shared[
            positions_in_group(np.bincount(doc_indices[shared]))
            < prefix_slots[doc_indices[shared]]
        ]
        offsets = np.searchsorted(doc_indices[prefix], np.arange(n_docs + 1))
        return pa.table(
            {
                "row_id": block.block_id + np.arange(n_docs),
                "block_id": np.full(n_docs, block.block_id),
                "doc": block.docs,
                "size": sizes,
                "hash_sum": hash_sums[0].view(np.int64),
                "mixed_sum": hash_sums[1].view(np.int64),
                "prefix": pa.ListArray.from_arrays(
                    offsets, shingles[prefix].view(np.int64)
                ),
            }
        )

    return (
        blocks.groupBy("block_id")
        .cogroup(frequencies.groupBy("sender"))
        .applyInArrow(profile_block, _PROFILE_SCHEMA)
    )


def _assign_subtrees(sets: DataFrame, percent: int, store: Materializer) -> DataFrame:
    """Assign each set to subtrees, with `is_stored` marking whether it is stored there or only probes.

    For two sets in different subtrees, the one whose subtree has the rarer shingle probes the other's subtree.
    """
    postings = sets.select(
        "set_id", "block_id", "copies", "size", explode("prefix").alias("shingle")
    )
    posting_counts = store(
        postings.groupBy("shingle").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    home_subtree = F.max(struct("crowd", "shingle")).over(Window.partitionBy("set_id"))
    postings = store(
        lookup_join(postings, posting_counts, ["shingle"], "set_id").withColumn(
            "home", home_subtree
        )
    )
    size_bounds = postings.groupBy("shingle", col("home").alias("host")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    size_filter = (100 * col("size") >= percent * col("smallest")) & (
        100 * col("largest") >= percent * col("size")
    )
    probes = postings.join(size_bounds.hint("merge"), "shingle").filter(
        (col("host") > col("home")) & size_filter
    )
    stored = postings.filter(col("shingle") == col("home.shingle"))

    def to_assignments(
        df: DataFrame, subtree_column: str, is_stored: bool
    ) -> DataFrame:
        subtree = col(subtree_column)["shingle"].alias("subtree")
        return df.select(
            "set_id",
            "block_id",
            "copies",
            "size",
            subtree,
            lit(is_stored).alias("is_stored"),
        )

    return store(
        to_assignments(stored, "home", True).unionByName(
            to_assignments(probes, "host", False).distinct()
        )
    )


def _assign_chunks(assignments: DataFrame, store: Materializer) -> DataFrame:
    """Add each assignment's chunk index (`piece`) and the number of chunks to compare it with (`n_meetings`).

    Within a subtree, chunks of stored sets are numbered before chunks of probes.
    """

    def count_chunks(condition: Column) -> Column:
        n_sets = count_if(condition)
        n_shingles = F.sum(when(condition, col("size")).otherwise(0))
        return least(
            n_sets,
            ceil(greatest(n_sets / MAX_CHUNK_SETS, n_shingles / MAX_CHUNK_SHINGLES)),
        )

    is_stored = col("is_stored")
    subtrees = assignments.groupBy("subtree").agg(
        count("*").alias("n_visits"),
        count_chunks(is_stored).alias("n_stored"),
        count_chunks(~is_stored).alias("n_probing"),
    )
    n_stored = col("n_stored")
    n_probing = col("n_probing")
    set_hash = xxhash64("set_id")
    return lookup_join(
        assignments, store(subtrees.filter("n_visits > 1")), ["subtree"], "set_id"
    ).select(
        "set_id",
        "block_id",
        "copies",
        "subtree",
        when(is_stored, pmod(set_hash, n_stored))
        .otherwise(n_stored + pmod(set_hash, n_probing))
        .alias("piece"),
        when(is_stored, n_stored + n_probing).otherwise(n_stored).alias("n_meetings"),
    )


def _find_similar_sets(
    blocks: DataFrame, assignments: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return one row (set_id, root, n_links) per set and chunk pair in which the set has matches."""

    def add_shingles(block_assignments: pa.Table, block_rows: pa.Table) -> pa.Table:
        sets = []
        if block_assignments.num_rows:
            block = Block.from_row(block_rows)
            selected = block_assignments["set_id"].to_numpy() - block.block_id
            shingles, doc_indices, shingle_indices = _build_shingle_sets(
                block.only(selected), width
            )
            spans = zip(
                np.searchsorted(doc_indices, selected),
                np.searchsorted(doc_indices, selected + 1),
            )
            sets = [
                shingles[shingle_indices[start:end]].tobytes() for start, end in spans
            ]
        return block_assignments.append_column("shingles", pa.array(sets, pa.binary()))

    def compare_chunks(rows: pa.Table) -> pa.Table:
        order = np.argsort(chunk_ids := rows["piece"].to_numpy())
        set_ids = rows["set_id"].to_numpy()[order]
        copies = rows["copies"].to_numpy()[order]
        roots = set_ids.copy()
        n_links = np.zeros_like(set_ids)
        low = rows["low"][0].as_py()
        high = rows["high"][0].as_py()
        if len(set_ids) > 1 and (chunk_ids.min(), chunk_ids.max()) == (low, high):
            sets = [
                np.frombuffer(rows["shingles"][row].as_buffer(), np.uint64)
                for row in order
            ]
            for stored_index, matches in find_similar_sets(
                sets, np.count_nonzero(chunk_ids == low), percent
            ):
                n_links[stored_index] += copies[matches].sum()
                n_links[matches] += copies[stored_index]
                linked_roots = roots[np.append(matches, stored_index)]
                if linked_roots.min() < linked_roots.max():
                    roots[np.isin(roots, linked_roots)] = linked_roots.min()
        return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    cogrouped = assignments.groupBy("block_id").cogroup(blocks.groupBy("block_id"))
    sets = cogrouped.applyInArrow(
        add_shingles, f"{assignments.schema.toDDL()}, shingles binary"
    )
    chunk_pairs = sets.withColumn(
        "other", explode(sequence(lit(0), col("n_meetings") - 1))
    ).withColumns({"low": least("piece", "other"), "high": greatest("piece", "other")})
    chunk_pairs = chunk_pairs.drop("block_id", "n_meetings", "other").groupBy(
        "subtree", "low", "high"
    )
    return chunk_pairs.applyInArrow(
        compare_chunks, "set_id bigint, root bigint, n_links bigint"
    )


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return (doc, n_shingles, first, n_links) per row, where `first` is the key of its component's first document."""
    if width < 1 or not 0 < percent <= 100:
        raise SettingsError(
            "shingles need at least one word, and the similarity must be in (0, 100] percent"
        )
    with workspace() as store:
        blocks = store(build_word_blocks(docs))
        frequencies = store(
            aggregate_corpus_counts(
                blocks, blocks.count(), partial(_count_shingles, width=width)
            )
        )
        profiles = store(_build_profiles(blocks, frequencies, width, percent))
        representative = F.min(
            struct(col("row_id").alias("set_id"), "block_id", "prefix")
        ).alias("one")
        sets = (
            profiles.filter("size > 0")
            .groupBy(*_SET_KEY)
            .agg(representative, count("*").alias("copies"))
        )
        sets = store(sets.select(*_SET_KEY, "one.*", "copies"))

        matches = store(
            _find_similar_sets(
                blocks,
                _assign_chunks(_assign_subtrees(sets, percent, store), store),
                width,
                percent,
            )
        )
        edges = matches.filter("set_id > root").select(
            col("set_id").alias("node"), "root"
        )
        roots = connected_components(edges, store).withColumnRenamed("node", "set_id")
        degrees = matches.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        sets = sets.join(roots, "set_id", "left").join(degrees, "set_id", "left")
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        sets = store(
            sets.select(
                *_SET_KEY,
                coalesce("root", "set_id").alias("root"),
                n_links.alias("n_links"),
            )
        )

        members = store(
            lookup_join(
                profiles.select("row_id", "doc", *_SET_KEY),
                sets,
                _SET_KEY,
                "row_id",
                "left",
            )
        )
        first_doc = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"].alias("first")
        first_docs = store(members.filter("n_links > 0").groupBy("root").agg(first_doc))
        return materialize(
            lookup_join(members, first_docs, ["root"], "row_id", "left").select(
                "doc",
                col("size").alias("n_shingles"),
                coalesce("first", "doc").alias("first"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns one row (doc_id, n_shingles, component_id, n_links) for each row (doc_id, text) of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
    `width`-word shingles; a shorter document has a single shingle of all its words. Shingles are
    compared by 64-bit hash. Two rows are linked if their intersection is at least `percent` percent of
    their union. `component_id` is the smallest id in the connected component, and `n_links` is the
    number of other rows linked to the row, including its duplicates. There are no false negatives.

    A null or empty text has an empty set and no links. Texts are never truncated. Repeated rows
    count as duplicates of each other. `component_id` is null only if every id in the component is null.
    """
    return _assign_components(docs, width, percent).select(
        "doc.doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component of `jaccard_components`, preserving all columns.

    Ties on id are broken by a hash of the text. Documents without words have no links and are kept,
    but rows with the same id and text are still deduplicated.
    """
    first_docs = (
        _assign_components(docs, width, percent)
        .select(col("first").alias("doc"))
        .distinct()
    )
    return apply_decisions(docs, first_docs, "left_semi", drop_repeats=True)
