"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

Each n-gram order has a count table, partitioned by n-gram hash. The documents' n-grams are
exploded and joined to it, and the word scores are summed per document.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, try_divide, when

from tallygrad.errors import SettingsError
from tallygrad.llm.blocks import Block, build_word_blocks
from tallygrad.llm.count_join import aggregate_corpus_counts, read_totals
from tallygrad.llm.frames import materialize, workspace
from tallygrad.llm.words import ngram_hashes, group_indices, positions_in_group

_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, log_score double"


def _count_ngrams(
    block: Block, n: int, has_training: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-gram hashes and their counts.

    Training blocks have negative ids. With a training corpus, the other blocks emit zero counts,
    so they look up the totals without contributing to them.
    """
    ngrams = ngram_hashes(block.words, block.counts, n)[
        positions_in_group(block.counts) >= n - 1
    ]
    hashes, counts = np.unique(ngrams, return_counts=True)
    return hashes, counts * (block.block_id < 0 or not has_training)


def _ngram_counts_by_word(
    block: Block, n: int, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if fewer than `n - 1` words precede it."""
    is_complete = positions_in_group(block.counts) >= n - 1
    _, ngram_indices = np.unique(
        ngram_hashes(block.words, block.counts, n)[is_complete], return_inverse=True
    )
    counts = np.zeros(len(is_complete), np.int64)
    counts[is_complete] = totals[ngram_indices]
    if leave_one_out:
        _, pair_indices, in_doc_counts = np.unique(
            group_indices(block.counts)[is_complete] << 32 | ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts[is_complete] -= in_doc_counts[pair_indices]
    return counts


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score documents with a stupid-backoff n-gram model.

    Returns one row (doc_id, n_words, n_backoffs, log_score, perplexity) for each row (doc_id, text) of `docs`.

    A word's score is count(context, word) / count(context), where the context is up to `order - 1`
    preceding words. For an unseen n-gram, the first context word is dropped and the score is multiplied
    by `backoff`. An out-of-vocabulary word backs off once more, to 1 / total word count. `log_score` is
    the sum of the natural logarithms. Scores are not probabilities, so `perplexity` is only useful for
    ranking: higher values mean less similar to the training text.

    Counts come from all of `training`, which has the same columns. If it is omitted, each row is scored
    leave-one-out against the rest of `docs`; counting a row's own n-grams would prevent any backoff.

    Text is split on ASCII whitespace, with A-Z lowercased, and words are compared by 64-bit hash.
    A null or empty text has no words, a log score of 0 and a null perplexity. Texts are never
    truncated. Ids may be null or duplicated; duplicate rows are each counted and scored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise SettingsError(
            "the order must be at least 1, and the backoff factor in (0, 1]"
        )
    has_training = training is not None
    blocks = build_word_blocks(docs)
    if has_training:
        blocks = blocks.unionByName(
            build_word_blocks(training).withColumn("block_id", -1 - col("block_id"))
        )
    is_training = col("block_id") < 0

    def score_block(block_rows: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block.from_row(block_rows)
        doc_indices = group_indices(block.counts)
        positions = positions_in_group(block.counts)
        context_counts = np.maximum(
            1, n_training_words - block.counts * (not has_training)
        )[doc_indices]
        ratios = 1 / context_counts
        backoffs = np.zeros(len(doc_indices), np.int64)
        for n in range(1, order + 1):
            counts = _ngram_counts_by_word(
                block,
                n,
                read_totals(totals.filter(pc.field("n") == n)),
                not has_training,
            )
            np.divide(
                counts, np.maximum(context_counts, counts), out=ratios, where=counts > 0
            )
            backoffs = np.where(counts > 0, 0, backoffs + (positions >= n - 1))
            context_counts = np.roll(counts, 1)
        n_backoffs = np.bincount(doc_indices, backoffs, len(block.counts))
        return pa.table(
            {
                "doc_id": block.docs.field("doc_id"),
                "n_words": block.counts,
                "n_backoffs": n_backoffs.astype(np.int64),
                "log_score": np.bincount(doc_indices, np.log(ratios), len(block.counts))
                + n_backoffs * np.log(backoff),
            }
        )

    with workspace() as store:
        blocks = store(blocks)
        training_words = when(is_training == has_training, col("n_words"))
        n_blocks, n_training_words = blocks.agg(
            count("*"), coalesce(F.sum(training_words), lit(0))
        ).first()
        count_tables = []
        for n in range(1, order + 1):
            totals = aggregate_corpus_counts(
                blocks, n_blocks, partial(_count_ngrams, n=n, has_training=has_training)
            )
            count_tables.append(store(totals).withColumn("n", lit(n)))
        ngram_totals = reduce(DataFrame.unionByName, count_tables).filter(
            col("sender") >= 0
        )
        cogrouped = (
            blocks.filter(~is_training)
            .groupBy("block_id")
            .cogroup(ngram_totals.groupBy("sender"))
        )
        scores = materialize(cogrouped.applyInArrow(score_block, _SCORE_SCHEMA))
    return scores.withColumn(
        "perplexity", exp(try_divide(-col("log_score"), col("n_words")))
    )
