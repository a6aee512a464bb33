"""Join each block's n-grams to their corpus-wide counts.

Each block pre-aggregates its n-grams and emits one sorted run per hash partition. Each partition
merges its runs into a shard of the count table, joins the runs to it, and returns the totals to each
block. A frequent n-gram is therefore shuffled only once per block, at a cost of about six bytes.

With more than `2^FAN_OUT_BITS` blocks, runs are combined and repartitioned in a multi-level tree aggregation.
Every group therefore holds about as many n-grams as one block, regardless of corpus size and skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallygrad.llm.blocks import Block, pack, unpack

FAN_OUT_BITS = 10

_RUN_SCHEMA = "sender bigint, part bigint, hashes binary, counts binary"
_TOTALS_SCHEMA = "sender bigint, part bigint, totals binary"

BlockCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def _partition_hash_counts(
    sender: int, hashes: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> pa.Table:
    """Partition sorted hashes and their counts by hash prefix, delta-encoding the hashes of each run."""
    partition_ids = (hashes >> (64 - prefix_bits)).view(np.int64)
    run_starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[run_starts] = hashes[run_starts]
    return pa.table(
        {
            "sender": np.full(len(run_starts), sender),
            "part": partition_ids[run_starts],
            "hashes": pa.array(
                [pack(run) for run in np.split(deltas, run_starts)[1:]], pa.binary()
            ),
            "counts": pa.array(
                [pack(run) for run in np.split(counts, run_starts)[1:]], pa.binary()
            ),
        }
    )


class _CountTable:
    """Distinct `hashes` and summed `counts` for a set of runs, with an index from each run entry to its table row."""

    def __init__(self, runs: pa.Table):
        run_hashes = [
            np.cumsum(unpack(deltas, np.uint64))
            for deltas in runs["hashes"].to_pylist()
        ]
        self._addresses = runs.select(["sender", "part"])
        self._ends = np.cumsum([len(run) for run in run_hashes])
        self.hashes, self._rows = np.unique(
            np.concatenate(run_hashes), return_inverse=True
        )
        self.counts = np.zeros(len(self.hashes), np.int64)
        np.add.at(
            self.counts,
            self._rows,
            np.concatenate([unpack(run) for run in runs["counts"].to_pylist()]),
        )

    def join(self, totals: np.ndarray | None = None) -> pa.Table:
        """Look up the summed count of every entry in each run, using `totals` instead of `counts` if given."""
        joined = (self.counts if totals is None else totals)[self._rows]
        return self._addresses.append_column(
            "totals", pa.array(map(pack, np.split(joined, self._ends[:-1])))
        )


def read_totals(rows: pa.Table) -> np.ndarray:
    """Decode one sender's `aggregate_corpus_counts` rows into a single array aligned with the sender's hashes."""
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *map(unpack, rows.sort_by("part")["totals"].to_pylist()),
        ]
    )


def _join_totals(runs: DataFrame, level_bits: list[int]) -> DataFrame:
    """Join `runs`, partitioned by `level_bits[0]` leading bits, to a count table partitioned by `level_bits[-1]` bits."""
    if len(level_bits) == 1:
        return runs.groupBy("part").applyInArrow(
            lambda rows: _CountTable(rows).join(), _TOTALS_SCHEMA
        )

    def combine_runs(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return _partition_hash_counts(
            rows["team"][0].as_py(), table.hashes, table.counts, level_bits[1]
        )

    n_salts = 1 << (level_bits[-1] - level_bits[0])
    salted_runs = runs.withColumn(
        "team", col("part") * n_salts + pmod(xxhash64("sender"), lit(n_salts))
    )
    totals = _join_totals(
        salted_runs.groupBy("team").applyInArrow(combine_runs, _RUN_SCHEMA),
        level_bits[1:],
    )
    cogrouped = (
        salted_runs.toDF(*salted_runs.columns)
        .groupBy("team")
        .cogroup(totals.groupBy("sender"))
    )
    return cogrouped.applyInArrow(
        lambda rows, group_totals: _CountTable(rows).join(read_totals(group_totals)),
        _TOTALS_SCHEMA,
    )


def aggregate_corpus_counts(
    blocks: DataFrame, n_blocks: int, count_fn: BlockCounter
) -> DataFrame:
    """Sum counts over all materialized `blocks`. `count_fn` returns a block's sorted distinct hashes and their counts.

    Returns (sender, part, totals), where `sender` is the block id. Decode the rows with `read_totals`.
    """
    total_bits = max(1, (n_blocks - 1).bit_length())
    n_levels = -(-total_bits // FAN_OUT_BITS)
    level_bits = [
        -(-total_bits * level // n_levels) for level in range(1, n_levels + 1)
    ]

    def emit_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                block = Block.from_row(batch, row_index)
                yield from _partition_hash_counts(
                    block.block_id, *count_fn(block), level_bits[0]
                ).to_batches()

    return _join_totals(blocks.mapInArrow(emit_runs, _RUN_SCHEMA), level_bits)
