"""Single-pass aggregation over training examples with a broadcast model.

Feature hashing fixes the model size at labels x buckets, regardless of corpus size. When the model
is small, the iterative trainers broadcast the weights and each task returns fixed-size partial
sums, so the examples are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import transform

from tallygrad.functions.hashing import word_hash
from tallygrad.functions.numeric import MARGIN_LIMIT
from tallygrad.plans.sums import sum_over_partitions

# 16 MiB of doubles, or 14 labels of 150,000 buckets each. Each task returns a result of the same size.
MAX_BROADCAST_WEIGHTS = 1 << 21

Batches = Iterator[pa.RecordBatch]
Shape = int | tuple[int, ...]


def with_hashes(examples: DataFrame) -> DataFrame:
    """Replace `tokens` with `hashes`, which can be mapped to any number of buckets."""
    return examples.withColumn("hashes", transform("tokens", word_hash)).drop("tokens")


def clipped_sigmoid(margins: np.ndarray) -> np.ndarray:
    """NumPy equivalent of `functions.numeric.sigmoid`."""
    return 1 / (
        1 + np.exp(-np.minimum(np.maximum(margins, -MARGIN_LIMIT), MARGIN_LIMIT))
    )


def log_loss_sum(margins: np.ndarray, y: np.ndarray, clip: bool = True) -> float:
    """Return the total log loss of the margins against their 0/1 targets."""
    if clip:
        margins = margins.clip(-MARGIN_LIMIT, MARGIN_LIMIT)
    return float((np.logaddexp(0, margins) - y * margins).sum())


class ExampleBatch:
    """An Arrow batch of examples as a sparse matrix of token counts, with `y` shaped labels x examples.

    Uses CSR layout: example i is the slice `starts[i]:starts[i + 1]` of `buckets` and `tf`.
    """

    def __init__(self, batch: pa.RecordBatch, n_buckets: int):
        self.size = batch.num_rows
        self.n_buckets = n_buckets
        self.y = np.ascontiguousarray(
            batch["y"].flatten().to_numpy().reshape(self.size, -1).T, float
        )
        coords = np.repeat(
            np.arange(self.size) << 32, batch["hashes"].value_lengths().to_numpy()
        )
        coords |= batch["hashes"].flatten().to_numpy().astype(np.uint32) % np.uint32(
            n_buckets
        )
        coords, tf = np.unique(coords, return_counts=True)
        self.examples = coords >> 32
        self.buckets = coords & 0xFFFFFFFF
        self.tf = tf.astype(float)
        self.starts = np.searchsorted(self.examples, np.arange(self.size + 1))
        self._with_tokens = np.flatnonzero(np.diff(self.starts))
        self._scratch = np.empty(len(coords))

    def _times_tf(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.multiply(
            values.take(indices, out=self._scratch, mode="clip"),
            self.tf,
            out=self._scratch,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of tf x weight for each example."""
        margins = np.zeros(self.size)
        terms = self._times_tf(weights, self.buckets)
        margins[self._with_tokens] = np.add.reduceat(
            terms, self.starts[self._with_tokens]
        )
        return margins

    def bucket_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the tf-weighted sum of the per-example `values` for each bucket."""
        return np.bincount(
            self.buckets, self._times_tf(values, self.examples), self.n_buckets
        )


class SumBuffer(SimpleNamespace):
    """Named, zero-initialized views into a single `flat` array, so they can be serialized and summed together."""

    def __init__(self, shapes: dict[str, Shape]):
        ends = np.cumsum([np.prod(shape, dtype=int) for shape in shapes.values()])
        self.flat = np.zeros(ends[-1])
        for (name, shape), view in zip(shapes.items(), np.split(self.flat, ends)):
            setattr(self, name, view.reshape(shape))


def sum_over_examples(
    examples: DataFrame,
    model: Any,
    accumulate: Callable[[Batches, Any, SumBuffer], None],
    **shapes: Shape,
) -> SumBuffer:
    """Run `accumulate(batches, model, sums)` on each partition and merge the partial sums.

    Each keyword argument gives the name and shape of a sum. The caller must ensure the model fits in a broadcast.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    total = SumBuffer(shapes)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = SumBuffer(shapes)
        accumulate(
            (batch for batch in batches if batch.num_rows), broadcast_model.value, sums
        )
        return sums.flat

    try:
        total.flat += sum_over_partitions(
            examples, aggregate_partition, len(total.flat)
        )
    finally:
        broadcast_model.destroy()
    return total


def weight_rows(
    labels: Sequence[str], buckets: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Convert a labels x `buckets` weight matrix to `(label, bucket_no, weight)` rows."""
    names = pa.array(labels, pa.string()).take(
        np.repeat(np.arange(len(labels)), len(buckets))
    )
    return pa.table(
        {
            "label": names,
            "bucket_no": np.tile(buckets.astype(np.int32), len(labels)),
            "weight": weights.ravel(),
        }
    )
