"""Broadcast and distributed representations of a model during training, chosen by model size.

Both implement `updated`, which calls `learner(batches, weights, sums)` on subsets of the
examples, where `weights` is a labels x buckets array, and aggregates the partial sums:

    change, kept, divisor   the new weights are (kept * weights + change) / divisor
    touches                 positive for buckets that occur in the examples
    loss, n_examples        metrics reported to the caller
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from tallygrad.functions.arrays import vectors_to_matrix, matrix_to_vectors
from tallygrad.functions.vectors import build_array
from tallygrad.operators.labels import LabelSet, pivot_labels
from tallygrad.operators.logistic.passes import (
    MAX_BROADCAST_WEIGHTS,
    Batches,
    Shape,
    SumBuffer,
    sum_over_examples,
    weight_rows,
)
from tallygrad.operators.logistic.shards import shard_without_shuffle
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.scratch import (
    ScratchTable,
    materialize,
    create_small_df,
    stage_arrow_table,
)
from tallygrad.plans.sums import sum_vectors

Learner = Callable[[Batches, np.ndarray, SumBuffer], None]


@dataclass(frozen=True)
class UpdateResult:
    """The updated model and each label's mean log loss on the examples used for the update."""

    model: Model
    n_examples: int
    losses: np.ndarray


def _accumulator_shapes(n_labels: int, n_buckets: int) -> dict[str, Shape]:
    scalars = dict.fromkeys(["kept", "divisor", "n_examples"], ())
    return {
        **scalars,
        "loss": n_labels,
        "touches": n_buckets,
        "change": (n_labels, n_buckets),
    }


@dataclass(frozen=True)
class BroadcastModel:
    """A model whose weight array is broadcast, so updates do not shuffle the examples."""

    labels: LabelSet
    weights: np.ndarray
    touched: np.ndarray

    def updated(self, examples: DataFrame, learner: Learner) -> UpdateResult:
        sums = sum_over_examples(
            examples, self.weights, learner, **_accumulator_shapes(*self.weights.shape)
        )
        if not sums.n_examples:
            return UpdateResult(self, 0, sums.loss)
        weights = (sums.kept * self.weights + sums.change) / sums.divisor
        model = BroadcastModel(self.labels, weights, self.touched | (sums.touches > 0))
        return UpdateResult(model, int(sums.n_examples), sums.loss / sums.n_examples)

    def squared_sums(self) -> np.ndarray:
        return (self.weights**2).sum(axis=1)

    def rows(self) -> pa.Table:
        """Return one row per label and active bucket."""
        return weight_rows(
            self.labels.names,
            np.flatnonzero(self.touched),
            self.weights[:, self.touched],
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return stage_arrow_table(spark, self.rows())


@dataclass(frozen=True)
class DistributedModel:
    """A model stored as a `(bucket_no, weight)` table of arrays. Each shard receives only the buckets it uses."""

    labels: LabelSet
    n_buckets: int
    vectors: DataFrame

    def updated(self, examples: DataFrame, learner: Learner) -> UpdateResult:
        width = len(self.labels)
        n_buckets = self.n_buckets
        deltas = self._with_weights(examples).mapInArrow(
            lambda batches: _train_per_shard(batches, learner, width, n_buckets),
            "bucket_no int, change array<double>",
        )
        sums = materialize(sum_vectors(deltas, ["bucket_no"], "change", width + 3))
        totals = sums.filter("bucket_no IS NULL").first()
        if totals is None:
            return UpdateResult(self, 0, np.zeros(width))
        *loss, decay_sum, divisor, n_examples = totals.change
        weight = build_array(
            width,
            f"({decay_sum}D * nvl(weight[{{k}}], 0) + nvl(change[{{k}}], 0)) / {divisor}D",
        )
        merged_df = self.vectors.join(sums.dropna(), "bucket_no", "full").select(
            "bucket_no", weight.alias("weight")
        )
        return UpdateResult(
            replace(self, vectors=ScratchTable(merged_df).read()),
            int(n_examples),
            np.divide(loss, n_examples),
        )

    def _with_weights(self, examples: DataFrame) -> DataFrame:
        """Co-locate each shard's rows in one partition: its bucket weights first, then its examples in order."""
        shards = (
            examples if "shard" in examples.columns else shard_without_shuffle(examples)
        )
        buckets = shards.selectExpr(
            "shard",
            f"explode(transform(hashes, h -> int(h % {self.n_buckets}))) AS bucket_no",
        )
        weights = lookup_join(
            buckets.distinct(), self.vectors, ["bucket_no"], "shard", "left"
        )
        # Arrow takes quadratic time to write a long run of null arrays, so use empty arrays as placeholders.
        zeros = array_repeat(lit(0.0), len(self.labels))
        empty = array()
        combined_df = weights.withColumns(
            {"weight": coalesce("weight", zeros), "hashes": empty, "y": empty}
        ).unionByName(
            shards.withColumns(
                {"weight": empty, "position": monotonically_increasing_id()}
            ),
            allowMissingColumns=True,
        )
        return combined_df.repartition("shard").sortWithinPartitions(
            "shard", "position", "bucket_no"
        )

    def squared_sums(self) -> np.ndarray:
        sums = dict(
            self.rows().groupBy("label").agg(F.sum(col("weight") ** 2)).collect()
        )
        return np.array([sums.get(label, 0.0) for label in self.labels.names])

    def rows(self) -> DataFrame:
        """Return one row per label and active bucket."""
        label_weights = inline(
            arrays_zip(self.labels.as_array().alias("label"), "weight")
        )
        return self.vectors.select("bucket_no", label_weights).select(
            "label", "bucket_no", "weight"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return self.rows()


Model = BroadcastModel | DistributedModel


def init_model(
    spark: SparkSession,
    labels: LabelSet,
    n_buckets: int,
    weights: DataFrame | None = None,
) -> Model:
    """Initialize a model from a weight table, or with zeros if none is given."""
    if len(labels) * n_buckets > MAX_BROADCAST_WEIGHTS:
        weights = (
            create_small_df(spark, [], "label string, bucket_no int, weight double")
            if weights is None
            else weights
        )
        return DistributedModel(
            labels,
            n_buckets,
            materialize(
                pivot_labels(weights, ["bucket_no"], "label", "weight", labels.names)
            ),
        )
    model = BroadcastModel(
        labels, np.zeros((len(labels), n_buckets)), np.zeros(n_buckets, bool)
    )
    if weights is not None:
        label_index = array_position(labels.as_array(), col("label")) - 1
        label_indices, buckets, values = map(
            np.asarray,
            weights.select(label_index, "bucket_no", "weight").toArrow().columns,
        )
        model.weights[label_indices, buckets], model.touched[buckets] = values, True
    return model


def _split_at_shard_boundaries(batches: Batches) -> Batches:
    """Split batches wherever the shard changes or its weight rows end and its examples begin."""
    for rows in batches:
        shards = pc.dictionary_encode(rows["shard"]).indices
        is_example = pc.is_valid(rows["position"])
        split_points = np.flatnonzero(np.diff(shards) | np.diff(is_example)) + 1
        yield from (
            rows[first:end]
            for first, end in pairwise([0, *split_points, rows.num_rows])
        )


def _train_per_shard(
    batches: Batches, learner: Learner, n_labels: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's weight deltas per bucket, and its other sums in a row with a null `bucket_no`.

    The learner receives a local model containing only the shard's buckets, reindexed from 0.
    """

    def reindex_buckets(rows: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
        offsets = np.asarray(rows["hashes"].offsets)
        local_indices = np.searchsorted(
            buckets, rows["hashes"].flatten().to_numpy() % n_buckets
        )
        hashes = pa.ListArray.from_arrays(offsets - offsets[0], local_indices)
        return rows.drop_columns("hashes").append_column("hashes", hashes)

    for _, shard_batches in groupby(
        _split_at_shard_boundaries(batches), lambda rows: rows["shard"][0]
    ):
        bucket_chunks = [np.zeros(0, np.int32)]
        weight_chunks = [np.zeros((0, n_labels))]
        while not (rows := next(shard_batches))["position"][0].is_valid:
            bucket_chunks.append(rows["bucket_no"].to_numpy())
            weight_chunks.append(vectors_to_matrix(rows["weight"]))
        buckets, weights = np.concatenate(bucket_chunks), np.concatenate(weight_chunks)
        sums = SumBuffer(_accumulator_shapes(n_labels, len(buckets)))
        learner(
            (
                reindex_buckets(examples, buckets)
                for examples in chain([rows], shard_batches)
            ),
            weights.T,
            sums,
        )
        yield pa.record_batch(
            {"bucket_no": buckets, "change": matrix_to_vectors(sums.change.T)}
        )
        totals = np.hstack([sums.loss, sums.kept, sums.divisor, sums.n_examples])
        yield pa.record_batch(
            {
                "bucket_no": pa.nulls(1, pa.int32()),
                "change": matrix_to_vectors(totals[None]),
            }
        )
