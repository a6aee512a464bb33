"""Stochastic gradient descent, parallelized with iterative parameter mixing.

In each pass, all shards start from the same model and process their examples sequentially; the next
model is the average of the shard models (McDonald, Hall and Mann, NAACL 2010). Each shard is streamed
through its task, so more examples increase run time but not memory use. Shards in the same Arrow batch
are independent, so their updates are vectorized together.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallygrad.operators.labels import LabelSet
from tallygrad.operators.logistic.models import Model, UpdateResult, init_model
from tallygrad.operators.logistic.passes import (
    Batches,
    ExampleBatch,
    SumBuffer,
    clipped_sigmoid,
    log_loss_sum,
)
from tallygrad.operators.logistic.schedules import (
    Schedule,
    ConstantRateSchedule,
    build_constant_rate_schedules,
)
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.plans.scratch import create_small_df


class _ShardWeights:
    """A shard's local copy of the weights for the buckets it has seen so far.

    Weight decay is applied lazily, so the cost is linear in tokens per example and in buckets per shard.
    """

    def __init__(
        self,
        name: str | int,
        size: int,
        start: np.ndarray,
        schedule: Schedule,
        settings: RegressionSettings,
    ):
        self.name = name
        self._size = size
        self._start = start
        self._schedule = schedule
        self._settings = settings
        self._ticks = len(start) if schedule.ticks_per_label else 1
        self._n_steps, self._rate = 0, schedule.rate
        self._buckets = np.zeros(0, int)
        self._last_steps = np.zeros(0, int)
        self.weights = np.zeros((0, len(start)))

    def plan(
        self, n_examples: int, example_indices: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepare updates for the next examples, given as (zero-based example index, bucket) pairs.

        Returns each pair's row index in `weights`, the pending decay for that row, and the learning rate.
        """
        step_nos = self._n_steps + 1 + np.arange(n_examples)
        rates = self._schedule.rates(self._rate, step_nos, self._size)
        self._n_steps, self._rate = step_nos[-1], rates[-1]

        n_existing = len(self._buckets)
        all_buckets = np.append(self._buckets, buckets)
        steps = np.append(self._last_steps, step_nos[example_indices])
        order = np.argsort(all_buckets << 32 | np.arange(len(all_buckets)))
        is_first = np.diff(all_buckets[order], prepend=-1) != 0
        rows = np.empty_like(order)
        elapsed_steps = np.empty_like(order)
        rows[order] = np.cumsum(is_first) - 1
        elapsed_steps[order] = np.where(
            is_first, steps[order], np.diff(steps[order], prepend=0)
        )

        self._buckets, self._last_steps = (
            all_buckets[order[is_first]],
            steps[order[np.roll(is_first, -1)]],
        )
        existing_weights, self.weights = self.weights, self._start.T[self._buckets]
        self.weights[rows[:n_existing]] = existing_weights
        decays = self._settings.decay(rates) ** self._ticks
        return (
            rows[n_existing:],
            decays[example_indices] ** elapsed_steps[n_existing:],
            rates[example_indices],
        )

    def finish(self, sums: SumBuffer) -> None:
        """Apply any pending decay and add the shard's model to `sums`."""
        base_decay = self._settings.decay(self._rate)
        step_decay = base_decay**self._ticks
        final_weights = (
            self.weights * (step_decay ** (self._n_steps - self._last_steps))[:, None]
        )
        # With `ticks_per_label`, each label must still be decayed once for every label after it.
        final_weights *= base_decay ** np.arange(self._ticks)[::-1]
        sums.kept += step_decay**self._n_steps
        sums.change[:, self._buckets] += (
            final_weights.T - step_decay**self._n_steps * self._start[:, self._buckets]
        )
        sums.divisor += 1
        sums.touches[self._buckets] = 1


def _train_shards_in_lockstep(
    shards: Sequence[_ShardWeights], bounds: Sequence[int], batch: ExampleBatch
) -> None:
    """Run SGD vectorized across shards, taking one example from each shard per step.

    Shard i has the examples from `bounds[i]` up to `bounds[i + 1]`.
    """
    plans, row_offsets = [], [0]
    for shard, (first, end) in zip(shards, pairwise(bounds)):
        shard_slice = slice(batch.starts[first], batch.starts[end])
        rows, decays, rates = shard.plan(
            end - first,
            steps := batch.examples[shard_slice] - first,
            batch.buckets[shard_slice],
        )
        plans.append((steps, rows + row_offsets[-1], decays, rates))
        row_offsets.append(row_offsets[-1] + len(shard.weights))
    weights = np.concatenate([shard.weights for shard in shards])
    steps, rows, decays, rates = map(np.concatenate, zip(*plans))

    order = np.argsort(steps, kind="stable")
    rows = rows[order]
    decays = decays[order, None]
    tf = batch.tf[order, None]
    scaled_tf = (rates * batch.tf)[order, None]
    example_starts = np.flatnonzero(np.diff(batch.examples[order], prepend=-1))
    lengths = np.diff(example_starts, append=len(order))
    targets = batch.y.T[batch.examples[order[example_starts]]]
    step_starts = np.flatnonzero(np.diff(steps[order[example_starts]], prepend=-1))
    entry_offsets = [*example_starts.tolist(), len(order)]
    for first, end in pairwise([*step_starts.tolist(), len(example_starts)]):
        entries = slice(entry_offsets[first], entry_offsets[end])
        decayed_weights = weights.take(rows[entries], axis=0) * decays[entries]
        margins = np.add.reduceat(
            decayed_weights * tf[entries], example_starts[first:end] - entries.start
        )
        errors = targets[first:end] - clipped_sigmoid(margins)
        weights[rows[entries]] = decayed_weights + scaled_tf[entries] * errors.repeat(
            lengths[first:end], axis=0
        )
    for shard, (first, end) in zip(shards, pairwise(row_offsets)):
        shard.weights = weights[first:end]


def _accumulate_losses(
    batch: ExampleBatch, weights: np.ndarray, sums: SumBuffer
) -> None:
    sums.loss += [
        log_loss_sum(batch.margins(label_weights), y)
        for label_weights, y in zip(weights, batch.y)
    ]


def _train_shards(
    schedule: Schedule,
    settings: RegressionSettings,
    with_losses: bool,
    batches: Batches,
    start: np.ndarray,
    sums: SumBuffer,
) -> None:
    shards: list[_ShardWeights] = []
    for rows in batches:
        batch = ExampleBatch(rows, start.shape[1])
        sums.n_examples += batch.size
        if with_losses:
            _accumulate_losses(batch, start, sums)
        shard_starts = np.flatnonzero(
            np.diff(pc.dictionary_encode(rows["shard"]).indices, prepend=-1)
        )
        for name, size in zip(
            rows["shard"].take(shard_starts).to_pylist(),
            rows["shard_size"].take(shard_starts).to_pylist(),
        ):
            if not shards or shards[-1].name != name:
                shards.append(_ShardWeights(name, size, start, schedule, settings))
        _train_shards_in_lockstep(
            shards[-len(shard_starts) :], [*shard_starts, batch.size], batch
        )
        # Only the last shard can continue into the next batch.
        while len(shards) > 1:
            shards.pop(0).finish(sums)
    for shard in shards:
        shard.finish(sums)


def _compute_losses(batches: Batches, start: np.ndarray, sums: SumBuffer) -> None:
    """Accumulate losses as a learner that leaves the weights unchanged."""
    for rows in batches:
        _accumulate_losses(ExampleBatch(rows, start.shape[1]), start, sums)
        sums.n_examples += rows.num_rows
        sums.kept += 1
        sums.divisor += 1


def run_pass(
    shards: DataFrame,
    model: Model,
    schedule: Schedule,
    settings: RegressionSettings,
    with_losses: bool = False,
) -> UpdateResult:
    """Run one SGD pass. If `with_losses` is set, also compute the losses of the model before the pass."""
    return model.updated(
        shards, partial(_train_shards, schedule, settings, with_losses)
    )


def train(
    shards: DataFrame,
    labels: LabelSet,
    settings: RegressionSettings,
    schedules: Sequence[Schedule] = (),
) -> DataFrame:
    """Train from zero weights, one pass per schedule, and return the weight table.

    By default, the schedules are built from `settings`.
    """
    model = init_model(shards.sparkSession, labels, settings.n_buckets)
    for schedule in schedules or build_constant_rate_schedules(settings):
        model = run_pass(shards, model, schedule, settings).model
    return model.table(shards.sparkSession)


def compute_loss_curve(
    shards: DataFrame, labels: LabelSet, settings: RegressionSettings
) -> DataFrame:
    """Return `(pass_no, label, log_loss, objective)` on the training examples. Pass 0 is the all-zero model."""
    model = init_model(shards.sparkSession, labels, settings.n_buckets)
    rows = []
    for pass_no in range(settings.passes + 1):
        if pass_no < settings.passes:
            update = run_pass(
                shards,
                model,
                ConstantRateSchedule(settings.rate_in_pass(pass_no + 1)),
                settings,
                with_losses=True,
            )
        else:
            update = model.updated(shards, _compute_losses)
        if not update.n_examples:
            break
        objectives = update.losses + settings.regularization * model.squared_sums()
        rows += [
            (pass_no, *row) for row in zip(labels.names, update.losses, objectives)
        ]
        model = update.model
    return create_small_df(
        shards.sparkSession,
        rows,
        "pass_no int, label string, log_loss double, objective double",
    )


def _sum_gradients(
    settings: RegressionSettings, batches: Batches, start: np.ndarray, sums: SumBuffer
) -> None:
    for rows in batches:
        batch = ExampleBatch(rows, start.shape[1])
        sums.n_examples += batch.size
        sums.divisor += batch.size
        sums.kept += batch.size * settings.decay()
        sums.touches[batch.buckets] = 1
        for label_no, (weights, y) in enumerate(zip(start, batch.y)):
            margins = settings.decay() * batch.margins(weights)
            sums.change[label_no] += settings.rate * batch.bucket_sums(
                y - clipped_sigmoid(margins)
            )
            sums.loss[label_no] += log_loss_sum(margins, y)


def batch_gradient_step(
    hashed_df: DataFrame, model: Model, settings: RegressionSettings
) -> UpdateResult:
    """Decay all weights, then take a mean gradient step. Losses are computed after decay, before the step."""
    return model.updated(hashed_df, partial(_sum_gradients, settings))
