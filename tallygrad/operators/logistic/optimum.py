"""L-BFGS training to convergence, and hyperparameter grid search.

Each combination of label, dictionary size and regularization strength is an independent problem, but
one pass over the examples evaluates the next trial point of all unconverged problems. Dictionaries too
large to broadcast fall back to `conjugate`, which converges to the same optimum.
"""

from __future__ import annotations

import logging
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, monotonically_increasing_id

from tallygrad.errors import DivergenceError, SettingsError
from tallygrad.functions.numeric import log_loss
from tallygrad.operators.labels import LabelSet
from tallygrad.operators.logistic import conjugate
from tallygrad.operators.logistic.passes import (
    MAX_BROADCAST_WEIGHTS,
    Batches,
    ExampleBatch,
    SumBuffer,
    log_loss_sum,
    sum_over_examples,
    weight_rows,
    with_hashes,
)
from tallygrad.operators.logistic.scoring import RegressionScorer
from tallygrad.plans.parallel import choose_partition_count
from tallygrad.plans.scratch import materialize, create_small_df, stage_arrow_table

logger = logging.getLogger(__name__)

MAX_PASSES = 1000

_LBFGS_HISTORY_SIZE = 20
_REPORT_SCHEMA = "label string, n_passes int, objective double, max_gap double"
_MIN_TASK_TOKENS = 100_000
_MAX_TASK_TOKENS = 20_000_000


class LbfgsSolver:
    """L-BFGS solver for one problem, restricted to the buckets that occur in the examples.

    The caller supplies the mean loss and its gradient at `trial`. The solver is `done` when the
    optimality gap of `weights` is provably within tolerance: the L2 penalty makes the objective
    strongly convex, so the gap is at most |gradient|^2 / (4 strength).
    """

    def __init__(
        self,
        label_no: int,
        strength: float,
        mean_squared_tf: np.ndarray,
        tolerance: float,
    ):
        self.label_no = label_no
        self.strength = strength
        self.n_buckets = len(mean_squared_tf)
        self.buckets = np.flatnonzero(mean_squared_tf)
        self.weights = self.trial = np.zeros(len(self.buckets))
        self.objective = float("inf")
        self.gap = float("inf")
        self.n_passes = 0
        self._tolerance = tolerance
        self._gradient = None
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_LBFGS_HISTORY_SIZE
        )
        # Precondition with the inverse Hessian diagonal at zero to balance frequent and rare words.
        self._scale = 1 / (mean_squared_tf[self.buckets] / 4 + 2 * strength)

    @property
    def done(self) -> bool:
        return self.gap <= self._tolerance

    def observe(self, loss: float, loss_gradient: np.ndarray) -> None:
        """Update the solver with the loss and gradient at `trial`, and choose the next trial point.

        Accepts `trial` if it satisfies the Armijo condition, and backtracks otherwise.
        """
        self.n_passes += 1
        objective = loss + self.strength * float(self.trial @ self.trial)
        gradient = loss_gradient + 2 * self.strength * self.trial
        if self._gradient is not None:
            weight_delta = self.trial - self.weights
            slope = self._gradient @ weight_delta
            if objective > self.objective + 1e-4 * slope:
                interpolated_step = -slope / (2 * (objective - self.objective - slope))
                self.trial = (
                    self.weights + np.clip(interpolated_step, 0.1, 0.5) * weight_delta
                )
                return
            gradient_delta = gradient - self._gradient
            self._history.append(
                (weight_delta, gradient_delta, weight_delta @ gradient_delta)
            )
        self.weights, self.objective, self._gradient = self.trial, objective, gradient
        self.gap = float(gradient @ gradient) / (4 * self.strength)
        if not self.done:
            self.trial = self.weights - self._newton_step()

    def _newton_step(self) -> np.ndarray:
        step, alphas = self._gradient.copy(), []
        for weight_delta, gradient_delta, curvature in reversed(self._history):
            alphas.append(weight_delta @ step / curvature)
            step -= alphas[-1] * gradient_delta
        step *= self._scale
        if self._history:
            _, gradient_delta, curvature = self._history[-1]
            step *= curvature / (gradient_delta @ (self._scale * gradient_delta))
        for (weight_delta, gradient_delta, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            step += (alpha - gradient_delta @ step / curvature) * weight_delta
        return step


def _prepare_examples(examples: DataFrame) -> DataFrame:
    hashed_df = materialize(with_hashes(examples.select("tokens", "y")))
    n_tokens = hashed_df.agg(F.sum(F.size("hashes"))).first()[0] or 0
    return hashed_df.coalesce(
        choose_partition_count(
            hashed_df.sparkSession, n_tokens, _MIN_TASK_TOKENS, _MAX_TASK_TOKENS
        )
    )


def _mean_squared_tf(hashed_df: DataFrame, sizes: Sequence[int]) -> list[np.ndarray]:
    """Compute the mean squared term frequency per bucket for each dictionary size."""
    split_points = np.cumsum(sizes)[:-1]

    def accumulate(batches: Batches, sizes: Sequence[int], sums: SumBuffer) -> None:
        for rows in batches:
            sums.n_examples += rows.num_rows
            for n_buckets, squares in zip(sizes, np.split(sums.squares, split_points)):
                batch = ExampleBatch(rows, n_buckets)
                squares += np.bincount(batch.buckets, batch.tf**2, n_buckets)

    sums = sum_over_examples(
        hashed_df, sizes, accumulate, squares=sum(sizes), n_examples=()
    )
    return np.split(sums.squares / max(sums.n_examples, 1), split_points)


def _compute_loss_and_gradients(
    hashed_df: DataFrame, solvers: Sequence[LbfgsSolver], training: bool
) -> tuple[int, np.ndarray, list]:
    """Return the number of examples, and each solver's mean loss and gradient at its trial point.

    Training needs the smooth, unclipped loss. Otherwise margins are clipped as in scoring, and gradients are empty.
    """
    split_points = np.cumsum(
        [len(solver.buckets) if training else 0 for solver in solvers]
    )

    def accumulate(batches: Batches, model: tuple[dict, list], sums: SumBuffer) -> None:
        (active_buckets, trials), gradients = model, np.split(
            sums.gradients, split_points
        )
        for rows in batches:
            sums.n_examples += rows.num_rows
            batch_by_size = {
                n_buckets: ExampleBatch(rows, n_buckets) for n_buckets in active_buckets
            }
            for i, (n_buckets, label_no, trial) in enumerate(trials):
                batch = batch_by_size[n_buckets]
                weights = np.zeros(n_buckets)
                weights[active_buckets[n_buckets]] = trial
                margins = batch.margins(weights)
                y = batch.y[label_no]
                sums.losses[i] += log_loss_sum(margins, y, clip=not training)
                if training:
                    probabilities = (1 + np.tanh(margins / 2)) / 2
                    gradients[i] += batch.bucket_sums(probabilities - y)[
                        active_buckets[n_buckets]
                    ]

    active_buckets = {solver.n_buckets: solver.buckets for solver in solvers}
    trials = [(solver.n_buckets, solver.label_no, solver.trial) for solver in solvers]
    shapes = {"gradients": split_points[-1], "losses": len(solvers), "n_examples": ()}
    sums = sum_over_examples(hashed_df, (active_buckets, trials), accumulate, **shapes)
    divisor = max(sums.n_examples, 1)
    return (
        int(sums.n_examples),
        sums.losses / divisor,
        np.split(sums.gradients / divisor, split_points),
    )


def _run_until_converged(
    hashed_df: DataFrame, solvers: list[LbfgsSolver]
) -> list[LbfgsSolver]:
    for pass_no in range(MAX_PASSES):
        unconverged = [solver for solver in solvers if not solver.done]
        if not unconverged:
            objective = np.mean([solver.objective for solver in solvers])
            logger.info(
                "solved %d problems in %d passes; mean objective %.6f",
                len(solvers),
                pass_no,
                objective,
            )
            return solvers
        _, losses, gradients = _compute_loss_and_gradients(
            hashed_df, unconverged, training=True
        )
        for solver, loss, gradient in zip(unconverged, losses.tolist(), gradients):
            solver.observe(loss, gradient)
    raise DivergenceError(
        f"no optimum within {MAX_PASSES} passes; raise the strength or the tolerance"
    )


def _require_positive(sizes: Sequence[int], strengths: Sequence[float]) -> None:
    if min(strengths) <= 0 or min(sizes) < 1:
        raise SettingsError(
            f"strengths {strengths} and dictionary sizes {sizes} must be positive"
        )


def _solve(
    examples: DataFrame,
    n_labels: int,
    sizes: Sequence[int],
    strengths: Sequence[float],
    tolerance: float,
) -> Iterator[list[LbfgsSolver]]:
    """Yield converged solvers in groups small enough to be broadcast together."""
    if not sizes:
        return
    hashed_df = _prepare_examples(examples)
    group: list[LbfgsSolver] = []
    for squared_tf, strength, label_no in product(
        _mean_squared_tf(hashed_df, sizes), strengths, range(n_labels)
    ):
        if (
            group
            and sum(solver.n_buckets for solver in group) + len(squared_tf)
            > MAX_BROADCAST_WEIGHTS
        ):
            yield _run_until_converged(hashed_df, group)
            group = []
        group.append(LbfgsSolver(label_no, strength, squared_tf, tolerance))
    if group:
        yield _run_until_converged(hashed_df, group)


@dataclass(frozen=True)
class FitResult:
    """A weight table and a convergence report `(label, n_passes, objective, max_gap)`."""

    weights: DataFrame
    report: DataFrame


def fit(
    examples: DataFrame,
    labels: LabelSet,
    n_buckets: int,
    strength: float,
    tolerance: float = 5e-5,
) -> FitResult:
    """Minimize mean log loss plus `strength` times the squared L2 norm of the weights, to within `tolerance`."""
    _require_positive([n_buckets], [strength])
    spark = examples.sparkSession
    if n_buckets > MAX_BROADCAST_WEIGHTS:
        result = conjugate.solve(
            examples, labels, n_buckets, strength, tolerance, MAX_PASSES
        )
        report = [
            (name, result.n_passes, *metrics)
            for name, *metrics in zip(labels.names, result.objectives, result.gaps)
        ]
        return FitResult(result.weights, create_small_df(spark, report, _REPORT_SCHEMA))
    tables, report = [], []
    for group in _solve(examples, len(labels), [n_buckets], [strength], tolerance):
        names = [labels.names[solver.label_no] for solver in group]
        solutions = np.array([solver.weights for solver in group])
        tables.append(
            stage_arrow_table(spark, weight_rows(names, group[0].buckets, solutions))
        )
        report += [
            (name, solver.n_passes, solver.objective, solver.gap)
            for name, solver in zip(names, group)
        ]
    weights = (
        reduce(DataFrame.union, tables)
        if tables
        else stage_arrow_table(spark, weight_rows([], np.zeros(0), np.zeros(0)))
    )
    return FitResult(weights, create_small_df(spark, report, _REPORT_SCHEMA))


def grid_search(
    examples: DataFrame,
    test_examples: DataFrame,
    labels: LabelSet,
    sizes: Sequence[int],
    strengths: Sequence[float],
    tolerance: float = 1e-5,
) -> DataFrame:
    """Train with every dictionary size and regularization strength, and compare mean log loss on the test examples.

    Columns: `n_buckets`, `strength`, `buckets_used`, `n_pairs` (test examples x labels),
    `test_log_loss`, and `is_best` for the lowest loss. Ties go to the simpler model: stronger
    regularization first, then fewer buckets.
    """
    _require_positive(sizes, strengths)
    losses, buckets_used, n_pairs = defaultdict(float), dict.fromkeys(sizes, 0), 0
    hashed_test_df = with_hashes(test_examples.select("tokens", "y"))
    broadcast_sizes = [size for size in sizes if size <= MAX_BROADCAST_WEIGHTS]
    for size, strength in product(set(sizes) - set(broadcast_sizes), strengths):
        weights = fit(examples, labels, size, strength, tolerance).weights
        buckets_used[size] = weights.select("bucket_no").distinct().count()
        indexed_test_df = materialize(
            test_examples.select(
                monotonically_increasing_id().alias("id"), "y", "tokens"
            )
        )
        predictions = RegressionScorer(weights, labels, size).predict(indexed_test_df)
        n_pairs, loss = predictions.agg(
            count("*"), avg(log_loss(predictions.y, predictions.probability))
        ).first()
        if n_pairs:
            losses[size, strength] = loss
    for group in _solve(examples, len(labels), broadcast_sizes, strengths, tolerance):
        n_examples, label_losses, _ = _compute_loss_and_gradients(
            hashed_test_df, group, training=False
        )
        n_pairs = n_examples * len(labels)
        for solver, loss in zip(group, label_losses.tolist()):
            buckets_used[solver.n_buckets] = len(solver.buckets)
            if n_examples:
                losses[solver.n_buckets, solver.strength] += loss / len(labels)
    best_params = min(
        losses, key=lambda params: (losses[params], -params[1], params[0]), default=None
    )
    rows = [
        (
            *params,
            buckets_used[params[0]],
            n_pairs,
            losses.get(params),
            params == best_params,
        )
        for params in product(sizes, strengths)
    ]
    return create_small_df(
        examples.sparkSession,
        rows,
        "n_buckets int, strength double, buckets_used bigint, n_pairs bigint, test_log_loss double, is_best boolean",
    )
