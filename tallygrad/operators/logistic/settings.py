"""Gradient descent hyperparameters for logistic regression."""

from dataclasses import dataclass

from tallygrad.errors import SettingsError

N_BUCKETS = 10_000
SHARD_SIZE = 1000


@dataclass(frozen=True)
class RegressionSettings:
    """Hyperparameters for minimizing mean log loss plus `regularization` times the sum of squared weights.

    With random sharding, each shard gets between `shard_size` and 2 * `shard_size` examples.
    """

    n_buckets: int = N_BUCKETS
    rate: float = 0.5
    regularization: float = 0.1
    passes: int = 20
    seed: int = 0
    shard_size: int = SHARD_SIZE

    def __post_init__(self):
        if min(self.n_buckets, self.passes, self.shard_size) < 1:
            raise SettingsError(
                f"buckets, passes and shard size must be at least 1: {self}"
            )
        if self.rate < 0 or not 0 <= 2 * self.rate * self.regularization < 1:
            raise SettingsError(
                f"rate {self.rate} and regularization {self.regularization} would flip or grow the weights: "
                "the rate must not be negative, and 2 * rate * regularization must lie in [0, 1)"
            )

    def rate_in_pass(self, pass_no: int) -> float:
        """Return the learning rate for the given 1-based pass number."""
        return self.rate / pass_no**2

    def decay(self, rate: float | None = None) -> float:
        """Return the per-step weight decay factor."""
        return 1 - 2 * (self.rate if rate is None else rate) * self.regularization
