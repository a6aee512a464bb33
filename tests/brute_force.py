"""Unoptimized, sequential reference implementations of the iterative learners, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.helpers import read_table_rows


def tokens(body: str) -> list[str]:
    cleaned = (
        re.sub(r"[^A-Za-z0-9_]", "", token) for token in re.split(r"[ \t-\r]", body)
    )
    return [token for token in cleaned if token]


def hash_bucket(word: str, n_buckets: int = 10_000) -> int:
    hash_code = sum(ord(char) * 31**power for power, char in enumerate(reversed(word)))
    return abs((hash_code + 2**31) % 2**32 - 2**31) % n_buckets


def sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -20, 20)))


class Corpus:
    """A table's examples as dense features `x` (one column per entry in `buckets`) and targets `y`, by line ID."""

    def __init__(
        self,
        data_dir: str,
        table: str = "abstract_lines",
        n_buckets: int = 10_000,
        buckets=None,
        any_labels=False,
    ):
        self.labels = [
            row["lang_code"]
            for row in sorted(
                read_table_rows(data_dir, "language_codes"),
                key=lambda row: row["train_pos"],
            )
        ]
        self.rows, counts, targets = [], [], []
        for row in sorted(
            read_table_rows(data_dir, table), key=lambda row: row["line_id"]
        ):
            label_field, tab, body = (row["raw_line"] or "").partition("\t")
            row_labels = set(label_field.split(",")) - {""}
            if tab and (any_labels or row_labels <= set(self.labels)):
                self.rows.append(row)
                counts.append(
                    Counter(hash_bucket(word, n_buckets) for word in tokens(body))
                )
                targets.append([label in row_labels for label in self.labels])
        self.buckets = sorted(set().union(*counts)) if buckets is None else buckets
        self.x = np.array(
            [[count.get(bucket, 0) for bucket in self.buckets] for count in counts],
            float,
        )
        self.y = np.array(targets, float)

    def groups(self, column: str) -> dict:
        values = sorted({row[column] for row in self.rows})
        return {
            value: [i for i, row in enumerate(self.rows) if row[column] == value]
            for value in values
        }

    def zeros(self) -> np.ndarray:
        return np.zeros((len(self.buckets), len(self.labels)))

    def log_loss(self, weights: np.ndarray, indices=slice(None)) -> np.ndarray:
        p = sigmoid(self.x[indices] @ weights)
        return -np.log(np.where(self.y[indices] == 1, p, 1 - p)).mean(axis=0)

    def objective(self, weights: np.ndarray, strength: float) -> np.ndarray:
        margins = self.x @ weights
        return (np.logaddexp(0, margins) - self.y * margins).mean(axis=0) + strength * (
            weights**2
        ).sum(axis=0)

    def weight_rows(self, weights: np.ndarray) -> list[tuple]:
        return [
            (label, bucket, weights[i, j])
            for i, bucket in enumerate(self.buckets)
            for j, label in enumerate(self.labels)
        ]

    def score_rows(self, weights: np.ndarray) -> list[tuple]:
        scored = zip(self.rows, sigmoid(self.x @ weights))
        return [
            (row["line_id"], label, p)
            for row, probs in scored
            for label, p in zip(self.labels, probs)
        ]


def sharded_models(corpus: Corpus, n_epochs: int) -> list[np.ndarray]:
    """Return the initial model and the averaged model after each epoch, decaying every weight at every step."""
    models = [corpus.zeros()]
    for epoch in range(1, n_epochs + 1):
        learning_rate, shard_weights = 0.5 / epoch**2, []
        for indices in corpus.groups("file_name").values():
            weights = models[-1].copy()
            for x, y in zip(corpus.x[indices], corpus.y[indices]):
                weights *= 1 - 0.2 * learning_rate
                weights += learning_rate * np.outer(x, y - sigmoid(x @ weights))
            shard_weights.append(weights)
        models.append(np.mean(shard_weights, axis=0))
    return models


def legacy_model(corpus: Corpus, pass_size: int | None = None) -> np.ndarray:
    shard_weights, n_labels = [], len(corpus.labels)
    for indices in corpus.groups("file_name").values():
        weights = corpus.zeros()
        last_steps = corpus.zeros()
        learning_rate = 0.5
        declared_pass_size = max(
            1, *(corpus.rows[i].get("pass_size", len(indices)) for i in indices)
        )
        for n, (x, y) in enumerate(zip(corpus.x[indices], corpus.y[indices]), 1):
            learning_rate /= (1 + n // (pass_size or declared_pass_size)) ** 2
            steps = np.where(
                x[:, None] > 0, n_labels * (n - 1) + np.arange(n_labels) + 1, last_steps
            )
            weights = weights * (1 - 0.2 * learning_rate) ** (steps - last_steps)
            last_steps = steps
            weights += learning_rate * np.outer(x, y - sigmoid(x @ weights))
        shard_weights.append(
            weights
            * (1 - 0.2 * learning_rate) ** (n_labels * len(indices) - last_steps)
        )
    return np.mean(shard_weights, axis=0)


def online_regression(corpus: Corpus) -> tuple[np.ndarray, list[tuple]]:
    weights, losses = corpus.zeros(), []
    for batch_no, indices in corpus.groups("batch_no").items():
        weights = weights * 0.9
        losses += [
            (batch_no, label, len(indices), loss)
            for label, loss in zip(corpus.labels, corpus.log_loss(weights, indices))
        ]
        x = corpus.x[indices]
        weights = weights + 0.5 * x.T @ (
            corpus.y[indices] - sigmoid(x @ weights)
        ) / len(indices)
    return weights, losses


def exact_minimizer(corpus: Corpus, strength: float) -> np.ndarray:
    """Minimize the objective with Newton's method in the span of the examples, which contains the optimum."""
    basis, reduced = np.linalg.qr(corpus.x.T)
    x, label_weights = reduced.T, []
    for y in corpus.y.T:
        weights = np.zeros(x.shape[1])
        for _ in range(100):
            p = sigmoid(x @ weights)
            gradient = x.T @ (p - y) / len(y) + 2 * strength * weights
            if np.abs(gradient).max() < 1e-7:
                break
            weights -= np.linalg.solve(
                (x.T * (p * (1 - p))) @ x / len(y)
                + 2 * strength * np.eye(len(weights)),
                gradient,
            )
        else:
            raise AssertionError("Newton's method did not converge")
        label_weights.append(basis @ weights)
    return np.array(label_weights).T


class Factors:
    """Factor vectors keyed by `(side, id)`, and the non-null ratings that have both vectors, sorted by rating ID."""

    def __init__(self, data_dir: str):
        self.vectors = {
            ("w", row["user_id"]): np.array(row["vec"])
            for row in read_table_rows(data_dir, "user_factors")
        }
        self.vectors |= {
            ("h", row["movie_id"]): np.array(row["vec"])
            for row in read_table_rows(data_dir, "movie_factors")
        }
        self.ratings = sorted(
            read_table_rows(data_dir, "ratings"), key=lambda row: row["rating_id"]
        )
        self.entries = [
            row
            for row in self.ratings
            if row["rating"] is not None and set(self.keys(row)) <= self.vectors.keys()
        ]
        self.n_updates = 0

    @staticmethod
    def keys(entry: dict) -> tuple:
        return ("w", entry["user_id"]), ("h", entry["movie_id"])

    def counts(self, entries: list[dict]) -> Counter:
        return Counter(key for entry in entries for key in self.keys(entry))

    def gradients(self, entry: dict, counts: Counter, strength: float = 1.0) -> dict:
        user, movie = self.keys(entry)
        w, h = self.vectors[user], self.vectors[movie]
        g = -2 * (entry["rating"] - w @ h)
        return {
            user: g * h + 2 * strength * w / counts[user],
            movie: g * w + 2 * strength * h / counts[movie],
        }

    def train_blocks(
        self,
        blocks: list[list[dict]],
        counts: Counter,
        beta: float = 0.8,
        strength: float = 1.0,
    ) -> None:
        for block in blocks:
            for position, entry in enumerate(block):
                for key, gradient in self.gradients(entry, counts, strength).items():
                    self.vectors[key] = (
                        self.vectors[key]
                        - (100 + self.n_updates + position) ** -beta * gradient
                    )
        self.n_updates += sum(map(len, blocks))

    def train_stratum(
        self, entries: list[dict], stratum: int, **settings: float
    ) -> list[dict]:
        stratum_entries = [
            entry
            for entry in entries
            if (entry["movie_id"] - entry["user_id"]) % 10 == stratum
        ]
        blocks = [
            [entry for entry in stratum_entries if entry["user_id"] % 10 == block]
            for block in range(10)
        ]
        self.train_blocks(blocks, self.counts(entries), **settings)
        return stratum_entries

    def train_online(self) -> None:
        counts = Counter()
        for step, batch_no in enumerate(
            sorted({entry["batch_no"] for entry in self.entries})
        ):
            batch = [entry for entry in self.entries if entry["batch_no"] == batch_no]
            counts += self.counts(batch)
            gradients_by_key = defaultdict(list)
            for entry in batch:
                for key, gradient in self.gradients(entry, counts).items():
                    gradients_by_key[key].append(gradient)
            for key, gradients in gradients_by_key.items():
                self.vectors[key] = self.vectors[key] - (100 + step) ** -0.8 * np.mean(
                    gradients, axis=0
                )

    def squared_error(self, entries: list[dict]) -> float:
        return sum(
            (entry["rating"] - np.dot(*map(self.vectors.get, self.keys(entry)))) ** 2
            for entry in entries
        )

    def rmse(self, entries: list[dict]) -> float:
        return (self.squared_error(entries) / len(entries)) ** 0.5

    def factor_rows(self) -> list[tuple]:
        return [
            (*key, factor_no, value)
            for key, vec in self.vectors.items()
            for factor_no, value in enumerate(vec)
        ]

    def side(self, side: str) -> tuple[np.ndarray, np.ndarray]:
        ids = sorted(
            vector_id for vector_side, vector_id in self.vectors if vector_side == side
        )
        return np.array(ids), np.array(
            [self.vectors[side, vector_id] for vector_id in ids]
        )
