"""Streaming jobs for logistic regression training and inference."""

from dataclasses import asdict, astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tallygrad.operators.corpus import parse_example_lines, tokenize
from tallygrad.operators.labels import LANGUAGES, LabelSet
from tallygrad.operators.logistic.descent import batch_gradient_step
from tallygrad.operators.logistic.models import Model, init_model
from tallygrad.operators.logistic.passes import with_hashes
from tallygrad.operators.logistic.scoring import RegressionScorer
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.sources.filesystem import Location
from tallygrad.sources.labeled_text import parse_labeled_lines
from tallygrad.sources.quarantine import filter_accepted, filter_rejected
from tallygrad.sources.snapshots import Snapshot
from tallygrad.streaming.base import IncrementalTrainingJob, StreamJob


class OnlineRegression(IncrementalTrainingJob):
    """Trains on `(batch_no, raw_line)` rows with one gradient step per input batch.

    Each batch is evaluated before it is trained on, and its pre-update loss is appended to the `losses` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Location,
        labels: LabelSet = LANGUAGES,
        settings: RegressionSettings = RegressionSettings(),
    ):
        super().__init__(spark, base_dir)
        self._labels, self._settings = labels, settings
        self._run = {**asdict(settings), "labels": astuple(labels)}
        self.store.resume(self._run)
        self._last_model: dict[int, Model] = {}

    def _model_of(self, snapshot: Snapshot | None) -> Model:
        if snapshot and snapshot.version in self._last_model:
            return self._last_model[snapshot.version]
        return init_model(
            self.spark,
            self._labels,
            self._settings.n_buckets,
            snapshot and snapshot.table("weights"),
        )

    def parse(self, batch_df: DataFrame) -> DataFrame:
        return parse_example_lines(batch_df, self._labels)

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_hashes(tokenize(df.select("batch_no", "y", "body")))

    def step(
        self,
        previous: Snapshot | None,
        df: DataFrame,
        metadata: dict,
        tables: dict[str, DataFrame],
    ) -> None:
        update = batch_gradient_step(df, self._model_of(previous), self._settings)
        metrics = {
            "batch_no": np.full(len(self._labels), metadata["batch_no"], np.int32),
            "label": pa.array(self._labels.names, pa.string()),
            "n_examples": np.full(len(self._labels), update.n_examples),
            "log_loss": update.losses,
        }
        self.append("losses", metadata["n_commits"], pa.table(metrics))
        snapshot = self.store.commit(
            {"weights": update.model.rows(), **tables}, {**metadata, "run": self._run}
        )
        self._last_model = {snapshot.version: update.model}

    def weights(self) -> DataFrame:
        """Return the weight table after the latest gradient step."""
        snapshot = self.store.latest()
        return (
            snapshot.table("weights")
            if snapshot
            else self._model_of(None).table(self.spark)
        )

    def losses(self) -> DataFrame:
        """Return the loss per input batch and label. If a batch arrived in parts, the loss covers all of them."""
        losses_df = self.appended(
            "losses", "batch_no int, label string, n_examples bigint, log_loss double"
        )
        return losses_df.groupBy("batch_no", "label").agg(
            F.max("n_examples").alias("n_examples"),
            max_by("log_loss", "n_examples").alias("log_loss"),
        )


class LabelTagger(StreamJob):
    """Predicts labels for `(line_id, raw_line)` rows and appends them to the `tags` table."""

    def __init__(
        self, spark: SparkSession, base_dir: Location, model: RegressionScorer
    ):
        super().__init__(spark, base_dir)
        self._model = model

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_labeled_lines(batch_df)
        self.append("quarantine", batch_id, filter_rejected(parsed_df))
        self.append(
            "tags",
            batch_id,
            self._model.tag(
                tokenize(filter_accepted(parsed_df).select("line_id", "body"))
            ),
        )

    def tags(self) -> DataFrame:
        return self.appended(
            "tags", "line_id bigint, predicted string, top_probability double"
        )
