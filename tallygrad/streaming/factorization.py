"""Streaming jobs that incrementally update the rating matrix and its factor model."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrad.functions.numeric import to_utc_date
from tallygrad.operators.factorization.evaluation import rmse
from tallygrad.operators.factorization.factors import (
    filter_known_entries,
    get_rank,
    require_finite,
    with_predictions,
)
from tallygrad.operators.factorization.gradients import apply_batch_step
from tallygrad.operators.factorization.matrix import (
    explode_sides,
    find_large_sides,
    filter_side,
)
from tallygrad.operators.factorization.settings import DescentSettings
from tallygrad.operators.factorization.upserts import (
    merge_updates,
    get_rejected_updates,
)
from tallygrad.plans.joins import materialize_by_keys
from tallygrad.plans.scratch import create_small_df
from tallygrad.sources.filesystem import Location
from tallygrad.sources.quarantine import OK, filter_accepted, filter_rejected
from tallygrad.sources.ratings_csv import parse_rating_lines
from tallygrad.sources.snapshots import Snapshot
from tallygrad.streaming.base import IncrementalMergeJob, IncrementalTrainingJob

_RATING_SCHEMA = (
    "file_name string, batch_no int, user_id bigint, movie_id bigint, rating bigint"
)


class RatingLoader(IncrementalMergeJob):
    """Appends CSV lines `(batch_no, raw_line)` to the `ratings` table and maintains the rating count per id."""

    table = "entry_counts"

    def initial(self) -> DataFrame:
        return create_small_df(
            self.spark,
            [],
            "side string, id bigint, n bigint, first_batch int, last_batch int",
        )

    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_rating_lines(batch)
        self.append("quarantine", batch_id, filter_rejected(parsed))
        partition_dir = self.append("ratings", batch_id, filter_accepted(parsed))
        new_ratings = self.spark.read.schema(_RATING_SCHEMA).parquet(str(partition_dir))
        return (
            state.union(
                new_ratings.select(explode_sides(), lit(1), "batch_no", "batch_no")
            )
            .groupBy("side", "id")
            .agg(
                F.sum("n").alias("n"),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
        )

    def ratings(self) -> DataFrame:
        return self.appended("ratings", _RATING_SCHEMA)


class FactorUpdater(IncrementalMergeJob):
    """Upserts a stream of vector updates, which may be late, duplicated or malformed, into a factor table."""

    table = "factors"

    def __init__(
        self, spark: SparkSession, folder: Location, factors: DataFrame, rank: int
    ):
        super().__init__(spark, folder)
        self._factors, self._rank = factors, rank

    def initial(self) -> DataFrame:
        return self._factors.withColumns(
            {"round_no": lit(None).cast("int"), "update_id": lit(None).cast("bigint")}
        )

    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        self.append("quarantine", batch_id, get_rejected_updates(batch, self._rank))
        return merge_updates(state, batch, self._rank)


class ErrorMonitor(IncrementalMergeJob):
    """Tracks a fixed model's coverage and error per UTC date of `rated_at`. Late rows update their event date."""

    table = "daily_errors"

    def __init__(self, spark: SparkSession, folder: Location, factors: DataFrame):
        super().__init__(spark, folder)
        self._factors = factors
        self._large = find_large_sides(factors)

    @cached_property
    def _pinned(self) -> dict[str, DataFrame]:
        """The factors of each side that is too large to broadcast, shuffled once and reused across micro-batches."""
        return {
            side: materialize_by_keys(filter_side(self._factors, side), ["id"])
            for side in self._large
        }

    def initial(self) -> DataFrame:
        return create_small_df(
            self.spark,
            [],
            "rated_on date, n_ratings bigint, n_scored bigint, squared_error double, rmse double",
        )

    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        error = col("rating") - col("prediction")
        # Derive the date first: a large model forces a shuffle, where dates take far less space than timestamps.
        ratings = batch.dropna(subset=["rating", "rated_at"]).withColumn(
            "rated_on", to_utc_date("rated_at")
        )
        increments = with_predictions(
            ratings, self._factors, "left", self._large, self._pinned
        ).select("rated_on", lit(1), error.isNotNull().cast("int"), error * error)
        sums = [
            F.sum(name).alias(name)
            for name in ("n_ratings", "n_scored", "squared_error")
        ]
        daily_totals = (
            state.drop("rmse").union(increments).groupBy("rated_on").agg(*sums)
        )
        return daily_totals.withColumn("rmse", rmse("squared_error", "n_scored"))


class OnlineFactorization(IncrementalTrainingJob):
    """Updates a factor model from streaming ratings, with one batch gradient step per input batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        factors: DataFrame,
        settings: DescentSettings = DescentSettings(),
    ):
        super().__init__(spark, folder)
        self._start = factors.select("side", "id", "vec")
        self._rank = get_rank(factors)
        self._settings = settings

    def parse(self, batch: DataFrame) -> DataFrame:
        return batch.withColumn("status", lit(OK))

    def prepare(self, rows: DataFrame) -> DataFrame:
        return filter_known_entries(rows, self._start).select(
            "batch_no", "rating_id", "user_id", "movie_id", "rating"
        )

    def step(
        self,
        base: Snapshot | None,
        rows: DataFrame,
        metadata: dict,
        tables: dict[str, DataFrame],
    ) -> None:
        step_size = self._settings.step_size(metadata["n_steps"] - 1)
        regularization = self._settings.regularization
        factors = apply_batch_step(
            self._factors_of(base), rows, self._rank, step_size, regularization
        )
        self.store.commit(
            {"factors": factors, **tables},
            metadata,
            lambda staged: require_finite(staged.table("factors")),
        )

    def _factors_of(self, snapshot: Snapshot | None) -> DataFrame:
        return (
            snapshot.table("factors")
            if snapshot
            else self._start.withColumn("n", lit(0).cast("bigint"))
        )

    def factors(self) -> DataFrame:
        """Return `(side, id, vec, n)` after the latest step, where `n` is the vector's cumulative rating count."""
        return self._factors_of(self.store.latest())
