"""Base classes for streaming jobs with idempotent micro-batch processing.

On restart, Spark replays the last micro-batch from its checkpoint, with the same id and the same rows.
Appended output is therefore published exactly once under that id, and state is committed together with
the micro-batch id or input batch number it includes. State is stored in tables rather than in Spark's
state store, so it can be queried and no watermark drops late-arriving rows.
"""

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallygrad.plans.scratch import ScratchTable, create_small_df
from tallygrad.sources.filesystem import Location, SharedPath, publishing, write_table
from tallygrad.sources.quarantine import OK
from tallygrad.sources.snapshots import Snapshot, SnapshotStore


class StreamJob(ABC):
    """A streaming job that stores its `checkpoint`, `state` and append-only tables in its own directory."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.store = SnapshotStore(spark, self.folder / "state")

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. By default it stops once caught up; pass `processingTime` to keep it running."""
        writer = stream.writeStream.foreachBatch(self.process).trigger(
            **(trigger or {"availableNow": True})
        )
        return writer.start(checkpointLocation=str(self.folder / "checkpoint"))

    def append(
        self, table_name: str, part_no: int, rows: DataFrame | pa.Table
    ) -> SharedPath:
        """Write partition `part_no` of a table unless it already exists, and return its path."""
        partition_dir = self.folder / table_name / f"part_no={part_no}"
        if not partition_dir.exists():
            with publishing(self.spark, partition_dir) as staging:
                write_table(rows, staging)
        return partition_dir

    def appended(self, table_name: str, schema: str) -> DataFrame:
        """Read all partitions of an append-only table, or return an empty DataFrame if it does not exist yet."""
        if not (self.folder / table_name).exists():
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(str(self.folder / table_name))
        return df.select(*StructType.fromDDL(schema).names)


class IncrementalMergeJob(StreamJob):
    """Merges each micro-batch into a single state table. Rows may arrive in any order."""

    table: str

    @abstractmethod
    def initial(self) -> DataFrame:
        """Return the initial state, before the first micro-batch."""

    @abstractmethod
    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch into `state` and return the updated state."""

    def state(self) -> DataFrame:
        """Return the latest committed state, or the initial state if nothing has been committed."""
        snapshot = self.store.latest()
        return snapshot.table(self.table) if snapshot else self.initial()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self.store.latest()
        if snapshot is None or snapshot.facts["batch_id"] < batch_id:
            self.store.commit(
                {self.table: self.fold(self.state(), batch, batch_id)},
                {"batch_id": batch_id},
            )


class IncrementalTrainingJob(StreamJob):
    """Runs one training step per input batch, in ascending `batch_no` order, regardless of micro-batch boundaries.

    The latest input batch stays open. Its rows are stored with the model, and if more arrive, its step is
    recomputed from the preceding model. An input batch is closed once the model has trained on a later one;
    rows that arrive after that go to `quarantine`.
    """

    @abstractmethod
    def parse(self, batch: DataFrame) -> DataFrame:
        """Assign each row a `status`."""

    @abstractmethod
    def prepare(self, rows: DataFrame) -> DataFrame:
        """Reduce the accepted rows to `batch_no` and the inputs that `step` needs."""

    @abstractmethod
    def step(
        self,
        base: Snapshot | None,
        rows: DataFrame,
        metadata: dict,
        tables: dict[str, DataFrame],
    ) -> None:
        """Train on one non-empty input batch from the `base` snapshot, and commit with `metadata` and `tables` added.

        `metadata` includes `batch_no`, `n_steps`, and `n_commits`, which also counts recomputed steps.
        """

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest = self.store.latest()
        # On replay, treat the last input batch this micro-batch committed as closed, to avoid duplicating its rows.
        min_open_batch_no = latest and latest.facts["batch_no"] + (
            latest.facts["batch_id"] == batch_id
        )
        batch_no_col = col("batch_no")
        status = when(batch_no_col.isNull(), "no_delivery").when(
            batch_no_col < lit(min_open_batch_no), "past_delivery"
        )
        parsed = self.parse(batch).withColumn("status", status.otherwise(col("status")))
        rejected = parsed.filter(col("status") != OK).select(
            *batch.columns, col("status").alias("reason")
        )
        self.append("quarantine", batch_id, rejected.hint("rebalance"))

        input_batches = ScratchTable(
            self.prepare(parsed.filter(col("status") == OK)), ["batch_no"]
        )
        batch_numbers = input_batches.partitions("batch_no")
        for batch_no in batch_numbers:
            self._learn(
                input_batches.read(batch_no=batch_no),
                batch_no,
                batch_id,
                stays_open=batch_no == batch_numbers[-1],
            )
        input_batches.drop()

    def _learn(
        self, rows: DataFrame, batch_no: int, batch_id: int, stays_open: bool
    ) -> None:
        base = latest = self.store.latest()
        if latest and latest.facts["batch_no"] == batch_no:
            rows = latest.table("delivery").unionByName(rows)
            base = (
                None
                if latest.facts["base"] is None
                else self.store.at(latest.facts["base"])
            )
        metadata = {
            "batch_no": batch_no,
            "batch_id": batch_id,
            "base": base and base.version,
            "n_steps": base.facts["n_steps"] + 1 if base else 1,
            "n_commits": latest.facts["n_commits"] + 1 if latest else 1,
        }
        self.step(base, rows, metadata, {"delivery": rows} if stays_open else {})
