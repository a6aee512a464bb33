"""Storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrad.errors import SettingsError
from tallygrad.sources.filesystem import SharedPath, write_table

_scope_stack: list[list[str]] = []


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise SettingsError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallygrad-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path in the shared checkpoint directory without creating it."""
    path = (
        SharedPath(spark, _get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    if _scope_stack:
        _scope_stack[-1].append(str(path))
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in this context on exit, invalidating any DataFrames that read them."""
    _scope_stack.append(created_paths := [])
    try:
        yield
    finally:
        _scope_stack.pop()
        for path in created_paths:
            SharedPath(spark, path).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitioning and row order."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid a Spark job to unpickle them."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(1)


def stage_arrow_table(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Write an Arrow table to Parquet and read it back, so its rows are not embedded in every query plan."""
    path = new_scratch_path(spark, "table")
    return spark.read.schema(write_table(table, path)).parquet(str(path))


class ScratchTable:
    """A DataFrame staged as Parquet to allow column and partition pruning."""

    def __init__(self, df: DataFrame, partition_by: Sequence[str] = (), **options: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._path = new_scratch_path(self._spark, "table")
        df.write.options(**options).partitionBy(*partition_by).parquet(str(self._path))

    def read(self, **partition: int) -> DataFrame:
        """Read the whole table, or one existing partition without listing the others."""
        path = "/".join(
            [str(self._path), *(f"{name}={value}" for name, value in partition.items())]
        )
        schema = StructType(
            [field for field in self._schema if field.name not in partition]
        )
        return self._spark.read.schema(schema).parquet(path)

    def partitions(self, column: str) -> list[int]:
        """Return the values of an integer partition column in ascending order."""
        return self._path.numbered_children(column)

    def drop(self) -> None:
        """Delete the table's files."""
        self._path.remove()
