"""Path utilities for Hadoop-compatible file systems, and atomic publishing of output directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallygrad.errors import OutputExistsError


class SharedPath:
    """A local, HDFS or object store path, resolved through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: Location):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return self._neighbour(f"{self._text}/{name}")

    def _neighbour(self, path: str) -> SharedPath:
        other = SharedPath(self._spark, path)
        other._system = self._system
        return other

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> SharedPath:
        return self._neighbour(
            self._system.makeQualified(self._path).getParent().toString()
        )

    @property
    def depth(self) -> int:
        """The number of path components below the file system root, including the last one."""
        return self._system.makeQualified(self._path).depth()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def numbered_children(self, key: str) -> list[int]:
        """Return the sorted integer values of the `key=<n>` subdirectories."""
        values = (
            name.removeprefix(f"{key}=")
            for name in self.children()
            if name.startswith(f"{key}=")
        )
        return sorted(int(value) for value in values)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, data: bytes) -> None:
        """Create a small file. Raise if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Move to `target` with a single rename. Raise if the target already exists."""
        target.require_absent()
        target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller itself named and created."""
        self._system.delete(self._path, True)

    def require_absent(self) -> None:
        if self.exists():
            raise OutputExistsError(
                f"{self} exists already and will not be overwritten; choose a new folder"
            )


Location = SharedPath | str


@contextmanager
def staging_beside(target: SharedPath) -> Iterator[SharedPath]:
    """Yield a unique hidden staging path next to `target`, and delete anything left there on exit."""
    staging = target.parent / f".staging-{uuid.uuid4().hex}"
    try:
        yield staging
    finally:
        staging.remove()


@contextmanager
def publishing(spark: SparkSession, folder: Location) -> Iterator[SharedPath]:
    """Yield a hidden staging path to write to, and rename it to `folder` on success.

    Readers never see partial output, and an interrupted run is safe to retry.
    """
    target = SharedPath(spark, folder)
    target.require_absent()
    with staging_beside(target) as staging:
        yield staging
        staging.move_to(target)


def write_table(table: DataFrame | pa.Table, folder: SharedPath) -> StructType:
    """Write a table as Parquet and return its schema. Arrow tables are already in memory and need no Spark job."""
    if isinstance(table, DataFrame):
        table.write.parquet(str(folder))
        return table.schema
    pq.write_table(
        table,
        buffer := pa.BufferOutputStream(),
        use_dictionary=False,
        write_statistics=False,
    )
    (folder / "part-00000.parquet").write_bytes(buffer.getvalue().to_pybytes())
    return from_arrow_schema(table.schema)


def write_text_fragments(fragments: DataFrame, folder: SharedPath) -> None:
    """Write each partition's `(file_no, piece)` rows to one text file, with no separator between fragments.

    Spark's built-in writers terminate every row with a separator, so they need a full line in memory. Here each
    task attempt streams to its own file, and only files from successful attempts are moved into `folder`.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, attempts_path = FileSystem.from_uri(attempts_uri)
        if first_batch := next((batch for batch in batches if batch.num_rows), None):
            name = uuid.uuid4().hex
            with fs.open_output_stream(
                f"{attempts_path}/{name}", buffer_size=1 << 20
            ) as file:
                for batch in chain([first_batch], batches):
                    file.writelines(fragment.as_buffer() for fragment in batch["piece"])
            yield pa.record_batch(
                {"file_no": first_batch["file_no"][:1], "name": [name]}
            )

    folder.make_folder()
    with staging_beside(folder) as attempts_dir:
        attempts_dir.make_folder()
        attempts_uri = attempts_dir.uri
        for file_no, name in fragments.mapInArrow(
            write_partition, "file_no int, name string"
        ).collect():
            (attempts_dir / name).move_to(folder / f"part-{file_no:05d}.txt")


def publish_table(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    with publishing(spark, folder) as staging:
        df.write.partitionBy(*partition_by).parquet(str(staging))
    return spark.read.schema(df.schema).parquet(str(folder))
