"""Versioned model snapshots with atomic commits, so an interrupted run leaves either the old or the new model.

Each commit is a new `version=<n>` directory with Parquet tables and a small JSON manifest of metadata (`facts`),
such as the last input batch applied. A single rename publishes it. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from tallygrad.errors import SettingsError
from tallygrad.sources.filesystem import Location, SharedPath, publishing, write_table

_MANIFEST = "_snapshot.json"


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a model."""

    spark: SparkSession
    folder: SharedPath
    version: int
    facts: dict
    schemas: dict

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            str(self.folder / name)
        )


class SnapshotStore:
    """Manages the versions of one model in a directory.

    Of the versions this instance commits, it retains the latest `keep` and the one referenced by the latest
    version's `facts["base"]`. Versions written by earlier runs are never deleted; see `superseded`.
    """

    def __init__(self, spark: SparkSession, folder: Location, keep: int = 3):
        if keep < 1:
            raise SettingsError(f"at least one version must be kept, not {keep}")
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._keep = keep
        self._committed: list[int] = []

    def latest(self) -> Snapshot | None:
        versions = self._folder.numbered_children("version")
        return self.at(versions[-1]) if versions else None

    def at(self, version: int) -> Snapshot:
        folder = self._folder / f"version={version}"
        return Snapshot(
            self._spark,
            folder,
            version,
            **json.loads((folder / _MANIFEST).read_bytes()),
        )

    def superseded(self) -> list[SharedPath]:
        """Return the paths of obsolete versions from any run: all except the latest `keep` and the current base."""
        versions = self._folder.numbered_children("version")
        base = self.at(versions[-1]).facts.get("base") if versions else None
        return [
            self._folder / f"version={version}"
            for version in versions[: -self._keep]
            if version != base
        ]

    def resume(self, run_config: dict) -> Snapshot | None:
        """Return the latest snapshot, if any. Raise if its `run` metadata differs from `run_config`."""
        snapshot = self.latest()
        if snapshot and snapshot.facts["run"] != json.loads(json.dumps(run_config)):
            raise SettingsError(
                f"{self._folder} holds the progress of a run with other settings or input: "
                f"{snapshot.facts['run']} rather than {run_config}"
            )
        return snapshot

    def commit(
        self,
        tables: dict[str, DataFrame | pa.Table],
        metadata: dict,
        validate: Callable[[Snapshot], None] | None = None,
    ) -> Snapshot:
        """Commit the next version. The commit is aborted if `validate` raises on the staged snapshot."""
        version = max(self._folder.numbered_children("version"), default=-1) + 1
        folder = self._folder / f"version={version}"
        with publishing(self._spark, folder) as staging:
            schemas = {
                name: write_table(table, staging / name).jsonValue()
                for name, table in tables.items()
            }
            manifest = {"facts": metadata, "schemas": schemas}
            (staging / _MANIFEST).write_bytes(json.dumps(manifest).encode())
            if validate:
                validate(Snapshot(self._spark, staging, version, **manifest))
        self._committed.append(version)
        for expired_version in set(self._committed[: -self._keep]) - {
            metadata.get("base")
        }:
            self._committed.remove(expired_version)
            (self._folder / f"version={expired_version}").remove()
        return Snapshot(self._spark, folder, version, **manifest)


def model_exists(spark: SparkSession, folder: Location) -> bool:
    """Check whether `folder` contains a model that `read_model` can read."""
    names = SharedPath(spark, folder).children()
    return any(
        name.startswith("version=") or name.endswith(".parquet") for name in names
    )


def read_model(spark: SparkSession, folder: Location, table_name: str) -> DataFrame:
    """Read a model from either a plain Parquet table or `table_name` in a store's latest snapshot."""
    snapshot = SnapshotStore(spark, folder).latest()
    return snapshot.table(table_name) if snapshot else spark.read.parquet(str(folder))


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short checksum of the DataFrames' rows, independent of row order and partitioning.

    It is stored with a job's checkpoint to prevent the job from resuming on different input.
    """
    summaries = (
        df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first() for df in dfs
    )
    return " ".join(f"{n_rows}:{digest}" for n_rows, digest in summaries)
