"""Backfill a streaming job by replaying a table's batches as a file stream."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tallygrad.plans.scratch import new_scratch_path
from tallygrad.sources.archive import restore_files
from tallygrad.sources.filesystem import SharedPath
from tallygrad.sources.lines import stream_lines
from tallygrad.streaming.base import StreamJob

N_REPLAY_ROUNDS = 3


def _replay_in_rounds(
    job: StreamJob,
    staging_dir: SharedPath,
    key: str,
    open_stream: Callable[[SharedPath], DataFrame],
    n_rounds: int,
) -> None:
    """Move staged partitions to the input directory in ascending order, letting the job catch up after each round."""
    input_dir = new_scratch_path(job.spark, "inbox")
    batch_numbers = staging_dir.numbered_children(key)
    input_dir.make_folder()
    batches_per_round = max(1, math.ceil(len(batch_numbers) / n_rounds))
    for start in range(0, len(batch_numbers), batches_per_round):
        for batch_no in batch_numbers[start : start + batches_per_round]:
            (staging_dir / f"{key}={batch_no}").move_to(input_dir / f"{key}={batch_no}")
        job.start(open_stream(input_dir)).awaitTermination()


def replay_lines(
    job: StreamJob, archive_df: DataFrame, n_rounds: int = N_REPLAY_ROUNDS
) -> None:
    """Replay archived lines through the job as a stream of text files."""
    staging_dir = restore_files(archive_df, by_delivery=True)
    _replay_in_rounds(
        job,
        staging_dir,
        "batch_no",
        lambda input_dir: stream_lines(job.spark, input_dir),
        n_rounds,
    )


def replay_rows(
    job: StreamJob, df: DataFrame, batch_col: Column, n_rounds: int = N_REPLAY_ROUNDS
) -> None:
    """Replay a DataFrame through the job as a stream of Parquet files, ordered by the integer `batch_col`."""
    staging_dir = new_scratch_path(job.spark, "outbox")
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        str(staging_dir)
    )
    reader = job.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    _replay_in_rounds(
        job,
        staging_dir,
        "delivery",
        lambda input_dir: reader.parquet(str(input_dir)),
        n_rounds,
    )
