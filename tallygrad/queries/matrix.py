"""Queries that load, profile and block-partition the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from tallygrad.jobs import factorization as jobs
from tallygrad.jobs import ingest
from tallygrad.operators.factorization import blocks, matrix
from tallygrad.operators.factorization.settings import DescentSettings
from tallygrad.plans.parallel import repartition_if_needed
from tallygrad.plans.scratch import new_scratch_path
from tallygrad.queries.inputs import (
    SEED,
    read_entries,
    read_ratings,
    write_and_read_back,
)
from tallygrad.sources.archive import archived_line_ids, restore_files
from tallygrad.sources.quarantine import filter_accepted
from tallygrad.sources.tables import read_table
from tallygrad.streaming.factorization import RatingLoader
from tallygrad.streaming.replay import replay_lines

N_BLOCKS = 10


def loaded_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rating CSV files into a typed table, and return every input line with its id and parse status."""
    archive = read_table(spark, folder, "rating_lines")
    lines = ingest.load_ratings(
        spark, restore_files(archive), new_scratch_path(spark, "ratings")
    ).all_lines()
    lines_with_ids = lines.join(archived_line_ids(archive), ["file_name", "line_no"])
    return lines_with_ids.select("line_id", "status", "user_id", "movie_id", "rating")


def streamed_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all rating CSV files and return the final entry counts per user and per movie."""
    job = RatingLoader(spark, new_scratch_path(spark, "stream"))
    replay_lines(job, read_table(spark, folder, "rating_lines"))
    return job.state()


def shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimensions and density of the matrix."""
    return matrix.shape(read_entries(spark, folder))


def growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative number of distinct users, movies and filled cells after each batch."""
    return matrix.cumulative_batch_stats(read_entries(spark, folder))


def entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries per user and per movie."""
    return matrix.entry_counts(read_entries(spark, folder))


def id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign contiguous indices to user and movie ids, in id order."""
    return matrix.index_ids(read_entries(spark, folder))


def recoded_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ids with indices, and save the matrix with its index-to-id lookup tables."""
    return jobs.recode(read_ratings(spark, folder), new_scratch_path(spark, "recoded"))


def dealt_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign users and movies to ten equal-sized blocks, with a new assignment for each of three iterations."""
    return blocks.deal_blocks(
        matrix.distinct_ids(read_entries(spark, folder)), N_BLOCKS, SEED, range(3)
    )


def strata(spark: SparkSession, folder: str) -> DataFrame:
    """Write each entry's blocks and stratum, partitioned by stratum to allow partition pruning."""
    stratified_entries = blocks.assign_strata(
        read_entries(spark, folder), N_BLOCKS, SEED
    )
    columns = "rating_id", "user_id", "movie_id", "user_block", "movie_block", "stratum"
    return write_and_read_back(
        stratified_entries.select(*columns), "strata", partition_by=["stratum"]
    )


def step_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's update number and step size for one pass over the matrix."""
    return blocks.step_schedule(
        read_entries(spark, folder), N_BLOCKS, DescentSettings()
    )


def block_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure block size skew at three candidate block counts."""
    return blocks.block_balance(read_entries(spark, folder), [10, 50, 200])


def visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often factorization visits each entry in the rating CSV files, to find those never trained on."""
    entries = filter_accepted(
        jobs.parse_entries(
            repartition_if_needed(read_table(spark, folder, "rating_lines"), "line_id")
        )
    )
    return blocks.visit_counts(entries, blocks.RandomBlocks(N_BLOCKS, SEED), 50)
