"""Tests for ErrorMonitor shuffle volume and edge-case row counts, using synthetic ratings and vectors."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import expr, lit, timestamp_micros

from tallygrad.operators.factorization.factors import FACTOR_SCHEMA, random_factors
from tallygrad.operators.factorization.matrix import distinct_ids
from tallygrad.plans import joins
from tallygrad.plans.scratch import materialize, create_small_df
from tallygrad.streaming.factorization import ErrorMonitor
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, session_settings, traffic

RATING_SCHEMA = (
    "rating_id bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp"
)
N_USERS = 3000


def make_single_day_ratings(spark):
    return spark.range(4 * N_USERS).selectExpr(
        "id AS rating_id",
        f"id % {N_USERS} AS user_id",
        "id % 7 AS movie_id",
        "int(id % 5) AS rating",
        "timestamp_micros(pmod(xxhash64(id), 86400000000)) AS rated_at",
    )


def test_time_of_day_does_not_increase_shuffle_size(spark, tmp_path, like_large_data):
    ratings = make_single_day_ratings(spark)
    shuffle_sizes = []
    job = ErrorMonitor(
        spark, tmp_path, materialize(random_factors(distinct_ids(ratings), 1, 0))
    )
    job.process(ratings, 0)
    for batch in (ratings, ratings.withColumn("rated_at", timestamp_micros(lit(0)))):
        batch = materialize(batch)
        with traffic(spark) as metrics:
            job.fold(job.initial(), batch, 0).collect()
        shuffle_sizes.append(metrics["shuffled_bytes"])
    assert 0 < shuffle_sizes[0] < 1.02 * shuffle_sizes[1]


@pytest.mark.parametrize(
    "user", ["rating_id", "if(rating_id % 2 = 0, 7, rating_id)"], ids=["even", "hot"]
)
def test_subsequent_micro_batches_do_not_shuffle_model(spark, tmp_path, user):
    ratings = make_single_day_ratings(spark)
    model = materialize(random_factors(distinct_ids(ratings), 16, 0))
    batch = materialize(
        ratings.filter("rating_id < 300").withColumn("user_id", expr(user))
    )
    broadcast_job = ErrorMonitor(spark, tmp_path / "small", model)
    for batch_id in range(2):
        broadcast_job.process(batch, batch_id)
    with session_settings(spark, LARGE_DATA_CONF):
        job = ErrorMonitor(spark, tmp_path / "large", model)
        job.process(batch, 0)
        with traffic(spark) as metrics:
            job.process(batch, 1)
    assert_same_rows(job.state(), broadcast_job.state())
    assert 0 < metrics["shuffled_rows"] < N_USERS / 2


def test_materialized_partition_count_scales_with_model_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_PARTITION_KEYS", 100)
    assert (
        joins.materialize_by_keys(spark.range(1000), ["id"]).rdd.getNumPartitions()
        == 10
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_daily_metrics_with_duplicates_nulls_and_unmatched_keys(
    spark, tmp_path, like_large_data
):
    vectors = [
        ("w", 1, [1.0]),
        ("w", -1, [2.0]),
        ("w", -1, [2.0]),
        ("w", None, [9.0]),
        ("h", 0, [2.0]),
    ]
    job = ErrorMonitor(spark, tmp_path, create_small_df(spark, vectors, FACTOR_SCHEMA))
    day1, day2, day3 = (datetime(2024, 3, day, 23, 59, tzinfo=UTC) for day in (1, 2, 3))
    batches = [
        [(1, 1, 0, 5, day1)] * 400
        + [(2, None, 0, 5, day1)] * 400
        + [(3, 1, 0, None, day1), (4, 1, 0, 5, None)],
        [],
        [
            (5, -1, 0, 3, day3),
            (6, 1, None, 3, day2),
            (7, 8, 0, 3, day2),
            (None, 1, 8, 3, day1),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        job.process(create_small_df(spark, rows, RATING_SCHEMA), batch_id)
    expected = [
        (date(2024, 3, 1), 801, 400, 3.0),
        (date(2024, 3, 2), 2, 0, None),
        (date(2024, 3, 3), 2, 2, 1.0),
    ]
    assert_same_rows(job.state().drop("squared_error"), expected)
