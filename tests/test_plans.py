"""Test that the skew-handling utilities return exact results and distribute hot keys across partitions."""

import random
from collections import defaultdict
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tallygrad.errors import SettingsError
from tallygrad.operators import labels
from tallygrad.operators.linear import sum_feature_weights
from tallygrad.plans import sums
from tallygrad.plans.joins import fits_broadcast, lookup_join
from tallygrad.plans.ranks import top_k, with_position, with_running_totals
from tallygrad.plans.scratch import (
    ScratchTable,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from tests.helpers import assert_same_rows, explain_plan, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_max_partition_size(df) -> int:
    return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())


def build_skewed_facts(spark):
    """Build a fact table where a third of the rows have key 0 and a third have a null key."""
    return spark.range(30_000).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def test_fits_broadcast_uses_size_in_bytes(spark):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "1kb"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(100), more_bytes_per_row=100)
        for wide_expr in (
            "repeat('x', 5000)",
            "array_repeat(1D, 600)",
            "array(repeat('x', 5000))",
        ):
            assert not fits_broadcast(spark.range(1).selectExpr(f"{wide_expr} AS wide"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_keys_without_broadcast(
    spark, like_large_data, how
):
    facts_df = build_skewed_facts(spark)
    lookup_df = spark.range(400).selectExpr("int(id) AS key", "id * id AS value")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], "row_id", how)
    assert "Broadcast" not in explain_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < 0.4 * joined_df.count()


def test_positions_and_running_totals_across_partitions(spark, like_large_data):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), sort_key, rng.randrange(5))
        for sort_key in rng.sample(range(10**9), 2000)
    ] + [("d", 0, 7)]
    df = spark.createDataFrame(rows, "key string, at long, n long")
    expected_positions = []
    expected_totals = []
    for key in "abcd":
        group = sorted((row for row in rows if row[0] == key), reverse=True)
        running_totals = list(accumulate(row[2] for row in group))
        expected_positions += [
            (*row, position, len(group)) for position, row in enumerate(group)
        ]
        expected_totals += [
            (*row, total, running_totals[-1])
            for row, total in zip(group, running_totals)
        ]
    numbered_df = with_position(df, ["key"], [desc("at")])
    assert_same_rows(numbered_df, expected_positions)
    assert_same_rows(
        with_running_totals(df, ["key"], [desc("at")], ["n"]), expected_totals
    )


def test_positions_are_stable_after_shuffle_output_loss(spark, like_large_data):
    numbered_df = with_position(build_skewed_facts(spark).dropna(), ["key"], ["row_id"])
    expected = sorted(numbered_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == expected


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(build_skewed_facts(spark), ["key"], [desc("row_id")], 2)
    assert ", Partial" in explain_plan(top_df).split("Exchange")[1]
    assert_same_rows(
        top_df.filter("key IS NULL"), [(29_999, None, 1), (29_996, None, 2)]
    )


@pytest.mark.parametrize("width", [0, 5, 101])
def test_sum_vectors(spark, width):
    vector = list(range(width))
    df = spark.createDataFrame(
        [(1, vector), (1, vector), (1, None), (None, None)], "key int, vec array<long>"
    )
    assert_same_rows(
        sums.sum_vectors(df, ["key"], "vec", width),
        [(1, [2 * x for x in vector]), (None, [0] * width)],
    )


def test_large_partition_sums_are_merged_on_executors(spark, monkeypatch):
    def count_remainders(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 10, minlength=10)
                for batch in batches
            ),
            np.zeros(10),
        )

    monkeypatch.setattr(sums, "_MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(sums, "_FAN_IN", 2)
    monkeypatch.setattr(sums, "_SLICE_LENGTH", 4)
    assert (
        sums.sum_over_partitions(
            spark.range(103, numPartitions=5), count_remainders, 10
        ).tolist()
        == [11] * 3 + [10] * 7
    )


@pytest.mark.parametrize(
    "threshold, joins",
    [("10MB", (True, False)), ("1kb", (True, True)), ("-1", (False, True))],
)
def test_feature_sums_are_independent_of_broadcast_threshold(spark, threshold, joins):
    rng = random.Random(1)
    documents = [
        (n, [int(rng.paretovariate(0.5)) % 999 for _ in range(n % 12)])
        for n in range(2000)
    ]
    feature_weights = {feature: [1.0, float(feature)] for feature in range(2, 900)}
    weight_lookup = defaultdict(lambda: [0.0, 0.0], feature_weights)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        weights_df = materialize(
            spark.createDataFrame(
                feature_weights.items(), "feature long, weights array<double>"
            )
        )
        sums_df = sum_feature_weights(
            spark.createDataFrame(documents, "id long, features array<long>"),
            weights_df,
            2,
        )
        plan = explain_plan(sums_df)
        assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == joins
        assert_same_rows(
            sums_df,
            [
                (n, [sum((weight_lookup[f][k] for f in features), 0.0) for k in (0, 1)])
                for n, features in documents
            ],
        )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert str(new_scratch_path(spark, "x")).startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert (spark.conf.get("spark.checkpoint.dir", None) or "tallygrad-") in str(
        new_scratch_path(spark, "x")
    )


def test_temporary_scratch_removes_only_paths_created_in_context(spark):
    existing_table = ScratchTable(spark.range(3))
    with temporary_scratch(spark):
        (scratch_path := new_scratch_path(spark, "x")).make_folder()
    assert not scratch_path.exists()
    assert existing_table.read().count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


@pytest.mark.parametrize("n_labels, sizes", [(0, [0]), (5, [5]), (11, [5, 5, 1])])
def test_labels_are_collected_in_bounded_groups(spark, monkeypatch, n_labels, sizes):
    monkeypatch.setattr(labels, "LABELS_AT_ONCE", 5)
    groups = list(labels.iter_label_groups(spark.range(n_labels)))
    assert list(map(len, groups)) == sizes
    assert [row.id for group in groups for row in group] == list(range(n_labels))
