"""Tests for mixing data sources according to a curriculum schedule."""

import math
import random
from collections import Counter

import pytest

from tallygrad.errors import SettingsError
from tallygrad.llm import queries
from tallygrad.llm.curriculum import Curriculum, MixSettings
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpora import (
    ascii_words,
    assert_columns_preserved,
    make_df,
    random_text,
)

DOCS = "doc_id bigint, text string, source string"
SCHEDULE = "source string, weights array<double>"


def test_positions_follow_inverse_cdf_of_source_schedule(spark, like_large_data):
    rows = [(i, "two words", ["rising", "falling"][i % 2]) for i in range(100)]
    schedule_df = make_df(
        spark, [("rising", [0.0, 1.0, 4.0]), ("falling", [7.0, 1.0, 0.0])], SCHEDULE
    )
    result_df = Curriculum(
        docs_df := make_df(spark, rows, DOCS), schedule_df, MixSettings(budget=2.0)
    ).training_order()
    mix = result_df.collect()
    assert_columns_preserved(result_df, docs_df, mix)
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    midpoints = [(i + 0.5) / 100 for i in range(100)]
    rising, falling = (
        [row for row in mix if row.source == source] for source in ("rising", "falling")
    )
    assert [row.position for row in rising] == pytest.approx(
        [math.sqrt(x) for x in midpoints]
    )
    assert [row.position for row in falling] == pytest.approx(
        [1 - math.sqrt(1 - x) for x in midpoints]
    )
    assert [row.epoch for row in rising] == [1] * 50 + [2] * 50
    epoch1_ids = [row.doc_id for row in rising[:50]]
    epoch2_ids = [row.doc_id for row in rising[50:]]
    assert (
        sorted(epoch1_ids) == sorted(epoch2_ids) == list(range(0, 100, 2))
        and epoch1_ids != epoch2_ids
    )


def test_redistributes_excess_budget_and_handles_edge_case_rows(spark):
    rng = random.Random(11)
    rows = [(i, random_text(rng, 10), "big") for i in range(90)]
    rows += [
        rows[0],
        (None, "a b", "tiny"),
        (90, random_text(rng, 48), None),
        (91, random_text(rng, 50), None),
    ]
    rows += [(92, None, "void"), (93, "", "big"), (94, "word " * 20_000, "unplanned")]
    weights = {"big": 1.0, "tiny": 4.0, None: 1.0, "void": 1.0, "absent": 5.0}
    schedule_df = make_df(
        spark, [(source, [weight] * 2) for source, weight in weights.items()], SCHEDULE
    )
    settings = MixSettings(budget=1000 / 21_000)
    report = (
        Curriculum(make_df(spark, rows, DOCS), schedule_df, settings).report().collect()
    )
    stats_by_id = {row.doc_id: row[1:5] for row in report}
    assert len(report) == len(stats_by_id) == 96
    expected = {
        None: (2, 2, 6, 6),
        90: (48, 98, 294, 144),
        92: (0, 0, 0, 0),
        93: (0, 900, 700, 0),
    }
    expected[94] = (20_000, 20_000, 0, 0)
    assert all(
        stats_by_id[doc_id] == pytest.approx(stats)
        for doc_id, stats in expected.items()
    )
    assert sum(stats_by_id[i][3] for i in range(90)) == 700
    assert_same_rows(
        Curriculum(make_df(spark, rows[::-1], DOCS, 1), schedule_df, settings)
        .report()
        .collect(),
        report,
    )


def test_rejects_negative_schedule_weight(spark):
    with pytest.raises(SettingsError):
        Curriculum(
            make_df(spark, [(1, "a", "web")], DOCS),
            make_df(spark, [("web", [1.0, -1.0])], SCHEDULE),
        )


def test_source_mix_meets_targets_on_sample_corpus(spark, sample):
    docs = {
        doc["doc_id"]: (doc["source"], len(ascii_words(doc["text"])))
        for doc in read_table_rows(sample, "documents")
    }
    sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    low, high = 0.0, float(sizes.total())
    for _ in range(100):
        targets = {
            source: min(3 * sizes[source], weight * (low + high) / 2)
            for source, weight in weights.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < sizes.total()
            else (low, (low + high) / 2)
        )

    for row in queries.source_mix(spark, sample).collect():
        source, size = docs[row.doc_id]
        assert (
            row[1:4] == pytest.approx((size, sizes[source], targets[source]))
            and row.taken <= 3 * size
        )
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for name, size in docs.values() if name == source) / 2
        )
