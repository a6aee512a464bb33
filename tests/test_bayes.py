"""Tests for Naive Bayes edge cases not covered by the sample tables."""

import math
import random

import pytest

from tallygrad.operators import labels
from tallygrad.queries import bayes, bayes_sql, logistic
from tests import tables
from tests.helpers import assert_same_rows, collect_rows, run_sql


def write_corpus(folder, train_texts: list[str], test_texts: list[str]) -> str:
    def make_line_rows(texts):
        return [(n, "a.txt", n % 3, None, text) for n, text in enumerate(texts)]

    return tables.write(
        folder,
        {
            "news_lines": make_line_rows(train_texts),
            "news_test_lines": make_line_rows(test_texts),
        },
    )


def test_ties_break_by_topic_order_and_unknown_words_fall_back_to_prior(
    spark, tmp_path
):
    folder = write_corpus(
        tmp_path,
        ["aCAT\tx y", "BCAT\ty x", "CCAT\tz", "CCAT\tz"],
        ["\tx x x", "\tunknown"],
    )
    assert sorted(
        row[:2] for row in collect_rows(bayes.classified_stories(spark, folder))
    ) == [(0, "BCAT"), (1, "CCAT")]


def test_handles_topics_with_no_words(spark, tmp_path):
    folder = write_corpus(tmp_path, ["ACAT\t!", "BCAT\t", "BCAT\t?"], ["ACAT\tword"])
    assert_same_rows(
        bayes.word_probabilities(spark, folder),
        [("ACAT", "*", 0, None), ("BCAT", "*", 0, None)],
    )
    assert_same_rows(
        bayes.classified_stories(spark, folder),
        run_sql(folder, bayes_sql.CLASSIFIED_STORIES),
    )
    assert_same_rows(
        bayes.topic_log_odds(spark, folder), run_sql(folder, bayes_sql.TOPIC_LOG_ODDS)
    )


def test_empty_corpus_emits_zero_total_count(spark, tmp_path):
    folder = write_corpus(tmp_path, [], [])
    assert collect_rows(bayes.trained_count_files(spark, folder)) == [("Y=*", 0)]
    assert collect_rows(bayes.streamed_counts(spark, folder)) == [("Y=*", 0)]
    assert collect_rows(bayes.updated_model(spark, folder)) == [("Y=*", None, 0, 0)]


@pytest.mark.parametrize(
    "query, sql",
    [
        (bayes.topic_log_odds, bayes_sql.TOPIC_LOG_ODDS),
        (bayes.cross_validation, bayes_sql.CROSS_VALIDATION),
        (bayes.self_trained_topics, bayes_sql.SELF_TRAINED_TOPICS),
    ],
    ids=["log_odds", "cross_validation", "self_training"],
)
def test_handles_hundreds_of_topics(spark, tmp_path, query, sql):
    rng = random.Random(0)

    def make_story(topic_index: int) -> str:
        label = f"T{topic_index}CAT" if rng.random() < 0.7 else ""
        return f"{label}\t" + " ".join(
            f"w{topic_index + rng.randrange(9)}" for _ in range(6)
        )

    folder = write_corpus(
        tmp_path,
        [make_story(n % 250) for n in range(700)],
        [make_story(n) for n in range(9)],
    )
    assert_same_rows(query(spark, folder), run_sql(folder, sql))


def test_handles_more_than_ten_thousand_topics(spark, tmp_path):
    train_texts = [
        f"T{n:05d}CAT\tcommon {'rare' if n in (7777, 10_000) else 'plain'}"
        for n in range(10_001)
    ]
    result = bayes.classified_stories(
        spark, write_corpus(tmp_path, train_texts, ["\trare", "\tcommon"])
    )
    assert_same_rows(
        result,
        [
            (0, "T07777CAT", math.log(0.4 / 10_001)),
            (1, "T00000CAT", math.log(0.4 / 10_001)),
        ],
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (bayes.topic_log_odds, bayes_sql.TOPIC_LOG_ODDS),
        (bayes.cross_validation, bayes_sql.CROSS_VALIDATION),
        (bayes.smoothing_sweep, bayes_sql.SMOOTHING_SWEEP),
        (bayes.sketched_word_counts, None),
        (logistic.topic_probabilities, None),
    ],
    ids=["log_odds", "cross_validation", "smoothing", "sketch", "regressions"],
)
def test_batching_topics_does_not_change_results(spark, odd, monkeypatch, query, sql):
    expected = collect_rows(run_sql(odd, sql) if sql else query(spark, odd))
    monkeypatch.setattr(labels, "LABELS_AT_ONCE", 3)
    assert_same_rows(query(spark, odd), expected)
