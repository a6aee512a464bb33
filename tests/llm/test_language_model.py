"""Tests that compare Stupid Backoff scores with a reference implementation."""

import math
import random
from collections import Counter

import pytest

from tallygrad.llm import count_join
from tallygrad.llm.language_model import score_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import ascii_words, make_df


def count(texts, order: int) -> Counter:
    counts = Counter()
    for words in map(ascii_words, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def expected_row(doc_id, text, counts: Counter, order: int) -> tuple:
    words = ascii_words(text)
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
            n_backoffs = n_backoffs + 1
            log_score = log_score + math.log(0.4)
        log_score += math.log(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(1, counts[()])
        )
    return (
        doc_id,
        len(words),
        n_backoffs,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    docs = [
        (i, " ".join(rng.choices("a b c D d e f g É é".split(), k=rng.randint(1, 25))))
        for i in range(30)
    ]
    return [
        *docs,
        docs[0],
        (None, "a b\tnew\nc"),
        (3, "lonely"),
        (40, None),
        (41, " \n"),
        (42, "a b x " * 20_000),
    ]


@pytest.mark.parametrize("fan_out_bits, order", [(10, 3), (1, 2)])
def test_leave_one_out_scores_match_reference(
    spark, monkeypatch, rows, fan_out_bits, order
):
    monkeypatch.setattr(count_join, "FAN_OUT_BITS", fan_out_bits)
    corpus_counts = count([text for _, text in rows], order)
    expected = [
        expected_row(doc_id, text, corpus_counts - count([text], order), order)
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_documents(make_df(spark, rows, n_partitions=5), order=order), expected
    )


def test_score_with_training_corpus_matches_manual_calculation(spark):
    scores_df = score_documents(
        make_df(spark, [(1, "a b c b z")]), make_df(spark, [(1, "a b c a b d")])
    )
    word_scores = [2 / 6, 2 / 2, 1 / 2, 0.4**2 * 2 / 6, 0.4**3 / 6]
    assert_same_rows(
        scores_df,
        [(1, 5, 5, math.log(math.prod(word_scores)), math.prod(word_scores) ** -0.2)],
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None)], [(1, 0, 0, 0.0, None)])]
)
def test_handles_empty_corpus_and_null_text(spark, rows, expected):
    assert_same_rows(score_documents(make_df(spark, rows), order=2), expected)
