"""Tests for ordinal regression of toxicity severity. Nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest

from tallygrad.llm import ordinal, toxicity
from tallygrad.llm.tables import read_table
from tallygrad.plans.scratch import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import assert_columns_preserved, make_df, words

TERMS_BY_GRADE = ["", "meh", "blorp", "Größlak"]


def test_ordinal_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0, 0.5])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 5)) < 0.3
    grades = (
        rng.random((20_000, 1))
        < ordinal.exceedance_probabilities(features @ weights, thresholds)
    ).sum(axis=1)
    fitted = ordinal.fit(
        *np.nonzero(features), grades, np.ones(len(grades)), n_grades=4, l1=1.0
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    vocabulary = words(rng, 200)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=400)
    docs = [
        (i, " ".join([*rng.sample(vocabulary, 15), TERMS_BY_GRADE[grade]]))
        for i, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (None, 3),
        (1, None),
        (2, 9),
        (999, 3),
        (400, 0),
    ]
    docs = make_df(spark, [*docs, docs[0], (None, "meh"), (400, None)])
    settings = toxicity.FitSettings(max_examples_per_grade=100)
    return toxicity.fit_severity(
        docs, create_small_df(spark, labels, "doc_id bigint, grade int"), settings
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    texts = [
        f"new words, {word.upper().replace('SS', 'ß')}\N{HORIZONTAL ELLIPSIS}"
        for word in TERMS_BY_GRADE
    ]
    texts += [None, "", "calm " * 100_000 + "blorp", "größlakisch"]
    restored_model = toxicity.SeverityModel.from_table(model.to_table())
    rows = sorted(
        toxicity.grade_documents(
            make_df(spark, enumerate(texts)), restored_model
        ).collect()
    )
    assert [row.grade for row in rows[:-1]] == [0, 1, 2, 3, 0, 0, 2]
    assert [row.expected_severity for row in rows[:4]] == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )
    assert rows[-1].toxic, "a new form of a known word shares its stem"


def test_drop_toxic_filters_by_text_with_null_or_duplicate_ids(spark, model):
    mild_rows = [(1, "meh"), (1, "meh"), (None, "fine"), (2, None)]
    result = toxicity.drop_toxic(
        docs := make_df(spark, [*mild_rows, (1, "blorp"), (None, "blorp")]),
        model,
        max_grade=1,
    )
    output_rows = result.collect()
    assert_same_rows([row[:2] for row in output_rows], mild_rows)
    assert_columns_preserved(result, docs, output_rows)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_df(spark, [(1, "blorp")])
    model = toxicity.fit_severity_to_flags(
        docs, make_df(spark, [], "doc_id bigint, toxic int")
    )
    assert not toxicity.grade_documents(docs, model).first().toxic


def test_holdout_accuracy_on_sample_corpus(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_to_flags(docs, labels.filter("doc_id % 4 > 0"))
    holdout_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    true_labels = dict(holdout_df.select("doc_id", "toxic").collect())
    rows = toxicity.grade_documents(holdout_df, model).collect()
    # About 5% of documents labelled toxic contain no toxic term and cannot be detected.
    assert np.mean([row.toxic for row in rows if true_labels[row.doc_id]]) > 0.9
    assert np.mean([row.toxic for row in rows if not true_labels[row.doc_id]]) < 0.005
    assert {row.grade for row in rows} == {0, 1, 2, 3}
