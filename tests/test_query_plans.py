"""Check physical plans for column pruning, shuffle counts and redundant computation."""

import re

import pytest

from tallygrad.queries import bayes, factorization, logistic, matrix, text
from tests.helpers import explain_plan


@pytest.mark.parametrize(
    "query, n_shuffles, columns",
    [
        (text.document_tokens, 0, {"line_id", "raw_line"}),
        (text.hashed_features, 0, {"line_id", "raw_line"}),
        (bayes.counts_by_language, 1, {"text", "lang"}),
        (bayes.classified_stories, 1, {"line_id", "raw_line"}),
        (bayes.vocabulary_estimates, 2, {"raw_line"}),
        (logistic.confusion, 2, {"line_id", "raw_line"}),
        (matrix.entry_counts, 1, {"user_id", "movie_id", "rating"}),
        (
            factorization.predicted_ratings,
            0,
            {"rating_id", "user_id", "movie_id", "rating", "vec"},
        ),
        (factorization.gradients, 0, {"rating_id", "user_id", "movie_id", "rating"}),
    ],
)
def test_physical_plan_is_optimized(spark, odd, query, n_shuffles, columns):
    plan = explain_plan(query(spark, odd), "formatted")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))
        == columns
    )
    assert plan.count("regexp_replace(") <= 1, "the text is tokenized more than once"
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InArrow", plan)
