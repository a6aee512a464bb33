"""Test the column expression helpers."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from tallygrad.functions.hashing import word_bucket
from tallygrad.functions.numeric import sigmoid, to_utc_date
from tallygrad.functions.text import split_label_field, tokens, topics
from tallygrad.functions.vectors import all_finite, build_array, dot, literal_array
from tallygrad.plans.scratch import create_small_df
from tests import brute_force


def apply(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_small_df(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def test_tokenization(spark):
    cases = {
        "  Don't re-use U.S. a_b 3.14": ["Dont", "reuse", "US", "a_b", "314"],
        "café über ß": ["caf", "ber"],
        "The the THE": ["The", "the", "THE"],
        "a\u00a0b c\vd\fe": ["ab", "c", "d", "e"],
        "!!! ...": [],
        "": [],
        None: [],
    }
    assert apply(spark, tokens("x"), cases) == list(cases.values())


def test_label_parsing(spark):
    assert apply(
        spark, topics("x"), ["C11,CCAT,CCAT,CAT,CCATX,ccat,A-ECAT,éGCATé"]
    ) == [["CCAT", "CCAT", "CAT", "ECAT", "GCAT"]]
    assert apply(spark, split_label_field("x"), [",de,, fr,", ""]) == [
        ["de", " fr"],
        [],
    ]


def test_feature_hashing(spark):
    cases = {
        "a": 97,
        "Aa": 2112,
        "BB": 2112,
        "cancer": 4416,
        "chemotherapy": 4921,
        "polygenelubricants": 3648,
    }
    assert apply(spark, word_bucket("x", 10_000), cases) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(codec="ascii") | st.characters(codec="utf-8"), max_size=80
        ),
        min_size=10,
    ),
    st.integers(1, 2**31 - 1),
)
def test_tokenization_and_hashing_match_reference_on_arbitrary_text(
    spark, texts, n_buckets
):
    buckets = transform(tokens("x"), lambda word: word_bucket(word, n_buckets))
    assert apply(spark, tokens("x"), texts) == [
        brute_force.tokens(text) for text in texts
    ]
    assert apply(spark, buckets, texts) == [
        [brute_force.hash_bucket(word, n_buckets) for word in brute_force.tokens(text)]
        for text in texts
    ]


def test_sigmoid_is_clipped(spark):
    expected = [2.0611536181902037e-9, 0.5, 0.9999999979388463]
    assert apply(spark, sigmoid("x"), [-1e9, 0.0, 21.0], "double") == pytest.approx(
        expected, rel=1e-14
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
        None,
    ]
    assert apply(spark, to_utc_date("x"), timestamps, "timestamp") == [
        date(2024, 2, 29),
        date(1969, 12, 31),
        None,
    ]


@pytest.mark.parametrize("size", [0, 3, 40])
def test_dot_and_build_array_across_vector_sizes(spark, size):
    vector = [float(k) for k in range(size)]
    assert apply(spark, dot("x", "x", size), [vector], "array<double>") == [
        math.sumprod(vector, vector)
    ]
    assert apply(
        spark, build_array(size, "x[{k}] + {k}"), [vector], "array<double>"
    ) == [[2 * value for value in vector]]


def test_all_finite(spark):
    vectors = [
        [1.0, -0.0],
        None,
        [],
        [1.0, None],
        [math.nan],
        [0.0, math.inf],
        [-math.inf, None],
    ]
    assert (
        apply(spark, all_finite("x"), vectors, "array<double>") == [True] + [False] * 6
    )


@pytest.mark.parametrize(
    "values, element_type",
    [
        ([], "string"),
        (["it's", '"\\', "é😀", ""], "string"),
        ([2**63 - 1], "bigint"),
        ([0.1, 1e-300, math.inf], "double"),
    ],
)
def test_literal_array_preserves_values(spark, values, element_type):
    assert apply(spark, literal_array(values, element_type), [""]) == [values]
