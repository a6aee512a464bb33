"""Tests that compare bottom-k sketch estimates with exact results from the full shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tallygrad.llm import fingerprints
from tests.helpers import assert_same_rows, explain_plan
from tests.llm.corpora import make_df, words


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def estimate_similarity(spark, pairs, k: int) -> list:
    pairs_df = make_df(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string"
    )
    pairs_df = pairs_df.select(
        "i", *(fingerprints.build_sketch(name, k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    estimates = (
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_count(a, k),
    )
    return [row[1:] for row in sorted(pairs_df.select("i", *estimates).collect())]


def exact_similarity(text_a: str | None, text_b: str | None) -> tuple:
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "a b",
        "a\t\vb ",
        "b a",
        "a b c d e f g",
        "b c d e f g h",
        "a a a a a a a a",
        "A b",
    ]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert estimate_similarity(spark, pairs, 128) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    tokens = words(random.Random(7), 30_000)
    spans = [
        (0, 20_000, 0, 20_000),
        (0, 20_000, 5000, 25_000),
        (0, 10_000, 0, 30_000),
        (0, 9000, 9000, 18_000),
    ]
    pairs = [(" ".join(tokens[a:b]), " ".join(tokens[c:d])) for a, b, c, d in spans]
    for (*similarities, distinct_count), pair in zip(
        estimate_similarity(spark, pairs, 512), pairs
    ):
        assert similarities == pytest.approx(exact_similarity(*pair)[:2], abs=0.07)
        assert distinct_count == pytest.approx(exact_similarity(*pair)[2], rel=0.15)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    tokens = words(random.Random(8), 1000)
    chunks = [
        (None, " ".join(tokens[start : start + 104]))
        for start in (*range(0, 1000, 100), 0)
    ]
    sketches_df = fingerprints.fingerprint_documents(
        make_df(spark, [*chunks, (2, None)])
    )
    half_sketches = [
        fingerprints.build_sketch(lit(" ".join(half)))
        for half in (tokens[:504], tokens[500:])
    ]
    expected = fingerprints.build_sketch(lit(" ".join(tokens)))
    exprs = (
        expected,
        fingerprints.merge_sketches(*half_sketches),
        fingerprints.from_hex(fingerprints.to_hex(expected)),
    )
    expected, merged, decoded = (
        spark.range(1).select(*(expr.alias("form") for expr in exprs)).first()
    )
    assert expected == merged == decoded and len(expected) == fingerprints.SKETCH_SIZE
    assert_same_rows(
        fingerprints.merge_sketches_by_key(sketches_df, "doc_id"),
        [(None, expected), (2, [])],
    )


def test_fingerprinting_uses_no_shuffle_or_python_udfs(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    plan = explain_plan(fingerprints.fingerprint_documents(docs_df))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert fingerprints.fingerprint_documents(docs_df.limit(0)).isEmpty()
