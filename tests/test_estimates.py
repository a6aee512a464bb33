"""Tests that sketches and approximate searches stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrad.functions.arrays import matrix_to_vectors
from tallygrad.operators.factorization import approximate, cells, search
from tallygrad.operators.factorization.tile import search_tile
from tallygrad.plans.scratch import stage_arrow_table
from tallygrad.queries import bayes, factorization, matrix
from tallygrad.queries.text_sql import documents_sql
from tests.brute_force import Factors
from tests.helpers import assert_same_rows, collect_rows, run_sql

VECTOR_SCHEMA = "id long, vec array<double>"


@pytest.fixture(params=["odd", "medium", "barren"])
def folder(request):
    return request.getfixturevalue(request.param)


def stories(folder, table="news_lines"):
    return collect_rows(
        run_sql(folder, f"SELECT topics, tokens FROM {documents_sql(table)}")
    )


def words_by_topic(folder) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for topics, tokens in stories(folder):
        for topic in topics:
            counts[topic].update(tokens)
    return dict(counts)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, abs=max(2, 0.05 * exact_count))


def test_vocabulary_estimates(spark, folder):
    exact_counts = words_by_topic(folder) | {
        "*": Counter(word for _, tokens in stories(folder) for word in tokens)
    }
    estimates = {
        topic: counts
        for topic, *counts in collect_rows(bayes.vocabulary_estimates(spark, folder))
    }
    assert estimates == {
        topic: [words.total(), approx_estimate(len(words)) if words else 0]
        for topic, words in exact_counts.items()
    }


def test_frequent_words(spark, folder):
    exact_counts = words_by_topic(folder)
    rows = collect_rows(bayes.frequent_words(spark, folder))
    for topic, word, estimate, n_tokens in rows:
        assert n_tokens == exact_counts[topic].total()
        assert (
            abs(estimate - exact_counts[topic][word])
            <= 0.001 * n_tokens
            <= exact_counts[topic][word]
        )
    for topic, words in exact_counts.items():
        threshold = 0.002 * words.total()
        assert {word for word, n in words.items() if n >= threshold} <= {
            row[1] for row in rows if row[0] == topic
        }


def test_sketched_word_counts(spark, folder):
    exact_counts = words_by_topic(folder)
    query_words = {
        word for _, tokens in stories(folder, "news_test_lines") for word in tokens
    }
    estimates = {
        (topic, word): n
        for topic, word, n in collect_rows(bayes.sketched_word_counts(spark, folder))
    }
    assert len(estimates) == len(exact_counts) * len(query_words)
    for topic, words in exact_counts.items():
        overcounts = np.array(
            [estimates[topic, word] - words[word] for word in query_words]
        )
        assert overcounts.min() >= 0
        assert max(estimates[topic, word] for word in query_words) <= words.total()
        assert np.mean(overcounts <= 0.0001 * words.total()) >= 0.99


def test_matrix_growth(spark, folder):
    entries = [
        row
        for row in Factors(folder).ratings
        if None not in (row["user_id"], row["movie_id"], row["rating"])
    ]
    expected = []
    for batch_no in sorted({row["batch_no"] for row in entries}):
        pairs = [
            (row["user_id"], row["movie_id"])
            for row in entries
            if row["batch_no"] <= batch_no
        ]
        expected.append(
            (
                batch_no,
                len(pairs),
                *(approx_estimate(len(set(items))) for items in (*zip(*pairs), pairs)),
            )
        )
    assert sorted(collect_rows(matrix.growth(spark, folder))) == expected


def test_error_quantiles(spark, folder):
    model, errors = Factors(folder), defaultdict(list)
    for entry in model.entries:
        errors[entry["batch_no"]].append(
            abs(entry["rating"] - np.dot(*map(model.vectors.get, model.keys(entry))))
        )
    rows = collect_rows(factorization.error_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (batch_no, pct) for batch_no in sorted(errors) for pct in (50, 90, 99)
    ]
    for batch_no, pct, n_entries, estimate in rows:
        batch_errors = np.array(errors[batch_no])
        assert n_entries == len(batch_errors) and estimate in batch_errors
        assert (
            100 * np.mean(batch_errors < estimate) <= pct + 0.5
            and 100 * np.mean(batch_errors <= estimate) >= pct - 0.5
        )


def top_ten_precision(rows, query_ids, match_ids, scores) -> float:
    """Validate rankings against the full `scores` matrix (-inf marks excluded pairs) and return precision@10."""
    rankings = defaultdict(list)
    for query, rank, match, score in sorted(rows):
        rankings[query].append((rank, match, score))
    hits = []
    for query, query_scores in zip(query_ids, scores):
        ranking = rankings.pop(query, [])
        assert [rank for rank, _, _ in ranking] == list(
            range(1, min(10, np.isfinite(query_scores).sum()) + 1)
        )
        assert ranking == sorted(ranking, key=lambda row: (-row[2], row[1]))
        assert len({match for _, match, _ in ranking}) == len(ranking)
        for _, match, score in ranking:
            assert abs(score - query_scores[np.searchsorted(match_ids, match)]) < 1e-12
            hits.append((query_scores > score + 1e-9).sum() < 10)
    assert not rankings
    return np.mean(hits) if hits else 1.0


def test_shortlisted_recommendations(spark, folder):
    model = Factors(folder)
    (user_ids, w), (movie_ids, h) = model.side("w"), model.side("h")
    scores = w.reshape(-1, 8) @ h.T
    for row in model.ratings:
        if set(model.keys(row)) <= model.vectors.keys():
            scores[
                np.searchsorted(user_ids, row["user_id"]),
                np.searchsorted(movie_ids, row["movie_id"]),
            ] = -np.inf
    assert (
        top_ten_precision(
            collect_rows(factorization.shortlisted_recommendations(spark, folder)),
            user_ids,
            movie_ids,
            scores,
        )
        > 0.95
    )


def cosine_similarities(ids, vectors):
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors[norms > 0] / norms[norms > 0, None]
    return (
        ids[norms > 0],
        ids[norms > 0],
        np.where(np.eye(len(unit_vectors)), -np.inf, unit_vectors @ unit_vectors.T),
    )


def test_similar_users(spark, folder):
    ids, vectors = Factors(folder).side("w")
    assert (
        top_ten_precision(
            collect_rows(factorization.similar_users(spark, folder)),
            *cosine_similarities(ids, vectors.reshape(-1, 8)),
        )
        > 0.9
    )


def test_approximate_neighbours_with_many_runs_and_duplicate_vectors(
    spark, like_large_data
):
    vectors = np.random.default_rng(1).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    result = approximate.approximate_neighbours(
        spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA),
        10,
        run_length=200,
    )
    assert (
        top_ten_precision(
            collect_rows(result), *cosine_similarities(np.arange(3000), vectors)
        )
        > 0.85
    )


def make_vectors_df(spark, vectors: np.ndarray):
    return stage_arrow_table(
        spark,
        pa.table({"id": np.arange(len(vectors)), "vec": matrix_to_vectors(vectors)}),
    )


@pytest.mark.parametrize(
    "rank, unit_length", [(8, False), (8, True), (20, False), (100, True)]
)
def test_adaptive_shortlists_meet_precision_target_for_signed_vectors(
    spark, rank, unit_length
):
    queries, candidates = np.split(
        np.random.default_rng(rank).normal(size=(21_000, rank)), [1000]
    )
    candidates /= (
        np.linalg.norm(candidates, axis=1, keepdims=True) if unit_length else 1
    )
    no_exclusions = spark.range(0).selectExpr("id", "id AS match_id")
    result = approximate.shortlist_matches(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        no_exclusions,
        10,
    )
    assert (
        top_ten_precision(
            collect_rows(result), range(1000), np.arange(20_000), queries @ candidates.T
        )
        > 0.9
    )


@pytest.mark.parametrize("rank", [8, 20, 100])
def test_adaptive_run_length_meets_precision_target_across_ranks(spark, rank):
    vectors = np.random.default_rng(rank).random((20_000, rank))
    result = approximate.approximate_neighbours(
        make_vectors_df(spark, vectors), 10
    ).filter("id < 500")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.where(np.eye(500, 20_000), -np.inf, unit_vectors[:500] @ unit_vectors.T)
    assert (
        top_ten_precision(collect_rows(result), range(500), np.arange(20_000), scores)
        > 0.85
    )


@pytest.mark.parametrize("tolerance", [0.0, 1e-12])
def test_exact_search_breaks_ties_across_tiles(spark, tolerance):
    rng = np.random.default_rng(2)
    queries, candidates = rng.integers(-1, 2, (90, 2)).astype(float), rng.integers(
        -1, 2, (200, 2)
    ).astype(float)
    excluded = {
        (int(query), int(match)) for query, match in rng.integers(0, 210, (3000, 2))
    } | {(0, n) for n in range(199)}
    expected = []
    for query, scores in enumerate((queries @ candidates.T).tolist()):
        top_k = sorted(
            (-score, match)
            for match, score in enumerate(scores)
            if (query, match) not in excluded
        )[:3]
        expected += [
            (query, rank, match, -score) for rank, (score, match) in enumerate(top_k, 1)
        ]
    candidates += tolerance * rng.uniform(-0.1, 0.1, candidates.shape)
    vector_dfs = [
        spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
        for vectors in (queries, candidates)
    ]
    exclusions_df = spark.createDataFrame(list(excluded) * 2, "id long, match_id long")
    assert_same_rows(
        search.best_matches(*vector_dfs, exclusions_df, 3, tolerance, max_side=80),
        expected,
    )


@pytest.mark.parametrize(
    ("rank", "cell_size", "skips_cells"), [(3, 30, True), (2, 8, True), (40, 30, False)]
)
def test_pruning_distant_cells_preserves_exact_neighbours(
    spark, monkeypatch, rank, cell_size, skips_cells
):
    vectors = np.random.default_rng(rank).normal(size=(1200, rank))
    vectors[::3] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.where(
        np.eye(len(unit_vectors)),
        -np.inf,
        sum(np.outer(axis, axis) for axis in unit_vectors.T),
    )
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :3]
    expected = [
        (query, i + 1, int(match), float(cosines[query, match]))
        for (query, i), match in np.ndenumerate(top_k)
    ]
    if skips_cells:
        monkeypatch.setattr(
            cells, "best_matches", lambda *_: pytest.fail("every pair was scored")
        )
    assert_same_rows(
        cells.exact_neighbours(
            make_vectors_df(spark, unit_vectors), 3, 1e-12, cell_size, max_side=150
        ),
        expected,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    k=st.integers(1, 5),
    n_candidates=st.integers(0, 300),
    ban_share=st.floats(0, 1),
)
def test_pruning_low_norm_candidates_preserves_top_k(seed, k, n_candidates, ban_share):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        rng.integers(-1, 5, (size, 2)).astype(float) for size in (40, n_candidates)
    )
    excluded = rng.random((len(queries), n_candidates)) < ban_share
    expected = []
    for query, scores in enumerate((queries @ candidates.T).tolist()):
        top_k = sorted(
            (-score, match)
            for match, score in enumerate(scores)
            if not excluded[query, match]
        )[:k]
        expected += [
            (query, rank, match, -score) for rank, (score, match) in enumerate(top_k, 1)
        ]
    tables = [
        pa.table({"id": np.arange(len(vectors)), "vec": matrix_to_vectors(vectors)})
        for vectors in (queries, candidates)
    ]
    assert (
        collect_rows(
            search_tile(
                *tables, pa.table(list(np.nonzero(excluded)), ["id", "match_id"]), k
            )
        )
        == expected
    )
