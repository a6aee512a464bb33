"""Tests that random block assignments and initial factors are uniform, independent and reproducible."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tallygrad.operators.factorization.factors import random_factors
from tallygrad.operators.factorization.matrix import distinct_ids
from tallygrad.queries import factorization, matrix, matrix_sql
from tallygrad.queries.inputs import read_entries
from tests.helpers import collect_rows, run_sql


def expected_ids(folder) -> list[tuple]:
    return sorted(
        row[:2] for row in collect_rows(run_sql(folder, matrix_sql.ENTRY_COUNTS))
    )


def test_block_assignments_are_balanced_and_independent_across_iterations(
    spark, medium, like_large_data
):
    rows = sorted(collect_rows(matrix.dealt_blocks(spark, medium)))
    assignments = defaultdict(list)
    assert [row[:3] for row in rows] == [
        (iteration, *key) for iteration in range(3) for key in expected_ids(medium)
    ]
    for iteration, side, _, block_no in rows:
        assignments[side, iteration].append(block_no)
    for block_nos in assignments.values():
        assert Counter(block_nos) == Counter(
            position % 10 for position in range(len(block_nos))
        )
        assert 0.05 < np.mean(np.diff(block_nos) == 0) < 0.15
    for side in "wh":
        for first, second in combinations(range(3), 2):
            assert (
                0.05
                < np.mean(np.equal(assignments[side, first], assignments[side, second]))
                < 0.15
            )


def test_initial_factors_are_uniform_and_independent(spark, medium):
    rows = sorted(collect_rows(factorization.starting_factors(spark, medium)))
    assert [row[:3] for row in rows] == [
        (*key, factor_no) for key in expected_ids(medium) for factor_no in range(8)
    ]
    vectors = np.array([row[3] for row in rows]).reshape(-1, 8)
    assert 0 <= vectors.min() and vectors.max() < 1
    assert (
        np.abs(np.histogram(vectors, 10, (0, 1))[0] / vectors.size - 0.1).max()
        < 2 / vectors.size**0.5
    )
    assert np.abs(np.corrcoef(vectors.T) - np.eye(8)).max() < 6 / len(vectors) ** 0.5
    assert len(np.unique(vectors, axis=0)) == len(vectors)


@pytest.mark.parametrize("draw", [random_factors])
def test_random_draws_depend_on_seed_not_partitioning(spark, odd, draw):
    ids = distinct_ids(read_entries(spark, odd))
    baseline, repartitioned, reseeded = (
        sorted(collect_rows(draw(*args)))
        for args in [(ids, 4, 1), (ids.repartition(7), 4, 1), (ids, 4, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_visit_counts_sum_to_valid_entry_count(spark, odd):
    rows = collect_rows(run_sql(odd, matrix_sql.LOADED_RATINGS))
    n_entries = sum(
        status == "ok" and min(user, movie) >= 1 for _, status, user, movie, _ in rows
    )
    assert sum(n for _, n in collect_rows(matrix.visit_counts(spark, odd))) == n_entries
