"""Check queries on small synthetic inputs against hand-computed results."""

import math
import shutil

import pytest

from tallygrad.cli import main
from tallygrad.queries import bayes, factorization, logistic, matrix
from tests import tables
from tests.helpers import assert_same_rows, collect_rows

GERMAN_LANGUAGE_CODES = [("de", 0, 0)]
# Feature hash buckets of the tokens "a", "b" and "c".
A, B, C = 97, 98, 99


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def write_scoring_tables(data_dir, lines: list[str], weights: dict[int, float]) -> str:
    rows_by_table = {
        "abstract_test_lines": [(n, "a.txt", 1, line) for n, line in enumerate(lines)],
        "lr_weights": [("de", bucket, weight, 0) for bucket, weight in weights.items()],
    }
    return tables.write(
        data_dir, rows_by_table | {"language_codes": GERMAN_LANGUAGE_CODES}
    )


def stories(data_dir, *batches: list[str]) -> str:
    lines = [
        (batch_no, line) for batch_no, batch in enumerate(batches, 1) for line in batch
    ]
    return tables.write(
        data_dir,
        {
            "news_lines": [
                (n, "a", batch_no, None, line)
                for n, (batch_no, line) in enumerate(lines)
            ]
        },
    )


def build_padded_vector(first_value: float) -> list[float]:
    return [first_value] + [0.0] * 7


def test_margin_is_zero_for_cancelling_weights_and_nonzero_for_tiny_weights(
    spark, tmp_path
):
    data_dir = write_scoring_tables(
        tmp_path, ["de\ta a b", "de\tb a a", "de\tc"], {A: 0.1, B: -0.2, C: 1e-14}
    )
    assert_same_rows(
        logistic.stored_model_scores(spark, data_dir).select("margin"),
        [(0.0,), (0.0,), (1e-14,)],
        0,
    )


def test_roc_auc_and_best_threshold(spark, tmp_path):
    data_dir = write_scoring_tables(
        tmp_path, ["de\ta a", "de\ta", "\ta", "\t", "de\tb", "\tb b"], {A: 1.0, B: -1.0}
    )
    assert_same_rows(
        logistic.area_under_curve(spark, data_dir), [("de", 3, 3, (3 + 2.5 + 1) / 9)]
    )
    assert_same_rows(
        logistic.best_thresholds(spark, data_dir), [("de", sigmoid(-1), 5, 3, 6 / 8)]
    )


def test_suggested_translations_returns_top_100_with_ties_broken_by_line_id(
    spark, tmp_path
):
    data_dir = write_scoring_tables(
        tmp_path, ["de\ta a a", *["\ta"] * 110, "\ta a"], {A: 1.0}
    )
    expected = [
        ("de", 1, 111, sigmoid(2)),
        *(("de", rank, rank - 1, sigmoid(1)) for rank in range(2, 101)),
    ]
    assert_same_rows(logistic.suggested_translations(spark, data_dir), expected)


def test_rate_schedule(spark, tmp_path):
    lines = [(5, "f", 1, "de\ta"), (7, "f", 1, "no tab"), (9, "f", 1, "\tb")]
    data_dir = tables.write(
        tmp_path, {"abstract_lines": lines, "language_codes": GERMAN_LANGUAGE_CODES}
    )
    divisors = [1, 4, 16, 144, 1296, 20_736]
    expected = [
        (
            [5, 9][n % 2],
            n // 2 + 1,
            "f",
            n + 1,
            0.5 / (n // 2 + 1) ** 2,
            0.5 / divisors[n],
        )
        for n in range(6)
    ]
    assert_same_rows(logistic.rate_schedule(spark, data_dir), expected)


def test_lazy_weight_decay(spark, tmp_path):
    lines = [(1, "f", 3, "\ta b"), (2, "f", 5, "c"), (3, "f", 8, "xx\ta d")]
    weights = [("de", A, 1.0, 2), ("de", B, -2.0, 4), ("de", C, 3.0, 1)]
    data_dir = tables.write(tmp_path, {"abstract_lines": lines, "lr_weights": weights})
    expected = [("de", A, 0.6561, 6), ("de", B, -1.8, 5), ("de", C, 3.0, 1)]
    assert_same_rows(logistic.lazily_decayed_weights(spark, data_dir), expected)


def test_step_schedule(spark, tmp_path):
    user_movie_pairs = {9: (1, 1), 4: (11, 21), 6: (2, 2), 1: (-1, 2)}
    data_dir = tables.write(
        tmp_path,
        {"ratings": [(n, *pair, 3, None, 1) for n, pair in user_movie_pairs.items()]},
    )
    expected = [(4, 0, 1, 0), (9, 0, 1, 1), (6, 0, 2, 0), (1, 3, 9, 3)]
    assert_same_rows(
        matrix.step_schedule(spark, data_dir),
        [(*row, (100 + row[3]) ** -0.8) for row in expected],
    )


def test_gradients(spark, tmp_path):
    ratings = [(1, 1, 1, 5, None, 1), (2, 1, 2, 1, None, 1), (3, 1, 3, 4, None, 1)]
    model = {
        "user_factors": [(1, build_padded_vector(2.0))],
        "movie_factors": [(1, build_padded_vector(1.5)), (2, build_padded_vector(0.5))],
    }
    actual_df = factorization.gradients(
        spark, tables.write(tmp_path, {"ratings": ratings} | model)
    )
    assert_same_rows(
        actual_df.filter("factor_no = 0"),
        [(1, 0, 3.0, -4.0, -5.0), (2, 0, 1.0, 2.0, 1.0)],
    )


def test_ranking_quality(spark, tmp_path):
    """Movie 13 is already rated, so the top 10 is 12 down to 3. Of the relevant movies, 11 ranks second; 1 is missed."""
    ratings = [(13, 5, 1), (13, 5, 2), (11, 4, 2), (12, 3, 2), (1, 5, 2)]
    rows_by_table = {
        "ratings": [
            (n, 1, movie, rating, None, batch_no)
            for n, (movie, rating, batch_no) in enumerate(ratings)
        ],
        "user_factors": [(1, build_padded_vector(1.0)), (2, build_padded_vector(1.0))],
        "movie_factors": [(n, build_padded_vector(n)) for n in range(1, 14)],
    }
    dcg = 1 / math.log2(3)
    actual_df = factorization.ranking_quality(
        spark, tables.write(tmp_path, rows_by_table)
    )
    assert_same_rows(actual_df, [(1, 1.0, 0.5, dcg / (1 + dcg))])


def test_cross_validation_holds_out_each_fold_from_training(spark, tmp_path):
    data_dir = stories(
        tmp_path,
        ["ACAT\tx", "BCAT\ty", "CCAT\tz"],
        ["ACAT\tx", "BCAT\ty", "BCAT\tnew", "\tx"],
    )
    assert_same_rows(
        bayes.cross_validation(spark, data_dir), [(1, 3, 2, 2 / 3), (2, 3, 2, 2 / 3)]
    )


def test_self_training_learns_from_pseudo_labels(spark, tmp_path):
    """The last story gets ACAT on a tie-break, then BCAT once the third story's pseudo-label links "z" to BCAT."""
    data_dir = stories(tmp_path, ["ACAT\tx", "BCAT\ty", "\ty z z z z z", "\tz"])
    expected = [
        (2, "BCAT", math.log(3 / 4 * 3 / 11 * (7 / 11) ** 5)),
        (3, "BCAT", math.log(3 / 4 * 7 / 11)),
    ]
    assert_same_rows(bayes.self_trained_topics(spark, data_dir), expected)


def test_pruning_groups_words_outside_top_10000_as_other(spark, tmp_path):
    words = [f"w{n:05d}" for n in range(10_003)]
    data_dir = stories(tmp_path, ["ACAT\t" + " ".join(words), "BCAT\tw10002 x"])
    vocab_rows = [("ACAT", word, 1) for word in [*words[:9999], "w10002"]] + [
        ("BCAT", "w10002", 1)
    ]
    assert_same_rows(
        bayes.pruned_model(spark, data_dir),
        [*vocab_rows, ("ACAT", "<other>", 3), ("BCAT", "<other>", 1)],
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (factorization.similar_users, "user_factors"),
        (factorization.exported_h, "movie_factors"),
    ],
)
def test_user_or_movie_query_requires_only_its_factor_table(
    spark, odd, tmp_path, query, table
):
    shutil.copy(f"{odd}/{table}.parquet", tmp_path)
    assert collect_rows(query(spark, str(tmp_path)))


def test_analyze_keep_option_retains_intermediate_tables(spark, odd, tmp_path):
    assert (
        main(
            [
                "analyze",
                "logistic.optimal_weights",
                odd,
                f"{tmp_path}/result",
                "--keep",
                f"{tmp_path}/kept",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept/weights"),
        spark.read.parquet(f"{tmp_path}/result"),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/kept/fit-report")
        .filter("max_gap < 1e-4")
        .count()
        == 3
    )
