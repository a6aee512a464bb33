"""Test the batch jobs end to end: file formats, quarantine, validation errors and resuming after interruption.

All input data, including the malformed lines, is synthetic.
"""

import numpy as np
import pytest

from tallygrad.cli import main
from tallygrad.errors import MalformedInputError, OutputExistsError, SettingsError
from tallygrad.jobs import bayes, logistic
from tallygrad.operators.labels import LANGUAGES, LabelSet
from tallygrad.operators.logistic.settings import RegressionSettings
from tallygrad.queries import factorization as factorization_queries
from tallygrad.queries import matrix_sql
from tallygrad.queries.inputs import read_factors, read_ratings
from tallygrad.sources.archive import restore_files
from tallygrad.sources.count_files import count_key
from tallygrad.sources.filesystem import SharedPath
from tallygrad.sources.snapshots import SnapshotStore, read_model
from tallygrad.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    all_lines,
    assert_same_rows,
    read_part_lines,
    collect_rows,
    run_sql,
    stopping_at,
    write_files,
)

STORIES = ["C11,CCAT\ta b a", "CCAT,ECAT\tb, B!", "C13\tz", "GCAT\t!!!", "ECAT,ECAT\tb"]
COUNTS = {
    **{
        "Y=*": 5,
        "Y=CCAT": 2,
        "Y=CCAT,W=*": 5,
        "Y=CCAT,W=B": 1,
        "Y=CCAT,W=a": 2,
        "Y=CCAT,W=b": 2,
    },
    **{
        "Y=ECAT": 3,
        "Y=ECAT,W=*": 4,
        "Y=ECAT,W=B": 1,
        "Y=ECAT,W=b": 3,
        "Y=GCAT": 1,
        "Y=GCAT,W=*": 0,
    },
}
RATING_LINES = [
    f"{user},{movie},{(user * movie) % 6}"
    for user in (1, 2, 4, 7, 8)
    for movie in (1, 3, 4, 6)
]


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_rejection_reasons(spark, quarantine_dir) -> list[str]:
    return sorted(
        row.reason for row in spark.read.parquet(str(quarantine_dir)).collect()
    )


def read_scores(output_dir) -> list[dict[str, float]]:
    return [
        {label: float(p) for label, p in map(str.split, line.split(","))}
        for line in all_lines(output_dir / "scores")
    ]


@pytest.mark.parametrize("n_files", [3, 20])
def test_bayes_training_writes_requested_number_of_sorted_files(
    spark, tmp_path, capsys, n_files
):
    input_dir = write_files(
        tmp_path / "in", {"a": STORIES[:2], "b": [*STORIES[2:], "no tab", ""]}
    )
    output_dir = tmp_path / "out"
    assert run("bayes-train", input_dir, output_dir, n_files) == 0
    assert len(read_part_lines(output_dir)) == n_files
    assert all(lines == sorted(lines) for lines in read_part_lines(output_dir))
    assert sorted(all_lines(output_dir)) == [f"{key}\t{n}" for key, n in COUNTS.items()]
    assert read_rejection_reasons(spark, output_dir / "_quarantine" / "lines") == [
        "blank",
        "no_tab",
    ]

    assert run("bayes-train", input_dir, output_dir, 1) == 1
    assert "will not be overwritten" in capsys.readouterr().err
    assert len(read_part_lines(output_dir)) == n_files


def test_failed_bayes_training_leaves_no_output_and_can_be_retried(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": [*STORIES, "no tab"]})
    output_dir = tmp_path / "out"
    with pytest.raises(MalformedInputError, match="a.txt: no_tab: 'no tab'"):
        bayes.train(spark, input_dir, output_dir, 2, strict=True)
    with stopping_at(bayes, "write_count_files", 1):
        bayes.train(spark, input_dir, output_dir, 2)
    assert not output_dir.exists()
    bayes.train(spark, input_dir, output_dir, 2)
    assert len(all_lines(output_dir)) == len(COUNTS)


def test_merged_shards_match_full_corpus_model(spark, tmp_path):
    for name, stories in (("first", STORIES[:2]), ("second", [*STORIES[2:], "no tab"])):
        bayes.train(
            spark,
            write_files(tmp_path / name, {"a": stories}),
            tmp_path / "runs" / name,
            2,
        )
    write_files(tmp_path / "runs", {"damaged": ["Y=CCAT\t-1", "Y=\t1", "Y=CCAT"]})
    assert run("bayes-merge", tmp_path / "runs", tmp_path / "merged") == 0
    model = spark.read.parquet(str(tmp_path / "merged" / "model"))
    assert dict(collect_rows(model.select(count_key(), "n"))) == COUNTS
    assert dict(collect_rows(model.select(count_key(), "n_runs")))["Y=ECAT"] == 2
    assert read_rejection_reasons(spark, tmp_path / "merged" / "quarantine") == [
        "bad_count",
        "bad_key",
        "no_tab",
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_bayes_classifies_new_stories_from_saved_counts(spark, tmp_path, streamed):
    if streamed:
        assert (
            run(
                "stream-bayes",
                write_files(tmp_path / "inbox", {"a": STORIES}),
                tmp_path / "job",
            )
            == 0
        )
        counts_dir = tmp_path / "job" / "state"
    else:
        counts_dir = write_files(
            tmp_path / "counts", {"part": [f"{key}\t{n}" for key, n in COUNTS.items()]}
        )
    stories_dir = write_files(
        tmp_path / "in", {"new.txt": ["\ta a a", "no tab", "CCAT\tb b unknown"]}
    )
    assert run("bayes-classify", counts_dir, stories_dir, tmp_path / "out") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "topics")),
        [
            ("new.txt", 1, "CCAT", np.log(2 / 6 * (3 / 8) ** 3), 3, 0),
            ("new.txt", 3, "ECAT", np.log(3 / 6 * (4 / 7) ** 2), 3, 1),
        ],
    )


def test_model_update_applies_each_batch_exactly_once(spark, tmp_path):
    runs_dir = write_files(tmp_path / "runs", {"old": ["Y=*\t10", "cut"]})
    stories_dir = tmp_path / "stories"
    model_dir = tmp_path / "model"

    def run_update() -> dict:
        counts = bayes.update(spark, runs_dir, stories_dir, model_dir).select(
            count_key(), "n_before", "n_added", "n"
        )
        return {key: tuple(values) for key, *values in collect_rows(counts)}

    write_files(stories_dir, {"batch_no=5/a": STORIES[:2]})
    assert run_update()["Y=*"] == (10, 2, 12)
    write_files(stories_dir, {"batch_no=2/a": [*STORIES[2:], "no tab"]})
    with stopping_at(SharedPath, "write_bytes", 1):
        run_update()
    assert (
        read_model(spark, model_dir, "counts").filter("kind = 'corpus'").first().n == 12
    )
    assert run_update()["Y=*"] == (12, 3, 15)
    assert run_update() == {
        key: (n, None, n) for key, n in (COUNTS | {"Y=*": 15}).items()
    }
    assert read_rejection_reasons(spark, model_dir / "quarantine" / "*") == [
        "no_tab",
        "no_tab",
    ]

    write_files(stories_dir, {"stray.txt": STORIES})
    with pytest.raises(SettingsError, match="in no delivery"):
        run_update()


def test_regression_job_preserves_input_order_and_saved_model_reproduces_scores(
    spark, tmp_path
):
    train_dir = write_files(
        tmp_path / "training", {"a": ["de,fr\ta a b", "xx\tb", "fr\tb c", "no tab"]}
    )
    test_dir = write_files(
        tmp_path / "test", {"2": ["de\tc"], "1": ["whatever\ta", "", "\t!!!"]}
    )
    with pytest.raises(MalformedInputError, match="a, line 2: unknown_label"):
        logistic.train_and_score(
            spark, train_dir, test_dir, tmp_path / "out", strict=True
        )
    assert (
        run("logistic-train", train_dir, test_dir, tmp_path / "out", "--rate", 5) == 1
    )
    assert (
        run(
            "logistic-train",
            train_dir,
            test_dir,
            tmp_path / "out",
            "--buckets",
            10,
            "--passes",
            2,
        )
        == 0
    )

    scores = read_scores(tmp_path / "out")
    assert [tuple(line) for line in scores] == [LANGUAGES.print_order] * 3
    assert scores[0]["de"] > scores[1]["de"] == 0.5 > scores[2]["de"]
    assert read_rejection_reasons(
        spark, tmp_path / "out" / "quarantine" / "training"
    ) == ["no_tab", "unknown_label"]
    assert read_rejection_reasons(spark, tmp_path / "out" / "quarantine" / "test") == [
        "blank"
    ]
    assert (
        run("logistic-score", tmp_path / "out" / "model", test_dir, tmp_path / "again")
        == 0
    )
    assert read_scores(tmp_path / "again") == scores
    with pytest.raises(OutputExistsError):
        logistic.score(spark, tmp_path / "out" / "model", test_dir, tmp_path / "again")


def test_regression_job_resumes_from_last_completed_pass(spark, tmp_path, odd):
    files = restore_files(read_table(spark, odd, "abstract_lines"))
    settings = RegressionSettings(n_buckets=50, passes=4)
    logistic.train_and_score(spark, files, files, tmp_path / "whole", settings)
    for _ in range(2):
        with stopping_at(logistic, "run_pass", 2):
            logistic.train_and_score(
                spark, files, files, tmp_path / "stopped", settings
            )
    assert (
        SnapshotStore(spark, tmp_path / "stopped" / "model").latest().facts["passes"]
        == 2
    )
    with pytest.raises(SettingsError, match="other settings or input"):
        logistic.train_and_score(
            spark,
            write_files(tmp_path / "other", {"a": ["de\tb"]}),
            files,
            tmp_path / "stopped",
            settings,
        )
    logistic.train_and_score(spark, files, files, tmp_path / "stopped", settings)
    assert all_lines(tmp_path / "stopped" / "scores") == all_lines(
        tmp_path / "whole" / "scores"
    )


def test_legacy_job_on_multi_pass_files(spark, tmp_path, odd):
    files = restore_files(read_table(spark, odd, "abstract_lines"))
    corpus = brute_force.Corpus(odd)
    logistic.train_and_score_legacy(
        spark, files, files, tmp_path, labels=LabelSet.of(*corpus.labels), pass_size=4
    )
    expected = corpus.weight_rows(brute_force.legacy_model(corpus, pass_size=4))
    assert_same_rows(read_model(spark, tmp_path / "model", "weights"), expected)


def test_factorization_fits_ratings_and_zero_fills_missing_ids(spark, sample):
    rating_rows = collect_rows(run_sql(sample, matrix_sql.LOADED_RATINGS))
    users, movies, ratings = np.array(
        [row[2:] for row in rating_rows if row[1] == "ok" and min(row[2:4]) >= 1]
    ).T
    rows = sorted(
        collect_rows(factorization_queries.factorized_matrices(spark, sample))
    )
    matrices = {}
    for side, ids in (("w", users), ("h", movies)):
        assert [row[1:3] for row in rows if row[0] == side] == [
            (n + 1, k) for n in range(ids.max()) for k in range(100)
        ]
        matrices[side] = matrix = np.array(
            [row[3] for row in rows if row[0] == side]
        ).reshape(-1, 100)
        assert (np.flatnonzero(matrix.any(axis=1)) + 1).tolist() == sorted(set(ids))
        assert len(np.unique(matrix[ids - 1], axis=0)) == len(set(ids))
    errors = ratings - np.vecdot(matrices["w"][users - 1], matrices["h"][movies - 1])
    assert np.linalg.norm(errors) < np.linalg.norm(ratings - 25) / 3


def test_imports_dense_csv_matrices_as_model(spark, tmp_path):
    np.savetxt(tmp_path / "w.csv", [[1.3, 0.1], [0, 0], [0.8, 0]], delimiter=",")
    np.savetxt(tmp_path / "h.csv", [[0, 0.5], [0, -2]], delimiter=",")
    assert (
        run(
            "factorize-import",
            tmp_path / "w.csv",
            tmp_path / "h.csv",
            tmp_path / "model",
        )
        == 0
    )
    expected = [("w", 1, [1.3, 0.1]), ("w", 3, [0.8, 0.0]), ("h", 2, [0.5, -2.0])]
    assert_same_rows(read_model(spark, tmp_path / "model", "factors"), expected)


def test_factorization_cli_pipeline_end_to_end(spark, tmp_path):
    ratings_dir = tmp_path / "loaded" / "ratings"
    assert (
        run(
            "load-ratings",
            write_files(tmp_path / "in", {"a": RATING_LINES[1:]}),
            tmp_path / "loaded",
        )
        == 0
    )
    assert (
        run(
            "factorize-fit",
            ratings_dir,
            tmp_path / "fitted",
            "--rank",
            2,
            "--iterations",
            1,
        )
        == 0
    )
    assert (
        run(
            "factorize-more",
            ratings_dir,
            tmp_path / "fitted",
            tmp_path / "model",
            "--iterations",
            1,
        )
        == 0
    )
    assert (
        run("factorize-export", tmp_path / "model", tmp_path / "w", tmp_path / "h") == 0
    )
    assert run("recommend", ratings_dir, tmp_path / "model", tmp_path / "lists") == 0
    w, h = (np.loadtxt(all_lines(tmp_path / side), delimiter=",") for side in "wh")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lists")), [(1, 1, 1, (w @ h)[0, 0])]
    )


def test_analyses_run_from_cli(spark, tmp_path, odd, capsys):
    with pytest.raises(SystemExit):
        run("analyze", "--help")
    assert "bayes.frequent_words" in capsys.readouterr().out
    assert run("analyze", "matrix.shape", odd, tmp_path / "shape") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shape")), run_sql(odd, matrix_sql.SHAPE)
    )
