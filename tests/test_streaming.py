"""Check that streaming jobs process each row exactly once across crashes and restarts. All input is synthetic."""

import os

import pytest
from pyspark.sql.functions import col, lit

from tallygrad.cli import main
from tallygrad.operators.bayes.classifier import TopicModel
from tallygrad.operators.bayes.counts import train_counts
from tallygrad.operators.factorization.factors import explode_factors
from tallygrad.operators.labels import LabelSet
from tallygrad.operators.logistic.scoring import RegressionScorer
from tallygrad.queries import (
    bayes_sql,
    factorization_sql,
    inputs,
    logistic_sql,
    matrix_sql,
)
from tallygrad.sources.count_files import count_key
from tallygrad.sources.filesystem import SharedPath
from tallygrad.sources.tables import read_table
from tallygrad.streaming.bayes import CountTrainer, DailyTopicCounter, StoryRouter
from tallygrad.streaming.factorization import (
    ErrorMonitor,
    FactorUpdater,
    OnlineFactorization,
    RatingLoader,
)
from tallygrad.streaming.logistic import LabelTagger, OnlineRegression
from tallygrad.streaming.replay import replay_rows
from tests import brute_force
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_rows,
    run_sql,
    stopping_at,
    write_files,
)


@pytest.fixture
def with_stops(spark, odd, tmp_path):
    """Stream an edge-case table in two batches, crashing the job during and just after publishing the second."""

    def run_with_crashes(
        make_job, table: str, first_batch_filter: str, crash_at_publish: int = 1
    ):
        source_df = read_table(spark, odd, table)

        def run_job(job):
            job.start(
                spark.readStream.schema(source_df.schema).parquet(
                    str(tmp_path / "inbox")
                )
            ).awaitTermination()
            return job

        def process_then_crash(batch_df, batch_id):
            make_job(tmp_path / "job").process(batch_df, batch_id)
            raise SimulatedCrash("stopped on purpose")

        source_df.filter(first_batch_filter).write.parquet(str(tmp_path / "inbox"))
        run_job(make_job(tmp_path / "job"))
        source_df.filter(f"NOT ({first_batch_filter})").write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        with stopping_at(SharedPath, "move_to", crash_at_publish):
            run_job(make_job(tmp_path / "job"))
        failing_job = make_job(tmp_path / "job")
        failing_job.process = process_then_crash
        with pytest.raises(Exception, match="stopped on purpose"):
            run_job(failing_job)
        return run_job(make_job(tmp_path / "job"))

    return run_with_crashes


def quarantined(job) -> dict[str, int]:
    return dict(
        job.appended("quarantine", "reason string").groupBy("reason").count().collect()
    )


def test_count_trainer(spark, odd, with_stops):
    job = with_stops(
        lambda job_dir: CountTrainer(spark, job_dir),
        "news_lines",
        "batch_no > 5",
        crash_at_publish=2,
    )
    assert_same_rows(
        job.state().select(count_key(), "n"), run_sql(odd, bayes_sql.NEWS_COUNTS)
    )
    assert quarantined(job) == {"blank": 2, "no_tab": 2}


def test_daily_topic_counter(spark, odd, with_stops):
    job = with_stops(
        lambda job_dir: DailyTopicCounter(spark, job_dir), "news_lines", "batch_no > 5"
    )
    assert_same_rows(job.state(), run_sql(odd, bayes_sql.DAILY_COUNTS))


def test_story_router(spark, odd, with_stops):
    model = TopicModel.from_counts(train_counts(inputs.read_stories(spark, odd)))
    job = with_stops(
        lambda job_dir: StoryRouter(spark, job_dir, model),
        "news_test_lines",
        "batch_no = 7",
        crash_at_publish=3,
    )
    expected = run_sql(odd, bayes_sql.ROUTED_STORIES)
    assert_same_rows(job.stories().select("line_id", "batch_no", "topic"), expected)
    assert (job.folder / "stories").children() == sorted(
        {f"topic={row[2]}" for row in collect_rows(expected)}
    )
    assert quarantined(job) == {"blank": 2, "no_tab": 2}


def test_online_regression(spark, odd, with_stops):
    labels = inputs.read_languages(spark, odd)
    corpus = brute_force.Corpus(odd)
    job = with_stops(
        lambda job_dir: OnlineRegression(spark, job_dir, labels),
        "abstract_lines",
        "batch_no < 5",
        crash_at_publish=5,
    )
    weights, losses = brute_force.online_regression(corpus)
    assert_same_rows(job.weights(), corpus.weight_rows(weights))
    assert_same_rows(job.losses(), losses)
    assert job.store.latest().facts["n_steps"] == 4
    assert quarantined(job) == {"blank": 2, "no_tab": 2, "unknown_label": 3}


def test_label_tagger(spark, odd, with_stops):
    model = RegressionScorer(
        inputs.read_weights(spark, odd), inputs.read_languages(spark, odd)
    )
    job = with_stops(
        lambda job_dir: LabelTagger(spark, job_dir, model),
        "abstract_test_lines",
        "batch_no > 5",
        crash_at_publish=2,
    )
    assert_same_rows(job.tags(), run_sql(odd, logistic_sql.TAGS))


def test_rating_loader(spark, odd, with_stops):
    job = with_stops(
        lambda job_dir: RatingLoader(spark, job_dir),
        "rating_lines",
        "batch_no > 5",
        crash_at_publish=3,
    )
    parsed_rows = collect_rows(run_sql(odd, matrix_sql.LOADED_RATINGS))
    assert_same_rows(job.state(), run_sql(odd, matrix_sql.DELIVERED_ENTRY_COUNTS))
    assert_same_rows(
        job.ratings().select("user_id", "movie_id", "rating"),
        [row[2:] for row in parsed_rows if row[1] == "ok"],
    )
    assert sum(quarantined(job).values()) == sum(row[1] != "ok" for row in parsed_rows)


def test_factor_updater_handles_out_of_order_updates(spark, odd, with_stops):
    initial_df = inputs.read_factors(spark, odd)
    job = with_stops(
        lambda job_dir: FactorUpdater(spark, job_dir, initial_df, 8),
        "factor_updates",
        "round_no > 1",
        crash_at_publish=2,
    )
    actual_df = explode_factors(job.state().select("side", "id", "vec", "update_id"))
    assert_same_rows(actual_df, run_sql(odd, factorization_sql.WINNING_UPDATES))
    assert quarantined(job) == {
        "no_vector": 1,
        "wrong_length": 3,
        "not_finite": 3,
        "no_id": 1,
    }


def test_error_monitor(spark, odd, with_stops):
    job = with_stops(
        lambda job_dir: ErrorMonitor(spark, job_dir, inputs.read_factors(spark, odd)),
        "ratings",
        "batch_no > 4",
    )
    assert_same_rows(
        job.state().drop("squared_error"), run_sql(odd, factorization_sql.DAILY_ERRORS)
    )


def test_online_factorization(spark, odd, with_stops):
    initial_df = inputs.read_factors(spark, odd)
    reference_model = brute_force.Factors(odd)
    job = with_stops(
        lambda job_dir: OnlineFactorization(spark, job_dir, initial_df),
        "ratings",
        "batch_no < 5",
        crash_at_publish=3,
    )
    reference_model.train_online()
    assert_same_rows(
        explode_factors(job.factors().drop("n")), reference_model.factor_rows()
    )
    counts = reference_model.counts(reference_model.entries)
    assert_same_rows(
        job.factors().drop("vec"),
        [(*key, counts[key]) for key in reference_model.vectors],
    )


def test_online_factorization_fails_without_committing_diverged_model(
    spark, odd, tmp_path
):
    job = OnlineFactorization(
        spark,
        tmp_path,
        inputs.read_factors(spark, odd).withColumn("vec", lit([1e200] * 8)),
    )
    with pytest.raises(Exception, match="no longer finite"):
        replay_rows(job, inputs.read_ratings(spark, odd), col("batch_no"))
    assert job.store.latest() is None


def test_redelivered_batch_does_not_add_gradient_step(spark, tmp_path):
    command = [
        "stream-logistic",
        str(tmp_path / "inbox"),
        str(tmp_path / "job"),
        "--labels",
        "de",
    ]
    for files in (
        {"batch_no=4/a.txt": ["de\ta"]},
        {"batch_no=4/again.txt": ["de\ta"], "stray.txt": ["de\ta"]},
    ):
        write_files(tmp_path / "inbox", files)
        assert main(command) == 0
    job = OnlineRegression(spark, tmp_path / "job", LabelSet.of("de"))
    assert collect_rows(job.weights()) == [("de", 97, 0.25)]
    assert job.store.latest().facts["n_steps"] == 1

    for files in (
        {"batch_no=5/a.txt": ["de\tb"]},
        {"batch_no=4/too_late.txt": ["de\tc"]},
    ):
        write_files(tmp_path / "inbox", files)
        assert main(command) == 0
    assert_same_rows(job.weights(), [("de", 97, 0.225), ("de", 98, 0.25)])
    assert quarantined(job) == {"past_delivery": 1, "no_delivery": 1}


def test_online_regression_handles_input_batch_split_across_micro_batches(
    spark, odd, tmp_path
):
    job = OnlineRegression(spark, tmp_path, inputs.read_languages(spark, odd))
    lines_df = read_table(spark, odd, "abstract_lines")
    corpus = brute_force.Corpus(odd)
    batch_filters = [
        "batch_no = 2",
        *(f"batch_no = 3 AND pmod(line_id, 5) = {n}" for n in range(4)),
    ]
    for batch_id, batch_filter in enumerate(
        [*batch_filters, f"NOT ({' OR '.join(batch_filters)})"]
    ):
        job.process(lines_df.filter(batch_filter), batch_id)
    weights, losses = brute_force.online_regression(corpus)
    assert_same_rows(job.weights(), corpus.weight_rows(weights))
    assert_same_rows(job.losses(), losses)


def test_online_factorization_handles_input_batch_split_across_micro_batches(
    spark, odd, with_stops
):
    initial_df = inputs.read_factors(spark, odd)
    reference_model = brute_force.Factors(odd)
    first_batch_filter = "batch_no = 1 AND rating_id % 2 = 0"
    job = with_stops(
        lambda job_dir: OnlineFactorization(spark, job_dir, initial_df),
        "ratings",
        first_batch_filter,
        crash_at_publish=3,
    )
    reference_model.train_online()
    assert_same_rows(
        explode_factors(job.factors().drop("n")), reference_model.factor_rows()
    )
    assert quarantined(job) == {}


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    command = [
        "stream-ratings",
        write_files(tmp_path / "inbox", {"new.csv": ["1,2,3"]}),
        str(tmp_path / "job"),
    ]
    assert main(command) == 0
    write_files(tmp_path / "inbox", {"old.csv": ["1,5,3"]})
    os.utime(tmp_path / "inbox" / "old.csv", (86_400, 86_400))
    assert main(command) == 0
    assert_same_rows(
        RatingLoader(spark, tmp_path / "job").ratings().select("file_name"),
        [("new.csv",), ("old.csv",)],
    )
