"""Jobs to train logistic regression models on text files and to score text files.

Each job writes `model` (training jobs only), `quarantine` and finally `scores` to its output
directory. It returns one `(file_name, line_no, label, margin, probability)` row per scored line
and label. Score files are ordered by input file name and line number; for a custom order,
pass `line_ids` as `(file_name, line_no, line_id)`.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrad.operators.corpus import parse_example_lines, tokenize
from tallygrad.operators.labels import LANGUAGES, LabelSet
from tallygrad.operators.logistic.descent import run_pass
from tallygrad.operators.logistic.models import init_model
from tallygrad.operators.logistic.schedules import (
    LegacyRateSchedule,
    Schedule,
    build_constant_rate_schedules,
)
from tallygrad.operators.logistic.scoring import RegressionScorer, explode_by_label
from tallygrad.operators.logistic.settings import N_BUCKETS, RegressionSettings
from tallygrad.operators.logistic.shards import shard_at_random, shard_by_file
from tallygrad.plans.scratch import materialize
from tallygrad.sources.filesystem import Location, SharedPath
from tallygrad.sources.labeled_text import parse_labeled_lines
from tallygrad.sources.quarantine import (
    filter_accepted,
    write_quarantine,
    read_parsed_lines,
)
from tallygrad.sources.score_files import write_score_files
from tallygrad.sources.snapshots import SnapshotStore, fingerprint

logger = logging.getLogger(__name__)

_LINE_KEY = ["file_name", "line_no"]


def _require_incomplete_output(
    spark: SparkSession, output_folder: Location
) -> SharedPath:
    output = SharedPath(spark, output_folder)
    (output / "scores").require_absent()
    return output


def _read_training(
    spark: SparkSession, folder: Location, labels: LabelSet, strict: bool
) -> DataFrame:
    return read_parsed_lines(
        spark, folder, partial(parse_example_lines, labels=labels), strict
    )


def _read_test(spark: SparkSession, folder: Location, strict: bool) -> DataFrame:
    return read_parsed_lines(spark, folder, parse_labeled_lines, strict)


def _score(
    model: RegressionScorer,
    parsed: DataFrame,
    output: SharedPath,
    line_ids: DataFrame | None,
) -> DataFrame:
    scored = model.margins(tokenize(filter_accepted(parsed).select(*_LINE_KEY, "body")))
    scored = materialize(
        scored if line_ids is None else scored.join(line_ids, _LINE_KEY)
    )
    write_quarantine(parsed, output / "quarantine" / "test")
    write_score_files(
        scored,
        model.labels,
        _LINE_KEY if line_ids is None else ["line_id"],
        output / "scores",
    )
    return explode_by_label(scored, model.labels)


def _train(
    parsed: DataFrame,
    make_shards: Callable[[DataFrame], DataFrame],
    schedules: list[Schedule],
    labels: LabelSet,
    settings: RegressionSettings,
    output: SharedPath,
    *extra_inputs: DataFrame,
) -> RegressionScorer:
    """Run one training pass per schedule, checkpointing the model after each and skipping completed passes."""
    store = SnapshotStore(parsed.sparkSession, output / "model")
    run_config = {
        **asdict(settings),
        "labels": astuple(labels),
        "schedule": repr(schedules[0]),
    }
    run_config["input"] = fingerprint(parsed, *extra_inputs)
    snapshot = store.resume(run_config)
    model = init_model(
        parsed.sparkSession,
        labels,
        settings.n_buckets,
        snapshot and snapshot.table("weights"),
    )
    completed_passes = snapshot.facts["passes"] if snapshot else 0
    shards = make_shards(tokenize(filter_accepted(parsed)))
    for pass_no, schedule in enumerate(
        schedules[completed_passes:], completed_passes + 1
    ):
        model = run_pass(shards, model, schedule, settings).model
        snapshot = store.commit(
            {"weights": model.rows()}, {"run": run_config, "passes": pass_no}
        )
        logger.info("finished pass %d of %d", pass_no, len(schedules))
    write_quarantine(parsed, output / "quarantine" / "training")
    return RegressionScorer(snapshot.table("weights"), labels, settings.n_buckets)


def train_and_score(
    spark: SparkSession,
    training_folder: Location,
    test_folder: Location,
    output_folder: Location,
    settings: RegressionSettings = RegressionSettings(),
    labels: LabelSet = LANGUAGES,
    strict: bool = False,
    line_ids: DataFrame | None = None,
) -> DataFrame:
    """Train with SGD on shuffled shards, then score the test files. Resumes after the last completed pass."""
    output = _require_incomplete_output(spark, output_folder)
    training = _read_training(spark, training_folder, labels, strict)
    test = _read_test(spark, test_folder, strict)
    make_shards = partial(
        shard_at_random,
        example_id=_LINE_KEY,
        seed=settings.seed,
        shard_size=settings.shard_size,
    )
    schedules = build_constant_rate_schedules(settings)
    return _score(
        _train(training, make_shards, schedules, labels, settings, output),
        test,
        output,
        line_ids,
    )


def train_and_score_legacy(
    spark: SparkSession,
    training_folder: Location,
    test_folder: Location,
    output_folder: Location,
    settings: RegressionSettings = RegressionSettings(),
    labels: LabelSet = LANGUAGES,
    strict: bool = False,
    line_ids: DataFrame | None = None,
    pass_size: int | None = None,
    pass_sizes: DataFrame | None = None,
) -> DataFrame:
    """Train one model per file with the legacy update rule, average the models, then score the test files.

    Each file is read once, in order, so `settings.passes` has no effect; see `LegacyRateSchedule`. If files
    contain several concatenated passes, set a global `pass_size`, or `pass_sizes` as `(file_name, pass_size)`.
    """
    output = _require_incomplete_output(spark, output_folder)
    training = _read_training(spark, training_folder, labels, strict)
    test = _read_test(spark, test_folder, strict)
    make_shards = partial(shard_by_file, order="line_no", pass_sizes=pass_sizes)
    schedules = [LegacyRateSchedule(settings.rate, pass_size)]
    extra_inputs = [] if pass_sizes is None else [pass_sizes]
    return _score(
        _train(
            training, make_shards, schedules, labels, settings, output, *extra_inputs
        ),
        test,
        output,
        line_ids,
    )


def load_model(
    spark: SparkSession,
    folder: Location,
    labels: LabelSet = LANGUAGES,
    n_buckets: int = N_BUCKETS,
) -> RegressionScorer:
    """Load a model saved by a training job, or a plain Parquet table of weights.

    `labels` and `n_buckets` apply only to a plain table; a saved model has them in its metadata.
    """
    snapshot = SnapshotStore(spark, folder).latest()
    if snapshot is None:
        return RegressionScorer(spark.read.parquet(str(folder)), labels, n_buckets)
    run_config = snapshot.facts["run"]
    return RegressionScorer(
        snapshot.table("weights"),
        LabelSet(*map(tuple, run_config["labels"])),
        run_config["n_buckets"],
    )


def score(
    spark: SparkSession,
    model: RegressionScorer | Location,
    test_folder: Location,
    output_folder: Location,
    strict: bool = False,
    line_ids: DataFrame | None = None,
) -> DataFrame:
    """Score the test files. `model` is either a loaded model or a path accepted by `load_model`."""
    output = _require_incomplete_output(spark, output_folder)
    model = model if isinstance(model, RegressionScorer) else load_model(spark, model)
    return _score(model, _read_test(spark, test_folder, strict), output, line_ids)
