"""Jobs to train, merge, update and apply Naive Bayes count models."""

from pyspark.sql import DataFrame, SparkSession

from tallygrad.errors import SettingsError
from tallygrad.functions.text import TOPIC_PATTERN
from tallygrad.operators.bayes.classifier import TopicModel, classify
from tallygrad.operators.bayes.counts import (
    add_counts,
    empty_counts,
    merge_counts,
    merge_runs,
    train_counts,
    filter_valid_counts,
)
from tallygrad.operators.corpus import match_topics, tokenize
from tallygrad.sources.count_files import read_count_files, write_count_files
from tallygrad.sources.filesystem import Location, SharedPath, publishing
from tallygrad.sources.labeled_text import parse_labeled_lines
from tallygrad.sources.lines import read_lines
from tallygrad.sources.quarantine import (
    filter_accepted,
    write_quarantine,
    read_parsed_lines,
    require_no_rejects,
)
from tallygrad.sources.snapshots import SnapshotStore, model_exists, read_model


def _quarantine_invalid_lines(
    parsed: DataFrame, quarantine_folder: SharedPath, strict: bool
) -> DataFrame:
    if strict:
        require_no_rejects(parsed)
    # In strict mode the input is already validated, so avoid rescanning it for rejected lines.
    write_quarantine(parsed.limit(0) if strict else parsed, quarantine_folder)
    return filter_accepted(parsed)


def _count_by_topic(stories: DataFrame, topic_pattern: str) -> DataFrame:
    return train_counts(tokenize(match_topics(stories, topic_pattern)))


def train(
    spark: SparkSession,
    input_folder: Location,
    output_folder: Location,
    n_files: int,
    strict: bool = False,
    topic_pattern: str = TOPIC_PATTERN,
) -> None:
    """Compute Naive Bayes counts from `labels<TAB>body` files and write them as `n_files` sorted count files.

    Rejected lines are written to `_quarantine/lines` in the output directory, which count file readers ignore.
    """
    parsed = parse_labeled_lines(read_lines(spark, input_folder))
    with publishing(spark, output_folder) as staging:
        stories = _quarantine_invalid_lines(
            parsed, staging / "_quarantine" / "lines", strict
        )
        write_count_files(_count_by_topic(stories, topic_pattern), staging, n_files)


def classify_files(
    spark: SparkSession,
    counts_folder: Location,
    input_folder: Location,
    output_folder: Location,
    strict: bool = False,
    skip_empty_topics: bool = False,
) -> DataFrame:
    """Predict the most probable topic for each story, then write and return the `topics` table.

    `counts_folder` contains either a saved model or count files from any number of runs. `skip_empty_topics`
    excludes topics with no documents or no tokens, along with their words.
    """
    with publishing(spark, output_folder) as staging:
        if model_exists(spark, counts_folder):
            counts = read_model(spark, counts_folder, "counts")
        else:
            counts = _quarantine_invalid_lines(
                read_count_files(spark, counts_folder),
                staging / "quarantine" / "counts",
                strict,
            )
        parsed = read_parsed_lines(spark, input_folder, parse_labeled_lines, strict)
        write_quarantine(parsed, staging / "quarantine" / "stories")
        stories = tokenize(
            filter_accepted(parsed).select("file_name", "line_no", "body")
        )
        counts = (
            filter_valid_counts(merge_counts(counts))
            if skip_empty_topics
            else merge_counts(counts)
        )
        predictions = classify(
            stories, TopicModel.from_counts(counts), count_tokens=True
        )
        predictions = predictions.select(
            "file_name", "line_no", "topic", "score", "n_tokens", "n_unknown"
        )
        predictions.write.parquet(str(staging / "topics"))
    return spark.read.schema(predictions.schema).parquet(f"{output_folder}/topics")


def merge(
    spark: SparkSession,
    runs_folder: Location,
    output_folder: Location,
    strict: bool = False,
) -> DataFrame:
    """Sum the count files of separate runs into the `model` table, and return it."""
    with publishing(spark, output_folder) as staging:
        model = merge_runs(
            _quarantine_invalid_lines(
                read_count_files(spark, runs_folder), staging / "quarantine", strict
            )
        )
        model.write.parquet(str(staging / "model"))
    return spark.read.schema(model.schema).parquet(f"{output_folder}/model")


def update(
    spark: SparkSession,
    runs_folder: Location,
    stories_folder: Location,
    model_folder: Location,
    strict: bool = False,
    topic_pattern: str = TOPIC_PATTERN,
) -> DataFrame:
    """Incrementally update the saved model with the unprocessed batches in `stories_folder`.

    A batch is a fully written `batch_no=<n>` subdirectory. The first call initializes the model from the
    count files in `runs_folder`. The counts and the list of applied batches are committed atomically,
    so no batch is applied twice. Returns the counts with this call's `n_before` and `n_added`.
    """
    stories_path = SharedPath(spark, stories_folder)
    quarantine_path = SharedPath(spark, model_folder) / "quarantine"
    if not stories_path.exists():
        raise SettingsError(f"{stories_path} does not exist")
    unexpected_entries = [
        name
        for name in stories_path.children()
        if not name.startswith(("batch_no=", ".", "_"))
    ]
    if unexpected_entries:
        raise SettingsError(
            f"{stories_path / unexpected_entries[0]} is in no delivery; story files belong in folders named batch_no=<n>"
        )

    store = SnapshotStore(spark, model_folder)
    snapshot = store.latest()
    if snapshot is None:
        count_lines = _quarantine_invalid_lines(
            read_count_files(spark, runs_folder),
            quarantine_path / "count_files",
            strict,
        )
        snapshot = store.commit(
            {"counts": merge_counts(count_lines)}, {"deliveries": []}
        )

    applied_batches = snapshot.facts["deliveries"]
    current_counts = snapshot.table("counts")
    new_batches = sorted(
        set(stories_path.numbered_children("batch_no")) - set(applied_batches)
    )
    if not new_batches:
        return add_counts(
            current_counts,
            current_counts.limit(0) if applied_batches else empty_counts(spark),
        )
    parsed = parse_labeled_lines(read_lines(spark, stories_path, new_batches))
    new_stories = _quarantine_invalid_lines(
        parsed,
        quarantine_path / f"{len(new_batches)}_deliveries_from_{new_batches[0]}",
        strict,
    )
    updated_counts = add_counts(
        current_counts, _count_by_topic(new_stories, topic_pattern)
    )
    return store.commit(
        {"counts": updated_counts}, {"deliveries": applied_batches + new_batches}
    ).table("counts")
