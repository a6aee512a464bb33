"""Streaming Naive Bayes training and classification of news stories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size

from tallygrad.functions.numeric import to_utc_date
from tallygrad.operators.bayes.classifier import TopicModel, classify
from tallygrad.operators.bayes.counts import empty_counts, merge_counts, train_counts
from tallygrad.operators.corpus import match_topics, tokenize
from tallygrad.plans.scratch import create_small_df
from tallygrad.sources.filesystem import Location, staging_beside
from tallygrad.sources.labeled_text import parse_labeled_documents, parse_labeled_lines
from tallygrad.sources.quarantine import filter_accepted, filter_rejected
from tallygrad.streaming.base import IncrementalMergeJob, StreamJob


class CountTrainer(IncrementalMergeJob):
    """Maintains the Naive Bayes count table over all `raw_line` values seen so far."""

    table = "counts"

    def initial(self) -> DataFrame:
        return empty_counts(self.spark)

    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_labeled_lines(batch)
        self.append("quarantine", batch_id, filter_rejected(parsed))
        return merge_counts(
            state, train_counts(tokenize(match_topics(filter_accepted(parsed))))
        )


class DailyTopicCounter(IncrementalMergeJob):
    """Counts stories and tokens per topic and UTC date of `written_at`. Late rows update their event date."""

    table = "daily_counts"

    def initial(self) -> DataFrame:
        return create_small_df(
            self.spark,
            [],
            "written_on date, topic string, n_docs bigint, n_tokens bigint",
        )

    def fold(self, state: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        stories = tokenize(
            match_topics(
                parse_labeled_documents(batch.filter(col("written_at").isNotNull()))
            )
        )
        increments = stories.select(
            to_utc_date("written_at"), explode("topics"), lit(1), size("tokens")
        )
        sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
        return state.union(increments).groupBy("written_on", "topic").agg(*sums)


class StoryRouter(StreamJob):
    """Classifies `(line_id, batch_no, raw_line)` rows and writes each to its `stories/topic=<topic>` partition."""

    def __init__(self, spark: SparkSession, folder: Location, model: TopicModel):
        super().__init__(spark, folder)
        self._model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_labeled_lines(batch)
        self.append("quarantine", batch_id, filter_rejected(parsed))
        predictions = classify(
            tokenize(filter_accepted(parsed).select("line_id", "body")), self._model
        )
        classified = batch.select("line_id", "batch_no", "raw_line").join(
            predictions, "line_id"
        )
        with staging_beside(self.folder / "stories") as staging:
            classified.write.partitionBy("topic").parquet(str(staging))
            for topic_dir in (
                name for name in staging.children() if name.startswith("topic=")
            ):
                partition_dir = (
                    self.folder / "stories" / topic_dir / f"part_no={batch_id}"
                )
                if not partition_dir.exists():
                    (staging / topic_dir).move_to(partition_dir)

    def stories(self) -> DataFrame:
        return self.appended(
            "stories",
            "line_id bigint, batch_no int, raw_line string, score double, topic string",
        )
