"""Mix data sources using weights that change over the course of training.

A schedule gives each source's weight at evenly spaced points from the start of training (0) to its
end (1), linearly interpolated. The integral of a source's share is its cumulative word demand. Each
source's documents are shuffled with a seed in every epoch, and each document is scheduled at the
time when the demand reaches its midpoint. Sorting by that time gives the training order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallygrad.errors import SettingsError
from tallygrad.llm.expressions import (
    WORD_PATTERN,
    sequence_from_one,
    null_to_empty,
    prefix_sums,
)
from tallygrad.llm.frames import apply_decisions, doc_key, materialize, workspace
from tallygrad.plans.joins import lookup_join
from tallygrad.plans.ranks import with_running_totals

_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `budget` times the corpus word count, using each document at most `max_epochs` times."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if not self.budget >= 0 or self.max_epochs < 1:
            raise SettingsError(
                "the budget must not be negative, and at least one epoch must be allowed"
            )


def source_key() -> Column:
    """Return `source_key`, a non-null join key for the source that sorts by code point with the null source last."""
    return coalesce(concat(lit("+"), col("source")), lit("-")).alias("source_key")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Normalize `weights` into `shares` at each schedule point, and add their cumulative integrals as `areas`."""
    has_valid_weights = forall(
        "weights", lambda w: w.isNotNull() & (w >= 0) & (w < float("inf"))
    )
    n_points = coalesce(when(has_valid_weights, size("weights")), lit(0))
    n_rows, n_sources, min_points, max_points = schedule.agg(
        count("*"), count_distinct("source_key"), F.min(n_points), F.max(n_points)
    ).first()
    if n_rows and (n_rows > n_sources or not 2 <= min_points == max_points):
        raise SettingsError(
            "a schedule needs one row per source, each with as many finite weights >= 0, two at least"
        )
    totals_by_point = (
        schedule.select(posexplode("weights")).groupBy("pos").sum("col").collect()
    )
    totals = lit([total or 1.0 for _, total in sorted(totals_by_point)]).cast(
        "array<double>"
    )
    shares = col("shares")
    trapezoids = transform(
        sequence_from_one(size(shares) - 1), lambda i: (shares[i - 1] + shares[i]) / 2
    )
    schedule = schedule.withColumn(
        "shares", zip_with("weights", totals, lambda weight, total: weight / total)
    )
    return schedule.withColumn("areas", prefix_sums(trapezoids)).drop("weights")


def _with_target_word_counts(
    sources: DataFrame, n_words: float, max_epochs: int
) -> DataFrame:
    """Allocate words in proportion to area, capping each source at `max_epochs` and redistributing the excess."""
    area = element_at("areas", -1)
    word_cap = col("source_size") * float(max_epochs)
    words_per_area, prev_n_uncapped = 0.0, None
    while True:
        is_capped = (area > 0) & (area * words_per_area >= word_cap)
        capped_words, uncapped_area, n_uncapped = sources.agg(
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, area)),
            count_if(~is_capped),
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_area:
            return sources.withColumn("target", least(word_cap, area * words_per_area))
        words_per_area = max(
            words_per_area, (n_words - (capped_words or 0)) / uncapped_area
        )
        prev_n_uncapped = n_uncapped


def _time_at_fraction(fraction: Column) -> Column:
    """Return when a source reaches `fraction`, in (0, 1], of its target by solving a quadratic within one interval."""
    areas, shares = col("areas"), col("shares")
    target_area = fraction * element_at(areas, -1)
    interval = size(F.filter(areas, lambda area: area < target_area))
    remaining_area = target_area - coalesce(get(areas, interval - 1), lit(0.0))
    start_share = shares[interval]
    slope = shares[interval + 1] - shares[interval]
    offset = (
        2
        * remaining_area
        / (
            start_share
            + sqrt(
                greatest(
                    start_share * start_share + 2 * slope * remaining_area, lit(0.0)
                )
            )
        )
    )
    return (interval + least(offset, lit(1.0))) / size(areas)


class Curriculum:
    """Training mix of (doc_id, text, source) rows that follows a `schedule` of (source, weights) rows.

    A document's size is its word count, split on ASCII whitespace. Documents are never truncated, so a
    source misses its target by at most half a document. Documents without words, including null texts,
    are never sampled. A null source is treated like any other, and sources missing from the schedule
    are excluded. Ids may be null. Rows are deduplicated on id, text and source, and ordering ties are
    broken by id. The result depends on the seed but not on the partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: DataFrame,
        settings: MixSettings = MixSettings(),
    ):
        self._docs = docs
        word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast(
            "bigint"
        )
        doc_sizes = materialize(
            docs.select(
                doc_key(_CONTENT_COLUMNS), source_key(), word_count.alias("size")
            ).distinct()
        )
        with workspace() as checkpoint:
            source_sizes = checkpoint(
                doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
            )
            n_words = settings.budget * (
                source_sizes.agg(F.sum("source_size")).first()[0] or 0
            )
            weights = schedule.select(
                source_key(), col("weights").cast("array<double>")
            )
            targets = _with_target_word_counts(
                _integrate_schedule(
                    checkpoint(source_sizes.join(weights, "source_key"))
                ),
                n_words,
                settings.max_epochs,
            )
            sources = source_sizes.join(
                targets.drop("source_size"), "source_key", "left"
            ).fillna({"target": 0.0})
            self._sources = materialize(sources)
        self._sizes = lookup_join(
            doc_sizes,
            self._sources.select("source_key", "source_size", "target"),
            ["source_key"],
            "doc",
        )

        n_epochs = least(
            ceil(col("target") / col("source_size")), lit(settings.max_epochs)
        ).cast("int")
        epoch = explode(sequence_from_one(n_epochs)).alias("epoch")
        doc_epochs = self._sizes.filter("size > 0").select(
            "source_key", "doc", "size", epoch
        )
        doc_epochs = doc_epochs.withColumn(
            "draw", xxhash64("doc", "epoch", lit(settings.seed))
        )
        cumulative_df = with_running_totals(
            doc_epochs, ["source_key"], ["epoch", "draw", "doc"], ["size"]
        )
        midpoint = col("running_size") - col("size") / 2
        sampled_df = lookup_join(
            cumulative_df, self._sources, ["source_key"], "draw"
        ).filter(midpoint <= col("target"))
        self._due = materialize(
            sampled_df.select(
                "doc",
                "size",
                "epoch",
                _time_at_fraction(midpoint / col("target")).alias("position"),
            )
        )

    def report(self) -> DataFrame:
        """Return one (doc_id, size, source_size, target, taken, positions) row per document.

        `taken` is the number of words it contributes across all epochs, and `positions` are its scheduled times.
        """
        usage_df = self._due.groupBy("doc").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        return self._sizes.join(usage_df, "doc", "left").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            coalesce("positions", array()).alias("positions"),
        )

    def training_order(self) -> DataFrame:
        """Return the sampled documents with a 1-based `epoch` and a `position`, range-partitioned and sorted by position.

        Existing columns with either name are overwritten.
        """

        def get_schedule_columns(decision: Column) -> dict[str, Column]:
            return {"epoch": decision["epoch"], "position": decision["position"]}

        mix = apply_decisions(
            self._docs,
            self._due.drop("size"),
            "inner",
            get_schedule_columns,
            _CONTENT_COLUMNS,
            drop_repeats=True,
        )
        return mix.repartitionByRange("position", "doc_id").sortWithinPartitions(
            "position", "doc_id"
        )
