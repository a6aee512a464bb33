"""Sketch-based word count estimates whose memory use is independent of vocabulary size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from tallygrad.functions.hashing import seeded_random_int
from tallygrad.functions.numeric import total
from tallygrad.functions.vectors import literal_array
from tallygrad.operators.labels import (
    iter_label_groups,
    pivot_labels,
    union_label_groups,
)
from tallygrad.plans.sums import HLL_BITS, merge_group_key

ALL_TOPICS = "*"


def _explode_topic_tokens(documents: DataFrame) -> DataFrame:
    """Return one row per topic occurrence and token. A topic without tokens gets a null word."""
    per_topic = documents.select(
        "tokens", explode_outer("topics").alias("topic")
    ).filter(col("topic").isNotNull())
    return per_topic.select("topic", explode_outer("tokens").alias("word"))


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Return exact `n_tokens` and approximate distinct words per topic, and for the whole corpus as topic `*`."""
    words = documents.select(
        "tokens", posexplode_outer("topics").alias("match_no", "topic")
    ).select(
        "topic",
        (coalesce("match_no", lit(0)) == 0).alias("is_first"),
        explode_outer("tokens").alias("word"),
    )
    per_topic = words.groupBy("topic", merge_group_key()).agg(
        count("word").alias("n_tokens"),
        count(when(col("is_first"), col("word"))).alias("n_once"),
        hll_sketch_agg("word", HLL_BITS).alias("sketch"),
    )
    overall = struct(lit(ALL_TOPICS).alias("topic"), col("n_once").alias("n_tokens"))
    default_row = documents.sparkSession.range(1).select(lit(ALL_TOPICS).alias("topic"))
    return (
        per_topic.select("sketch", inline(array(struct("topic", "n_tokens"), overall)))
        .filter(col("topic").isNotNull())
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            total("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_words"),
        )
    )


def frequent_words(documents: DataFrame, support: float) -> DataFrame:
    """Return each topic's words with a relative frequency of at least `support`, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the token count. With
    m = 16/support that is under a quarter of `support`, so the threshold is set at three quarters.
    """
    max_items = int(2 / support)
    n_counters = int(16 / support)
    sketch = expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_items})"
    ).alias("top")
    sketches = (
        _explode_topic_tokens(documents)
        .filter(col("word").isNotNull())
        .groupBy("topic", merge_group_key())
        .agg(count("*").alias("n"), sketch)
        .groupBy("topic")
        .agg(F.sum("n").alias("topic_tokens"), top_items)
    )
    words = sketches.select(
        "topic", inline("top").alias("word", "approx_n"), "topic_tokens"
    )
    return words.filter(col("approx_n") >= 0.75 * support * col("topic_tokens"))


class CountMinSketch:
    """Count-min sketch of word counts, with `depth` rows of `width` counters per topic.

    Counts are never underestimated. The probability of overestimating by more than a fraction e
    of the topic's tokens is at most (e * width)^-depth.
    """

    def __init__(self, width: int = 1 << 16, depth: int = 3, seed: int = 0):
        self._width = width
        self._depth = depth
        self._seed = seed

    def _cells(self) -> Column:
        """Explode `word` into one counter index per sketch row, using row-major indexing."""
        cells = [
            row * self._width
            + seeded_random_int(self._width, self._seed, f"row {row}", "word")
            for row in range(self._depth)
        ]
        return explode(array(*cells)).alias("cell")

    def build(self, documents: DataFrame) -> DataFrame:
        """Build the sketch as `(topic, cell, n)`. Sketches of different corpora can be merged by summing `n`."""
        cells = _explode_topic_tokens(documents).select("topic", "word", self._cells())
        return cells.groupBy("topic", "cell").agg(count("word").alias("n"))

    def estimate(self, sketch: DataFrame, words: DataFrame) -> DataFrame:
        """Return `(topic, word, approx_n)` for every topic in the sketch and each of the distinct `words`."""
        groups = iter_label_groups(sketch.select("topic").distinct())
        return union_label_groups(
            self._estimate_for([row.topic for row in rows], sketch, words)
            for rows in groups
        )

    def _estimate_for(
        self, topics: list[str], sketch: DataFrame, words: DataFrame
    ) -> DataFrame:
        counters = pivot_labels(sketch, ["cell"], "topic", "n", topics)
        exploded_topics = posexplode(literal_array(topics, "string")).alias(
            "at", "topic"
        )
        return (
            words.select("word", self._cells())
            .join(counters, "cell", "left")
            .select("word", "n", exploded_topics)
            .groupBy("topic", "word")
            .agg(F.min(coalesce(get("n", col("at")), lit(0))).alias("approx_n"))
        )
