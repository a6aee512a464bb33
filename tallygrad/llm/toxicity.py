"""Grade document toxicity using ordinal regression on word and word-stem features.

Grade 0 is non-toxic, and higher grades are more severe. The model is fitted on a bounded sample
of labelled documents, then scores every document in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    log,
    when,
    xxhash64,
)

from tallygrad.errors import SettingsError
from tallygrad.llm import ordinal
from tallygrad.llm.frames import (
    DOC_KEY_TYPE,
    apply_decisions,
    doc_key,
    materialize,
    workspace,
)
from tallygrad.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    split_batches_by_size,
    lower_case,
    mix64,
    group_indices,
    to_utf8_bytes,
    replace_unicode_punctuation,
)
from tallygrad.plans.ranks import top_k

# Stems are fixed-length byte prefixes, which let inflected forms of a word share learned weights.
_STEM_BYTES = (4, 6)
# Feature selection drops features whose association with toxicity has a G statistic below this (p = 0.001).
_MIN_G_STATISTIC = 10.83
# Each word yields up to three terms, so use smaller batches than for plain tokenization.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class FitSettings:
    """Training settings. Grades range from 0 to `n_grades - 1`, and `l1` is the L1 penalty in log-likelihood units.

    Training uses at most `max_examples_per_grade` documents per grade, sampled by id hash and
    reweighted to represent all labelled documents, and their top `max_features` features.
    """

    n_grades: int = 4
    max_examples_per_grade: int = 10_000
    max_features: int = 2048
    l1: float = 0.3

    def __post_init__(self):
        if (
            self.n_grades < 2
            or self.max_examples_per_grade < 1
            or self.max_features < 1
            or self.l1 < 0
        ):
            raise SettingsError(
                "a fit needs two grades, an example and a feature at least, and no negative penalty"
            )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and stem. The lowest bit of each hash is cleared."""
    words = Words.split(
        [
            lower_case(replace_unicode_punctuation(text))
            for text in to_utf8_bytes(texts)
        ],
        ALPHANUMERIC_TABLE,
    )
    row_indices = group_indices(words.counts)
    stems = [
        (row_indices[words.lengths > n], mix64(words.heads(n)[words.lengths > n]))
        for n in _STEM_BYTES
    ]
    row_indices, hashes = map(
        np.concatenate, zip((row_indices, words.hashes()), *stems)
    )
    return row_indices, hashes.view(np.int64) & ~1


def _extract_features(
    row_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, features) sorted by row: each distinct term's hash, and also hash + 1 if it repeats."""
    encoded = pa.array(terms).dictionary_encode()
    pairs, counts = np.unique(
        row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    pairs = np.repeat(pairs, np.minimum(counts, 2))
    return pairs >> 32, encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF] + (
        np.diff(pairs, prepend=-1) == 0
    )


def _select_features(
    row_indices: np.ndarray, values: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each value found in `vocabulary`."""
    vocab_indices = (
        pc.index_in(values, pa.array(vocabulary, pa.int64())).fill_null(-1).to_numpy()
    )
    return row_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]


def _to_list_array(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: feature hashes, their nonzero weights, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def to_table(self) -> pa.Table:
        """Serialize the model to a single-row table for storage as Parquet."""
        return pa.table({name: [values] for name, values in vars(self).items()})

    @classmethod
    def from_table(cls, table: pa.Table) -> "SeverityModel":
        return cls(
            **{name: table[name][0].values.to_numpy() for name in table.column_names}
        )


@dataclass(frozen=True)
class _TrainingSample:
    """Labelled examples over the selected `features`. `examples` and `columns` index a sparse binary (COO) matrix."""

    features: np.ndarray
    examples: np.ndarray
    columns: np.ndarray
    grades: np.ndarray
    importance: np.ndarray

    def fit(
        self, grades: np.ndarray, n_grades: int, l1: float
    ) -> tuple[SeverityModel, np.ndarray]:
        """Fit a model and return it with the dense weight vector, including zeros."""
        weights, thresholds = ordinal.fit(
            self.examples, self.columns, grades, self.importance, n_grades, l1
        )
        return (
            SeverityModel(
                self.features[weights != 0], weights[weights != 0], thresholds
            ),
            weights,
        )


def _sample_ids_per_grade(
    labels: DataFrame, grade_counts: dict[int, int], limit: int
) -> DataFrame:
    """Sample the `limit` ids with the lowest hashes per grade, prefiltering by hash to avoid sorting every row."""
    id_hash = xxhash64("doc_id")

    def sample_grade(grade: int, n: int) -> DataFrame:
        candidates = labels.filter(
            (col("grade") == grade) & (id_hash / 2.0**64 + 0.5 <= (2 * limit + 50) / n)
        )
        return candidates.orderBy(id_hash, "doc_id").limit(limit)

    return reduce(
        DataFrame.union,
        (sample_grade(grade, n) for grade, n in grade_counts.items()),
        labels.limit(0),
    )


def _draw_sample(
    docs: DataFrame, grades: DataFrame, n_grades: int, settings: FitSettings
) -> _TrainingSample:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            yield batch.set_column(
                2,
                "features",
                _to_list_array(
                    *_extract_features(*_extract_terms(batch["text"])), batch.num_rows
                ),
            )

    def index_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exploded = (
                pc.list_parent_indices(batch["features"]).to_numpy(),
                batch["features"].flatten().to_numpy(),
            )
            yield batch.set_column(
                2,
                "columns",
                _to_list_array(*_select_features(*exploded, features), batch.num_rows),
            )

    valid_labels = grades.select("doc_id", col("grade").cast("int")).filter(
        col("grade").between(0, n_grades - 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    with workspace() as materializer:
        valid_labels = materializer(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        grade_counts = dict(valid_labels.groupBy("grade").count().collect())
        sampled_ids = materializer(
            _sample_ids_per_grade(
                valid_labels, grade_counts, settings.max_examples_per_grade
            )
        )
        labelled_docs = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_ids), "doc_id")
            .select(doc_key(), "grade", "text")
        )
        sample = labelled_docs.mapInArrow(
            featurize, f"doc {DOC_KEY_TYPE}, grade int, features array<bigint>"
        )
        sample = materializer(
            top_k(sample, ["doc.doc_id"], ["doc.content"], 1).drop("place")
        )

        sample_counts = {
            grade: min(n, settings.max_examples_per_grade)
            for grade, n in grade_counts.items()
        }
        features = _rank_toxic_features(
            sample,
            sum(sample_counts.values()),
            sample_counts.get(0, 0),
            settings.max_features,
        )
        rows = sample.mapInArrow(
            index_features, f"doc {DOC_KEY_TYPE}, grade int, columns array<int>"
        )
        rows = rows.select("doc.doc_id", "grade", "columns").toArrow().sort_by("doc_id")
    columns = rows["columns"].combine_chunks()
    sampled_grades = rows["grade"].to_numpy()
    inverse_sampling_rates = np.array(
        [
            grade_counts.get(grade, 0) / sample_counts.get(grade, 1)
            for grade in range(n_grades)
        ]
    )
    sample_weights = (
        inverse_sampling_rates[sampled_grades]
        * len(sampled_grades)
        / max(1, sum(grade_counts.values()))
    )
    row_indices = pc.list_parent_indices(columns).to_numpy()
    return _TrainingSample(
        features,
        row_indices,
        columns.flatten().to_numpy(),
        sampled_grades,
        sample_weights,
    )


def _rank_toxic_features(
    sample: DataFrame, n_total: int, n_harmless: int, limit: int
) -> np.ndarray:
    """Return the top `limit` features overrepresented in toxic examples, ordered by descending G statistic."""
    feature_counts = sample.select(
        explode("features").alias("feature"), "grade"
    ).groupBy("feature")
    feature_counts = feature_counts.agg(
        count("*").alias("n"), count_if(col("grade") == 0).alias("n_harmless")
    )

    def g_test_term(observed: Column, n_examples: int) -> Column:
        expected = col("n") * n_examples / max(1, n_total)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_test_term(col("n_harmless"), n_harmless) + g_test_term(
        expr("n - n_harmless"), n_total - n_harmless
    )
    significant = feature_counts.filter(
        (col("n_harmless") * n_total < col("n") * n_harmless)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    return (
        significant.orderBy(g_statistic.desc(), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
    )


def fit_severity(
    docs: DataFrame, grades: DataFrame, settings: FitSettings = FitSettings()
) -> SeverityModel:
    """Fit a severity model on `docs` (doc_id, text) joined to `grades` (doc_id, grade).

    Null or out-of-range grades and null or unmatched ids are ignored.
    Duplicate ids resolve to the highest grade and to a single text, chosen by content hash.
    With no labelled documents, the model predicts grade 0 for everything.
    """
    sample = _draw_sample(docs, grades, settings.n_grades, settings)
    return sample.fit(sample.grades, settings.n_grades, settings.l1)[0]


def fit_severity_to_flags(
    docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
) -> SeverityModel:
    """Like `fit_severity`, but for binary (0 or 1) `labels` (doc_id, toxic).

    An initial binary fit identifies the toxic features. Toxic examples are then ranked by the sum
    of their feature weights and bucketed into equal-sized grades for a second fit.
    """
    sample = _draw_sample(
        docs, labels.select("doc_id", col("toxic").alias("grade")), 2, settings
    )
    _, weights = sample.fit(sample.grades, 2, settings.l1)
    scores = np.bincount(sample.examples, weights[sample.columns], len(sample.grades))
    toxic_scores = np.sort(scores[sample.grades > 0])
    severity = 1 + np.searchsorted(toxic_scores, scores) * (
        settings.n_grades - 1
    ) // max(1, len(toxic_scores))
    return sample.fit(sample.grades * severity, settings.n_grades, settings.l1)[0]


def _score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.unique(model.features & ~1)
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            row_indices, term_indices = _select_features(
                *_extract_terms(batch["text"]), terms
            )
            row_indices, columns = _select_features(
                *_extract_features(row_indices, terms[term_indices]), model.features
            )
            exceedance = ordinal.exceedance_probabilities(
                np.bincount(row_indices, model.weights[columns], batch.num_rows),
                model.thresholds,
            )
            grade = (exceedance > 0.5).sum(axis=1, dtype=np.int32)
            severity = exceedance.sum(axis=1)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "p_toxic": exceedance[:, 0],
                    "grade": grade,
                    "severity": severity,
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, p_toxic double, grade int, severity double"
    return docs.select(doc_key(), "text").mapInArrow(score_batches, schema)


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return (doc_id, toxic, p_toxic, grade, expected_severity) for each row of `docs` (doc_id, text).

    `grade` is the median of the predicted distribution and `expected_severity` is its mean. A document is
    `toxic` if P(grade > 0) exceeds 0.5, so ties are non-toxic. Null or empty texts have
    no features, and long texts are never truncated. Ids may be null or duplicated.
    """
    columns = (
        "doc.doc_id",
        "grade > 0 AS toxic",
        "p_toxic",
        "grade",
        "severity AS expected_severity",
    )
    return _score(docs, model).selectExpr(*columns)


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Filter `docs` to rows that `grade_documents` grades at most `max_grade`, preserving all columns."""
    rejected = materialize(
        _score(docs, model).filter(col("grade") > max_grade).select("doc")
    )
    return apply_decisions(docs, rejected, "left_anti")
