"""Check that every query expressible in SQL returns the same rows and types as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallygrad.queries import (
    bayes,
    bayes_sql,
    factorization,
    factorization_sql,
    logistic,
    logistic_sql,
    matrix,
    matrix_sql,
    text,
    text_sql,
)
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, run_sql, session_settings

REFERENCE_SQL = {
    bayes.trained_count_files: bayes_sql.NEWS_COUNTS,
    bayes.updated_model: bayes_sql.UPDATED_MODEL,
    bayes.merged_runs: bayes_sql.MERGED_RUNS,
    bayes.audited_runs: bayes_sql.AUDITED_RUNS,
    bayes.counts_by_language: bayes_sql.COUNTS_BY_LANGUAGE,
    bayes.topic_summary: bayes_sql.TOPIC_SUMMARY,
    bayes.word_probabilities: bayes_sql.WORD_PROBABILITIES,
    bayes.top_words: bayes_sql.TOP_WORDS,
    bayes.pruned_model: bayes_sql.PRUNED_MODEL,
    bayes.classified_stories: bayes_sql.CLASSIFIED_STORIES,
    bayes.stories_classified_by_count_files: bayes_sql.STORIES_CLASSIFIED_BY_COUNT_FILES,
    bayes.precision_and_recall: bayes_sql.PRECISION_AND_RECALL,
    bayes.topic_log_odds: bayes_sql.TOPIC_LOG_ODDS,
    bayes.cross_validation: bayes_sql.CROSS_VALIDATION,
    bayes.smoothing_sweep: bayes_sql.SMOOTHING_SWEEP,
    bayes.self_trained_topics: bayes_sql.SELF_TRAINED_TOPICS,
    bayes.streamed_counts: bayes_sql.NEWS_COUNTS,
    bayes.streamed_daily_counts: bayes_sql.DAILY_COUNTS,
    bayes.routed_stories: bayes_sql.ROUTED_STORIES,
    text.loaded_documents: text_sql.LOADED_DOCUMENTS,
    text.line_statuses: text_sql.LINE_STATUSES,
    text.document_tokens: text_sql.DOCUMENT_TOKENS,
    text.topic_labels: text_sql.TOPIC_LABELS,
    text.language_targets: text_sql.LANGUAGE_TARGETS,
    text.hashed_features: text_sql.HASHED_FEATURES,
    text.hash_collisions: text_sql.HASH_COLLISIONS,
    logistic.stored_model_scores: logistic_sql.STORED_MODEL_SCORES,
    logistic.rate_schedule: logistic_sql.RATE_SCHEDULE,
    logistic.lazily_decayed_weights: logistic_sql.LAZILY_DECAYED_WEIGHTS,
    logistic.finished_weights: logistic_sql.FINISHED_WEIGHTS,
    logistic.stepped_weights: logistic_sql.STEPPED_WEIGHTS,
    logistic.confusion: logistic_sql.CONFUSION,
    logistic.area_under_curve: logistic_sql.AREA_UNDER_CURVE,
    logistic.calibration: logistic_sql.CALIBRATION,
    logistic.best_thresholds: logistic_sql.BEST_THRESHOLDS,
    logistic.suggested_translations: logistic_sql.SUGGESTED_TRANSLATIONS,
    logistic.strongest_words: logistic_sql.STRONGEST_WORDS,
    logistic.comparison_with_bayes: logistic_sql.COMPARISON_WITH_BAYES,
    logistic.streamed_tags: logistic_sql.TAGS,
    matrix.loaded_ratings: matrix_sql.LOADED_RATINGS,
    matrix.streamed_entry_counts: matrix_sql.DELIVERED_ENTRY_COUNTS,
    matrix.shape: matrix_sql.SHAPE,
    matrix.entry_counts: matrix_sql.ENTRY_COUNTS,
    matrix.id_index: matrix_sql.ID_INDEX,
    matrix.recoded_ratings: matrix_sql.RECODED_RATINGS,
    matrix.step_schedule: matrix_sql.STEP_SCHEDULE,
    matrix.block_balance: matrix_sql.BLOCK_BALANCE,
    factorization.gradients: factorization_sql.GRADIENTS,
    factorization.merged_factors: factorization_sql.MERGED_FACTORS,
    factorization.exported_w: factorization_sql.DENSE_W,
    factorization.exported_h: factorization_sql.DENSE_H,
    factorization.imported_factors: factorization_sql.IMPORTED_FACTORS,
    factorization.objective: factorization_sql.OBJECTIVE,
    factorization.predicted_ratings: factorization_sql.PREDICTED_RATINGS,
    factorization.error_by_activity: factorization_sql.ERROR_BY_ACTIVITY,
    factorization.recommendations: factorization_sql.RECOMMENDATIONS,
    factorization.movie_audiences: factorization_sql.MOVIE_AUDIENCES,
    factorization.ranking_quality: factorization_sql.RANKING_QUALITY,
    factorization.similar_movies: factorization_sql.SIMILAR_MOVIES,
    factorization.streamed_merge: factorization_sql.WINNING_UPDATES,
    factorization.streamed_daily_errors: factorization_sql.DAILY_ERRORS,
}

# The edge-case ("odd") dataset runs through the large-data code paths; see `LARGE_DATA_CONF`.
# The "barren" dataset has no usable training data.
SETTINGS_BY_DATASET = {"sample": {}, "odd": LARGE_DATA_CONF, "barren": {}}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Small queries mostly wait on Spark, so they run concurrently."""

    def run_query(dataset, data_dir, query):
        session = spark.newSession()
        with session_settings(session, SETTINGS_BY_DATASET[dataset]):
            return query(session, data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["tables"], params["query"]) for params in selected]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (dataset, query): pool.submit(
                run_query, dataset, request.getfixturevalue(dataset), query
            )
            for dataset, query in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, request, query, tables):
    actual = results[tables, query].result()
    expected = run_sql(request.getfixturevalue(tables), REFERENCE_SQL[query])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows or tables == "barren"
    assert_same_rows(actual, expected)
