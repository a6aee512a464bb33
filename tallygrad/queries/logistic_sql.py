"""DuckDB SQL for the non-iterative logistic regression queries."""

from tallygrad.queries.bayes_sql import log_odds
from tallygrad.queries.text_sql import documents_sql, examples, features, word_hash_sql

_LATEST_STEP = "(SELECT coalesce(max(last_step), 0) FROM lr_weights)"


def _predictions_sql(source: str, weights: str = "lr_weights") -> str:
    return f"""(
        WITH asked AS MATERIALIZED (FROM {source}),
        sums AS (
            SELECT line_id, lang_code, sum(tf * weight) AS total
            FROM {features("asked")} JOIN {weights} USING (bucket_no) GROUP BY ALL)
        SELECT line_id, lang_code, print_pos, list_contains(items, lang_code)::INT AS y, coalesce(total, 0) AS margin,
               1 / (1 + exp(-greatest(-20, least(20, margin)))) AS p
        FROM (FROM asked, language_codes) LEFT JOIN sums USING (line_id, lang_code))"""


_SCORED_LINES = _predictions_sql(documents_sql("abstract_test_lines"))
_SCORED_EXAMPLES = _predictions_sql(examples("abstract_test_lines"))

STORED_MODEL_SCORES = (
    f"SELECT line_id, lang_code, margin, p AS probability FROM {_SCORED_LINES}"
)

TAGS = f"""
    SELECT line_id, coalesce(string_agg(lang_code, ',' ORDER BY print_pos) FILTER (p > 0.5), '') AS predicted,
           max(p) AS top_probability
    FROM {_SCORED_LINES} GROUP BY line_id"""

RATE_SCHEDULE = f"""
    WITH steps AS (
        SELECT line_id, pass_no, file_name,
               row_number() OVER (PARTITION BY file_name ORDER BY pass_no, line_id) AS step_no,
               count(*) OVER (PARTITION BY file_name, pass_no) AS size
        FROM {examples("abstract_lines")}, (SELECT unnest([1, 2, 3]) AS pass_no)),
    rates AS (
        SELECT *, 0.5 * exp(-2 * sum(ln(1 + step_no // size)) OVER (PARTITION BY file_name ORDER BY step_no)) AS legacy
        FROM steps)
    SELECT line_id, pass_no, file_name, step_no, 0.5 / pass_no ** 2 AS rate,
           if(legacy < 1e-300, 0, legacy) AS legacy_rate
    FROM rates"""

LAZILY_DECAYED_WEIGHTS = f"""
    WITH lines AS (SELECT *, {_LATEST_STEP} + dense_rank() OVER (ORDER BY batch_no) AS step
        FROM {documents_sql("abstract_lines")}),
    touches AS (SELECT bucket_no, max(step) AS step FROM {features("lines")} JOIN lines USING (line_id) GROUP BY ALL)
    SELECT lang_code, bucket_no, weight * 0.9 ** coalesce(step - last_step, 0) AS weight,
           coalesce(step, last_step) AS last_step
    FROM lr_weights LEFT JOIN touches USING (bucket_no)"""

FINISHED_WEIGHTS = f"""
    SELECT lang_code, bucket_no, weight * 0.9 ** ({_LATEST_STEP} - last_step) AS weight, {_LATEST_STEP} AS last_step
    FROM lr_weights"""

STEPPED_WEIGHTS = f"""
    WITH batch AS MATERIALIZED {examples("abstract_lines")},
    decayed AS (SELECT lang_code, bucket_no, weight * 0.9 ** ({_LATEST_STEP} + 1 - last_step) AS weight FROM lr_weights),
    gains AS (
        SELECT lang_code, bucket_no, 0.5 * sum((y - p) * tf) / (SELECT count(*) FROM batch) AS gain
        FROM {_predictions_sql("batch", "decayed")} JOIN {features("batch")} USING (line_id) GROUP BY lang_code, bucket_no)
    SELECT lang_code, bucket_no, coalesce(weight, 0) + gain AS weight, {_LATEST_STEP} + 1 AS last_step
    FROM gains LEFT JOIN decayed USING (lang_code, bucket_no)
    UNION ALL SELECT * FROM lr_weights ANTI JOIN gains USING (lang_code, bucket_no)"""

CONFUSION = f"""
    SELECT lang_code, count(*) FILTER (p > 0.5 AND y = 1) AS tp, count(*) FILTER (p > 0.5 AND y = 0) AS fp,
           count(*) FILTER (p <= 0.5 AND y = 1) AS fn, count(*) FILTER (p <= 0.5 AND y = 0) AS tn,
           (tp + tn) / count(*) AS accuracy, avg(-ln(if(y = 1, p, 1 - p))) AS log_loss
    FROM {_SCORED_EXAMPLES} GROUP BY lang_code"""

AREA_UNDER_CURVE = f"""
    WITH ranked AS (
        SELECT lang_code, y, rank() OVER (PARTITION BY lang_code ORDER BY p)
               + (count(*) OVER (PARTITION BY lang_code, p) - 1) / 2 AS middle_rank
        FROM {_SCORED_EXAMPLES})
    SELECT lang_code, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
           (sum(y * middle_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM language_codes LEFT JOIN ranked USING (lang_code) GROUP BY lang_code"""

CALIBRATION = f"""
    SELECT lang_code, floor(10 * p)::INT AS bin_no, count(*) AS n_examples, avg(p) AS mean_probability,
           avg(y) AS positive_rate
    FROM {_SCORED_EXAMPLES} GROUP BY ALL"""

BEST_THRESHOLDS = f"""
    WITH candidates AS (
        SELECT lang_code, p AS threshold, count(*) OVER from_top AS n_predicted,
               (sum(y) OVER from_top)::BIGINT AS n_correct,
               sum(y) OVER (PARTITION BY lang_code) AS n_positive
        FROM {_SCORED_EXAMPLES} WINDOW from_top AS (PARTITION BY lang_code ORDER BY p DESC))
    SELECT lang_code, threshold, n_predicted, n_correct, 2 * n_correct / (n_predicted + n_positive) AS f1
    FROM candidates WHERE n_positive > 0
    QUALIFY row_number() OVER (PARTITION BY lang_code ORDER BY f1 DESC, threshold DESC) = 1"""

SUGGESTED_TRANSLATIONS = f"""
    SELECT lang_code, (row_number() OVER (PARTITION BY lang_code ORDER BY p DESC, line_id))::INT AS place,
           line_id, p AS probability
    FROM {_SCORED_EXAMPLES} WHERE y = 0 QUALIFY place <= 100"""

STRONGEST_WORDS = f"""
    WITH words AS (
        SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM {documents_sql("abstract_lines")})
        GROUP BY word),
    buckets AS (
        SELECT ({word_hash_sql("word")} % 10000)::INT AS bucket_no, first(word ORDER BY n DESC, word) AS top_word,
               count(*) AS n_words
        FROM words GROUP BY 1)
    SELECT lang_code, (row_number() OVER (PARTITION BY lang_code ORDER BY abs(weight) DESC, bucket_no))::INT AS place,
           bucket_no, weight, top_word, n_words
    FROM lr_weights JOIN buckets USING (bucket_no) QUALIFY place <= 20"""

COMPARISON_WITH_BAYES = f"""
    WITH training AS MATERIALIZED (SELECT tokens, items AS topics FROM {examples("abstract_lines")}),
    test AS MATERIALIZED {examples("abstract_test_lines")},
    verdicts AS (
        SELECT lang_code, (log_odds > 1e-9) = (y = 1) AS nb, (p > 0.5) = (y = 1) AS lr
        FROM {_SCORED_EXAMPLES} AS regression
        JOIN {log_odds("training", "test", "SELECT lang_code AS topic FROM language_codes")} AS bayes
          ON regression.line_id = bayes.line_id AND lang_code = topic)
    SELECT lang_code, count(*) FILTER (nb AND lr) AS both_right, count(*) FILTER (nb AND NOT lr) AS only_nb_right,
           count(*) FILTER (lr AND NOT nb) AS only_lr_right, count(*) FILTER (NOT nb AND NOT lr) AS both_wrong
    FROM language_codes LEFT JOIN verdicts USING (lang_code) GROUP BY lang_code"""
