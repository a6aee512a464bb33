"""DuckDB SQL for the Naive Bayes queries."""

from tallygrad.queries.text_sql import documents_sql, tokens

_NEWS = f"""
    news AS MATERIALIZED {documents_sql("news_lines")},
    listings AS (SELECT line_id, written_at, tokens, unnest(topics) AS topic FROM news),
    totals AS (SELECT topic, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens FROM listings GROUP BY topic),
    words AS (SELECT topic, word, count(*) AS n FROM (SELECT topic, unnest(tokens) AS word FROM listings)
        GROUP BY ALL)"""

_TEST = f"test AS MATERIALIZED {documents_sql('news_test_lines')}"

_COUNT_LINES = r"""(
    SELECT run_name, split_part(raw_line, chr(9), 1) AS count_key, split_part(raw_line, chr(9), 2)::BIGINT AS n,
           nullif(regexp_extract(count_key, '^Y=(\w+)', 1), '') AS topic,
           nullif(regexp_extract(count_key, ',W=(\w+)', 1), '') AS word,
           CASE WHEN topic IS NULL THEN 'corpus' WHEN word IS NOT NULL THEN 'word'
                WHEN count_key LIKE '%,W=*' THEN 'tokens' ELSE 'docs' END AS kind
    FROM count_lines WHERE regexp_full_match(raw_line, 'Y=(\*|\w+|\w+,W=\*|\w+,W=\w+)\t[0-9]{1,15}'))"""


def _classification_sql(train_sql: str, test_sql: str) -> str:
    """Build SQL that classifies the test rows and returns `(model, line_id, topics, topic, score)`.

    Both inputs must have a `model` column, and `test_sql` must also have an `alpha` column.
    """
    return f"""(
        WITH listed AS (SELECT model, tokens, unnest(topics) AS topic FROM ({train_sql})),
        asked AS ({test_sql}),
        sizes AS (
            SELECT model, topic, count(*) / sum(count(*)) OVER (PARTITION BY model) AS prior,
                   sum(len(tokens)) AS n_tokens
            FROM listed GROUP BY model, topic),
        seen AS (SELECT *, count(*) AS n FROM (SELECT model, topic, unnest(tokens) AS word FROM listed) GROUP BY ALL),
        known AS (SELECT model, word, count(*) OVER (PARTITION BY model) AS v FROM seen GROUP BY model, word),
        evidence AS (
            SELECT model, line_id, topic, fsum(ln((coalesce(n, 0) + alpha) / (n_tokens + alpha * v))) AS evidence
            FROM (SELECT model, line_id, alpha, unnest(tokens) AS word FROM asked)
            JOIN known USING (model, word) JOIN sizes USING (model) LEFT JOIN seen USING (model, topic, word)
            GROUP BY ALL),
        leaders AS (
            SELECT model, line_id, topic, ln(prior) + coalesce(evidence, 0) AS score
            FROM asked JOIN sizes USING (model) LEFT JOIN evidence USING (model, line_id, topic)
            QUALIFY score >= max(score) OVER (PARTITION BY model, line_id) - 1e-9)
        SELECT model, line_id, topics, min(topic) AS topic, arg_min(score, topic) AS score
        FROM asked LEFT JOIN leaders USING (model, line_id) GROUP BY model, line_id, topics)"""


def log_odds(train_table: str, test_table: str, topics_sql: str) -> str:
    """Build SQL that returns one-vs-rest log odds per topic as `(line_id, topic, log_odds)`."""
    return f"""(
        WITH classes AS (SELECT topic, unnest([true, false]) AS inside FROM ({topics_sql})),
        members AS (SELECT topic, inside, tokens FROM classes JOIN {train_table} ON list_contains(topics, topic) = inside),
        sizes AS (
            SELECT topic, inside, count(tokens) AS n_lines, coalesce(sum(len(tokens)), 0) AS n_tokens
            FROM classes LEFT JOIN members USING (topic, inside) GROUP BY ALL),
        seen AS (SELECT *, count(*) AS n FROM (SELECT topic, inside, unnest(tokens) AS word FROM members) GROUP BY ALL),
        known AS (SELECT word, count(*) OVER () AS v FROM seen GROUP BY word),
        terms AS (
            SELECT line_id, topic, inside, ln((coalesce(n, 0) + 1) / (n_tokens + v)) AS term
            FROM (SELECT * FROM (SELECT line_id, unnest(tokens) AS word FROM {test_table}) JOIN known USING (word), sizes)
            LEFT JOIN seen USING (topic, inside, word)
            UNION ALL SELECT line_id, topic, inside, ln(n_lines + 1) FROM {test_table}, sizes)
        SELECT line_id, topic, sum(if(inside, term, -term)::DECIMAL(30, 18))::DOUBLE AS log_odds FROM terms
        GROUP BY ALL)"""


def _self_training_ctes(iterations: int) -> str:
    unlabeled_sql = "SELECT 0 AS model, 1 AS alpha, * FROM news WHERE topics = []"
    ctes = ["guesses_0 AS (SELECT line_id, topic FROM listings WHERE false)"]
    for iteration in range(iterations):
        train_sql = f"""
            SELECT 0 AS model, tokens, if(topic IS NULL, news.topics, [topic]) AS topics
            FROM news LEFT JOIN guesses_{iteration} USING (line_id)"""
        ctes.append(
            f"guesses_{iteration + 1} AS MATERIALIZED {_classification_sql(train_sql, unlabeled_sql)}"
        )
    return ",\n".join(ctes)


_PREDICTIONS = _classification_sql(
    "SELECT 0 AS model, * FROM news", "SELECT 0 AS model, 1 AS alpha, * FROM test"
)
_ACCURACY = """
    count(line_id) AS n_lines, count(*) FILTER (list_contains(topics, topic)) AS n_correct,
    n_correct / nullif(n_lines, 0) AS accuracy"""

NEWS_COUNTS = f"""
    WITH {_NEWS}
    SELECT 'Y=*' AS count_key, count(*) AS n FROM news
    UNION ALL SELECT 'Y=' || topic, n_docs FROM totals
    UNION ALL SELECT 'Y=' || topic || ',W=*', n_tokens FROM totals
    UNION ALL SELECT 'Y=' || topic || ',W=' || word, n FROM words"""

MERGED_RUNS = f"""
    SELECT count_key, kind, topic, word, sum(n)::BIGINT AS n, count(DISTINCT run_name) AS n_runs
    FROM {_COUNT_LINES} GROUP BY ALL"""

STORIES_CLASSIFIED_BY_COUNT_FILES = f"""
    WITH {_TEST}, model AS MATERIALIZED ({MERGED_RUNS}),
    topics AS (
        SELECT topic, docs.n / sum(docs.n) OVER () AS prior, sizes.n AS size
        FROM model AS docs JOIN model AS sizes USING (topic)
        WHERE docs.kind = 'docs' AND sizes.kind = 'tokens' AND docs.n > 0 AND sizes.n > 0),
    seen AS (SELECT topic, word, n FROM model JOIN topics USING (topic) WHERE kind = 'word' AND n > 0),
    known AS (
        SELECT line_id, word, v FROM (SELECT line_id, unnest(tokens) AS word FROM test)
        JOIN (SELECT word, count(*) OVER () AS v FROM seen GROUP BY word) USING (word)),
    evidence AS (
        SELECT line_id, topic, count(*) AS n_known, fsum(ln((coalesce(n, 0) + 1) / (size + v))) AS evidence
        FROM (FROM known, topics) LEFT JOIN seen USING (topic, word) GROUP BY ALL),
    leaders AS (
        SELECT line_id, topic, n_known, ln(prior) + coalesce(evidence, 0) AS score
        FROM (SELECT line_id, topic, prior FROM test, topics) LEFT JOIN evidence USING (line_id, topic)
        QUALIFY score >= max(score) OVER (PARTITION BY line_id) - 1e-9)
    SELECT line_id, min(topic) AS topic, arg_min(score, topic) AS score, max(len(tokens)) AS n_tokens,
           n_tokens - coalesce(max(n_known), 0) AS n_unknown
    FROM test LEFT JOIN leaders USING (line_id) GROUP BY line_id"""

UPDATED_MODEL = f"""
    SELECT count_key, stored.n AS n_before, added.n AS n_added, coalesce(stored.n, 0) + coalesce(added.n, 0) AS n_after
    FROM ({MERGED_RUNS}) AS stored FULL JOIN ({NEWS_COUNTS}) AS added USING (count_key)"""

AUDITED_RUNS = f"""
    SELECT run_name, topic, (sum(n) FILTER (kind = 'docs'))::BIGINT AS n_docs,
           (sum(n) FILTER (kind = 'tokens'))::BIGINT AS n_tokens,
           coalesce(sum(n) FILTER (kind = 'word'), 0)::BIGINT AS word_sum,
           count(DISTINCT count_key) FILTER (copies > 1) AS n_repeated_keys,
           coalesce(n_docs IS NOT NULL AND n_tokens = word_sum AND n_repeated_keys = 0, false) AS sound
    FROM (SELECT *, count(*) OVER (PARTITION BY run_name, count_key) AS copies FROM {_COUNT_LINES})
    WHERE topic IS NOT NULL GROUP BY run_name, topic"""

COUNTS_BY_LANGUAGE = f"""
    WITH labeled AS (SELECT lang, {tokens("coalesce(text, '')")} AS tokens FROM documents WHERE lang IS NOT NULL)
    SELECT 'corpus' AS kind, '*' AS lang, '*' AS word, count(*) AS n FROM documents
    UNION ALL SELECT 'docs', lang, '*', count(*) FROM labeled GROUP BY lang
    UNION ALL SELECT 'tokens', lang, '*', sum(len(tokens))::BIGINT FROM labeled GROUP BY lang
    UNION ALL SELECT 'word', lang, word, count(*) FROM (SELECT lang, unnest(tokens) AS word FROM labeled)
    GROUP BY ALL"""

TOPIC_SUMMARY = f"""
    WITH {_NEWS}
    SELECT topic, n_docs, n_tokens, (SELECT count(*) FROM words WHERE words.topic = totals.topic) AS n_words,
           (SELECT count(*) FROM news) AS n_corpus, n_docs / sum(n_docs) OVER () AS prior
    FROM totals"""

WORD_PROBABILITIES = f"""
    WITH {_NEWS}
    SELECT topic, word, n, ln((n + 1) / (n_tokens + (SELECT nullif(count(DISTINCT word), 0) FROM words))) AS log_prob
    FROM (FROM words UNION ALL SELECT topic, '*', 0 FROM totals) JOIN totals USING (topic)"""

TOP_WORDS = f"""
    WITH {_NEWS},
    compared AS (
        SELECT *, (sum(n) OVER (PARTITION BY word) - n)::BIGINT AS n_other, (n + 1) / (n_other + 1) AS ratio FROM words)
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY ratio DESC, n DESC, word))::INT AS place,
           word, n, n_other, ratio
    FROM compared QUALIFY place <= 20"""

PRUNED_MODEL = f"""
    WITH {_NEWS}, kept AS (SELECT word FROM words GROUP BY word ORDER BY sum(n) DESC, word LIMIT 10000)
    SELECT topic, coalesce(kept.word, '<other>') AS word, sum(n)::BIGINT AS n
    FROM words LEFT JOIN kept ON words.word = kept.word GROUP BY 1, 2"""

CLASSIFIED_STORIES = (
    f"WITH {_NEWS}, {_TEST} SELECT line_id, topic, score FROM {_PREDICTIONS}"
)

ROUTED_STORIES = f"WITH {_NEWS}, {_TEST} SELECT line_id, batch_no, topic FROM {_PREDICTIONS} JOIN test USING (line_id)"

PRECISION_AND_RECALL = f"""
    WITH {_NEWS}, {_TEST},
    guesses AS (SELECT topics, topic AS guess FROM {_PREDICTIONS} WHERE topics <> []),
    involved AS (SELECT unnest(topics) AS topic FROM guesses UNION SELECT guess FROM guesses WHERE guess IS NOT NULL)
    SELECT topic, count(*) FILTER (list_contains(topics, topic)) AS n_listed,
           count(*) FILTER (guess = topic) AS n_predicted,
           count(*) FILTER (guess = topic AND list_contains(topics, topic)) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS precision_score, n_correct / nullif(n_listed, 0) AS recall_score
    FROM involved, guesses GROUP BY topic"""

TOPIC_LOG_ODDS = f"WITH {_NEWS}, {_TEST} SELECT * FROM {log_odds('news', 'test', 'SELECT topic FROM totals')}"

_FOLD_PREDICTIONS = _classification_sql(
    "SELECT * FROM (SELECT DISTINCT batch_no AS model FROM news) JOIN news ON batch_no <> model",
    "SELECT batch_no AS model, 1 AS alpha, * FROM news WHERE topics <> []",
)
CROSS_VALIDATION = f"WITH {_NEWS} SELECT model AS batch_no, {_ACCURACY} FROM {_FOLD_PREDICTIONS} GROUP BY model"

_ALPHA_PREDICTIONS = _classification_sql(
    "SELECT * FROM alphas, news",
    "SELECT model AS alpha, * FROM alphas, test WHERE topics <> []",
)
SMOOTHING_SWEEP = f"""
    WITH {_NEWS}, {_TEST}, alphas AS (SELECT unnest([0.01, 0.1, 0.5, 1, 2])::DOUBLE AS model)
    SELECT model AS alpha, {_ACCURACY} FROM alphas LEFT JOIN {_ALPHA_PREDICTIONS} USING (model) GROUP BY model"""

SELF_TRAINED_TOPICS = f"WITH {_NEWS}, {_self_training_ctes(5)} SELECT line_id, topic, score FROM guesses_5"

DAILY_COUNTS = f"""
    WITH {_NEWS}
    SELECT make_timestamp(epoch_us(written_at))::DATE AS written_on, topic, count(*) AS n_docs,
           sum(len(tokens))::BIGINT AS n_tokens
    FROM listings WHERE written_at IS NOT NULL GROUP BY ALL"""
