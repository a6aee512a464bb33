"""DuckDB SQL for the text queries, and subqueries shared by the classifier queries."""

from tallygrad.queries.matrix_sql import LOADED_RATINGS

# DuckDB's \s does not match the vertical tab, so \x0B is listed explicitly.
_TOKENS = r"regexp_extract_all(regexp_replace({}, '[^\w\s\x0B]', '', 'g'), '\w+')"


def tokens(text: str) -> str:
    return _TOKENS.format(text)


def word_hash_sql(word: str) -> str:
    unsigned_hash = f"list_reduce([ascii(c)::BIGINT for c in split({word}, '')], lambda h, c: (31 * h + c) % 4294967296)"
    return f"abs(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"


def documents_sql(table: str) -> str:
    """Build a subquery for lines containing a tab, adding body `tokens` and label field `topics` and `items`."""
    return rf"""(
        SELECT *, {tokens("body")} AS tokens,
               [run for run in regexp_extract_all(label_field, '\w+') if run LIKE '%CAT'] AS topics,
               [item for item in split(label_field, ',') if item <> ''] AS items
        FROM (SELECT *, raw_line[:strpos(raw_line, chr(9)) - 1] AS label_field,
                     raw_line[strpos(raw_line, chr(9)) + 1:] AS body
              FROM {table} WHERE contains(raw_line, chr(9))))"""


def examples(table: str) -> str:
    """Build a subquery for the documents whose labels are all known languages."""
    return f"(SELECT * FROM {documents_sql(table)} WHERE list_has_all((SELECT list(lang_code) FROM language_codes), items))"


def features(source: str) -> str:
    """Build a subquery for the hashed term frequencies `(line_id, bucket_no, tf)` of the documents in `source`."""
    return f"""(
        SELECT line_id, ({word_hash_sql("word")} % 10000)::INT AS bucket_no, count(*) AS tf
        FROM (SELECT line_id, unnest(tokens) AS word FROM {source}) GROUP BY 1, 2)"""


LOADED_DOCUMENTS = r"""
    WITH lines AS (
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
               regexp_replace(coalesce(raw_line, ''), '[\r\n]', ' ', 'g') AS line, strpos(line, chr(9)) AS tab
        FROM news_lines)
    SELECT file_name, line_no, CASE WHEN line = '' THEN 'blank' WHEN tab = 0 THEN 'no_tab' ELSE 'ok' END AS status,
           if(tab > 0, count(*) FILTER (tab > 0) OVER (ORDER BY file_name, line_no) - 1, NULL) AS doc_no,
           if(tab > 0, line[:tab - 1], NULL) AS label_field, if(tab > 0, line[tab + 1:], NULL) AS body
    FROM lines"""

LINE_STATUSES = f"""
    WITH abstracts AS (
        SELECT file_name, CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                               WHEN NOT contains(raw_line, chr(9)) THEN 'no_tab'
                               WHEN line_id IN (SELECT line_id FROM {examples("abstract_lines")}) THEN 'ok'
                               ELSE 'unknown_label' END AS status
        FROM abstract_lines),
    lines AS (
        SELECT 'news_lines' AS table_name, file_name, status FROM ({LOADED_DOCUMENTS})
        UNION ALL SELECT 'abstract_lines', * FROM abstracts
        UNION ALL SELECT 'rating_lines', file_name, status FROM ({LOADED_RATINGS}) JOIN rating_lines USING (line_id))
    SELECT *, count(*) AS n_lines FROM lines GROUP BY ALL"""

DOCUMENT_TOKENS = f"""
    SELECT line_id, len(tokens)::INT AS n_tokens, coalesce(array_to_string(tokens, ' '), '') AS tokens
    FROM {documents_sql("news_lines")}"""

TOPIC_LABELS = f"""
    SELECT line_id, (generate_subscripts(topics, 1) - 1)::INT AS match_no, unnest(topics) AS topic
    FROM {documents_sql("news_lines")}"""

LANGUAGE_TARGETS = f"""
    SELECT line_id, lang_code, list_contains(items, lang_code)::INT AS y
    FROM {examples("abstract_lines")}, language_codes"""

HASHED_FEATURES = f"SELECT * FROM {features(documents_sql('abstract_lines'))}"

HASH_COLLISIONS = f"""
    WITH words AS (
        SELECT {word_hash_sql("word")} AS hash, count(*) AS n
        FROM (SELECT unnest(tokens) AS word FROM {documents_sql("abstract_lines")}) GROUP BY word),
    sizes AS (SELECT unnest([1000, 10000, 100000, 1000000]) AS n_buckets),
    buckets AS (SELECT n_buckets, count(*) AS held, sum(n) AS n FROM words, sizes GROUP BY n_buckets, hash % n_buckets)
    SELECT n_buckets, coalesce(sum(held), 0)::BIGINT AS n_words, count(held) AS buckets_used,
           coalesce(sum(held) FILTER (held > 1), 0)::BIGINT AS colliding_words,
           coalesce(sum(n) FILTER (held > 1), 0)::BIGINT AS colliding_tokens, coalesce(max(held), 0) AS fullest_bucket
    FROM sizes LEFT JOIN buckets USING (n_buckets) GROUP BY n_buckets"""
