"""DuckDB SQL for the queries on the rating matrix."""

_ENTRIES = "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)"

_PARSED_LINES = r"""(
    SELECT line_id, batch_no,
           [try_cast(regexp_extract(field, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT)
            for field in split(raw_line, ',')] AS numbers,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank' WHEN len(numbers) < 3 THEN 'too_few_fields'
                WHEN list_count(numbers) < len(numbers) THEN 'not_integer' ELSE 'ok' END AS status,
           if(status = 'ok', numbers[1], NULL) AS user_id, if(status = 'ok', numbers[2], NULL) AS movie_id,
           if(status = 'ok', numbers[3], NULL) AS rating
    FROM rating_lines)"""


def unpivot_sides_sql(entries: str) -> str:
    """Build a subquery that unpivots each entry into a user row and a movie row, adding `side` and `id`."""
    return f"(SELECT *, unnest(['w', 'h']) AS side, unnest([user_id, movie_id]) AS id FROM {entries})"


def _block_assignment_sql(block_counts: list[int]) -> str:
    return f"""(
        SELECT *, (((movie_id::HUGEINT - user_id) % n_blocks + n_blocks) % n_blocks)::INT AS stratum,
               ((user_id % n_blocks + n_blocks) % n_blocks)::INT AS block_no
        FROM {_ENTRIES}, (SELECT unnest({block_counts}) AS n_blocks))"""


LOADED_RATINGS = (
    f"SELECT line_id, status, user_id, movie_id, rating FROM {_PARSED_LINES}"
)

DELIVERED_ENTRY_COUNTS = f"""
    SELECT side, id, count(*) AS n, min(batch_no) AS first_batch, max(batch_no) AS last_batch
    FROM {unpivot_sides_sql(_PARSED_LINES)} WHERE status = 'ok' GROUP BY ALL"""

SHAPE = f"""
    SELECT count(*) AS n_entries, count(DISTINCT (user_id, movie_id)) AS n_cells, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, max(user_id) AS max_user_id, max(movie_id) AS max_movie_id,
           n_cells / nullif(n_users * n_movies, 0) AS density
    FROM {_ENTRIES}"""

ENTRY_COUNTS = (
    f"SELECT side, id, count(*) AS n FROM {unpivot_sides_sql(_ENTRIES)} GROUP BY ALL"
)

ID_INDEX = f"SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx FROM ({ENTRY_COUNTS})"

RECODED_RATINGS = f"""
    SELECT rating_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_idx, rating
    FROM {_ENTRIES}"""

STEP_SCHEDULE = f"""
    SELECT rating_id, stratum, block_no,
           rank() OVER (ORDER BY stratum) + row_number() OVER (PARTITION BY stratum,
           block_no ORDER BY rating_id) - 2 AS update_no,
           (100 + update_no) ** -0.8 AS step_size
    FROM {_block_assignment_sql([10])}"""

BLOCK_BALANCE = f"""
    SELECT n_blocks, stratum, sum(n)::BIGINT AS n_entries, count(*) AS blocks_used, max(n) AS largest_block,
           largest_block * n_blocks / n_entries AS imbalance
    FROM (SELECT n_blocks, stratum, block_no, count(*) AS n FROM {_block_assignment_sql([10, 50, 200])} GROUP BY ALL)
    GROUP BY n_blocks, stratum"""
