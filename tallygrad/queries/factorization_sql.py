"""DuckDB SQL for the non-iterative matrix factorization queries."""

from tallygrad.queries.matrix_sql import unpivot_sides_sql

_RATINGS_WITH_PREDICTIONS = """(
    SELECT ratings.*, users.vec AS w, movies.vec AS h, list_dot_product(w, h) AS prediction,
           prediction - rating AS error
    FROM ratings LEFT JOIN user_factors AS users USING (user_id) LEFT JOIN movie_factors AS movies USING (movie_id))"""

_ENTRIES = f"(SELECT * FROM {_RATINGS_WITH_PREDICTIONS} WHERE error IS NOT NULL)"

_STORED_FACTORS = "(SELECT 'w' AS side, user_id AS id, vec FROM user_factors UNION ALL SELECT 'h', * FROM movie_factors)"

_MERGED = f"""(
    WITH stored AS {_STORED_FACTORS},
    winners AS (
        SELECT * FROM {unpivot_sides_sql("factor_updates")}
        WHERE id IS NOT NULL AND len(vec) = 8 AND len([x for x in vec if isfinite(x)]) = 8
        QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY round_no DESC, update_id DESC) = 1)
    SELECT side, id, unnest(range(8))::INT AS factor_no, unnest(coalesce(winners.vec, stored.vec)) AS factor_value,
           update_id,
           CASE WHEN update_id IS NULL THEN 'kept' WHEN stored.vec IS NULL THEN 'added' ELSE 'replaced' END AS origin
    FROM stored FULL JOIN winners USING (side, id))"""


def _dense_matrix_sql(table: str, id_col: str) -> str:
    return f"""(
        SELECT id, factor, coalesce(vec[factor], 0) AS cell
        FROM (SELECT unnest(range(1, max({id_col}) + 1)) AS id FROM {table}) LEFT JOIN {table} ON id = {id_col},
             (SELECT unnest(range(1, 9)) AS factor))"""


def _top_unrated_sql(
    query_col: str, candidate_col: str, k: int, ratings_table: str = "ratings"
) -> str:
    return f"""(
        SELECT {query_col}, generate_subscripts(best, 1)::INT AS place, unnest(best, recursive := true)
        FROM (SELECT {query_col}, arg_min(struct_pack({candidate_col}, score), (0 - score, {candidate_col}), {k}) AS best
              FROM (SELECT user_id, movie_id, list_dot_product(users.vec, movies.vec) AS score
                    FROM user_factors AS users, movie_factors AS movies)
              ANTI JOIN {ratings_table} USING (user_id, movie_id) GROUP BY {query_col}))"""


GRADIENTS = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n_user, count(*) OVER (PARTITION BY movie_id) AS n_movie
        FROM {_ENTRIES})
    SELECT rating_id, (k - 1)::INT AS factor_no, prediction,
           2 * error * h[k] + 2 * w[k] / n_user AS grad_w, 2 * error * w[k] + 2 * h[k] / n_movie AS grad_h
    FROM counted, (SELECT unnest(range(1, 9)) AS k)"""

MERGED_FACTORS = f"SELECT side, id, factor_no, factor_value, origin FROM {_MERGED}"

WINNING_UPDATES = f"SELECT side, id, factor_no, factor_value, update_id FROM {_MERGED}"

DENSE_W = f"SELECT id AS line_no, factor AS field_no, cell FROM {_dense_matrix_sql('user_factors', 'user_id')}"

DENSE_H = f"SELECT factor AS line_no, id AS field_no, cell FROM {_dense_matrix_sql('movie_factors', 'movie_id')}"

IMPORTED_FACTORS = f"""
    SELECT side, id, unnest(range(8))::INT AS factor_no, unnest(vec) AS factor_value
    FROM {_STORED_FACTORS} WHERE id >= 1 AND list_bool_or([x <> 0 for x in vec])"""

OBJECTIVE = f"""
    WITH entries AS {_ENTRIES},
    used AS (SELECT DISTINCT side, id, if(side = 'w', w, h) AS vec FROM {unpivot_sides_sql("entries")}),
    sums AS (
        SELECT count(*) AS n_entries, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
               coalesce(fsum(error * error), 0) AS squared_error,
               (SELECT coalesce(fsum(list_dot_product(vec, vec)), 0) FROM used) AS penalty
        FROM entries)
    SELECT *, squared_error + penalty AS objective, sqrt(squared_error / nullif(n_entries, 0)) AS rmse FROM sums"""

PREDICTED_RATINGS = f"""
    SELECT rating_id,
           if(w IS NULL, if(h IS NULL, 'neither', 'movie_only'), if(h IS NULL, 'user_only', 'both')) AS coverage,
           prediction, rating - prediction AS residual
    FROM {_RATINGS_WITH_PREDICTIONS}"""

ERROR_BY_ACTIVITY = f"""
    SELECT side, band, count(DISTINCT id) AS n_ids, count(*) AS n_entries, avg(error) AS mean_error,
           sqrt(avg(error * error)) AS rmse
    FROM (SELECT *, (2 ** floor(log2(count(*) OVER (PARTITION BY side, id))))::BIGINT AS band
        FROM {unpivot_sides_sql(_ENTRIES)})
    GROUP BY ALL"""

DAILY_ERRORS = f"""
    SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, count(*) AS n_ratings, count(error) AS n_scored,
           sqrt(avg(error * error)) AS rmse
    FROM {_RATINGS_WITH_PREDICTIONS} WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL"""

RECOMMENDATIONS = f"SELECT * FROM {_top_unrated_sql('user_id', 'movie_id', 10)}"

MOVIE_AUDIENCES = f"SELECT * FROM {_top_unrated_sql('movie_id', 'user_id', 20)}"

RANKING_QUALITY = f"""
    WITH history AS (SELECT * FROM ratings WHERE batch_no < (SELECT max(batch_no) FROM ratings)),
    relevant AS (
        SELECT DISTINCT user_id, movie_id FROM {_ENTRIES} ANTI JOIN history USING (user_id, movie_id)
        WHERE rating >= 4),
    per_user AS (
        SELECT count(*) AS n_relevant, count(place) AS n_listed, coalesce(sum(1 / log2(place + 1)), 0) AS gain
        FROM relevant LEFT JOIN {_top_unrated_sql("user_id", "movie_id", 10, "history")} USING (user_id, movie_id)
        GROUP BY user_id)
    SELECT count(*) AS n_users, avg((n_listed > 0)::INT) AS hit_rate, avg(n_listed / n_relevant) AS recall,
           avg(gain / list_sum([1 / log2(k + 2) for k in range(least(10, n_relevant))])) AS ndcg
    FROM per_user"""

SIMILAR_MOVIES = """
    WITH movies AS (SELECT * FROM movie_factors WHERE list_dot_product(vec, vec) > 0),
    pairs AS (
        SELECT one.movie_id, other.movie_id AS other_movie_id, list_cosine_similarity(one.vec, other.vec) AS cosine,
               lag(cosine) OVER (PARTITION BY one.movie_id ORDER BY cosine DESC) - cosine > 1e-12 AS is_drop
        FROM movies AS one JOIN movies AS other ON one.movie_id <> other.movie_id),
    tiers AS (SELECT *, count(*) FILTER (is_drop) OVER (PARTITION BY movie_id ORDER BY cosine DESC) AS tier FROM pairs)
    SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY tier, other_movie_id))::INT AS place,
           other_movie_id, cosine
    FROM tiers WHERE tier < 10 QUALIFY place <= 10"""
