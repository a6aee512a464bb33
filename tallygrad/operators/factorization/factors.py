"""Create, validate and apply factor tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from tallygrad.errors import DivergenceError, SettingsError
from tallygrad.functions.hashing import random_fraction
from tallygrad.functions.vectors import MAX_UNROLLED_SIZE, all_finite, dot
from tallygrad.operators.factorization.matrix import (
    MOVIES,
    USERS,
    join_sides,
    filter_complete_entries,
    entry_counts,
)

FACTOR_SCHEMA = "side string, id bigint, vec array<double>"


def union_factors(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union `(user_id, vec)` and `(movie_id, vec)` into a single factor table."""
    user_rows = users.select(
        lit(USERS).alias("side"), col("user_id").cast("bigint").alias("id"), "vec"
    )
    return user_rows.union(movies.select(lit(MOVIES), "movie_id", "vec"))


def explode_factors(factors: DataFrame) -> DataFrame:
    """Explode `vec` into `factor_no` and `factor_value`, preserving the column order."""
    exploded = posexplode("vec").alias("factor_no", "factor_value")
    return factors.select(
        *(exploded if name == "vec" else name for name in factors.columns)
    )


def get_rank(factors: DataFrame) -> int:
    """Return the dimension of the table's vectors, or 0 if the table is empty."""
    first_row = factors.select(size("vec")).first()
    return first_row[0] if first_row else 0


def random_factors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Add a `vec` column of independent uniform samples from [0, 1) to `(side, id)` rows."""
    if rank < 1:
        raise SettingsError(f"the rank must be at least 1, not {rank}")
    sample_uniform = partial(random_fraction, seed, "start", "side", "id")
    if rank <= MAX_UNROLLED_SIZE:
        return ids.withColumn(
            "vec", array(*(sample_uniform(lit(k)) for k in range(rank)))
        )
    return ids.withColumn(
        "vec", transform(sequence(lit(0), lit(rank - 1)), lambda k: sample_uniform(k))
    )


def require_finite(factors: DataFrame) -> None:
    """Raise a `DivergenceError` identifying the first non-finite vector, if there is one."""
    for side, identifier in (
        factors.filter(~all_finite("vec"))
        .select("side", "id")
        .orderBy("side", "id")
        .take(1)
    ):
        raise DivergenceError(
            f"the vector of {'user' if side == USERS else 'movie'} {identifier} is no longer finite; "
            "use a larger step exponent, or look for huge ratings"
        )


def filter_known_entries(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the entries whose user and movie both have a vector."""
    return join_sides(filter_complete_entries(ratings), factors.select("side", "id"))


def with_entry_counts(factors: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each vector's entry count as `n`, used to divide its regularization term among its entries."""
    return factors.join(entry_counts(entries), ["side", "id"], "left").fillna(0, "n")


def with_predictions(
    ratings: DataFrame,
    factors: DataFrame,
    how: str = "inner",
    large_sides: set[str] | None = None,
    materialized_sides: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Add `prediction`, and each non-key column of `factors` as `user_<c>` and `movie_<c>`; see `join_sides`."""
    joined = join_sides(ratings, factors, how, large_sides, materialized_sides)
    return joined.withColumn(
        "prediction", dot("user_vec", "movie_vec", get_rank(factors))
    )


def predict_ratings(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """Return each row's model `coverage`, plus its prediction and residual where both vectors exist."""
    has_user = col("user_vec").isNotNull()
    has_movie = col("movie_vec").isNotNull()
    coverage = (
        when(has_user & has_movie, "both")
        .when(has_user, "user_only")
        .when(has_movie, "movie_only")
    )
    return with_predictions(ratings, factors, "left").select(
        "rating_id",
        coverage.otherwise("neither").alias("coverage"),
        "prediction",
        (col("rating") - col("prediction")).alias("residual"),
    )
