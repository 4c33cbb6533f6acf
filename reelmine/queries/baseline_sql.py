"""DuckDB reference queries for `baseline`, and baseline SQL fragments used by other modules."""

from reelmine.queries.ratings_sql import UTC_TIME, IS_VALID_RATING, holdout_ctes

MEANS_CTES = """
overall AS (SELECT avg(rating) AS mu FROM train),
user_means AS (SELECT user_id, count(*) AS user_n, avg(rating) AS user_mean FROM train GROUP BY 1),
movie_means AS (
    SELECT movie_id, count(*) AS movie_n, avg(rating) AS movie_mean FROM train GROUP BY 1
)"""

ERROR_BUCKETS = ", ".join(
    f"count(*) FILTER (least(floor(round(abs(rating - prediction), 9)), 4) = {i}) AS n{i}"
    for i in range(5)
)
MSE = "avg((rating - prediction) ^ 2)"


def clamp_rating_sql(value: str) -> str:
    """Build a SQL expression that clamps `value` to the rating scale."""
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 5 THEN 5 ELSE {value} END"


def baseline_prediction_sql(pairs_table: str) -> str:
    """Build a subquery adding the `MEANS_CTES` columns, `base` and clamped `prediction` to pairs."""
    return f"""(
    SELECT *, coalesce(user_mean, mu) + coalesce(movie_mean, mu) - mu AS base,
           {clamp_rating_sql("base")} AS prediction
    FROM (SELECT *, (FROM overall) AS mu FROM {pairs_table})
    LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id)
)"""


BIASES_FROM_MEANS = """
SELECT kind, id, n, (FROM overall) AS global_mean, round(mean - (FROM overall), 9) AS bias
FROM (SELECT 'user', * FROM user_means UNION ALL SELECT 'movie', * FROM movie_means)
     t(kind, id, n, mean)
"""

BIAS_MODEL = f"WITH {holdout_ctes()}, {MEANS_CTES} {BIASES_FROM_MEANS}"

CENTERED_RATINGS = f"""
WITH {holdout_ctes()}, {MEANS_CTES}
SELECT user_id, movie_id, rating, round(rating - mu, 9) AS minus_global,
       round(rating - movie_mean, 9) AS minus_movie, round(rating - user_mean, 9) AS minus_user
FROM {baseline_prediction_sql("train")}
"""

PREDICTION_ERRORS = f"""
WITH {holdout_ctes()}, {MEANS_CTES}
SELECT user_id, movie_id, base, prediction, rating, round(rating - prediction, 9) AS error
FROM {baseline_prediction_sql("requests")}
"""

ACCURACY_BY_SLICE = f"""
WITH {holdout_ctes()}, {MEANS_CTES},
scored AS (
    SELECT rating, prediction,
           CASE WHEN user_n >= 10 THEN 'heavy' WHEN user_n > 0 THEN 'light' ELSE 'cold' END AS u,
           CASE WHEN movie_n >= 10 THEN 'heavy' WHEN movie_n > 0 THEN 'light' ELSE 'cold' END AS m
    FROM {baseline_prediction_sql("requests")} WHERE rating - prediction IS NOT NULL
)
SELECT u AS user_band, m AS movie_band, count(*) AS n, {MSE} AS mse, sqrt({MSE}) AS rmse,
       {ERROR_BUCKETS}
FROM (FROM scored UNION ALL SELECT rating, prediction, 'all', 'all' FROM scored) GROUP BY u, m
"""


def _prior_month_means_sql(key: str) -> str:
    return f"""(
    SELECT {key}, now.month, avg(rating) AS mean, count(*) AS n
    FROM (SELECT DISTINCT {key}, month FROM dated) now JOIN dated earlier USING ({key})
    WHERE earlier.month < now.month GROUP BY 1, 2
)"""


MONTHLY_BACKTEST = f"""
WITH dated AS (
    SELECT *, 0 AS everyone, strftime({UTC_TIME}, '%Y-%m') AS month
    FROM ratings WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL
),
scored AS (
    SELECT month, g.n AS n_train, rating, u.mean IS NULL OR m.mean IS NULL AS is_cold,
           coalesce(u.mean, g.mean) + coalesce(m.mean, g.mean) - g.mean AS base,
           {clamp_rating_sql("base")} AS prediction
    FROM dated JOIN {_prior_month_means_sql("everyone")} g USING (everyone, month)
    LEFT JOIN {_prior_month_means_sql("user_id")} u USING (user_id, month)
    LEFT JOIN {_prior_month_means_sql("movie_id")} m USING (movie_id, month)
)
SELECT month, n_train, count(*) AS n, count(*) FILTER (is_cold) AS n_cold, sqrt({MSE}) AS rmse
FROM scored GROUP BY month, n_train
"""

EXPORTED_PREDICTIONS = f"""
WITH {holdout_ctes()}, {MEANS_CTES}
SELECT user_id, movie_id, prediction, row_number() OVER (ORDER BY user_id, movie_id) AS position
FROM {baseline_prediction_sql("requests")}
"""
