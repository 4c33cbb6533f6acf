"""DuckDB SQL equivalents of the `ratings` queries, plus shared data cleaning fragments."""

HAS_VALID_IDS = "user_id <> -1 AND movie_id <> -1"
IS_VALID_RATING = f"{HAS_VALID_IDS} AND isfinite(rating)"
UTC_TIME = "make_timestamp(epoch_us(rated_at))"


def average_ratings_cte(ratings: str = "ratings") -> str:
    """Build the CTE `rated`, with the mean valid rating for each user-movie pair."""
    return f"""
rated AS (
    SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_rows
    FROM {ratings} WHERE {IS_VALID_RATING} GROUP BY ALL
)"""


def holdout_ctes(ratings: str = "ratings", test_pairs: str = "test_pairs") -> str:
    """Build the CTEs `rated`, `train` and `requests` (test pairs with ground truth or null)."""
    return f"""{average_ratings_cte(ratings)},
asked AS (SELECT DISTINCT user_id, movie_id FROM {test_pairs} WHERE {HAS_VALID_IDS}),
train AS (FROM rated ANTI JOIN asked USING (user_id, movie_id)),
requests AS (
    SELECT user_id, movie_id, rating FROM asked LEFT JOIN rated USING (user_id, movie_id)
)"""


def latest(ratings: str) -> str:
    """Build a query that selects the latest valid row for each user-movie pair."""
    return f"""
SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
FROM {ratings} WHERE {IS_VALID_RATING}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""


RATINGS_WITH_UPDATES = "(FROM ratings UNION ALL FROM rating_updates)"

VALID_RATINGS = f"FROM ratings WHERE {IS_VALID_RATING}"

HOLDOUT_SPLIT = f"""
WITH {holdout_ctes()}
SELECT *, 'train' AS side FROM train
UNION ALL SELECT *, 'truth' FROM rated SEMI JOIN asked USING (user_id, movie_id)
"""

HOLDOUT_COVERAGE = f"""
WITH {holdout_ctes()},
classed AS (
    SELECT user_id, movie_id, user_id IN (SELECT user_id FROM train) AS user_known,
           movie_id IN (SELECT movie_id FROM train) AS movie_known, rating IS NOT NULL AS has_truth
    FROM requests
),
cases AS (
    SELECT i & 1 > 0 AS user_known, i & 2 > 0 AS movie_known, i & 4 > 0 AS has_truth
    FROM range(8) t(i)
)
SELECT user_known, movie_known, has_truth, count(user_id) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM cases LEFT JOIN classed USING (user_known, movie_known, has_truth) GROUP BY ALL
"""

DISTINCT_ENTITIES = f"""
SELECT 'user' AS kind, user_id AS id FROM ratings WHERE {IS_VALID_RATING}
UNION SELECT 'movie', movie_id FROM ratings WHERE {IS_VALID_RATING}
UNION SELECT 'test_movie', movie_id FROM test_pairs WHERE {HAS_VALID_IDS}
"""

NEW_UPDATE_ROWS = """
SELECT d.* FROM rating_updates d ANTI JOIN ratings r
ON d.user_id IS NOT DISTINCT FROM r.user_id AND d.movie_id IS NOT DISTINCT FROM r.movie_id
AND d.rating IS NOT DISTINCT FROM r.rating AND d.rated_at IS NOT DISTINCT FROM r.rated_at
"""

UPSERTED_RATINGS = f"""
SELECT user_id, movie_id, a.rating, a.rated_at,
       CASE WHEN b.rating IS NULL THEN 'inserted'
            WHEN a.rating <> b.rating OR a.rated_at IS DISTINCT FROM b.rated_at THEN 'updated'
            ELSE 'kept' END AS action
FROM ({latest(RATINGS_WITH_UPDATES)}) a LEFT JOIN ({latest("ratings")}) b USING (user_id, movie_id)
"""

INTERACTIONS_WITH_GENDER = f"""
SELECT user_id, movie_id, gender FROM ratings JOIN user_profiles USING (user_id) WHERE {HAS_VALID_IDS}
"""

MOVIE_VECTORS = f"""
WITH {holdout_ctes()}
SELECT movie_id, piece, list(user_id ORDER BY user_id) AS user_ids,
       list(rating ORDER BY user_id) AS user_ratings, size
FROM (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size,
           ((row_number() OVER (PARTITION BY movie_id ORDER BY user_id) - 1) // 1000)::INT AS piece
    FROM train
)
GROUP BY movie_id, piece, size
"""

USER_HISTORIES = f"""
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*)::INT AS size,
       count(DISTINCT movie_id)::INT AS n_movies
FROM ratings ANTI JOIN test_pairs USING (user_id, movie_id) WHERE {IS_VALID_RATING} GROUP BY user_id
"""
