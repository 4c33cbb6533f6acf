"""DuckDB batch SQL that reproduces the final results of the `streams` queries."""

from reelmine.queries.baseline_sql import (
    BIASES_FROM_MEANS,
    ERROR_BUCKETS,
    MEANS_CTES,
    MSE,
    baseline_prediction_sql,
)
from reelmine.queries.clustering_sql import CENTROID, GRID_CELL, SPECIMEN_POINTS_CTES
from reelmine.queries.itemsets_sql import BUNDLE_MEMBERS_CTE
from reelmine.queries.loading_sql import CLASSIFIED_RATING_LINES
from reelmine.queries.neighbors_sql import ITEM_CF_PREDICTIONS
from reelmine.queries.ratings_sql import (
    HAS_VALID_IDS,
    UTC_TIME,
    IS_VALID_RATING,
    average_ratings_cte,
    latest,
)

LINES_PER_FILE = f"""
SELECT file_name, count(*) FILTER (is_header) AS n_header,
       count(*) FILTER (is_accepted) AS n_accepted,
       count(*) FILTER (NOT is_header AND NOT is_accepted) AS n_rejected,
       coalesce(sum(rating) FILTER (is_accepted), 0) AS rating_sum
FROM ({CLASSIFIED_RATING_LINES}) GROUP BY file_name
"""

LATEST_RATINGS = latest("ratings")

BIASES_FROM_ALL_ROWS = f"WITH train AS (FROM ratings WHERE {IS_VALID_RATING}), {MEANS_CTES} {BIASES_FROM_MEANS}"

BUNDLES_REACHING_SUPPORT = f"""
WITH {BUNDLE_MEMBERS_CTE},
firsts AS (
    SELECT user_id, movie_id, min(rated_at) AS rated_at
    FROM ratings WHERE {HAS_VALID_IDS} AND rated_at IS NOT NULL GROUP BY 1, 2
),
completions AS (
    SELECT bundle_id, max(rated_at) AS completed_at FROM members JOIN firsts USING (movie_id)
    GROUP BY bundle_id, size, user_id HAVING count(*) = size
)
SELECT bundle_id, count(*) AS support, list(completed_at ORDER BY completed_at)[5] AS reached_at
FROM completions GROUP BY bundle_id HAVING count(*) >= 5
"""

MONTHLY_FREQUENT_MOVIES = f"""
WITH dated AS (
    SELECT DISTINCT strftime({UTC_TIME}, '%Y-%m') AS month, user_id, movie_id
    FROM ratings WHERE {HAS_VALID_IDS} AND rated_at IS NOT NULL
)
SELECT month, movie_id, count(*) AS support, n_users
FROM dated
JOIN (SELECT month, count(DISTINCT user_id) AS n_users FROM dated GROUP BY month) USING (month)
GROUP BY month, movie_id, n_users HAVING count(*) * 50 >= n_users
"""

SERVED_PREDICTIONS = f"""
SELECT user_id, movie_id, prediction, count(*) AS n_requests
FROM ({ITEM_CF_PREDICTIONS}) JOIN test_pairs USING (user_id, movie_id) GROUP BY ALL
"""

DAILY_ERRORS = f"""
WITH {average_ratings_cte()}, train AS (FROM rated), {MEANS_CTES},
arrived AS (
    FROM rating_updates ANTI JOIN train USING (user_id, movie_id)
    WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL
)
SELECT {UTC_TIME}::DATE AS day, count(*) AS n,
       count(*) FILTER (user_mean IS NULL OR movie_mean IS NULL) AS n_cold,
       sqrt({MSE}) AS rmse, {ERROR_BUCKETS}
FROM {baseline_prediction_sql("arrived")} GROUP BY 1
"""

GRID_SUMMARIES = f"""
WITH {SPECIMEN_POINTS_CTES}
SELECT {GRID_CELL}, min(point_id) AS cluster_id, count(*) AS n, {CENTROID} FROM points GROUP BY ALL
"""
