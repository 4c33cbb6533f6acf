"""DuckDB SQL equivalents of the `neighbors` queries, using a ratings self-join on user ID."""

from reelmine.queries.baseline_sql import (
    MEANS_CTES,
    MSE,
    clamp_rating_sql,
    baseline_prediction_sql,
)
from reelmine.queries.loading_sql import PARSED_RATINGS, PARSED_TEST_PAIRS
from reelmine.queries.ratings_sql import (
    RATINGS_WITH_UPDATES,
    average_ratings_cte,
    holdout_ctes,
    latest,
)


def _correlations_sql(ratings: str) -> str:
    """Build a Pearson similarity subquery (movie_id, neighbor_id, n_common, sim) in both directions."""
    return f"""(
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
           if(min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating),
              round(corr(a.rating, b.rating), 9), 0) AS sim
    FROM {ratings} a JOIN {ratings} b USING (user_id) WHERE a.movie_id <> b.movie_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)"""


def _ranked_neighbors_ctes(
    similarity_filter: str = "sim > 0.85", pairs: str = "requests"
) -> str:
    """Build `MEANS_CTES` and the CTE `ranked`: all neighbors per user-movie pair, with residuals."""
    return f"""{MEANS_CTES},
links AS (FROM {_correlations_sql("train")} WHERE {similarity_filter}),
history AS (
    SELECT user_id, movie_id AS neighbor_id, rating AS neighbor_rating, rating - base AS residual
    FROM {baseline_prediction_sql("train")}
),
wanted AS (FROM {pairs}),
candidates AS MATERIALIZED (FROM wanted JOIN history USING (user_id)),
ranked AS (
    SELECT user_id, movie_id, neighbor_id, sim, neighbor_rating, residual, row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY sim DESC, neighbor_id)::INT AS rank
    FROM candidates JOIN links USING (movie_id, neighbor_id)
)"""


def _predictions_sql(neighbor_filter: str = "rank <= 10") -> str:
    return f"""(
    SELECT * EXCLUDE (prediction, n), {clamp_rating_sql("base + coalesce(shift, 0)")} AS prediction,
           coalesce(n, 0)::INT AS n_neighbors
    FROM {baseline_prediction_sql("wanted")} LEFT JOIN (
        SELECT user_id, movie_id, sum(sim * residual) / sum(sim) AS shift, count(*) AS n
        FROM ranked WHERE {neighbor_filter} GROUP BY 1, 2
    ) USING (user_id, movie_id)
)"""


PREDICTIONS_FROM_FILES = f"""
WITH {holdout_ctes(f"({PARSED_RATINGS})", f"({PARSED_TEST_PAIRS})")}, {_ranked_neighbors_ctes()}
SELECT user_id, movie_id, prediction, n_neighbors, rating FROM {_predictions_sql()}
"""

ITEM_CF_PREDICTIONS = f"""
WITH {holdout_ctes()}, {_ranked_neighbors_ctes()}
SELECT user_id, movie_id, prediction, n_neighbors, rating FROM {_predictions_sql()}
"""

MOVIE_SIMILARITY = f"WITH {holdout_ctes()} FROM {_correlations_sql('train')} WHERE movie_id < neighbor_id"

SIMILAR_MOVIES = f"""
WITH {holdout_ctes()} SELECT movie_id, neighbor_id, sim FROM {_correlations_sql("train")} WHERE sim > 0.85
"""

LINK_EVIDENCE = f"""
WITH {holdout_ctes()},
aligned AS MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS neighbor_id, user_id, a.rating, b.rating AS neighbor_rating
    FROM train a JOIN train b USING (user_id) WHERE a.movie_id < b.movie_id
)
FROM aligned SEMI JOIN ({SIMILAR_MOVIES}) USING (movie_id, neighbor_id)
"""

LINK_COSINES = f"""
WITH {holdout_ctes()},
lengths AS (SELECT movie_id AS id, sqrt(sum(rating * rating)) AS length FROM train GROUP BY 1)
SELECT movie_id, neighbor_id, sim,
       round(sum(rating * neighbor_rating) / min(a.length * b.length), 9) AS cosine
FROM ({SIMILAR_MOVIES}) JOIN ({LINK_EVIDENCE}) USING (movie_id, neighbor_id)
JOIN lengths a ON a.id = movie_id JOIN lengths b ON b.id = neighbor_id GROUP BY 1, 2, 3
"""

ALL_COSINES = f"""
WITH {average_ratings_cte()},
scaled AS (
    SELECT *, sqrt(sum(rating * rating) OVER movie) AS length, count(*) OVER movie AS n_raters
    FROM rated WINDOW movie AS (PARTITION BY movie_id)
)
SELECT a.movie_id, b.movie_id AS neighbor_id, least(a.n_raters, b.n_raters) AS min_raters,
       coalesce(round(sum(a.rating * b.rating) / nullif(min(a.length * b.length), 0), 9), 0)
           AS cosine,
       count(*) AS n_common
FROM scaled a JOIN scaled b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2, 3
"""

COSINE_NEIGHBORS = f"""
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, neighbor_id)::INT AS rank,
       neighbor_id, cosine, n_common
FROM ({ALL_COSINES}) QUALIFY rank <= 10
"""

TOP_NEIGHBORS = f"""
WITH {holdout_ctes()}, {_ranked_neighbors_ctes()}
SELECT user_id, movie_id, rank, neighbor_id, sim, neighbor_rating FROM ranked WHERE rank <= 10
"""

ITEM_CF_ACCURACY = f"""
WITH {holdout_ctes()}, {_ranked_neighbors_ctes()},
scored AS (
    SELECT *, least(floor(round(abs(rating - prediction), 9)), 4) AS bucket
    FROM {_predictions_sql()} WHERE rating - prediction IS NOT NULL
)
SELECT bucket::INT AS bucket, count(rating) AS n, (SELECT {MSE} FROM scored) AS mse,
       (SELECT sqrt({MSE}) FROM scored) AS rmse
FROM range(5) t(bucket) LEFT JOIN scored USING (bucket) GROUP BY 1
"""

_RECOMMENDATION_CANDIDATES = """(
    SELECT DISTINCT user_id, movie_id
    FROM history JOIN links USING (neighbor_id) ANTI JOIN train USING (user_id, movie_id)
)"""

TOP_RECOMMENDATIONS = f"""
WITH {average_ratings_cte()}, train AS (FROM rated),
{_ranked_neighbors_ctes("sim > 0.85 AND n_common >= 30", _RECOMMENDATION_CANDIDATES)}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank,
       movie_id, prediction
FROM (SELECT user_id, movie_id, round(prediction, 9) AS prediction FROM {_predictions_sql()})
QUALIFY rank <= 5
"""


def _parameter_score_sql(k: int, min_sim_pct: int) -> str:
    return f"""
SELECT {k} AS k, {min_sim_pct} AS min_sim_pct, count(*) AS n,
       count(*) FILTER (n_neighbors > 0) AS n_with_neighbors, sqrt({MSE}) AS rmse
FROM {_predictions_sql(f"rank <= {k} AND sim > {min_sim_pct / 100}")} WHERE rating IS NOT NULL
"""


PARAMETER_SWEEP = f"""
WITH {holdout_ctes()}, {_ranked_neighbors_ctes("sim > 0.5")}
{" UNION ALL ".join(_parameter_score_sql(k, pct) for k in (2, 10, 20) for pct in (50, 70, 85))}
"""


def _fold_score_sql(fold: int) -> str:
    test_pairs = (
        f"(FROM rated WHERE ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 = {fold})"
    )
    return f"""(
WITH {holdout_ctes("ratings", test_pairs)}, {_ranked_neighbors_ctes()}
SELECT {fold} AS fold, count(*) AS n, sqrt({MSE}) AS rmse_cf,
       sqrt(avg((rating - {clamp_rating_sql("base")}) ^ 2)) AS rmse_base
FROM {_predictions_sql()} HAVING count(*) > 0
)"""


CROSS_VALIDATION = " UNION ALL ".join(map(_fold_score_sql, range(5)))

LINK_CHANGES = f"""
WITH earlier AS ({latest("ratings")}), later AS ({latest(RATINGS_WITH_UPDATES)})
SELECT movie_id, neighbor_id, a.sim AS sim_before, b.sim AS sim_after,
       CASE WHEN a.sim IS NULL THEN 'added' WHEN b.sim IS NULL THEN 'dropped' ELSE 'kept' END
           AS status
FROM (FROM {_correlations_sql("earlier")} WHERE sim > 0.85) a
FULL JOIN (FROM {_correlations_sql("later")} WHERE sim > 0.85) b USING (movie_id, neighbor_id)
"""
