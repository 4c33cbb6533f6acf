"""DuckDB reference queries for `clustering`. They compare all pairs, so suit only small data."""

from reelmine.queries.loading_sql import PARSED_POINTS


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(i=i, position=i + 1) for i in range(4))


def _sq_dist_sql(left: str, right: str) -> str:
    """Build a rounded squared distance expression from two templates with axis placeholder `{i}`."""
    diff = f"({left} - {right})"
    return f"round({_format_per_axis(f'{diff} * {diff}', ' + ')}, 9)"


SPECIMEN_POINTS_CTES = f"""
points AS (
    SELECT point_id, site_id, label, {_format_per_axis("features[{position}] AS x{i}")}
    FROM specimens WHERE len(features) = 4 AND {_format_per_axis("isfinite(x{i})", " AND ")}
),
sited AS (FROM points WHERE site_id IS NOT NULL)"""

CENTROID = _format_per_axis("avg(x{i}) AS c{i}")
GRID_CELL = _format_per_axis("floor(x{i} * 2)::BIGINT AS g{i}")
_POINT_DISTANCE = _sq_dist_sql("p.x{i}", "q.x{i}")


def _agglomeration_ctes(members_query: str, k: int) -> str:
    """Build CTEs that cluster (part, leaf, x0 ... x3) rows within each `part`, one merge per step.

    `states` holds each step's clusters and their `leaves`; `final` maps leaves to final clusters.
    """
    return f"""
members AS ({members_query}),
states AS (
    SELECT part, 0::BIGINT AS step, count(*) OVER (PARTITION BY part) AS remaining, leaf AS id,
           count(*) AS n, {_format_per_axis("sum(x{i}) AS s{i}")}, [leaf] AS leaves,
           NULL::BIGINT AS absorbed, NULL::DOUBLE AS sq_dist
    FROM members GROUP BY part, leaf
    UNION ALL
    SELECT part, step + 1, remaining - 1, if(id = best.b, best.a, id),
           sum(n)::BIGINT, {_format_per_axis("sum(s{i})")}, flatten(list(leaves)),
           max(id) FILTER (id = best.b), max(best.d)
    FROM states JOIN (
        SELECT part,
               min({{d: {_sq_dist_sql("p.s{i} / p.n", "q.s{i} / q.n")}, a: p.id, b: q.id}}) AS best
        FROM states p JOIN states q USING (part) WHERE p.id < q.id GROUP BY part
    ) USING (part)
    WHERE remaining > {k} GROUP BY 1, 2, 3, 4
),
final AS (
    SELECT part, id AS cluster_id, n AS cluster_size, unnest(leaves) AS leaf
    FROM states WHERE remaining <= {k}
)"""


def _label_summary_sql(members_table: str, cluster_key: str) -> str:
    return f"""(
    SELECT {cluster_key}, sum(n)::BIGINT AS n_labelled, (sum(n) - max(n))::BIGINT AS n_wrong,
           first(label ORDER BY n DESC, label) AS majority_label
    FROM (SELECT {cluster_key}, label, count(*) AS n FROM {members_table} GROUP BY ALL)
    WHERE label IS NOT NULL GROUP BY {cluster_key}
)"""


_FILE_POINTS = f"SELECT 0 AS part, point_id AS leaf, * FROM ({PARSED_POINTS})"

CLUSTERED_FILE_POINTS = f"""
WITH RECURSIVE {_agglomeration_ctes(_FILE_POINTS, 3)},
assigned AS (FROM members JOIN final USING (part, leaf))
SELECT point_id, label, cluster_id, cluster_size, majority_label AS cluster_label,
       label <> majority_label AS misassigned
FROM assigned JOIN {_label_summary_sql("assigned", "cluster_id")} USING (cluster_id)
"""

MERGE_TREE = f"""
WITH RECURSIVE {_agglomeration_ctes(_FILE_POINTS, 1)}
SELECT step, id AS a, absorbed AS b, sq_dist, n FROM states WHERE absorbed IS NOT NULL
"""

CLUSTER_COUNT_SWEEP = f"""
WITH RECURSIVE {_agglomeration_ctes(_FILE_POINTS, 1)},
cuts AS (
    SELECT k::INT AS k, id, n, {_format_per_axis("s{i} / n AS c{i}")}, unnest(leaves) AS leaf
    FROM range(1, 11) t(k) JOIN states ON remaining = least(k, step + remaining)
),
assigned AS (FROM cuts JOIN members USING (leaf)),
spreads AS (
    SELECT k, id, count(*) AS n, sum({_format_per_axis("(x{i} - c{i}) ^ 2", " + ")}) AS sse
    FROM assigned GROUP BY k, id
)
SELECT k, count(*)::INT AS n_clusters, max(n) AS largest, sum(n_wrong)::BIGINT AS n_wrong,
       round(sum(sse), 9) AS sse
FROM spreads JOIN {_label_summary_sql("assigned", "k, id")} USING (k, id) GROUP BY k
"""

NEAREST_CENTROID_LABEL_COUNTS = f"""
WITH RECURSIVE {SPECIMEN_POINTS_CTES}, {_agglomeration_ctes(_FILE_POINTS, 3)},
assigned AS (
    SELECT label, first(id ORDER BY {_sq_dist_sql("x{i}", "s{i} / n")}, id) AS cluster_id
    FROM points JOIN states ON remaining <= 3 WHERE label IS NOT NULL GROUP BY point_id, label
)
SELECT cluster_id, label, count(*) AS n FROM assigned GROUP BY ALL
"""

SITE_DISTANCES = f"""
WITH {SPECIMEN_POINTS_CTES}
SELECT p.point_id AS a, q.point_id AS b, site_id, {_POINT_DISTANCE} AS sq_dist
FROM sited p JOIN sited q USING (site_id) WHERE p.point_id < q.point_id
"""

CLOSEST_PAIRS = f"""
WITH {SPECIMEN_POINTS_CTES},
pairs AS NOT MATERIALIZED (
    SELECT p.point_id AS a, q.point_id AS b, {_POINT_DISTANCE} AS sq_dist
    FROM points p JOIN points q ON p.point_id < q.point_id
)
(SELECT 'any' AS scope, * FROM pairs ORDER BY sq_dist, a, b LIMIT 1)
UNION ALL (SELECT 'apart', * FROM pairs WHERE sq_dist > 0 ORDER BY sq_dist, a, b LIMIT 1)
"""


def _nearest_neighbor_ctes(points_table: str) -> str:
    return f"""
nearest AS (
    SELECT p.point_id, unnest(min({{sq_dist: {_POINT_DISTANCE}, neighbor_id: q.point_id}}))
    FROM {points_table} p JOIN {points_table} q ON p.point_id <> q.point_id GROUP BY p.point_id
),
neighbors AS (
    SELECT p.point_id, p.neighbor_id, p.sq_dist, q.neighbor_id = p.point_id AS mutual
    FROM nearest p JOIN nearest q ON q.point_id = p.neighbor_id
)"""


NEAREST_POINTS = (
    f"WITH {SPECIMEN_POINTS_CTES}, {_nearest_neighbor_ctes('points')} FROM neighbors"
)

SITE_PROFILES = f"""
WITH {SPECIMEN_POINTS_CTES}
SELECT site_id, row_number() OVER (ORDER BY site_id) AS cluster_no, n, c0, c1, c2, c3,
       coalesce(s.n_labelled, 0) AS n_labelled, majority_label, coalesce(s.n_wrong, 0) AS n_wrong,
       coalesce(sum(s.n_wrong) OVER (), 0)::BIGINT AS total_wrong
FROM (SELECT site_id, count(*) AS n, {CENTROID} FROM sited GROUP BY site_id)
LEFT JOIN {_label_summary_sql("sited", "site_id")} s USING (site_id)
"""

SITE_LABEL_COUNTS = f"""
WITH {SPECIMEN_POINTS_CTES}
SELECT site_id AS cluster_id, label, count(*) AS n FROM sited WHERE label IS NOT NULL GROUP BY ALL
"""

SITE_REPORT_LINES = f"""
WITH {SPECIMEN_POINTS_CTES}, sites AS {_label_summary_sql("sited", "site_id")},
lines AS (
    SELECT site_id, 1 AS section, label, point_id,
           '[' || concat_ws(', ', x0, x1, x2, x3, label) || ']' AS line
    FROM sited WHERE label IS NOT NULL
    UNION ALL SELECT site_id, 0, '', 0, 'Cluster: ' || majority_label FROM sites
    UNION ALL SELECT site_id, 2, '', 0, 'Number of points in this cluster:' || n_labelled FROM sites
    UNION ALL SELECT site_id, 3, '', 0, '' FROM sites
    UNION ALL
    SELECT NULL, 0, '', 0, 'Number of points wrongly assigned:' || coalesce(sum(n_wrong), 0)
    FROM sites
)
SELECT row_number() OVER (ORDER BY site_id NULLS LAST, section, label, point_id) AS line_no, line
FROM lines
"""

MUTUALLY_MERGED_SITES = f"""
WITH {SPECIMEN_POINTS_CTES},
sites AS (SELECT site_id AS point_id, {_format_per_axis("avg(x{i}) AS x{i}")} FROM sited GROUP BY 1),
{_nearest_neighbor_ctes("sites")}
SELECT min(site_id) AS cluster_id, nullif(max(site_id), min(site_id)) AS absorbed_id,
       count(*) AS n, {CENTROID}
FROM sited JOIN neighbors ON neighbors.point_id = site_id
GROUP BY if(mutual, least(site_id, neighbor_id), site_id)
"""

CLUSTERS_BY_SITE = f"""
WITH RECURSIVE {SPECIMEN_POINTS_CTES},
{_agglomeration_ctes("SELECT site_id AS part, point_id AS leaf, * FROM sited", 3)}
SELECT point_id, site_id, cluster_id, cluster_size FROM members JOIN final USING (part, leaf)
"""

_CELL_POINTS = f"""
SELECT 0 AS part, min(point_id) OVER (PARTITION BY g0, g1, g2, g3) AS leaf, *
FROM (SELECT *, {GRID_CELL} FROM points)
"""

CLUSTERS_FROM_CELLS = f"""
WITH RECURSIVE {SPECIMEN_POINTS_CTES}, {_agglomeration_ctes(_CELL_POINTS, 3)}
SELECT point_id, cluster_id, cluster_size FROM members JOIN final USING (part, leaf)
"""
