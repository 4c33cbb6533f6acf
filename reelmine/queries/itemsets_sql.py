"""DuckDB SQL equivalents of the `itemsets` queries."""

from reelmine.queries.loading_sql import PARSED_INTERACTIONS, PARSED_USERS
from reelmine.queries.ratings_sql import RATINGS_WITH_UPDATES, HAS_VALID_IDS

_VALID_INTERACTIONS = f"(FROM ratings WHERE {HAS_VALID_IDS})"
_ITEMSET_TEXT = "'(' || array_to_string(items, ',') || ')'"


def _cells(
    name: str,
    source: str = _VALID_INTERACTIONS,
    where: str = "true",
    basket: str = "user_id",
    item: str = "movie_id",
) -> str:
    query = f"SELECT DISTINCT {basket} AS basket, {item} AS item FROM {source} WHERE {where}"
    return f"{name} AS ({query})"


def _gender_filter_sql(gender: str, profiles: str = "user_profiles") -> str:
    return f"user_id IN (SELECT user_id FROM {profiles} WHERE gender = '{gender}')"


def _basket_count_sql(basket_items: str) -> str:
    return f"(SELECT count(DISTINCT basket) FROM {basket_items})"


def _percent(basket_items: str, percent: int | str) -> str:
    return f"(({_basket_count_sql(basket_items)} * {percent} + 99) // 100)"


def _frequent_itemsets_cte(
    name: str, basket_items: str, min_support: int | str, where: str = "true"
) -> str:
    """Build the CTE `name` (items, size, support) by recursively intersecting basket ID lists."""
    return f"""
{name}_items AS (
    SELECT item, list(basket) AS baskets FROM {basket_items} GROUP BY item
    HAVING count(*) >= {min_support}
),
{name}_cells AS (FROM {basket_items} SEMI JOIN {name}_items USING (item)),
{name}_pairs AS (
    SELECT a.item AS last, b.item FROM {name}_cells a JOIN {name}_cells b USING (basket)
    WHERE a.item < b.item GROUP BY 1, 2 HAVING count(*) >= {min_support}
),
{name}_grown AS (
    SELECT [item] AS items, baskets FROM {name}_items
    UNION ALL
    SELECT list_append(g.items, i.item), list_intersect(g.baskets, i.baskets)
    FROM {name}_grown g JOIN {name}_pairs p ON p.last = g.items[-1] JOIN {name}_items i USING (item)
    WHERE len(list_intersect(g.baskets, i.baskets)) >= {min_support} AND {where}
),
{name} AS (SELECT items, len(items)::INT AS size, len(baskets) AS support FROM {name}_grown)"""


def _containing_baskets_sql(itemsets: str, basket_items: str) -> str:
    """Build a subquery of (items, basket) pairs where the basket contains the entire itemset."""
    return f"""(
    SELECT items, basket
    FROM (SELECT items, unnest(items) AS item FROM (SELECT DISTINCT items FROM {itemsets}))
    JOIN {basket_items} USING (item) GROUP BY items, basket HAVING count(*) = len(items)
)"""


def _supports(itemsets: str, basket_items: str) -> str:
    return f"(SELECT items, count(*) AS n FROM {_containing_baskets_sql(itemsets, basket_items)} GROUP BY items)"


_ORDERED_ITEMSETS = f"""
SELECT {_ITEMSET_TEXT} AS itemset, size, support,
       row_number() OVER (PARTITION BY size ORDER BY items) AS position
FROM frequent
"""

_MINING_CASES_CTES = f"""
{_cells("men", where=_gender_filter_sql("M"))},
{_cells("women", where=_gender_filter_sql("F"), basket="movie_id", item="user_id")},
{_frequent_itemsets_cte("movie_sets", "men", _percent("men", 5))},
{_frequent_itemsets_cte("user_groups", "women", 25)}"""

_RULES_CTES = f"""
{_cells("cells")}, {_frequent_itemsets_cte("frequent", "cells", _percent("cells", 3))},
rules AS (
    SELECT x.items, consequent, whole.support, whole.support / x.support AS confidence,
           whole.support / x.support / (y.support / {_basket_count_sql("cells")}) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
    JOIN frequent x ON x.items = list_filter(whole.items, lambda i: i <> consequent)
    JOIN frequent y ON y.items = [consequent]
    WHERE whole.support * 5 >= x.support * 3
)"""

BUNDLE_MEMBERS_CTE = """
members AS (
    SELECT *, count(*) OVER (PARTITION BY bundle_id)::INT AS size
    FROM (SELECT DISTINCT bundle_id, movie_id FROM movie_bundles WHERE movie_id IS NOT NULL)
)"""

_BUNDLE_MATCHES_CTES = f"""{BUNDLE_MEMBERS_CTE},
matches AS (
    SELECT bundle_id, size, user_id FROM members JOIN {_VALID_INTERACTIONS} USING (movie_id)
    GROUP BY bundle_id, size, user_id HAVING count(DISTINCT movie_id) = size
)"""

MOVIE_SETS_FROM_FILES = f"""
WITH RECURSIVE
{_cells("cells", f"({PARSED_INTERACTIONS})", _gender_filter_sql("M", f"({PARSED_USERS})"))},
{_frequent_itemsets_cte("frequent", "cells", _percent("cells", 5))}
{_ORDERED_ITEMSETS}
"""

USER_GROUPS_FROM_FILES = f"""
WITH RECURSIVE parsed AS ({PARSED_INTERACTIONS}),
{_cells("cells", "parsed", _gender_filter_sql("F", f"({PARSED_USERS})"), "movie_id", "user_id")},
{_frequent_itemsets_cte("frequent", "cells", 25)}
{_ORDERED_ITEMSETS}
"""

ITEMSET_REPORT_LINES = f"""
WITH RECURSIVE {_MINING_CASES_CTES}
SELECT case_no, size, count(*) AS n_sets, string_agg({_ITEMSET_TEXT}, ',' ORDER BY items) AS line
FROM (SELECT 1 AS case_no, * FROM movie_sets UNION ALL SELECT 2, * FROM user_groups)
GROUP BY case_no, size
"""

MALE_MOVIE_SETS = f"""
WITH RECURSIVE {_MINING_CASES_CTES} SELECT {_ITEMSET_TEXT} AS itemset, size, support FROM movie_sets
"""

FEMALE_USER_GROUPS = f"""
WITH RECURSIVE {_MINING_CASES_CTES} SELECT {_ITEMSET_TEXT} AS itemset, size, support FROM user_groups
"""

BASKETS_BY_USER = f"""
WITH {_cells("cells", where=_gender_filter_sql("M"))}
SELECT basket AS user_id, list(item ORDER BY item) AS movie_ids, count(*)::INT AS size
FROM cells GROUP BY basket
"""

BASKETS_BY_MOVIE = f"""
WITH {_cells("cells", where=_gender_filter_sql("F"), basket="movie_id", item="user_id")}
SELECT basket AS movie_id, piece, list(item ORDER BY item) AS user_ids, size
FROM (
    SELECT *, count(*) OVER (PARTITION BY basket) AS size,
           ((row_number() OVER (PARTITION BY basket ORDER BY item) - 1) // 1000)::INT AS piece
    FROM cells
)
GROUP BY basket, piece, size
"""

FREQUENT_MOVIES_BY_SEGMENT = f"""
WITH cells AS (
    SELECT DISTINCT gender, user_id, movie_id FROM {_VALID_INTERACTIONS} JOIN user_profiles USING (user_id)
    WHERE gender IN ('M', 'F')
)
SELECT gender, movie_id, count(*) AS support, n_baskets
FROM cells
JOIN (SELECT gender, count(DISTINCT user_id) AS n_baskets FROM cells GROUP BY gender) USING (gender)
GROUP BY gender, movie_id, n_baskets HAVING count(*) * 100 >= n_baskets
"""

CANDIDATE_TRIPLES = f"""
WITH RECURSIVE {_cells("cells")},
{_frequent_itemsets_cte("frequent", "cells", _percent("cells", 1), where="len(g.items) = 1")},
pairs AS (SELECT items AS pair FROM frequent WHERE size = 2),
ends AS (SELECT pair, unnest(pair) AS item FROM pairs),
triples AS (
    SELECT DISTINCT list_sort(list_distinct(a.pair || b.pair)) AS items
    FROM ends a JOIN ends b USING (item) WHERE a.pair <> b.pair
)
SELECT {_ITEMSET_TEXT} AS itemset, count(*)::INT AS n_frequent_pairs
FROM (SELECT items, unnest([items[1:2], items[2:3], [items[1], items[3]]]) AS pair FROM triples)
JOIN pairs USING (pair) GROUP BY items
"""

FREQUENT_MOVIE_SETS = f"""
WITH RECURSIVE {_cells("cells")}, {_frequent_itemsets_cte("frequent", "cells", _percent("cells", 3))}
{_ORDERED_ITEMSETS}
"""


def _chunk_candidates_ctes(number: int) -> str:
    chunk_name = f"chunk{number}"
    total = _basket_count_sql("cells")
    local_min_support = f"(({_percent('cells', 5)} * {_basket_count_sql(chunk_name)} + {total} - 1) // {total})"
    chunk_cte = _cells(chunk_name, where=f"(user_id % 4 + 4) % 4 = {number}")
    return f"{chunk_cte}, {_frequent_itemsets_cte(f'proposed{number}', chunk_name, local_min_support)}"


CHUNK_CANDIDATES = f"""
WITH RECURSIVE {_cells("cells")}, {", ".join(map(_chunk_candidates_ctes, range(4)))},
proposed AS (
    SELECT items, size, count(*)::INT AS n_chunks
    FROM (FROM proposed0 UNION ALL FROM proposed1 UNION ALL FROM proposed2 UNION ALL FROM proposed3)
    GROUP BY items, size
)
SELECT {_ITEMSET_TEXT} AS itemset, size, n_chunks, n AS support, n >= {_percent("cells", 5)} AS frequent
FROM proposed JOIN {_supports("proposed", "cells")} USING (items)
"""

BUNDLE_MATCHES = f"WITH {_BUNDLE_MATCHES_CTES} SELECT bundle_id, user_id FROM matches"

BUNDLE_SUPPORTS = f"""
WITH {_BUNDLE_MATCHES_CTES}
SELECT bundle_id, size, count(*) AS support FROM matches GROUP BY ALL HAVING count(*) >= 5
"""

SUPPORT_SWEEP = f"""
WITH RECURSIVE {_MINING_CASES_CTES},
tried AS (
    SELECT 1 AS case_no, *, {_percent("men", "setting")} AS min_support
    FROM (SELECT size, support, unnest([5, 10, 20]) AS setting FROM movie_sets)
    UNION ALL
    SELECT 2, *, setting
    FROM (SELECT size, support, unnest([25, 30, 35]) AS setting FROM user_groups)
)
SELECT case_no, setting, size, min_support, count(*) AS n_sets
FROM tried WHERE support >= min_support GROUP BY ALL
"""

CLOSED_USER_GROUPS = f"""
WITH RECURSIVE {_cells("cells", basket="movie_id", item="user_id")},
{_frequent_itemsets_cte("frequent", "cells", 25)},
extended AS (
    SELECT list_filter(larger, lambda i: i <> added) AS items, max(support) AS best
    FROM (SELECT items AS larger, support, unnest(items) AS added FROM frequent) GROUP BY 1
)
SELECT {_ITEMSET_TEXT} AS itemset, size, support, best IS NULL AS maximal
FROM frequent LEFT JOIN extended USING (items) WHERE best IS DISTINCT FROM support
"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {_RULES_CTES}
SELECT {_ITEMSET_TEXT} AS antecedent, consequent, support, confidence, lift FROM rules
"""

RULE_RECOMMENDATIONS = f"""
WITH RECURSIVE {_RULES_CTES},
offers AS (
    SELECT basket, consequent AS item, max(confidence) AS confidence
    FROM rules JOIN {_containing_baskets_sql("rules", "cells")} USING (items) GROUP BY 1, 2
)
SELECT basket AS user_id,
       row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, item)::INT AS rank,
       item AS movie_id, confidence
FROM offers ANTI JOIN cells USING (basket, item) QUALIFY rank <= 3
"""


def _support_comparison_ctes(left: str, right: str, percent: int) -> str:
    """Build the CTE `sides` (items, n1, n2, in1, in2) for itemsets frequent in either input."""
    return f"""
{_frequent_itemsets_cte("frequent1", left, _percent(left, percent))},
{_frequent_itemsets_cte("frequent2", right, _percent(right, percent))},
either AS (SELECT items FROM frequent1 UNION SELECT items FROM frequent2),
sides AS (
    SELECT items, coalesce(a.n, 0) AS n1, coalesce(b.n, 0) AS n2,
           items IN (SELECT items FROM frequent1) AS in1,
           items IN (SELECT items FROM frequent2) AS in2
    FROM either LEFT JOIN {_supports("either", left)} a USING (items)
    LEFT JOIN {_supports("either", right)} b USING (items)
)"""


SEGMENT_CONTRAST = f"""
WITH RECURSIVE {_cells("men", where=_gender_filter_sql("M"))}, {_cells("women", where=_gender_filter_sql("F"))},
{_support_comparison_ctes("men", "women", 5)}
SELECT {_ITEMSET_TEXT} AS itemset, n1 AS support_m, n2 AS support_f,
       n1 / nullif({_basket_count_sql("men")}, 0) AS share_m,
       n2 / nullif({_basket_count_sql("women")}, 0) AS share_f,
       CASE WHEN in1 AND in2 THEN 'both' WHEN in1 THEN 'M' ELSE 'F' END AS frequent_in
FROM sides
"""

ITEMSET_CHANGES = f"""
WITH RECURSIVE {_cells("earlier")}, {_cells("later", RATINGS_WITH_UPDATES, HAS_VALID_IDS)},
{_support_comparison_ctes("earlier", "later", 3)}
SELECT {_ITEMSET_TEXT} AS itemset, n1 AS support_before, n2 AS support_after,
       CASE WHEN in1 AND in2 THEN 'kept' WHEN in1 THEN 'dropped' ELSE 'added' END AS status
FROM sides
"""
