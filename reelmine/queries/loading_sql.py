"""DuckDB SQL equivalents of the `loading` queries, also reused by other SQL modules."""


def _trim_field_sql(position: int) -> str:
    return f"trim(f[{position}], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _id(position: int) -> str:
    field_sql = _trim_field_sql(position)
    return f"if(regexp_full_match({field_sql}, '[+-]?[0-9]+'), try_cast({field_sql} AS BIGINT), NULL)"


def _parse_number_sql(position: int) -> str:
    field_sql = _trim_field_sql(position)
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({field_sql}, '{pattern}'), try_cast({field_sql} AS DOUBLE), NULL)"


def _fields(table: str, separator: str) -> str:
    return f"(SELECT *, string_split(line, '{separator}') AS f FROM {table})"


PARSED_INTERACTIONS = f"""
SELECT {_id(1)} AS user_id, {_id(2)} AS movie_id FROM {_fields("rating_dat_lines", "::")}
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""

PARSED_USERS = f"""
SELECT {_id(1)} AS user_id, f[2] AS gender FROM {_fields("user_dat_lines", "::")}
WHERE user_id IS NOT NULL AND len(f) >= 2
"""

CLASSIFIED_RATING_LINES = f"""
SELECT file_name, f[1] = 'userId' AS is_header,
       {_id(1)} AS user_id, {_id(2)} AS movie_id, {_parse_number_sql(3)} AS rating,
       coalesce(user_id <> -1 AND movie_id <> -1 AND isfinite(rating), false) AS is_accepted
FROM {_fields("rating_csv_lines", ",")}
"""

PARSED_RATINGS = f"""
SELECT user_id, movie_id, rating FROM ({CLASSIFIED_RATING_LINES}) WHERE is_accepted
"""

PARSED_TEST_PAIRS = f"""
SELECT user_id, movie_id, count(*) AS n_lines
FROM (SELECT {_id(1)} AS user_id, {_id(2)} AS movie_id FROM {_fields("test_csv_lines", ",")})
WHERE user_id <> -1 AND movie_id <> -1 GROUP BY ALL
"""

PARSED_POINTS = f"""
SELECT row_number() OVER (ORDER BY line_id) - 1 AS point_id, x0, x1, x2, x3, label
FROM (
    SELECT line_id, {_parse_number_sql(1)} AS x0, {_parse_number_sql(2)} AS x1, {_parse_number_sql(3)} AS x2, {_parse_number_sql(4)} AS x3,
           {_trim_field_sql(5)} AS label
    FROM {_fields("specimen_lines", ",")}
)
WHERE isfinite(x0) AND isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND label IS NOT NULL
"""
