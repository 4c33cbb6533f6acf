"""A small synthetic dataset with edge-case rows and a hot key."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from reelmine.schemas import TABLE_SCHEMAS
from tests.support import to_arrow_table

MAX_ID = 2**63 - 1
USER_IDS = [*range(60), -7, 2**40, MAX_ID]
POPULAR_MOVIE_IDS = [110, 9, 20, 2**35, -5, MAX_ID]
COHORT_MOVIE_IDS = list(range(1000, 1032))
_START_TIME = datetime(2022, 12, 31, 20, tzinfo=timezone.utc)
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -1.0, 0.0, 0.0, 10.0]
_LABELS = ["a", "a", "b", "b", "B", " b", "", "é", "𝔞", "ﬁ"]

# Synthetic, deliberately malformed lines; {0} is the separator.
_MALFORMED_LINES = [
    "",
    "5",
    "5{0}",
    "{0}9{0}4",
    "5;9;4",
    " 007 {0}\t+9 {0} 35e-1\r",
    "8{0}20\r",
    "u7{0}9{0}4",
    "7.5{0}9{0}4",
    "٣{0}9{0}4",
    "9223372036854775808{0}9{0}4",
    "-1{0}9{0}4",
    "6{0}110{0}NaN",
    "6{0}20{0}1e999",
    "6{0}9{0}4d",
    "11{0}9{0}.5{0}x{0}y",
    "userId{0}movieId{0}rating",
    " userId{0}movieId",
]


def _generate_ratings(
    rng: random.Random, users: list[int], club: list[int]
) -> list[tuple]:
    pairs = [(user, POPULAR_MOVIE_IDS[0]) for user in users]
    pairs += [
        (user, movie)
        for user in users
        for movie in POPULAR_MOVIE_IDS[1:]
        if rng.random() < 0.6
    ]
    pairs += [(rng.choice(users), rng.randrange(200, 900)) for _ in range(100)]
    pairs += [
        (user, movie)
        for user in club
        for movie in COHORT_MOVIE_IDS
        if rng.random() < 0.97
    ]
    pairs += [(None, 9), (3, None), (-1, -1), (None, None), *rng.sample(pairs, 30)]

    def make_row(user: int | None, movie: int | None) -> tuple:
        rating = 1 + (user or 0) % 7 / 2 + rng.choice([0, 0, 0.5, 1])
        rated_at = _START_TIME + timedelta(hours=rng.randrange(0, 2400, 5))
        is_edge_case = rng.random() < 0.02
        has_null_timestamp = rng.random() < 0.05
        rating = rng.choice(_EDGE_CASE_RATINGS) if is_edge_case else rating
        return user, movie, rating, None if has_null_timestamp else rated_at

    rows = [make_row(*pair) for pair in pairs]
    return rows + [rows[0]] * (len(rows) // 2)


def _generate_specimens(rng: random.Random, n: int) -> list[tuple]:
    points = [
        [rng.randrange(-4, 5) / 8 + i % 2 * 3 for _ in range(4)] for i in range(n)
    ]
    points += [points[0]] * 30
    points += [
        None,
        [],
        [1.0] * 3,
        [1.0] * 5,
        *([1.0, 2.0, 3.0, x] for x in _EDGE_CASE_RATINGS[:3]),
    ]
    rng.shuffle(points)
    sites = [1, 1, 1, 1, 1, 1, 1, 2, 3, -4, 2**40, None]
    rows = [
        (7 * i - 20, rng.choice(sites), point, rng.choice([*_LABELS, None]))
        for i, point in enumerate(points)
    ]
    return [*rows, (2**50, 99, [9.0] * 4, None)]


def _generate_raw_lines(
    rng: random.Random, records: list[tuple], separator: str
) -> list[tuple]:
    lines = [separator.join(map(str, record)) for record in records]
    lines += [line.format(separator) for line in _MALFORMED_LINES]
    rng.shuffle(lines)
    return [
        (3 * i, f"file-{3 * i // len(lines)}", line) for i, line in enumerate(lines)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    single_rating_users = list(range(500, 900))
    ratings = _generate_ratings(rng, USER_IDS, club=[0, 3, 6, 9]) + [
        (user, 110, 3.0, _START_TIME) for user in single_rating_users
    ]
    rating_updates = _generate_ratings(
        rng, [*USER_IDS[:20], *range(100, 130)], club=[12]
    ) + rng.sample(ratings, 30)
    test_pairs = [row[:2] for row in rng.sample(ratings[1:450], 60)]
    test_pairs += [(4, 5), (999, 9), (998, 997), (None, 9), (-1, -1), *test_pairs[:5]]
    profiles = [
        (user, "M" if user % 3 else "F")
        for user in [*USER_IDS[:-3], *single_rating_users]
    ]
    profiles += [
        (1, "F"),
        (1, "M"),
        (2, "m"),
        (4, "F "),
        (5, None),
        (None, "M"),
        (-7, ""),
    ]
    bundles = [
        (1, 110),
        (2, 9),
        (2, 110),
        (2, 9),
        (3, 110),
        (3, 9),
        (3, None),
        (4, None),
    ]
    bundles += [(5, 110), (5, 31337), *((6, movie) for movie in POPULAR_MOVIE_IDS[:4])]
    bundles += [(7, movie) for movie in COHORT_MOVIE_IDS[:12]]
    points = [
        (*point, label) for _, _, point, label in _generate_specimens(rng, 70) if point
    ]
    return {
        "ratings": ratings,
        "rating_updates": rating_updates,
        "test_pairs": test_pairs,
        "user_profiles": profiles,
        "movie_bundles": bundles,
        "specimens": _generate_specimens(rng, 120),
        "embeddings": [],
        "rating_dat_lines": _generate_raw_lines(
            rng, [row[:3] for row in ratings], "::"
        ),
        "user_dat_lines": _generate_raw_lines(rng, [*profiles, (7, "M\r")], "::"),
        "rating_csv_lines": _generate_raw_lines(rng, [row[:3] for row in ratings], ","),
        "test_csv_lines": _generate_raw_lines(rng, test_pairs, ","),
        "specimen_lines": _generate_raw_lines(rng, points, ","),
    }


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table as Parquet; those missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return output_dir
