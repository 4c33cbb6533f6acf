"""Shared column names, constants and table schemas."""

USER_MOVIE_KEYS = ["user_id", "movie_id"]
MOVIE_NEIGHBOR_KEYS = ["movie_id", "neighbor_id"]
# Sentinel ID written by upstream loaders when a header line is parsed as data.
PLACEHOLDER_ID = -1
# Predictions are clamped to this rating range.
MIN_RATING = 0.0
MAX_RATING = 5.0
# Dimensions of specimen feature vectors and embeddings.
POINT_DIMS = 4
EMBEDDING_DIMS = 64

RATING_LOG_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
ARCHIVED_LINES_SCHEMA = "line_id bigint, file_name string, line string"
SPECIMENS_SCHEMA = (
    "point_id bigint, site_id bigint, features array<double>, label string"
)

TABLE_SCHEMAS = {
    "ratings": RATING_LOG_SCHEMA,
    "rating_updates": RATING_LOG_SCHEMA,
    "test_pairs": "user_id bigint, movie_id bigint",
    "user_profiles": "user_id bigint, gender string",
    "movie_bundles": "bundle_id bigint, movie_id bigint",
    "specimens": SPECIMENS_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>",
    "rating_dat_lines": ARCHIVED_LINES_SCHEMA,
    "user_dat_lines": ARCHIVED_LINES_SCHEMA,
    "rating_csv_lines": ARCHIVED_LINES_SCHEMA,
    "test_csv_lines": ARCHIVED_LINES_SCHEMA,
    "specimen_lines": ARCHIVED_LINES_SCHEMA,
}
