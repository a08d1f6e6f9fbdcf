"""Explicit schemas for the input tables and the store."""

RESPONSE_SCHEMA = "seq bigint, appid bigint, fetched_at timestamp, landed_at timestamp, status int, body string"
LANDED_RESPONSE_SCHEMA = (
    f"origin string, entry_id bigint, {RESPONSE_SCHEMA}, landing_date date"
)
REJECT_SCHEMA = f"origin string, {RESPONSE_SCHEMA}, reason string, fetch_date date"

GAME_SCHEMA = (
    "game_id bigint, game_name string, developer string, publisher string, "
    "release_date date, price decimal(6,2)"
)
GENRE_SCHEMA = "genre_id bigint, game_id bigint, genre string"
SAMPLE_SCHEMA = "game_id bigint, sample_date date, sample_hour int, player_count int"

TRACKED_APP_SCHEMA = "entry_id bigint, appid bigint, description string"
LIST_FILE_SCHEMA = "file_id bigint, csv_text string"
SELECTION_SCHEMA = (
    "selection_id bigint, picked_names array<string>, picked_genres array<string>"
)

GAME_ATTRIBUTES = ("game_name", "developer", "publisher", "release_date", "price")

# Unique key of the samples table: the store holds at most one sample per game and hour.
SAMPLE_KEY = ("game_id", "sample_date", "sample_hour")

# Values of the ``origin`` column, one for each source service.
DETAILS_ORIGIN = "details"
COUNTS_ORIGIN = "counts"
