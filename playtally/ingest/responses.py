"""Validate and parse responses from both services. Malformed bodies never raise an error.

``validate_*`` keeps every row and adds the parsed fields and a reject ``reason``, which is null for
valid responses. ``get_valid_*`` returns only the valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import catalogue, clock
from playtally.functions.json_values import (
    is_json_integer,
    is_json_true,
    with_parsed_json,
)
from playtally.operators.costly import with_expensive_columns
from playtally.runtime import portioned
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN, GAME_ATTRIBUTES

# Sort columns for request order. ``seq`` breaks ties.
FETCH_ORDER = ("fetched_at", "seq")

MIN_ERROR_STATUS = 400
THROTTLED_STATUS = 429

# JSON path of the player count in a count response.
COUNT_JSON_PATH = "$.response.player_count"

# Fast path: about 90% of count responses have exactly this format. The pattern matches only valid
# JSON with a count that fits in 32 bits, and matching is several times cheaper than parsing.
CANONICAL_COUNT_PATTERN = (
    r'\A\{"response":\{"player_count":(0|[1-9][0-9]{0,8}),"result":1\}\}\z'
)

# The fields of a details response that the store needs.
DETAILS_DATA_SCHEMA = """struct<
    name: string,
    developers: array<string>,
    publishers: array<string>,
    release_date: struct<date: string>,
    price_overview: struct<final: string>,
    genres: array<struct<description: string>>>"""


def fetch_failed() -> Column:
    """Check whether a request received no response or an error status."""
    return F.col("status").isNull() | (F.col("status") >= MIN_ERROR_STATUS)


def union_with_origin(details: DataFrame, counts: DataFrame) -> DataFrame:
    """Union the responses from both services, tagging each row with its ``origin``."""
    return details.withColumn("origin", F.lit(DETAILS_ORIGIN)).unionByName(
        counts.withColumn("origin", F.lit(COUNTS_ORIGIN)), allowMissingColumns=True
    )


def filter_by_origin(responses: DataFrame, origin: str) -> DataFrame:
    """Return the responses from one service, without the ``origin`` column."""
    return responses.where(F.col("origin") == origin).drop("origin")


def build_canonical_body() -> Column:
    """Build the canonical response body from the row's ``player_count``."""
    return F.concat(
        F.lit('{"response":{"player_count":'), "player_count", F.lit(',"result":1}}')
    )


def _transport_reject_reason() -> Column:
    return F.when(fetch_failed(), "fetch_failed").when(
        F.col("json").isNull(), "bad_json"
    )


def validate_counts(responses: DataFrame) -> DataFrame:
    """Add ``player_count`` and ``reason``. A valid count is a signed 32-bit JSON integer."""
    canonical_count = F.coalesce(
        F.regexp_extract("body", CANONICAL_COUNT_PATTERN, 1), F.lit("")
    )
    needs_parsing = ~fetch_failed() & (F.col("plain") == "")
    parsed = with_parsed_json(
        responses.withColumn("plain", canonical_count),
        "json",
        F.when(needs_parsing, F.col("body")),
    )
    value = F.try_variant_get("json", COUNT_JSON_PATH, "variant")
    is_canonical = ~fetch_failed() & (F.col("plain") != "")
    reason = (
        _transport_reject_reason()
        .when(~is_json_integer(value, F.col("body"), COUNT_JSON_PATH), "no_count")
        .when(value.try_cast("int").isNull(), "out_of_range")
    )
    validated = with_expensive_columns(
        parsed,
        player_count=F.when(is_canonical, F.col("plain").cast("int")).otherwise(
            value.try_cast("int")
        ),
        reason=F.when(~is_canonical, reason),
    )
    return validated.drop("plain", "json")


def validate_details(responses: DataFrame) -> DataFrame:
    """Add the normalized game attributes and ``reason``.

    ``genres`` holds the non-null genres, and ``studios`` the non-null developers and publishers.
    Both preserve order and duplicates.
    """

    # Extracting part of a variant copies it, so read each field by its full path.
    def get_app_field(field: str, data_type: str) -> Column:
        path = F.concat(
            F.lit('$["'), F.col("appid").cast("string"), F.lit(f'"].{field}')
        )
        return F.try_variant_get("json", path, data_type)

    parsed = with_parsed_json(responses, "json", F.when(~fetch_failed(), F.col("body")))
    parsed = parsed.withColumn("data", get_app_field("data", DETAILS_DATA_SCHEMA))
    data = F.col("data")
    is_empty = data["name"].isNull() & (
        F.size(get_app_field("data", "map<string, variant>")) == 0
    )
    price = catalogue.price(data["price_overview"]["final"])
    reason = (
        _transport_reject_reason()
        .when(~is_json_true(get_app_field("success", "variant")), "not_found")
        .when(data.isNull() | is_empty, "empty_details")
        .when(price.isNull(), "out_of_range")
    )
    validated = with_expensive_columns(
        parsed,
        game_name=data["name"],
        developer=catalogue.format_studios(data["developers"]),
        publisher=catalogue.format_studios(data["publishers"]),
        release_date=catalogue.release_date(data["release_date"]["date"]),
        price=price,
        genres=_drop_null_elements(data["genres"]["description"]),
        studios=F.concat(
            _drop_null_elements(data["developers"]),
            _drop_null_elements(data["publishers"]),
        ),
        reason=reason,
    )
    return validated.drop("json", "entry", "data")


def _drop_null_elements(values: Column) -> Column:
    return F.array_compact(F.coalesce(values, F.array()))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Keep responses with a null ``reason`` and drop the status, body and reason columns."""
    return validated.where(F.col("reason").isNull()).drop("status", "body", "reason")


def get_valid_counts(responses: DataFrame) -> DataFrame:
    """Return the valid count responses, including duplicates."""
    return filter_valid(validate_counts(responses.where(~fetch_failed())))


def get_valid_details(responses: DataFrame) -> DataFrame:
    """Return the valid details responses, including duplicates."""
    return filter_valid(validate_details(responses.where(~fetch_failed())))


def parse_counts(responses: DataFrame) -> DataFrame:
    """Return deduplicated valid counts with the UTC date and hour of their request."""
    slot_cols = clock.epoch_hour_to_slot_columns(clock.to_epoch_hour("fetched_at"))
    counts = get_valid_counts(responses).withColumns(slot_cols)
    counts = counts.select("seq", "appid", "sample_date", "sample_hour", "player_count")
    return portioned(counts, "seq", size=responses.count()).distinct()


def parse_details(responses: DataFrame) -> DataFrame:
    """Return deduplicated valid details responses as game records with a distinct genre count."""
    genre_count = F.size(F.array_distinct("genres")).alias("genre_count")
    details = get_valid_details(responses)
    return details.select("seq", "appid", *GAME_ATTRIBUTES, genre_count).distinct()
