"""Parse and normalize raw game fields into their stored representation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches release dates like "9 Jul, 2013", in any letter case and allowing extra spaces.
RELEASE_DATE_PATTERN = r"\A *([0-9]{1,2}) +([A-Za-z]{3}), +(?!0000)([0-9]{4}) *\z"
MONTH_ABBREVIATIONS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Delimiter used to store multiple developers or publishers in a single string.
STUDIO_SEPARATOR = ", "

# A genre key is a SHA-256 digest modulo this number.
GENRE_KEY_MODULUS = 10**9


def app_id(text: Column) -> Column:
    """Parse an app id from a list field: optionally space-padded ASCII digits that fit a bigint, else null."""
    return F.regexp_extract(text, r"\A *([0-9]+) *\z", 1).try_cast("bigint")


def format_studios(studios: Column) -> Column:
    """Join an array of studios into one string, preserving order; empty if there are none."""
    return F.concat_ws(STUDIO_SEPARATOR, studios)


def release_date(text: Column) -> Column:
    """Parse a date like ``9 Jul, 2013``; return null for other formats and invalid dates."""
    day, month, year = (
        F.regexp_extract(text, RELEASE_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_number = F.array_position(F.lit(MONTH_ABBREVIATIONS), F.lower(month))
    # A failed cast throws internally, which is expensive, so only cast strings that match the format.
    return F.when(
        month_number > 0, F.concat_ws("-", year, month_number, day).try_cast("date")
    )


def price(cents: Column) -> Column:
    """Convert cents to a ``decimal(6,2)`` price: 0.00 if missing, null if the cast fails."""
    amount = (cents.try_cast("decimal(20,4)") / 100).try_cast("decimal(6,2)")
    return F.when(cents.isNull(), F.lit(0).cast("decimal(6,2)")).otherwise(amount)


def price_band(amount: Column) -> Column:
    """Bucket a price into a band. Unknown prices are stored as 0.00 and therefore count as free."""
    return (
        F.when(amount <= 0, "free")
        .when(amount < 10, "under_10")
        .when(amount < 30, "under_30")
        .otherwise("from_30")
    )


def genre_key(game_id: Column | str, genre: Column | str) -> Column:
    """Compute the hash key of a (game, genre) pair: SHA-256 of ``<game_id>:<genre>``, modulo 10^9.

    No Spark numeric type holds 256 bits, so the digest is reduced one 32-bit word at a time.
    """
    digest = F.sha2(F.concat(game_id, F.lit(":"), genre), 256)
    key = F.lit(0).cast("bigint")
    for start in range(1, 64, 8):
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        key = (key * 2**32 + word) % GENRE_KEY_MODULUS
    return key
