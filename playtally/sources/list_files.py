"""Parse CSV lists stored in a text column, one file per row, each with its own header.

Spark's CSV reader expects file paths and a single schema, whereas these files are column values
with varying headers. They are parsed in the JVM with two regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.catalogue import app_id
from playtally.operators.costly import with_expensive_columns

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# RFC 4180. A quote is special only at the start of a field, and an unterminated quoted field runs
# to the end of the file. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"\G({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _records(csv_text: Column) -> Column:
    csv_text = F.regexp_replace(csv_text, rf"\A{BYTE_ORDER_MARK}", "")
    return F.array_remove(F.regexp_extract_all(csv_text, F.lit(RECORD_PATTERN), 1), "")


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's ``records`` and ``header``, plus a ``problem`` code if it is invalid."""
    header = F.transform(_split_fields(F.get("records", 0)), _unquote)
    error_code = F.when(F.col("header").isNull(), "empty").when(
        ~F.array_contains("header", "appid"), "no_appid_column"
    )
    records_df = with_expensive_columns(files_df, records=_records(F.col("csv_text")))
    return with_expensive_columns(records_df, header=header).withColumn(
        "problem", error_code
    )


def parse_list_records(files_df: DataFrame) -> DataFrame:
    """Parse valid files into rows of ``file_id``, ``record_no``, ``appid`` and ``description``."""
    valid_df = with_headers(files_df).where(F.col("problem").isNull())
    positions_df = valid_df.select(
        "file_id",
        "records",
        *(
            F.array_position("header", name).alias(name)
            for name in ("appid", "description")
        ),
    )
    records_df = positions_df.select(
        "*", F.posexplode("records").alias("record_no", "record")
    )
    fields_df = records_df.where(F.col("record_no") > 0).withColumn(
        "fields", _split_fields(F.col("record"))
    )

    def get_field(name: str) -> Column:
        return _unquote(F.get("fields", F.col(name).cast("int") - 1))

    return fields_df.select(
        "file_id",
        "record_no",
        app_id(get_field("appid")).alias("appid"),
        F.nullif(get_field("description"), F.lit("")).alias("description"),
    )
