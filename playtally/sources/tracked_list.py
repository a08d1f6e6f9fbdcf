"""Read and write the CSV list of app ids to poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playtally.functions.catalogue import app_id

# RFC 4180: a header, quotes escaped by doubling them, and line breaks allowed inside quotes.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder of CSV files, adding ``place`` as a sort key for the input order.

    Columns may appear in any order, and extra columns are ignored. All fields are read as strings,
    so a malformed id yields a null ``appid`` without affecting other records; the raw value is kept
    in ``appid_text``. ``description`` and ``entry_id`` are null if missing from the header.
    """
    header = spark.read.csv(path, **CSV_DIALECT).columns
    if "appid" not in header:
        raise ValueError(f"{path} has no column named appid; its header is {header}")
    schema = StructType([StructField(name, StringType()) for name in header])
    missing_cols = {
        name: F.lit(None) for name in ("description", "entry_id") if name not in header
    }
    records_df = spark.read.csv(
        path, schema, enforceSchema=False, **CSV_DIALECT
    ).withColumns(missing_cols)
    return records_df.select(
        F.struct(F.input_file_name(), F.monotonically_increasing_id()).alias("place"),
        F.col("entry_id").try_cast("bigint").alias("entry_id"),
        app_id(F.col("appid")).alias("appid"),
        F.col("appid").alias("appid_text"),
        F.col("description").cast("string"),
    )


def read_tracked_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the list with ``read_records``, keeping only ``appid`` and ``description``."""
    return read_records(spark, path).select("appid", "description")


def write_tracked_list(entries_df: DataFrame, path: str, *extra_cols: str) -> None:
    """Write ``appid``, ``description`` and any ``extra_cols`` to a new folder of CSV files."""
    entries_df.select("appid", "description", *extra_cols).write.options(
        **CSV_DIALECT
    ).csv(path)


def distinct_ids(entries_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``appid`` values."""
    return entries_df.where(F.col("appid").isNotNull()).select("appid").distinct()
