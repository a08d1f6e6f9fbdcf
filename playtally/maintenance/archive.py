"""Archive old responses to keep the size of the landing table bounded."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import filter_by_origin, union_with_origin
from playtally.operators.picking import first_per_group
from playtally.runtime import empty_dataframe, run_concurrently
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.store import Store
from playtally.store.table import distinct_dates, new_label


def archive_responses(store: Store, retention_days: int = 7) -> None:
    """Archive responses that landed at least ``retention_days`` before the latest landing date.

    The archive is written first and only missing rows are inserted, so the next run completes an
    interrupted one. Responses that land concurrently stay in the landing table, regardless of date.
    """
    landing = store.landing.snapshot()
    label = new_label()
    dates = distinct_dates(landing.files(), landing.by_date)
    expired_dates = [
        day for day in dates if day <= max(dates) - timedelta(days=retention_days)
    ]
    if not expired_dates:
        return

    def copy_to_archive(origin: str) -> None:
        deduplicated = first_per_group(
            filter_by_origin(landing.read(expired_dates), origin), ["seq"], ["entry_id"]
        )
        store.archive(origin).append_new(deduplicated, label, expired_dates)

    run_concurrently(
        store.spark,
        partial(copy_to_archive, DETAILS_ORIGIN),
        partial(copy_to_archive, COUNTS_ORIGIN),
    )
    landing.replace_dates(
        empty_dataframe(store.spark, landing.schema),
        label,
        expired_dates,
        keep_appends=True,
    )


def summarize_response_inventory(store: Store) -> DataFrame:
    """Return live and archived row counts and response statistics per origin and landing date."""
    archived = union_with_origin(
        *(store.archive(origin).read() for origin in (DETAILS_ORIGIN, COUNTS_ORIGIN))
    )
    rows = store.landing.read().withColumn("is_live", F.lit(True))
    rows = rows.unionByName(archived.withColumn("is_live", F.lit(False)))
    responses = rows.groupBy("origin", "landing_date", "seq", "appid").agg(
        F.count_if("is_live").alias("live"),
        F.count_if(~F.col("is_live")).alias("archived"),
        F.max(F.zeroifnull(F.octet_length("body"))).alias("bytes"),
    )
    return responses.groupBy("origin", "landing_date").agg(
        F.sum("live").alias("live_rows"),
        F.sum("archived").alias("archived_rows"),
        F.count_distinct("appid").alias("apps"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("bytes").alias("body_bytes"),
    )
