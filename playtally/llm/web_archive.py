"""Write web pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import warc_source
from playtally.llm.documents import broadcast_if_small
from playtally.operators.joins import find_hot_keys, skew_join
from playtally.runtime import checkpoint_to_shared_folder, spread, staging

PAGE_ID_HEADER = "Page-ID"

# The WARC 1.1 revisit profile for a payload already stored in an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

HTTP_HEADERS_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# WARC requires a target URI, so null URLs are written as this placeholder.
PLACEHOLDER_URL = "about:invalid"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_dedup_bytes`` bytes are deduplicated: the page with the smallest id is written as a
    response and the others as revisits of it. A page with a null id is always a response. Duplicate
    rows produce duplicate records, and other columns are ignored.
    """
    spark = pages.sparkSession
    warc_source.register(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = spread(
        pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    )
    hashed = hashed.withColumn("digest", F.sha2("payload", 256))
    with staging(spark) as stage:
        by_digest = hashed.where(F.length("payload") >= min_dedup_bytes).groupBy(
            "digest"
        )
        counts = by_digest.agg(
            F.count("*").alias("count"), F.min("page_id").alias("original")
        )
        duplicates = stage(counts.where(F.col("count") > 1))
        joined = skew_join(
            hashed,
            broadcast_if_small(duplicates),
            "digest",
            find_hot_keys(duplicates, "digest"),
        )
        records = _records(joined, captured_at or datetime.now(timezone.utc))
        writer = records.write.format("warc").option(
            "fileBytes", _get_partition_bytes(spark)
        )
        writer.mode("append").save(folder)


def read_pages(
    spark: SparkSession,
    folder: str,
    transform: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    A revisit gets the content of the response it references, with that response's page id in
    ``refers_to``; both are null if the response is not in ``folder``. ``transform`` derives
    ``content`` from the payload. It runs once per response, before any checkpoint or shuffle.
    """

    def load_records(record_type: str, schema: str, *columns: Column) -> DataFrame:
        loaded = warc_source.load(
            spark, folder, schema, partitionBytes=_get_partition_bytes(spark)
        )
        filtered = loaded.where(F.col("record_type") == record_type)
        page_id = F.try_element_at("headers", F.lit(PAGE_ID_HEADER.lower())).try_cast(
            "long"
        )
        url = F.nullif(F.col("target_uri"), F.lit(PLACEHOLDER_URL))
        return checkpoint_to_shared_folder(
            filtered.select(
                page_id.alias("page_id"), url.alias("url"), "record_type", *columns
            )
        )

    content = transform(F.col("payload")).alias("content")
    responses = load_records(
        "response", warc_source.SCHEMA, F.col("record_id"), content
    )
    revisits = load_records(
        "revisit", warc_source.HEADERS_SCHEMA, F.col("refers_to").alias("record_id")
    )
    revisit_counts = checkpoint_to_shared_folder(revisits.groupBy("record_id").count())
    targets = responses.join(
        broadcast_if_small(revisit_counts), "record_id", "left_semi"
    )
    targets = targets.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    )
    targets = targets.dropDuplicates(["record_id"])
    resolved = skew_join(
        revisits, targets, "record_id", find_hot_keys(revisit_counts, "record_id")
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content")


def _get_partition_bytes(spark: SparkSession) -> int:
    """Return half of ``maxPartitionBytes``, since gzip is slower to decode than Parquet."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() // 2


def _build_record_id(page_id_col: str) -> Column:
    """Build a deterministic UUIDv8 from page id and payload digest, so revisits can derive it."""
    id_hash = F.md5(F.concat_ws(":", "digest", F.col(page_id_col).cast("string")))
    return F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    extra_headers = F.create_map(
        *(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")),
        *(F.lit("WARC-Profile"), F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE)),
    )
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        F.coalesce("url", F.lit(PLACEHOLDER_URL)).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _build_record_id("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        extra_headers.alias("headers"),
        F.concat(F.lit(HTTP_HEADERS_PREFIX), F.length("payload").cast("string")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
