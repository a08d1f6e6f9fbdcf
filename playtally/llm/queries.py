"""Queries that run each operator on a full table in a corpus folder and summarize the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import corpus
from playtally.llm.corpus import table
from playtally.llm.credentials import BASE_RULES, scan_credentials
from playtally.llm.decontamination import compute_benchmark_overlap
from playtally.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from playtally.llm.licenses import scan_licenses
from playtally.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from playtally.llm.packing import pack
from playtally.llm.quality import fit_quality, score_quality
from playtally.llm.top_k import quantize_embeddings, search_top_k
from playtally.llm.toxicity import fit_toxicity, score_toxicity
from playtally.llm.web_archive import archive_pages, read_pages
from playtally.runtime import new_scratch_path


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each payload's size and digest."""

    def summarize_payload(payload: Column) -> Column:
        size = F.length(payload).cast("long").alias("payload_bytes")
        return F.struct(size, F.sha2(payload, 256).alias("payload_digest"))

    archive_path = new_scratch_path(spark, "archives")
    archive_pages(table(spark, folder, "pages"), archive_path)
    pages = read_pages(spark, archive_path, summarize_payload)
    return pages.select("page_id", "content.*", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding."""
    vectors = quantize_embeddings(table(spark, folder, "embeddings"))
    return search_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the licenses that each document names or quotes.

    Base matches are those of the three license family name templates.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_template_ids = [
        TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES
    ]
    all_matches = F.col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(base_template_ids)
    )
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["containment"]), F.lit(0.0)).alias("score"),
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets and other credential parts in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda match: match["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = F.transform(
            matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_credentials(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("credentials")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality model on 80% of the labels and score every document."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, corpus.load_training_labels(spark, folder, "quality"))
    return _select_predictions(score_quality(docs, model), corpus.GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity model on 80% of the labels and score every document."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, corpus.load_training_labels(spark, folder, "toxic"))
    return _select_predictions(score_toxicity(docs, model), corpus.TOXIC_FROM)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece an offset in a sequence of at most 4096 tokens."""
    pieces = corpus.tokenize_with_checksums(table(spark, folder, "documents"))
    return pack(pieces.drop("ids"), corpus.SEQUENCE_LENGTH)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", predicted
    )
