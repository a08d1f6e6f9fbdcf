"""Detect benchmark passages in documents with a prefix-filtered set-similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
span matches a window if it has enough of those shingles at the same offsets; having all of them is
an exact match. Any matching span must contain one of the window's few rarest shingles, so only
those are joined. Candidates that pass the length and position filters are verified by comparing
their words.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.documents import (
    broadcast_if_small,
    inner_join_staged,
    document_key,
    apply_bloom_filter,
    join_document_results,
    anti_join_staged,
)
from playtally.operators.joins import find_hot_keys
from playtally.runtime import checkpoint_to_shared_folder, staging

# All non-alphanumeric ASCII characters. Listing them individually matches much faster than ranges.
WORD_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class OverlapConfig:
    """Window matching parameters and the threshold for flagging a document as contaminated."""

    window_words: int = 13
    shingle_words: int = 4
    containment: float = 1.0
    contaminated_percent: float = 5

    def contaminates(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (n_hit * 100 >= n_words * self.contaminated_percent)


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``passages``, ``item_ids`` and ``contaminated`` to ``docs``.

    Each ``benchmark`` text is split into sliding windows of ``window_words`` words; a shorter text
    is a single window. Comparison is ASCII case-insensitive. ``n_hit`` counts the words covered by
    any window occurrence, ``passages`` lists their contiguous spans (zero-based, end-exclusive),
    and ``item_ids`` lists the sorted IDs of the matched items.

    Null text is treated as empty in both inputs. An item with a null ID contributes hits but is not
    listed. All rows are preserved and each is evaluated on its own text. Existing columns with the
    output names are overwritten.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(result["n_hit"], F.lit(0)),
            "passages": F.coalesce(result["passages"], F.array()),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result.isNotNull()
            & config.contaminates(result["n_hit"], result["n_words"]),
        }

    entries_per_row = F.size("passages") + F.size("item_ids")
    counted_df = docs.withColumn(
        "n_words", F.zeroifnull(F.array_size(_split_on_separators("text"))).cast("long")
    )
    return join_document_results(
        counted_df,
        _find_document_overlaps(docs, benchmark, config),
        entries_per_row,
        build_output_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags, leaving all others unchanged."""
    overlaps_df = _find_document_overlaps(docs, benchmark, config)
    contaminated_df = overlaps_df.where(
        config.contaminates(F.col("n_hit"), F.col("n_words"))
    )
    return anti_join_staged(docs, document_key(), contaminated_df.select("_document"))


def _split_on_separators(text: Column | str) -> Column:
    return F.array_remove(F.split(text, f"[{WORD_SEPARATORS}]+"), "")


def _split_lowercase_words() -> Column:
    return _split_on_separators(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )


def _folded(text: Column | str) -> Column:
    """Case-fold text for candidate generation; cheaper and coarser than ``_split_lowercase_words``.

    Final sigma and dotless i are normalized because they depend on context and locale respectively.
    """
    return F.replace(
        F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), F.lit("ı"), F.lit("i")
    )


def _find_document_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return a checkpointed DataFrame with one row per document that matches a benchmark window."""
    texts_df = docs.select(document_key().alias("_document"), "text")
    with staging(docs.sparkSession) as stage:
        windows_df = stage(_build_benchmark_windows(benchmark, config))
        shingles = F.posexplode("shingles").alias("offset", "shingle")
        shingles_df = windows_df.select("window", "length", "width", "spare", shingles)
        positions_df = stage(_find_shingle_positions(texts_df, shingles_df))
        candidates_df = stage(_generate_candidates(positions_df, shingles_df, stage))
        occurrences_df = stage(
            _verify_candidates(candidates_df, texts_df, windows_df, config, stage)
        )
        return checkpoint_to_shared_folder(_summarize_occurrences(occurrences_df))


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return distinct windows with their item IDs and allowed shingle mismatches (``spare``)."""
    items_df = benchmark.select("item_id", _split_lowercase_words().alias("all")).where(
        F.size("all") > 0
    )
    last_start = F.greatest(F.size("all") - config.window_words + 1, F.lit(1))
    starts_df = items_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    items_by_window = starts_df.groupBy(
        F.slice("all", F.col("start"), config.window_words).alias("words")
    )
    length = F.size("words")
    width = F.least(F.size("words"), F.lit(config.shingle_words))
    n_shingles = length - width + 1
    min_overlap = F.greatest(F.ceil(n_shingles * config.containment - 1e-9), F.lit(1))
    folded_words = F.transform("words", _folded)
    return items_by_window.agg(F.collect_set("item_id").alias("item_ids")).withColumns(
        {
            "window": F.unhex(F.md5(F.array_join("words", " "))),
            "length": length,
            "width": width,
            "spare": n_shingles - min_overlap,
            "shingles": F.transform(
                F.sequence(F.lit(1), n_shingles),
                lambda pos: F.xxhash64(F.slice(folded_words, pos, width)),
            ),
        }
    )


def _find_shingle_positions(texts_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return every corpus ``position`` of a benchmark shingle, plus Bloom filter false positives."""
    tokenized_df = texts_df.select(
        "_document", _split_on_separators(_folded("text")).alias("words")
    )
    words, n_words = F.col("words"), F.size("words")

    def build_shingles(width: int) -> DataFrame:
        # A struct of words has the same hash as an array of the same words.
        ngrams = F.arrays_zip(
            words, *(F.slice(words, offset + 1, n_words) for offset in range(1, width))
        )
        ngrams_df = tokenized_df.select(
            "_document", n_words.alias("n_words"), ngrams.alias("runs")
        )
        # posexplode_outer stops the optimizer from splitting each text again to test for emptiness.
        exploded_df = ngrams_df.select(
            "*", F.posexplode_outer("runs").alias("position", "run")
        )
        full_width_df = exploded_df.where(F.col("position") + width <= F.col("n_words"))
        return full_width_df.select(
            "_document", "n_words", "position", F.xxhash64("run").alias("shingle")
        )

    widths = [row.width for row in shingles_df.select("width").distinct().collect()]
    corpus_shingles_df = reduce(
        DataFrame.union, map(build_shingles, widths), build_shingles(1).limit(0)
    )
    return apply_bloom_filter(corpus_shingles_df, shingles_df, "shingle")


def _generate_candidates(
    positions_df: DataFrame, shingles_df: DataFrame, stage: Callable
) -> DataFrame:
    """Return document spans that contain one of a window's prefix shingles at the same offset."""
    frequencies_df = stage(positions_df.groupBy("shingle").count())
    # A shingle absent from the corpus has a null count. It sorts first and yields no candidates.
    frequency_window = Window.partitionBy("window").orderBy(
        "count", "shingle", "offset"
    )
    ranked_df = shingles_df.join(frequencies_df, "shingle", "left")
    ranked_df = ranked_df.withColumn("rank", F.row_number().over(frequency_window))
    prefixes_df = stage(
        ranked_df.where((F.col("rank") <= F.col("spare") + 1) & (F.col("count") > 0))
    )

    # Salt hot shingles across partitions to avoid skew, even if they have no match in the join.
    n_partitions = int(
        positions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = F.when(
        F.col("shingle").isin(find_hot_keys(frequencies_df, "shingle")), n_partitions
    ).otherwise(1)
    replicated_df = prefixes_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_df = positions_df.withColumn(
        "salt", F.pmod(F.hash("_document", "position"), n_salts)
    )
    joined_df = salted_df.join(broadcast_if_small(replicated_df), ["shingle", "salt"])

    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= F.col("length")
    is_in_range = start.between(0, F.col("n_words") - F.col("length"))
    filtered_df = joined_df.where(is_long_enough & is_in_range)
    return filtered_df.select(
        "_document", "n_words", start.alias("start"), "window"
    ).distinct()


def _verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    windows_df: DataFrame,
    config: OverlapConfig,
    stage: Callable,
) -> DataFrame:
    """Return candidates whose words match their window, retokenizing only candidate documents."""
    starts_df = stage(
        candidates_df.groupBy("_document").agg(F.collect_set("start").alias("starts"))
    )
    candidate_docs_df = inner_join_staged(
        texts_df, starts_df, "_document", F.size("starts")
    )
    candidate_docs_df = candidate_docs_df.select(
        "_document", "starts", _split_lowercase_words().alias("all")
    )

    def extract_span(start: Column) -> Column:
        span_words = F.slice("all", start + 1, config.window_words)
        return F.struct(start.alias("start"), span_words.alias("found"))

    def is_shingle_mismatch(pos: Column) -> Column:
        return F.slice("found", pos, F.col("width")) != F.slice(
            "words", pos, F.col("width")
        )

    spans_df = candidate_docs_df.select(
        "_document", F.inline(F.transform("starts", extract_span))
    ).distinct()
    entries_per_row = F.col("length") + F.size("item_ids")
    pairs_df = candidates_df.join(spans_df, ["_document", "start"])
    pairs_df = pairs_df.join(
        broadcast_if_small(windows_df.drop("shingles"), entries_per_row), "window"
    )
    mismatches = F.filter(
        F.sequence(F.lit(1), F.col("length") - F.col("width") + 1), is_shingle_mismatch
    )
    return pairs_df.where(F.size(mismatches) <= F.col("spare")).select(
        "_document",
        "n_words",
        "item_ids",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
    )


def _summarize_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into passages and collect item IDs per document."""
    offset_window = Window.partitionBy("_document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_passage = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    numbered_df = occurrences_df.withColumn("opens", is_new_passage)
    numbered_df = numbered_df.withColumn("passage", F.sum("opens").over(offset_window))
    all_item_ids = F.flatten(F.collect_set("item_ids"))
    item_ids = F.sort_array(F.array_distinct(all_item_ids)).alias("item_ids")
    passages_df = numbered_df.groupBy("_document", "n_words", "passage").agg(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
        item_ids,
    )
    return passages_df.groupBy(
        "_document", F.col("n_words").cast("long").alias("n_words")
    ).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
        item_ids,
    )
