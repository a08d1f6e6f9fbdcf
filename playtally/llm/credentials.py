"""Detect secrets and their associated identifiers and endpoints.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches are
reported on their own. Weak matches, such as a user name or an address, are very common and are
reported only when an interval join finds a complementary match nearby in the same scope.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.documents import (
    transform_matching_rows,
    is_broadcastable,
    document_key,
    join_document_results,
)
from playtally.runtime import checkpoint_to_shared_folder

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A scope ends at a blank line or a section header such as "[database]".
SCOPE_END_PATTERN = r"\n(?=[ \t\r]*\n|\[)"


class CredentialRule(NamedTuple):
    """A regex detection rule. ``value`` is the value's capture group, which must end the match."""

    kind: str
    role: str
    pattern: str
    value: int = 0
    shortest: int = 1
    weak: bool = False
    # Substring prefilter: every match contains one of these, so other texts can skip the regex.
    anchors: tuple[str, ...] = ("",)


def _build_assignment_rule(
    kind: str, role: str, key_pattern: str, value_pattern: str, **options
) -> CredentialRule:
    pattern = rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return CredentialRule(kind, role, pattern, value=1, anchors=("=", ":"), **options)


BASE_RULES = (
    _build_assignment_rule(
        "assign",
        SECRET,
        "(?:password|passwd|secret|token|api_?key)",
        "[A-Za-z0-9+/_.=-]+",
        shortest=6,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", anchors=("AKIA",)),
    CredentialRule("hex", SECRET, "[0-9a-f]{24,}"),
)

RULES = (
    *BASE_RULES,
    CredentialRule(
        "url_password",
        SECRET,
        r"(?<=://)[^\s:/@]+:([^\s/@]+)(?=@)",
        value=1,
        anchors=("://",),
    ),
    _build_assignment_rule(
        "passcode",
        SECRET,
        "(?<![a-z])(?:pin|pwd|pass(?:code|phrase|wd|word)?)",
        r"""[^\s"',;\[][^\s"',;]*""",
        weak=True,
    ),
    # Forty base64 characters that are not all hexadecimal: the format of a cloud secret key.
    CredentialRule(
        "key",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])(?<![0-9a-f]{40})",
        weak=True,
    ),
    _build_assignment_rule(
        "user",
        IDENTIFIER,
        "(?<![a-z])(?:user(?:_?name|_?id)?|login|client_?id|account_?(?:name|id))",
        "[A-Za-z0-9_.@-]+",
        weak=True,
    ),
    _build_assignment_rule(
        "host",
        ENDPOINT,
        "(?<![a-z])(?:host(?:_?name)?|server|endpoint)",
        "[A-Za-z0-9_.-]++(?!://)(?::[0-9]+)?",
        weak=True,
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
        weak=True,
        anchors=("://",),
    ),
)


def scan_credentials(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, reach: int = 200
) -> DataFrame:
    """Add a ``credentials`` column of reported matches, ordered by start and then by rule.

    Each match has a ``kind``, a ``role``, a ``start`` and an exclusive ``end`` in code points, and
    ``partners``, the start offsets of its linked matches. Two matches are linked if exactly one is
    a secret, they share a scope, and they are at most ``reach`` characters apart. A weak match is
    reported only if it is linked to another match.

    All rows are preserved, and null text yields an empty array. An existing ``credentials`` column
    is overwritten.
    """
    match_struct = F.struct("kind", "role", "start", "end", "partners").alias("part")
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "rule", match_struct))
    )
    matches_by_doc = _find_reported_matches(docs, rules, reach).groupBy("_document")
    results_df = checkpoint_to_shared_folder(
        matches_by_doc.agg(sorted_matches["part"].alias("credentials"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {"credentials": F.coalesce(result["credentials"], F.array())}

    return join_document_results(
        docs, results_df, F.size("credentials"), build_output_columns
    )


def redact_credentials(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = RULES,
    reach: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the value of every match reported by ``scan_credentials`` with ``placeholder``.

    Overlapping or adjacent values are merged into one placeholder. All rows and columns are
    preserved. Null text and text without reported matches are unchanged.
    """
    offset_window = Window.partitionBy("_document").orderBy("value_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_df = _find_reported_matches(docs, rules, reach).withColumn(
        "covered", prev_max_end
    )
    is_new_redaction = F.col("covered").isNull() | (
        F.col("covered") < F.col("value_byte")
    )
    unredacted_start = F.coalesce("covered", F.lit(0))
    unredacted_span = F.struct(
        unredacted_start.alias("start"), F.col("value_byte").alias("end")
    )
    results_df = matches_df.groupBy("_document").agg(
        F.sort_array(F.collect_list(F.when(is_new_redaction, unredacted_span))).alias(
            "clear"
        ),
        F.max("end_byte").alias("tail"),
    )

    # Slice by byte offset to avoid rescanning the text for each span.
    def build_redacted_text(text_bytes: Column, result: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        segments = F.transform(
            result["clear"], lambda span: slice_bytes(span["start"], span["end"])
        )
        return F.array_join(
            F.array_append(segments, slice_bytes(result["tail"], F.length(text_bytes))),
            placeholder,
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        text = F.transform(
            F.array(F.col("text").cast("binary")),
            lambda raw: build_redacted_text(raw, result),
        )
        return {"text": F.when(result.isNull(), F.col("text")).otherwise(text[0])}

    def redact(df: DataFrame) -> DataFrame:
        return join_document_results(
            df, checkpointed_df, entries_per_row, build_output_columns
        )

    checkpointed_df = checkpoint_to_shared_folder(results_df)
    entries_per_row = F.size("clear")
    if is_broadcastable(checkpointed_df, entries_per_row):
        return redact(docs)
    return transform_matching_rows(
        docs, document_key(), checkpointed_df.select("_document"), redact
    )


def _find_reported_matches(
    docs: DataFrame, rules: Sequence[CredentialRule], reach: int
) -> DataFrame:
    matches_df = checkpoint_to_shared_folder(_extract_matches(docs, rules))
    linked_df = matches_df.join(
        _join_nearby_matches(matches_df, reach), ["_document", "rule", "start"], "left"
    )
    reported_df = linked_df.where(~F.col("weak") | F.col("partners").isNotNull())
    return reported_df.withColumn("partners", F.coalesce("partners", F.array()))


def _extract_matches(docs: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return every match with its offsets.

    Offsets are cumulative sums of lengths, so only lengths are shuffled, not text.
    """
    relative_offsets = F.concat(
        *(_compute_match_offsets(index, rule) for index, rule in enumerate(rules))
    )
    matches_df = docs.select(document_key().alias("_document"), "text").select(
        "_document", F.inline(relative_offsets)
    )
    cumulative_window = Window.partitionBy("_document", "rule").orderBy("number")
    end = F.sum("chars").over(cumulative_window)
    end_byte = F.sum("bytes").over(cumulative_window)

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in rules])[F.col("rule")]

    offsets_df = matches_df.distinct().select(
        "_document",
        "rule",
        *(get_rule_field(field).alias(field) for field in ("kind", "role", "weak")),
        F.sum("scope_ends").over(cumulative_window).alias("scope"),
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        (end_byte - F.col("value_bytes")).cast("int").alias("value_byte"),
        end_byte.cast("int").alias("end_byte"),
        (F.col("value_length") >= get_rule_field("shortest")).alias("counts"),
    )
    return offsets_df.where("counts").drop("counts")


def _compute_match_offsets(rule_index: int, rule: CredentialRule) -> Column:
    """Return each match's lengths and its end offset relative to the end of the previous match."""
    text = F.col("text")

    def build_offset_struct(segment: Column, match_index: Column) -> Column:
        gap = segment["gap"]
        match = segment["match"]
        value = segment["value"]
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_index.alias("number"),
            (F.length(gap) + F.length(match)).alias("chars"),
            (F.octet_length(gap) + F.octet_length(match)).alias("bytes"),
            F.regexp_count(gap, F.lit(SCOPE_END_PATTERN)).alias("scope_ends"),
            F.length(match).alias("length"),
            F.length(value).alias("value_length"),
            F.octet_length(value).alias("value_bytes"),
        )

    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.value).alias("value"),
    )
    relative_offsets = F.transform(
        F.filter(segments, lambda x: x["match"].isNotNull()), build_offset_struct
    )
    has_anchor = F.exists(
        F.lit(list(rule.anchors)), lambda anchor: text.contains(anchor)
    )
    return F.when(has_anchor & text.rlike(rule.pattern), relative_offsets).otherwise(
        F.array()
    )


def _join_nearby_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Link nearby complementary matches with an interval join.

    The join runs as an equi-join on offset bins, each of which contains only a few matches.
    """

    def explode_bins(margin: int) -> DataFrame:
        lower_bound = F.col("start") - margin
        upper_bound = F.col("end") + margin
        bins = F.sequence(
            F.floor(lower_bound / (reach + 1)), F.floor(upper_bound / (reach + 1))
        )
        return matches_df.withColumn("cell", F.explode(bins))

    join_keys = ["_document", "scope", "cell"]
    right_df = explode_bins(0).select(
        *join_keys, F.struct("role", "start", "end").alias("other")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    distance = F.greatest("start", "other.start") - F.least("end", "other.end")
    pairs_df = (
        explode_bins(reach)
        .join(right_df, join_keys)
        .where(is_complementary & (distance <= reach))
    )
    linked_starts = F.sort_array(F.collect_set("other.start")).alias("partners")
    return pairs_df.groupBy("_document", "rule", "start").agg(linked_starts)
