"""Format chosen and rejected conversations as one prompt with two masked completions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.documents import broadcast_if_small
from playtally.runtime import checkpoint_to_shared_folder

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to the ChatML markers."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    learned_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, lambda turn: self._written(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of ``render(turns)``: replies and their end markers."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._opening(turn))
            end = start + F.length(turn["text"]) + len(self.end_of_turn)
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.learned_role, appended).otherwise(
                acc["spans"]
            )
            return make_state(acc["length"] + F.length(self._written(turn)), spans)

        def make_state(length: Column, spans: Column) -> Column:
            return F.struct(length.cast("long").alias("length"), spans.alias("spans"))

        return F.aggregate(
            turns, make_state(F.lit(0), F.array().cast(SPANS_SCHEMA)), add_turn
        )["spans"]

    def _opening(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _written(self, turn: Column) -> Column:
        suffix = F.lit(self.end_of_turn + self.between_turns)
        return F.concat(self._opening(turn), turn["text"], suffix)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Both tables must use the same turn numbering. The common prefix, up to the first turn number at
    which the two sides differ, is rendered once as ``prompt``. The rest of each side is rendered as
    ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` list the loss spans as
    zero-based, end-exclusive character offsets. A pair is ``trainable`` if both completions have
    at least one such span.

    Returns one row per ``conv_id`` and ``part``. A part covers ``turns_per_part`` turn numbers, so
    a typical conversation has only part 0, while a very long one is never collected in a single
    task. Concatenating its parts gives the full texts.

    Identical sides give empty completions, and a missing side gives an empty prompt. Null texts
    default to an empty string, null roles to ``missing_role`` and null turn numbers to -1. Rows
    with a null ``conv_id`` form one conversation. Duplicate rows count once; distinct turns with
    the same number are sorted by role and text. Other columns are ignored.
    """
    turns = _turns(chosen, template, True).unionByName(
        _turns(rejected, template, False)
    )
    turns = turns.withColumn(
        "part", F.call_function("div", F.col("turn"), F.lit(turns_per_part))
    )
    divergences = checkpoint_to_shared_folder(_find_divergence_points(turns, template))
    # Including part in the join key splits long conversations and lets groupBy reuse the shuffle.
    joined = turns.join(
        broadcast_if_small(divergences, F.size("differing") + 1), PART_KEY
    )
    # For turns that match on both sides, keep only the chosen row and use it for both.
    is_chosen = F.col("is_chosen")
    is_shared = ~F.array_contains("differing", F.col("turn"))
    turn_struct = F.struct(
        "turn", "role", "text", is_chosen, (is_shared | ~is_chosen).alias("is_rejected")
    )
    parts = joined.where(is_chosen | ~is_shared).groupBy(*PART_KEY, "fork", "trainable")
    parts = parts.agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))

    def in_prompt(turn: Column) -> Column:
        return F.col("fork").isNull() | (turn["turn"] < F.col("fork"))

    sections = {
        "prompt": F.filter("turns", in_prompt),
        "chosen": F.filter("turns", lambda turn: turn["is_chosen"] & ~in_prompt(turn)),
        "rejected": F.filter(
            "turns", lambda turn: turn["is_rejected"] & ~in_prompt(turn)
        ),
    }
    parts = parts.withColumns(sections)
    return parts.select(
        "conversation.conv_id",
        "part",
        *(F.size(name).alias(f"n_{name}_turns") for name in sections),
        *(template.render(F.col(name)).alias(name) for name in sections),
        *(
            template.mask(parts[name]).alias(f"{name}_mask")
            for name in ("chosen", "rejected")
        ),
        "trainable",
    )


def _turns(df: DataFrame, template: ChatTemplate, is_chosen: bool) -> DataFrame:
    return df.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _find_divergence_points(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's ``differing`` turn numbers, and its conversation's first as ``fork``.

    Texts are compared by hash to avoid shuffling them. A hash only has to distinguish versions of
    the same turn, so 64 bits are enough.
    """
    versions = turns.groupBy(*PART_KEY, "turn", "role", F.xxhash64("text")).agg(
        F.max("is_chosen").alias("in_chosen"),
        (~F.min("is_chosen")).alias("in_rejected"),
    )
    turn_number = F.col("turn")
    is_reply = F.col("role") == template.learned_role
    in_chosen = F.col("in_chosen")
    in_rejected = F.col("in_rejected")
    parts = checkpoint_to_shared_folder(
        versions.groupBy(*PART_KEY).agg(
            F.collect_set(F.when(in_chosen != in_rejected, turn_number)).alias(
                "differing"
            ),
            F.max(F.when(is_reply & in_chosen, turn_number)).alias("last_chosen"),
            F.max(F.when(is_reply & in_rejected, turn_number)).alias("last_rejected"),
        )
    )
    first_diff = F.min(F.array_min("differing"))
    both_have_reply = (F.max("last_chosen") >= first_diff) & (
        F.max("last_rejected") >= first_diff
    )
    trainable = F.coalesce(both_have_reply, F.lit(False)).alias("trainable")
    conversations = parts.groupBy("conversation").agg(
        first_diff.alias("fork"), trainable
    )
    return parts.select(*PART_KEY, "differing").join(
        conversations.hint("merge"), "conversation"
    )
