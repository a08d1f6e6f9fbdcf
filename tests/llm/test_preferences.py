"""Test prompts, completions and loss masks for preference pairs. All chat turns are synthetic."""

import random
from collections import defaultdict

from playtally.llm.preferences import ChatTemplate, format_preferences
from tests.llm.plans import get_shuffle_columns
from tests.llm.texts import with_conflicting_columns, make_df
from tests.tables import collect_rows, sorted_rows

MINIMAL_TEMPLATE = ChatTemplate("<", ">", "/", " ")


def formatted(spark, chosen, rejected, *args):
    input_dfs = (
        with_conflicting_columns(make_df(spark, "conversations", rows))
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, *args)


def learned(text: str, mask: list[dict]) -> list[str]:
    return [text[span["start"] : span["end"]] for span in mask]


def test_shared_prefix_is_rendered_once_and_loss_mask_covers_only_replies(spark):
    shared = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi 😀"),
        (1, 3, "user", "Thanks"),
    ]
    chosen = [*shared, (1, 2, "assistant", "Hello 😀"), (1, 4, "assistant", "Bye")]
    (row,) = (
        formatted(spark, chosen, [*shared, (1, 2, "assistant", "No")])
        .toArrow()
        .to_pylist()
    )
    assert row["prompt"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
    )
    assert row["rejected"] == (
        "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert learned(row["chosen"], row["chosen_mask"]) == [
        "Hello 😀<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert learned(row["rejected"], row["rejected_mask"]) == ["No<|im_end|>"]
    assert (row["n_prompt_turns"], row["n_chosen_turns"], row["trainable"]) == (
        2,
        3,
        True,
    )


def test_handles_edge_case_conversations(spark):
    shared = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", None)]
    chosen = [
        *shared,
        (2, 0, "assistant", "b"),
        (None, None, None, "c"),
        (4, 0, "user", "d"),
    ]
    rejected = [
        *shared,
        (3, 0, "user", ""),
        (None, None, None, "c"),
        (4, 0, "assistant", "d"),
    ]
    chosen += [(5, 0, "user", "y"), (5, 0, "user", "x")]
    result_df = formatted(spark, chosen, rejected, MINIMAL_TEMPLATE)
    assert sorted_rows(
        result_df, "conv_id", "prompt", "chosen", "rejected", "trainable"
    ) == [
        (1, "<user>a/ <assistant>/ ", "", "", False),
        (2, "", "<assistant>b/ ", "", False),
        (3, "", "", "<user>/ ", False),
        (4, "", "<user>d/ ", "<assistant>d/ ", False),
        (5, "", "<user>x/ <user>y/ ", "", False),
        (None, "<unknown>c/ ", "", "", False),
    ]
    assert formatted(spark, [], []).isEmpty()


def test_text_is_shuffled_once_by_conversation_and_part(at_scale):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    shuffles = get_shuffle_columns(formatted(at_scale, turns, turns[:1]))
    assert [keys for columns, keys in shuffles if columns & {"text", "buf"}] == [
        {"conversation", "part"}
    ]


def test_concatenated_parts_match_reference_implementation(at_scale):
    rng = random.Random(0)
    input_rows = ([], [])
    expected = {}

    def random_turns(count: int) -> list[tuple]:
        texts = ["a", "é", "long " * 2000]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(count)
        ]

    def render(turns: list[tuple]) -> str:
        return "".join(f"<{role}>{text}/ " for role, text in turns)

    for conv_id in range(40):
        prefix = random_turns(300 if conv_id == 0 else rng.randint(1, 6))
        pair = [prefix + random_turns(rng.randint(0, 9)) for _ in input_rows]
        n_shared = next(
            (i for i, (a, b) in enumerate(zip(*pair)) if a != b), min(map(len, pair))
        )
        completions = [conversation[n_shared:] for conversation in pair]
        replies = [
            [f"{text}/" for role, text in turns if role == "assistant"]
            for turns in completions
        ]
        expected[conv_id] = [
            render(pair[0][:n_shared]),
            *map(render, completions),
            *replies,
        ]
        for rows, conversation in zip(input_rows, pair):
            rows += [(conv_id, index, *turn) for index, turn in enumerate(conversation)]

    result_df = formatted(at_scale, *input_rows, MINIMAL_TEMPLATE, 4).orderBy(
        "conv_id", "part"
    )
    columns = (
        "conv_id",
        "prompt",
        "chosen",
        "rejected",
        "chosen_mask",
        "rejected_mask",
    )
    actual = defaultdict(lambda: ["", "", "", [], []])
    for conv_id, prompt, chosen, rejected, *masks in collect_rows(result_df, *columns):
        part = [prompt, chosen, rejected, *map(learned, (chosen, rejected), masks)]
        actual[conv_id] = [acc + value for acc, value in zip(actual[conv_id], part)]
        assert (prompt + chosen).count("<") <= 4
    assert actual == expected
