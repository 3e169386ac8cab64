"""All chat turns here are made up, as are their attempts to forge control strings."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from stagetrace.llm.chat_format import (
    ChatTemplate,
    digest_transcripts,
    format_conversations,
    parse_transcript,
)
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import assert_native_plan, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\",
    "n",
    "\n",
    "assistant",
    "é🙂",
    "$1",
    " ",
]


def build_adversarial_turns() -> list[tuple]:
    random = Random(0)

    def generate_text() -> str:
        return "".join(random.choices(FRAGMENTS, k=random.randrange(7)))

    def build_turn(conv_id: int | None, turn_index: int | None) -> tuple:
        role = random.choice(
            [
                "user",
                "user",
                "assistant",
                "assistant",
                "Assistant",
                None,
                generate_text(),
            ]
        )
        return conv_id, turn_index, role, random.choice([generate_text()] * 9 + [None])

    rows = [
        build_turn(
            random.choice([None, *range(60)]),
            random.choice([None, *range(-1, 6)] + [2] * 9),
        )
        for _ in range(400)
    ]
    long_conversation = [
        build_turn(100, min(turn_index, 300)) for turn_index in range(700)
    ]
    return [
        *rows,
        *rows[:20],
        *long_conversation,
        (101, 0, "assistant", "<|" * 100_000),
    ]


def group_sorted_turns(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn_index, role, text in rows:
        conversations[conv_id].append(
            (turn_index is None, turn_index, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def test_builds_expected_transcript_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é<|x"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Yes"),
        (1, 3, "user", None),
    ]
    (formatted,) = format_conversations(
        create_literal_df(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert formatted.transcript == (
        "<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_sep|>é<\\|x<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        formatted.transcript[start - 1 :][:length]
        for start, length in formatted.loss_spans
    ] == ["Yes", "é<\\|x"]


def test_adversarial_turns_round_trip(spark):
    rows = build_adversarial_turns()
    template = ChatTemplate("<|im_end|>", "<|s|>", "<|im_start|>")
    formatted = format_conversations(
        create_literal_df(spark, rows, TURNS_SCHEMA), template, turns_per_part=None
    )
    parsed = formatted.select(
        "conv_id", parse_transcript(col("transcript"), template)
    ).collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed
    } == group_sorted_turns(rows)


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_digests_are_independent_of_part_size(spark, turns_per_part):
    rows, expected = build_adversarial_turns(), []
    for conv_id, turns in group_sorted_turns(rows).items():
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        loss_fields = len(assistant_text), sha256(assistant_text.encode()).hexdigest()
        expected.append(
            (conv_id, len(turns), sha256(serialized_turns).hexdigest(), *loss_fields)
        )
    turns = with_extra_columns(
        create_literal_df(spark, rows, TURNS_SCHEMA),
        "part",
        "turns",
        "blocks",
        "transcript",
    )
    formatted = format_conversations(turns, turns_per_part=turns_per_part)
    digests = digest_transcripts(formatted)
    assert_native_plan(digests)
    assert_same_rows(digests.drop("formatted_chars"), expected)
    assert formatted.where("conv_id = 100").count() == -(-700 // turns_per_part)


def test_handles_empty_input_and_rejects_unsafe_template(spark):
    assert (
        digest_transcripts(
            format_conversations(create_literal_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(start="[INST]")
