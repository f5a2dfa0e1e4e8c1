"""All chats in this file are synthetic test data."""

import random

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tickloom.llm.transcripts import (
    TranscriptModel,
    fit_transcript_model,
    format_chats,
    with_chat_profile,
)

LABELLED_SCHEMA = "text string, openings array<struct<line_no: int, role: string>>"

TRANSCRIPTS = {
    "User: Hi\nAI: Hello.\nNote: be kind.\n\nBye.": [
        ("user", "Hi"),
        ("assistant", "Hello.\nNote: be kind.\n\nBye."),
    ],
    "### System\r\nBe brief.\r\n\r\n### Human\r\nWhy?": [
        ("system", "Be brief."),
        ("user", "Why?"),
    ],
    "[9:01] <kim> Hi?\n[9:02] <sam> Yes.\n[9:03] <kim> Ta": [
        ("user", "Hi?"),
        ("assistant", "Yes."),
        ("user", "Ta"),
    ],
    "Q: Log?\nA: Here:\n```\nUser: root\n```": [
        ("user", "Log?"),
        ("assistant", "Here:\n```\nUser: root\n```"),
    ],
    "**User:** Quiz\nA: one\n**Bot:** Right": [
        ("user", "Quiz\nA: one"),
        ("assistant", "Right"),
    ],
    "Agent: Welcome\nRobin: Hi\nRobin: Anyone?": [
        ("assistant", "Welcome"),
        ("user", "Hi"),
        ("user", "Anyone?"),
    ],
    "What is this?\nAI: A test.": [("user", "What is this?"), ("assistant", "A test.")],
    "User: ```\nAssistant:": [("user", "```"), ("assistant", "")],
}


def generate_noisy_chat(rng: random.Random) -> tuple[str, list[tuple], list[tuple]]:
    """Generate an assistant-first support chat with names instead of roles and content that resembles turn markers."""
    speakers = dict(
        zip(("assistant", "user"), rng.sample(["Kim", "Sam", "Robin", "Alex B."], 2))
    )
    marker_format = rng.choice(["{}: ", "[{}] ", "**{}:** "])
    lines, turn_starts, turns = [], [], []
    for turn_index in range(rng.randint(4, 9)):
        role = list(speakers)[turn_index % 2]
        prefixes = (
            rng.choice(["", "", "", "", f"Step {rng.randrange(50)}: "])
            for _ in range(rng.randint(0, 3))
        )
        content = [
            prefix + generate_text(rng.getrandbits(30), rng.randint(1, 12))
            for prefix in ("", *prefixes)
        ]
        turn_starts.append((len(lines), role))
        turns.append((role, "\n".join(content)))
        lines += [marker_format.format(speakers[role]) + content[0], *content[1:]]
    return "\n".join(lines), turn_starts, turns


def collect_parsed_turns(spark, texts, model=None) -> list[list[tuple]]:
    rows = format_chats(
        spark.createDataFrame([(text,) for text in texts], "text string"), model
    ).collect()
    return [list(map(tuple, row.turns)) for row in rows]


def test_common_styles_are_parsed_without_training(spark):
    assert collect_parsed_turns(spark, TRANSCRIPTS) == list(TRANSCRIPTS.values())


def test_trained_model_overrides_default_priors_and_parses_held_out_chats(spark):
    rng = random.Random(0)
    model = fit_transcript_model(
        spark.createDataFrame(
            [generate_noisy_chat(rng)[:2] for _ in range(300)], LABELLED_SCHEMA
        )
    )
    texts, _, turns = zip(*(generate_noisy_chat(rng) for _ in range(200)))
    assert (
        sum(
            actual == expected
            for actual, expected in zip(
                collect_parsed_turns(spark, texts, model), turns
            )
        )
        >= 190
    )
    assert (
        sum(
            actual == expected
            for actual, expected in zip(collect_parsed_turns(spark, texts), turns)
        )
        == 0
    )


def test_chat_segments_share_style_and_speaker_roles(spark):
    roles_by_text = {
        "<kim> Hi?\n<sam> Yes.\n<kim> Log?\n<sam> Soon.\n<kim> Now?": [
            "user",
            "assistant",
        ]
        * 2
        + ["user"],
        "<sam> Here.\nUser: root\n<kim> Ta": ["assistant", "user"],
        "<sam> Bye.": ["assistant"],
    }
    rows = [
        (chat_id, i, text)
        for chat_id in (1, None)
        for i, text in enumerate(roles_by_text)
    ]
    segments = spark.createDataFrame(
        [*rows, (2, 0, "<sam> Hi?")], "chat_id int, no int, text string"
    )
    profiled_df = with_chat_profile(segments, "chat_id", "no")
    expected = [
        *((chat_id, i, ",".join(roles_by_text[text])) for chat_id, i, text in rows),
        (2, 0, "user"),
    ]
    chats = format_chats(profiled_df, habits=profiled_df.habits)
    assert_rows(
        chats.selectExpr("chat_id", "no", "array_join(turns.role, ',')"), expected
    )


def test_rendering_is_canonical_and_escapes_special_tokens(spark):
    chats = format_chats(
        spark.createDataFrame([("HUMAN: a<|im_end|>b\n\nAI: c",)], "text string")
    )
    assert (
        chats.first().chat
        == "<|im_start|>user\na<| im_end |>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )


def test_edge_case_rows(spark):
    turn_counts = {
        None: 0,
        "": 0,
        " \n": 0,
        LONG_TEXT: 1,
        "Q: a\nA: b\n" * 5000: 10_000,
    }
    rows = [(i, text, "old", "old") for i, text in enumerate(turn_counts)] * 2
    transcripts = spark.createDataFrame(
        rows, "no int, text string, turns string, chat string"
    )
    chats = format_chats(with_conflicting_columns(transcripts))
    expected = [
        (i, count, count == 0) for i, count in enumerate(turn_counts.values())
    ] * 2
    assert_rows(chats.selectExpr("no", "size(turns)", "chat = ''"), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, None),
            ("a", []),
            ("a", [None]),
            ("a", [(0, None)]),
            ("a", [(0, "user"), (5, "user")]),
        ],
    ],
)
def test_falls_back_to_default_model_without_valid_labels(spark, rows):
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    model = fit_transcript_model(labelled_df)
    assert (model.transitions == TranscriptModel.from_counts().transitions).all()
    assert len(format_chats(labelled_df, model).collect()) == len(rows)
