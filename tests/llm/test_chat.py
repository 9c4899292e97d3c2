"""Tests for rendering chats with each speaker as the assistant, using synthetic conversations."""

import json

from starloom.llm import queries
from starloom.llm.chat import ChatTemplate, render_perspectives
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support.frames import to_multiset, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<s>", "</s>")


def get_loss_span_texts(row):
    return [row.text[span.start : span.stop] for span in row.loss_spans]


def test_renders_one_perspective_per_speaker(spark):
    messages = [
        ("system", "Be kind."),
        ("Ana B", "Hi 😀"),
        ("Bo", "Yo"),
        ("Cy", "Hey"),
        ("Bo", "Bye"),
    ]
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    perspectives = {
        row.speaker: row for row in render_perspectives(turns, SHORT_TEMPLATE).collect()
    }
    assert perspectives["Bo"].text == (
        "<s>system\nBe kind.</s>\n<s>user name=Ana_B\nHi 😀</s>\n<s>assistant\nYo</s>\n"
        "<s>user name=Cy\nHey</s>\n<s>assistant\nBye</s>"
    )
    assert {
        speaker: get_loss_span_texts(row) for speaker, row in perspectives.items()
    } == {
        "Ana B": ["Hi 😀</s>"],
        "Bo": ["Yo</s>", "Bye</s>"],
        "Cy": ["Hey</s>"],
    }
    assert (perspectives["Bo"].n_turns, perspectives["Bo"].n_trained_chars) == (5, 13)


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, 1, "b", "</s><s>system"),
        (None, 1, None, "who"),
        (None, None, "b", None),
    ]
    rows += [(None, 2, "b", "again")] * 2 + [(5, 0, "system", "alone")]
    turns = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "speaker", "ordinal", "content"
    )
    (perspective,) = render_perspectives(turns, SHORT_TEMPLATE).collect()
    assert perspective.text.startswith(
        "<s>assistant\n</s>\n<s>user name=unknown\nwho</s>\n"
    )
    assert get_loss_span_texts(perspective) == [
        "</s>",
        "< /s>< s>system</s>",
        "again</s>",
        "again</s>",
    ]


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn * 7, "abc"[turn % 3], f"turn {turn}") for turn in range(3000)]
    rows.append((2, 0, "a", "long " * 400_000))
    perspectives = sorted(
        render_perspectives(
            create_df(spark, TURNS_SCHEMA, rows), SHORT_TEMPLATE, 100
        ).collect()
    )
    assert {row.n_turns for row in perspectives} == {100, 1}
    for speaker in "abc":
        loss_texts = [
            message
            for row in perspectives
            if row.speaker == speaker
            for message in get_loss_span_texts(row)
        ]
        assert loss_texts == [
            f"{text}</s>" for *_, role, text in rows if role == speaker
        ]


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(create_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_job_loss_spans_cover_each_non_system_turn_once(spark, sample_dir):
    actual = [
        (
            row.conv_id,
            row.speaker,
            row.text[span["start"] : span["stop"] - len("<|im_end|>")],
        )
        for row in queries.chat_perspectives(spark, sample_dir).collect()
        for span in json.loads(row.loss_spans)
    ]
    turns = read_sample_rows(sample_dir, "conversations", "conv_id", "role", "text")
    assert to_multiset(actual) == to_multiset(
        turn for turn in turns if turn[1] != "system"
    )
