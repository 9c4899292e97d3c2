"""Convert multi-speaker conversations into one training example per participant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.operators.ordering import with_row_number

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers for each message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or " " in marker for marker in (self.start, self.end)):
            raise ConfigurationError(
                "a marker needs two or more characters and no space"
            )

    def defuse(self, text: Column) -> Column:
        """Escape markers in the input text by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `turns` has `conv_id`, `turn`, `role` (the speaker) and `text`; other columns are ignored. The
    other speakers become named users, and `system` turns keep their role. To bound row size,
    conversations are split into segments of at most `segment_turns` turns. Each segment is
    rendered once for every participant who speaks in it.

    The result has `conv_id`, `segment`, `speaker`, `n_turns`, `text`, `n_trained_chars` and
    `loss_spans`: the zero-based, half-open code point ranges of the speaker's messages, including
    their end markers. Everything else is masked from the loss.

    Null text is treated as empty. A null role becomes a user named `unknown` and gets no example.
    Null turn numbers sort first, ties are broken by role and text hash, and duplicate rows are
    kept. Rows with a null `conv_id` form one conversation. Segments without participants produce
    no rows.
    """
    if segment_turns < 1:
        raise ConfigurationError("segment_turns must be positive")
    content = template.defuse(F.coalesce("text", F.lit(""))).alias("content")
    turns = turns.select(
        "conv_id", "turn", "role", content, F.xxhash64("text").alias("tie")
    )
    numbered_turns = with_row_number(
        turns, "ordinal", ["turn", "role", "tie"], keys=["conv_id"]
    )
    segment = F.floor(F.col("ordinal") / segment_turns).alias("segment")
    segments = numbered_turns.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "role", "content"))).alias(
            "turns"
        )
    )

    participants = F.array_distinct(
        F.filter(F.col("turns.role"), lambda role: role != SYSTEM)
    )
    messages = F.transform(
        "turns", lambda turn: _render_message(turn, F.col("speaker"), template)
    )
    perspectives = segments.withColumn("speaker", F.explode(participants)).withColumn(
        "turns", messages
    )
    rendered = F.transform(
        "turns", lambda message: F.concat(message["head"], message["body"])
    )
    examples = perspectives.select(
        "conv_id",
        "segment",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "\n").alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )
    trained_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return examples.withColumn("n_trained_chars", trained_chars)


def _render_message(turn: Column, speaker: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["role"].eqNullSafe(speaker)
    name = F.regexp_replace(
        F.coalesce(turn["role"], F.lit(UNKNOWN_SPEAKER)), r"\s", "_"
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["role"] == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), template.defuse(name)))
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat(turn["content"], F.lit(template.end)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["head"])
        stop = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(message["is_own"], appended).otherwise(acc["spans"])
        return F.struct((stop + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
