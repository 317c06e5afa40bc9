"""Chat formatting by perspective rotation: one training example for each participant of a dialogue."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import SPANS_TYPE, text_or_empty
from tillhouse.llm.workspace import keep
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals

SYSTEM_ROLE = "system"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A user's name goes between ``user_open`` and ``name_close``."""

    system_open: str = "<|im_start|>system\n"
    assistant_open: str = "<|im_start|>assistant\n"
    user_open: str = "<|im_start|>user name="
    name_close: str = "\n"
    close: str = "<|im_end|>"
    after_close: str = "\n"
    unknown_name: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    segment_chars: int = 1_000_000,
    segment_turns: int = 1_000,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the rest as named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``speaker`` names the speaker column. Turns
    with the role "system" stay system messages and belong to no participant. The result has ``conv_id``,
    ``assistant`` (the participant), ``segment``, ``n_turns``, ``text``, ``mask`` and ``n_trained_chars``.
    ``mask`` is the loss mask: zero-based, half-open character spans covering the participant's messages and their
    closing delimiters. It is computed from lengths, so delimiters inside the message text cannot shift it.

    A dialogue produces one row per participant (segment 0) unless it exceeds ``segment_chars`` characters, with
    each turn counting as at least ``segment_chars / segment_turns``. Longer dialogues are split across several
    rows; concatenating their text in ``segment`` order gives the full rendering.

    Null text is treated as empty. A null speaker is a user called ``unknown_name`` and is never the assistant.
    Null turn numbers sort last, ties are broken by speaker and text, and duplicate rows are all rendered. Rows
    with a null ``conv_id`` form one dialogue. Empty input and dialogues without participants produce no rows.
    Other columns are ignored.
    """
    is_system = F.col("role").eqNullSafe(SYSTEM_ROLE)
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.when(~is_system, F.col(speaker).cast("string")).alias("speaker"),
        is_system.alias("is_system"),
        text_or_empty().alias("text"),
    )
    messages = turns.select(
        F.struct(F.col("conv_id").alias("id")).alias("dialogue"),
        message.alias("message"),
    )
    weight = F.greatest(
        F.length("message.text"), F.lit(-(-segment_chars // segment_turns))
    ).cast("bigint")

    dialogue_weights = messages.groupBy("dialogue").agg(F.sum(weight).alias("weight"))
    oversized = keep(
        dialogue_weights.filter(F.col("weight") > segment_chars).select("dialogue")
    )
    if oversized.isEmpty():
        return _render_examples(_group_by_dialogue(messages), template)
    unsegmented = _group_by_dialogue(
        lookup(messages, oversized, "dialogue", "left_anti")
    )
    segmented = _group_by_segment(
        lookup(messages, oversized, "dialogue", "left_semi"), weight, segment_chars
    )
    return _render_examples(unsegmented.unionByName(segmented), template)


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_list("message")).alias("messages")


def _group_by_dialogue(messages: DataFrame) -> DataFrame:
    """Group messages by dialogue before exploding by participant, so each turn is shuffled only once."""
    participant = F.explode(F.array_compact(F.array_distinct("messages.speaker")))
    dialogues = messages.groupBy("dialogue").agg(_collect_sorted_messages())
    return dialogues.select(
        "*", F.lit(0).cast("bigint").alias("segment"), participant.alias("assistant")
    )


def _group_by_segment(
    messages: DataFrame, weight: Column, segment_chars: int
) -> DataFrame:
    """Group messages into segments by a range-partitioned running total, so no task holds a whole dialogue."""
    with_ids = keep(messages.withColumn("serial", F.monotonically_increasing_id()))
    with_offsets = with_running_totals(
        with_ids, ["dialogue"], ["message", "serial"], weight=weight
    )
    segments = with_offsets.groupBy(
        "dialogue", F.expr(f"weight_before div {segment_chars}").alias("segment")
    )
    participants = (
        with_ids.select("dialogue", F.col("message.speaker").alias("assistant"))
        .dropna()
        .distinct()
    )
    return lookup(
        segments.agg(_collect_sorted_messages()),
        participants,
        "dialogue",
        "inner",
        keys_like=with_ids,
    )


def _render_examples(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    def is_assistant(message: Column) -> Column:
        return message["speaker"].eqNullSafe(F.col("assistant"))

    def render_header(message: Column) -> Column:
        name = F.coalesce(message["speaker"], F.lit(template.unknown_name))
        user_header = F.concat(
            F.lit(template.user_open), name, F.lit(template.name_close)
        )
        header = F.when(message["is_system"], template.system_open).when(
            is_assistant(message), template.assistant_open
        )
        return header.otherwise(user_header)

    def render_message(message: Column) -> Column:
        return F.concat(
            render_header(message),
            message["text"],
            F.lit(template.close + template.after_close),
        )

    def make_state(position: Column, mask: Column) -> Column:
        return F.struct(position.alias("position"), mask.alias("mask"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["position"] + F.length(render_header(message))
        end = start + F.length(message["text"]) + len(template.close)
        spans = F.array_append(
            acc["mask"], F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + len(template.after_close),
            F.when(is_assistant(message), spans).otherwise(acc["mask"]),
        )

    examples = perspectives.select(
        F.col("dialogue.id").alias("conv_id"),
        "assistant",
        "segment",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        F.aggregate(
            "messages", make_state(F.lit(0), F.array().cast(SPANS_TYPE)), update_state
        )["mask"].alias("mask"),
    )
    n_trained_chars = F.aggregate(
        "mask", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return examples.withColumn("n_trained_chars", n_trained_chars)
