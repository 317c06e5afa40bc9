"""Tests for chat perspective rotation. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillhouse.llm.chat import ChatTemplate, rotate_perspectives
from tillhouse.operators.frames import create_literal_df

COMPACT_TEMPLATE = ChatTemplate("S:", "A:", "U ", ":", ";", " ")


def make_turns_df(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit(0) for name in ("message", "dialogue", "assistant", "mask")}
    )


def collect_perspectives(examples_df):
    """Return the full text and the spans selected by the loss mask for each conversation and participant."""
    texts = defaultdict(str)
    trained_parts = defaultdict(list)
    for row in sorted(examples_df.collect(), key=lambda row: row.segment):
        parts = [row.text[span.start : span.end] for span in row.mask]
        assert row.n_trained_chars == sum(map(len, parts))
        texts[row.conv_id, row.assistant] += row.text
        trained_parts[row.conv_id, row.assistant] += parts
    return {key: (text, trained_parts[key]) for key, text in texts.items()}


def test_each_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi 🙂"), (1, 2, "bo", "Yo")]
    rows += [(1, 3, "cy", "A:;"), (1, 4, "ann", "Bye")]
    assert collect_perspectives(
        rotate_perspectives(make_turns_df(spark, rows), template=COMPACT_TEMPLATE)
    ) == {
        (1, "ann"): (
            "S:Be kind; A:Hi 🙂; U bo:Yo; U cy:A:;; A:Bye; ",
            ["Hi 🙂;", "Bye;"],
        ),
        (1, "bo"): ("S:Be kind; U ann:Hi 🙂; A:Yo; U cy:A:;; U ann:Bye; ", ["Yo;"]),
        (1, "cy"): ("S:Be kind; U ann:Hi 🙂; U bo:Yo; A:A:;; U ann:Bye; ", ["A:;;"]),
    }


def test_nulls_ties_and_duplicates_render_in_deterministic_order(spark):
    rows = [
        (1, None, "bo", "last"),
        (1, 0, "bo", "b"),
        (1, 0, "bo", "a"),
        (1, 0, "bo", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "cy", ""), (2, 0, "system", "nobody answers")]
    assert collect_perspectives(
        rotate_perspectives(make_turns_df(spark, rows), template=COMPACT_TEMPLATE)
    ) == {
        (1, "bo"): ("A:a; A:a; A:b; U unknown:; A:last; ", ["a;", "a;", "b;", "last;"]),
        (None, "cy"): ("A:; ", [";"]),
    }


def test_long_conversation_splits_into_bounded_segments_without_data_loss(spark):
    rng = Random(1)
    rows = [
        (1, rng.randrange(5), rng.choice("abc"), "x" * rng.randrange(30))
        for _ in range(300)
    ]
    turns_df = make_turns_df(
        spark,
        [
            *rows,
            *[(1, 2, "d", "same")] * 40,
            (1, 9, "a", "y" * 50_000),
            (2, 0, "a", "short"),
        ],
    )
    segmented_df = rotate_perspectives(turns_df, segment_chars=400, segment_turns=10)
    assert collect_perspectives(segmented_df) == collect_perspectives(
        rotate_perspectives(turns_df)
    )
    assert segmented_df.agg(F.max("n_turns")).first()[0] == 10


def test_supports_custom_speaker_column(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "ann"), (1, 1, "user", "bo")]
    ).withColumn("name", F.upper("text"))
    text, trained_parts = collect_perspectives(
        rotate_perspectives(turns_df, speaker="name")
    )[1, "BO"]
    assert (
        text
        == "<|im_start|>user name=ANN\nann<|im_end|>\n<|im_start|>assistant\nbo<|im_end|>\n"
    )
    assert trained_parts == ["bo<|im_end|>"]


def test_empty_input_returns_no_examples_and_plan_has_no_python_udfs(spark):
    assert rotate_perspectives(make_turns_df(spark, [])).collect() == []
    assert "Python" not in get_physical_plan(
        rotate_perspectives(make_turns_df(spark, [(1, 0, "a", "x")]))
    )
