"""Tests for the abuse grammar and its learned lexicon. All insults, threats and other texts are synthetic."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    random_words,
)
from tests.support import collect_rows, collect_values
from tillhouse.llm.grammar import ABUSE, build_abuse_grammar, build_cascade
from tillhouse.llm.toxicity import ClauseFinder, learn_lexicon, score_toxicity
from tillhouse.operators.frames import create_literal_df


@pytest.fixture(scope="module")
def grammar():
    return build_abuse_grammar()


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def transduce(transducer, symbols):
    paths = [(0, (), 1.0)]
    for symbol in symbols:
        paths = [
            (next_state, (*outputs, output), path_weight * weight)
            for state, outputs, path_weight in paths
            for next_state, output, weight in transducer.arcs[state][symbol]
        ]
    return {outputs: weight for _, outputs, weight in paths}


def test_composed_transducer_matches_stages_applied_sequentially(grammar):
    rng, stages = Random(13), build_cascade()
    for _ in range(300):
        symbols = tuple(rng.choices(range(ABUSE), k=10))
        expected = {symbols: 1.0}
        for stage in stages:
            expected = {
                out: w * stage_w
                for seq, w in expected.items()
                for out, stage_w in transduce(stage, seq).items()
            }
        assert transduce(grammar, symbols) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You are an IDIOT.", [("insult", 1.0)]),
        ("What an idiot", [("insult", 0.75)]),
        ("You aren’t an idiot", [("insult", 0.25)]),
        ("No, you are an idiot", [("insult", 1.0)]),
        (
            "Somebody said, you are an idiot. You moron!",
            [("insult", 0.35), ("insult", 1.0)],
        ),
        ("“Go away. You idiot” is rude", [("insult", 0.35)]),
        ('An open " ends with its line\nyou idiot', [("insult", 1.0)]),
        ("You are a pig", [("insult", 0.8)]),
        ("The pig is in the barn", []),
        ("I'll stab you", [("threat", 0.95)]),
        ("I will never hurt you", [("threat", 0.95 * 0.25)]),
        ("Go kill yourself", [("threat", 0.7)]),
        ("This will kill the process", [("threat", 0.95 * 0.3)]),
        ("Weeds kill the lawn", []),
        ("Du Dummkopf🙂", [("insult", 1.0)]),
        pytest.param(
            "Fine. " * 100 + "You zorbling",
            [("insult", 0.9)],
            id="a stem in a long text",
        ),
        ("you zorbling", [("insult", 1.0)]),
        ("you grim grimace", [("insult", (1 - 0.7**2) / 0.75)]),
        ("you grimace", []),
    ],
)
def test_clause_weight_depends_on_context(grammar, text, expected):
    (clauses,) = ClauseFinder(grammar, {"zorb": 0.9, "grim ": 0.4})(
        pa.array([text])
    ).to_pylist()
    assert [
        (clause["kind"], pytest.approx(clause["weight"])) for clause in clauses
    ] == expected


def test_stem_weights_reflect_standalone_predictive_strength(spark):
    def marker_words(n):
        if n % 5:
            return ["grumble"] * (n % 20 == 1)
        if n < 60:
            return ["bystander", *[f"zorb{n}"] * 40]
        return [f"zorb{n}"] if n < 300 else ["grumble"] * 3

    rng = Random(14)
    rows = [
        (n, " ".join(random_words(rng, 30, 200) + marker_words(n))) for n in range(500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (9001, 1),
        (9007, 0),
        (777, 1),
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    lexicon = learn_lexicon(docs_df, labels(spark, label_rows))
    assert lexicon.keys() == {"zorb", "grumble "}
    unseen_df = documents(
        spark, enumerate(["Zorbish", "Grumble.", "Grumble. Grumble.", "Bystander"])
    )
    assert collect_values(
        score_toxicity(unseen_df, lexicon).filter("score >= 0.5"), "doc_id"
    ) == [0, 2]
    assert learn_lexicon(docs_df, labels(spark, label_rows), max_examples=5) == {}


def test_clause_weights_combine_and_edge_case_rows_score_zero(spark):
    toxic_text = "Fine. " * 20_000 + "What an idiot! Such a moron"
    scored_df = score_toxicity(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, toxic_text)]).withColumn(
            "score", F.lit("old")
        )
    )
    expected = [
        (1, 1 - 0.25**2, ["what an idiot", "such a moron"]),
        *((n, 0.0, []) for n, _ in EDGE_CASE_DOCUMENTS),
    ]
    assert collect_rows(scored_df, "doc_id", "score", "clauses.words") == sort_rows(
        expected
    )
    assert_extra_columns_preserved(scored_df)


def test_empty_inputs_return_empty_results(spark, grammar):
    assert learn_lexicon(documents(spark, EDGE_CASE_DOCUMENTS), labels(spark, [])) == {}
    assert score_toxicity(documents(spark, [])).collect() == []
    assert ClauseFinder(grammar, {})(pa.array([""])).to_pylist() == [[]]
