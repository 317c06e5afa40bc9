"""Tests that each pipeline stage removes exactly the content it targets. All texts and labels are synthetic."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, random_words
from tests.support import collect_rows, collect_values
from tillhouse.llm.workspace import keep
from tillhouse.operators.frames import create_literal_df


def write_corpus_dir(spark, data_dir, docs, labels=(), items=()):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_literal_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(16)

    def make_text(n_words):
        return " ".join(random_words(rng, n_words))

    footer = "\n".join(make_text(5) for _ in range(3))
    article = make_text(300)
    question = make_text(20)
    body = make_text(60)
    texts = {n: f"{make_text(30)} zorbling" for n in range(20)}
    texts |= {
        20: f"{make_text(40)}\n{footer}",
        21: f"{body}\n{footer}",
        22: footer,
        23: article,
        24: f"{article} more",
    }
    texts |= {25: f"{question} {body[::-1]}", 26: f"{question} indeed"}
    expected = [{n: text for n, text in texts.items() if n >= 20}]
    for changes in ({21: body, 22: None}, {24: None}, {25: body[::-1], 26: None}):
        expected.append(
            {n: text for n, text in {**expected[-1], **changes}.items() if text}
        )

    docs = documents(spark, [*texts.items(), *EDGE_CASE_DOCUMENTS])
    docs = docs.withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            "score": F.lit("own"),
            "rejected": F.lit(7),
        }
    )
    data_dir = write_corpus_dir(
        spark, tmp_path, docs, [(n, int(n < 20)) for n in texts], [(1, question)]
    )
    input_dtypes = docs.dtypes
    for (_, stage), expected_texts in zip(
        corpus_pipeline.STAGES[:-1], expected, strict=True
    ):
        docs = keep(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        rows = [
            (n, text, text and len(text), "own")
            for n, text in [*expected_texts.items(), *EDGE_CASE_DOCUMENTS]
            if text != ""
        ]
        assert collect_rows(docs, "doc_id", "text", "n_chars", "score") == sort_rows(
            [*rows, (9002, "", 0, "own")]
        )
    manifest_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_values(manifest_df.filter("start = 0"), "doc_id") == collect_values(
        docs, "doc_id"
    )


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_dir(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )
