"""End-to-end tests of the corpus pipeline on synthetic documents."""

import random

import pytest

import corpus_pipeline
from tallygrad.llm.frames import materialize
from tallygrad.llm.tables import SCHEMAS
from tallygrad.plans.scratch import create_small_df
from tests.llm.corpora import assert_columns_preserved, make_df, random_text


def write_tables(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(14)
    texts = {doc_id: random_text(rng, 100) for doc_id in range(40)}
    question = random_text(rng, 30)
    footer = f"\n{random_text(rng, 30)}\n{random_text(rng, 30)}"
    texts |= {doc_id: f"{texts[doc_id]} blorp" for doc_id in range(10)}
    texts |= {
        20: texts[20] + footer,
        21: texts[21] + footer,
        40: texts[22],
        41: texts[23] + " again",
    }
    texts |= {
        24: f"{texts[24]} {question}",
        42: None,
        43: "",
        None: random_text(rng, 20_000),
    }
    texts |= dict.fromkeys([44, 45], random_text(rng, 40))
    sources = ["web", "books", None]
    rows = [
        (doc_id, text, None, rng.choice(sources), len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id < 10)) for doc_id in range(2, 30)]
    folder = write_tables(spark, tmp_path, labels=labels, benchmark=[(1, question)])

    docs = input_df = make_df(spark, [*rows, rows[30]], SCHEMAS["documents"])
    expected = texts
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(10), [40], [41, 45], [24]]
    ):
        docs = materialize(stage(spark, docs, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if stage is corpus_pipeline.drop_repeated_lines:
            expected[21] = expected[21].removesuffix(footer)
        output_rows = docs.collect()
        assert {row.doc_id: row.text for row in output_rows} == expected
        assert docs.dtypes == input_df.dtypes and all(
            row.n_chars == len(row.text or "") for row in output_rows
        )

    mixed_df = corpus_pipeline.mix_sources(spark, docs, folder)
    mixed_rows = mixed_df.collect()
    assert_columns_preserved(mixed_df, input_df, mixed_rows)
    assert mixed_rows and all(row.text == expected[row.doc_id] for row in mixed_rows)
    assert [row.position for row in mixed_rows] == pytest.approx(
        sorted(row.position for row in mixed_rows)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "position",
    ]
