"""Tests for benchmark decontamination. All questions and documents are synthetic."""

import random
import re

import pytest

from tallygrad.llm import queries
from tallygrad.llm.decontamination import drop_contaminated, flag_contamination
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpora import assert_columns_preserved, make_df, random_text

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the harbour. "
    "How much further than {0} does {1} walk, if {0} starts before {1} does?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 3, 5, "miles")
SHORT_QUESTION = "Which river flows through old Paris?"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (8, SHORT_QUESTION),
    (9, None),
    (None, ""),
    (10, "Add 3 and 4"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id bigint, text string")


@pytest.fixture(scope="module")
def flags_by_case(spark) -> dict:
    rng = random.Random(5)
    variant = QUESTION_TEMPLATE.format(
        "Émile Roux", "Li", "1,200.5", "twenty-one", "km"
    )
    texts = {
        "verbatim": f"{random_text(rng, 20)}. {ORIGINAL_QUESTION} {random_text(rng, 20)}",
        "shouted": ORIGINAL_QUESTION.upper()
        .replace(" ", "\N{NO-BREAK SPACE}\n")
        .replace(",", "\N{EM DASH}"),
        "at the very end": f"{random_text(rng, 50_000)} {ORIGINAL_QUESTION}",
        "other values": variant,
        "two variants": f"{variant} {QUESTION_TEMPLATE.format('Bo', 'Cy', 8, 9, 'feet')}",
        "short": f"{random_text(rng, 9)} which river flows through old Cairo {random_text(rng, 9)}",
        "inconsistent": re.sub(
            "Tom|Ann", lambda _: random_text(rng, 1).title(), ORIGINAL_QUESTION
        ),
        "one name for two": QUESTION_TEMPLATE.format("Tom", "Tom", 3, 3, "miles"),
        "a phrase of it": f"{random_text(rng, 30)} and Ann walks 5 miles to the harbour {random_text(rng, 30)}",
        "generic": "Add 5 and 6",
        "null": None,
        "empty": "",
    }
    rows = flag_contamination(
        make_df(spark, enumerate(texts.values())), make_benchmark(spark)
    ).collect()
    return {list(texts)[row.doc_id]: row[1:] for row in rows}


@pytest.mark.parametrize("case", ["verbatim", "shouted", "at the very end"])
def test_flags_copied_questions(flags_by_case, case):
    assert flags_by_case[case] == (True, 1, 7, 1.0, False)


@pytest.mark.parametrize(
    "case, item_id", [("other values", 7), ("two variants", 7), ("short", 8)]
)
def test_flags_questions_with_substituted_values(flags_by_case, case, item_id):
    assert flags_by_case[case] == (True, 1, item_id, 1.0, True)


@pytest.mark.parametrize(
    "case",
    ["inconsistent", "one name for two", "a phrase of it", "generic", "null", "empty"],
)
def test_does_not_flag_clean_documents(flags_by_case, case):
    assert flags_by_case[case] == (False, 0, None, 0.0, False)


def test_items_with_few_literal_tokens_match_only_original_values(spark):
    measurements = "3 km 4 kg 5 ml 6 hours 7 cm 8 mg 9 miles"
    items = [
        "What is 17 times 23?",
        measurements,
        "日本の首都はどこですか？",
        "水的沸点是多少？",
        "2, 3, 5, 8",
        "Quokka",
    ]
    cases = [
        ("Quiz 1. What is 17 times 23? 391, of course.", 0, 1.0),
        (f"Row 12: {measurements} in all", 1, 1.0),
        ("It was 3 km 4 kg 5 ml 6 hours 7 cm in all", 1, 10 / 14),
        ("問題：日本の首都はどこですか？答えは東京です。", 2, 1.0),
        ("请问水的沸点是多少?一百度", 3, 1.0),
        ("1, 1, 2, 3, 5, 8, 13", 4, 1.0),
        ("a quokka smiles", 5, 1.0),
        ("What is 18 times 23?", None, 0.0),
        ("1 km 2 kg 3 ml 4 hours 5 cm 6 mg 7 miles", None, 0.0),
        ("中国の首都はどこですか？", None, 0.0),
        ("2, 8, 5, 3", None, 0.0),
    ]
    docs_df = make_df(spark, enumerate(text for text, _, _ in cases))
    flags_df = flag_contamination(
        docs_df, make_benchmark(spark, enumerate(items))
    ).drop("contaminated", "n_items")
    assert_same_rows(
        flags_df, [(doc_id, *case[1:], False) for doc_id, case in enumerate(cases)]
    )


def test_flags_variants_with_plurals_or_coincidentally_equal_values(spark):
    pump = "A pump fills it in {} and drains it in {}"
    shop = "A shop sells {} apples in the morning and then a further {} pears in the evening, so how many are sold"
    cases = [
        (pump.format("2 hours", "5 hours"), 0, 1.0),
        (shop.format(4, 9), 1, 1.0),
        (QUESTION_TEMPLATE.format("Bo", "Cy", 4, 4, "feet"), 2, 1.0),
        # Every window that extends past the 21st token contains both names.
        (QUESTION_TEMPLATE.format("Bo", "Bo", 4, 6, "feet"), 2, 21 / 29),
        (QUESTION_TEMPLATE.format("Tom", "Ann", 3, 3, "miles").lower(), 2, 1.0),
    ]
    items_df = make_benchmark(
        spark,
        enumerate(
            [pump.format("1 hour", "3 hours"), shop.format(6, 6), ORIGINAL_QUESTION]
        ),
    )
    flags_df = flag_contamination(
        make_df(spark, enumerate(text for text, _, _ in cases)), items_df
    )
    assert_same_rows(
        flags_df,
        [(doc_id, True, 1, *case[1:], True) for doc_id, case in enumerate(cases)],
    )


def test_drop_contaminated_matches_on_text_with_null_or_duplicate_ids(
    spark, like_large_data
):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine too"), (2, None)]
    docs_df = make_df(
        spark,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (None, SHORT_QUESTION),
            (None, SHORT_QUESTION),
        ],
    )
    result_df = drop_contaminated(docs_df, make_benchmark(spark))
    result_rows = result_df.collect()
    assert_same_rows([row[:2] for row in result_rows], clean_rows)
    assert_columns_preserved(result_df, docs_df, result_rows)


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contamination(
        make_df(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark(spark, [])
    )
    assert_same_rows(flags_df, [(1, False, 0, None, 0.0, False)])


def test_flags_benchmark_passages_in_sample_corpus(spark, medium):
    items = [item["text"] for item in read_table_rows(medium, "benchmark")]
    verbatim = {
        doc["doc_id"]
        for doc in read_table_rows(medium, "documents")
        if any(item in doc["text"] for item in items)
    }
    flagged = {
        row.doc_id
        for row in queries.contaminated_documents(spark, medium)
        .filter("contaminated")
        .collect()
    }
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)
