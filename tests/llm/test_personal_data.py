"""Tests for PII detection and redaction. All addresses, accounts and numbers are synthetic."""

import random
import re

from pyspark.sql.functions import col

from tallygrad.llm import queries
from tallygrad.llm.personal_data import find_personal_data, redact
from tests.helpers import assert_same_rows, explain_plan, read_table_rows
from tests.llm.corpora import make_df


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = []
    for kind, (pattern, is_valid) in REFERENCE_RULES.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def detect_personal_data(spark, texts) -> list:
    return sorted(find_personal_data(make_df(spark, enumerate(texts))).collect())


def test_optimized_patterns_match_reference(spark):
    rng = random.Random(9)
    fragments = [*"@@..--+ ()_a01é🙂\n", "a@b.c", "255.", "256", "0" * 22, "9" * 22]
    fragments += ["1.2.3", "4111 1111 1111 1111", "+1 555"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = [
        [span[:3] for span in row.spans if span.kind in REFERENCE_RULES]
        for row in detect_personal_data(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 now": ("Pay to <iban> now", [0.85]),
        "IBAN DE89370400440532013000.": ("IBAN <iban>.", [1.0]),
        "IBAN DE88370400440532013000.": None,
        "My SSN is 123-45-6789": ("My SSN is <ssn>", [0.75]),
        "Part 123-45-6789": None,
        "My SSN is 666-45-6789": None,
        "Routing 123456780": ("Routing <routing>", [0.65]),
        "Routing 123456781": None,
        "Call (555) 010-4477": ("Call <local_phone>", [0.75]),
        "Sizes 555 010 4477": None,
        "Call +1 (555) 010-4477": ("Call <phone>", [1.0]),
        "🙂 card 4111-1111-1111-1111": ("🙂 card <card>", [1.0]),
        "Order 4111-1111-1111-1111": ("Order <card>", [0.55]),
        "Version 1.2.3.4": ("Version <ip>", [0.5]),
        "jo@10.0.0.1 and jo@b.org": ("<email> and <email>", [0.9, 0.75, 0.9]),
    }
    actual = [
        (row.redacted, [span.score for span in row.spans])
        for row in detect_personal_data(spark, cases)
    ]
    assert actual == [expected or (text, []) for text, expected in cases.items()]


def test_handles_long_repetitive_text_and_many_spans(spark):
    long_texts = [
        "7" * 200_000,
        "7 " * 100_000,
        "a" * 200_000 + " @",
        "+1" + "(" * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    rows = detect_personal_data(spark, [*long_texts, "é a@b.cd " * 2000])
    assert [len(row.spans) for row in rows] == [0, 0, 0, 0, 1, 2000]
    assert [span.start for span in rows[-1].spans] == list(range(2, 18_000, 9))


def test_handles_nulls_duplicates_and_empty_input(spark):
    actual = find_personal_data(
        make_df(spark, [(None, None), (1, ""), (1, "")])
    ).collect()
    assert_same_rows(actual, [(None, [], None), (1, [], ""), (1, [], "")])
    assert find_personal_data(make_df(spark, [])).isEmpty()


def test_sample_corpus_spans_match_reference_without_python_udfs(spark, sample):
    result_df = queries.personal_data_spans(spark, sample)
    assert not re.search("Python|Arrow", explain_plan(result_df))
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample, "documents")}
    for row in result_df.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
    assert not texts


def test_redaction_matches_reference_for_nested_adjacent_and_disjoint_spans(spark):
    rng, rows, expected = random.Random(5), [], {}
    for doc_id in range(40):
        text = "".join(rng.choices("ab\né😀", k=rng.choice([1, 256, 512, 1500])))
        starts = sorted(rng.choices(range(len(text)), k=rng.randrange(12)))
        spans = [
            (f"k{offset}", offset, min(len(text), offset + rng.choice([1, 5, 300])))
            for offset in starts
        ]
        segments, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                segments.append(f"{text[cursor:start]}<{kind}>")
            cursor = max(cursor, end)
        rows.append((doc_id, text, spans))
        expected[doc_id] = "".join(segments) + text[cursor:]
    rows += [(40, "abcd", [("x", 0, 2), ("y", 2, 4)]), (41, None, [])]
    schema = "doc_id int, text string, spans array<struct<kind: string, start: int, end: int>>"
    redacted_df = spark.createDataFrame(rows, schema).select(
        "doc_id", redact(col("text"), col("spans"))
    )
    assert dict(redacted_df.collect()) == expected | {40: "<x><y>", 41: None}


def test_redacts_all_emails_in_long_document(spark):
    docs_df = spark.createDataFrame(
        [(1, "é ann@mail.test\n" * 50_000)], "doc_id bigint, text string"
    )
    assert (
        find_personal_data(docs_df).select("redacted").first()[0]
        == "é <email>\n" * 50_000
    )
