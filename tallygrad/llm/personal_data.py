"""Personal data (PII) detection using regex patterns, validators and context-based scoring.

Everything is a column expression, so a corpus is scanned in one pass without a shuffle. The patterns
use possessive quantifiers and lookbehinds to run in linear time and avoid stack overflows on any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    forall,
    get,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallygrad.llm.expressions import bind_once, null_to_empty, prefix_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

_PAGE_CHARS = 256
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    match: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn(digit, position)` over the digits, with position 0 at the rightmost digit."""
    terms = transform(
        split(reverse(_extract_digits(match)), ""),
        lambda digit, position: term_fn(F.ascii(digit) - 48, position),
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def passes_luhn(match: Column) -> Column:
    """Validate the Luhn checksum used by payment card and device numbers."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(match, luhn_term) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN checksum: with the first four characters moved to the end, the value must be 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code <= ord("9"), 10 * remainder + code - 48).otherwise(
                100 * remainder + code - 55
            )
            % 97
        )

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_routing_checksum(match: Column) -> Column:
    return (
        _weighted_digit_sum(
            match, lambda digit, position: digit * get(lit([1, 7, 3]), position % 3)
        )
        % 10
        == 0
    )


def _digit_count_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] | None = None
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(
        min_digits, max_digits
    ) & (check(match) if check else lit(True))


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    `pattern` finds leftmost, non-overlapping candidate matches. A match that fails `validator` is
    dropped, and its substrings are not retried. Valid matches start at `score`, which increases if a
    `supporting` keyword is nearby and decreases if a `doubting` keyword is. `cue` is a cheap prefilter
    pattern that every match must contain.
    """

    kind: str
    pattern: str
    cue: str
    score: float
    validator: Callable[[Column], Column] = lambda match: lit(True)
    supporting: str = ""
    doubting: str = "example sample test dummy"


# These four reach the default minimum score regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        score=0.9,
        supporting="email mail contact",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cue="[0-9]",
        score=0.75,
        validator=_has_valid_octets,
        supporting="ip address host client server",
        doubting="version release build section chapter",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        cue="[0-9]",
        score=0.8,
        validator=_digit_count_validator(14, 19, passes_luhn),
        supporting="card credit debit visa mastercard amex payment",
        doubting="order invoice tracking serial example test",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cue="[0-9]",
        score=0.75,
        validator=_digit_count_validator(10, 15),
        supporting="phone telephone tel call mobile fax",
    ),
)

# Of these, only an IBAN is accepted on its checksum alone. The others need a supporting keyword.
ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9][A-Z0-9]{0,2})?)(?!\w)",
        cue="[0-9]",
        score=0.85,
        validator=passes_mod_97,
        supporting="iban account bank transfer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cue="[0-9]",
        score=0.4,
        validator=lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        supporting="ssn social security taxpayer",
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        cue="[0-9]",
        score=0.3,
        validator=_has_valid_routing_checksum,
        supporting="routing aba transit",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9]\x20.)[0-9]{2,3}+\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        cue="[0-9]",
        score=0.4,
        validator=_digit_count_validator(10, 11),
        supporting="phone telephone tel call mobile fax",
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + ADDITIONAL_RECOGNIZERS


def _contains_keyword(context: Column, keywords: str) -> Column:
    return (
        context.rlike(rf"(?i)\b(?:{'|'.join(keywords.split())})\b").cast("int")
        if keywords
        else lit(0)
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans that one recognizer finds in the text.

    Gaps and matches alternate, so their cumulative lengths give the end offset of each match.
    """

    def score_matches(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            has_positive = _contains_keyword(context, recognizer.supporting)
            has_negative = _contains_keyword(context, recognizer.doubting)
            score = F.round(
                least(
                    recognizer.score
                    + CONTEXT_BONUS * has_positive
                    - CONTEXT_PENALTY * has_negative,
                    lit(1),
                ),
                6,
            )
            span = struct(
                ends[i] - length(match), lit(rank), ends[i], lit(recognizer.kind), score
            )
            return when(recognizer.validator(match), span)

        return array_compact(transform(matches, build_span)).cast(_SPANS_TYPE)

    def locate_matches(matches: Column) -> Column:
        def spans_from_gaps(gaps: Column) -> Column:
            lengths = transform(
                matches, lambda match, i: length(gaps[i]) + length(match)
            )
            return bind_once(
                prefix_sums(lengths), lambda ends: score_matches(matches, gaps, ends)
            )

        return when(
            size(matches) > 0,
            bind_once(split(text, recognizer.pattern), spans_from_gaps),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(bind_once(matches, locate_matches), array().cast(_SPANS_TYPE))


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score) spans of personal data; empty for a null or empty text.

    Texts of any length are searched in full. Offsets are 0-based code points, and `end` is exclusive.
    Spans are sorted by start, then by the order of `recognizers`. Spans of different kinds may overlap.
    """

    def run_recognizers(full_text: Column) -> Column:
        spans_by_prefilter: dict[str, list[Column]] = {}
        for rank, recognizer in enumerate(recognizers):
            spans_by_prefilter.setdefault(recognizer.cue, []).append(
                _find_recognizer_spans(full_text, recognizer, rank)
            )
        empty_spans = array().cast(_SPANS_TYPE)
        span_arrays = (
            when(full_text.rlike(prefilter), concat(*spans)).otherwise(empty_spans)
            for prefilter, spans in spans_by_prefilter.items()
        )
        return concat(empty_spans, *span_arrays)

    def drop_rank(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    accepted_spans = F.filter(
        bind_once(null_to_empty(text), run_recognizers),
        lambda span: span["score"] >= min_score,
    )
    return transform(sort_array(accepted_spans), drop_rank)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return code points [start, end) of a text split into fixed-size pages.

    Paging avoids scanning from the first byte of the whole string on every lookup.
    """
    first_page, last_page = (
        (position / _PAGE_CHARS).cast("int") for position in (start, end)
    )
    joined_pages = array_join(
        transform(sequence(first_page, last_page), lambda i: get(pages, i)), ""
    )
    return substr(joined_pages, start % _PAGE_CHARS + 1, end - start)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a `<kind>` placeholder, merging overlapping spans. A null text stays null.

    `spans` must be sorted by start. Runtime grows with the text length plus the span count, not their product.
    """

    def replace_spans(bound_spans: Column, ends: Column, pages: Column) -> Column:
        # With the ends sorted independently, a span overlaps no earlier span if and only if
        # as many spans have ended before it as have started.
        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                _paged_substring(pages, ends[i], span["start"]),
                lit("<"),
                span["kind"],
                lit(">"),
            )
            return when(span["start"] >= ends[i], segment)

        return concat(
            array_join(transform(bound_spans, build_segment), ""),
            substr(text, element_at(ends, -1) + 1),
        )

    def apply_redactions(bound_spans: Column) -> Column:
        sorted_ends = sort_array(array_append(bound_spans["end"], 0))
        text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        redacted = bind_once(
            sorted_ends,
            lambda ends: bind_once(
                text_pages, lambda pages: replace_spans(bound_spans, ends, pages)
            ),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return bind_once(spans, apply_redactions)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row (doc_id, spans, redacted) for each input row (doc_id, text). Ids may be null or duplicated."""
    docs_with_spans = docs.select(
        "doc_id", "text", find_spans("text", recognizers, min_score).alias("spans")
    )
    return docs_with_spans.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )
