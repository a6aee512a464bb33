"""Canonicalize texts into templates with typed placeholders for numbers, names and units. Runs on executors."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrad.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    lower_case,
    mix64,
    group_indices,
    to_utf8_bytes,
    replace_unicode_punctuation,
)

LITERAL, NUMBER, NAME, UNIT = range(4)
CANONICAL_FORMS = NAMED, CASELESS, VERBATIM = range(3)

# Scripts without spaces between words (Thai, Lao, Burmese, Khmer, Chinese, Japanese), plus symbols and emoji.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF"
    r"\u00D7\u00F7\u2190-\u2BFF\uFE00-\uFE6F\U0001F000-\U0003FFFF]+"
)
# CJK brackets and full-width punctuation.
_UNSPACED_PUNCTUATION_PATTERN = re.compile(
    r"[\u3008-\u301F\uFF01-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]"
)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half
"""
# Units of length, mass, volume, time, speed, currency and proportion. Only tagged as units directly after a number.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers metre metres kilometre
    kilometres inch inches ft foot feet yard yards mi mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph knots
    cent cents dollar dollars euro euros yen usd eur gbp
    percent degree degrees
"""
# Common sentence-initial English words, which are not tagged as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute determine do does each every explain find for from given he
    her his how i if in is it its let of on she since so solve suppose that the their then there these they this to we
    what when where which while who why with write you
"""


def _hash_word_list(word_list: str) -> np.ndarray:
    return Words.split([word_list.encode()], ALPHANUMERIC_TABLE).hashes()


def _is_in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(_hash_word_list(word_list))).to_numpy(
        zero_copy_only=False
    )


def _singularize_unit_hashes(hashes: np.ndarray) -> np.ndarray:
    """Map each unit hash to the hash of its singular form."""
    units = UNIT_WORDS.split()
    plural_to_singular = {f"{unit}s": unit for unit in units if len(unit) > 1} | {
        "feet": "foot",
        "inches": "inch",
    }
    unit_indices = pc.index_in(
        pa.array(hashes), pa.array(_hash_word_list(UNIT_WORDS))
    ).to_numpy()
    return _hash_word_list(
        " ".join(plural_to_singular.get(unit, unit) for unit in units)
    )[unit_indices]


def _segment_unspaced_scripts(text: bytes) -> bytes:
    """Insert spaces so that each character of an unspaced script becomes a separate token."""
    if text.isascii():
        return text
    decoded = _UNSPACED_PUNCTUATION_PATTERN.sub(" ", text.decode(errors="replace"))
    return _UNSPACED_SCRIPT_PATTERN.sub(
        lambda match: f" {' '.join(match[0])} ", decoded
    ).encode()


@dataclass(frozen=True)
class Templates:
    """Flattened tokens for a batch of texts. Each token has a kind and a hash of its lowercased words."""

    kinds: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_words(
        cls,
        kinds: np.ndarray,
        hashes: np.ndarray,
        text_indices: np.ndarray,
        n_texts: int,
    ) -> "Templates":
        """Build templates, merging adjacent same-kind placeholders so `1,200.5` and `Mary Ann` are one token each."""
        is_start = np.ones(len(kinds), bool)
        is_start[1:] = (
            (kinds[1:] == LITERAL)
            | (kinds[1:] != kinds[:-1])
            | (text_indices[1:] != text_indices[:-1])
        )
        values = hashes[is_start]
        continuations = np.flatnonzero(~is_start)
        token_indices = continuations - np.arange(1, len(continuations) + 1)
        # Include each word's offset within its token in the hash, so that `1 2 3` and `1 3 2` differ.
        np.add.at(
            values,
            token_indices,
            mix64(
                hashes[continuations]
                + (continuations - np.flatnonzero(is_start)[token_indices]).view(
                    np.uint64
                )
            ),
        )
        return cls(
            kinds[is_start],
            values,
            np.bincount(text_indices[is_start], minlength=n_texts),
        )

    @property
    def symbols(self) -> np.ndarray:
        """The match key of each token: the word hash for a literal, or the kind hash for a placeholder."""
        return np.where(
            self.kinds == LITERAL,
            self.values,
            mix64(np.arange(4, dtype=np.uint64))[self.kinds],
        )


def canonicalize(texts: pa.Array) -> tuple[Templates, Templates, Templates]:
    """Return the three `CANONICAL_FORMS` of the texts, all lowercased and stripped of punctuation.

    `NAMED` treats capitalized words as names. `CASELESS` has no name placeholders, so a copy with different
    casing still matches its original. `VERBATIM` has no placeholders and tokenizes unspaced scripts
    by character, so the boundaries of a copied passage do not merge with the surrounding text.
    """
    cased_texts = [replace_unicode_punctuation(text) for text in to_utf8_bytes(texts)]
    lower_texts = [lower_case(text) for text in cased_texts]
    words = Words.split(lower_texts, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    prefixes = words.heads(4)
    text_indices = group_indices(words.counts)

    segmented_texts = [_segment_unspaced_scripts(text) for text in lower_texts]
    verbatim_words = (
        words
        if segmented_texts == lower_texts
        else Words.split(segmented_texts, ALPHANUMERIC_TABLE)
    )
    verbatim_hashes = (
        hashes.copy() if verbatim_words is words else verbatim_words.hashes()
    )
    verbatim = Templates(
        np.full(len(verbatim_hashes), LITERAL, np.uint8),
        verbatim_hashes,
        verbatim_words.counts,
    )

    is_number = (
        prefixes.astype(np.uint8) - np.uint8(ord("0")) < 10
    ) | _is_in_word_list(hashes, NUMBER_WORDS)
    kinds = is_number * np.uint8(NUMBER)
    unit_candidates = (
        np.flatnonzero(is_number[:-1] & (text_indices[:-1] == text_indices[1:])) + 1
    )
    unit_indices = unit_candidates[
        _is_in_word_list(hashes[unit_candidates], UNIT_WORDS)
    ]
    kinds[unit_indices], hashes[unit_indices] = UNIT, _singularize_unit_hashes(
        hashes[unit_indices]
    )
    caseless = Templates.of_words(kinds, hashes, text_indices, len(texts))

    capitalized = np.flatnonzero(
        (Words.split(cased_texts, ALPHANUMERIC_TABLE).heads(4) != prefixes)
        & (kinds == LITERAL)
    )
    kinds[capitalized[~_is_in_word_list(hashes[capitalized], SENTENCE_OPENERS)]] = NAME
    return (
        Templates.of_words(kinds, hashes, text_indices, len(texts)),
        caseless,
        verbatim,
    )
