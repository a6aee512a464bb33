"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes. Runs on executors."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Approximate amount of text a task processes at a time, to bound memory usage.
BATCH_BYTES = 4 << 20

# Byte class lookup tables: a word is a run of bytes of the same class, and class 0 is the delimiter.
NON_WHITESPACE_TABLE = bytes(0 if bytes([byte]).isspace() else 1 for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    (
        2
        if bytes([byte]).isdigit()
        else 1 if bytes([byte]).isalpha() or byte >= 0x80 else 0
    )
    for byte in range(256)
)

# Latin-1 symbols, general punctuation, currency symbols and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    r"[\u0080-\u00BF\u2000-\u206F\u20A0-\u20CF\u3000-\u3003\uFEFF]"
)
# SplitMix64 constants.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the sizes of contiguous groups."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (left, right) pairs. Values must be non-negative and below 2^31."""
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized slices of up to roughly `target_bytes` of `text`."""
    for batch in batches:
        sizes = np.fromiter(
            (
                text.as_buffer().size + 1 if text.is_valid else 1
                for text in batch["text"]
            ),
            np.int64,
        )
        if len(sizes):
            end_offsets = np.cumsum(sizes)
            slice_ids = (
                (end_offsets - sizes)
                * -(-end_offsets[-1] // target_bytes)
                // end_offsets[-1]
            )
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, length in zip(starts, np.diff(starts, append=len(sizes))):
                yield batch.slice(start, length)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def replace_unicode_punctuation(text: bytes) -> bytes:
    """Replace non-ASCII punctuation with spaces."""
    return (
        text
        if text.isascii()
        else _UNICODE_PUNCTUATION_PATTERN.sub(
            " ", text.decode(errors="replace")
        ).encode()
    )


def lower_case(text: bytes) -> bytes:
    """Lowercase UTF-8 text, including non-ASCII characters."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of a shared buffer. `counts` is the word count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], byte_classes: bytes) -> "Words":
        data = b" ".join([b"", *texts, b" " * 8])
        classes = np.frombuffer(data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_indices = np.flatnonzero(classes[boundaries])
        starts = boundaries[start_indices]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        return cls(
            data,
            starts,
            boundaries[start_indices + 1] - starts,
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Read `n_bytes` (1 to 8) at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & (
            ~np.uint64(0) >> (64 - 8 * n_bytes).view(np.uint64)
        )

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most 8) of each word as a uint64."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(mix64(self.heads(8)) + self.lengths.view(np.uint64) * _GOLDEN)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * (positions_in_group(n_extra_blocks) + 1)
        remaining_bytes = self.lengths[word_indices] - offsets
        blocks = self._read(
            self.starts[word_indices] + offsets, np.minimum(remaining_bytes, 8)
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(blocks) + remaining_bytes.view(np.uint64) * _GOLDEN),
        )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word. N-grams at the start of a text have fewer than `n` words."""
    text_starts = (np.cumsum(counts) - counts)[counts > 0]
    ngrams = word_hashes
    for _ in range(n - 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = 0
        prefix_hashes *= _GOLDEN
        ngrams = np.add(prefix_hashes, word_hashes, out=prefix_hashes)
    return ngrams
