"""Block encoding of a corpus: each row holds the word hashes for a few megabytes of documents.

This lets operators that scan all n-grams several times tokenize once, and then shuffle whole blocks
instead of one row per word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallygrad.llm.frames import DOC_KEY_TYPE, doc_key
from tallygrad.llm.words import (
    NON_WHITESPACE_TABLE,
    Words,
    split_batches_by_size,
    to_utf8_bytes,
)

_BLOCK_SCHEMA = f"block_id bigint, docs array<{DOC_KEY_TYPE}>, n_words bigint, counts binary, vocabulary binary, words binary"


def pack(numbers: np.ndarray) -> bytes:
    """Encode non-negative integers at the smallest byte width that fits all, split into byte planes to compress well."""
    byte_width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return (
        bytes([byte_width])
        + numbers.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :byte_width]
        .T.tobytes()
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of `pack` into an integer array."""
    byte_planes = np.frombuffer(packed, np.uint8)[1:].reshape(packed[0], -1)
    value_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view(dtype).ravel()


@dataclass(frozen=True)
class Block:
    """A batch of documents, with per-document word counts in `counts` and concatenated word hashes in `words`.

    `block_id + i` is a globally unique id for the block's i-th document.
    """

    block_id: int
    docs: pa.StructArray
    counts: np.ndarray
    words: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        counts, vocabulary, words = (
            rows[name][row_index].as_py() for name in ("counts", "vocabulary", "words")
        )
        hashes = unpack(vocabulary, np.uint64)[unpack(words)]
        return cls(
            rows["block_id"][row_index].as_py(),
            rows["docs"][row_index].values,
            unpack(counts),
            hashes,
        )

    def only(self, numbers: np.ndarray) -> "Block":
        """Return a copy that keeps words only for the documents at indices `numbers`; the others become empty."""
        doc_mask = np.bincount(numbers, minlength=len(self.counts)) > 0
        return replace(
            self,
            counts=self.counts * doc_mask,
            words=self.words[np.repeat(doc_mask, self.counts)],
        )


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Encode `docs` as blocks, lowercasing A-Z and tokenizing on ASCII whitespace.

    Block membership depends on partitioning, so materialize the result before reading it more than once.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = Words.split(
                [text.lower() for text in to_utf8_bytes(batch["text"])],
                NON_WHITESPACE_TABLE,
            )
            encoded = pa.array(words.hashes()).dictionary_encode()
            yield pa.record_batch(
                {
                    "block_id": batch["row_id"][:1],
                    "docs": pa.ListArray.from_arrays([0, batch.num_rows], batch["doc"]),
                    "n_words": [len(encoded)],
                    "counts": [pack(words.counts)],
                    "vocabulary": [pack(encoded.dictionary.to_numpy())],
                    "words": [pack(encoded.indices.to_numpy())],
                }
            )

    return docs.select(
        monotonically_increasing_id().alias("row_id"), doc_key(), "text"
    ).mapInArrow(encode_blocks, _BLOCK_SCHEMA)
