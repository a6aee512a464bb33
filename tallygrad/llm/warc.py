"""Read and write web pages as WARC archives compressed with a shared Zstandard dictionary.

Each file starts with a skippable frame containing the dictionary. Each record is compressed as a separate
frame to allow random access by offset, while the dictionary captures redundancy across records.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrad.llm.expressions import null_to_empty
from tallygrad.llm.frames import Materializer, workspace
from tallygrad.llm.warc_records import (
    DICTIONARY_MAGIC,
    PADDING_MAGIC,
    build_record,
    parse_record,
    read_frames,
    build_skippable_frame,
)
from tallygrad.plans.joins import lookup_join
from tallygrad.sources.filesystem import Location, publishing

_RECORD_SCHEMA = (
    "path string, offset bigint, length bigint, page_id bigint, url string, record_id string, record_type string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string, payload binary"
)
_ARCHIVE_SUFFIX = ".warc.zst"
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer settings. Files roll over at `archive_bytes`. Payloads under `min_revisit_bytes` are not deduplicated.

    The dictionary is capped at `dictionary_bytes`. It is trained on the records of `n_samples` hash-sampled
    pages, with each payload truncated to `sample_bytes`. The sample only affects file sizes.
    """

    level: int = 3
    archive_bytes: int = 32 << 20
    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 << 10
    n_samples: int = 2000
    sample_bytes: int = 16 << 10


def _train_dictionary(
    captures: DataFrame, payload_index: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    """Train a Zstandard dictionary on sampled records. Return empty bytes if there are too few to train on."""
    page_hash = xxhash64("page")
    max_hash = (
        payload_index.select(page_hash.alias("draw"))
        .orderBy("draw")
        .limit(settings.n_samples)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = captures.where(page_hash <= lit(max_hash)).select(
        "page", substring("payload", 1, settings.sample_bytes)
    )
    rows = sample.orderBy(page_hash, sample[1]).take(settings.n_samples)
    records = [
        build_record(page.asDict(), None, bytes(payload), date)
        for page, payload in rows
    ]
    dictionary_size = min(settings.dictionary_bytes, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(
            dictionary_size, records, k=256, d=8, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _with_revisit_originals(
    captures: DataFrame,
    payload_index: DataFrame,
    min_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Add an `original` column: the first page with the same payload for duplicates, and null otherwise."""
    first_page = F.min(struct(isnull("page.page_id"), "page"))["page"].alias("original")
    payload_groups = (
        payload_index.where(col("n_bytes") >= min_bytes)
        .groupBy("sha256")
        .agg(first_page, count("*").alias("n"))
    )
    originals = materializer(payload_groups.where("n > 1").drop("n"))
    revisits = lookup_join(payload_index, originals, ["sha256"], "page").where(
        col("page") != col("original")
    )
    revisits = materializer(revisits.select("page", "sha256", "original").distinct())
    return captures.join(revisits, ["page", "sha256"], "left").select(
        "page", "original", "payload"
    )


def write_archives(
    pages: DataFrame,
    output_dir: Location,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Atomically write one record per row (page_id, url, html) to `.warc.zst` files in a new directory.

    The payload is the UTF-8 html, of any length, or empty if null. Among pages with identical payloads, the one
    with the smallest page_id is a response record and the rest are revisit records. Null ids sort last and ties
    are broken by url; exact duplicates of a response row are also responses. Characters that are invalid in a URI
    are percent-encoded, and a null or empty url becomes `about:blank`. Empty input produces no records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = struct(col("page_id").cast("bigint").alias("page_id"), "url")
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        page.alias("page"),
        unhex(sha2(payload, 256)).alias("sha256"),
        payload.alias("payload"),
    )

    def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            settings.level, compression_dict, write_checksum=True
        )
        for batch in batches:
            for row, content in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                yield compressor.compress(
                    build_record(row["page"], row["original"], content.as_py(), date)
                )

    def build_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = compress_records(batches)
        for first_frame in frames:
            archive = pa.BufferOutputStream()
            archive.write(
                build_skippable_frame(DICTIONARY_MAGIC, dictionary)
                if dictionary
                else b""
            )
            archive.write(first_frame)
            while archive.tell() < settings.archive_bytes and (
                frame := next(frames, None)
            ):
                archive.write(frame)
            # Spark's text writer appends a newline to each row's raw bytes; it becomes this padding frame's content.
            archive.write(build_skippable_frame(PADDING_MAGIC, b"\n")[:-1])
            yield pa.record_batch(
                {"archive": pa.array([memoryview(archive.getvalue())], pa.binary())}
            )

    with publishing(
        pages.sparkSession, output_dir
    ) as staging, workspace() as materializer:
        payload_index = materializer(
            captures.select("page", "sha256", octet_length("payload").alias("n_bytes"))
        )
        dictionary = _train_dictionary(captures, payload_index, date, settings)
        records = _with_revisit_originals(
            captures, payload_index, settings.min_revisit_bytes, materializer
        )
        archives = records.mapInArrow(build_archives, "archive binary").select(
            col("archive").cast("string")
        )
        archives.write.option("maxRecordsPerFile", 1).text(
            str(staging), compression="none", lineSep="\n"
        )
        for name in staging.children():
            if name.endswith(".txt"):
                (staging / name).move_to(
                    staging / f"{name.removesuffix('.txt')}{_ARCHIVE_SUFFIX}"
                )


def read_archives(
    spark: SparkSession, archive_dir: Location, with_payloads: bool = True
) -> DataFrame:
    """Read the output of `write_archives` as one row per record, including its frame's path, offset and length.

    Checksums, lengths and digests are verified, and a corrupt archive fails the job. A revisit record has the
    size and digest of the full payload but a null payload, and `refers_to` is the page_id of its response.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    schema = schema if with_payloads else StructType(schema.fields[:-1])
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for frames in batched(
                    read_frames(memoryview(content.as_buffer())), _RECORDS_PER_BATCH
                ):
                    rows = [
                        {"path": path, "offset": offset, "length": length}
                        | parse_record(data)
                        for offset, length, data in frames
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_ARCHIVE_SUFFIX}")
        .load(str(archive_dir))
    )
    return files.select("path", "content").mapInArrow(parse_archives, schema)
