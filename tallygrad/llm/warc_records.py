"""Serialize and parse WARC 1.1 records and `.warc.zst` frames. Runs on executors."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

from tallygrad.errors import MalformedInputError

# Zstandard skippable frames use magic numbers 0x184D2A50 to 0x184D2A5F. WARC reserves one for the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_DEFAULT_URL = "about:blank"
_READ_BYTES = 1 << 14


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else _DEFAULT_URL


def _record_id(page_id: int | None, target_uri: str, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {payload_digest}').urn}>"


def build_record(page: dict, original: dict | None, payload: bytes, date: str) -> bytes:
    """Build a response record for `page` (page_id, url), or a revisit record if it duplicates `original`'s payload."""
    target_uri = _target_uri(page["url"])
    payload_digest = digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], target_uri, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], _target_uri(original["url"]), payload_digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def parse_record(record: bytes) -> dict:
    """Parse a record produced by `build_record`. Raise `MalformedInputError` on a length or digest mismatch."""
    fields, body = _split_header(record)
    block = body[: int(fields["Content-Length"])]
    trailer = body[int(fields["Content-Length"]) :]
    http_fields, payload = _split_header(block)
    is_response = fields["WARC-Type"] == "response"
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if trailer != b"\r\n\r\n" or (is_response and digest(payload) != payload_digest):
        raise MalformedInputError(
            f"record {fields['WARC-Record-ID']} does not have its stated length and digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": payload_digest,
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Build a Zstandard skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, decompressed content) for each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, length = struct.unpack(
            "<II", bytes(archive[offset : offset + 8]).ljust(8, b"\0")
        )
        if magic >> 4 == PADDING_MAGIC >> 4:
            offset += 8 + length
            if offset > len(archive):
                raise MalformedInputError("the archive ends within a skippable frame")
            if magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(
                    bytes(archive[offset - length : offset])
                )
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            continue
        frame_decoder = decompressor.decompressobj()
        chunks = []
        end = offset
        while not frame_decoder.eof:
            if end == len(archive):
                raise MalformedInputError(
                    f"the archive ends within the record at byte {offset}"
                )
            chunks.append(frame_decoder.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive)) - len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end
