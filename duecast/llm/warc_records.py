"""Serialize and parse individual WARC 1.1 response and revisit records."""

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

from duecast.llm.seekable import CorruptArchiveError

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode line breaks, spaces and non-ASCII characters to make a URL header-safe."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID for a page, stable across tasks and reruns."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_encode_target_uri(url)} {page_id} {digest}"
    ).urn


def _serialize_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_page_record(page: Mapping[str, Any], date: str) -> tuple[str, bytes]:
    """Return a page's record ID and bytes. A page with an ``original`` becomes a revisit record.

    The fields without the WARC prefix are extensions, which other readers ignore.
    """
    identifier = record_id(page["page_id"], page["url"], page["digest"])
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    ).encode() + _BLANK_LINE
    if not original:
        return identifier, _serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{record_id(original['page_id'], original['url'], page['digest'])}>",
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return identifier, _serialize_record(fields, http_header)


def parse_records(data: bytes) -> Iterator[dict[str, Any]]:
    """Yield the records in ``data``, verifying each response payload against its digest."""
    start = 0
    while start < len(data):
        header_end = data.find(_BLANK_LINE, start)
        if header_end < 0 or not data.startswith(_VERSION.encode(), start):
            raise CorruptArchiveError("a record has no WARC header")
        lines = data[start:header_end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["Content-Length"])
        if not data.startswith(_BLANK_LINE, block_end):
            raise CorruptArchiveError("a record is not as long as its header says")
        yield _record_to_dict(
            fields, data[block_start:block_end].partition(_BLANK_LINE)[2]
        )
        start = block_end + len(_BLANK_LINE)


def _record_to_dict(fields: Mapping[str, str], payload: bytes) -> dict[str, Any]:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise CorruptArchiveError(
            f"the payload of {fields['WARC-Record-ID']} fails its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": get_int_field("Page-ID"),
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else get_int_field("Payload-Length")
        ),
        "payload_digest": digest,
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
    }
