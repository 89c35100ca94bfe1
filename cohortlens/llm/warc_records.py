"""Build and parse individual WARC 1.1 records for web pages."""

import base64
import hashlib
import string
import uuid
from collections.abc import Mapping
from urllib.parse import quote

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: cohortlens\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit record with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    original_id = page["refers_to"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or UNKNOWN_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return _serialize_record(
        fields,
        HTTP_HEAD % len(payload) + BLANK_LINE + (b"" if original_id else payload),
    )


def parse_page(record: bytes) -> dict:
    """Parse a record from ``build_page_record``, raising if corrupt. Revisits have no payload."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != VERSION or body[int(fields["Content-Length"]) :] != BLANK_LINE:
        raise ValueError("not a whole WARC record")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[body.index(BLANK_LINE) + len(BLANK_LINE) : -len(BLANK_LINE)]
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} has another digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "page_id": int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest.hex(),
        "payload": payload,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
