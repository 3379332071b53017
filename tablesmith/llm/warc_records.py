"""Serialize and parse individual records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The key that identifies a fetched page. ``digest`` is the hex-encoded SHA-256 of its payload."""

    page_id: int | None
    digest: str
    url: str | None

    @property
    def target(self) -> str:
        """The URL with whitespace, control and non-ASCII characters percent-encoded so it cannot break a header."""
        return quote(self.url or NO_URL, safe=string.punctuation)

    def record_id(self, occurrence: int = 0) -> str:
        name = f"{self.target} {self.page_id} {self.digest} {occurrence}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def format_record(
    capture: Capture,
    occurrence: int,
    payload: bytes,
    date: str,
    original: Capture | None,
) -> bytes:
    """Serialize a response record or, if ``original`` is given, a revisit record that omits the payload.

    Headers depend only on the arguments. The page ids and the payload length are extension fields.
    """
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": capture.page_id,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records written by :func:`format_record`. Raise ``ValueError`` on a length or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:20]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not end where its length says."
            )
        yield _to_validated_row(fields, block)


def _to_validated_row(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        block.partition(BLANK_LINE)[2] if fields["WARC-Type"] == "response" else None
    )
    for name, content in (
        ("WARC-Block-Digest", block),
        ("WARC-Payload-Digest", payload),
    ):
        if (
            content is not None
            and fields[name] != f"sha256:{hashlib.sha256(content).hexdigest()}"
        ):
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not match its {name}."
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": (
            int(fields["Payload-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload,
    }
