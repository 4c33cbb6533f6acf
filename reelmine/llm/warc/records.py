"""WARC 1.1 response and revisit records (ISO 28500)."""

import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

# The standard WARC-Profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_LABEL = "sha256:"


class Record(NamedTuple):
    """A page's WARC record. A revisit has no payload and references its response in `refers_to`."""

    record_id: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None

    def serialize(self, date: str) -> bytes:
        """Serialize to WARC bytes, percent-encoding URL characters that are unsafe in a header."""
        block = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d" % self.payload_bytes
        ) + (_BLANK_LINE + (self.payload or b""))
        headers = {
            "WARC-Type": "revisit" if self.refers_to else "response",
            "WARC-Record-ID": f"<{self.record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                self.url or "about:blank", safe=string.punctuation
            ),
            "WARC-Page-ID": self.page_id,
            "WARC-Profile": self.refers_to and _REVISIT_PROFILE,
            "WARC-Refers-To": self.refers_to and f"<{self.refers_to}>",
            "WARC-Payload-Digest": _DIGEST_LABEL + self.payload_digest,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}" for name, value in headers.items() if value is not None
        ]
        return b"".join(
            [
                "\r\n".join(["WARC/1.1", *lines]).encode(),
                _BLANK_LINE,
                block,
                _BLANK_LINE,
            ]
        )

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse a serialized record. Raises `ValueError` on a payload size or digest mismatch."""
        headers, block_start = _parse_header(data, 0)
        http_headers, payload_start = _parse_header(data, block_start)
        record_id = headers["WARC-Record-ID"].strip("<>")
        size = int(http_headers["Content-Length"])
        digest = headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL)
        refers_to = payload = None
        if headers["WARC-Type"] == "revisit":
            refers_to = headers["WARC-Refers-To"].strip("<>")
        else:
            payload = data[payload_start : block_start + int(headers["Content-Length"])]
            if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                raise ValueError(f"the payload of {record_id} doesn't match its digest")
        page_id = int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
        return cls(
            record_id,
            page_id,
            headers["WARC-Target-URI"],
            refers_to,
            size,
            digest,
            payload,
        )


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at `start`, skipping its first line. Return its fields and body offset."""
    end = data.index(_BLANK_LINE, start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
