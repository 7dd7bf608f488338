"""The WARC record format (ISO 28500), for HTTP response and revisit records."""

import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Field names are lowercased on read."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), self.block)

    def payload(self) -> bytes:
        """Return the block without HTTP headers, leaving transfer and content encodings intact."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        message = BytesIO(self.block)
        _read_fields(message)
        return message.read()

    def declared_digest(self) -> str | None:
        """Return the declared payload digest if it is a Base32 SHA-1, otherwise None."""
        digest = self.fields.get("warc-payload-digest", "").upper()
        return digest[-32:] if re.fullmatch("SHA1:[A-Z2-7]{32}", digest) else None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ValueError on a malformed record."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record was expected")
        fields = _read_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record has no length or is cut short")
        yield Record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to an empty line. An indented line continues the previous value."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
