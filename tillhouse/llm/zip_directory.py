"""List the members of a ZIP or ZIP64 archive by reading only the end of the file."""

from collections.abc import Iterator
from dataclasses import dataclass
from struct import calcsize, unpack_from

import pyarrow as pa


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(f"a ZIP record {self.signature!r} is missing or cut short")
        return unpack_from(self.layout, data, offset)


# ZIP compression methods, record layouts and flags. The layouts skip unused fields.
STORED, DEFLATED = 0, 8
_END = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_EXTRA_FIELD = _RecordLayout(b"", "<HH")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


@dataclass(frozen=True)
class Member:
    """A file in the archive. `size` is its compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int

    def data_offset(self, archive: pa.NativeFile) -> int:
        """Return the data offset, which requires reading the variable-length local header."""
        header = archive.read_at(_LOCAL_HEADER.size, self.header_offset)
        return self.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))


def list_members(archive: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in central directory order. Raise ValueError if the archive is corrupt."""
    directory = archive.read_at(*_locate_central_directory(archive))
    pos = 0
    while pos < len(directory):
        entry = _DIRECTORY_ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = entry
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + extra_size]
        _, size, offset = _resolve_zip64_values(
            [uncompressed_size, size, offset], extra
        )
        yield Member(name, method, offset, size)
        pos = extra_pos + extra_size + comment_size


def _locate_central_directory(archive: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        archive.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    # The signature may also occur in the archive comment, so the record must end exactly at EOF.
    eocd_pos = max(len(tail) - _END.size + len(_END.signature), 0)
    while (eocd_pos := tail.rfind(_END.signature, 0, eocd_pos)) >= 0:
        size, offset, comment_size = _END.unpack(tail, eocd_pos)
        if eocd_pos + _END.size + comment_size != len(tail):
            continue
        locator_pos = eocd_pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            (zip64_eocd_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
            size, offset = _ZIP64_END.unpack(
                archive.read_at(_ZIP64_END.size, zip64_eocd_offset)
            )
        if offset + size <= archive.size():
            return size, offset
    raise ValueError("there is no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= _EXTRA_FIELD.size:
        (header_id, size), extra = (
            _EXTRA_FIELD.unpack(extra),
            extra[_EXTRA_FIELD.size :],
        )
        if header_id == _ZIP64_EXTRA:
            zip64_values = (
                int.from_bytes(extra[i : i + 8], "little") for i in range(0, size, 8)
            )
            return [
                next(zip64_values, value) if value == _SEE_ZIP64 else value
                for value in values
            ]
        extra = extra[size:]
    return values
