"""Range reads from ZIP packages, without extracting them.

A package is opened by its central directory alone: the end record at the tail of the file, or the ZIP64
end record where sizes or counts do not fit, gives its place.  Stored members then lie in the file as they
are, so any part of one can be read by position.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs

END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
ENTRY, LOCAL = b"PK\x01\x02", b"PK\x03\x04"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF
# An end record has 22 bytes and a comment of at most 65,535; a ZIP64 locator of 20 bytes stands before it.
TAIL = 22 + 65_535 + 20


@dataclass(frozen=True)
class Member:
    """A file in a package: its name, stored size, compression method and local header's place."""

    name: str
    size: int
    method: int
    header: int


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if uri.startswith(("s3a:", "s3n:")):
        uri = "s3:" + uri.split(":", 1)[1]
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Exactly ``length`` bytes from ``start``."""
    data = file.read_at(length, start)
    if len(data) != length:
        raise ValueError(f"the package ends before byte {start + length}")
    return data


def _directory_place(file: pa.NativeFile, size: int) -> tuple[int, int, int]:
    """Start, length and number of entries of the central directory."""
    start = max(0, size - TAIL)
    tail = read_range(file, start, size - start)
    at = tail.rfind(END, 0, max(0, len(tail) - 18))  # 22 bytes must follow
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(END, 0, at + 3)  # the signature stood inside the comment
    if at < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, place = struct.unpack_from("<HII", tail, at + 10)
    if count == FULL16 or FULL32 in (length, place):
        if at < 20 or tail[at - 20:at - 16] != LOCATOR64:
            raise ValueError("the ZIP64 locator is missing")
        where = struct.unpack_from("<Q", tail, at - 12)[0]
        end = read_range(file, where, 56)
        if end[:4] != END64:
            raise ValueError("the ZIP64 end record is missing")
        count, length, place = struct.unpack_from("<QQQ", end, 32)
    return place, length, count


def members(file: pa.NativeFile) -> dict[str, Member]:
    """All members by name, from the central directory."""
    place, length, count = _directory_place(file, file.size())
    data, at, out = read_range(file, place, length), 0, {}
    for _ in range(count):
        if data[at:at + 4] != ENTRY:
            raise ValueError("the central directory is damaged")
        method, = struct.unpack_from("<H", data, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", data, at + 20)
        header, = struct.unpack_from("<I", data, at + 42)
        name = data[at + 46:at + 46 + n_name].decode("utf-8", "replace")
        extra = data[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # sizes and place that need 64 bits, in this order, only those that do
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = wide.pop(0) if full == FULL32 else full
                packed = wide.pop(0) if packed == FULL32 else packed
                header = wide.pop(0) if header == FULL32 else header
            extra = extra[4 + n:]
        out[name] = Member(name, packed, method, header)
        at += 46 + n_name + n_extra + n_comment
    return out


def stored_start(file: pa.NativeFile, member: Member) -> int:
    """Place in the package of a stored member's first byte."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    head = read_range(file, member.header, 30)
    if head[:4] != LOCAL:
        raise ValueError(f"the local header of {member.name} is missing")
    n_name, n_extra = struct.unpack_from("<HH", head, 26)
    return member.header + 30 + n_name + n_extra
