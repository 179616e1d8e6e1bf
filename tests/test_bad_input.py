"""Damaged input becomes a reject, and declared schemas stay as declared."""

import io
import struct
import zipfile
import zlib

import pytest

from tessera.functions.png import PNG_SIGNATURE, PngError, decode_png
from tessera.sources.archives import _members
from tessera.sources.tables import POSTS_SCHEMA


def _archive() -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.png", b"abc" * 500)
    return bytearray(out.getvalue())


def test_damaged_and_encrypted_members_reject_the_archive():
    damaged = _archive()  # deliberately corrupted: the deflate data begins with an impossible block type
    damaged[30 + len("a.png")] = 0xFF
    assert _members(bytes(damaged)) is None
    locked = _archive()  # the flag that marks a member as encrypted, set in both headers
    locked[6] |= 1
    locked[locked.rindex(b"PK\x01\x02") + 8] |= 1
    assert _members(bytes(locked)) is None
    assert [name for name, _ in _members(bytes(_archive()))] == ["a.png"]


def test_palette_of_wrong_length_is_a_png_error():
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", 1, 1, 8, 3, 0, 0, 0)
    bad = PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"PLTE", b"\0" * 4) + chunk(b"IDAT", zlib.compress(b"\0\0"))
    with pytest.raises(PngError):
        decode_png(bad + chunk(b"IEND", b""))


def test_importing_the_streams_leaves_the_posts_schema_alone():
    import tessera.streaming.posts as stream
    assert len(POSTS_SCHEMA) == 12 and len(stream.STATE_SCHEMA) == 14
