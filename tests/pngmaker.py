"""Write PNG and ZIP bytes for tests (invented images, made up for the tests)."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib

import numpy as np


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_row(row: bytes, prior: bytes, ftype: int, bpp: int) -> bytes:
    out = bytearray()
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prior[i]
        c = prior[i - bpp] if i >= bpp else 0
        pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][ftype]
        out.append((x - pred) & 0xFF)
    return bytes([ftype]) + bytes(out)


def encode_png(pixels: np.ndarray, color_type: int = 0, filters=(0,), depth: int = 8) -> bytes:
    """Encode (h, w[, c]) samples; ``filters`` cycle over rows."""
    arr = np.asarray(pixels)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    h, w, c = arr.shape
    if depth == 16:
        flat = arr.astype(">u2").reshape(h, w * c).view(np.uint8).reshape(h, -1)
    else:
        flat = arr.astype(np.uint8).reshape(h, w * c)
    bpp = max(1, c * depth // 8)
    raw, prior = bytearray(), bytes(flat.shape[1])
    for r in range(h):
        row = flat[r].tobytes()
        raw += _filter_row(row, prior, filters[r % len(filters)], bpp)
        prior = row
    ihdr = struct.pack(">IIBBBBB", w, h, depth, color_type, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(bytes(raw)))
            + _chunk(b"IEND", b""))


def make_zip(members: dict[str, bytes], directories=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as zf:
        for d in directories:
            zf.writestr(d, b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()
