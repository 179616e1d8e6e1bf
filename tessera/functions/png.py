"""A small PNG reader for decoding image bytes inside Spark tasks.

Stdlib ``zlib`` and NumPy only; called once per image by the ingest job's
Arrow batches. It checks the chunk structure and CRCs, inflates the image
data, reverses the scanline filters and returns 8-bit samples.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# samples per pixel for each PNG colour type
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (x start, y start, x step, y step)
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


class PngError(ValueError):
    """The bytes carry the PNG signature but do not decode to a complete image."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise PngError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise PngError("truncated chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end + 4


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    """Reverse the per-scanline filters; ``raw`` holds rows of 1 + stride bytes."""
    if raw.size != rows * (stride + 1):
        raise PngError("image data has the wrong length")
    lines = raw.reshape(rows, stride + 1)
    out = np.zeros((rows, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for r in range(rows):
        ftype, x = lines[r, 0], lines[r, 1:]
        if ftype == 0:
            cur = x.copy()
        elif ftype == 2:
            cur = (x.astype(np.uint16) + prior).astype(np.uint8)
        elif ftype == 1:
            padded = np.concatenate([x, np.zeros((-stride) % bpp, np.uint8)]).reshape(-1, bpp)
            cur = (np.cumsum(padded, axis=0, dtype=np.uint64) % 256).astype(np.uint8).reshape(-1)[:stride]
        elif ftype in (3, 4):
            cur = bytearray(stride)
            xs, ps = x.tolist(), prior.tolist()
            for i in range(stride):
                left = cur[i - bpp] if i >= bpp else 0
                if ftype == 3:
                    cur[i] = (xs[i] + ((left + ps[i]) >> 1)) & 0xFF
                else:
                    upleft = ps[i - bpp] if i >= bpp else 0
                    cur[i] = (xs[i] + _paeth(left, ps[i], upleft)) & 0xFF
            cur = np.frombuffer(bytes(cur), dtype=np.uint8)
        else:
            raise PngError("unknown filter type")
        out[r] = cur
        prior = cur
    return out


def _samples(lines: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Scanline bytes to an (h, w, channels) array of 8-bit samples."""
    h = lines.shape[0]
    if depth == 8:
        return lines[:, :width * channels].reshape(h, width, channels)
    if depth == 16:
        return lines[:, :width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(lines, axis=1)[:, :width * channels * depth]
    vals = bits.reshape(h, width * channels, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (vals * weights).sum(axis=2).astype(np.uint16).reshape(h, width, channels)


def decode_png(data: bytes) -> tuple[np.ndarray, int]:
    """(pixels as uint8 (h, w, c), PNG channel count) of a complete PNG.

    Palette images expand to RGB (3 channels); low bit depths scale to 0-255
    except palette indices. Raises PngError for anything incomplete.
    """
    if data[:8] != PNG_SIGNATURE:
        raise PngError("no PNG signature")
    header, palette, idat = None, None, []
    for ctype, body in _chunks(data):
        if ctype == b"IHDR":
            if len(body) != 13:
                raise PngError("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            if len(body) % 3:
                raise PngError("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None:
        raise PngError("no header")
    width, height, depth, ctype_, _, _, interlace = header
    if ctype_ not in CHANNELS or width == 0 or height == 0 or depth not in (1, 2, 4, 8, 16):
        raise PngError("unsupported header")
    channels = CHANNELS[ctype_]
    try:
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
        if not inflater.eof:
            raise PngError("image data ends early")
    except zlib.error as exc:
        raise PngError("bad image data") from exc
    raw = np.frombuffer(raw, dtype=np.uint8)
    bits_pp = channels * depth
    bpp = max(1, bits_pp // 8)

    def stride_of(w):
        return (w * bits_pp + 7) // 8

    if interlace == 0:
        samples = _samples(_unfilter(raw, height, stride_of(width), bpp), width, channels, depth)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint16)
        pos = 0
        for x0, y0, dx, dy in ADAM7:
            pw, ph = (width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy
            if pw <= 0 or ph <= 0:
                continue
            size = ph * (stride_of(pw) + 1)
            part = _unfilter(raw[pos:pos + size], ph, stride_of(pw), bpp)
            samples[y0::dy, x0::dx] = _samples(part, pw, channels, depth)
            pos += size
        if pos != raw.size:
            raise PngError("image data has the wrong length")
    if ctype_ == 3:
        if palette is None or samples.max() >= len(palette):
            raise PngError("bad palette")
        return palette[samples[..., 0].astype(np.intp)], 3
    if depth < 8:
        samples = samples * (255 // ((1 << depth) - 1))
    return samples.astype(np.uint8), channels
