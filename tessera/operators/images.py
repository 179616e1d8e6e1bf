"""Image-table operators.

An image table has one row per image with ``pixels`` as a row-major
ARRAY<INT> and its ``height`` and ``width``. Cheap per-pixel work (sums,
scaling, flips) is written as Spark array expressions; decoding and
geometric warps run as NumPy kernels over Arrow batches (``mapInArrow``), one
image at a time inside the task that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import imaging
from tessera.functions.png import PNG_SIGNATURE, PngError, decode_png
from tessera.workers import ship_package, slices, small_batches

DECODED_SCHEMA = ("source STRING, file_id BIGINT, archive_id BIGINT, folder STRING, digest STRING, "
                  "reason STRING, orig_height INT, orig_width INT, channels INT, height INT, "
                  "width INT, pixels ARRAY<INT>, pixel_sum BIGINT, pixel_squares BIGINT")
IMAGES_AT_ONCE = 256
"""Images that a task decodes or turns into new arrays before it passes them on."""

_DECODED_ARROW = pa.schema([
    ("source", pa.string()), ("file_id", pa.int64()), ("archive_id", pa.int64()),
    ("folder", pa.string()), ("digest", pa.string()), ("reason", pa.string()),
    ("orig_height", pa.int32()), ("orig_width", pa.int32()), ("channels", pa.int32()),
    ("height", pa.int32()), ("width", pa.int32()), ("pixels", pa.list_(pa.int32())),
    ("pixel_sum", pa.int64()), ("pixel_squares", pa.int64())])


def classify_bytes(data: bytes | None):
    """(reason, pixels, channels): reason is None for a decodable PNG."""
    if not data:
        return "empty", None, None
    if data[:8] != PNG_SIGNATURE:
        return "not_png", None, None
    try:
        pixels, channels = decode_png(data)
    except PngError:
        return "corrupt", None, None
    return None, pixels, channels


def _pixel_list(arrays: list, dtype=pa.int32()) -> pa.Array:
    """ListArray from a list of flat NumPy arrays (None for NULL)."""
    lengths = np.array([0 if a is None else a.size for a in arrays], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = np.concatenate([a for a in arrays if a is not None]) if any(
        a is not None for a in arrays) else np.zeros(0)
    mask = pa.array([a is None for a in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)).cast(dtype),
                                    mask=mask)


def _decoder(sizes: tuple[int, ...]):
    def decode(batches):
        for batch in slices(batches, IMAGES_AT_ONCE):
            found = []  # row of the batch, reason, height, width, channels, side, pixels
            for row, content in enumerate(batch.column("content").to_pylist()):
                reason, pixels, channels = classify_bytes(content)
                if reason is not None:
                    found.append((row, reason, None, None, None, None, None))
                    continue
                grey = imaging.to_grey(pixels)
                for size in sizes:
                    resized = imaging.resize_bilinear(grey, size, size).reshape(-1).astype(np.int32)
                    found.append((row, None, *pixels.shape[:2], channels, size, resized))
            rows, reasons, heights, widths, channels, sides, outs = zip(*found) if found else [()] * 7
            given = batch.select(["source", "file_id", "archive_id", "folder", "digest"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([
                *given.columns, pa.array(reasons, pa.string()), pa.array(heights, pa.int32()),
                pa.array(widths, pa.int32()), pa.array(channels, pa.int32()), pa.array(sides, pa.int32()),
                pa.array(sides, pa.int32()), _pixel_list(list(outs)),
                *(pa.array([None if out is None else int((out.astype(np.int64) ** power).sum()) for out in outs], pa.int64())
                  for power in (1, 2))], schema=_DECODED_ARROW)
    return decode


def decode_entries(entries: DataFrame, *sizes: int) -> DataFrame:
    """Decode (source, file_id, archive_id, path, content) entries into grey square images.

    An image gives one row per side length in ``sizes``; any other entry gives one row
    with the ``reason``: 'empty', 'not_png' or 'corrupt'. ``folder`` is the first path segment
    and ``digest`` the SHA-256 of the bytes, both computed by Spark. ``pixel_sum`` and
    ``pixel_squares`` add up the grey levels and their squares.
    """
    ship_package(entries.sparkSession)
    small_batches(entries.sparkSession)
    prepared = entries.select(
        "source", "file_id", "archive_id",
        F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("folder"),
        F.sha2(F.col("content"), 256).alias("digest"), "content")
    return prepared.mapInArrow(_decoder(sizes), DECODED_SCHEMA)


def mirror_columns(pixels: Column, width: int) -> Column:
    """Row-major pixels with every row reversed (column j becomes width - 1 - j)."""
    n = F.size(pixels)
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.element_at(
        pixels, (F.floor(i / width) * width + (width - 1) - F.pmod(i, F.lit(width))).cast("int") + 1))


def standardize(pixels: Column, mean: float, sd: float) -> Column:
    return F.transform(pixels, lambda p: (p - F.lit(mean)) / F.lit(sd))


def _warp_batches(width: int, height: int, params: list[str]):
    def warp(batches):
        for batch in slices(batches, IMAGES_AT_ONCE):
            cols = {n: batch.column(n).to_pylist() for n in params}
            out = []
            for i, px in enumerate(batch.column("pixels")):
                if not px.is_valid:
                    out.append(None)
                    continue
                img = px.values.to_numpy(zero_copy_only=False).astype(np.uint8).reshape(height, width)
                p = {n: cols[n][i] for n in params}
                if p.get("angle") is not None:
                    img = imaging.affine_warp(img, p["angle"], p["tx"], p["ty"], p["scale"])
                if p.get("flip"):
                    img = imaging.flip_horizontal(img)
                if p.get("rotation") is not None:
                    img = imaging.affine_warp(img, p["rotation"], 0.0, 0.0, 1.0)
                out.append(np.ascontiguousarray(img).reshape(-1).astype(np.int32))
            arrays = [batch.column(n) for n in batch.schema.names if n != "pixels"]
            names = [n for n in batch.schema.names if n != "pixels"]
            yield pa.RecordBatch.from_arrays(arrays + [_pixel_list(out)], names + ["pixels"])
    return warp


def warp_images(df: DataFrame, width: int, height: int, params: list[str]) -> DataFrame:
    """Apply per-row affine move, flip and rotation given by parameter columns.

    ``params`` may name ``angle``, ``tx``, ``ty``, ``scale`` (the affine
    step), ``flip`` and ``rotation``; the kernels run in Arrow batches.
    """
    ship_package(df.sparkSession)
    small_batches(df.sparkSession)
    fields = [f for f in df.schema.fields if f.name != "pixels"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", pixels ARRAY<INT>"
    return df.mapInArrow(_warp_batches(width, height, params), schema)


def _upscale_batches(width: int, height: int, factor: int):
    def up(batches):
        for batch in slices(batches, IMAGES_AT_ONCE // factor ** 2 + 1):
            pixels = batch.column("pixels").to_pylist()
            out = []
            for px in pixels:
                if px is None:
                    out.append(None)
                    continue
                img = np.asarray(px, dtype=np.float64).reshape(height, width)
                out.append(imaging.upscale_cubic(img, factor).reshape(-1).astype(np.int32))
            names = [n for n in batch.schema.names if n != "pixels"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [_pixel_list(out)],
                                             names + ["pixels"])
    return up


def upscale_images(df: DataFrame, width: int, height: int, factor: int = 4) -> DataFrame:
    """Cubic-spline enlargement of every image by ``factor``."""
    ship_package(df.sparkSession)
    small_batches(df.sparkSession)
    fields = [f for f in df.schema.fields if f.name != "pixels"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", pixels ARRAY<INT>"
    return df.mapInArrow(_upscale_batches(width, height, factor), schema)


def pack_pixels(df: DataFrame) -> DataFrame:
    """Turn ``pixels`` from arrays of 8-bit grey levels into BINARY with a byte per pixel.

    That is a quarter of the size, and Spark moves and sorts it in one piece.
    """
    ship_package(df.sparkSession)
    small_batches(df.sparkSession)
    names = [n for n in df.columns if n != "pixels"]

    def pack(batches):
        for batch in slices(batches, IMAGES_AT_ONCE):
            levels = batch.column("pixels").flatten().to_numpy(zero_copy_only=False).astype(np.uint8).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [pa.array([row.tobytes() for row in levels], pa.binary())],
                                             names + ["pixels"])

    return df.select(*names, "pixels").mapInArrow(pack, df.select(*names, F.lit(b"").alias("pixels")).schema)


def to_unit(pixels: Column) -> Column:
    """8-bit grey levels to [0, 1]."""
    return F.transform(pixels, lambda p: p.cast("double") / F.lit(255.0))


def from_unit(values: Column) -> Column:
    """[0, 1] values back to 8-bit grey levels, clamped and rounded."""
    return F.transform(values, lambda v: F.least(F.greatest(F.round(v * 255.0), F.lit(0.0)),
                                                 F.lit(255.0)).cast("int"))
