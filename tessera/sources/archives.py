"""ZIP archive expansion as a Spark job.

Each archive row is opened with the standard library inside an Arrow batch
and yields one row per member file; the archive bytes never leave the task
that read them. An archive that is not a complete, valid ZIP yields a single
row flagged ``bad``.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = ("archive_id BIGINT, archive_name STRING, member STRING, length BIGINT, "
                 "content BINARY, bad BOOLEAN")

_ARROW_SCHEMA = pa.schema([("archive_id", pa.int64()), ("archive_name", pa.string()),
                           ("member", pa.string()), ("length", pa.int64()),
                           ("content", pa.binary()), ("bad", pa.bool_())])

PORTION_BYTES = 8 * 2 ** 20
"""Bytes of members that a task passes on at once."""


def _read_members(content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if not info.filename.endswith("/"):
                yield info.filename, zf.read(info)


def _members(content: bytes):
    """(member, bytes) of every file member, one after the other, or None for an unreadable archive.

    All members are read once before the first is passed on, so a large archive is never held unpacked.
    """
    try:
        for _ in _read_members(content):
            pass
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError,
            NotImplementedError, KeyError, RuntimeError, zlib.error):  # encrypted or damaged members too
        return None
    return _read_members(content)


def _portions(members):
    """Lists of members that end once they hold ``PORTION_BYTES``."""
    held, size = [], 0
    for name, data in members:
        held.append((name, data))
        size += len(data)
        if size >= PORTION_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _expand(batches):
    for batch in batches:
        for aid, name, content in zip(*(batch.column(c) for c in ("archive_id", "name", "content"))):
            members = _members(content.as_py() or b"")
            for portion in [None] if members is None else _portions(members):
                rows = [(None, None, None, True)] if portion is None else [(m, len(b), b, False) for m, b in portion]
                member, length, data, bad = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(values, kind) for values, kind in
                    zip(([aid.as_py()] * len(rows), [name.as_py()] * len(rows), member, length, data, bad), _ARROW_SCHEMA.types)],
                    schema=_ARROW_SCHEMA)


def expand_archives(archives: DataFrame) -> DataFrame:
    """Members of every archive (``archive_id``, ``name``, ``content`` columns),
    plus one ``bad`` row per unreadable archive."""
    from tessera.workers import ship_package, small_batches
    ship_package(archives.sparkSession)
    small_batches(archives.sparkSession)
    return archives.select("archive_id", "name", "content").mapInArrow(_expand, MEMBER_SCHEMA)


def readable_members(archives: DataFrame) -> DataFrame:
    return expand_archives(archives).filter(~F.col("bad")).drop("bad")
