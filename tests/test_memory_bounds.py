"""Tasks hold few images and archives at once, and derived image tables are not written again."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from tessera.operators import images as im
from tessera.plans import xray
from tessera.session import checkpoint_root
from tessera.sources.archives import _expand
from tessera.workers import BATCH_BYTES, small_batches
from tests.pngmaker import encode_png, make_zip

PNG = encode_png(np.arange(64 * 64).reshape(64, 64) % 251)  # an image made up for the test


def test_workers_get_batches_of_limited_size(spark):
    kept = spark.conf.get(BATCH_BYTES, None)
    try:
        spark.conf.unset(BATCH_BYTES)
        small_batches(spark)
        rows = spark.range(64).coalesce(1).selectExpr("repeat('x', 1000000) AS wide")
        sizes = [r.n for r in rows.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], names=["n"]) for b in batches),
                                              "n BIGINT").collect()]
        assert sum(sizes) == 64 and max(sizes) <= 10
        spark.conf.set(BATCH_BYTES, "1000")
        small_batches(spark)
        assert spark.conf.get(BATCH_BYTES) == "1000"
    finally:
        spark.conf.unset(BATCH_BYTES) if kept is None else spark.conf.set(BATCH_BYTES, kept)


def test_archives_and_images_leave_a_task_in_small_batches():
    archive = make_zip({"normal/a.png": PNG, "normal/b.png": PNG})
    batch = pa.record_batch([pa.array([1, 2, 3]), pa.array(["a", "b", "c"]), pa.array([archive, b"", archive])],
                            names=["archive_id", "name", "content"])
    assert [(b.num_rows, b.column("bad")[0].as_py()) for b in _expand([batch])] == [(2, False), (1, True), (2, False)]
    n = im.IMAGES_AT_ONCE + 3
    entries = pa.record_batch([pa.array(["s"] * n), pa.array([1] * n), pa.array([None] * n, pa.int64()), pa.array(["normal"] * n),
                               pa.array(["d"] * n), pa.array([PNG] * n)],
                              names=["source", "file_id", "archive_id", "folder", "digest", "content"])
    out = list(im._decoder((64,))([entries]))
    assert [b.num_rows for b in out] == [im.IMAGES_AT_ONCE, 3]
    pixels = np.array(out[1].column("pixels")[0].as_py())
    assert (out[1].column("pixel_sum")[0].as_py(), out[1].column("pixel_squares")[0].as_py()) == (pixels.sum(), (pixels ** 2).sum())


def test_splits_and_rejects_write_no_second_copy_of_the_images(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    xray.decoded_images(spark, tables).count()
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "tables")
    before = set(os.listdir(folder))
    assert xray.clean_split_images(spark, tables).count()
    assert xray.xray_reject_report(spark, tables).count()
    assert set(os.listdir(folder)) == before


def test_members_of_a_large_archive_leave_in_portions():
    large = make_zip({f"normal/{i}.png": bytes(3 * 2 ** 20) for i in range(7)})  # zeros made up for the test, not images
    batch = pa.record_batch([pa.array([1]), pa.array(["a"]), pa.array([large])], names=["archive_id", "name", "content"])
    out = list(_expand([batch]))
    assert [b.num_rows for b in out] == [3, 3, 1]
    assert [m for b in out for m in b.column("member").to_pylist()] == [f"normal/{i}.png" for i in range(7)]


def test_warped_images_never_become_python_lists():
    levels = np.tile(np.arange(64 * 64, dtype=np.int32) % 251, im.IMAGES_AT_ONCE)  # pixels made up for the test
    pixels = pa.ListArray.from_arrays(pa.array(np.arange(im.IMAGES_AT_ONCE + 1, dtype=np.int32) * 64 * 64), pa.array(levels))
    batch = pa.record_batch([pa.array([True] * im.IMAGES_AT_ONCE), pixels], names=["flip", "pixels"])
    tracemalloc.start()
    (out,) = im._warp_batches(64, 64, ["flip"])([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(out.column("pixels").flatten().to_numpy().reshape(-1, 64, 64), levels.reshape(-1, 64, 64)[:, :, ::-1])
    assert peak < 20 * levels.size, peak / levels.size
