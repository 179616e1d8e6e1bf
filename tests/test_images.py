"""Image decoding, resizing and the image-table jobs, on images the tests build."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import imaging
from tessera.functions.png import PngError, decode_png
from tessera.operators import images as im
from tessera.plans import xray
from tessera.sources.archives import expand_archives
from tests.pngmaker import encode_png, make_zip

RNG = np.random.default_rng(7)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
@pytest.mark.parametrize("color_type,channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_round_trip(filters, color_type, channels):
    img = RNG.integers(0, 256, size=(9, 13, channels))
    pixels, ch = decode_png(encode_png(img, color_type, filters))
    assert ch == channels
    assert np.array_equal(pixels, img)


def test_png_sixteen_bit_keeps_high_byte():
    img = RNG.integers(0, 65536, size=(5, 6))
    pixels, _ = decode_png(encode_png(img, 0, (1, 4), depth=16))
    assert np.array_equal(pixels[..., 0], img >> 8)


def test_truncated_and_foreign_bytes_are_rejected():
    good = encode_png(RNG.integers(0, 256, size=(8, 8)))
    assert im.classify_bytes(good)[0] is None
    assert im.classify_bytes(good[:-20])[0] == "corrupt"
    assert im.classify_bytes(b"")[0] == "empty"
    assert im.classify_bytes(b"Thumbs.db data")[0] == "not_png"
    with pytest.raises(PngError):
        decode_png(good[:30])


def test_grey_conversion_uses_luma_weights():
    rgb = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [10, 20, 30]]], dtype=np.uint8)
    grey = imaging.to_grey(rgb)
    assert grey.tolist() == [[76, 150, 29, 18]]


def test_bilinear_resize_matches_half_pixel_rule():
    src = RNG.integers(0, 256, size=(96, 80)).astype(float)
    out = imaging.resize_bilinear(src, 64, 64)

    def sample(img, y, x):
        h, w = img.shape
        fy = min(max((y + 0.5) * h / 64 - 0.5, 0), h - 1)
        fx = min(max((x + 0.5) * w / 64 - 0.5, 0), w - 1)
        y0, x0 = int(np.floor(fy)), int(np.floor(fx))
        y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
        ay, ax = fy - y0, fx - x0
        v = ((1 - ay) * (1 - ax) * img[y0, x0] + (1 - ay) * ax * img[y0, x1]
             + ay * (1 - ax) * img[y1, x0] + ay * ax * img[y1, x1])
        return int(np.floor(v + 0.5))

    for y, x in [(0, 0), (63, 63), (10, 50), (31, 7)]:
        assert abs(int(out[y, x]) - sample(src, y, x)) <= 1


def test_upscale_keeps_grid_points():
    img = RNG.integers(0, 256, size=(8, 8)).astype(float)
    up = imaging.upscale_cubic(img, 4)
    assert up.shape == (32, 32)
    assert abs(int(up[0, 0]) - img[0, 0]) <= 1 and abs(int(up[31, 31]) - img[7, 7]) <= 1


def test_decoder_agrees_with_spark_image_source(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    imgs = {}
    for i in range(4):
        img = RNG.integers(0, 256, size=(20 + i, 17))
        imgs[f"img{i}.png"] = img
        with open(os.path.join(folder, f"img{i}.png"), "wb") as fh:
            fh.write(encode_png(img, 0, (i % 5,)))
    rows = spark.read.format("image").load(folder).select("image.origin", "image.height",
                                                          "image.width", "image.data").collect()
    assert len(rows) == 4
    for r in rows:
        name = os.path.basename(r["origin"])
        theirs = np.frombuffer(bytes(r["data"]), np.uint8).reshape(r["height"], r["width"])
        ours, _ = decode_png(encode_png(imgs[name], 0, (1, 3)))
        assert np.array_equal(theirs, ours[..., 0])


def _tables(spark, folder):
    """Small input tables: files in class folders and two archives (made up for the test)."""
    ts = dt.datetime(2021, 1, 1)
    grey = RNG.integers(0, 256, size=(80, 96))
    colour = RNG.integers(0, 256, size=(70, 70, 3))
    png_grey = encode_png(grey)
    files = [
        (1, "normal/a/one.png", ts, len(png_grey), png_grey),
        (2, "covid/b/sub dir (1)/two.PNG", ts, 0, encode_png(colour, 2)),
        (3, "covid/b/empty.png", ts, 0, b""),
        (4, "normal/Thumbs.db", ts, 3, b"abc"),
        (5, "pneumonia/x/cut.png", ts, 10, png_grey[:50]),
        (6, "Normal/case/mixed.png", ts, 10, png_grey),
        (7, "pneumonia/copy.png", ts, len(png_grey), png_grey),
    ]
    zip_ok = make_zip({"covid/c/z1.png": encode_png(grey[:64, :64]),
                       "__MACOSX/covid/c/._z1.png": b"\x00\x05\x16\x07junk"}, ["covid/"])
    archives = [(10, "covid_000_0001.zip", ts, len(zip_ok), zip_ok),
                (11, "normal_000_0002.zip", ts, 10, zip_ok[:40])]
    classes = [(0, "normal", "Normal"), (1, "covid", "COVID"), (2, "pneumonia", "Pneumonia"),
               (3, "otherInfection", "Opacity")]
    from tessera.sources.tables import SCHEMAS
    for name, rows in (("xray_files", files), ("xray_archives", archives), ("image_classes", classes)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return grey


def test_ingest_and_rejects_on_built_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    grey = _tables(spark, folder)
    imgs = {r["source"]: r for r in xray.ingest_xray_images(spark, folder).collect()}
    rejects = {r["source"]: r["reason"] for r in xray.xray_reject_report(spark, folder).collect()}
    assert set(imgs) == {"normal/a/one.png", "covid/b/sub dir (1)/two.PNG", "pneumonia/copy.png",
                         "covid_000_0001.zip!/covid/c/z1.png"}
    assert rejects == {"covid/b/empty.png": "empty", "normal/Thumbs.db": "not_png",
                       "pneumonia/x/cut.png": "corrupt", "Normal/case/mixed.png": "unknown_class",
                       "covid_000_0001.zip!/__MACOSX/covid/c/._z1.png": "not_png",
                       "normal_000_0002.zip": "bad_archive"}
    one = imgs["normal/a/one.png"]
    assert (one["label"], one["orig_height"], one["orig_width"], one["channels"]) == (0, 80, 96, 1)
    expected = imaging.resize_bilinear(grey.astype(float), 64, 64).reshape(-1)
    assert np.abs(np.array(one["pixels"]) - expected).max() <= 1
    assert imgs["covid/b/sub dir (1)/two.PNG"]["channels"] == 3
    member = imgs["covid_000_0001.zip!/covid/c/z1.png"]
    assert member["file_id"] is None and member["archive_id"] == 10
    dups = xray.image_dedup(spark, folder).collect()
    assert len(dups) == 1 and dups[0]["copies"] == 2 and dups[0]["conflict"]
    assert dups[0]["labels"] == [0, 2]


def test_expand_lists_members_and_flags_bad_archives(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _tables(spark, folder)
    rows = expand_archives(spark.read.parquet(os.path.join(folder, "xray_archives.parquet"))).collect()
    good = sorted(r["member"] for r in rows if not r["bad"])
    assert good == ["__MACOSX/covid/c/._z1.png", "covid/c/z1.png"]
    assert [r["archive_name"] for r in rows if r["bad"]] == ["normal_000_0002.zip"]


def test_mirror_expression_twice_is_identity(spark):
    px = list(range(16))
    df = spark.createDataFrame([(px,)], "pixels ARRAY<INT>")
    once = df.select(im.mirror_columns(F.col("pixels"), 4).alias("pixels"))
    twice = once.select(im.mirror_columns(F.col("pixels"), 4).alias("p")).first()["p"]
    assert once.first()["pixels"][:4] == [3, 2, 1, 0]
    assert twice == px


def test_warps_move_pixels_by_known_shifts_and_right_angles():
    img = np.arange(1, 50, dtype=np.uint8).reshape(7, 7)
    moved = imaging.affine_warp(img, 0.0, 2.0, -1.0, 1.0)
    assert (moved[:-1, 2:] == img[1:, :-2]).all() and not moved[-1].any() and not moved[:, :2].any()
    for turns in range(-1, 4):
        assert (imaging.affine_warp(img, 90.0 * turns, 0.0, 0.0, 1.0) == np.rot90(img, -turns)).all()
    assert (imaging.affine_warp(img, 0.0, 0.0, 0.0, 3.0) == np.kron(img[2:5, 2:5], np.ones((3, 3), int))[1:8, 1:8]).all()
