"""CSV exports and image folders with unreadable parts."""

import pytest

from tessera.operators.images import decode_entries
from tessera.plans import posts, xray
from tessera.sources import versioned
from tessera.sources.tables import POSTS_SCHEMA, read_csv_rows
from tests.pngmaker import encode_png

HEAD = ",post_id,page_id,page_total_likes,type,category,post_month,post_weekday,post_hour,paid,total_reach,total_interactions,fetched_at\n"
GOOD = "1,7,8,1,1,13,1,5,{},100,3,2014-05-01T15:15:16.896920Z\n"


def test_unreadable_lines_are_set_aside(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # made up: some lines are damaged on purpose
    bad = ["1,7,n/a,1,1,13,1,5,1.0,100,3,2014-05-01T15:15:16Z\n", "2,7,8,1,1,13,1,5,1.0,1.5,3,2014-05-01T15:15:16Z\n",
           "3,7,8\n", GOOD.format("1.0").strip() + ",9,9\n", "5,7,8,1,1,13,1,5,1.0,100,3,soon\n"]
    (folder / "a.csv").write_text(HEAD + "".join(f"{i},{line}" for i, line in enumerate([GOOD.format("1.0"), *bad, GOOD.format("1.0")])))
    (folder / "b.csv").write_text(HEAD + "0," + GOOD.format(""))
    (folder / "c.csv").write_text(HEAD)
    rows, rejected = read_csv_rows(spark, str(folder), POSTS_SCHEMA)
    assert rows.schema == POSTS_SCHEMA and rows.count() == 3 and rejected.count() == len(bad)
    assert sorted(str(r.paid) for r in rows.collect()) == ["1.0", "1.0", "None"]
    assert {r.fetched_at.microsecond for r in rows.collect()} == {896920} and rows.where("post_month = 13").count() == 3
    root = str(tmp_path / "published")
    assert posts.load_posts_csv(spark, str(folder), root).count() == 3
    assert versioned.read_published(spark, root, "quarantine").count() == len(bad)
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="post_id"):
        read_csv_rows(spark, str(tmp_path / "other.csv"), POSTS_SCHEMA)


def test_image_folders_are_read_at_any_depth(spark, tmp_path):
    import numpy as np
    png = encode_png(np.arange(70 * 50, dtype=np.uint8).reshape(70, 50) // 2)
    for place, data in {"ill/1.png": png, "ill/deep er/é/2.png": png, "well/3.PNG": png, "well/4.png": png[:-20],
                        "well/x/5.png": b"", "well/notes.txt": b"text", "well/scan.png": png}.items():
        (tmp_path / place).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / place).write_bytes(data)
    (tmp_path / "none").mkdir()
    folders = {str(tmp_path / name): label for name, label in (("ill", 1), ("well", 0), ("none", 2))}
    root = str(tmp_path / "published")
    rows = xray.load_image_folders(spark, folders, (8, 64), root).collect()
    assert sorted((str(r.file_id), r.side, r.label) for r in rows) == sorted(
        (i, side, label) for i, label in (("1", 1), ("2", 1), ("3", 0), ("None", 0)) for side in (8, 64))
    assert all(len(r.pixels) == r.side ** 2 and (r.orig_height, r.orig_width) == (70, 50) for r in rows)
    rejects = versioned.read_published(spark, root, "rejects").collect()
    assert sorted(r.reason for r in rejects) == ["corrupt", "not_png"]  # Spark passes over empty files
    entry = spark.createDataFrame([("s", 1, None, "f/x", png)], "source string, file_id long, archive_id long, path string, content binary")
    assert decode_entries(entry, 64).first().pixels == next(r.pixels for r in rows if r.side == 64)
