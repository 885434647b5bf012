"""Status streams on made-up files and events: any order, repeated arrivals, and a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os

from bidforge.operators.snapshots import compare_snapshots, compare_stored_snapshots, differing_ranges, store_snapshot
from bidforge.streaming.drawing_tree import DrawingTreeReader, follow_drawing_tree

FILES = "file_path string, content string"


def test_drawing_tree_is_followed_over_restarts(spark, tmp_path):
    """Made-up result files, some in hidden folders; what was read once is never opened again."""
    def write(path, text):
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_text(text)

    def follow():
        found = follow_drawing_tree(spark, str(tmp_path / "tree"), f"{tmp_path}/files", f"{tmp_path}/checkpoint", settle_seconds=0)
        return sorted(tuple(r) for r in found.collect())

    (tmp_path / "tree").mkdir()
    assert follow() == []
    a, b = "_new/.x/a é.pdf-Results/Page1/", "b.pdf-Results/Page2/"
    write(f"{a}TitleBlock.json", "{}")
    write(f"{b}Sheet1/Canvas1/Sectional1/Measure.json", "[")
    write(f"{b}notes.json", "{}")
    first = [(f"/{a}TitleBlock.json", "a é", "page", "{}"), (f"/{b}Sheet1/Canvas1/Sectional1/Measure.json", "b", "measure", "[")]
    assert follow() == first
    for path, *_ in first:  # a file opened again would now show another text
        times = os.stat(f"{tmp_path}/tree{path}")
        write(path[1:], "again")
        os.utime(f"{tmp_path}/tree{path}", ns=(times.st_atime_ns, times.st_mtime_ns))
    write(f"{b}Sheet1/Canvas2/External_Dimensions.json", "")
    expected = sorted([*first, (f"/{b}Sheet1/Canvas2/External_Dimensions.json", "b", "canvas", "")])
    assert follow() == expected
    assert follow() == expected


def test_every_folder_of_a_tree_is_searched_once(tmp_path):
    for i in range(30):
        path = tmp_path / f"{i % 3}" / f"{i % 5}" / f"{i}.pdf-Results" / "Page1"
        path.mkdir(parents=True)
        (path / "TitleBlock.json").write_text("{}")
    (tmp_path / "top.pdf-Results" / "Page1").mkdir(parents=True)
    (tmp_path / "top.pdf-Results" / "Page1" / "TitleBlock.json").write_text("{}")
    for tasks in (1, 2, 7, 1000):
        reader = DrawingTreeReader(str(tmp_path), 0, tasks)
        folders = reader.partitions(reader.initialOffset(), reader.latestOffset())
        names = [name for folder in folders for _, name, _, _ in reader.read(folder)]
        assert sorted(names) == sorted([*map(str, range(30)), "top"])


def test_snapshot_differences(spark):
    schema = "meta_id bigint, post_id bigint, meta_key string, meta_value string"
    old = [(1, 1, "a", "x"), (2, 1, "b", None), (3, 1, "c", ""), (4, 1, "_d", "x"), (5, 2, "a", "x"), (6, 2, None, "x"), (7, 3, "a", "was"), (8, 3, "a", "now")]
    new = [(1, 1, "a", "X"), (2, 1, "b", None), (3, 1, "c", None), (9, 2, "e", None), (10, 3, "a", "now")]
    before, after = (spark.createDataFrame(rows, schema) for rows in (old, new))
    expected = {(1, "a", "changed", "x", "X"), (1, "c", "changed", "", None), (2, "a", "removed", "x", None), (2, "e", "added", None, None)}
    assert {tuple(r) for r in compare_snapshots(before, after).collect()} == expected
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in compare_snapshots(after, before).collect()} == {(p, k, swapped[c], b, a) for p, k, c, a, b in expected}
    assert compare_snapshots(before, before).isEmpty()


def test_stored_snapshots_read_only_differing_ranges(spark, tmp_path):
    """Made-up writes: of five ranges of ten posts, one changes, one loses a NULL value's key and one is new."""
    schema = "meta_id bigint, post_id bigint, meta_key string, meta_value string"
    old = [(1, 1, "a", "x"), (2, 1, "a", "y"), (3, 15, "a", "x"), (4, 25, "a", None), (5, 26, "b", ""), (6, 35, "a", "x"), (7, 1, "_h", "x")]
    new = [(1, 1, "a", "y"), (3, 15, "a", "z"), (5, 26, "b", ""), (6, 35, "a", "x"), (9, 35, "a", "x"), (8, 45, "c", "x")]
    before, after = (spark.createDataFrame(rows, schema) for rows in (old, new))
    paths = [str(tmp_path / name) for name in ("old", "new", "none")]
    for table, path in zip((before, after, before.limit(0)), paths, strict=True):
        store_snapshot(table, path, 10)
    assert sorted(differing_ranges(spark, *paths[:2])) == [1, 2, 4]
    for x, y, tables in ((0, 1, (before, after)), (1, 0, (after, before)), (0, 2, (before, before.limit(0)))):
        assert {tuple(r) for r in compare_stored_snapshots(spark, paths[x], paths[y]).collect()} == {tuple(r) for r in compare_snapshots(*tables).collect()}
    assert compare_stored_snapshots(spark, paths[0], paths[0]).isEmpty()


def test_stored_snapshot_has_no_file_for_each_range(spark, tmp_path):
    writes = spark.range(500).selectExpr("id AS meta_id", "id AS post_id", "'plan' AS meta_key", "'a' AS meta_value")
    store_snapshot(writes, str(tmp_path / "many"), 1)
    files = list((tmp_path / "many" / "attributes").rglob("*.parquet"))
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
