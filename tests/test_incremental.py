"""Streaming and batch-upsert maintenance of the latest attribute values."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidforge.operators.attributes import current_attributes
from bidforge.plans import jobs
from bidforge.streaming import attributes as S
from rows import _norm

COLUMNS = ["post_id", "meta_key", "meta_value", "meta_id", "n_versions"]


def _bag(df):
    from collections import Counter
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*COLUMNS).collect())


def _split_files(root: str, out, n: int) -> list:
    """Write postmeta as ``n`` files whose rows are scattered across meta_id order (newest writes first)."""
    t = pq.read_table(f"{root}/postmeta.parquet")
    ids = t.column("meta_id").to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (-(ids[i] % 7), -ids[i]))
    paths = []
    for k in range(n):
        part = t.take(pa.array(order[k::n]))
        p = out / f"part-{k:03d}.parquet"
        pq.write_table(part, p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_stream_survives_restart(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    files = _split_files(root, staging, 6)
    for p in files[:3]:
        p.rename(source / p.name)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    S.stream_current_attributes(spark, str(source), table, ckpt, max_files_per_trigger=1)
    for p in files[3:]:
        p.rename(source / p.name)
    got = S.stream_current_attributes(spark, str(source), table, ckpt, max_files_per_trigger=2)
    want = current_attributes(spark.read.parquet(f"{root}/postmeta.parquet"))
    assert _bag(got) == _bag(want)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_upsert_any_order_and_reapply(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    postmeta = spark.read.parquet(f"{root}/postmeta.parquet")
    table = str(tmp_path / "table")
    ids = postmeta.agg(F.max("meta_id") - F.min("meta_id")).first()[0] // 5 + 1
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("batch=*/*.parquet")}
    S.upsert_current_attributes(spark, postmeta, table, ids, newest_first=True, at_most=2)
    applied = files()
    first = S.upsert_current_attributes(spark, postmeta, table, ids)
    every = files()
    again = S.upsert_current_attributes(spark, postmeta, table, ids)
    want = _bag(current_attributes(postmeta))
    assert _bag(first) == want and _bag(again) == want
    # No batch was applied a second time, and applying one again changes nothing.
    assert len({p.parent for p in applied}) == 2 and applied.items() <= every.items() and files() == every
    S.apply_batch(postmeta.filter(F.col("meta_id") < ids), f"{table}/ids_per_batch={ids}", 0)
    assert _bag(S.upsert_current_attributes(spark, postmeta, table, ids)) == want


def test_upsert_counts_writes_once_while_the_source_grows(spark, small_root, tmp_path):
    postmeta = spark.read.parquet(f"{small_root}/postmeta.parquet")
    table = str(tmp_path / "table")
    middle, ids = postmeta.agg(F.percentile_approx("meta_id", 0.5), F.floor((F.max("meta_id") - F.min("meta_id")) / 7 + 1)).first()
    early = postmeta.filter((F.col("meta_id") < middle) & (F.col("meta_id") % 50 != 0))
    assert _bag(S.upsert_current_attributes(spark, early, table, ids)) == _bag(current_attributes(early))
    grown = early.unionByName(postmeta.filter(F.col("meta_id") >= middle))
    assert _bag(S.upsert_current_attributes(spark, grown, table, ids)) == _bag(current_attributes(grown))
    # Writes that arrive late, with ids between those already counted, are not lost.
    assert _bag(S.upsert_current_attributes(spark, postmeta, table, ids)) == _bag(current_attributes(postmeta))
    assert _bag(S.upsert_current_attributes(spark, postmeta, table, ids * 3)) == _bag(current_attributes(postmeta))
    assert S.upsert_current_attributes(spark, postmeta.limit(0), str(tmp_path / "none")).isEmpty()


def test_stream_job_reads_a_table_of_one_file_or_many(spark, small_root, tmp_path):
    (tmp_path / "postmeta.parquet").mkdir()
    _split_files(small_root, tmp_path / "postmeta.parquet", 3)
    want = _bag(current_attributes(spark.read.parquet(f"{small_root}/postmeta.parquet")))
    assert _bag(jobs.stream_current_attributes(spark, small_root)) == want
    assert _bag(jobs.stream_current_attributes(spark, str(tmp_path))) == want


def test_late_write_never_replaces_newer(spark, tmp_path):
    """Made-up writes of one attribute: the newest id wins even when it arrives first."""
    newer = spark.createDataFrame([(9, 1, "plan", "gold")], "meta_id bigint, post_id bigint, meta_key string, meta_value string")
    older = spark.createDataFrame([(3, 1, "plan", "basic"), (4, 1, "_plan", "x")],
                                  "meta_id bigint, post_id bigint, meta_key string, meta_value string")
    table = str(tmp_path / "t")
    for _ in range(2):
        S.apply_batch(newer, table, 1)
        S.apply_batch(older, table, 2)
        r = S.latest_of(S.read_summaries(spark, table)).collect()
        assert [(x.meta_key, x.meta_value, x.meta_id, x.n_versions) for x in r] == [("plan", "gold", 9, 2)]
