"""Whole runs, snapshots, recommendation exports and the checks between rankings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bidforge.operators import pairs as P
from bidforge.operators import ranking as R
from bidforge.plans import jobs
from bidforge.plans import pipeline as PL
from bidforge.sources.schemas import SOURCES as SCHEMAS
from rows import SOURCES, spark_rows


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_load_source_tables_accounts_for_every_row(spark, request, which):
    root = request.getfixturevalue(which)
    s = {r.table_name: r for r in jobs.load_source_tables(spark, root).collect()}
    assert set(s) == set(SOURCES)
    for name, r in s.items():
        assert r.rows_read == spark.read.parquet(f"{root}/{name}.parquet").count()
        assert r.rows_read == r.rows_stored + r.rows_rejected


def test_loader_quarantines_rows_with_their_reason(spark, tmp_path):
    """Made-up sources: rows without a key, values that do not fit, broken JSON and a file outside a result folder."""
    made_up = {
        "postmeta": (["1", "x", None], "meta_id string, post_id string", lambda v: (v, "12")),
        "usermeta": (["5", "6"], "umeta_id string, user_id string", lambda v: (v, "7" if v == "5" else "seven")),
        "drawing_files": ([("/a.pdf-Results/p.json", "{}"), ("/a.pdf-Results/p.json", "{"), ("/a/p.json", "{}"), (None, "{}")],
                          "file_path string, content string", tuple),
    }
    for name, schema in SCHEMAS.items():
        values, columns, row = made_up.get(name, ([], schema, tuple))
        spark.createDataFrame([row(v) for v in values], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    counts = {r.table_name: tuple(r)[1:] for r in PL.load_source_tables(spark, str(tmp_path), out).collect()}
    assert counts == {n: {"postmeta": (3, 1, 2), "usermeta": (2, 1, 1), "drawing_files": (4, 1, 3)}.get(n, (0, 0, 0)) for n in SOURCES}
    reasons = sorted((r.table_name, r.reason) for r in spark.read.parquet(f"{out}/quarantine/*").collect())
    assert reasons == [
        ("drawing_files", "content is not valid JSON"), ("drawing_files", "file_path has no .pdf-Results directory"),
        ("drawing_files", "file_path is NULL"), ("postmeta", "meta_id does not fit bigint"), ("postmeta", "meta_id is NULL"),
        ("usermeta", "user_id does not fit bigint")]
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{out}/tables/postmeta").collect()] == [(1, 12)]


def test_serving_snapshot_reloads_equal(spark, small_root):
    rows = jobs.serving_snapshot(spark, small_root).collect()
    assert len(rows) == 5 and all(r.equal and r.rows_written == r.rows_reloaded for r in rows)


def test_a_snapshot_fingerprint_tells_rows_apart(spark):
    """Made-up rows: the order does not count, but repeats and the column of a NULL do."""
    prints = []
    for rows in ([(1, None), (2, 3)], [(2, 3), (1, None)], [(None, 1), (2, 3)], [(2, 3), (2, 3)], [(2, 3), (2, 3), (1, None)]):
        prints.append(tuple(spark.createDataFrame(rows, "a int, b int").transform(lambda d: d.agg(*PL._fingerprint(d))).first()))
    assert prints[0] == prints[1] and len(set(prints)) == 4


def test_build_marketplace_tables_equal_their_jobs(spark, small_root, tmp_path):
    out = str(tmp_path / "run")
    written = {r.table_name: r.rows for r in PL.build_marketplace(spark, small_root, out).collect()}
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in written}
    assert all(df.count() == written[name] for name, df in tables.items())
    active = tables["candidate_pairs"].filter("manuf_num_bids >= 4")
    tables |= {
        "candidate_pairs": tables["candidate_pairs"].drop("manuf_num_bids"),
        "active_pairs": active.select(*P.ACTIVE_COLUMNS),
        "filter_capable_pairs": P.filter_capable_pairs(active),
        "relabel_incapable_pairs": P.relabel_incapable_pairs(active),
    }
    for name in ("quote_table", "enrich_projects", "match_drawings", "monthly_win_rate", "agency_manufacturer_bids",
                 "candidate_pairs", "active_pairs", "filter_capable_pairs", "relabel_incapable_pairs"):
        columns, expected = spark_rows(getattr(jobs, name)(spark, small_root))
        assert expected and spark_rows(tables[name]) == (columns, expected), name


def test_rankings_are_comparable_with_themselves_and_differences_show(spark, small_root):
    grid = jobs.recommendation_grid(spark, small_root).cache()
    assert jobs.check_comparable_rankings(spark, small_root).count() == 0
    altered = grid.withColumn("plan", F.when(F.col("plan") == F.lit("basic"), F.lit("other")).otherwise(F.col("plan")))
    kinds = {(r.kind, r.side) for r in R.check_comparable_rankings(grid, altered.withColumn("extra", F.lit(1))).collect()}
    assert ("column", "B") in kinds and ("value", "A") in kinds and ("scenario", "B") in kinds


def test_lookup_by_country(spark, small_root):
    grid = jobs.recommendation_grid(spark, small_root).cache()
    countries = [r[0] for r in grid.select("manufacture_country").filter(F.col("manufacture_country").isNotNull()).distinct().limit(2).collect()]
    requests = grid.select(*R.SCENARIO_COLUMNS).distinct().limit(4)
    got = R.lookup_recommendations(grid, requests, countries, k=3)
    assert got.filter(~F.col("manufacture_country").isin(countries) | (F.col("new_rank") > 3)).count() == 0
    assert R.lookup_recommendations(grid, requests, [], k=3).count() == 0


def test_top_k_export_read_back(spark, small_root):
    top = jobs.top_k_per_project(spark, small_root)
    assert top.filter((F.col("rank") < 1) | (F.col("rank") > 5)).count() == 0
    assert top.groupBy("post_id_project", "rank").count().filter(F.col("count") > 1).count() == 0


def test_approximate_percentiles_stand_at_the_nearest_position(spark):
    """Made-up rates: one month of 1000 manufacturers (0.0 to 99.9) and one of three."""
    from bidforge.operators.metrics import win_rate_percentiles_approx
    rows = [("2024-01", i, i / 10.0) for i in range(1000)] + [("2024-02", i, float(r)) for i, r in enumerate((0, 50, 100))]
    rates = spark.createDataFrame(rows, "bid_Ym string, manufacturer bigint, success_rate double")
    got = {r.bid_Ym: r for r in win_rate_percentiles_approx(rates).collect()}
    assert abs(got["2024-01"].success_rate_p50 * 10 - 0.5 * 999) <= 10
    assert abs(got["2024-01"].success_rate_p99 * 10 - 0.99 * 999) <= 10
    assert (got["2024-02"].success_rate_p05, got["2024-02"].success_rate_p50, got["2024-02"].success_rate_p95) == (0.0, 50.0, 100.0)


def test_approximate_percentiles_are_observed_and_close(spark, small_root):
    rates = {}
    for r in jobs.monthly_win_rate(spark, small_root).collect():
        rates.setdefault(r.bid_Ym, []).append(r.success_rate)
    approx = jobs.win_rate_percentiles_approx(spark, small_root).collect()
    assert {r.bid_Ym for r in approx} == set(rates)
    for r in approx:
        values = sorted(rates[r.bid_Ym])
        n = len(values)
        for q, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95"), (0.99, "p99")]:
            v = r[f"success_rate_{name}"]
            positions = [i for i, x in enumerate(values) if math.isclose(x, v)]
            assert positions, (r.bid_Ym, name)
            # Within 0.01 n of the exact position; in small months, where that is below one position, the nearest rank.
            assert min(abs(i - q * (n - 1)) for i in positions) <= max(0.01 * n, 0.5)
