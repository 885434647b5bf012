"""Work on pairs of quotes and manufacturers that must not grow with the pairs themselves."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bidforge.operators import models as ML
from bidforge.operators import pairs as P
from bidforge.operators import ranking as R
from bidforge.operators.common import null_safe_join
from bidforge.plans import jobs
from bidforge.plans import pipeline as PL


@pytest.fixture(scope="module")
def quoted(spark):
    """Forty quotes of three agencies, one of them NULL, with two combinations of project features."""
    rows = [(q, q + 100, (None, 1, 2)[q % 3], [q % 5, 5 + q % 2, 99] if q % 3 else [], "plan" if q % 2 else None) for q in range(40)]
    found = spark.createDataFrame(rows, "post_id_quote bigint, post_id_project bigint, agency bigint, competing_manufacturers array<bigint>, plan string")
    return found.withColumns({c: F.lit(None).cast("string" if c.endswith("binned") else "int") for c in P.PROJECT_PAIR_COLUMNS if c != "plan"})


@pytest.fixture(scope="module")
def manufacturers(spark):
    return spark.range(30).select(F.col("id").alias("post_id_manuf"))


def test_values_are_derived_once_per_combination_of_features(spark, quoted, manufacturers):
    given = []

    def derive(rows):
        given.append(rows.count())
        return rows.select("scenario", "post_id_manuf", F.concat_ws("-", "plan", "post_id_manuf").alias("value"))

    found = {(r.post_id_quote, r.post_id_manuf): (r.is_manuf_bid, r.value) for r in P.pairs_with_values(quoted, manufacturers, derive).collect()}
    assert given == [2 * 30]
    assert found == {(q.post_id_quote, m): (int(m in q.competing_manufacturers), f"{q.plan}-{m}" if q.plan else str(m))
                     for q in quoted.collect() for m in range(30)}


def test_agency_bids_count_every_combination(quoted, manufacturers):
    rows = quoted.collect()
    expected = {(a, m): sum(q.agency == a and m in q.competing_manufacturers for q in rows) for a in (None, 1, 2) for m in range(30)}
    found = P.agency_manufacturer_bids(quoted, manufacturers)
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in found.sparkSession.createDataFrame(
        [(*k, n) for k, n in expected.items()], found.schema).collect())
    assert "FullOuter" not in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and plan.split("Join ")[1].startswith("Inner")


@pytest.mark.parametrize("k", [2, 8])
def test_leading_agency_bids_hold_the_top_without_every_combination(quoted, manufacturers, k):
    leading = P.leading_agency_bids(quoted, manufacturers, k)
    top, whole = (sorted(map(str, P.top_manufacturers_per_agency(t, k).collect())) for t in (leading, P.agency_manufacturer_bids(quoted, manufacturers)))
    assert top == whole
    assert leading.count() < 3 * 30


def test_parts_are_joined_before_quotes_meet_manufacturers(spark, quoted, manufacturers):
    projects = spark.createDataFrame([(101, "[7,8,7]"), (102, "")], "post_id bigint, parts string")
    specs = spark.createDataFrame([(7, "Flange", "3", None)], "post_id bigint, name string, quantity string, machining_process string")
    details = P.project_part_details(quoted, manufacturers, projects, specs)
    assert details.count() == 30 * (3 + 1)
    assert details.filter("part_name = 'Flange' and quantity = 3").count() == 30 * 2
    # The topmost join is the product, so nothing is joined to the pairs.
    assert details._jdf.queryExecution().optimizedPlan().toString().split("Join ")[1].startswith("Cross")


def test_leading_pairs_hold_the_best_of_every_project(quoted, manufacturers):
    """Some projects have two quotes, with different features."""
    quoted = quoted.withColumn("post_id_project", F.col("post_id_quote") % 23)
    score = (F.pmod(F.xxhash64("plan", "post_id_manuf"), F.lit(9)) / 8).alias("score")
    scores = quoted.select("plan").distinct().crossJoin(manufacturers).select("plan", "post_id_manuf", score)
    leading = R.leading_pairs(quoted, scores, ["plan"], 3)
    assert leading.count() == 40 * 3
    every = P.labelled(null_safe_join(quoted, scores, ["plan"]))
    top, whole = (sorted(R.top_k_per_project(R.label_score_matrix(t), 3).collect()) for t in (leading, every))
    assert top == whole and len(top) == 23 * 3


@pytest.mark.parametrize("job", [jobs.model_bundle, jobs.train_and_evaluate_bid_model])
def test_equal_features_are_scored_once(spark, small_root, monkeypatch, job):
    """Every quote comes twice, the second time without bids, which must not add to the rows that the model scores."""
    store, fit, score, sizes = PL.store_pair_sides, ML.fit_bid_model, ML.score_with, []

    def doubled(market, out):
        market = store(market, out)
        sizes.append(market.quoted_projects.count() * market.active_manufacturers().count())
        again = {"post_id_quote": -F.col("post_id_quote"), "competing_manufacturers": F.array().cast("array<bigint>")}
        market.quoted_projects = market.quoted_projects.union(market.quoted_projects.withColumns(again))
        return market

    def counted(model, rows, keep):
        sizes.append(rows.count())
        return score(model, rows, keep)

    monkeypatch.setattr(PL, "store_pair_sides", doubled)
    monkeypatch.setattr(ML, "fit_bid_model", lambda rows: fit(rows, max_iter=1))
    monkeypatch.setattr(ML, "score_with", counted)
    assert not job(spark, small_root).isEmpty()
    assert len(sizes) > 1 and max(sizes[1:]) <= sizes[0]


def test_a_fit_gets_more_tasks_with_more_rows(spark, monkeypatch):
    rows = spark.range(1000).coalesce(1)
    assert ML.spread(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ML, "FIT_ROWS", 30)
    assert ML.spread(rows).rdd.getNumPartitions() == 34


def _pairs_of_many(spark, quoted):
    """Forty quotes with 500 bidders each, and twenty thousand manufacturers."""
    none = F.lit(0)
    busy = quoted.withColumns({"competing_manufacturers": F.sequence(F.col("post_id_quote") * 500, F.col("post_id_quote") * 500 + 499),
                               "req_milling": none, "req_turning": none})
    columns = {c: F.lit(None).cast("string") for c in ("manufacturer_name", "manufacture_country", "vendor_status")}
    return busy, spark.range(20_000).select(F.col("id").alias("post_id_manuf")).withColumns({c: none for c in P.MANUFACTURER_PAIR_COLUMNS} | columns)


@pytest.mark.parametrize("table", [
    lambda q, m: P.active_pairs(q, m, 1),
    lambda q, m: P.project_labels(q, m, 1),
    lambda q, m: P.relabel_incapable_pairs(P.active_pairs(q, m, 1)),
    lambda q, m: P.filter_capable_pairs(P.active_pairs(q, m, 1)),
], ids=["active_pairs", "project_labels", "relabel_incapable_pairs", "filter_capable_pairs"])
def test_ids_of_many_manufacturers_are_stored_by_dictionary(spark, quoted, tmp_path, table):
    table(*_pairs_of_many(spark, quoted)).write.parquet(f"{tmp_path}/pairs")
    files = [pq.read_metadata(f) for f in tmp_path.glob("pairs/*.parquet")]
    assert sum(f.num_rows for f in files) == 40 * 20_000
    groups = [f.row_group(g) for f in files for g in range(f.num_row_groups)]
    ids = [c for g in groups for c in map(g.column, range(g.num_columns)) if c.path_in_schema == "post_id_manuf"]
    assert all("PLAIN" not in c.encodings for c in ids)
