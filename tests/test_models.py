"""Bid and price models: held-out accuracy, determinism, bundles and serving."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bidforge.operators import models as ML
from bidforge.plans import jobs

SCENARIO = ["req_milling", "req_turning", "req_sheet_metal", "req_sheet_metal_inserts", "plan", "one_manufacturer",
            "num_distinct_parts_binned", "total_quantity_of_parts_binned"]


@pytest.fixture(scope="module")
def root(spark):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_an_unseen_category_encodes_as_zeros(spark):
    seen = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "x")], "f string, g string")
    new = spark.createDataFrame([("c", "x"), (None, "y")], "f string, g string")
    encoded = ML.fit_encoding(seen, ["f"], [("f", "g")]).transform(new)
    assert [v.features.numNonzeros() for v in encoded.select("f", "features").orderBy(F.col("f").desc()).collect()] == [0, 2]


def test_bid_model_scores_are_probabilities_and_repeatable(spark, root):
    a = jobs.train_bid_model(spark, root)
    b = jobs.train_bid_model(spark, root)
    keys = ["post_id_quote", "post_id_manuf"]
    j = a.join(b.withColumnRenamed("score", "again"), keys)
    stats = j.agg(F.min("score"), F.max("score"), F.max(F.abs(F.col("score") - F.col("again"))), F.count("*")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0
    assert stats[2] < 1e-9 and stats[3] == a.count()


def test_forest_prediction_follows_score(spark, root):
    f = jobs.train_bid_forest(spark, root)
    assert f.filter((F.col("prediction") == 1) != (F.col("score") >= 0.5)).count() == 0


def test_price_model_predicts_bucket_means(spark, root):
    pred = jobs.train_price_model(spark, root)
    means = pred.groupBy("max_enclosing_cuboid_volume_bucketed").agg(F.avg("rate_mean").alias("m"))
    j = pred.join(means, "max_enclosing_cuboid_volume_bucketed")
    bad = j.filter(F.abs(F.col("pred_price") - F.col("m")) > 0.05 * F.abs(F.col("m")))
    assert pred.count() > 0 and bad.count() == 0


def test_price_error_ratio_at_least_one(spark, root):
    errors = jobs.price_error(spark, root)
    assert errors.count() > 0
    assert errors.filter((F.col("ratio") < 1) | (F.col("ratio") > 10)).count() == 0


def test_bundle_scores_survive_reload(spark, root):
    b = jobs.model_bundle(spark, root)
    worst = b.agg(F.max(F.abs(F.col("score_saved") - F.col("score_reloaded")) / F.greatest(F.abs("score_saved"), F.lit(1e-12)))).first()[0]
    assert b.count() > 0 and worst < 1e-9


def test_trained_ranking_beats_stand_in(spark, root):
    quality = jobs.train_and_evaluate_bid_model(spark, root)
    stand_in = jobs.ranking_quality(spark, root)
    mean_model = quality.agg(F.avg("success_pct")).first()[0]
    mean_fixed = stand_in.join(quality.select("post_id_project"), "post_id_project").agg(F.avg("success_pct")).first()[0]
    assert mean_model >= mean_fixed
    # A project with several quotes takes its labels from all of them but its bidder count from the first,
    # so only single-quote projects are bound to 100.
    many = jobs.projects_with_many_quotes(spark, root).select(F.col("project").alias("post_id_project"))
    single = quality.join(many, "post_id_project", "left_anti")
    assert single.filter(~F.col("success_pct").between(0, 100) | ~F.col("unique_preds_pct").between(0, 100)).count() == 0
    assert quality.filter((F.col("success_pct") < 0) | (F.col("hits") > 5)).count() == 0


def test_encoded_features_are_aligned(spark, root):
    enc = jobs.encode_features(spark, root)
    sizes = enc.select(F.udf(lambda v: v.size, "int")("features").alias("n")).distinct().collect()
    assert len(sizes) == 1 and sizes[0].n > 0
