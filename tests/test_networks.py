"""Networks fitted on rows that stand for several pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bidforge.operators import models as ML
from bidforge.operators.pairs import PAIR_COUNT


def test_a_counted_row_equals_its_pairs(spark):
    """The same network comes from one row per pair and from one row per combination with the number of its pairs."""
    made_up = [(m, plan, int((m + len(plan)) % 3 == 0), 1 + m % 4) for m in range(6) for plan in ("a", "bc")] + [(1, "a", 1, 2)]
    counted = spark.createDataFrame(made_up, f"post_id_manuf bigint, plan string, is_manuf_bid int, {PAIR_COUNT} bigint")
    counted = counted.withColumns({c: F.lit(None).cast("int") for c in ML.pair_columns() if c not in counted.columns})
    single = counted.withColumn("n", F.explode(F.sequence(F.lit(1), PAIR_COUNT))).drop("n", PAIR_COUNT)
    one, other = (ML.fit_bid_network(rows, max_iter=5) for rows in (counted, single))
    assert np.array_equal(one.stages[-1].weights, other.stages[-1].weights)
    scores = [r["score"] for r in ML.score_with(one, counted, ["plan"]).collect()]
    assert 0 < min(scores) < max(scores) < 1
    assert ML.auc(one, counted) == ML.auc(one, single)
