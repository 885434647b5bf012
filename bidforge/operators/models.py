"""Bid-likelihood and part-price models on Spark MLlib.

Features are categorical.  The fitted ``PipelineModel`` carries the whole
feature layout: a SQL step renders every column as prefixed text (NULL
becomes its own 'None' category and no category is an empty string),
``StringIndexer`` learns each column's vocabulary in alphabetical order and
keeps unseen values, and ``OneHotEncoder`` drops that unseen slot, so an
unseen or new category encodes as all zeros.  ``Interaction`` crosses the
encoded columns, so a column in several crosses is indexed once.

No feature tells two quotes with equal project features apart.  Models are
therefore fitted on one row per combination of project features, manufacturer
and label, weighted by the number of pairs it stands for.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IndexToString, Interaction, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidforge.operators.common import measured, null_safe_join, product
from bidforge.operators.networks import fit_network
from bidforge.operators.pairs import BID_CROSSES, PAIR_COUNT, pairs_with_values
from bidforge.operators.ranking import SCENARIO_COLUMNS, rank_within

BID_SINGLES = ["employees_num", "sheet_metal_inserts", "country", "req_turning", "req_milling", "plan",
               "req_sheet_metal", "req_sheet_metal_inserts"]
BID_LABEL = "is_manuf_bid"
MANUFACTURER_FEATURES = ["employees_num", "sheet_metal_inserts", "country", "sheet_metal_weldings", "sheet_metal_punching"]
PRICE_FEATURES = ["max_enclosing_cuboid_volume_bucketed"]
PRICE_LABEL = "rate_mean"
#: Rows to a task of a fit.  The solver keeps about 200 bytes of each and reads them in every iteration.
FIT_ROWS = 250_000


def pair_columns(singles=BID_SINGLES, crosses=BID_CROSSES, label=BID_LABEL) -> list[str]:
    """Columns of a pair table that scoring needs: pair keys, the label and every single or crossed feature input."""
    keys = ["post_id_quote", "post_id_project", "post_id_manuf", label]
    return keys + [c for c in _inputs(singles, crosses) if c not in keys]


def _inputs(singles, crosses) -> list[str]:
    return list(dict.fromkeys([*singles, *[c for pair in crosses for c in pair]]))


def feature_spec(singles=BID_SINGLES, crosses=BID_CROSSES, label=BID_LABEL) -> dict:
    """The feature layout of a bid model as plain data (stored with the model bundle)."""
    return {"singles": list(singles), "crosses": [list(c) for c in crosses], "label": label,
            "scenario_columns": list(SCENARIO_COLUMNS), "manufacturer_features": list(MANUFACTURER_FEATURES)}


def encoding_stages(singles, crosses=()) -> list:
    """Pipeline stages turning categorical columns (and crosses) into one sparse ``features`` vector."""
    columns = _inputs(singles, crosses)
    texts = ", ".join(f"concat('{c}=', coalesce(cast(`{c}` as string), 'None')) AS `{c}__cat`" for c in columns)
    crossed = {f"{a}__{b}__vec": [f"{a}__vec", f"{b}__vec"] for a, b in crosses}
    return [
        SQLTransformer(statement=f"SELECT *, {texts} FROM __THIS__"),
        StringIndexer(inputCols=[f"{c}__cat" for c in columns], outputCols=[f"{c}__idx" for c in columns],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        # The slot of unseen values is the last, which is dropped, so they encode as all zeros.
        OneHotEncoder(inputCols=[f"{c}__idx" for c in columns], outputCols=[f"{c}__vec" for c in columns], dropLast=True),
        *[Interaction(inputCols=pair, outputCol=name) for name, pair in crossed.items()],
        VectorAssembler(inputCols=[*[f"{c}__vec" for c in singles], *crossed], outputCol="features"),
    ]


def fit_encoding(rows: DataFrame, singles=BID_SINGLES, crosses=BID_CROSSES) -> PipelineModel:
    """The one-hot layout of the categories in ``rows``."""
    return Pipeline(stages=encoding_stages(singles, crosses)).fit(rows)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the session's default parallelism, and over a task for every ``FIT_ROWS`` rows.

    Iterative fitting scans its input once per iteration; a small input read
    back from one file would otherwise run every pass in a single task, and a
    large one that its file holds in few bytes in a few very large tasks.  An
    input that already has enough partitions is left as it is.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // FIT_ROWS))
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def _probability() -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def _fit_persisted(stages: list, pairs: DataFrame) -> PipelineModel:
    """Fit ``stages`` on the labelled pairs, spread and persisted once for the vocabulary pass and the solver.

    A pair table without weights counts each row once.
    """
    weight = F.col(PAIR_COUNT).cast("double") if PAIR_COUNT in pairs.columns else F.lit(1.0)
    data = spread(pairs.withColumns({BID_LABEL: F.col(BID_LABEL).cast("double"), PAIR_COUNT: weight})).persist()
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()


def fit_bid_model(pairs: DataFrame, singles=BID_SINGLES, crosses=BID_CROSSES, reg_param: float = 0.01,
                  max_iter: int = 30) -> PipelineModel:
    """Logistic-regression bid classifier over the encoded features.

    Thirty L-BFGS iterations: on held-out projects more iterations fit the
    training quotes closer and rank new ones worse.
    """
    lr = LogisticRegression(featuresCol="features", labelCol=BID_LABEL, weightCol=PAIR_COUNT, regParam=reg_param,
                            maxIter=max_iter, standardization=False)
    return _fit_persisted([*encoding_stages(singles, crosses), lr], pairs)


def fit_bid_forest(pairs: DataFrame, singles=BID_SINGLES, crosses=BID_CROSSES, num_trees: int = 100,
                   max_depth: int = 10, seed: int = 42) -> PipelineModel:
    """Random-forest alternative of the bid classifier."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=BID_LABEL, weightCol=PAIR_COUNT,
                                numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return _fit_persisted([*encoding_stages(singles, crosses), rf], pairs)


def _rate_stages(rows: DataFrame, columns: dict[str, int], smoothing: float) -> list:
    """Stages turning each category index into the log-odds of a bid among its pairs, beside those of all pairs.

    ``columns`` gives the number of categories of each.  ``IndexToString`` looks values up by position, which takes
    as long for many categories as for few; an unseen category has the last index and gets 0.
    """
    total, bids = rows.agg(F.sum(PAIR_COUNT), F.sum("bids")).first()
    share = (bids + 1) / (total + 2)
    values = {c: ["0.0"] * (n + 1) for c, n in columns.items()}
    counts = rows.groupingSets([[f"{c}__idx"] for c in columns], *[f"{c}__idx" for c in columns]).agg(F.sum("bids").alias("bids"), F.sum(PAIR_COUNT).alias(PAIR_COUNT))
    for row in counts.collect():
        smoothed = (row["bids"] + smoothing * share) / (row[PAIR_COUNT] + smoothing)
        column = next(c for c in columns if row[f"{c}__idx"] is not None)
        values[column][int(row[f"{column}__idx"])] = str(math.log(smoothed / (1 - smoothed)) - math.log(share / (1 - share)))
    numbers = ", ".join(f"cast(`{c}__value` as double) AS `{c}__rate`" for c in columns)
    return [*[IndexToString(inputCol=f"{c}__idx", outputCol=f"{c}__value", labels=labels) for c, labels in values.items()],
            SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__")]


def fit_bid_network(pairs: DataFrame, singles=BID_SINGLES, crosses=BID_CROSSES, hidden: tuple[int, ...] = (8,), max_iter: int = 60,
                    smoothing: float = 20.0, seed: int = 42) -> PipelineModel:
    """Feed-forward network with the given ``hidden`` layers over the same features as the linear bid model.

    Each category and cross becomes one number, from the smoothed share of its training pairs with a bid, which
    keeps the network small however many categories there are.  Pairs of equal features are merged and counted.
    """
    weight = F.col(PAIR_COUNT) if PAIR_COUNT in pairs.columns else F.lit(1)
    rows = measured(pairs.groupBy(*_inputs(singles, crosses)).agg(
        F.sum(weight * F.col(BID_LABEL)).cast("double").alias("bids"), F.sum(weight).cast("double").alias(PAIR_COUNT)))
    texts = {c: f"coalesce(cast(`{c}` as string), 'None')" for c in _inputs(singles, crosses)}
    columns = {c: texts[c] for c in singles} | {f"{a}__{b}": f"concat({texts[a]}, '_', {texts[b]})" for a, b in crosses}
    names = ", ".join(f"concat('{c}=', {text}) AS `{c}__cat`" for c, text in columns.items())
    layout = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {names} FROM __THIS__"),
        StringIndexer(inputCols=[f"{c}__cat" for c in columns], outputCols=[f"{c}__idx" for c in columns], handleInvalid="keep", stringOrderType="alphabetAsc"),
    ]).fit(rows)
    indexed = measured(layout.transform(rows).select("bids", PAIR_COUNT, *[f"{c}__idx" for c in columns]))
    rates = _rate_stages(indexed, dict(zip(columns, map(len, layout.stages[1].labelsArray))), smoothing)
    assembler = VectorAssembler(inputCols=[f"{c}__rate" for c in columns], outputCol="features")
    counted = PipelineModel(rates).transform(indexed).select(
        F.array(*assembler.getInputCols()).alias("features"), "bids", (F.col(PAIR_COUNT) - F.col("bids")).alias("others"))
    network = fit_network(counted, [len(columns), *hidden, 2], max_iter, seed, BID_LABEL)
    return PipelineModel([*layout.stages, *rates, assembler, network])


def score_with(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted bid pipeline; ``score`` is the probability of a bid."""
    return model.transform(rows).select(*keep, _probability().alias("score"))


def score_pairs(model: PipelineModel, quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Every quote with every one of ``manufacturers``, its label and its ``score``, computed once for pairs of equal features."""
    return pairs_with_values(quoted, manufacturers, lambda rows: score_with(model, rows, ["scenario", "post_id_manuf"]))


def held_out(key: str, holdout_buckets: int = 2, buckets: int = 10) -> F.Column:
    """Whether a row belongs to the holdout_buckets/buckets held out by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) < holdout_buckets


def holdout_split(df: DataFrame, key: str, holdout_buckets: int = 2, buckets: int = 10) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of ``key``: (train, holdout) with holdout_buckets/buckets held out."""
    out = held_out(key, holdout_buckets, buckets)
    return df.filter(~out), df.filter(out)


def holdout_auc(pairs: DataFrame, fit=fit_bid_model) -> float:
    """ROC AUC on pairs of projects held out by hash (20%), after fitting on the rest."""
    train, test = holdout_split(pairs, "post_id_project")
    return auc(fit(train), test)


def auc(model: PipelineModel, pairs: DataFrame) -> float:
    """ROC AUC of a bid model on labelled pairs; rows that stand for several count as often."""
    weight = F.col(PAIR_COUNT).cast("double") if PAIR_COUNT in pairs.columns else F.lit(1.0)
    scored = model.transform(pairs.withColumns({BID_LABEL: F.col(BID_LABEL).cast("double"), PAIR_COUNT: weight}))
    # The evaluator reads its rows several times.
    scored = measured(scored.select(BID_LABEL, PAIR_COUNT, "rawPrediction"))
    return BinaryClassificationEvaluator(labelCol=BID_LABEL, rawPredictionCol="rawPrediction", weightCol=PAIR_COUNT,
                                         metricName="areaUnderROC").evaluate(scored)


def fit_price_model(training: DataFrame, features=PRICE_FEATURES) -> PipelineModel:
    """Squared-error regression of the mean purchase rate on one-hot part features.

    With one categorical feature the least-squares optimum is the per-bucket
    mean, which the normal-equation solver reaches exactly.
    """
    lr = LinearRegression(featuresCol="features", labelCol=PRICE_LABEL, regParam=0.0, solver="normal")
    return Pipeline(stages=[*encoding_stages(features), lr]).fit(training)


def predict_price(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(rows).select(*keep, F.col("prediction").alias("pred_price"))


def price_grid(model: PipelineModel, training: DataFrame, features=PRICE_FEATURES) -> DataFrame:
    """Predicted price for every combination of the features' observed values."""
    combos = None
    for f in features:
        values = training.select(f).distinct()
        combos = values if combos is None else combos.crossJoin(measured(values))
    return predict_price(model, combos, list(features))


def rank_for_scenario(model: PipelineModel, scenarios: DataFrame, manufacturers: DataFrame,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Score every (scenario, manufacturer) with the bid model and rank manufacturers per scenario."""
    s = scenarios.select(*SCENARIO_COLUMNS).dropDuplicates()
    m = manufacturers.select("post_id_manuf", *MANUFACTURER_FEATURES, *extra)
    rows = product(s, m)
    scored = score_with(model, rows, [*SCENARIO_COLUMNS, "post_id_manuf", *extra])
    return rank_within(scored, SCENARIO_COLUMNS, "score")


def recommend_for_scenarios(model: PipelineModel, scenarios: DataFrame, manufacturers: DataFrame, k: int = 10, crosses=BID_CROSSES) -> DataFrame:
    """The ``k`` manufacturers most likely to bid on each scenario, with ``rank`` and ``predBidProb``.

    For the linear model.  A project feature that it does not cross with the manufacturer moves
    all manufacturers alike, so they are ranked once for each combination of the other features,
    and only the best are scored for every scenario.
    """
    crossed = {c for pair in crosses for c in pair}
    deciding = [c for c in SCENARIO_COLUMNS if c in crossed]
    m = manufacturers.select("post_id_manuf", *MANUFACTURER_FEATURES)
    others = scenarios.select([c for c in SCENARIO_COLUMNS if c not in crossed]).limit(1)
    cases = scenarios.select(*deciding).distinct().crossJoin(measured(others))
    best = rank_within(score_with(model, product(cases, m), [*deciding, "post_id_manuf"]), deciding, "score", k).select(*deciding, "post_id_manuf")
    rows = null_safe_join(scenarios.select(*SCENARIO_COLUMNS), best, deciding).join(m, "post_id_manuf")
    scored = score_with(model, rows, [*SCENARIO_COLUMNS, "post_id_manuf"])
    return rank_within(scored, SCENARIO_COLUMNS, "score").withColumnRenamed("score", "predBidProb")


# Bundle layout: one folder with the fitted pipeline, the manufacturer table and the feature spec.
BUNDLE_MODEL = "model"
BUNDLE_MANUFACTURERS = "manufacturers"
BUNDLE_SPEC = "feature_spec"


def save_bundle(model: PipelineModel, manufacturers: DataFrame, path: str, spec: dict | None = None) -> None:
    """Store model, manufacturer table and feature layout in one bundle folder, replacing earlier contents."""
    spark = manufacturers.sparkSession
    model.write().overwrite().save(f"{path}/{BUNDLE_MODEL}")
    manufacturers.write.mode("overwrite").parquet(f"{path}/{BUNDLE_MANUFACTURERS}")
    spark.createDataFrame([(json.dumps(spec or feature_spec()),)], "spec string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/{BUNDLE_SPEC}")


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame, dict]:
    """Reload a bundle written by ``save_bundle``."""
    model = PipelineModel.load(f"{path}/{BUNDLE_MODEL}")
    manufacturers = spark.read.parquet(f"{path}/{BUNDLE_MANUFACTURERS}")
    spec = json.loads(spark.read.text(f"{path}/{BUNDLE_SPEC}").first()[0])
    return model, manufacturers, spec


def score_requests(spark: SparkSession, bundle_path: str, requests: DataFrame) -> DataFrame:
    """Serving entry: the bid score of each requested project scenario and manufacturer, from the bundle alone.

    ``requests`` holds the scenario columns and post_id_manuf; those of
    manufacturers that the bundle lacks give no row.
    """
    model, manufacturers, _ = load_bundle(spark, bundle_path)
    asked = requests.select(*SCENARIO_COLUMNS, "post_id_manuf")
    rows = asked.join(manufacturers.select("post_id_manuf", *MANUFACTURER_FEATURES), "post_id_manuf")
    return score_with(model, rows, asked.columns)


def recommend_for_new_project(spark: SparkSession, bundle_path: str, scenarios: DataFrame) -> DataFrame:
    """Serving entry: rank the bundled manufacturers for new project scenarios, without the source tables."""
    model, manufacturers, _ = load_bundle(spark, bundle_path)
    ranked = rank_for_scenario(model, scenarios, manufacturers, ("manufacturer_name", "vendor_status"))
    return ranked.select(*SCENARIO_COLUMNS, "post_id_manuf", "manufacturer_name", "vendor_status", "score", "rank")
