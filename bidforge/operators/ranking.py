"""Ranking manufacturers for projects and for hypothetical project scenarios.

Ranking jobs take a scored table, so any score (a trained model's
probability or a fixed arithmetic stand-in) feeds the same plans.  Ties are
broken by manufacturer id; ``rank`` starts at 1.  Top-k cuts are
``row_number() <= k`` filters, which Spark plans as a per-partition group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidforge.operators.common import measured, null_safe_join, product
from bidforge.operators.pairs import labelled

SCENARIO_COLUMNS = [
    "req_milling", "req_turning", "req_sheet_metal", "req_sheet_metal_inserts", "plan", "one_manufacturer",
    "num_distinct_parts_binned", "total_quantity_of_parts_binned",
]
GRID_RANK_COLUMNS = ["rank", "post_id_manuf", "predBidProb", "manufacturer_name", "manufacture_country", "vendor_status"]


def fixed_pair_score(project="post_id_project", manufacturer="post_id_manuf") -> F.Column:
    """Deterministic stand-in bid score of a (project, manufacturer) pair, in [0, 1]."""
    p, m = F.col(project).cast("bigint"), F.col(manufacturer).cast("bigint")
    return ((p * F.lit(31) + m * F.lit(17)) % F.lit(101)).cast("double") / F.lit(100.0)


def fixed_score_case(project="post_id_project") -> F.Column:
    """An id that gets the same ``fixed_pair_score`` as the project with every manufacturer; there are few of them."""
    p = F.col(project).cast("bigint")
    return F.when(p.between(0, 1 << 40), p % F.lit(101)).otherwise(p)


def scenario_code(prefix: str = "") -> F.Column:
    """Integer summary of a scenario used by the stand-in grid scores; NULL parts count 0."""
    def z(c):
        return F.coalesce(F.col(prefix + c).cast("bigint"), F.lit(0).cast("bigint"))
    plan_len = F.coalesce(F.length(F.col(prefix + "plan")).cast("bigint"), F.lit(0).cast("bigint"))
    return (z("req_milling") + 2 * z("req_turning") + 4 * z("req_sheet_metal") + 8 * z("req_sheet_metal_inserts")
            + 16 * z("one_manufacturer") + 32 * plan_len)


def grid_score_a(code="c", manufacturer="post_id_manuf") -> F.Column:
    """Stand-in grid score of the first model."""
    return ((F.col(manufacturer) * 17 + F.col(code) * 31) % 101).cast("double") / F.lit(100.0)


def grid_score_b(code="c", manufacturer="post_id_manuf") -> F.Column:
    """Stand-in grid score of a second, different model."""
    return ((F.col(manufacturer) * 13 + F.col(code) * 7) % 97).cast("double") / F.lit(96.0)


def rank_within(df: DataFrame, partition_cols: list[str], score_col: str, k: int | None = None,
                extra_order: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` by score descending, then manufacturer id (and ``extra_order``) ascending; keep ranks <= k."""
    order = [F.col(score_col).desc(), F.col("post_id_manuf").asc(), *[F.col(c).asc() for c in extra_order]]
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)))
    return ranked if k is None else ranked.filter(F.col("rank") <= F.lit(k))


def label_score_matrix(scored_pairs: DataFrame) -> DataFrame:
    """One row per (project, manufacturer) of a model's scored pairs: the maximum label and score over the project's quotes."""
    return scored_pairs.groupBy("post_id_project", "post_id_manuf").agg(
        F.max("is_manuf_bid").alias("is_manuf_bid"), F.max("score").alias("score"))


def top_k_per_project(label_scores: DataFrame, k: int = 5) -> DataFrame:
    """For every project, the ``k`` best-scored manufacturers with their actual label."""
    return rank_within(label_scores, ["post_id_project"], "score", k).select(
        "post_id_project", "rank", "post_id_manuf", "score", "is_manuf_bid")


def leading_pairs(quoted: DataFrame, scores: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """The scored pairs of projects and manufacturers that can be among the ``k`` best of a project, labelled over all its quotes.

    ``scores`` has every manufacturer's score for each combination of ``keys``, the columns of ``quoted`` that
    decide it.  A project's best are among the best for one of its combinations, so ``label_score_matrix`` and
    ``top_k_per_project`` find in these pairs what they find in all, without a row for every pair.
    """
    best = scores.groupBy(*keys, "post_id_manuf").agg(F.max("score").alias("score"))
    best = measured(rank_within(best, keys, "score", k).drop("rank"))
    projects = quoted.groupBy("post_id_project").agg(
        F.collect_set(F.struct(*keys)).alias("cases"),
        F.array_distinct(F.flatten(F.collect_list("competing_manufacturers"))).alias("competing_manufacturers"),
    ).select("post_id_project", "competing_manufacturers", F.inline("cases"))
    return labelled(null_safe_join(projects, best, keys)).select("post_id_project", "post_id_manuf", "is_manuf_bid", "score")


def rank_for_project(scored_pairs: DataFrame, project_id: int) -> DataFrame:
    """All pairs of one project ranked by score, then manufacturer, then quote; with competitors and label."""
    p = scored_pairs.filter(F.col("post_id_project") == F.lit(project_id))
    return rank_within(p, ["post_id_project"], "score", None, ("post_id_quote",)).select(
        "post_id_project", "post_id_quote", "post_id_manuf", "score", "is_manuf_bid", "competing_manufacturers", "rank")


def scenario_product(projects_enriched: DataFrame, columns=SCENARIO_COLUMNS) -> DataFrame:
    """Cartesian product of each scenario column's distinct non-NULL values among projects.

    One aggregation pass gathers every column's value set (deduplicated
    map-side; the columns are small categorical domains), and the product is
    generated from that single row, so the projects are read once, not once
    per column.
    """
    domains = projects_enriched.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns])
    for i, c in enumerate(columns):
        domains = domains.withColumn(c, F.explode(c))
        if i == 3:  # from here on, several tasks generate the product
            domains = domains.repartition(*columns[:4])
    return domains


def recommendation_grid(scenarios: DataFrame, manufacturers: DataFrame, score=grid_score_a, k: int = 10,
                        should_filter_out_pending_vendors: bool = False) -> DataFrame:
    """Top-k manufacturers for every scenario under a stand-in score that depends on the scenario code.

    The score depends on a scenario only through its code, so manufacturers
    are ranked once per distinct code and the top k join back to the
    scenarios: the product is codes x manufacturers, not scenarios x manufacturers.
    """
    m = manufacturers.select("post_id_manuf", "manufacturer_name", "manufacture_country", "vendor_status")
    if should_filter_out_pending_vendors:
        m = m.filter(~F.col("vendor_status").eqNullSafe("pending_vendor"))
    keyed = scenarios.select(*SCENARIO_COLUMNS).withColumn("c", scenario_code())
    codes = keyed.select("c").distinct()
    ranked = rank_within(product(codes, m).withColumn("predBidProb", score()), ["c"], "predBidProb", k)
    return keyed.join(ranked, "c").select(*SCENARIO_COLUMNS, *GRID_RANK_COLUMNS)


def lookup_recommendations(grid: DataFrame, requests: DataFrame, countries: list[str] | None = None,
                           k: int = 20) -> DataFrame:
    """Stored ranking rows equal to a request on every scenario column, optionally by country; top k renumbered."""
    req = requests.select(*SCENARIO_COLUMNS).dropDuplicates()
    rows = null_safe_join(grid, req, SCENARIO_COLUMNS, "left_semi")
    if countries is not None:
        rows = rows.filter(F.col("manufacture_country").isin(list(countries))) if countries else rows.limit(0)
    w = Window.partitionBy(*SCENARIO_COLUMNS).orderBy(F.col("rank").asc())
    return rows.withColumn("new_rank", F.row_number().over(w)).filter(F.col("new_rank") <= k).select(
        *SCENARIO_COLUMNS, "new_rank", "rank", "post_id_manuf", "predBidProb", "manufacture_country")


def compare_rankings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Model B's ranking beside model A's for each scenario and rank (NULL where B lacks that rank)."""
    bb = b.select(*SCENARIO_COLUMNS, "rank", F.col("post_id_manuf").alias("post_id_manuf_model_b"),
                  F.col("predBidProb").alias("predBidProb_model_b"),
                  F.col("manufacturer_name").alias("manufacturer_name_model_b"))
    out = null_safe_join(a.select(*SCENARIO_COLUMNS, "rank", "post_id_manuf", "predBidProb"), bb,
                         [*SCENARIO_COLUMNS, "rank"], "left")
    return out.select(*SCENARIO_COLUMNS, "rank", "post_id_manuf", "predBidProb", "post_id_manuf_model_b",
                      "predBidProb_model_b", "manufacturer_name_model_b")


def _domains(grid: DataFrame) -> DataFrame:
    stacked = grid.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in SCENARIO_COLUMNS
    ])).alias("d")).select("d.*")
    return stacked.distinct()


def scenario_domains(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct text values of each scenario column of ``a``, and the countries of both tables."""
    countries = (a.select("manufacture_country").union(b.select("manufacture_country"))
                 .filter(F.col("manufacture_country").isNotNull()).distinct()
                 .select(F.lit("manufacture_country").alias("column_name"), F.col("manufacture_country").alias("value")))
    return _domains(a).unionByName(countries)


def _scenario_keys(grid: DataFrame) -> DataFrame:
    return grid.select(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SCENARIO_COLUMNS])
                       .alias("value")).distinct()


def check_comparable_rankings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Differences that make two recommendation tables incomparable; no rows means comparable."""
    spark = a.sparkSession
    only_a = [c for c in a.columns if c not in b.columns]
    only_b = [c for c in b.columns if c not in a.columns]
    cols = spark.createDataFrame(
        [("column", "A", c, None) for c in only_a] + [("column", "B", c, None) for c in only_b],
        "kind string, side string, column_name string, value string")

    def dom(g):
        countries = (g.select("manufacture_country").filter(F.col("manufacture_country").isNotNull()).distinct()
                     .select(F.lit("manufacture_country").alias("column_name"), F.col("manufacture_country").alias("value")))
        return _domains(g).unionByName(countries)

    da, db = dom(a), dom(b)
    values = (da.exceptAll(db).select(F.lit("value").alias("kind"), F.lit("A").alias("side"), "column_name", "value")
              .unionByName(db.exceptAll(da).select(F.lit("value").alias("kind"), F.lit("B").alias("side"), "column_name", "value")))
    sa, sb = _scenario_keys(a), _scenario_keys(b)
    scen = (sa.exceptAll(sb).select(F.lit("scenario").alias("kind"), F.lit("A").alias("side"),
                                    F.lit(None).cast("string").alias("column_name"), "value")
            .unionByName(sb.exceptAll(sa).select(F.lit("scenario").alias("kind"), F.lit("B").alias("side"),
                                                 F.lit(None).cast("string").alias("column_name"), "value")))
    return cols.unionByName(values).unionByName(scen)
