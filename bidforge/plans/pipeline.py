"""Batch runs over a whole snapshot: ingest, full marketplace build, serving snapshot, training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidforge.operators import drawings, entities, evaluation, metrics, models, pairs, prices, ranking
from bidforge.operators import enrich
from bidforge.operators.common import product
from bidforge.plans.marketplace import Marketplace
from bidforge.plans.workspace import materialize
from bidforge.sources.schemas import SOURCES

DRAWING_TREE = r"\.pdf-Results/"


def _reject_reason(df: DataFrame, name: str, schema: T.StructType) -> F.Column:
    first = schema.fields[0].name
    checks = [F.when(F.col(first).isNull(), F.lit(f"{first} is NULL"))]
    for f in schema.fields:
        if f.name in df.columns and df.schema[f.name].dataType != f.dataType:
            checks.append(F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                                 F.lit(f"{f.name} does not fit {f.dataType.simpleString()}")))
    if name == "drawing_files":
        checks.append(F.when(F.try_parse_json("content").isNull(), F.lit("content is not valid JSON")))
        checks.append(F.when(~F.coalesce(F.col("file_path").rlike(DRAWING_TREE), F.lit(False)),
                             F.lit("file_path has no .pdf-Results directory")))
    return F.coalesce(*checks)


def _typed(df: DataFrame, schema: T.StructType) -> list[F.Column]:
    return [(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]


def load_source_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Ingest the nine raw sources with declared schemas; store typed copies and quarantine rejected rows.

    Each source is written in two filtered passes rather than cached whole:
    accepted rows, typed, to ``<out_dir>/tables/<name>``; rejected rows, with
    the table name, the reason and the raw row as JSON (rendered for these
    rows only), to ``<out_dir>/quarantine/<name>``.  The counts come from the
    Parquet footers of the source and of the written folders.
    """
    summary = []
    for name, schema in SOURCES.items():
        src = f"{root.rstrip('/')}/{name}.parquet"
        raw = spark.read.parquet(src)
        reason = _reject_reason(raw, name, schema)
        raw.filter(reason.isNull()).select(*_typed(raw, schema)).write.mode("overwrite").parquet(
            f"{out_dir}/tables/{name}")
        raw.filter(reason.isNotNull()).select(
            F.lit(name).alias("table_name"), reason.alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"),
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        n_read = spark.read.parquet(src).count()
        n_stored = spark.read.parquet(f"{out_dir}/tables/{name}").count()
        n_rejected = spark.read.parquet(f"{out_dir}/quarantine/{name}").count()
        summary.append((name, n_read, n_stored, n_rejected))
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_stored bigint, rows_rejected bigint")


def build_marketplace(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Whole batch run: every entity, enrichment, pair table, training set, statistic and check, written out.

    Stages read the previous stage's written tables, so lineage stays short
    and a lost executor recomputes at most one stage.  The product of quotes and
    manufacturers is written once, as ``candidate_pairs`` with each
    manufacturer's number of bids; active, capable and relabelled pairs are
    filters and projections of it.  Returns one row per written table with its
    row count.
    """
    mp = Marketplace(spark, root)
    written: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        out = materialize(df, f"{out_dir}/{name}")
        written.append((name, out))
        return out

    # Entities and raw-derived tables.
    mp.quotes = keep("quote_table", mp.quotes)
    mp.bids = keep("bid_table", mp.bids)
    mp.parts = keep("part_table", mp.parts)
    keep("agency_table", mp.agencies)
    mp.manufacturers = keep("clean_manufacturers", mp.manufacturers)
    mp.vendor_status = keep("vendor_status", mp.vendor_status)
    keep("user_entity_links", entities.user_entity_links(mp.src.usermeta))
    keep("clean_part_specs", entities.clean_part_specs(mp.src.part_specs))
    keep("id_links", entities.id_links(mp.src.postmeta))
    keep("quote_export", entities.quote_export(mp.src.quote_sheets))
    mp.price_summary = keep("item_price_summary", mp.price_summary)
    keep("price_line_stats", prices.price_line_stats(mp.src.purchase_lines))
    mp.drawing_rows = keep("drawing_rows", mp.drawing_rows)
    keep("drawing_quarantine", drawings.quarantined_files(mp.src.drawing_files))
    # Enrichment.
    mp.quotes_enriched = keep("enrich_quotes", mp.quotes_enriched)
    mp.participation = keep("participation_counts", mp.participation)
    mp.manufacturers_enriched = keep("enrich_manufacturers", mp.manufacturers_enriched)
    mp.projects_enriched = keep("enrich_projects", mp.projects_enriched)
    keep("referenced_bid_ids", enrich.referenced_bid_ids(mp.quotes, mp.src.posts))
    keep("projects_with_many_quotes", enrich.projects_with_many_quotes(mp.quotes))
    mp.drawing_summary = keep("drawing_summary", mp.drawing_summary)
    mp.drawing_matches = keep("match_drawings", mp.drawing_matches)
    mp.part_features = keep("part_drawing_features", mp.part_features)
    mp.priced_parts = keep("attach_prices", mp.priced_parts)
    keep("price_training_set", mp.price_training_set)
    # Pairs.
    mp.quoted_projects = keep("quoted_projects", mp.quoted_projects)
    mp.pair_manufacturers = keep("pair_manufacturers", mp.pair_manufacturers)
    keep("candidate_pairs", pairs.counted_pairs(mp.quoted_projects, mp.pair_manufacturers))
    ac = keep("agency_manufacturer_bids", pairs.agency_manufacturer_bids(mp.quoted_projects, mp.pair_manufacturers))
    keep("top_manufacturers_per_agency", pairs.top_manufacturers_per_agency(ac, 2))
    # Statistics and checks.
    rates = keep("monthly_win_rate", metrics.monthly_win_rate(mp.bids))
    keep("monthly_project_funnel", metrics.monthly_project_funnel(mp.projects_enriched))
    keep("monthly_new_manufacturers", metrics.monthly_new_manufacturers(mp.manufacturers_enriched))
    keep("success_by_competition", metrics.success_by_competition(mp.quotes_enriched))
    keep("pooled_win_rate", metrics.pooled_win_rate(mp.bids))
    keep("win_rate_percentiles", metrics.win_rate_percentiles(rates))
    rows = [(name, df.count()) for name, df in written]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


SERVING_TABLES = ("enrich_manufacturers", "part_table", "enrich_projects", "quote_table", "relabel_incapable_pairs")


def serving_tables(mp: Marketplace) -> dict[str, DataFrame]:
    return {
        "enrich_manufacturers": mp.manufacturers_enriched,
        "part_table": mp.parts,
        "enrich_projects": mp.projects_enriched,
        "quote_table": mp.quotes,
        "relabel_incapable_pairs": pairs.relabel_incapable_pairs(mp.active_pairs_full()),
    }


def _fingerprint(df: DataFrame) -> list[F.Column]:
    """Aggregates that are equal for equal rows in any order: the row count and the sum of the row hashes.

    Hashes skip NULLs, so which columns are NULL is hashed as well.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    return [F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("hashes")]


def save_serving_snapshot(tables: dict[str, DataFrame], path: str) -> dict[str, dict]:
    """Write the serving tables, one folder each, replacing earlier contents.

    Returns the fingerprint of each table's rows, taken while they were written.
    """
    written = {}
    for name, df in tables.items():
        seen = Observation()
        df.observe(seen, *_fingerprint(df)).write.mode("overwrite").parquet(f"{path}/{name}")
        written[name] = seen.get
    return written


def load_serving_snapshot(spark: SparkSession, path: str, names=SERVING_TABLES) -> dict[str, DataFrame]:
    """Warm start: reload the serving tables without recomputing them."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in names}


def _types(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and types; nullability is left out, since Parquet reads every column back as nullable."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def serving_snapshot(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the serving tables, reload them and check the reloaded rows equal the written ones."""
    tables = serving_tables(Marketplace(spark, root))
    written = save_serving_snapshot(tables, path)
    rows = []
    for name, back in load_serving_snapshot(spark, path, list(tables)).items():
        found = back.agg(*_fingerprint(back)).first().asDict()
        same = _types(tables[name]) == _types(back) and found == written[name]
        rows.append((name, written[name]["rows"], found["rows"], same))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_reloaded bigint, equal boolean")


def bundle_manufacturers(mp: Marketplace) -> DataFrame:
    """Manufacturer table stored with a bid model: ids, serving columns and model features."""
    return mp.active_manufacturers().select(
        "post_id_manuf", "manufacturer_name", "manufacture_country", "vendor_status", *models.MANUFACTURER_FEATURES)


def store_pair_sides(mp: Marketplace, out_dir: str) -> Marketplace:
    """``mp`` with its enriched quotes and both sides of its pairs written once, for runs that read them several times."""
    mp.quotes_enriched = materialize(mp.quotes_enriched, f"{out_dir}/quotes_enriched")
    mp.quoted_projects = materialize(mp.quoted_projects, f"{out_dir}/quotes")
    mp.pair_manufacturers = materialize(mp.pair_manufacturers, f"{out_dir}/manufacturers")
    return mp


def train_and_evaluate_bid_model(spark: SparkSession, root: str, out_dir: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training run: pairs, bid model, per-project ranking by model score and its ranking quality.

    Returns (per-project quality, mean report); the model is saved as a bundle in ``out_dir``.
    """
    mp = store_pair_sides(Marketplace(spark, root), out_dir)
    model = models.fit_bid_model(materialize(mp.labelled_scenarios(), f"{out_dir}/training_rows"))
    models.save_bundle(model, bundle_manufacturers(mp), f"{out_dir}/bundle")
    # The reloaded model holds what scoring needs and nothing of its training.
    model, _, _ = models.load_bundle(spark, f"{out_dir}/bundle")
    cases = product(mp.quoted_projects.select(*ranking.SCENARIO_COLUMNS).distinct(), mp.active_manufacturers())
    scores = models.score_with(model, cases, [*ranking.SCENARIO_COLUMNS, "post_id_manuf"])
    leading = ranking.leading_pairs(mp.quoted_projects, scores, ranking.SCENARIO_COLUMNS, k)
    top = ranking.top_k_per_project(ranking.label_score_matrix(leading), k)
    quality = materialize(evaluation.ranking_quality(top, mp.quotes_enriched, k), f"{out_dir}/ranking_quality")
    means, hist = evaluation.ranking_quality_report(quality)
    materialize(means, f"{out_dir}/ranking_quality_means")
    materialize(hist, f"{out_dir}/ranking_quality_histograms")
    return quality, means
