"""Quote-by-manufacturer pair tables for statistics and bid-model training.

A candidate pair is a quoted project and a manufacturer, labelled 1 when the
manufacturer bid on that quote.  Every count over pairs (bids per
manufacturer, bids per agency) is computed from the positive pairs alone,
which come from exploding the competitor lists; only the tables whose output
is the product itself build the product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidforge.functions.countries import country_iso
from bidforge.functions.idlists import parse_id_list
from bidforge.operators.common import measured, null_safe_join, product
from bidforge.operators.entities import part_quantities

PROJECT_PAIR_COLUMNS = [
    "plan", "req_milling", "req_turning", "req_sheet_metal", "req_sheet_metal_inserts", "one_manufacturer",
    "num_distinct_parts_binned", "total_quantity_of_parts_binned",
]
MANUFACTURER_PAIR_COLUMNS = [
    "employees_num", "country", "cnc_milling", "cnc_turning", "sheet_metal_inserts", "sheet_metal_weldings",
    "sheet_metal_punching",
]
CANDIDATE_COLUMNS = ["post_id_quote", "post_id_project", "post_id_manuf", "agency", "is_manuf_bid",
                     *PROJECT_PAIR_COLUMNS, *MANUFACTURER_PAIR_COLUMNS]
ACTIVE_COLUMNS = ["post_id_quote", "post_id_project", "post_id_manuf", "is_manuf_bid", "manuf_num_bids",
                  "req_milling", "req_turning", "cnc_milling", "cnc_turning"]
DEFAULT_THRESHOLD = 4
#: Number of pairs that a row of ``labelled_scenarios`` stands for.
PAIR_COUNT = "num_pairs"
#: Parts that the manufacturers are dealt into when pairs are joined, so that many tasks share a frequent combination of features.
MANUFACTURER_PARTS = 16
#: Parts of the manufacturers when agencies are combined with them; the more, the shorter each map of counts.
AGENCY_PARTS = 64
#: Manufacturers to a tile of the pairs: few enough that Parquet finds their ids again from one quote to the next.
TILE = 1000
#: Tiles to a task, so that tasks get similar shares.
TILES_PER_TASK = 16


def quoted_projects(quotes_enriched: DataFrame, projects_enriched: DataFrame) -> DataFrame:
    """Quotes joined to their projects: one row per quote with the project's pairing features."""
    p = projects_enriched.select(F.col("post_id").alias("post_id_project"), *PROJECT_PAIR_COLUMNS)
    q = quotes_enriched.select(F.col("post_id").alias("post_id_quote"), F.col("project").alias("post_id_project"),
                               "agency", "competing_manufacturers")
    return q.join(p, "post_id_project")


def pair_manufacturers(manufacturers_enriched: DataFrame) -> DataFrame:
    """Manufacturer side of the pairs: id, pairing features (country as ISO code) and serving columns."""
    m = manufacturers_enriched
    return m.select(
        F.col("post_id").alias("post_id_manuf"), "employees_num", country_iso("country").alias("country"),
        "cnc_milling", "cnc_turning", "sheet_metal_inserts", "sheet_metal_weldings", "sheet_metal_punching",
        "manufacturer_name", "manufacture_country", "vendor_status",
    )


def positive_pairs(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """The pairs labelled 1, without building the product: each quote's distinct competitors that are known manufacturers."""
    bids = quoted.select("post_id_quote", "post_id_project", "agency",
                         F.explode(F.array_distinct("competing_manufacturers")).alias("post_id_manuf"))
    return bids.join(manufacturers.select("post_id_manuf"), "post_id_manuf", "left_semi")


def labelled(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``is_manuf_bid``: 1 if the manufacturer is one of the quote's competitors."""
    return pairs.withColumn(
        "is_manuf_bid", F.array_contains("competing_manufacturers", F.col("post_id_manuf")).cast("int"))


def _cross(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Every row of ``quoted`` with every manufacturer and the label, in tiles of some quotes and at most about ``TILE`` manufacturers.

    A merge join keeps the pairs of a tile together.  Written one quote after the other with all of
    many manufacturers, columns would hold too many different values in a row to be stored by dictionary.
    """
    side = measured(manufacturers)
    tasks = int(quoted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, -(-side.count() // TILE))
    deals = -(-TILES_PER_TASK * tasks // parts)

    def dealt(columns: list[str], n: int) -> F.Column:
        return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    quotes = quoted.withColumn("deal", dealt(quoted.columns, deals)).withColumn("part", every(parts))
    side = side.withColumn("part", dealt(["post_id_manuf"], parts)).withColumn("deal", every(deals))
    return labelled(quotes.repartition(tasks, "part", "deal").hint("merge").join(side, ["part", "deal"], "cross").drop("part", "deal"))


def candidate_pairs(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Every quoted project crossed with every manufacturer, labelled by participation.

    Not in tiles: with this many columns they cost more time than the smaller files save.
    """
    return labelled(product(quoted, manufacturers)).select(*CANDIDATE_COLUMNS)


def counted_pairs(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Candidate pairs with ``manuf_num_bids``, 0 for a manufacturer without bids.

    Stored once, they hold the pairs of every activity threshold: a filter on
    the count gives the active pairs, of which ``filter_capable_pairs`` and
    ``relabel_incapable_pairs`` are projections.
    """
    counted = manufacturers.join(manufacturer_bid_counts(quoted, manufacturers), "post_id_manuf", "left")
    return labelled(product(quoted, counted.fillna(0, ["manuf_num_bids"]))).select(*CANDIDATE_COLUMNS, "manuf_num_bids")


def manufacturer_bid_counts(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per manufacturer, the number of quotes it bid on (a quote counts once)."""
    return positive_pairs(quoted, manufacturers).groupBy("post_id_manuf").agg(
        F.count(F.lit(1)).alias("manuf_num_bids"))


def active_manufacturers(quoted: DataFrame, manufacturers: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The manufacturers with at least ``threshold`` bids on these quotes, and their number (``manuf_num_bids``)."""
    counts = manufacturer_bid_counts(quoted, manufacturers)
    return manufacturers.join(counts, "post_id_manuf").filter(F.col("manuf_num_bids") >= F.lit(threshold))


def project_labels(quoted: DataFrame, manufacturers: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per quoted project and active manufacturer: 1 if it bid on any of the project's quotes.

    The quotes of a project are merged before the product, whose rows then
    need no further grouping.
    """
    merged = quoted.groupBy("post_id_project").agg(
        F.array_distinct(F.flatten(F.collect_list("competing_manufacturers"))).alias("competing_manufacturers"))
    return _cross(merged, active_manufacturers(quoted, manufacturers, threshold)).select("post_id_project", "post_id_manuf", "is_manuf_bid")


def labelled_scenarios(quoted: DataFrame, manufacturers: DataFrame, threshold: int = DEFAULT_THRESHOLD, extra: tuple[str, ...] = ()) -> DataFrame:
    """The active pairs counted per combination of project features, manufacturer and label (``num_pairs``).

    Columns of ``quoted`` named in ``extra`` are kept apart like project features.

    Counts come from the quotes per combination and from the positive pairs;
    quotes and manufacturers are never paired, so the table stops growing once
    every combination of features has occurred.
    """
    active = active_manufacturers(quoted, manufacturers, threshold)
    features = [*PROJECT_PAIR_COLUMNS, *extra]
    keys = [*features, "post_id_manuf"]
    none = F.lit(0).cast("bigint")
    demand = quoted.groupBy(*features).agg(F.count(F.lit(1)).alias("quotes"))
    every = product(demand, active.select("post_id_manuf")).select(*keys, "quotes", none.alias("bids"))
    bids = quoted.select(*features, F.explode(F.array_distinct("competing_manufacturers")).alias("post_id_manuf"))
    bids = bids.groupBy(*keys).agg(F.count(F.lit(1)).alias("bids")).select(*keys, none.alias("quotes"), "bids")
    counts = every.unionByName(bids).groupBy(*keys).agg(F.sum("quotes").alias("quotes"), F.sum("bids").alias("bids"))
    labels = F.array(F.struct(F.lit(1).alias("is_manuf_bid"), F.col("bids").alias(PAIR_COUNT)),
                     F.struct(F.lit(0).alias("is_manuf_bid"), (F.col("quotes") - F.col("bids")).alias(PAIR_COUNT)))
    # The join drops the bids of manufacturers that are not active.
    return counts.select(*keys, F.inline(labels)).filter(F.col(PAIR_COUNT) > 0).join(
        active.select("post_id_manuf", *MANUFACTURER_PAIR_COLUMNS), "post_id_manuf")


def active_pairs_full(quoted: DataFrame, manufacturers: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Candidate pairs of manufacturers with at least ``threshold`` bids, with every pair column.

    The threshold is applied to the manufacturer side before the product, so
    inactive manufacturers never enter it.
    """
    return _cross(quoted, active_manufacturers(quoted, manufacturers, threshold)).select(*CANDIDATE_COLUMNS, "manuf_num_bids", "competing_manufacturers",
                                         "manufacturer_name", "manufacture_country", "vendor_status")


def pairs_with_values(quoted: DataFrame, manufacturers: DataFrame, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every quote with every one of ``manufacturers``, its label, and the columns that ``derive`` computes from the pair's features.

    Quotes with equal project features differ in no feature of a pair.  So ``derive`` gets one row per
    combination of project features (numbered as ``scenario``) and manufacturer, and its columns are joined
    to the quotes.  It has to keep ``scenario`` and ``post_id_manuf``.
    """
    scenarios = measured(quoted.select(*PROJECT_PAIR_COLUMNS).distinct().withColumn("scenario", F.monotonically_increasing_id()))
    part = F.pmod(F.xxhash64("post_id_manuf"), F.lit(MANUFACTURER_PARTS)).cast("int")
    values = measured(derive(product(scenarios, manufacturers)).withColumn("part", part))
    parts = F.explode(F.sequence(F.lit(0), F.lit(MANUFACTURER_PARTS - 1))).alias("part")
    quotes = null_safe_join(quoted, scenarios, PROJECT_PAIR_COLUMNS).select(
        "post_id_quote", "post_id_project", "competing_manufacturers", "scenario", parts)
    tasks = int(quoted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return labelled(quotes.repartition(tasks, "scenario", "part").join(values, ["scenario", "part"])).drop(
        "scenario", "part", "competing_manufacturers")


def active_pairs(quoted: DataFrame, manufacturers: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return active_pairs_full(quoted, manufacturers, threshold).select(*ACTIVE_COLUMNS)


def _capable(df: DataFrame) -> F.Column:
    return (F.col("cnc_milling") >= F.col("req_milling")) & (F.col("cnc_turning") >= F.col("req_turning"))


def filter_capable_pairs(active: DataFrame) -> DataFrame:
    """Active pairs whose manufacturer meets the project's milling and turning requirements."""
    return active.filter(_capable(active)).select(
        "post_id_quote", "post_id_project", "post_id_manuf", "is_manuf_bid", "manuf_num_bids")


def relabel_incapable_pairs(active: DataFrame) -> DataFrame:
    """All active pairs, with the label forced to 0 where a required capability is missing."""
    return active.select(
        "post_id_quote", "post_id_manuf",
        F.when(~_capable(active), F.lit(0)).otherwise(F.col("is_manuf_bid")).alias("is_manuf_bid"),
        F.col("is_manuf_bid").alias("original_label"),
    )


def agency_manufacturer_bids(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Bids per (agency, manufacturer) with zero combinations; a NULL agency is its own group.

    An agency's counts travel with it as maps, one for each part of the manufacturers, so the combinations
    are neither shuffled nor joined.
    """
    part = F.pmod(F.xxhash64("post_id_manuf"), F.lit(AGENCY_PARTS)).cast("int").alias("part")
    counts = _agency_counts(quoted, manufacturers).groupBy("agency", part).agg(
        F.map_from_entries(F.collect_list(F.struct("post_id_manuf", "num_bids"))).alias("bids"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(AGENCY_PARTS - 1))).alias("part")
    agencies = null_safe_join(quoted.select("agency").distinct().select("agency", parts), counts, ["agency", "part"], "left")
    tasks = int(quoted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = agencies.repartition(tasks).join(measured(manufacturers.select("post_id_manuf", part)), "part")
    found = F.try_element_at("bids", F.col("post_id_manuf"))
    return grid.select("agency", "post_id_manuf", F.coalesce(found, F.lit(0).cast("bigint")).alias("num_bids"))


def _agency_counts(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    return positive_pairs(quoted, manufacturers).groupBy("agency", "post_id_manuf").agg(F.count(F.lit(1)).alias("num_bids"))


def leading_agency_bids(quoted: DataFrame, manufacturers: DataFrame, k: int = 2) -> DataFrame:
    """The rows of ``agency_manufacturer_bids`` that can be among the ``k`` first of an agency.

    Those are all with bids and, as ties go to the lower id, some of the ``2 * k`` lowest manufacturer ids:
    an agency that needs manufacturers without bids has fewer than ``k`` with bids.
    """
    ids = manufacturers.select("post_id_manuf")
    lowest = measured(ids.orderBy("post_id_manuf").limit(2 * k))
    others = ids.join(lowest, "post_id_manuf", "left_anti")
    return agency_manufacturer_bids(quoted, lowest).unionByName(
        _agency_counts(quoted, others).join(others, "post_id_manuf").select("agency", "post_id_manuf", "num_bids"))


def top_manufacturers_per_agency(agency_bids: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` manufacturers with most bids per agency, ties by manufacturer id; zero counts are eligible."""
    w = Window.partitionBy("agency").orderBy(F.col("num_bids").desc(), F.col("post_id_manuf").asc())
    return agency_bids.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def project_part_details(quoted: DataFrame, manufacturers: DataFrame, projects: DataFrame, part_specs: DataFrame) -> DataFrame:
    """Candidate pairs expanded to one row per listed part of the project, with part name and quantity.

    Parts are joined to the quotes before these meet the manufacturers, so no pair is shuffled.
    """
    listed = projects.select(F.col("post_id").alias("post_id_project"),
                             F.posexplode_outer(parse_id_list("parts")).alias("position", "part_id"))
    details = part_quantities(part_specs).select(F.col("post_id").alias("part_id"),
                                                 F.col("name").alias("part_name"), "quantity")
    per_project = listed.join(details, "part_id", "left")
    parts = quoted.select("post_id_quote", "post_id_project", "competing_manufacturers").join(per_project, "post_id_project")
    return _cross(parts, manufacturers.select("post_id_manuf")).select(
        "post_id_quote", "post_id_manuf", "post_id_project", "position", "part_id", "part_name", "quantity",
        "is_manuf_bid")


# Crossed categorical features of the bid model: (left, right) column pairs.
BID_CROSSES = [
    ("post_id_manuf", "plan"), ("post_id_manuf", "req_sheet_metal_inserts"), ("post_id_manuf", "req_sheet_metal"),
    ("post_id_manuf", "one_manufacturer"), ("post_id_manuf", "num_distinct_parts_binned"),
    ("post_id_manuf", "total_quantity_of_parts_binned"), ("sheet_metal_weldings", "sheet_metal_punching"),
]


def category_text(c) -> F.Column:
    """Text of a categorical value, with NULL as the category 'None'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("None"))


def cross_column(a: str, b: str) -> F.Column:
    return F.concat(category_text(a), F.lit("_"), category_text(b)).alias(f"{a}__{b}")


def cross_features(pairs: DataFrame, crosses=BID_CROSSES) -> DataFrame:
    """Pairs with crossed categorical features ``a__b`` = text(a) + '_' + text(b)."""
    return pairs.select("post_id_quote", "post_id_manuf", *[cross_column(a, b) for a, b in crosses])


def capability_match_rate(quoted: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per manufacturer: its bids on quotes whose milling and turning needs it meets, beside that share of all quotes.

    Quotes are counted per combination of needs, and bids per manufacturer and
    combination, so quotes and manufacturers are never paired.
    """
    needs = ["req_milling", "req_turning"]
    able = ["cnc_milling", "cnc_turning"]
    m = manufacturers.select("post_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in able])
    q = quoted.select("competing_manufacturers", *[F.coalesce(c, F.lit(0)).alias(c) for c in needs])
    meets = _capable(q)
    bids = q.select(F.explode("competing_manufacturers").alias("post_id"), *needs).groupBy("post_id", *needs).agg(F.count(F.lit(1)).alias("n"))
    own = m.join(bids, "post_id").groupBy("post_id").agg(
        F.sum("n").alias("num_bids"), F.sum(F.when(meets, F.col("n")).otherwise(0)).alias("num_bids_met"))
    demand = q.groupBy(*needs).agg(F.count(F.lit(1)).alias("n"))
    # Both sides hold one row per combination of flags.
    met = m.select(*able).distinct().join(demand, meets).groupBy(*able).agg(F.sum("n").alias("num_quotes_met"))
    total = demand.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("num_quotes"))

    def count(c: str) -> F.Column:
        return F.coalesce(c, F.lit(0)).cast("bigint")

    def percent(part: str, whole: str) -> F.Column:
        return count(part) * 100 / F.nullif(count(whole), F.lit(0))

    return m.join(own, "post_id", "left").join(met, able, "left").join(total).select(
        "post_id", count("num_bids").alias("num_bids"), count("num_bids_met").alias("num_bids_met"),
        percent("num_bids_met", "num_bids").alias("bid_match_pct"), count("num_quotes").alias("num_quotes"),
        count("num_quotes_met").alias("num_quotes_met"), percent("num_quotes_met", "num_quotes").alias("quote_match_pct"))
