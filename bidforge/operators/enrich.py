"""Enrichment of the entity tables: resolved competitors, participation, project totals and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidforge.functions.bins import PARTS_PER_PROJECT_EDGES, TOTAL_QUANTITY_EDGES, bin_label
from bidforge.functions.calendar import year_month_padded
from bidforge.functions.countries import country_iso
from bidforge.functions.idlists import parse_id_list
from bidforge.functions.values import to_bigint
from bidforge.operators.entities import part_quantities

STRICT_DATE = r"^\d{8}$"


def enrich_quotes(quotes: DataFrame, bids: DataFrame) -> DataFrame:
    """Resolve each quote's bid ids to competing and winning manufacturers.

    Distinct ids of each list, ascending, are looked up among bid posts with a
    manufacturer; unknown ids drop out and a manufacturer with two bids appears
    twice.  Both lists go through one explode, one join and one aggregation.
    """
    tagged = F.concat(
        F.transform(F.array_sort(F.array_distinct("bids")), lambda x: F.struct(F.lit(0).alias("won"), x.alias("bid_id"))),
        F.transform(F.array_sort(F.array_distinct("chosen_bids")), lambda x: F.struct(F.lit(1).alias("won"), x.alias("bid_id"))),
    )
    refs = quotes.select(F.col("post_id").alias("quote_id"), F.inline(tagged))
    makers = bids.filter(F.col("manufacturer").isNotNull()).select(F.col("post_id").alias("bid_id"), "manufacturer")
    resolved = refs.join(makers, "bid_id").groupBy("quote_id").agg(
        F.collect_list(F.when(F.col("won") == 0, F.struct("bid_id", "manufacturer"))).alias("c"),
        F.collect_list(F.when(F.col("won") == 1, F.struct("bid_id", "manufacturer"))).alias("w"),
    )
    empty = F.array().cast("array<bigint>")
    out = quotes.join(resolved, quotes["post_id"] == resolved["quote_id"], "left").select(
        "post_id", "project", "agency",
        F.coalesce(F.transform(F.array_sort("c"), lambda s: s["manufacturer"]), empty).alias("competing_manufacturers"),
        F.coalesce(F.transform(F.array_sort("w"), lambda s: s["manufacturer"]), empty).alias("winning_manufacturers"),
        (F.size("chosen_bids") > 0).alias("is_bid_chosen"),
    )
    return out.select(
        "post_id", "project", "agency", "competing_manufacturers", "winning_manufacturers",
        F.size("competing_manufacturers").alias("num_candidates"), "is_bid_chosen",
    )


def participation_counts(manufacturers: DataFrame, quotes_enriched: DataFrame) -> DataFrame:
    """Occurrences of each manufacturer in all competitor lists, repeats counted; 0 if none."""
    counts = (
        quotes_enriched.select(F.explode("competing_manufacturers").alias("post_id"))
        .groupBy("post_id").agg(F.count(F.lit(1)).alias("num_participations"))
    )
    return manufacturers.select("post_id").join(counts, "post_id", "left").select(
        "post_id", F.coalesce("num_participations", F.lit(0).cast("bigint")).alias("num_participations")
    )


def enrich_manufacturers(manufacturers: DataFrame, posts: DataFrame, participation: DataFrame,
                         vendor_statuses: DataFrame) -> DataFrame:
    """Manufacturer profile with participation count, post name and creation date, calendar columns and status."""
    heads = posts.select(F.col("ID").alias("post_id"), F.col("post_title").alias("manufacturer_name"),
                         F.col("post_date").alias("creation_date"))
    status = vendor_statuses.select(F.col("manufacturer_id").alias("post_id"), "vendor_status")
    m = (manufacturers.join(participation, "post_id", "left")
         .join(heads, "post_id", "left")
         .join(status, "post_id", "left"))
    return m.select(
        "post_id", "manufacturer_name", "creation_date",
        F.coalesce(F.year("creation_date"), F.lit(0)).alias("creation_year"),
        F.coalesce(F.month("creation_date"), F.lit(0)).alias("creation_month"),
        year_month_padded("creation_date").alias("creation_Ym"),
        F.coalesce("num_participations", F.lit(0).cast("bigint")).alias("num_participations"),
        "vendor_status", "country", "manufacture_country", "employees_num",
        "cnc_milling", "cnc_turning", "sheet_metal_inserts", "sheet_metal_weldings", "sheet_metal_punching",
    )


def project_part_totals(projects: DataFrame, part_specs: DataFrame) -> DataFrame:
    """Per project: number of listed parts (raw comma pieces) and total quantity of the parsed parts, binned."""
    quantities = part_quantities(part_specs).select(F.col("post_id").alias("part_id"), "quantity")
    listed = projects.select(F.col("post_id").alias("project_id"), F.explode(parse_id_list("parts")).alias("part_id"))
    totals = (listed.join(quantities, "part_id", "left")
              .groupBy("project_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("total")))
    out = projects.join(totals, projects["post_id"] == totals["project_id"], "left").select(
        "post_id",
        F.when(F.col("parts").isNull(), 0).otherwise(F.size(F.split("parts", ","))).alias("num_distinct_parts"),
        F.coalesce("total", F.lit(0).cast("bigint")).alias("total_quantity_of_parts"),
    )
    return out.select(
        "post_id", "num_distinct_parts",
        bin_label("num_distinct_parts", PARTS_PER_PROJECT_EDGES).alias("num_distinct_parts_binned"),
        "total_quantity_of_parts",
        bin_label("total_quantity_of_parts", TOTAL_QUANTITY_EDGES).alias("total_quantity_of_parts_binned"),
    )


def project_quote_counts(projects: DataFrame, quotes: DataFrame) -> DataFrame:
    """Number of quotes naming each project; a count, not a flag."""
    counts = quotes.filter(F.col("project").isNotNull()).groupBy(F.col("project").alias("post_id")).agg(
        F.count(F.lit(1)).alias("is_quote_carried_out"))
    return projects.select("post_id").join(counts, "post_id", "left").select(
        "post_id", F.coalesce("is_quote_carried_out", F.lit(0).cast("bigint")).alias("is_quote_carried_out"))


def approval_date(c) -> F.Column:
    """``yyyyMMdd`` text as a date, strictly; anything else gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(STRICT_DATE), F.try_to_timestamp(c, F.lit("yyyyMMdd"))).cast("date")


def lead_days(created, approval) -> F.Column:
    """Floor of the days from creation to a midnight approval date; NULL if either is missing.

    Microsecond difference on zone-less timestamps, so a same-day approval is -1.
    """
    created = F.col(created) if isinstance(created, str) else created
    approval = F.col(approval) if isinstance(approval, str) else approval
    micros = F.timestamp_diff("MICROSECOND", created, approval.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("bigint")


def _project_leads(projects: DataFrame, posts: DataFrame) -> DataFrame:
    heads = posts.select(F.col("ID").alias("post_id"), F.col("post_date").alias("created"))
    p = projects.select("post_id", "agency", approval_date("approval_date").alias("approval")).join(heads, "post_id")
    return p.withColumn("approval_lead_days", lead_days("created", "approval"))


def approval_lead_time(projects: DataFrame, posts: DataFrame) -> DataFrame:
    """Whole days from project creation to its approval date."""
    return _project_leads(projects, posts).select("post_id", "created", "approval", "approval_lead_days")


def approval_lead_by_agency(projects: DataFrame, posts: DataFrame) -> DataFrame:
    """Per agency (NULL is a group) and creation month: median and 90th percentile of lead days, share never approved.

    Lead times are whole days, of which Spark's exact percentile keeps a count
    each, so a group stays small however many projects it holds.
    """
    groups = _project_leads(projects, posts).groupBy(to_bigint("agency").alias("agency"), year_month_padded("created").alias("created_Ym"))
    g = groups.agg(
        F.count(F.lit(1)).alias("num_projects"),
        F.percentile("approval_lead_days", F.array(F.lit(0.5), F.lit(0.9))).alias("p"),
        F.count_if(F.col("approval").isNull()).alias("never"))
    return g.select("agency", "created_Ym", "num_projects", F.col("p")[0].alias("lead_days_p50"), F.col("p")[1].alias("lead_days_p90"),
                    (F.col("never") * 100 / F.col("num_projects")).alias("pct_never_approved"))


def enrich_projects(projects: DataFrame, part_specs: DataFrame, posts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Project table for statistics and pairing; projects without a dated post are dropped."""
    heads = posts.filter(F.col("post_date").isNotNull()).select(F.col("ID").alias("post_id"), F.col("post_date").alias("created"))
    p = projects.join(heads, "post_id")
    p = (p.join(project_part_totals(projects, part_specs), "post_id", "left")
         .join(project_quote_counts(projects, quotes), "post_id", "left"))
    return p.select(
        "post_id", "agency", "plan", "approval_date",
        F.coalesce("req_milling", F.lit(0)).alias("req_milling"),
        F.coalesce("req_turning", F.lit(0)).alias("req_turning"),
        "req_sheet_metal", "req_sheet_metal_inserts",
        F.coalesce("one_manufacturer", F.lit(0)).alias("one_manufacturer"),
        "created", year_month_padded("created").alias("created_Ym"),
        "num_distinct_parts", "num_distinct_parts_binned",
        "total_quantity_of_parts", "total_quantity_of_parts_binned",
        "is_quote_carried_out",
        lead_days("created", approval_date("approval_date")).alias("approval_lead_days"),
    )


def standardize_countries(profiles: DataFrame) -> DataFrame:
    """ISO codes of the manufacturers' country texts by a fixed table; unknown texts give NULL."""
    return profiles.select(
        "post_id", "country", country_iso("country").alias("country_iso"),
        "manufacture_country", country_iso("manufacture_country").alias("manufacture_country_iso"),
    )


def referenced_bid_ids(quotes: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct bid ids referenced by quotes, with the number of quotes and whether a bid post exists."""
    refs = (quotes.select("post_id", F.explode(F.array_distinct("bids")).alias("bid_id"))
            .groupBy("bid_id").agg(F.count_distinct("post_id").alias("num_quotes")))
    bid_posts = posts.filter(F.col("post_type") == "bid").select(F.col("ID").alias("bid_id"), F.lit(True).alias("found"))
    return refs.join(bid_posts, "bid_id", "left").select(
        "bid_id", F.coalesce("found", F.lit(False)).alias("is_bid_post"), "num_quotes")


def projects_with_many_quotes(quotes: DataFrame) -> DataFrame:
    """Data check: projects named by more than one quote, with the quote ids; it reports and never fails."""
    per_project = quotes.filter(F.col("project").isNotNull()).groupBy("project").agg(
        F.count(F.lit(1)).alias("num_quotes"),
        F.array_sort(F.collect_list("post_id")).alias("quote_ids"),
    )
    return per_project.filter(F.col("num_quotes") > 1)
