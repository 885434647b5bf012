"""Marketplace statistics: win rates, project funnel, competition effects and distributions.

All aggregates are partial (map-side combined) before the shuffle, so hot
manufacturers or agencies never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidforge.functions.values import to_bigint
from bidforge.operators.enrich import approval_date

WIN_RATE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _pct(num, den) -> F.Column:
    return F.try_divide(F.lit(100.0) * num, den)


def monthly_win_rate(bids: DataFrame) -> DataFrame:
    """Per bid month and manufacturer: bids lost, won, total and the percentage won."""
    g = bids.filter(F.col("manufacturer").isNotNull()).groupBy("bid_Ym", "manufacturer").agg(
        F.count_if(F.col("is_chosen") == 0).alias("lost"),
        F.count_if(F.col("is_chosen") == 1).alias("won"),
    )
    total = F.col("lost") + F.col("won")
    return g.select("bid_Ym", "manufacturer", "lost", "won", total.alias("total_bids"),
                    _pct(F.col("won"), total).alias("success_rate"))


def monthly_project_funnel(projects_enriched: DataFrame) -> DataFrame:
    """Per creation month: projects, quoted projects (a quote count), approved projects and both ratios."""
    g = projects_enriched.groupBy("created_Ym").agg(
        F.count(F.lit(1)).alias("num_projects"),
        F.sum("is_quote_carried_out").cast("bigint").alias("num_projects_with_quote"),
        F.count(approval_date("approval_date")).alias("num_projects_approved"),
    )
    return g.select(
        "created_Ym", "num_projects", "num_projects_with_quote", "num_projects_approved",
        _pct(F.col("num_projects_with_quote"), F.col("num_projects")).alias("pct_projects_with_quote"),
        _pct(F.col("num_projects_approved"), F.col("num_projects_with_quote")).alias("pct_approved_out_of_with_quote"),
    )


def monthly_new_manufacturers(manufacturers_enriched: DataFrame) -> DataFrame:
    """Number of manufacturers created per month ('0-0' when the date is unknown)."""
    return manufacturers_enriched.groupBy("creation_Ym").agg(F.count(F.lit(1)).alias("num_manufacturers"))


def success_by_competition(quotes_enriched: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Per number of candidates: quotes with and without a chosen bid and the share with one.

    Without ``fill_zero`` a count that would be 0 is NULL, and so is the share.
    """
    chosen = F.col("is_bid_chosen")
    g = quotes_enriched.groupBy("num_candidates").agg(
        F.sum(F.when(chosen, 1)).cast("bigint").alias("num_quotes_with_chosen_bid"),
        F.sum(F.when(~chosen, 1)).cast("bigint").alias("num_quotes_without_chosen_bid"),
    )
    if fill_zero:
        g = g.fillna(0, ["num_quotes_with_chosen_bid", "num_quotes_without_chosen_bid"])
    w, wo = F.col("num_quotes_with_chosen_bid"), F.col("num_quotes_without_chosen_bid")
    return g.withColumn("success_rate", _pct(w, w + wo))


def monthly_bid_volume(bids: DataFrame, manufacturer_id: int | None = None) -> DataFrame:
    """Bids and chosen bids per month, for all bids or one manufacturer."""
    if manufacturer_id is not None:
        bids = bids.filter(F.col("manufacturer") == F.lit(manufacturer_id))
    return bids.groupBy("bid_Ym").agg(
        F.count(F.lit(1)).alias("num_bids"), F.count_if(F.col("is_chosen") == 1).alias("num_chosen_bids"))


def pooled_win_rate(bids: DataFrame) -> DataFrame:
    """Monthly win percentage pooled over all bids with a manufacturer."""
    g = bids.filter(F.col("manufacturer").isNotNull()).groupBy("bid_Ym").agg(
        F.count(F.lit(1)).alias("total_bids"), F.count_if(F.col("is_chosen") == 1).alias("won"))
    return g.withColumn("success_rate", _pct(F.col("won"), F.col("total_bids")))


def _quantile_name(q: float) -> str:
    return "success_rate_p" + f"{q:.2f}".split(".")[1]


def win_rate_percentiles(win_rates: DataFrame, quantiles=WIN_RATE_QUANTILES) -> DataFrame:
    """Per month, exact linearly interpolated percentiles of the manufacturers' win rates."""
    g = win_rates.groupBy("bid_Ym").agg(
        F.percentile("success_rate", F.array(*[F.lit(q) for q in quantiles])).alias("p"))
    return g.select("bid_Ym", *[F.col("p")[i].alias(_quantile_name(q)) for i, q in enumerate(quantiles)])


def win_rate_percentiles_approx(win_rates: DataFrame, quantiles=WIN_RATE_QUANTILES) -> DataFrame:
    """Per month, the observed win rate at the position nearest each quantile, without interpolation.

    Rates are counted per month first, so only a month's distinct rates are sorted,
    however many manufacturers it has.
    """
    counts = win_rates.groupBy("bid_Ym", "success_rate").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("bid_Ym")
    placed = counts.select("bid_Ym", "success_rate", F.sum("n").over(month.orderBy("success_rate")).alias("through"),
                           F.sum("n").over(month).alias("total"))
    return placed.groupBy("bid_Ym").agg(*[
        F.min(F.when(F.col("through") > F.round(F.lit(q) * (F.col("total") - 1)), F.col("success_rate"))).alias(_quantile_name(q))
        for q in quantiles])


def manufacturer_scorecard(manufacturers_enriched: DataFrame, win_rates: DataFrame,
                           manufacturer_id: int | None = None) -> DataFrame:
    """Per manufacturer and month with bids: profile, participation and monthly bids, wins and rate."""
    m = manufacturers_enriched
    if manufacturer_id is not None:
        m = m.filter(F.col("post_id") == F.lit(manufacturer_id))
    w = win_rates.select(F.col("manufacturer").alias("post_id"), "bid_Ym", "total_bids", "won", "success_rate")
    return m.join(w, "post_id", "left").select(
        "post_id", "manufacturer_name", "country", "vendor_status", "num_participations", "bid_Ym",
        F.coalesce("total_bids", F.lit(0).cast("bigint")).alias("total_bids"),
        F.coalesce("won", F.lit(0).cast("bigint")).alias("won"),
        "success_rate",
    )


def agency_scorecard(projects_enriched: DataFrame, quotes_enriched: DataFrame, agency_id: int | None = None) -> DataFrame:
    """Per agency: projects, quoted projects and distinct manufacturers that bid on its projects."""
    p = projects_enriched.select("post_id", to_bigint("agency").alias("agency"),
                                 "is_quote_carried_out").filter(F.col("agency").isNotNull())
    if agency_id is not None:
        p = p.filter(F.col("agency") == F.lit(agency_id))
    counts = p.groupBy("agency").agg(F.count(F.lit(1)).alias("num_projects"),
                                    F.count_if(F.col("is_quote_carried_out") > 0).alias("num_quoted_projects"))
    bidders = (quotes_enriched.select(F.col("project").alias("post_id"),
                                      F.explode("competing_manufacturers").alias("manufacturer"))
               .distinct()
               .join(p.select("post_id", "agency"), "post_id")
               .groupBy("agency").agg(F.count_distinct("manufacturer").alias("num_bidding_manufacturers")))
    return counts.join(bidders, "agency", "left").select(
        "agency", "num_projects", "num_quoted_projects",
        F.coalesce("num_bidding_manufacturers", F.lit(0).cast("bigint")).alias("num_bidding_manufacturers"))


def equal_width_histogram(df: DataFrame, value_col: str, n_bins: int, group_cols: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value_col`` per group, empty bins included.

    Bins span [min, max] of the group (widened by 0.5 each way when they are
    equal); bin b covers [lower_b, lower_b+1) with lower_b = lo + b * width, so
    the bins partition the range even where ``lower + width`` rounds past the
    next bin's lower edge, and the last bin also takes the maximum.  Output: group columns, ``bin``, ``lower``, ``upper``, ``count``,
    ``n`` (group size) and ``width``.
    """
    group_cols = list(group_cols or [])
    v = F.col(value_col).cast("double")
    # Equal values are counted first, so the rows themselves are joined with nothing.
    vals = df.select(*group_cols, v.alias("v")).filter(F.col("v").isNotNull()).groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("times"))
    stats = vals.groupBy(*group_cols).agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.sum("times").alias("n"))
    same = F.col("mn") == F.col("mx")
    stats = stats.select(
        *group_cols, "n",
        F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins)))

    last = n_bins - 1

    def lower_of(b):
        return F.col("lo") + b * F.col("width")

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int"), F.lit(0)), F.lit(last))
    # Without groups the statistics are one row (a global aggregate), safe to broadcast.
    binned = vals.join(stats, group_cols) if group_cols else vals.crossJoin(F.broadcast(stats))
    binned = binned.withColumn("b", guess)
    binned = binned.withColumn("b", F.when((F.col("v") < lower_of(F.col("b"))) & (F.col("b") > 0), F.col("b") - 1)
                               .when((F.col("b") < last) & (F.col("v") >= lower_of(F.col("b") + 1)), F.col("b") + 1)
                               .otherwise(F.col("b")))
    counts = binned.groupBy(*group_cols, "b").agg(F.sum("times").alias("count"))
    grid = stats.select(*group_cols, "n", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bin"))
    out = grid.join(counts.withColumnRenamed("b", "bin"), [*group_cols, "bin"], "left")
    lower = F.col("lo") + F.col("bin") * F.col("width")
    return out.select(*group_cols, "bin", lower.alias("lower"), (lower + F.col("width")).alias("upper"),
                      F.coalesce("count", F.lit(0).cast("bigint")).alias("count"), "n", "width")


def participation_histogram(participation: DataFrame, n_bins: int = 60) -> DataFrame:
    """Distribution of manufacturers' participation counts in equal-width bins."""
    return equal_width_histogram(participation, "num_participations", n_bins).select("bin", "lower", "upper", "count")
