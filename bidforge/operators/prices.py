"""Purchase-price summaries per item and their attachment to parts.

A hot item (one memo holding a large share of the purchase lines) is
aggregated map-side first.  The currency list is rebuilt from per-currency
counts, so no task ever collects a hot item's raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidforge.functions.idlists import parse_id_list
from bidforge.functions.values import currency_code
from bidforge.operators.entities import part_quantities


def _named_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("memo").isNotNull() & (F.col("memo") != F.lit("")))


def _currency_lists(lines: DataFrame) -> DataFrame:
    """Per memo: non-NULL currencies sorted and joined by ', ' with repeats, built from counts."""
    per_currency = (_named_lines(lines).filter(F.col("currency").isNotNull())
                    .groupBy("memo", "currency").agg(F.count(F.lit(1)).alias("k")))
    return per_currency.groupBy("memo").agg(
        F.array_join(
            F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("currency", "k"))),
                                  lambda s: F.array_repeat(s["currency"], s["k"].cast("int")))),
            ", ").alias("currencies"))


def item_price_summary(lines: DataFrame) -> DataFrame:
    """Per item name: rate range, count and mean, quantity range and currency list."""
    stats = _named_lines(lines).groupBy("memo").agg(
        F.min("rate").alias("rate_min"), F.max("rate").alias("rate_max"),
        F.count("rate").alias("rate_count"), F.avg("rate").alias("rate_mean"),
        F.min("quantity").alias("quantity_min"), F.max("quantity").alias("quantity_max"),
    )
    out = stats.join(_currency_lists(lines), "memo", "left")
    return out.select(F.col("memo").alias("item_name"), "rate_min", "rate_max", "rate_count", "rate_mean",
                      "quantity_min", "quantity_max", F.coalesce("currencies", F.lit("")).alias("currencies"))


def price_line_stats(lines: DataFrame) -> DataFrame:
    """Every purchase line with its item's mean, min and max rate, rate count and currency list.

    Written as aggregate-then-join rather than a window, so a hot item is
    reduced map-side and adaptive execution can split its join partition.
    """
    summary = item_price_summary(lines).select(
        F.col("item_name").alias("memo"), F.col("rate_mean").alias("average_Rate"),
        F.col("rate_min").alias("min_Rate"), F.col("rate_max").alias("max_Rate"),
        F.col("rate_count").alias("num_duplicates"), F.col("currencies").alias("Currencies"))
    return lines.join(summary, "memo", "left").select(
        "memo", "rate", "quantity", "currency", "average_Rate", "min_Rate", "max_Rate", "num_duplicates", "Currencies")


def attach_prices(parts: DataFrame, summary: DataFrame) -> DataFrame:
    """Parts with their item's price summary, matched on the exact name."""
    s = summary.select(F.col("item_name").alias("name"), "rate_min", "rate_max", "rate_count", "rate_mean", "currencies")
    return parts.select("post_id", "name", "unit_price").join(s, "name", "left").select(
        "post_id", "name", "unit_price", "rate_min", "rate_max", "rate_count", "rate_mean", "currencies")


def purchase_price_trend(orders: DataFrame, part_specs: DataFrame) -> DataFrame:
    """Per part, currency and month of its order lines: mean rate, that of the latest earlier month, and their ratio.

    Returns (negative quantities) and lines without a part, date or rate don't
    count.  Lines are reduced to months first, so a part ordered very often is
    followed through its few months only.
    """
    counted = orders.filter("part_id is not null and ordered_at is not null and rate is not null and coalesce(quantity, 0) >= 0")
    months = counted.groupBy("part_id", currency_code("currency").alias("currency"), F.date_format("ordered_at", "yyyy-MM").alias("order_Ym")).agg(
        F.count(F.lit(1)).alias("num_lines"), F.avg("rate").alias("mean_rate"))
    earlier = Window.partitionBy("part_id", "currency").orderBy("order_Ym")
    names = part_specs.groupBy(F.col("post_id").alias("part_id")).agg(F.min("name").alias("part_name"))
    return months.withColumn("previous_rate", F.lag("mean_rate").over(earlier)).join(names, "part_id", "left").select(
        "part_id", "currency", "order_Ym", "part_name", "num_lines", "mean_rate", "previous_rate",
        (F.col("mean_rate") / F.nullif("previous_rate", F.lit(0.0))).alias("price_ratio"))


def estimate_project_cost(projects: DataFrame, part_specs: DataFrame, parts: DataFrame, features: DataFrame, lines: DataFrame,
                          currency: str = "USD") -> DataFrame:
    """Per project: what its listed parts cost in ``currency``, known from purchases or estimated from parts of similar volume.

    A part's known price is the mean rate of the purchase lines that bear its
    name.  A part without one takes the mean known price of the parts in its
    volume bucket, if its drawings give a volume.  A part listed twice counts
    twice; a missing quantity counts as 0.
    """
    known = lines.filter((currency_code("currency") == currency.strip().upper()) & (F.trim("memo") != "")).groupBy(
        F.col("memo").alias("name")).agg(F.avg("rate").alias("known"))
    buckets = features.filter((F.col("num_werk_results") > 0) & (F.col("max_enclosing_cuboid_volume") > 0)).select(
        "post_id", F.col("max_enclosing_cuboid_volume_bucketed").alias("bucket"))
    priced = parts.select("post_id", "name").join(known, "name", "left").join(buckets, "post_id", "left")
    estimates = priced.filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.avg("known").alias("estimated"))
    prices = priced.join(estimates, "bucket", "left").select(
        F.col("post_id").alias("part_id"), "known", F.when(F.col("known").isNull(), F.col("estimated")).alias("estimated"))
    quantities = part_quantities(part_specs).select(F.col("post_id").alias("part_id"), "quantity")
    listed = projects.select("post_id", F.explode(parse_id_list("parts")).alias("part_id"))

    def cost(price: str) -> F.Column:
        return F.sum(F.col(price) * F.coalesce("quantity", F.lit(0)))

    totals = listed.join(prices, "part_id", "left").join(quantities, "part_id", "left").groupBy("post_id").agg(
        F.count(F.lit(1)).alias("num_parts"), F.count("known").alias("num_known"), F.count("estimated").alias("num_estimated"),
        F.count_if(F.coalesce("known", "estimated").isNull()).alias("num_unpriced"),
        cost("known").alias("known_cost"), cost("estimated").alias("estimated_cost"))
    return projects.select("post_id").join(totals, "post_id", "left").na.fill(0, totals.columns[1:])
