"""Bid-level views: the lines of each bid, price spread per part, response times and quote outcomes.

A bid stores its lines as a repeating group of attributes
``bid_parts_<n>_{part,qty,date,unit_price,won}``.  The lines are rebuilt by
one aggregation over the latest attribute values keyed by (bid, n), so no
bid's lines are ever gathered into one task beyond its own few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidforge.functions.calendar import year_month_padded
from bidforge.functions.values import currency_code, to_bigint, to_double
from bidforge.operators.attributes import current_attributes

BID_LINE_KEY = r"^bid_parts_([0-9]+)_(part|qty|unit_price|won)$"
LINE_FIELDS = ("part", "qty", "unit_price", "won")


def bid_lines(postmeta: DataFrame, bids: DataFrame) -> DataFrame:
    """One row per line of each bid post: bid, manufacturer, line number, part id, quantity, unit price, won, the bid's currency."""
    latest = current_attributes(postmeta.filter(F.col("meta_key").rlike(BID_LINE_KEY)))
    keyed = latest.select(
        "post_id",
        F.regexp_extract("meta_key", BID_LINE_KEY, 1).try_cast("bigint").alias("line"),
        F.regexp_extract("meta_key", BID_LINE_KEY, 2).alias("field"),
        "meta_value",
    )
    lines = keyed.groupBy("post_id", "line").agg(
        *[F.max(F.when(F.col("field") == F.lit(f), F.col("meta_value"))).alias(f) for f in LINE_FIELDS])
    return lines.join(bids.select("post_id", "manufacturer", "currency"), "post_id").select(
        F.col("post_id").alias("bid_id"), "manufacturer", "line",
        to_bigint("part").alias("part_id"),
        to_double("qty").alias("quantity"),
        to_double("unit_price").alias("unit_price"),
        F.when(F.col("won") == F.lit("1"), 1).otherwise(0).alias("won"),
        currency_code("currency").alias("currency"),
    )


def bid_price_spread(lines: DataFrame) -> DataFrame:
    """Per part and currency of the bids naming it: lines, bids, manufacturers and the range and mean of the unit prices."""
    per_part = lines.filter(F.col("part_id").isNotNull()).groupBy("part_id", "currency").agg(
        F.count(F.lit(1)).alias("num_bid_lines"),
        F.count_distinct("bid_id").alias("num_bids"),
        F.count_distinct("manufacturer").alias("num_manufacturers"),
        F.min("unit_price").alias("unit_price_min"),
        F.max("unit_price").alias("unit_price_max"),
        F.avg("unit_price").alias("unit_price_mean"),
    )
    return per_part.withColumn(
        "price_spread_ratio",
        F.when(F.col("unit_price_min") > 0, F.col("unit_price_max") / F.col("unit_price_min")))


def bid_response_time(quotes: DataFrame, bids: DataFrame) -> DataFrame:
    """Per quote and distinct bid id it lists that is a bid post: whole days from the quote's date to the bid's.

    Days are floored, so a bid dated before its quote gives a negative value.
    """
    refs = quotes.select(F.col("post_id").alias("post_id_quote"), F.col("post_date").alias("quote_date"),
                         F.explode(F.array_distinct("bids")).alias("bid_id"))
    b = bids.select(F.col("post_id").alias("bid_id"), "manufacturer", F.col("post_date").alias("bid_date"))
    micros = F.timestamp_diff("MICROSECOND", F.col("quote_date"), F.col("bid_date"))
    return refs.join(b, "bid_id").select(
        "post_id_quote", "bid_id", "manufacturer", "quote_date", "bid_date",
        F.floor(micros / F.lit(86_400_000_000.0)).cast("bigint").alias("response_days"))


def quote_outcome_by_agency(quotes: DataFrame, quotes_enriched: DataFrame) -> DataFrame:
    """Per agency (NULL is a group) and quote month: quotes, those with a chosen bid, and mean competitors."""
    q = quotes_enriched.join(quotes.select("post_id", "post_date"), "post_id")
    return q.groupBy("agency", year_month_padded("post_date").alias("quote_Ym")).agg(
        F.count(F.lit(1)).alias("num_quotes"),
        F.count_if(F.col("is_bid_chosen")).alias("num_quotes_with_chosen_bid"),
        F.avg("num_candidates").alias("mean_num_candidates"),
    )


def manufacturer_response_summary(responses: DataFrame) -> DataFrame:
    """Per manufacturer and bid month: bids with a known response time, its median and 90th percentile, early bids.

    Percentiles are exact and interpolated.  Spark's exact percentile keeps a
    count per distinct value, and response times are whole days, so a hot
    manufacturer's group stays small however many bids it holds.
    """
    r = responses.filter(F.col("manufacturer").isNotNull())
    g = r.groupBy("manufacturer", year_month_padded("bid_date").alias("bid_Ym")).agg(
        F.count("response_days").alias("num_timed_bids"),
        F.percentile("response_days", F.array(F.lit(0.5), F.lit(0.9))).alias("p"),
        F.count_if(F.col("response_days") < 0).alias("num_bids_before_quote"),
    )
    return g.select("manufacturer", "bid_Ym", "num_timed_bids",
                    F.col("p")[0].alias("median_response_days"), F.col("p")[1].alias("p90_response_days"),
                    "num_bids_before_quote")


def bid_vs_purchase_price(lines: DataFrame, parts: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Per part and currency with priced bid lines: the quoted unit prices beside the mean purchase rate in that currency.

    Both sides are reduced before they are joined, on the part's exact name and
    the currency; prices without a currency are only compared with each other.
    """
    per_part = lines.filter(F.col("part_id").isNotNull() & F.col("unit_price").isNotNull()).groupBy(
        F.col("part_id").alias("post_id"), "currency").agg(
        F.count(F.lit(1)).alias("num_priced_bid_lines"),
        F.avg("unit_price").alias("bid_unit_price_mean"),
        F.min("unit_price").alias("bid_unit_price_min"),
        F.max("unit_price").alias("bid_unit_price_max"),
    )
    summary = purchase_lines.groupBy(F.col("memo").alias("name"), currency_code("currency").alias("currency")).agg(
        F.avg("rate").alias("purchase_rate_mean"))
    out = parts.select("post_id", "name").join(per_part, "post_id").join(summary.filter("name <> ''"), ["name", "currency"], "left")
    ratio = F.when(F.col("purchase_rate_mean") > 0, F.col("bid_unit_price_mean") / F.col("purchase_rate_mean"))
    return out.select("post_id", "name", "currency", "num_priced_bid_lines", "bid_unit_price_mean", "bid_unit_price_min",
                      "bid_unit_price_max", "purchase_rate_mean", ratio.alias("bid_to_purchase_ratio"))


def award_options(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per quote and currency: the cheapest single bid that prices every part, beside the cheapest bid for each part.

    Only lines with a part and a positive finite quantity and price count.  A
    bid's price for a part sums its lines for it.  ``single_cost`` is NULL
    where no bid prices all parts; on ties the bid with the lowest id is named.
    """
    def counts(c: str) -> F.Column:
        return (F.col(c) > 0) & (F.col(c) < F.lit(float("inf")))

    priced = lines.filter(F.col("part_id").isNotNull() & counts("quantity") & counts("unit_price")).groupBy(
        "bid_id", "currency", "part_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("price"))
    listed = quotes.select(F.col("post_id").alias("post_id_quote"), F.explode(F.array_distinct("bids")).alias("bid_id"))
    offers = listed.join(priced, "bid_id")
    group = ["post_id_quote", "currency"]
    split = offers.groupBy(*group, "part_id").agg(F.min("price").alias("price")).groupBy(*group).agg(
        F.count(F.lit(1)).alias("num_parts"), F.sum("price").alias("split_cost"))
    bids = offers.groupBy(*group, "bid_id").agg(F.count(F.lit(1)).alias("parts"), F.sum("price").alias("cost"))
    whole = F.when(F.col("parts") == F.col("num_parts"), F.struct("cost", "bid_id"))
    return bids.join(split, group).groupBy(*group, "num_parts", "split_cost").agg(
        F.count(F.lit(1)).alias("num_bids"), F.min(whole).alias("best")).select(
        *group, "num_bids", "num_parts", "split_cost", F.col("best.cost").alias("single_cost"), F.col("best.bid_id").alias("single_bid"))
