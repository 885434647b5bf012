"""Manufacturers' records: what was known of them before each bid, and how strong they are against each other."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def before(bids: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and post_date of bids: number, wins and latest date of those with a strictly earlier date.

    Sums run within each month and over the months before it, so no task orders all bids
    of a manufacturer that places a large share of them.
    """
    month = F.date_trunc("month", "post_date").alias("month")
    dates = bids.groupBy(*keys, "post_date", month).agg(F.count(F.lit(1)).alias("n"), F.sum("is_chosen").alias("won"))
    months = dates.groupBy(*keys, "month").agg(F.sum("n").alias("n"), F.sum("won").alias("won"), F.max("post_date").alias("post_date"))

    def so_far(rows: DataFrame, parts: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({f"{prefix}_n": F.sum("n").over(earlier), f"{prefix}_won": F.sum("won").over(earlier), f"{prefix}_last": F.max("post_date").over(earlier)})

    inside = so_far(dates, [*keys, "month"], "post_date", "in")
    past = so_far(months, keys, "month", "past").drop("n", "won", "post_date")
    none = F.lit(0)
    return inside.join(past, [*keys, "month"]).select(
        *keys, "post_date", (F.coalesce("in_n", none) + F.coalesce("past_n", none)).alias("earlier"),
        (F.coalesce("in_won", none) + F.coalesce("past_won", none)).alias("earlier_won"), F.coalesce("in_last", "past_last").alias("last"))


def bid_history(bids: DataFrame, project_sheets: DataFrame) -> DataFrame:
    """For every dated bid of a manufacturer, its bids before: how many, how many won, how recent, and for the same agency."""
    agencies = project_sheets.select(F.col("post_id").alias("project"), F.trim("agency").try_cast("bigint").alias("agency"))
    own = bids.filter("manufacturer is not null and post_date is not null").select(
        "post_id", F.col("manufacturer").alias("post_id_manuf"), "post_date", "project", F.coalesce("is_chosen", F.lit(0)).alias("is_chosen"))
    own = own.join(agencies, "project", "left").drop("project")
    record = before(own, ["post_id_manuf"])
    of_agency = before(own.filter("agency is not null"), ["post_id_manuf", "agency"]).select("post_id_manuf", "agency", "post_date", F.col("earlier").alias("of_agency"))
    found = own.join(record, ["post_id_manuf", "post_date"]).join(of_agency, ["post_id_manuf", "agency", "post_date"], "left")
    return found.select(
        "post_id", "post_id_manuf", F.col("earlier").alias("num_earlier"), F.col("earlier_won").alias("num_earlier_won"),
        F.when(F.col("earlier") > 0, 100 * F.col("earlier_won") / F.col("earlier")).alias("success_rate"),
        F.floor(F.timestamp_diff("MICROSECOND", F.col("last"), F.col("post_date")) / F.lit(86_400_000_000)).alias("days_since_last"),
        F.coalesce("of_agency", F.lit(0)).cast("bigint").alias("num_earlier_agency"))


def results(quotes_enriched: DataFrame) -> DataFrame:
    """(winner, loser, n): on how many quotes the one was chosen and the other bid in vain."""
    winners = F.array_distinct("winning_manufacturers")
    losers = F.array_except("competing_manufacturers", "winning_manufacturers")
    met = quotes_enriched.select(F.explode(winners).alias("winner"), losers.alias("losers"))
    return met.select("winner", F.explode("losers").alias("loser")).groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n"))


def manufacturer_strength(quotes_enriched: DataFrame) -> DataFrame:
    """Strength of each manufacturer by whom it won against (the Bradley-Terry model), with its wins and losses.

    The chance that one beats another is its share of both their strengths.  Fitted as a
    logistic regression on who met whom: a result is +1 for the winner and -1 for the loser.
    Each manufacturer also wins and loses once against an imagined one of strength 1.
    """
    met = results(quotes_enriched).persist()
    both = met.select(F.col("winner").alias("m"), F.col("n").alias("won"), F.lit(0).alias("lost")).unionByName(
        met.select(F.col("loser").alias("m"), F.lit(0).alias("won"), F.col("n").alias("lost")))
    totals = both.groupBy("m").agg(F.sum("won").cast("bigint").alias("num_wins"), F.sum("lost").cast("bigint").alias("num_losses")).persist()
    schema = "post_id_manuf bigint, num_wins bigint, num_losses bigint, strength double"
    if totals.isEmpty():
        return met.sparkSession.createDataFrame([], schema)
    ids = StringIndexer(inputCol="id", outputCol="at", stringOrderType="alphabetAsc").fit(totals.select(F.col("m").cast("string").alias("id")))
    numbered = ids.transform(totals.withColumn("id", F.col("m").cast("string"))).select("m", F.col("at").cast("int").alias("at"))
    size = len(ids.labels)

    @F.udf(VectorUDT())
    def sides(winner, loser):
        return SparseVector(size, {winner: 1.0} if loser is None else {winner: 1.0, loser: -1.0})

    w, lo = (numbered.select(F.col("m").alias(side), F.col("at").alias(f"{side}_at")) for side in ("winner", "loser"))
    real = met.join(w, "winner").join(lo, "loser").select("winner_at", "loser_at", F.lit(1.0).alias("label"), F.col("n").cast("double").alias("weight"))
    imagined = numbered.select(F.col("at").alias("winner_at"), F.lit(None).cast("int").alias("loser_at"), F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"), F.lit(1.0).alias("weight"))
    games = real.unionByName(imagined).select("label", "weight", sides("winner_at", "loser_at").alias("features"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.0, maxIter=500, tol=1e-10, weightCol="weight").fit(games)
    strengths = met.sparkSession.createDataFrame([(int(m), float(c)) for m, c in zip(ids.labels, model.coefficients.toArray(), strict=True)], "m bigint, log double")
    return totals.join(strengths, "m").select(F.col("m").alias("post_id_manuf"), "num_wins", "num_losses", F.exp("log").alias("strength"))
