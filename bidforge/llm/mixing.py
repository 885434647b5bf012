"""Mixing sources to target weights by weighted random selection.

Every source gets a share of the total by its weight, bounded by ``max_epochs``
times its own size.  A source's documents are first taken in complete epochs; the
rest of its target is filled in the order of Efraimidis-Spirakis keys
``-ln(u) / quality``, so a better document comes earlier more often.  Quality is learned
from labelled documents: how often texts with a trait, such as many symbols to a word, are good.

Only DataFrame expressions run.  The order within a source is never sorted whole:
keys fall in ranges whose sizes are summed, and only the range in which the target
is met is ranked.  Each document is then compared with its source's last key taken.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidforge.plans.workspace import materialize, work_dir

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
ROWS_PER_RANGE = 5_000
BROADCAST_SOURCES = 50_000
SALTS = 64
TOP_LEVEL = 9
LEAST_QUALITY = 0.05


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_traits(text: Column, size: Column) -> Column:
    """Levels from 0 to ``TOP_LEVEL`` of punctuation, other symbols, capitals and characters to a word, and of distinct words."""
    text, words = F.coalesce(text, F.lit("")), F.greatest(size, F.lit(1))
    share = [(F.length(text) - F.length(F.translate(text, kind, ""))) / words for kind in (".,;:!?", "#$%&*@~^|<>{}[]=_/+\\", ascii_uppercase)]
    share += [F.length(text) / words, 8 * F.size(F.array_distinct(F.split(text, " "))) / words]
    return F.array(*(F.least(F.floor(2 * F.log2(1 + x)), F.lit(TOP_LEVEL)).cast("int") for x in share))


def learn_quality(traits: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """The chance that a text is good, as a function of its ``text_traits``, by naive Bayes.

    ``traits`` has (doc_id, traits), ``labels`` (doc_id, quality) with 1 for good and 0 for bad.
    The result lies between ``LEAST_QUALITY`` and 1, so that no text is shut out.  Without labels of both kinds all texts are alike.
    """
    known = traits.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    counts = known.select("quality", F.posexplode("traits").alias("trait", "level")).groupBy("trait", "level", "quality").count().collect()
    found = {(r["trait"], r["level"], r["quality"]): r["count"] for r in counts}
    good, bad = (sum(n for (trait, _, quality), n in found.items() if trait == 0 and quality == q) for q in (1, 0))
    if not good or not bad:
        return lambda own: F.lit(1.0)
    odds = [[log((found.get((t, v, 1), 0) + 1) / (good + TOP_LEVEL + 1)) - log((found.get((t, v, 0), 0) + 1) / (bad + TOP_LEVEL + 1))
             for v in range(TOP_LEVEL + 1)] for t in range(1 + max(t for t, _, _ in found))]

    def quality(own: Column) -> Column:
        total = F.lit(log(good / bad))
        for t, values in enumerate(odds):
            total += F.get(F.array(*map(F.lit, values)), F.get(own, F.lit(t)))
        return F.greatest(1 / (1 + F.exp(-total)), F.lit(LEAST_QUALITY))

    return quality


def selection_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """The Efraimidis-Spirakis key of a document; the same id, quality and seed give the same key."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(u) / quality


def key_range(key: Column, n_rows: Column) -> Column:
    """Number of the range that a key falls in; exp(-key) is near uniform, so ranges hold similar numbers of rows."""
    return F.floor((1 - F.exp(-key)) * F.ceil(n_rows / ROWS_PER_RANGE))


def join_sources(rows: DataFrame, sources: DataFrame, name: str) -> DataFrame:
    """Join ``rows`` to their source's row in a written table, where ``name`` holds the source.

    One source may own most rows.  Few sources are broadcast; more are repeated over
    ``SALTS`` keys, so that no task gets all rows of one.
    """
    if sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources[name]))
    salted = sources.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("__row_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    return rows.join(salted, rows["source"].eqNullSafe(salted[name]) & (rows["__row_salt"] == salted["__salt"])).drop("__salt", "__row_salt")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per (source, source_size).

    ``weights`` repeat over the sources by code point, null last.  Sources whose
    weighted share would pass ``max_epochs`` times their size stop there, and the
    others share the excess by weight.  In the order of bound per weight, the
    sources that stop come first, so running sums give the common level at once.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = sizes.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), place % len(weights)),
        "bound": F.col("source_size") * F.lit(float(max_epochs)),
    })
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The level at the first source that does not stop holds for all after it.
    levelled = weighted.withColumns({"level": level, "ratio": F.col("bound") / F.col("weight")})
    common = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    shared = F.coalesce(common * F.col("weight"), F.col("bound"))
    return levelled.select("source", "source_size", "n_rows", F.least("bound", shared).alias("target"))


def mix_sources(
    docs: DataFrame,
    labels: DataFrame | None = None,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with mix_size, mix_source_size, mix_target and mix_taken.

    Needs doc_id, text and source.  ``mix_taken`` is the words that the mix takes of a
    document: its size times the complete epochs of its source, once more if its key is
    among those that fill the rest.  The last document goes in if at least half of it fits.
    ``labels`` (doc_id, quality) teach which texts are good; without them all are alike.

    Null or empty texts have size 0 and take nothing; null sources are one source, the
    last.  Rows that repeat a doc_id with one quality tie, and are taken or left together.
    An empty table gives an empty one.  New columns replace those of their names.
    """
    folder = work_dir(docs.sparkSession, "mix_sources")

    # Texts are read once: the documents are written with what the rest needs to know of them.
    sized = docs.withColumn("__size", word_count(F.col("text")))
    sized = materialize(sized.withColumn("__traits", text_traits(F.col("text"), F.col("__size"))), f"{folder}/documents")
    quality = learn_quality(sized.select("doc_id", F.col("__traits").alias("traits")), labels) if labels else lambda own: F.lit(1.0)
    sized = sized.withColumn("__key", selection_key(F.col("doc_id"), quality(F.col("__traits")), seed))
    measured = sized.select("source", "doc_id", F.col("__size").alias("size"), F.col("__key").alias("key"))
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = materialize(
        source_targets(sizes, weights, total_share, max_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        f"{folder}/targets",
    )

    t = targets.select(F.col("source").alias("t_source"), "n_rows", "rest")
    ranged = join_sources(measured, t, "t_source").withColumn("part", key_range(F.col("key"), F.col("n_rows")))
    parts = ranged.groupBy("source", "part", "rest").agg(F.sum("size").alias("part_size"))
    through = F.sum("part_size").over(Window.partitionBy("source").orderBy("part"))
    met = (
        parts.withColumn("before", through - F.col("part_size"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("part_size") > F.col("rest")))
        .select(F.col("source").alias("m_source"), F.col("part").alias("m_part"), "before")
    )
    ranked = ranged.join(met, ranged["source"].eqNullSafe(met["m_source"]) & (ranged["part"] == met["m_part"]))
    order = Window.partitionBy("source").orderBy("key", "doc_id")
    # All rows before the met range fit; within it, those whose middle lies within the rest.
    last = (
        ranked.withColumn("middle", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
        .groupBy("source", "m_part")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("last_key"))
        .select(F.col("source").alias("l_source"), F.col("m_part").alias("last_part"), "last_key")
    )
    cut = F.struct("source_size", "target", "epochs", "n_rows", "last_part", "last_key").alias("__cut")
    cuts = materialize(targets.join(last, targets["source"].eqNullSafe(last["l_source"]), "left").select(F.col("source").alias("__source"), cut), f"{folder}/cuts")

    # Names with underscores, so that columns of the documents don't clash.
    mixed = join_sources(sized, cuts, "__source")
    part = key_range(F.col("__key"), F.col("__cut.n_rows"))
    once_more = (part < F.col("__cut.last_part")) | (part == F.col("__cut.last_part")) & (F.col("__key") <= F.col("__cut.last_key"))
    new = {
        "mix_size": F.col("__size"),
        "mix_source_size": F.col("__cut.source_size"),
        "mix_target": F.col("__cut.target"),
        "mix_taken": F.col("__size") * (F.col("__cut.epochs") + F.coalesce(once_more, F.lit(False)).cast("long")),
    }
    return mixed.select(*(c for c in docs.columns if c.lower() not in new), *(x.alias(n) for n, x in new.items()))
