"""Training corpus from raw documents: filter, deduplicate, decontaminate, then mix the sources.

``STAGES`` lists (name, function); each function takes (spark, docs, root) and returns the
documents it keeps, with their columns.  The last adds how many words the mix takes of each.
``run`` applies them in order and writes every stage to shared storage, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidforge.llm import decontamination, mixing, simhash, substring_dedup, toxicity
from bidforge.plans.workspace import materialize, work_dir

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones, scores below the threshold."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, name="__toxicity").where(F.col("__toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return simhash.remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the word sequences that stand in earlier ones; those of which nothing stays go."""
    kept = substring_dedup.remove_repeats(docs, prefix="__").where("__n_removed = 0 or __n_removed < __n_words")
    columns = {"text": F.col("__kept_text"), "n_chars": F.length("__kept_text").cast("long")}
    return kept.withColumns({c: x for c, x in columns.items() if c in docs.columns}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no notable share of a benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with ``mix_taken``: the words taken, repeats counted."""
    return mixing.mix_sources(docs, spark.read.parquet(f"{root}/labels.parquet")).where("mix_taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mixed corpus from the ``documents`` table below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
