"""Corpus jobs over a folder of source tables; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidforge.llm import (
    byte_dedup, decontamination, html_text, language_id, mixing, neighbors, shingle_join, simhash, source_audit, substring_dedup, toxicity,
)

TOXIC_FROM = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document for held-out tests: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the model never saw the labels of the third that is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, _table(spark, root, "labels"), _fold(3) != 1)
    scored = toxicity.score_toxicity(docs, model, ["doc_id"], "score")
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the model never saw the fifth of the documents that is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    model = language_id.train_languages(docs, _fold(5) != 0)
    found = language_id.identify_languages(docs.select("doc_id", "text"), model, ["doc_id"])
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes of every document, beside its source's size and target."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"), "source",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    found = html_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"), ["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in a benchmark text, and in which ones."""
    found = decontamination.find_contamination(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("match_words").alias("n_words"), "n_hit", F.size("match_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match_items", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_words_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once word sequences that stand earlier in the corpus are gone."""
    kept = substring_dedup.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"), single_blanks=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once long byte strings that stand more than once are gone."""
    kept = byte_dedup.remove_repeated_bytes(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all."""
    return neighbors.nearest(_table(spark, root, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their terms: every pair, and the terms that mark each source."""
    return source_audit.audit_sources(_table(spark, root, "documents").select("lang", "source", "text"))


def similar_document_components(spark: SparkSession, root: str) -> DataFrame:
    """The number of distinct word shingles of every document, and the group of similar documents that it belongs to."""
    return shingle_join.similar_documents(_table(spark, root, "documents").select("doc_id", "text"))
