"""The corpus pipeline on a small sample, and what each stage promises."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").selectExpr("*", "source as score", "1 as n_words")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_root)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name


def test_run_returns_the_mix(spark, small_root):
    mixed = corpus_pipeline.run(spark, small_root)
    assert mixed.count() > 100 and mixed.where("mix_taken <= 0").isEmpty()
    assert mixed.select("doc_id").distinct().count() == mixed.count()


def test_near_duplicates_lose_no_text(spark):
    """Made-up rows: a repeated row, and an id that has both a copy and a text of its own."""
    shared, own = "the quick brown fox jumps over the lazy dog " * 3, "tides rise and fall with the moon twice a day " * 3
    rows = [(1, shared, "a"), (1, shared, "a"), (2, shared, "b"), (2, own, "b"), (None, own, "c"), (None, "pears ripen late in cool summers " * 4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    kept = sorted((tuple(r) for r in stage(spark, docs, "").collect()), key=repr)
    assert kept == sorted([rows[0], rows[3], rows[5]], key=repr)


def test_stages_accept_an_empty_table(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_root).count() == 0, name
