"""Latest values of the key/value attribute store and their pivot into entity columns.

``postmeta`` holds one row per attribute write.  A (post, key) pair can be
written many times; the row with the highest ``meta_id`` is the current value.
Keys that start with ``_`` are bookkeeping and stay hidden.

Both jobs aggregate before any join, so a post caught in a save loop (one post
holding a large share of all writes) is combined map-side and never lands in a
single task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visible_attributes(postmeta: DataFrame) -> DataFrame:
    """Attribute writes whose key is not hidden bookkeeping."""
    return postmeta.filter(~F.col("meta_key").startswith("_"))


def current_attributes(postmeta: DataFrame) -> DataFrame:
    """One row per visible (post_id, meta_key): newest value, its meta_id and the number of writes."""
    return (
        visible_attributes(postmeta)
        .groupBy("post_id", "meta_key")
        .agg(
            F.max_by("meta_value", "meta_id").alias("meta_value"),
            F.max("meta_id").alias("meta_id"),
            F.count(F.lit(1)).alias("n_versions"),
        )
    )


def pivot_attributes(postmeta: DataFrame, keys: list[str]) -> DataFrame:
    """Per post with at least one visible attribute: the newest value of each key in ``keys`` as a column.

    Keys compare exactly.  ``max_by`` with an ordering that is NULL for other
    keys picks each key's newest write in one aggregation.  Aggregating text sorts
    its rows, so only the writes of ``keys`` go there; which posts have any
    attribute is found from the ids alone.
    """
    mk, mid = F.col("meta_key"), F.col("meta_id")
    visible = visible_attributes(postmeta)
    newest = visible.filter(mk.isin(keys)).groupBy("post_id").agg(
        *[F.max_by("meta_value", F.when(mk == F.lit(k), mid)).alias(k) for k in keys])
    return visible.select("post_id").distinct().join(newest, "post_id", "left")


def pivot_entities(posts: DataFrame, postmeta: DataFrame, post_type: str, keys: list[str],
                   header: tuple[str, ...] = ("post_date",)) -> DataFrame:
    """Posts of one type with their newest attribute values; posts without a visible attribute drop out."""
    heads = posts.filter(F.col("post_type") == F.lit(post_type)).select(
        F.col("ID").alias("post_id"), *[F.col(h) for h in header]
    )
    return heads.join(pivot_attributes(postmeta, keys), "post_id", "inner")
