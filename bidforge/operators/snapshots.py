"""Differences between two snapshots of the attribute store.

Two tables of writes are compared whole.  Snapshots that are compared more than once can be stored
by ranges of posts with fingerprints; then only the ranges that differ are compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidforge.operators.attributes import current_attributes, visible_attributes
from bidforge.operators.common import measured, null_safe_join

POSTS_PER_RANGE = 1_000_000
STORED = "post_id bigint, meta_key string, meta_value string, meta_id bigint, n_versions bigint, posts bigint"
FINGERPRINTS = "posts bigint, n bigint, hash bigint"


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Attributes whose current value was added, removed or changed from one table of writes to another.

    Both are read in one aggregation, which combines the writes of a post before they are
    shuffled, so no join is needed.  An attribute exists if it has a write, even of NULL; the
    same value written anew is no difference.
    """
    sides = {"old": old, "new": new}
    writes = None
    for side, table in sides.items():
        rows = visible_attributes(table).select("post_id", "meta_key", "meta_value", *(
            F.when(F.lit(s == side), F.col("meta_id")).alias(f"{s}_id") for s in sides))
        writes = rows if writes is None else writes.union(rows)
    latest = writes.groupBy("post_id", "meta_key").agg(
        *(F.max(f"{s}_id").alias(f"{s}_id") for s in sides), *(F.max_by("meta_value", f"{s}_id").alias(f"{s}_value") for s in sides))
    change = (F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return latest.withColumn("change", change).filter("change is not null").select("post_id", "meta_key", "change", "old_value", "new_value")


def store_snapshot(writes: DataFrame, path: str, posts_per_range: int = POSTS_PER_RANGE) -> None:
    """Store the current attributes below ``path``, a new folder, by ranges of post ids, with a fingerprint of each range.

    A fingerprint is the number of attributes and the exclusive or of their 64-bit hashes, so it does not depend on
    their order.  Every (post, key) stands once, hence no two hashes cancel out.
    """
    latest = current_attributes(writes).withColumn("posts", F.floor(F.col("post_id") / posts_per_range))
    tasks = int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each task writes one file of neighbouring ranges, so the number of files does not grow with that of the ranges.
    latest.repartitionByRange(tasks, "posts", "post_id", "meta_key").sortWithinPartitions("posts").write.parquet(f"{path}/attributes")
    stored = writes.sparkSession.read.schema(STORED).parquet(f"{path}/attributes")
    stored.groupBy("posts").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("post_id", "meta_key", F.col("meta_value").isNull(), "meta_value")).alias("hash"),
    ).write.parquet(f"{path}/fingerprints")


def _differing(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Ranges of posts whose fingerprints differ between two stored snapshots, or that only one of them has."""
    old, new = (spark.read.schema(FINGERPRINTS).parquet(f"{p}/fingerprints").select("posts", F.struct("n", "hash").alias(side))
                for side, p in (("old", old_path), ("new", new_path)))
    joined = old.join(new, old["posts"].eqNullSafe(new["posts"]), "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return joined.select(F.coalesce(old["posts"], new["posts"]).alias("posts"))


def differing_ranges(spark: SparkSession, old_path: str, new_path: str) -> list[int | None]:
    """Ranges of posts whose fingerprints differ between two stored snapshots, or that only one of them has."""
    return [r[0] for r in _differing(spark, old_path, new_path).collect()]


def compare_stored_snapshots(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """As ``compare_snapshots``, for two snapshots stored with the same ranges; of the attributes, only differing ranges are compared.

    Files are sorted by range, so what lies before the first or after the last differing range is not read.
    """
    ranges = measured(_differing(spark, old_path, new_path))
    first, last = ranges.agg(F.min("posts"), F.max("posts")).first()
    near = F.col("posts").isNull() | F.col("posts").between(F.lit(first), F.lit(last))
    stored = (spark.read.schema(STORED).parquet(f"{p}/attributes").filter(near) for p in (old_path, new_path))
    return compare_snapshots(*(null_safe_join(s, ranges, ["posts"], "left_semi") for s in stored))
