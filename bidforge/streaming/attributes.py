"""Keeping the latest value per (post, key) while attribute writes keep arriving.

Both jobs store a summary of each batch of writes as one partition of a Parquet table: for every
post and key in it the newest value, its id and the number of writes.  The current table is one
aggregation over the summaries, whatever the order of the batches.  Writing a batch replaces its
partition, so one that is applied again, or that a stopped run left half done, never counts twice.

* ``stream_current_attributes`` follows a stream; its checkpoint names the batches.
* ``upsert_current_attributes`` applies ranges of write ids, those that the table lacks or holds in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidforge.operators.attributes import current_attributes, visible_attributes
from bidforge.sources.schemas import POSTMETA

SUMMARIES = "post_id bigint, meta_key string, meta_value string, meta_id bigint, n_versions bigint, batch bigint"
IDS_PER_BATCH = 10_000_000


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; a table that does not exist yet is made, without rows."""
    spark.createDataFrame([], SUMMARIES).write.mode("append").partitionBy("batch").parquet(path)
    return spark.read.schema(SUMMARIES).parquet(path)


def apply_batch(writes: DataFrame, path: str, batch: int) -> None:
    """Store the summary of one batch of writes, in place of an earlier one of the same number."""
    summary = current_attributes(writes).withColumn("batch", F.lit(batch).cast("bigint"))
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def latest_of(summaries: DataFrame) -> DataFrame:
    """One row per (post, key): the value with the highest id over all batches, and the number of writes."""
    return summaries.groupBy("post_id", "meta_key").agg(
        F.max_by("meta_value", "meta_id").alias("meta_value"), F.max("meta_id").alias("meta_id"), F.sum("n_versions").alias("n_versions"))


def stream_current_attributes(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the files available now and return the latest attributes.

    After a stop, the checkpoint hands out the interrupted batch again under its old number.
    """
    reader = spark.readStream.schema(POSTMETA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_dir).writeStream.foreachBatch(lambda writes, number: apply_batch(writes, table_path, number))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_of(read_summaries(spark, table_path))


def missing_batches(writes: DataFrame, summaries: DataFrame) -> list[int]:
    """Numbers of the batches of which the table holds another number of writes than there are, in order.

    One number comes back for each batch of millions of writes.
    """
    there = writes.groupBy("batch").agg(F.count(F.lit(1)).alias("n_there"))
    stored = summaries.groupBy("batch").agg(F.sum("n_versions").alias("n_stored"))
    differing = there.join(stored, "batch", "left").filter(~F.col("n_there").eqNullSafe(F.col("n_stored")))
    return sorted(r["batch"] for r in differing.select("batch").collect())


def upsert_current_attributes(spark: SparkSession, postmeta: DataFrame, table_path: str, ids_per_batch: int = IDS_PER_BATCH,
                              newest_first: bool = False, at_most: int | None = None) -> DataFrame:
    """Apply the writes that the stored table lacks, a range of ``ids_per_batch`` write ids at a time; return the latest attributes.

    A range that has got more writes since it was applied, at its end or late in between, is summarized anew.
    ``at_most`` ends the run after so many batches; the next one goes on.  Tables with other ranges are kept apart.
    """
    path = f"{table_path}/ids_per_batch={ids_per_batch}"
    number = F.coalesce(F.floor(F.col("meta_id") / ids_per_batch), F.lit(-1))
    left = missing_batches(visible_attributes(postmeta).select(number.alias("batch")), read_summaries(spark, path))
    for batch in sorted(left, reverse=newest_first)[:at_most]:
        low = batch * ids_per_batch
        inside = F.col("meta_id").isNull() if batch < 0 else (F.col("meta_id") >= low) & (F.col("meta_id") < low + ids_per_batch)
        apply_batch(postmeta.filter(inside), path, batch)
    return latest_of(read_summaries(spark, path))
