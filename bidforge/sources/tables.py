"""Access to the raw source tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidforge.sources.schemas import SOURCES


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source ``name`` from ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazily opened raw sources of one marketplace snapshot.

    Each attribute is a lazy DataFrame; nothing is read until an action runs,
    and Catalyst prunes columns and pushes filters into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return self.table(name)
        raise AttributeError(name)
