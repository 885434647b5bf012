"""Imports of files that other systems leave in storage, into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidforge.operators.drawings import drawing_rows
from bidforge.plans.workspace import materialize, work_dir
from bidforge.sources.drawings import read_drawing_tree
from bidforge.sources.exports import read_price_export


def import_price_file(spark: SparkSession, path: str) -> DataFrame:
    """The purchase system's CSV export at ``path``, written as the typed price table."""
    return materialize(read_price_export(spark, path), f"{work_dir(spark, 'import_price_file')}/purchase_lines")


def import_drawing_tree(spark: SparkSession, start: str) -> DataFrame:
    """The drawing result files below ``start``; the typed drawing rows are written beside them."""
    out = work_dir(spark, "import_drawing_tree")
    files = materialize(read_drawing_tree(spark, start, f"{out}/listing"), f"{out}/files")
    drawing_rows(files).write.parquet(f"{out}/drawing_rows")
    return files
