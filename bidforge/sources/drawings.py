"""Reading drawing-analysis result trees from storage.

A result tree holds small JSON files under ``<name>.pdf-Results/PageP/...``, at
any depth.  Spark's own file readers pass over names that start with ``_`` or
``.``, which result folders may have, so the tree is listed and read here, one
level of folders per Spark job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Path of each kind of result file, from its result folder on.
RESULT_FILES = {
    "page": r"Page[^/]*/TitleBlock\.json",
    "canvas": r"Page[^/]*/Sheet[^/]*/Canvas[^/]*/External_Dimensions\.json",
    "measure": r"Page[^/]*/Sheet[^/]*/Canvas[^/]*/Sectional[^/]*/Measure\.json",
}
#: Paths and characters that tasks gather before they hand on a frame; one for each small file would cost more than reading it.
FRAME_PATHS = 10_000
FRAME_CHARACTERS = 8_000_000


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and the folder's path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    system, path = (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def list_tree(spark: SparkSession, start: str, work: str) -> DataFrame:
    """Paths of all files below ``start``, each relative to it with a leading ``/``; levels are written below ``work``."""

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_storage(start)
        for batch in batches:
            found = []
            for folder in batch["path"]:
                found += [(f"{folder}/{f.base_name}", f.type == fs.FileType.Directory) for f in system.get_file_info(fs.FileSelector(base + folder))]
                if len(found) >= FRAME_PATHS:
                    yield pd.DataFrame(found, columns=["path", "is_folder"])
                    found = []
            if found:
                yield pd.DataFrame(found, columns=["path", "is_folder"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders, depth = spark.createDataFrame([("",)], "path string"), 0
    while not folders.isEmpty():
        level = f"{work}/depth={depth}"
        folders.repartition(tasks, "path").mapInPandas(children, "path string, is_folder boolean").write.parquet(level)
        folders, depth = spark.read.parquet(level).filter("is_folder").select("path"), depth + 1
    return spark.read.parquet(work).filter("not is_folder").select("path")


def read_files(start: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` with the whole text (``content``) of the file at each ``file_path`` below ``start``."""
    system, base = open_storage(start)
    for batch in batches:
        texts, size = [], 0
        for read, path in enumerate(batch["file_path"], 1):
            with system.open_input_stream(base + path, compression=None) as file:
                texts.append(file.read().decode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= FRAME_CHARACTERS or read == len(batch):
                yield batch[read - len(texts) : read].assign(content=texts)
                texts, size = [], 0


def read_drawing_tree(spark: SparkSession, start: str, work: str) -> DataFrame:
    """Every result file below ``start``: file_path (relative to it), name of its result folder, kind and whole text.

    Files elsewhere in the tree are not opened.  Listings are written below ``work``.
    """

    path, kind = F.col("path"), F.lit(None).cast("string")
    for name, pattern in RESULT_FILES.items():
        kind = F.when(path.rlike(rf"/[^/]*\.pdf-Results/{pattern}\z"), F.lit(name)).otherwise(kind)
    found = list_tree(spark, start, work).select(path.alias("file_path"), kind.alias("kind")).filter("kind is not null")
    folder = F.regexp_extract("file_path", rf"/([^/]*)\.pdf-Results/(?:{'|'.join(RESULT_FILES.values())})\z", 1)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return found.select("file_path", folder.alias("name"), "kind").repartition(tasks, "file_path").mapInPandas(
        partial(read_files, start), "file_path string, name string, kind string, content string")
