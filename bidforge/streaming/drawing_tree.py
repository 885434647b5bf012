"""Drawing result files as a stream that follows a folder tree.

Spark's own file stream passes over folders whose names start with ``_`` or ``.``, which
result trees have, and remembers every path it has seen.  This source goes by the time at
which storage received a file: a micro-batch holds the files of one span of time, so its
offset is a single number however many files have arrived, and a restart repeats the same span.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from bidforge.sources.drawings import RESULT_FILES, open_storage
from bidforge.streaming.arrivals import keep_changes

SETTLE_SECONDS = 10
RESULT_FILE = re.compile(r"/([^/]*)\.pdf-Results/(?:%s)\Z" % "|".join(f"(?P<{kind}>{path})" for kind, path in RESULT_FILES.items()))


@dataclass
class Folders(InputPartition):
    """Folders to search for files received after ``since`` and up to ``until`` (nanoseconds); each is (path, whether all below it counts)."""

    folders: list[tuple[str, bool]]
    since: int
    until: int


class DrawingTreeReader(DataSourceStreamReader):
    def __init__(self, start: str, settle: float, tasks: int) -> None:
        self.start, self.settle, self.tasks = start, settle, tasks

    def initialOffset(self) -> dict:
        return {"until": -1}

    def latestOffset(self) -> dict:
        return {"until": time.time_ns() - int(self.settle * 1e9)}

    def partitions(self, start: dict, end: dict) -> list[Folders]:
        """Open the tree from the top only until it has a folder for every task; the tasks list what lies below."""
        system, base = open_storage(self.start)
        opened, folders = [], [""]
        while folders and len(opened) + len(folders) < self.tasks:
            opened += folders
            folders = [f"{folder}/{f.base_name}" for folder in folders for f in system.get_file_info(fs.FileSelector(base + folder))
                       if f.type == fs.FileType.Directory]
        found = [*((path, True) for path in folders), *((path, False) for path in opened)]
        return [Folders(found[i :: self.tasks], start["until"], end["until"]) for i in range(min(self.tasks, len(found)))]

    def read(self, partition: Folders) -> Iterator[tuple[str, str, str, str]]:
        system, base = open_storage(self.start)
        folders = partition.folders.copy()
        while folders:
            folder, whole = folders.pop()
            for found in system.get_file_info(fs.FileSelector(base + folder)):
                path = f"{folder}/{found.base_name}"
                if found.type == fs.FileType.Directory:
                    folders += [(path, True)] * whole
                elif (result := RESULT_FILE.search(path)) and partition.since < found.mtime_ns <= partition.until:
                    with system.open_input_stream(base + path, compression=None) as file:
                        yield path, result[1], result.lastgroup, file.read().decode("utf-8", "replace")


class DrawingTree(DataSource):
    """``spark.readStream.format("drawing_tree").load(start)``, once the class is registered with the session.

    Options: ``settleSeconds`` leaves the newest files to the next micro-batch, since storage may
    list a file late or round its time; ``tasks`` is how many folders to search at once.
    """

    @classmethod
    def name(cls) -> str:
        return "drawing_tree"

    def schema(self) -> str:
        return "file_path string, name string, kind string, content string"

    def streamReader(self, schema: StructType) -> DrawingTreeReader:
        return DrawingTreeReader(self.options["path"], float(self.options.get("settleSeconds", SETTLE_SECONDS)), int(self.options.get("tasks", 8)))


def follow_drawing_tree(spark: SparkSession, start: str, folder: str, checkpoint: str, settle_seconds: float = SETTLE_SECONDS) -> DataFrame:
    """All result files below ``start`` that have arrived, with the columns of ``read_drawing_tree``; call again to take in later ones.

    Each file is opened once and kept in ``folder``; one that is written again arrives again, as a
    further row.  Files count from the time that storage gives them, so copies that keep
    an older time, and clocks set back, are not followed.
    """
    spark.dataSource.register(DrawingTree)
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    arrived = spark.readStream.format("drawing_tree").options(settleSeconds=settle_seconds, tasks=tasks).load(start)
    return keep_changes(arrived, folder, checkpoint, "append")
