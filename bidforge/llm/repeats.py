"""Shared parts of the operators that remove text repeated elsewhere in a corpus.

Tasks send each other records as packed arrays, dealt into buckets by a fingerprint.
A record names a stretch of text by content and says in which document it stands.  The
answers are spans of documents, which are joined to the texts at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidforge.llm import text as tx
from bidforge.plans.workspace import materialize, work_dir

BUCKETS_PER_PARTITION = 8
#: Share of the documents whose names are counted to deal out the work of all.
COUNTED = 0.1
#: A name with less than this counted is no load for one task, however small the others are.
LOAD = 100
MESSAGE = "bucket int, records binary, windows binary"
#: A span [start, end) of one document; ``doc`` and ``version`` are its keys.
SPANS = "doc long, version int, start long, end long"
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)


def keyed(docs: DataFrame) -> DataFrame:
    """(doc, version, text): a null doc_id is the smallest number, and ``version`` tells apart texts that share an id."""
    return docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.hash("text").alias("version"), "text")


class Prefix:
    """Fingerprints of any range of a sequence of 64-bit numbers, equal wherever the numbers are equal."""

    powers = np.zeros((2, 0), np.uint64)

    def __init__(self, values: np.ndarray) -> None:
        if Prefix.powers.shape[1] <= len(values):
            steps = np.full((2, len(values) + 1), BASE, np.uint64)
            steps[1] = INVERSE
            steps[:, 0] = 1
            Prefix.powers = np.multiply.accumulate(steps, axis=1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * Prefix.powers[0, : len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return tx.mix((self.sums[ends] - self.sums[starts]) * Prefix.powers[1, starts] + (ends - starts).astype(np.uint64))


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: the group of each element and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def common_names(sizes: DataFrame, n_buckets: int) -> np.ndarray:
    """The names, in order, that hold ``LOAD`` and half a mean bucket's share of all ``size`` at least; at most two for each bucket."""
    # The row of the total has no name and comes first.
    totals = sizes.rollup("name").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), F.asc_nulls_first("name")).limit(2 * n_buckets + 1).collect()
    return np.sort(np.array([r["name"] for r in totals[1:] if r["size"] >= max(LOAD, totals[0]["size"] / (2 * n_buckets))], np.int64).view(np.uint64))


def count_names(docs: DataFrame, find: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], n_buckets: int) -> np.ndarray:
    """``common_names`` of the (names, sizes) that ``find`` gives for each batch of ``keyed`` documents.

    A part of the documents is enough: which names are common decides only where records meet, not what is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = find(batch)
            own, place = np.unique(names, return_inverse=True)
            total = np.bincount(place, sizes, len(own)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(total)], ["name", "size"])

    return common_names(keyed(docs.sample(COUNTED, seed=1)).mapInArrow(count, "name long, size long"), n_buckets)


def is_common(names: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(names), bool)
    return common[np.minimum(np.searchsorted(common, names), len(common) - 1)] == names


def split_common(records: np.ndarray, windows: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records of common names as one for each window, named by the window.

    Equal windows still meet, while the different ones around a common name spread over all buckets.
    """
    counts = records["n"].astype(np.int64)
    split = is_common(records["name"], common) & (counts > 0)
    owner, place = expand(np.where(split, counts, 1))
    out, alone = records[owner], split[owner]
    out["at"][alone] += place[alone].astype(np.uint32)
    out["n"][alone] = 1
    out["name"][alone] = tx.mix(windows[((np.cumsum(counts) - counts)[owner] + place)[alone]])
    return out, windows


def pack(records: np.ndarray, windows: np.ndarray, n_buckets: int, names: np.ndarray | None = None) -> pa.RecordBatch:
    """One message for each bucket, dealt by the records' names or by ``names``.

    ``windows`` holds records["n"] 64-bit numbers for each record in turn.
    """
    bucket = ((records["name"] if names is None else names) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = records["n"].astype(np.int64)
    if len(windows):
        group, place = expand(counts[order])
        windows = windows[(np.cumsum(counts) - counts)[order][group] + place]
    records, bucket = records[order], bucket[order]
    ends = np.concatenate([[0], np.cumsum(counts[order])]) if len(windows) else np.zeros(len(records) + 1, np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, np.int64)
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    # Each field on its own, for numbers that resemble their neighbours compress well.
    packed = [b"".join(records[f][a:b].tobytes() for f in records.dtype.names) for a, b in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]], pa.int32()), pa.array(packed, pa.binary()), pa.array([windows[ends[a] : ends[b]].tobytes() for a, b in parts], pa.binary())],
        ["bucket", "records", "windows"],
    )


def unpack(packed: list[bytes], dtype: np.dtype) -> np.ndarray:
    parts = []
    for raw in packed:
        part, at = np.empty(len(raw) // dtype.itemsize, dtype), 0
        for name in dtype.names:
            part[name] = np.frombuffer(raw, dtype[name], len(part), at)
            at += len(part) * dtype[name].itemsize
        parts.append(part)
    return np.concatenate(parts)


def n_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION


def answer_buckets(messages: DataFrame, dtype: np.dtype, answer: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring the messages of each bucket together and apply ``answer`` to its records and windows, one bucket at a time."""
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int | None, list[bytes], list[bytes]] = (None, [], [])
        for batch in batches:
            for bucket, records, windows in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if bucket != held[0]:
                    if held[1]:
                        yield from answer(unpack(held[1], dtype), np.frombuffer(b"".join(held[2]), np.uint64))
                    held = (bucket, [], [])
                held[1].append(records)
                held[2].append(windows)
        if held[1]:
            yield from answer(unpack(held[1], dtype), np.frombuffer(b"".join(held[2]), np.uint64))

    return messages.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def in_order(records: np.ndarray) -> np.ndarray:
    """Positions of the records by document, version and place."""
    return np.lexsort((records["at"], records["version"], records["doc"]))


def same_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a["doc"] == b["doc"]) & (a["version"] == b["version"]) & (a["at"] == b["at"])


def shared(names: np.ndarray) -> np.ndarray:
    """True for each element that occurs more than once."""
    order = np.argsort(names, kind="stable")
    own = names[order]
    same = own[1:] == own[:-1]
    out = np.zeros(len(names), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def spans(records: np.ndarray, starts: np.ndarray, size: int) -> pa.RecordBatch:
    """Spans of ``size`` from the given starts, those of one document that touch as one."""
    order = np.lexsort((starts, records["version"], records["doc"]))
    records, starts = records[order], starts[order].astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (records["doc"][1:] != records["doc"][:-1]) | (records["version"][1:] != records["version"][:-1]) | (starts[1:] > starts[:-1] + size)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(records["doc"][first]), pa.array(records["version"][first]), pa.array(starts[first]), pa.array(starts[last] + size)],
        ["doc", "version", "start", "end"],
    )


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the list ``__spans`` (start, end) found in each document, null where there is none.

    ``docs`` is joined by its doc_id and text, so repeated rows get the same spans.
    """
    keys = [F.col("doc").alias("__doc"), F.col("version").alias("__version")]
    listed = found.groupBy(*keys).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    own = docs.withColumns({"__doc": F.coalesce("doc_id", F.lit(-(2**63))), "__version": F.hash("text")})
    return own.join(listed.hint("shuffle_hash"), ["__doc", "__version"], "left").select(*docs.columns, "__spans")


def merged(found: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in found or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
