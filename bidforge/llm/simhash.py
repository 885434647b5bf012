"""SimHash near-duplicates: documents whose fingerprints differ in few bits, and the groups they link into.

A fingerprint has 64 bits, each set if most of the document's word shingles have it set
in their hash.  Equal fingerprints are compared once.  Two fingerprints that differ in
``max_bits`` bits agree in at least one of ``max_bits + 1`` bands of bits, so each band
splits them into shards that lose no link.  Within a shard, vantage-point trees halve the
fingerprints by Hamming distance, and only those near a boundary are compared across it.

A shard passes on a spanning forest of its links, never all pairs of a group.  The forests
are joined into components in a few rounds of grouping, each written to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from bidforge.llm import text as tx
from bidforge.plans.workspace import materialize, work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LEAF = 128
BLOCK = 1_024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text over its lower-cased word shingles, repeats included; 0 without words."""
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1]).tolist()
    ends = np.concatenate([blanks, [len(words)]])[shingle_words - 1 :].tolist() or [len(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(words[a:b], SEED) for a, b in zip(starts, ends, strict=False)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def add_fingerprints(docs: DataFrame, keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS, name: str = "simhash") -> DataFrame:
    """``docs`` (or its columns ``keep``) with the fingerprint of each whole ``text`` as a signed 64-bit number."""
    place = docs.columns.index("text")

    def prints(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch.column(place)]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return tx.add_columns(docs, [StructField(name, LongType())], prints, keep)


def spanning_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the matrix ``near`` (left by right) connects: from each member to the first of its part."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    if not rows.any():
        return
    near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
    own = np.arange(len(left))
    while True:
        of_right = np.where(near, own[:, None], len(left)).min(axis=0)
        better = np.where(near, of_right[None], len(left)).min(axis=1)
        if (better == own).all():
            break
        own = better
    yield left, left[own]
    yield right, left[of_right]


def tree_links(prints: np.ndarray, members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that connect all ``members`` within ``max_bits`` of each other, by vantage-point trees."""
    todo = [members]
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            yield from spanning_links(np.bitwise_count(prints[own][:, None] ^ prints[own][None]) <= max_bits, own, own)
            continue
        distance = np.bitwise_count(prints[own] ^ prints[own[0]]).astype(np.int64)
        # All within half the bits of the vantage point link through it.
        close = own[distance <= max_bits]
        yield close, np.full(len(close), own[0])
        split = int(np.median(distance))
        if distance.max() <= split:
            split = int(distance.max()) - 1
        inner, outer = distance <= split, distance > split
        todo += [own[inner], own[outer]]
        # By the triangle inequality, links across the boundary join points near it.
        a = own[inner & (distance > split - max_bits)]
        b = own[outer & (distance <= split + max_bits)]
        for i in range(0, len(a), BLOCK):
            for j in range(0, len(b), BLOCK):
                x, y = a[i : i + BLOCK], b[j : j + BLOCK]
                yield from spanning_links(np.bitwise_count(prints[x][:, None] ^ prints[y][None]) <= max_bits, x, y)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct numbers in column ``simhash`` wherever two differ in at most ``max_bits`` bits."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    bands = [
        F.shiftrightunsigned("simhash", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)) * len(edges) + i
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))
    ]
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = prints.select("simhash", F.explode(F.array(*bands)).alias("shard")).repartition(n, "shard").sortWithinPartitions("shard")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(values: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))
            pairs = [p for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1 for p in tree_links(values, np.arange(a, b), max_bits)]
            left, right = (np.concatenate([*(p[i] for p in pairs), np.zeros(0, np.int64)]) for i in (0, 1))
            kept = left != right
            return pa.RecordBatch.from_arrays([pa.array(values[x[kept]].view(np.int64)) for x in (left, right)], ["a", "b"])

        values, shards = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            values = np.concatenate([values, batch.column(0).to_numpy().view(np.uint64)])
            shards = np.concatenate([shards, batch.column(1).to_numpy()])
            last = np.searchsorted(shards, shards[-1]) if len(shards) else 0  # the last shard may go on
            if last:
                yield found(values[:last], shards[:last])
                values, shards = values[last:], shards[last:]
        if len(values):
            yield found(values, shards)

    return sharded.mapInArrow(links, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component goes by one of its nodes.

    Each round points every node to the first one beside it in the order of a hash, then to where
    that one points, and joins the nodes that now share a target.  As the order is random, even
    long chains shrink by a constant factor in each round.
    """
    folder = work_dir(links.sparkSession, "connected_components")
    links = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/links-0")
    labels, step = None, 0
    while labels is None or not links.isEmpty():
        step += 1
        ranked = links.groupBy("a").agg(F.min(F.struct(F.xxhash64("b"), "b")).alias("beside"))
        near = ranked.select("a", F.when(F.xxhash64("a") <= F.col("beside")["col1"], F.col("a")).otherwise(F.col("beside")["b"]).alias("to"))
        beyond = near.select(F.col("a").alias("to"), F.col("to").alias("further"))
        pointers = materialize(near.join(beyond, "to").select("a", F.col("further").alias("to")), f"{folder}/pointers-{step}")
        if labels is None:
            labels = pointers.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = pointers.select(F.col("a").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = materialize(labels, f"{folder}/labels-{step}")
        to_b = pointers.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = links.join(pointers, "a").join(to_b, "b").where("to <> to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct()
        links = materialize(links, f"{folder}/links-{step}")
    return labels


def group_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(key, simhash, first) of all rows (key, simhash): the smallest key reachable over links of similar fingerprints."""
    distinct = prints.groupBy("simhash").agg(F.min("key").alias("first"))
    components = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "simhash")
    rooted = distinct.join(components, "simhash", "left").withColumn("root", F.coalesce("component", "simhash"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("simhash", "root").join(smallest, "root"), "simhash").select("key", "simhash", "first")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable over links of fingerprints that differ
    in at most ``max_bits`` bits.  Texts without words, null ones included, have fingerprint 0
    and link like any other.  Repeated rows stay repeated; a null doc_id is never a component's
    id unless its component has no other.  An empty table gives an empty one.
    """
    prints = add_fingerprints(docs.select(F.col("doc_id").alias("key"), "text"), ["key"], shingle_words)
    groups = group_prints(materialize(prints, work_dir(docs.sparkSession, "near_duplicates")), max_bits)
    return groups.select(F.col("key").alias("doc_id"), "simhash", F.col("first").alias("component_id"))


def remove_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Documents are told apart by doc_id and text, so different texts under one doc_id, or without
    one, stay or go on their own.  Of rows that repeat both, one stays.  Texts without words, null
    ones included, are one group.  An empty table gives an empty one.
    """
    folder = work_dir(docs.sparkSession, "remove_near_duplicates")
    # A missing doc_id comes last, so that it stays only where its group has no other.
    key = {"__doc": F.coalesce("doc_id", F.lit(2**63 - 1)), "__version": F.coalesce(F.xxhash64("text"), F.lit(0))}
    own = docs.withColumns(key)
    prints = add_fingerprints(own.select(F.struct(*key).alias("key"), "text"), ["key"], shingle_words)
    groups = group_prints(materialize(prints, f"{folder}/prints"), max_bits)
    chosen = materialize(groups.where(F.col("key") == F.col("first")).groupBy("key").agg(F.count("*").alias("__rows")).select("key.*", "__rows"), f"{folder}/chosen")
    kept = own.join(chosen, list(key))
    if chosen.where("__rows > 1").isEmpty():
        return kept.select(docs.columns)
    repeated = kept.where("__rows > 1").dropDuplicates(list(key))
    return kept.where("__rows = 1").union(repeated).select(docs.columns)
