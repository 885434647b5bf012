"""Benchmark decontamination with suffix arrays of the training text.

Each slice of the training documents gets an array of its word suffixes in sorted
order.  Every suffix of a benchmark text is found in it by binary search, which
gives all places where the next ``WINDOW`` words stand verbatim.  A suffix can only
match if all words of the shortest window are words of the benchmark, so others
never enter the array.

The benchmark is searched in blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from bidforge.llm import text as tx
from bidforge.plans.workspace import materialize, work_dir

WINDOW = 13
BLOCK_CHARS = 8_000_000
#: A document is contaminated if at least one word in this many was hit.
ONE_IN = 20


@dataclass(frozen=True)
class QueryBlock:
    """Suffixes of benchmark texts: ``keys`` are the numbers of their first words, of which ``lengths`` count."""

    words: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def suffix_keys(words: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first words of each suffix as bytes that sort in the order of the word numbers; 0 beyond its length."""
    steps = np.arange(WINDOW)
    found = words[np.minimum(at[:, None] + steps, len(words) - 1)] * (steps < lengths[:, None])
    return np.ascontiguousarray(found.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def index_queries(items: list[tuple[str, str]]) -> QueryBlock:
    """All windows of the texts of (item, text): ``WINDOW`` words, or the whole text if it has fewer."""
    column = pa.array([text for _, text in items], pa.string())
    hashes, found = [], []
    for first, _, own, bounds in tx.text_slices(column, 1 << 40):
        own = tx.LOWER[own]
        starts, ends, rows = tx.find_words(own, bounds, tx.PUNCTUATION)
        hashes = tx.hash_ranges(own, starts, ends)
        for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            length = min(WINDOW, b - a)
            found += [(at, length, items[first + i][0]) for at in range(a, b - length + 1) if length]
    if not found:
        return QueryBlock(np.zeros(0, np.uint64), np.zeros(0, f"S{4 * WINDOW}"), np.zeros(0, np.int64), [])
    words, numbers = np.unique(hashes, return_inverse=True)
    at, lengths = (np.array([f[i] for f in found], np.int64) for i in (0, 1))
    keys = suffix_keys(numbers.astype(np.int64) + 1, at, lengths)
    keys, first, group = np.unique(keys, return_index=True, return_inverse=True)
    owners: list[set[str]] = [set() for _ in keys]
    for g, f in zip(group, found, strict=True):
        owners[g].add(f[2])
    return QueryBlock(words, keys, lengths[first], [sorted(o) for o in owners])


def search_slice(block: QueryBlock, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each row, places of matches, the query suffix of each) in a slice of training text."""
    text = tx.LOWER[text]
    starts, ends, first = tx.find_words(text, bounds, tx.PUNCTUATION)
    nothing = np.zeros(0, np.int64)
    if not len(block.keys) or not len(starts):
        return first, nothing, nothing
    hashes = tx.hash_ranges(text, starts, ends)
    likely = np.zeros(1 << 20, bool)
    likely[(block.words >> np.uint64(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(likely[(hashes >> np.uint64(44)).astype(np.int64)])
    index = np.minimum(np.searchsorted(block.words, hashes[maybe]), len(block.words) - 1)
    numbers = np.zeros(len(starts) + 1, np.int64)
    numbers[maybe] = np.where(block.words[index] == hashes[maybe], index + 1, 0)
    # Words from each place to the next unknown word or the end of the document.
    stops = np.union1d(np.flatnonzero(numbers == 0), first[1:])
    reach = stops[np.searchsorted(stops, np.arange(len(starts)), "right")] - np.arange(len(starts))
    at = np.flatnonzero((reach >= block.lengths.min()) & (numbers[:-1] > 0))
    keys = suffix_keys(numbers, at, reach[at])
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    # A window of fewer words also begins longer suffixes: those up to its last word followed by the highest bytes.
    lowest = np.searchsorted(keys, block.keys, "left")
    raw = np.frombuffer(block.keys.tobytes(), np.uint8).reshape(-1, 4 * WINDOW)
    above = np.where(np.arange(4 * WINDOW) < 4 * block.lengths[:, None], raw, 255).astype(np.uint8)
    highest = np.searchsorted(keys, np.ascontiguousarray(above).view(keys.dtype).ravel(), "right")
    counts = highest - lowest
    query = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(lowest, counts)
    return first, at[place], query


def _search(docs: DataFrame, block: QueryBlock, later: bool) -> DataFrame:
    """Add the matches of one block, to those that ``docs`` has from earlier ones if it comes ``later``."""
    text, spans_at, items_at = (docs.columns.index(c) if c in docs.columns else -1 for c in ("text", "match_spans", "match_items"))

    def matches(batch: pa.RecordBatch) -> list[pa.Array]:
        n_words, spans, items = [], [], []
        for start, end, own, bounds in tx.text_slices(batch.column(text)):
            first, at, query = search_slice(block, own, bounds)
            n_words.append(np.diff(first))
            rows = np.searchsorted(first, at, "right") - 1
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(end - start + 1))
            for i in range(end - start):
                own_hits = order[cuts[i] : cuts[i + 1]]
                before = batch.column(spans_at)[start + i].as_py() if later else []
                known = batch.column(items_at)[start + i].as_py() if later else []
                if len(own_hits):
                    change = np.zeros(first[i + 1] - first[i] + 1, np.int64)
                    np.add.at(change, at[own_hits] - first[i], 1)
                    np.add.at(change, at[own_hits] - first[i] + block.lengths[query[own_hits]], -1)
                    np.add.at(change, np.array(before[::2], np.int64), 1)
                    np.add.at(change, np.array(before[1::2], np.int64), -1)
                    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                    before = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
                    known = sorted({*known, *(x for q in np.unique(query[own_hits]) for x in block.items[q])})
                spans.append(before)
                items.append(known)
        return [pa.array(np.concatenate([*n_words, np.zeros(0, np.int64)])), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    fields = [StructField("match_words", LongType()), StructField("match_spans", ArrayType(IntegerType())), StructField("match_items", ArrayType(StringType()))]
    return tx.add_columns(docs, fields, matches)


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark passages that each whole ``text`` holds.

    Words are runs of letters and digits, lower-cased in ASCII.  A benchmark text's windows
    are its runs of 13 words, or all of it if it has fewer.  New columns: match_words
    (words of the document), match_spans (start and end word of each run inside any
    window, flattened), match_items (ids found, sorted as strings), n_hit, and contaminated
    (at least one word in 20 is hit).

    Null or empty texts have no words on either side and never match.  Benchmark rows that
    share an id are one item; a null id counts as an empty one.  Repeated documents are judged
    alike, and an empty table stays empty.  New columns replace those of their names.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_chars))
    for i in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == i).distinct()
        if i:
            docs = materialize(docs, f"{work_dir(docs.sparkSession, 'find_contamination')}/{i}")
        docs = _search(docs, index_queries([tuple(r) for r in own.collect()]), i > 0)
    hits = F.aggregate(F.transform("match_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.withColumn("n_hit", hits).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_IN >= F.col("match_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, that are not contaminated."""
    # The documents travel as one column, so that no name of theirs can clash.
    found = find_contamination(docs.select("text", F.struct("*").alias("document")), benchmark)
    return found.where(~F.col("contaminated")).select("document.*")
