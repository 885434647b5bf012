"""Documents whose word shingles largely agree, by a similarity join on prefixes of token combinations.

Shingles get one order for all documents, rare ones first.  Two documents that share enough
shingles must then share some near the start of both their lists, so only such a prefix is
indexed.  It is one shingle longer than a single match needs, hence similar documents share two
of its shingles: a rare one, which is indexed alone, or else two frequent ones, which are indexed
as pairs.  Shingles of common lines and passages are frequent and thus stand behind most
prefixes, where they cost nothing.

Documents that meet in the index are candidates, and each candidate pair is verified on the
whole texts.  Large groups in the index are mostly copies of one text.  Their members are first
compared with a few of them only; what then still lies in different components is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidforge.llm import repeats as rp
from bidforge.llm import text as tx
from bidforge.llm.simhash import connected_components
from bidforge.plans.workspace import materialize, work_dir

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles are counted in this many slots, and go by the count of their slot if it is at least ``RATIO`` times the mean.
SLOTS = 1 << 20
RATIO = 4
LEAST_COUNT = 8
FREQUENT_COUNT = 128
#: Index groups up to this size are compared in full at once, larger ones with ``PIVOTS`` of their members first.
SMALL_GROUP = 12
PIVOTS = 4
#: Members of a group that a task compares with as many others, by sketches of at least ``LEAST_SKETCH`` bits.
BLOCK = 4_096
LEAST_SKETCH = 1_024
#: A shingle goes by 48 bits of its fingerprint, so that one number can also hold its document's place in a slice.
BITS = 48
TOKEN = np.uint64((1 << BITS) - 1)
ROWS = 1 << (64 - BITS)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, numbers) of slices of texts: the distinct shingles of each, in order, below the row's number in the slice."""
    for start in range(0, len(column), ROWS):
        for a, b, text, places in tx.text_slices(column.slice(start, ROWS)):
            text = tx.LOWER[text]
            starts, ends, bounds = tx.find_words(text, places, tx.WHITE_SPACE)
            prefix = rp.Prefix(tx.hash_ranges(text, starts, ends))
            n = np.diff(bounds)
            row, place = rp.expand(np.where(n < size, np.minimum(n, 1), n - size + 1))
            first = bounds[row] + place
            tokens = prefix.of(first, np.minimum(first + size, bounds[row + 1]))
            keys = np.sort((row.astype(np.uint64) << np.uint64(BITS)) | (tokens >> np.uint64(64 - BITS)))
            yield start + a, keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]


def rows_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(BITS)).astype(np.int64)


def new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, text) whose node did not occur in the task before."""
    seen: set[int] = set()
    for batch in batches:
        fresh = []
        for i, node in enumerate(batch.column(0).to_pylist()):
            if node not in seen:
                seen.add(node)
                fresh.append(i)
        yield batch.take(pa.array(fresh, pa.int64()))


def count_shingles(texts: DataFrame, size: int) -> DataFrame:
    """(key, n, is_slot): the number of distinct shingles of each node, and how often those of each slot occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        names = ["key", "n", "is_slot"]
        for batch in new_texts(batches):
            n = np.zeros(len(batch), np.int64)
            for first, keys in shingle_sets(batch.column(1), size):
                rows = np.bincount(rows_of(keys))
                n[first : first + len(rows)] += rows
                slots += np.bincount((keys & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(np.zeros(len(n), bool))], names)
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used]), pa.array(np.ones(len(used), bool))], names)

    return texts.mapInArrow(run, "key long, n long, is_slot boolean")


def frequency_levels(slots: DataFrame) -> tuple[np.ndarray, int]:
    """(the level of each slot, the level from which shingles are frequent).

    Levels are binary logarithms of how often shingles of the slot occur, and 0 unless that is well above
    the mean.  At most one slot in ``RATIO`` can be, so few reach the driver.
    """
    least = RATIO * (slots.agg(F.sum("n")).first()[0] or 0) / SLOTS
    levels = np.zeros(SLOTS, np.uint8)
    for r in slots.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= max(LEAST_COUNT, least)).collect():
        levels[r["key"]] = min(31, int(r["n"]).bit_length())
    return levels, int(max(FREQUENT_COUNT, least)).bit_length()


def index_prefixes(texts: DataFrame, levels: np.ndarray, frequent: int, size: int, percent: int) -> DataFrame:
    """(entry, node, n): what each text is indexed by, and the number of its distinct shingles."""
    levels_of = levels.astype(np.uint64) << np.uint64(BITS - 5)

    def entries(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # Rare shingles first, then the frequent ones from the least to the most frequent.
        token = keys & TOKEN
        ordered = np.sort((keys & ~TOKEN) | levels_of[(token & np.uint64(SLOTS - 1)).astype(np.int64)] | (token >> np.uint64(5)))
        row = rows_of(ordered)
        n = np.bincount(row)
        place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
        shared = -(-n * percent // 100)  # with any similar document
        chosen = place < (n - shared + 2)[row]
        row, token = row[chosen], ordered[chosen] & TOKEN
        rare = token >> np.uint64(BITS - 5) < frequent
        yield row[rare], token[rare], n[row[rare]]
        row, token = row[~rare], tx.mix(token[~rare])
        left = np.bincount(row, minlength=len(n))
        behind = (np.cumsum(left))[row] - 1 - np.arange(len(row))
        ends = np.cumsum(behind)
        first = 0
        while first < len(row):
            end = max(first + 1, int(np.searchsorted(ends, ends[first] - behind[first] + (1 << 20), "right")))
            owner, step = rp.expand(behind[first:end])
            owner += first
            yield row[owner], tx.mix(token[owner] + np.uint64(3) * token[owner + 1 + step]), n[row[owner]]
            first = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in new_texts(batches):
            nodes = batch.column(0).to_numpy()
            for first, keys in shingle_sets(batch.column(1), size):
                if len(keys):
                    for row, entry, n in entries(keys):
                        yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(nodes[first + row]), pa.array(n)], ["entry", "node", "n"])

    return texts.mapInArrow(run, "entry long, node long, n long")


def add_sketches(texts: DataFrame, size: int) -> DataFrame:
    """(node, sketch): for each of at least twice as many slots as the text has shingles, whether it has an odd number in that slot.

    Two sketches differ in no more bits than there are shingles that only one of the texts holds.
    """

    def sketch(tokens: np.ndarray) -> bytes:
        slots = max(LEAST_SKETCH, 1 << (2 * len(tokens) - 1).bit_length())
        odd = np.bincount((tokens & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys in shingle_sets(batch.column(1), size):
                rows, starts = np.unique(rows_of(keys), return_index=True)
                found = [sketch(part) for part in np.split(keys & TOKEN, starts[1:])] if len(rows) else []
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + rows)), pa.array(found, pa.binary())], ["node", "sketch"])

    return texts.mapInArrow(run, "node long, sketch binary")


def fold(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches as rows of ``width`` bytes; longer ones become those that a text with fewer slots would have."""
    out = np.zeros((len(sketches), width // 8), np.uint64)
    for i, raw in enumerate(sketches):
        out[i] = np.bitwise_xor.reduce(np.frombuffer(raw, np.uint64).reshape(-1, width // 8), axis=0)
    return out


def may_agree(apart: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``total`` elements together can be similar if at least ``apart`` elements are in one of them only."""
    return apart * (100 + percent) <= (100 - percent) * total


def similar_pairs(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b, total) whose whole texts share enough shingles; ``total`` is the size of both sets together."""

    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs.select("a", "b", "total", f"{column}_a", f"{column}_b")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.zeros(len(batch), np.int64)
            for i, (x, y) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)):
                x, y = (fold([z], min(len(x), len(y)))[0] for z in (x, y))
                apart[i] = np.bitwise_count(x ^ y).sum()
            yield batch.select(["a", "b", "total"]).filter(pa.array(may_agree(apart, batch.column(2).to_numpy(), percent)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for side in (3, 4):
                parts = [((first + rows_of(keys)).astype(np.uint64) << np.uint64(BITS)) | (keys & TOKEN) for first, keys in shingle_sets(batch.column(side), size)]
                sets.append(np.concatenate([*parts, np.zeros(0, np.uint64)]))
            common = np.bincount(rows_of(np.intersect1d(*sets, assume_unique=True)), minlength=len(batch))
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * (batch.column(2).to_numpy() - common)))

    left = both(pairs, sketches, "sketch").mapInArrow(possible, "a long, b long, total long")
    return both(left, texts, "text").mapInArrow(verify, "a long, b long")


def first_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share an entry: all of a small group, and in a large one those with a few of its members."""
    pivots = groups.where((F.col("place") <= PIVOTS) | (F.col("members") <= SMALL_GROUP))
    a, b = (d.select("entry", F.col("node").alias(x), F.col("n").alias(f"n_{x}")) for d, x in ((pivots, "a"), (groups, "b")))
    met = a.join(b, "entry").where("a <> b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("n_a") + F.col("n_b")).alias("total")).distinct()


def other_pairs(groups: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share an entry but no ``component``, and whose ``sketch`` does not rule out that they are similar.

    With ``closest``, only one pair for each node of a group: the one whose sketches differ least.
    Groups are cut into blocks, and each task compares two blocks, so it holds few rows however large the group.
    """

    def compare(group: pa.Table) -> pa.Table:
        node, n, component, block, i, j = (group.column(c).to_numpy() for c in ("node", "n", "component", "block", "i", "j"))
        raw = group.column("sketch").to_pylist()
        widths = np.array([len(x) for x in raw])
        found = [np.zeros((3, 0), np.int64)]
        for width in np.unique(widths).tolist():
            # Similar sets are of similar size, so that one's sketch is at most twice as wide.
            rows = np.flatnonzero((widths == width) | (widths == 2 * width))
            sketch = fold([raw[k] for k in rows.tolist()], width)
            left, right = np.flatnonzero(block[rows] == i[0]), np.flatnonzero(block[rows] == j[0])
            for at in range(0, len(left), 64):
                x, y = left[at : at + 64, None], right[None]
                apart = sum(np.bitwise_count(sketch[x, w] ^ sketch[y, w]).astype(np.int64) for w in range(width // 8))
                total = n[rows[x]] + n[rows[y]]
                close = may_agree(apart, total, percent) & (component[rows[x]] != component[rows[y]]) & (np.minimum(widths[rows[x]], widths[rows[y]]) == width)
                if closest:
                    close &= np.arange(len(right)) == np.where(close, apart, np.iinfo(np.int64).max).argmin(axis=1)[:, None]
                x, y = np.nonzero(close)
                a, b = node[rows[left[at + x]]], node[rows[right[y]]]
                found.append(np.stack([np.minimum(a, b), np.maximum(a, b), total[x, y]]))
        a, b, total = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b, "total": total})

    blocks = F.ceil(F.col("members") / BLOCK)
    cut = groups.withColumn("block", F.col("place") % blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    return cut.select("entry", "node", "n", "component", "sketch", "block", F.inline(cells)).groupBy("entry", "i", "j").applyInArrow(compare, "a long, b long, total long").distinct()


def find_components(shared: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """(node, component) of the nodes that are linked, directly or through others.

    ``shared`` has the groups of nodes that share an entry.  Members of large ones are first compared with a
    few of them, then each with the closest one that is still apart from it.  This joins most copies of one
    text, so that few pairs are left to compare in full.
    """
    of_entry = Window.partitionBy("entry")
    groups = shared.withColumns({"members": F.count("*").over(of_entry), "place": F.row_number().over(of_entry.orderBy(F.xxhash64("node"), "node"))})
    pairs = materialize(first_pairs(groups, percent), f"{folder}/pairs")
    sketches = materialize(add_sketches(texts, size), f"{folder}/sketches")
    links = materialize(similar_pairs(pairs, texts, sketches, size, percent), f"{folder}/links")
    labels = connected_components(links)

    large = groups.where(F.col("members") > SMALL_GROUP)
    for step, closest in (("closest", True), ("others", False)):
        labelled = large.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = labelled.withColumns({"least": F.min("component").over(of_entry), "most": F.max("component").over(of_entry)}).where("least <> most")
        new = materialize(other_pairs(apart.join(sketches, "node"), percent, closest).join(pairs, ["a", "b"], "left_anti"), f"{folder}/pairs_{step}")
        found = materialize(similar_pairs(new, texts, sketches, size, percent), f"{folder}/links_{step}")
        pairs = pairs.union(new)
        if not found.isEmpty():
            links = links.union(found)
            labels = connected_components(links)
    return labels


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    A document's set holds the distinct ``shingle_words`` words in a row of its text, with A-Z in lower
    case, or the whole text if it has fewer words.  Two documents link if at least ``percent`` of all
    shingles that either holds are common to both; ``percent`` must be above 50.  ``component_id`` is the
    smallest doc_id reachable over links.

    Texts without words, null ones included, have no shingles, link with nothing and keep their own
    doc_id.  Repeated rows stay repeated.  A null doc_id is a component's id only if it has no other.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be above 50 and at most 100, not {percent}")
    folder = work_dir(docs.sparkSession, "similar_documents")
    nodes = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    texts = nodes.where("text is not null").select("node", "text")
    counted = materialize(count_shingles(texts, shingle_words), f"{folder}/counts")
    levels, frequent = frequency_levels(counted.where("is_slot"))
    entries = index_prefixes(texts, levels, frequent, shingle_words, percent)
    of_entry = Window.partitionBy("entry")
    met = entries.withColumns({"least": F.min("node").over(of_entry), "most": F.max("node").over(of_entry)}).where("least <> most")
    shared = materialize(met.select("entry", "node", "n").distinct(), f"{folder}/shared")
    wanted = materialize(shared.select("node").distinct(), f"{folder}/wanted")
    compared = materialize(texts.join(wanted, "node", "left_semi").dropDuplicates(["node"]), f"{folder}/texts")
    labels = find_components(shared, compared, shingle_words, percent, folder)

    sizes = counted.where("not is_slot").groupBy(F.col("key").alias("node")).agg(F.max("n").alias("n_shingles"))
    own = nodes.select("doc_id", "node")
    first = own.groupBy("node").agg(F.min("doc_id").alias("first")).join(sizes, "node", "left").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    known = materialize(first.join(smallest, "component").select("node", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), "component_id"), f"{folder}/components")
    return own.join(known, "node").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
