"""Removal of long byte strings that stand more than once, by prefix-free parsing.

Every string goes by its trigger: the place among its first bytes where a rolling hash is
smallest.  Strings in a row with one trigger start in one phrase, so equal text is cut into
equal phrases.  Of each phrase, tasks exchange two
fingerprints: of the bytes that every string starting in it must hold, and of all the
strings starting in it together.  Sorted by them, phrases that continue alike stand side by
side, as in a suffix array of the parse:

* where all strings of two phrases agree, every one of them is a repeat;
* where only the common bytes agree, the strings are compared one by one in a second
  exchange, once for each distinct phrase.

Highly repetitive text has few distinct phrases, so the second exchange stays small.
Where very many phrases share their common bytes, they and their strings are dealt out by
all they hold, so that no task gets every phrase around one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from bidforge.llm import repeats as rp
from bidforge.llm import text as tx

LENGTH = 400
#: A phrase has at most this many bytes.
PHRASE = 128
#: A phrase of ``size`` bytes from ``at``: ``name`` of the common bytes, ``whole`` of all strings that start in it.
#: ``done`` marks one known to be a repeat, ``common`` one whose name very many have.
PHRASES = np.dtype(
    [("name", "u8"), ("whole", "u8"), ("doc", "i8"), ("version", "i4"), ("at", "u4"), ("size", "u1"), ("done", "u1"), ("common", "u1"), ("n", "u1")]
)
#: Strings to compare: the ``n`` that start from ``at``, in phrases that share a ``name``.  ``done`` marks a single one known to be a repeat.
STRINGS = np.dtype([("name", "u8"), ("doc", "i8"), ("version", "i4"), ("at", "u4"), ("n", "u1"), ("done", "u1")])
#: Strings to a bucket when they are compared, so that the number of messages follows the text that is left to compare.
BUCKET_STRINGS = 1 << 18
#: Buckets at least, so that few strings spread over many tasks too.
LEAST_BUCKETS = 32
BYTE_VALUES = tx.mix(np.arange(1, 257, dtype=np.uint64))
TO_COMPARE = "doc long, version int, start long, end long, name long"


def triggers(text: np.ndarray) -> np.ndarray:
    """For each place, the first of the ``PHRASE`` places from there on whose rolling hash is smallest."""
    loads = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    found = ((loads * np.uint64(0x9FB21C651E98DF25)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(loads), dtype=np.uint64)
    done = 1
    while done < min(PHRASE, len(loads)):
        step = min(done, PHRASE - done)
        found = np.minimum(found[:-step], found[step:])
        done += step
    return (found & np.uint64(0xFFFFFFFF)).astype(np.int64)


def find_phrases(docs: np.ndarray, versions: np.ndarray, text: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Records of all phrases: runs of places from which strings of ``length`` bytes share their trigger."""
    counts = np.maximum(0, np.diff(bounds) - length + 1)
    row, place = rp.expand(counts)
    if not len(row):
        return np.zeros(0, PHRASES)
    begin = bounds[row] + place
    cut = triggers(text)[begin]
    new = np.ones(len(begin), bool)
    new[1:] = (cut[1:] != cut[:-1]) | (place[1:] == 0)
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(begin)))
    begin, cut, row, place = begin[head], cut[head], row[head], place[head]
    prefix = rp.Prefix(BYTE_VALUES[text[: -tx.PADDING]])
    found = np.zeros(len(head), PHRASES)
    found["name"] = prefix.of(cut, cut + length - PHRASE + 1)
    found["whole"] = tx.mix(prefix.of(begin, begin + size - 1 + length) + (cut - begin).astype(np.uint64))
    found["doc"], found["version"], found["at"], found["size"] = docs[row], versions[row], place, size
    return found


def repeated_phrases(records: np.ndarray) -> np.ndarray:
    """True for each phrase that stands as a whole in another place too."""
    keys = tx.mix(records["name"]) + records["whole"]
    order = np.flatnonzero(rp.shared(keys))
    order = order[rp.in_order(records[order])]
    order = order[np.argsort(keys[order], kind="stable")]
    own = records[order]
    # Repeated rows of a table are one place.
    new = np.ones(len(own), bool)
    new[1:] = ~rp.same_place(own[1:], own[:-1]) | (keys[order][1:] != keys[order][:-1])
    places = order[new]
    out = np.zeros(len(records), bool)
    out[order] = np.isin(keys[order], keys[places][rp.shared(keys[places])])
    return out


def settle_copies(records: np.ndarray) -> np.ndarray:
    """Mark phrases that repeat within this batch as done; one of each group stays to stand for them elsewhere."""
    repeated = np.flatnonzero(repeated_phrases(records))
    records["done"][repeated] = 1
    _, first = np.unique(tx.mix(records["name"][repeated]) + records["whole"][repeated], return_index=True)
    others = np.setdiff1d(repeated, repeated[first])
    records["name"][others] = tx.mix(records["doc"][others].view(np.uint64) + records["at"][others])
    records["done"][others] = 2
    return records


def phrase_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of repeated phrases (null ``name``), and phrases whose strings must be compared (with their ``name``)."""
    buckets = rp.n_buckets(docs)

    def find(batch: pa.RecordBatch) -> np.ndarray:
        doc, version = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        parts = [find_phrases(doc[a:b], version[a:b], own, bounds, length) for a, b, own, bounds in tx.text_slices(batch.column(2))]
        return settle_copies(np.concatenate([*parts, np.zeros(0, PHRASES)]))

    def live_names(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        records = find(batch)
        names = records["name"][records["done"] < 2]
        return names, np.ones(len(names))

    common = rp.count_names(docs, live_names, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = find(batch)
            records["common"] = rp.is_common(records["name"], common)
            names = np.where(records["common"] == 1, tx.mix(records["name"]) + records["whole"], records["name"])
            yield rp.pack(records, np.zeros(0, np.uint64), buckets, names)

    def answer(records: np.ndarray, _: np.ndarray) -> Iterator[pa.RecordBatch]:
        settled, live = records[records["done"] == 2], records[records["done"] < 2]
        live = live[rp.shared(live["name"]) | (live["done"] == 1) | (live["common"] == 1)]
        repeated = repeated_phrases(live) | (live["done"] == 1)
        covered = np.concatenate([settled, live[repeated]])
        # One phrase of each kind stands for it; a name with one kind only has nothing left to compare.
        # The other kinds of a common name are in other buckets.
        _, kinds = np.unique(tx.mix(live["name"]) + live["whole"], return_index=True)
        kinds = kinds[rp.shared(live["name"][kinds]) | (live["common"][kinds] == 1)]
        for own, end, names in (
            (covered, covered["size"].astype(np.int64) + length - 1, pa.nulls(len(covered), pa.int64())),
            (live[kinds], live["size"][kinds].astype(np.int64), pa.array(live["name"][kinds].view(np.int64))),
        ):
            at = own["at"].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own["doc"]), pa.array(own["version"]), pa.array(at), pa.array(at + end), names], ["doc", "version", "start", "end", "name"])

    return rp.answer_buckets(rp.keyed(docs).mapInArrow(send, rp.MESSAGE), PHRASES, answer, TO_COMPARE)


def repeated_strings(records: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(record, place from its start, whether it stands in two places at least) of each string."""
    owner, place = rp.expand(records["n"].astype(np.int64))
    own = np.flatnonzero(rp.shared(windows))
    strings = np.zeros(len(own), np.dtype([("key", "u8"), ("doc", "i8"), ("version", "i4"), ("at", "i8")]))
    strings["key"], strings["at"] = windows[own], records["at"][owner[own]] + place[own]
    strings["doc"], strings["version"] = records["doc"][owner[own]], records["version"][owner[own]]
    places, back = np.unique(strings, return_inverse=True)  # repeated rows of a table are one place
    repeated = np.zeros(len(owner), bool)
    repeated[own] = rp.shared(places["key"])[back]
    return owner, place, repeated


def settle_strings(records: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark single strings that repeat within this batch as done; one of each group stays to stand for them elsewhere."""
    owner, _, repeated = repeated_strings(records, windows)
    found = np.flatnonzero(repeated & (records["n"][owner] == 1))
    records["done"][owner[found]] = 1
    _, first = np.unique(windows[found], return_index=True)
    others = np.delete(found, first)
    settled = owner[others]
    records["n"][settled] = 0
    records["name"][settled] = tx.mix(records["doc"][settled].view(np.uint64) + records["at"][settled])
    return records, np.delete(windows, others)


def compare_strings(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Spans of the strings that start in the given phrases and stand more than once."""
    sizes = phrases.select("name", (F.col("end") - F.col("start")).alias("size"))
    buckets = LEAST_BUCKETS + (sizes.agg(F.sum("size")).first()[0] or 0) // BUCKET_STRINGS
    common = rp.common_names(sizes, buckets)
    asked = phrases.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end", "name")).alias("asked"))
    texts = rp.keyed(docs).join(asked.hint("shuffle_hash"), ["doc", "version"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for a, b, text, bounds in tx.text_slices(batch.column(2)):
                lists = batch.column(3).slice(a, b - a)
                asked = lists.flatten()
                start, end, name = (asked.field(i).to_numpy() for i in range(3))
                row = np.repeat(np.arange(b - a), lists.value_lengths().to_numpy())
                records = np.zeros(len(row), STRINGS)
                records["name"], records["at"], records["n"] = name.view(np.uint64), start, end - start
                records["doc"], records["version"] = batch.column(0).to_numpy()[a:b][row], batch.column(1).to_numpy()[a:b][row]
                group, place = rp.expand(end - start)
                at = (bounds[row] + start)[group] + place
                out.append((records, rp.Prefix(BYTE_VALUES[text[: -tx.PADDING]]).of(at, at + length)))
            if out:
                records, windows = (np.concatenate(x) for x in zip(*out, strict=True))
                yield rp.pack(*settle_strings(*rp.split_common(records, windows, common)), buckets)

    def answer(records: np.ndarray, windows: np.ndarray) -> Iterator[pa.RecordBatch]:
        settled = records[(records["n"] == 0) & (records["done"] == 1)]
        owner, place, repeated = repeated_strings(records, windows)
        repeated |= records["done"][owner] == 1
        own = np.concatenate([settled, records[owner[repeated]]])
        if len(own):
            yield rp.spans(own, np.concatenate([settled["at"], records["at"][owner[repeated]] + place[repeated]]), length)

    return rp.answer_buckets(texts.mapInArrow(send, rp.MESSAGE), STRINGS, answer, rp.SPANS)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept (binary).

    Every byte of the UTF-8 text is removed that a string of ``length`` bytes covers which
    also starts anywhere else, in another document or in the same one.  ``kept`` has the
    remaining bytes, which may begin or end inside a character; ``n_spans`` counts the runs removed.

    Null texts are empty.  Rows that share a doc_id and text are one document, so a repeated row
    is no repeat; a null doc_id is an id like any other.  An empty table gives an empty one.
    ``length`` must be over twice ``PHRASE``.  New columns replace those of their names.
    """
    found = phrase_spans(docs, length)
    folder = rp.work_dir(docs.sparkSession, "remove_repeated_bytes")
    found = rp.materialize(found, f"{folder}/phrases")
    compared = compare_strings(docs, found.where("name is not null"), length)
    spans = found.where("name is null").drop("name").unionByName(compared)
    joined = rp.with_spans(docs, spans)
    text_at, spans_at = joined.columns.index("text"), joined.columns.index("__spans")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        total, removed, runs, kept = [], [], [], []
        for value, own in zip(batch.column(text_at), batch.column(spans_at), strict=True):
            raw, gone = (value.as_py() or "").encode(), rp.merged(own.as_py())
            edges = [0, *(x for span in gone for x in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            total.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            runs.append(len(gone))
        return [*(pa.array(x, pa.int64()) for x in (total, removed, runs)), pa.array(kept, pa.binary())]

    fields = [*(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())]
    return tx.add_columns(joined, fields, cut, docs.columns)
