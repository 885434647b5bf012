"""Removal of repeated word sequences by recompression.

In rounds, runs of one symbol and pairs of neighbouring symbols get new symbols, named by
a fingerprint of what they stand for, so all tasks name them alike without a dictionary.
Pairs form by a coin that each symbol's name decides.  Whether a symbol forms depends on
few words around it; where those lie inside a repeated sequence, every copy of it has the
symbol.

Every window of ``WINDOW`` words goes by one symbol that forms inside it, of the highest
round that has any.  Windows can only be equal if their symbols are, so tasks exchange
symbols, with a fingerprint of each of their windows to verify the repeat.  Around a symbol
that very many documents have, windows go by their own fingerprint instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from bidforge.llm import repeats as rp
from bidforge.llm import text as tx

WINDOW = 20
ROUNDS = 3
#: ``name`` of the symbol; ``at``, the first word of the first of its ``n`` windows, or of ``done`` windows known to be repeats.
SYMBOL = np.dtype([("name", "u8"), ("doc", "i8"), ("version", "i4"), ("at", "u4"), ("n", "u1"), ("done", "u1")])


@dataclass
class Symbols:
    """Symbols over words [start, end); words [low, high) decide whether each forms.  ``first`` marks those that begin a document."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray

    def take(self, kept: np.ndarray) -> Symbols:
        return Symbols(*(getattr(self, f)[kept] for f in self.__dataclass_fields__))


def join_runs(s: Symbols, words: np.ndarray) -> Symbols:
    """A run of equal symbols becomes one, named by symbol and length."""
    new = s.first.copy()
    new[1:] |= s.name[1:] != s.name[:-1]
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(new)) - 1
    out, size = s.take(head), (tail - head + 1).astype(np.uint64)
    out.name = np.where(size > 1, tx.mix(out.name + size * np.uint64(0xA24BAED4963EE407)), out.name)
    out.end = s.end[tail]
    # The neighbours must differ: one word shows it, unless it is the same.
    before, after = np.maximum(head - 1, 0), np.minimum(tail + 1, len(new) - 1)
    last = np.append(out.first[1:], True)
    padded = np.append(words, np.uint64(0))
    plain = out.first | (padded[out.start - 1] != padded[s.end[head] - 1])
    out.low = np.minimum(out.low, np.where(plain, out.start - 1, s.low[before]))
    plain = last | (padded[out.end] != padded[s.start[tail]])
    out.high = np.maximum(s.high[tail], np.where(plain, out.end + 1, s.high[after]))
    return out


def join_pairs(s: Symbols, step: int) -> Symbols:
    """A symbol with coin 0 joins a next one with coin 1."""
    left = tx.mix(s.name + np.uint64(step)) >> np.uint64(63) == 0
    last = np.append(s.first[1:], True)
    joins = left & ~last
    joins[:-1] &= ~left[1:]
    joined = np.concatenate([[False], joins[:-1]])
    after, before = np.append(np.arange(1, len(left)), len(left) - 1), np.maximum(np.arange(len(left)) - 1, 0)
    # One that stays alone does so because of its neighbour.
    low = np.where(left, s.low, np.minimum(s.low, np.where(s.first, s.start - 1, s.low[before])))
    high = np.where(joins, s.high[after], np.where(left, np.maximum(s.high, np.where(last, s.end + 1, s.high[after])), s.high))
    name = np.where(joins, tx.mix(s.name * np.uint64(3) + tx.mix(s.name[after])), s.name)
    return Symbols(name, s.start, np.where(joins, s.end[after], s.end), low, high, s.first).take(~joined)


def window_symbols(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, low, high): the first word of each window, and the words that decide its symbol."""
    n = len(words)
    places = np.arange(n)
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    levels = [Symbols(words, places, places + 1, places, places + 1, first[:-1])]
    for step in range(ROUNDS):
        levels.append(join_pairs(join_runs(levels[-1], words), step))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    windows = todo = np.flatnonzero(places + size <= ends)
    low, high = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for s in reversed(levels):
        # Symbols from ``begin`` up to ``stop`` form inside the window.
        from_low = np.cumsum(np.bincount(np.maximum(s.low, 0), minlength=n + 1))
        to_high = np.cumsum(np.bincount(np.minimum(s.high, n + 1), minlength=n + 2))
        begin = np.where(todo > 0, from_low[todo - 1], np.count_nonzero(s.low < 0))
        stop = to_high[todo + size]
        order = tx.mix(s.name)
        best, least = begin.copy(), order[np.minimum(begin, len(order) - 1)]
        for k in range(1, int((stop - begin).max(initial=0))):
            own = np.flatnonzero(begin + k < stop)
            value = order[begin[own] + k]
            smaller = value < least[own]
            best[own[smaller]] = begin[own[smaller]] + k
            least[own[smaller]] = value[smaller]
        held = begin < stop
        low[todo[held]], high[todo[held]] = s.low[best[held]], s.high[best[held]]
        todo = todo[~held]
    return windows, low[windows], high[windows]


def find_symbols(docs: np.ndarray, versions: np.ndarray, text: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Records of the symbols of a slice of texts, and the fingerprints of their windows."""
    starts, ends, first = tx.find_words(text, bounds, tx.WHITE_SPACE)
    if not len(starts):
        return np.zeros(0, SYMBOL), np.zeros(0, np.uint64)
    words = tx.hash_ranges(text, starts, ends)
    windows, low, high = window_symbols(words, first, size)
    if not len(windows):
        return np.zeros(0, SYMBOL), np.zeros(0, np.uint64)
    prefix = rp.Prefix(words)
    new = np.ones(len(windows), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (windows[1:] != windows[:-1] + 1)
    head = np.flatnonzero(new)
    records = np.zeros(len(head), SYMBOL)
    records["name"] = prefix.of(low[head], high[head])
    row = np.searchsorted(first, windows[head], "right") - 1
    records["doc"], records["version"], records["at"] = docs[row], versions[row], windows[head] - first[row]
    records["n"] = np.diff(np.append(head, len(windows)))
    return records, prefix.of(windows, windows + size)


def later_windows(records: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(record, first word) of each window that also starts earlier."""
    counts = records["n"].astype(np.int64)
    offsets = np.cumsum(counts) - counts
    repeated = np.flatnonzero(rp.shared(records["name"]))
    repeated = repeated[rp.in_order(records[repeated])]
    group, place = rp.expand(counts[repeated])
    owner = repeated[group]
    keys = windows[offsets[owner] + place]
    # The sort keeps the order of documents among equal windows, so the first is the earliest.
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    a, b = owner[order], owner[earliest]
    at, at_earliest = records["at"][a] + place[order], records["at"][b] + place[earliest]
    later = (records["doc"][a] != records["doc"][b]) | (records["version"][a] != records["version"][b]) | (at != at_earliest)
    return a[later], at[later]


def settle_copies(records: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark records as done whose windows all start earlier within this batch, and deal them out evenly.

    So of a large group of copies each task sends one, whatever the size of the group.
    """
    owner, _ = later_windows(records, windows)
    done = (records["n"] > 0) & (np.bincount(owner, minlength=len(records)) == records["n"])
    windows = windows[~np.repeat(done, records["n"])]
    records["done"][done], records["n"][done] = records["n"][done], 0
    records["name"][done] = tx.mix(records["doc"][done].view(np.uint64) + records["at"][done])
    return records, windows


def repeated_spans(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Spans of words whose ``size``-word windows also start earlier in the corpus."""
    buckets = rp.n_buckets(docs)

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        doc, version = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        parts = [find_symbols(doc[a:b], version[a:b], own, bounds, size) for a, b, own, bounds in tx.text_slices(batch.column(2))]
        parts.append((np.zeros(0, SYMBOL), np.zeros(0, np.uint64)))
        return settle_copies(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    def live_names(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        records, _ = find(batch)
        records = records[records["n"] > 0]
        return records["name"], records["n"]

    common = rp.count_names(docs, live_names, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, windows = find(batch)
            if len(common):
                records, windows = settle_copies(*rp.split_common(records, windows, common))
            yield rp.pack(records, windows, buckets)

    def answer(records: np.ndarray, windows: np.ndarray) -> Iterator[pa.RecordBatch]:
        known, place = rp.expand(records["done"].astype(np.int64))
        live = records[records["n"] > 0]
        owner, at = later_windows(live, windows)
        if len(owner) or len(known):
            yield rp.spans(np.concatenate([records[known], live[owner]]), np.concatenate([records["at"][known] + place, at]), size)

    messages = rp.keyed(docs).mapInArrow(send, rp.MESSAGE)
    return rp.answer_buckets(messages, SYMBOL, answer, rp.SPANS)


def remove_repeats(docs: DataFrame, size: int = WINDOW, single_blanks: bool = False, prefix: str = "") -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text, whose names ``prefix`` precedes.

    Every word is removed that a window of ``size`` words covers whose sequence also starts
    earlier: in a document with a smaller doc_id, or before it in the same one.  ``kept_text``
    has the other words with the white space that follows them, or with single blanks.

    A null or empty text has no words and stays as it is.  A null doc_id comes before all
    others; rows that share a doc_id count as one document if their texts are equal, and
    else come in a fixed order.  An empty table gives an empty one.  New columns replace those of
    their names.
    """
    found = rp.with_spans(docs, repeated_spans(docs, size))
    text_at, spans_at = found.columns.index("text"), found.columns.index("__spans")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        total, removed, kept = [], [], []
        for value, spans in zip(batch.column(text_at), batch.column(spans_at), strict=True):
            text = value.as_py()
            raw = (text or "").encode()
            words = raw.split()
            gone = rp.merged(spans.as_py())
            total.append(len(words))
            removed.append(sum(b - a for a, b in gone))
            if single_blanks:
                for a, b in reversed(gone):
                    del words[a:b]
                text = b" ".join(words).decode()
            elif gone:
                own = np.frombuffer(raw + bytes(tx.PADDING), np.uint8)
                starts = np.append(tx.find_words(own, np.array([0, len(raw)]), tx.WHITE_SPACE)[0], len(raw))
                edges = [0, *(int(starts[x]) for span in gone for x in span), len(raw)]
                text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            kept.append(text)
        return [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    fields = [StructField(prefix + n, kind) for n, kind in (("n_words", LongType()), ("n_removed", LongType()), ("kept_text", StringType()))]
    return tx.add_columns(found, fields, cut, docs.columns)
