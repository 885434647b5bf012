"""How far the sources of each language differ in their choice of terms, by single-pass in-memory indexing.

Each task builds postings of the documents it reads in memory: for every term, the groups
(language and source) that use it, in how many documents and how often.  Once a block is
full it leaves as a run in the order of its terms.  The runs meet in shards by language and
term, where Spark's sort merges them, and the merged postings give exact frequencies.

Pairs of sources are compared without pairing their whole vocabularies.  Two sources that
used no term at all would differ by the same amount at each; every term that one of them
uses corrects that sum, and every term that both use corrects it once more.  Tasks stream
over the postings and pass on sums for each pair of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidforge.llm import text as tx
from bidforge.llm.repeats import expand
from bidforge.plans.workspace import materialize, work_dir

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
#: A block of postings is full at this many entries, or this many bytes of terms.
BLOCK_ENTRIES = 1 << 20
BLOCK_BYTES = 32 << 20
#: Pairs of postings that a task compares at once.
PAIRS_AT_ONCE = 1 << 21
RUN_ROWS = 1 << 14
#: True for the ASCII bytes that are no letters.
NOT_A_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
POSTING = np.dtype([("term", "u8"), ("group", "i8"), ("docs", "i8"), ("n", "i8")])
RUN = "lang string, source string, term string, docs long, n long"


def merge_postings(postings: np.ndarray) -> np.ndarray:
    """Postings of one term and group as one."""
    postings = postings[np.lexsort((postings["group"], postings["term"]))]
    new = np.ones(len(postings), bool)
    new[1:] = (postings["term"][1:] != postings["term"][:-1]) | (postings["group"][1:] != postings["group"][:-1])
    first = np.flatnonzero(new)
    out = postings[first]
    if len(first):
        out["docs"], out["n"] = (np.add.reduceat(postings[c], first) for c in ("docs", "n"))
    return out


class Block:
    """Postings held in memory, with the text of their terms and the names of their groups."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.clear()

    def clear(self) -> None:
        self.terms: dict[int, bytes] = {}
        self.postings: list[np.ndarray] = []
        self.entries = self.term_bytes = 0

    def add(self, text: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> None:
        """Index a slice of texts, of which row i is of group ``groups[i]``."""
        text = tx.LOWER[text]
        starts, ends, first = tx.find_words(text, bounds, NOT_A_LETTER)
        if not len(starts):
            return
        names = tx.hash_ranges(text, starts, ends)
        own, at = np.unique(names, return_index=True)
        raw = text.tobytes()
        for name, a, b in zip(own.tolist(), starts[at].tolist(), ends[at].tolist(), strict=True):
            if name not in self.terms:
                self.terms[name] = raw[a:b]
                self.term_bytes += b - a
        found = np.zeros(len(names), POSTING)
        found["term"], found["n"] = names, 1
        found["group"] = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        found = merge_postings(found)  # one for each document and term
        found["group"], found["docs"] = groups[found["group"]], 1
        self.postings.append(merge_postings(found))
        self.entries += len(self.postings[-1])

    def full(self) -> bool:
        return self.entries >= BLOCK_ENTRIES or self.term_bytes >= BLOCK_BYTES

    def spill(self) -> Iterator[pa.RecordBatch]:
        """The postings as a run in the order of their terms; the block is empty afterwards."""
        postings = merge_postings(np.concatenate([*self.postings, np.zeros(0, POSTING)]))
        names = np.array(list(self.terms), np.uint64)
        texts = list(self.terms.values())
        rank = np.empty(len(names), np.int64)
        in_order = sorted(range(len(texts)), key=texts.__getitem__)
        rank[in_order] = np.arange(len(texts))
        by_name = np.argsort(names)
        place = by_name[np.searchsorted(names, postings["term"], sorter=by_name)]
        order = np.argsort(rank[place], kind="stable")
        postings, place = postings[order], place[order]
        langs, sources = (pa.array([g[i] for g in self.groups], pa.string()) for i in (0, 1))
        for a in range(0, len(postings), RUN_ROWS):
            part = postings[a : a + RUN_ROWS]
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(part["group"])), sources.take(pa.array(part["group"])),
                    pa.array([texts[i] for i in place[a : a + RUN_ROWS].tolist()], pa.binary()).cast(pa.string()),
                    pa.array(part["docs"]), pa.array(part["n"]),
                ],
                ["lang", "source", "term", "docs", "n"],
            )
        self.clear()


def index_terms(docs: DataFrame) -> DataFrame:
    """Runs of postings (lang, source, term, docs, n) of ``docs`` (lang, source, text without nulls)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            keys = [pc.dictionary_encode(batch.column(i)) for i in (0, 1)]
            codes = [k.indices.to_numpy().astype(np.int64) for k in keys]
            both, of_row = np.unique(codes[0] * (len(keys[1].dictionary) + 1) + codes[1], return_inverse=True)
            known = [
                block.groups.setdefault((keys[0].dictionary[c // (len(keys[1].dictionary) + 1)].as_py(), keys[1].dictionary[c % (len(keys[1].dictionary) + 1)].as_py()), len(block.groups))
                for c in both.tolist()
            ]
            groups = np.array(known, np.int64)[of_row]
            for a, b, text, bounds in tx.text_slices(batch.column(2)):
                block.add(text, bounds, groups[a:b])
                if block.full():
                    yield from block.spill()
        yield from block.spill()

    return docs.select("lang", "source", "text").mapInArrow(run, RUN)


def count_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, term, source, n, lang_n): occurrences of each term kept, in the sources that use it and in the whole language.

    A language keeps the terms that at least ``min_docs`` of its documents hold.
    """
    merged = index_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    of_term = Window.partitionBy("lang", "term")
    return merged.withColumns({"lang_docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term)}).where(F.col("lang_docs") >= min_docs).select(
        "lang", "term", "source", "n", "lang_n"
    )


def _share(n: Column, total: str, terms: str) -> Column:
    """One more than the smoothed share of ``n`` in ``total``, in whole billionths."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", above, (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(38,0)")) + 1


def common_corrections(postings: DataFrame) -> DataFrame:
    """(lang, a, b, value): what the terms used by both of two sources add to the sum over those used by one of them.

    ``postings`` has one row per lang and term with a list ``held`` of (at, p, base): the number of
    the source, its share of the term, and its share of a term that it does not use.  ``a`` < ``b``.
    """

    def sums(lang: np.ndarray, at: np.ndarray, p: np.ndarray, base: np.ndarray, left: np.ndarray, right: np.ndarray, names: pa.Array) -> pa.RecordBatch:
        value = np.abs(p[left] - p[right]) - np.abs(p[left] - base[right]) - np.abs(base[left] - p[right]) + np.abs(base[left] - base[right])
        a, b = np.minimum(at[left], at[right]), np.maximum(at[left], at[right])
        order = np.lexsort((b, a, lang[left]))
        lang, a, b = lang[left][order], a[order], b[order]
        new = np.ones(len(a), bool)
        new[1:] = (lang[1:] != lang[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        first = np.flatnonzero(new)
        total = np.add.reduceat(value[order], first)
        return pa.RecordBatch.from_arrays([names.take(pa.array(lang[first])), pa.array(a[first]), pa.array(b[first]), pa.array(total)], ["lang", "a", "b", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pc.dictionary_encode(batch.column(0))
            sizes = pc.list_value_length(batch.column(1)).to_numpy()
            held = batch.column(1).flatten()
            at, p, base = (held.field(i).to_numpy() for i in range(3))
            lang = np.repeat(names.indices.to_numpy(), sizes)
            _, place = expand(sizes)
            partners = np.repeat(sizes, sizes) - 1 - place  # those behind each posting in its term's list
            ends = np.cumsum(partners)
            first = 0
            while first < len(partners):
                end = max(first + 1, int(np.searchsorted(ends, ends[first] - partners[first] + PAIRS_AT_ONCE, "right")))
                owner, step = expand(partners[first:end])
                if len(owner):
                    yield sums(lang, at, p, base, first + owner, first + owner + 1 + step, names.dictionary)
                first = end

    return postings.select("lang", "held").mapInArrow(run, "lang string, a long, b long, value long")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's choice of terms differs from the others of its language.

    A share is one more than (count + 5) / (total + 5 * terms) in whole billionths, over the
    terms that the language keeps.  Part ``pair`` holds, for every other source of the language,
    the differences of the shares of all terms summed up.  Part ``term`` holds the ``top_terms``
    terms that the source uses more than its language does.  Largest values rank first, equal
    ones by name.

    Null texts are empty, and null languages and sources are named ''.  Sources without terms
    count like others; where a language keeps no term, all its pairs have value 0.  An empty
    table gives an empty result.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folder = work_dir(docs.sparkSession, "audit_sources")
    kept = materialize(count_terms(filled, min_docs), f"{folder}/counts")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (
        filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"]).withColumn("at", numbered.cast("long"))
        .withColumn("base", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(0))
    )
    groups = materialize(groups, f"{folder}/groups")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms"))

    more = F.col("p") - _share(F.col("lang_n"), "lang_total", "terms")
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")

    both = common_corrections(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("at", "p", "base")).alias("held")))
    a, b = (groups.select("lang", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "at", "base"))) for side in "ab")
    apart = F.abs(F.col("base_a") - F.col("base_b"))
    # Few distinct shares stand for all terms of a source, for most terms are rare.
    levels = shares.groupBy("lang", F.col("at").alias("at_a"), F.col("base").alias("base_a"), "p").agg(F.count("*").alias("n"))
    one = levels.join(b, "lang").where("at_a <> at_b").select(
        "lang", F.least("at_a", "at_b").alias("a"), F.greatest("at_a", "at_b").alias("b"), (F.col("n") * (F.abs(F.col("p") - F.col("base_b")) - apart)).alias("value")
    )
    corrections = one.unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = a.join(b, "lang").where("at_a <> at_b").join(groups.select("lang", "terms").distinct(), "lang").withColumns(
        {"a": F.least("at_a", "at_b"), "b": F.greatest("at_a", "at_b")}
    ).join(corrections, ["lang", "a", "b"], "left")
    summed = (F.col("terms") * apart + F.coalesce("value", F.lit(0))).cast("long")
    pairs = pairs.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), summed.alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).unionByName(pairs.withColumn("rank", rank))


#: The audit of the view ``documents``, stated over all pairs of sources and all terms at once.
SOURCE_AUDIT_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
words AS (SELECT doc, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT s.lang, s.source, k.term, k.n AS lang_n, count(w.term) AS n
  FROM sources s JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
  GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) + 5 * count(*) AS below, sum(lang_n) + 5 * count(*) AS lang_below FROM counts GROUP BY ALL),
shares AS (
  SELECT c.lang, source, term, n, CAST(1 + 1000000000 * (CAST(n AS HUGEINT) + 5) // below AS BIGINT) AS p,
         CAST(1 + 1000000000 * (CAST(lang_n AS HUGEINT) + 5) // lang_below AS BIGINT) AS q
  FROM counts c JOIN totals t USING (lang, source)),
found AS (
  SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q
  UNION ALL
  SELECT a.lang, a.source, 'pair', b.source, CAST(coalesce(sum(abs(x.p - y.p)), 0) AS BIGINT)
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY a.lang, a.source, b.source),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""
