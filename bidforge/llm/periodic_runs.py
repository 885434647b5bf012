"""Runs of words that repeat with a period, such as looped or stuttering text, found over tiles of every scale.

Periods are sought by octave: from a power of two up to the next.  For each octave a document
is laid out in overlapping tiles around borders that stand one power of two apart.  A run of
four periods spans several borders of its octave, and the words behind such a border recur one
period later.  Each tile is solved on its own: fingerprints tell for which distances the words
behind its border recur, and how far the match goes on to both sides (the values of the
Z-functions at the border, found by halving steps).

Long documents are solved one stretch of borders at a time, so a run can come in fragments.
These are shuffled by document and period and stitched where they overlap by a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from bidforge.llm import repeats as rp
from bidforge.llm import text as tx

MIN_WORDS = 6
MIN_PERIODS = 4
#: Words around whose borders tiles are solved at once.
STRETCH = 1 << 18
FRAGMENTS = "doc long, version int, period long, start long, end long"
RUNS = "array<struct<start: long, period: long, length: long>>"


def solve_octave(prefix: rp.Prefix, owner: np.ndarray, bounds: np.ndarray, octave: int, first: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, start, end) of what repeats around the borders in first:end, with periods of ``octave`` up to twice that.

    ``owner`` gives the document of each word, ``bounds`` the first word of each document.
    """
    none = (np.zeros(0, np.int64),) * 3
    last = len(owner) - 3 * octave  # a border needs two octaves of words behind it, one period away from their copy
    borders = np.arange(-(-first // octave) * octave, min(end, last + 1), octave)
    if not len(borders):
        return none
    starts = np.arange(borders[0], min(borders[-1] + 2 * octave, len(owner) - 2 * octave + 1))
    windows = np.zeros(len(borders) * octave + octave, np.uint64)
    windows[: len(starts)] = prefix.of(starts, starts + 2 * octave)
    own = windows.reshape(-1, octave)
    border, more = np.nonzero(own[1:] == own[:-1, :1])
    at, period = borders[border], octave + more
    inside = at + period + 2 * octave <= bounds[owner[at] + 1]
    at, period = at[inside], period[inside]
    if not len(at):
        return none
    # Borders in a row with one period belong to one fragment.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.ones(len(at), bool)
    new[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + octave) | (owner[at[1:]] != owner[at[:-1]])
    head = np.flatnonzero(new)
    start, period = at[head], period[head]
    stop = at[np.append(head[1:], len(at))[: len(head)] - 1] + 2 * octave
    low, high = bounds[owner[start]], bounds[owner[start] + 1] - period
    step = octave
    while step:
        back = np.maximum(start - step, low)
        same = prefix.of(back, start) == prefix.of(back + period, start + period)
        start = np.where(same, back, start)
        ahead = np.minimum(stop + step, high)
        same = prefix.of(stop, ahead) == prefix.of(stop + period, ahead + period)
        stop = np.where(same, ahead, stop)
        step //= 2
    return period, start, stop + period


def find_fragments(docs: DataFrame) -> DataFrame:
    """Fragments of runs in the ``keyed`` documents: word numbers start:end that repeat with ``period``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b, text, places in tx.text_slices(batch.column(2)):
                starts, ends, bounds = tx.find_words(text, places, tx.WHITE_SPACE)
                prefix = rp.Prefix(tx.hash_ranges(text, starts, ends))
                owner = np.repeat(np.arange(b - a), np.diff(bounds))
                longest, octave = int(np.diff(bounds).max(initial=0)), 1
                while MIN_PERIODS * octave <= longest:
                    stretch = max(STRETCH, octave)
                    for first in range(0, len(owner), stretch):
                        period, start, end = solve_octave(prefix, owner, bounds, octave, first, first + stretch)
                        row = owner[start]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc[a:b][row]), pa.array(version[a:b][row]), pa.array(period), pa.array(start - bounds[row]), pa.array(end - bounds[row])],
                            ["doc", "version", "period", "start", "end"],
                        )
                    octave *= 2

    return docs.mapInArrow(run, FRAGMENTS)


def stitch(fragments: DataFrame) -> DataFrame:
    """(doc, version, start, end, period) of every run, from fragments that may overlap or stand repeatedly.

    Two fragments of one period belong together if they share a whole period.  A stretch also
    repeats with multiples of its period, of which only the smallest counts.
    """
    of_period = Window.partitionBy("doc", "version", "period").orderBy("start", "end")
    before = F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") + F.col("period") <= before, 0).otherwise(1)
    numbered = fragments.withColumn("new", new).withColumn("run", F.sum("new").over(of_period))
    whole = numbered.groupBy("doc", "version", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    size = F.col("end") - F.col("start")
    whole = whole.where((size >= MIN_WORDS) & (size >= MIN_PERIODS * F.col("period")))
    return whole.groupBy("doc", "version", "start", "end").agg(F.min("period").alias("period"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the list ``runs`` (start, period, length) of each text and ``collapsed``, its words without the repetitions.

    Words are parted by ASCII white space and numbered from 0.  A run is a stretch of words whose
    smallest period fits at least four times into it, of six words or more, and which no neighbouring
    word extends.  Runs are in order of start and period.  ``collapsed`` leaves out the words that
    any run holds behind its first period, and has one blank between words.

    Null and empty texts have no runs, and an empty ``collapsed``.  Repeated rows each get the same
    result; texts that share a doc_id, or lack one, are told apart.  Columns named ``runs`` or
    ``collapsed`` are replaced.
    """
    docs = docs.select(*(c for c in docs.columns if c.lower() not in ("runs", "collapsed")))
    keys = ["__doc", "__version"]
    run = F.struct("start", "period", (F.col("end") - F.col("start")).alias("length"))
    listed = stitch(find_fragments(rp.keyed(docs))).groupBy(F.col("doc").alias("__doc"), F.col("version").alias("__version")).agg(
        F.array_sort(F.collect_list(run)).alias("runs"))
    own = docs.withColumns({"__doc": F.coalesce("doc_id", F.lit(-(2**63))), "__version": F.hash("text")})
    found = own.join(listed.hint("shuffle_hash"), keys, "left").select(*docs.columns, F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    places = [found.columns.index("text"), found.columns.index("runs")]

    def collapse(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text, runs in zip(batch.column(places[0]), batch.column(places[1]), strict=True):
            words = (text.as_py() or "").encode().split()
            if len(runs):
                kept = np.ones(len(words), bool)
                for start, length, period in ((r["start"], r["length"], r["period"]) for r in runs.as_py()):
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            out.append(b" ".join(words))
        return [pa.array(out, pa.binary()).cast(pa.string())]

    return tx.add_columns(found, [StructField("collapsed", StringType())], collapse)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length / period, rounded
    down) are null without a run.  Of runs that repeat equally often, the first counts.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    # Compared by products, which are exact where quotients are not.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.call_function("div", 1000 * F.col("most.length"), F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
