"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a vector for each term; the
product of two vectors is the weight of meeting both terms in one text, such as an
insult and the mention of a group, which no sum of single weights expresses.

Terms are lower-cased words and their first 4 to 6 bytes, so inflected forms of a
word share evidence.  The model is fitted on a bounded sample of labelled texts;
scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from bidforge.llm import text as tx

MAX_TRAINING_ROWS = 10_000
N_TERMS = 1_024
LEAST_TERMS = 8
N_FACTORS = 8
STEM_BYTES = (4, 5, 6)
#: Least number of steps of the fit; a large sample is read 12 times.
STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """``terms``: sorted hashes; ``weights`` and ``factors`` have a row for each of them."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability for each row, given pairs of a row and a term index, each pair once."""
        total = self.bias + np.bincount(rows, self.weights[terms], n_rows)
        for v in self.factors.T:
            total += (np.bincount(rows, v[terms], n_rows) ** 2 - np.bincount(rows, v[terms] ** 2, n_rows)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def text_terms(text: np.ndarray, bounds: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and a term's hash, each pair once; with ``known`` (sorted), the index in it, of those terms alone."""
    text = tx.LOWER[text]
    starts, ends, first = tx.find_words(text, bounds, tx.PUNCTUATION)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    found = []
    for size in (None, *STEM_BYTES):
        longer = slice(None) if size is None else ends - starts > size
        at = starts[longer]
        # A stem's hash differs from that of the word of the same bytes.
        terms = ((tx.hash_ranges(text, at, ends[longer] if size is None else at + size) >> np.uint64(32)) ^ np.uint64(size or 0)).astype(np.uint32)
        own = rows[longer]
        if known is not None:
            likely = np.zeros(1 << 16, bool)
            likely[known >> np.uint32(16)] = True
            kept = likely[terms >> np.uint32(16)]
            terms, own = terms[kept], own[kept]
            index = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            kept = known[index] == terms
            terms, own = index[kept], own[kept]
        found.append((own, terms))
    own, terms = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((terms, own))
    own, terms = own[order], terms[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (terms[1:] != terms[:-1])
    return own[new], terms[new]


def fit_machine(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Choose the terms that tell the labels apart best and fit the machine to them with Adam."""
    n, positive = len(labels), labels.sum()
    if not 0 < positive < n:
        return ToxicityModel(np.zeros(1, np.uint32), 12.0 * (float(positive > 0) - 0.5), np.zeros(1), np.zeros((1, N_FACTORS)))
    names, index = np.unique(terms, return_inverse=True)
    seen, hit = np.bincount(index), np.bincount(index, labels[rows])
    rate = positive / n
    spread = (hit - seen * rate) ** 2 / (seen * rate * (1 - rate) * (1 - seen / (n + 1)))
    # Chi-squared values up to this turn up by chance among so many terms.
    telling = min(N_TERMS, max(LEAST_TERMS, int((spread > 2 * np.log(len(names) + 1)).sum())))
    chosen = np.sort(np.argsort(-spread, kind="stable")[:telling])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[index] >= 0
    x = np.zeros((n, len(chosen)), np.uint8)
    x[rows[kept], place[index[kept]]] = 1

    rng = np.random.default_rng(seed)
    params = [np.array([np.log(positive / (n - positive))]), np.zeros(len(chosen)), rng.normal(0, 0.02, (len(chosen), N_FACTORS))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    n_parts = max(1, n // 256)
    for _ in range(max(12, STEPS // n_parts)):
        for part in np.array_split(rng.permutation(n), n_parts):
            b, w, v = params
            own = x[part].astype(np.float64)
            sums = own @ v
            total = b[0] + own @ w + ((sums**2).sum(1) - own @ (v**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[part]) / len(part)
            grads = [error.sum(keepdims=True), own.T @ error + 1e-5 * w, own.T @ (error[:, None] * sums) - v * (own.T @ error)[:, None] + 1e-4 * v]
            step += 1
            for p, g, m, s in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(names[chosen], float(params[0][0]), params[1], params[2])


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to the labelled documents that the condition ``learn_from`` (on doc_id) allows.

    At most ``max_rows`` labelled ids are used, chosen by a hash of the id.  Rows
    without an id or label teach nothing; an id labelled twice is toxic if either
    label says so.  Without both labels, every text gets a score near the one seen (0 if none).
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known if learn_from is None else known.where(learn_from)
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def terms(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for first, end, own, bounds in tx.text_slices(batch.column(1)):
            rows, found = text_terms(own, bounds)
            out += np.split(found.view(np.int32), np.searchsorted(rows, np.arange(1, end - first)))
        return [pa.array(out, pa.list_(pa.int32()))]

    sample = tx.add_columns(texts, [StructField("terms", ArrayType(IntegerType()))], terms, ["doc_id", "toxic"]).toArrow().sort_by("doc_id")
    found = sample["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(sample)), np.diff(found.offsets.to_numpy()))
    return fit_machine(rows, found.values.to_numpy().view(np.uint32), sample["toxic"].to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, name: str = "toxicity") -> DataFrame:
    """``docs`` (or its columns ``keep``) with the score of each whole ``text``, from 0 to 1.

    Null and empty texts get the score of a text without known terms.  Repeated rows
    get equal scores; an empty table stays empty.
    """
    place = docs.columns.index("text")

    def scores(batch: pa.RecordBatch) -> list[pa.Array]:
        out = [model.score(*text_terms(own, bounds, model.terms), end - first) for first, end, own, bounds in tx.text_slices(batch.column(place))]
        return [pa.array(np.concatenate([*out, np.zeros(0)]))]

    return tx.add_columns(docs, [StructField(name, DoubleType())], scores, keep)
