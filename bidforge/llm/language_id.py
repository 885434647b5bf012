"""Language identification with error-correcting output codes.

Each language has a codeword.  One binary classifier for each bit reads the byte
trigrams of a text; the language whose codeword loses least against the predicted
margins wins, so a few wrong bits do no harm.  Near ties are flagged as ambiguous.

The classifiers are fitted on a bounded sample for each language; prediction reads
every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, StringType, StructField

from bidforge.llm import text as tx

MAX_ROWS_PER_LANGUAGE = 1_200
N_FEATURES = 2_048
UNDETERMINED = "und"
#: Letters lower-cased; every other ASCII byte is a blank.
LETTERS = np.where(tx.PUNCTUATION | np.isin(np.arange(256), np.arange(48, 58)), 32, tx.LOWER).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` has a row of +1 and -1 for each language; ``weights`` a column for each bit."""

    languages: list[str]
    codes: np.ndarray
    mean: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index of the language, score, whether a second language comes close) of each row."""
        margins = (features - self.mean) @ self.weights[:-1] + self.weights[-1]
        loss = np.maximum(0, 1 - margins[:, None, :] * self.codes[None]).mean(axis=2)
        chance = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return best, chance[np.arange(len(best)), best], (chance > 0.25).sum(axis=1) > 1


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` classes: every split of few classes, else the best of random codes."""
    if n <= 5:
        return np.array([(1, *c) for c in product((1, -1), repeat=n - 1)][1:], np.float64).reshape(-1, n).T
    rng, bits = np.random.default_rng(9), int(10 * np.log2(n))
    drawn = [np.sign(rng.random((n, bits)) - 0.5) for _ in range(50)]
    return max(drawn, key=lambda c: -(c @ c.T - bits * np.eye(n)).max())


def trigram_features(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of unit length for each text: square roots of its hashed trigram counts."""
    t = LETTERS[text].astype(np.uint32)
    codes = (t[:-2] * np.uint32(0x9E3779B1) + t[1:-1] * np.uint32(0x85EBCA77) + t[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    blank = (t[:-2] == 32) & (t[1:-1] == 32)
    codes[blank] = 0
    out = np.zeros((len(bounds) - 1, N_FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        out[i] = np.bincount(codes[a : max(a, b - 2)], minlength=N_FEATURES)
    out[:, 0] = 0  # runs of blanks
    out = np.sqrt(out)
    return out / np.maximum(np.sqrt((out**2).sum(axis=1, keepdims=True)), 1e-9)


def has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def train_languages(docs: DataFrame, learn_from: Column | None = None, max_rows: int = MAX_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the classifiers to documents with a ``lang`` that the condition ``learn_from`` allows.

    About ``max_rows`` documents of each language are used, chosen by a hash of their
    id.  Null languages and null texts teach nothing.  Without any language, the
    model finds every text undetermined.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known if learn_from is None else known.where(learn_from)
    counts = known.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], min(1.0, max_rows / row["count"])).otherwise(share)
    # From 0 to 1, the same for the same id.
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) / F.lit(float(2**53))

    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [r for _, _, own, bounds in tx.text_slices(batch.column(2)) for r in trigram_features(own, bounds)]
        return [pa.array(rows, pa.list_(pa.float32()))]

    sample = (
        tx.add_columns(known.where(place < share).select("doc_id", "lang", "text"), [StructField("features", ArrayType(FloatType()))], features, ["doc_id", "lang"])
        .toArrow()
        .sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 1)), np.zeros(N_FEATURES), np.zeros((N_FEATURES + 1, 1)))
    x = sample["features"].combine_chunks().values.to_numpy().reshape(-1, N_FEATURES)
    own = np.searchsorted(languages, sample["lang"].to_pylist())
    codes = codewords(len(languages))
    # Every language counts the same in each classifier, whatever its number of rows.
    weight = np.sqrt(1 / np.bincount(own)[own])[:, None]
    mean = x.mean(axis=0)
    a = np.hstack([x - mean, np.ones((len(x), 1), np.float32)]) * weight
    fitted = np.linalg.solve(a.T @ a + 1e-3 * np.eye(N_FEATURES + 1), a.T @ (codes[own] * weight))
    return LanguageModel(languages, codes, mean, fitted)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with lang_pred, score and ambiguous for each whole ``text``.

    A null text, or one without a letter, is ``und`` with score 0.  Repeated rows get
    equal results; an empty table stays empty.
    """
    place = docs.columns.index("text")
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        found, scores, unsure = [], [], []
        for first, end, own, bounds in tx.text_slices(batch.column(place)):
            ascii_letters = np.concatenate([[0], np.cumsum((LETTERS[own] != 32) & (own < 128) & (own > 0))])
            lettered = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
            for i in np.flatnonzero(~lettered):
                lettered[i] = has_letter(own[bounds[i] : bounds[i + 1]].tobytes())
            if model.languages:
                best, score, close = model.predict(trigram_features(own, bounds))
            else:
                best, score, close = np.zeros(end - first, np.int64), np.zeros(end - first), np.zeros(end - first, bool)
            found.append(np.where(lettered, best, len(model.languages)))
            scores.append(np.where(lettered & bool(model.languages), score, 0.0))
            unsure.append(close & lettered)
        join = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)])
        return [pa.array(names[join(found, np.int64)], pa.string()), pa.array(join(scores, np.float64)), pa.array(join(unsure, bool))]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return tx.add_columns(docs, fields, predict, keep)
