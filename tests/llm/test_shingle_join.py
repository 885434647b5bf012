"""Similar documents against a comparison of all pairs of made-up texts."""

from __future__ import annotations

import random

import pytest

from bidforge.llm.shingle_join import similar_documents


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(rows):
    """(doc_id, n_shingles, component_id) of rows with distinct ids, by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 85 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {}
    for i, (doc, _) in enumerate(rows):
        first[label[i]] = min(doc, first.get(label[i], doc))
    return sorted((doc, len(sets[i]), first[label[i]]) for i, (doc, _) in enumerate(rows))


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3_000)]
    line = rng.choices(vocabulary, k=40)
    texts = [None, "", "  ", "one", "ONE", "one two three", "one two\tthree", "É a b c", "é a b c"]
    for _ in range(12):  # copies with one to eight words changed, around the threshold, some with a common line
        base = rng.choices(vocabulary, k=rng.choice([9, 30, 120, 400]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + line * rng.randint(0, 1)))
    base = rng.choices(vocabulary, k=150)
    for i in range(200):  # a large group whose members differ in a few words each
        copy = list(base)
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(150)] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    rows = [(5_000 - i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, n int")
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == components(rows)


def test_repeated_rows_missing_ids_and_long_texts(spark):
    rng = random.Random(5)
    long = [str(rng.randrange(10**6)) for _ in range(400_000)]
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "only here"), (2, None), (2, None), (7, " ".join(long)), (8, " ".join(long[:-9] + ["end"]))]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=repr) == sorted(
        [(1, 1), (1, 1), (None, 1), (None, None), (2, 2), (2, 2), (7, 7), (8, 7)], key=repr)


def test_no_documents_and_wrong_percentage(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    with pytest.raises(ValueError):
        similar_documents(empty, percent=50)
