"""Runs of repeated words against a comparison of every word with those behind it."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from bidforge.llm.periodic_runs import collapse_runs, run_digests


def plain_runs(words):
    """(start, period, length) of all runs, found by trying every period."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    runs.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, p, b - a) for (a, b), p in runs.items())


def plain_collapse(words, runs):
    dropped = {i for a, p, n in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a a a a a a b " * 5, "x " * 1_000, "é\x0bé é\x0cé é é", "a\x00a " * 9]
    for _ in range(60):
        words = rng.choices("abc", k=rng.randint(1, 60))
        loop = rng.choices("abcd", k=rng.randint(1, 9)) * rng.randint(3, 9)
        texts.append(" ".join(words + loop + rng.choices("ab", k=5)))
    return texts


def test_equals_a_plain_search(spark):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(3, "b b b b b b b"), (None, "c c c c c c"), (None, "c c c c c c"), (None, None)]
    got = collapse_runs(spark.createDataFrame([(i, t, "r", 1) for i, t in rows], "doc_id long, text string, RUNS string, period int")).collect()
    assert len(got) == len(rows)
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        expected.append((i, runs, plain_collapse([w.decode() for w in words], runs)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=repr) == sorted(expected, key=repr)


def test_a_loop_in_a_very_long_text(spark):
    rng = random.Random(3)
    loop = [f"l{i}" for i in range(70_000)]
    words = [f"w{rng.randrange(10**9)}" for _ in range(100_000)] + loop * 5 + ["end"] + ["so"] * 9
    row = run_digests(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 450_001, 9, 1, 9_000)
    lines = "100000,350000,70000\n450001,9,1\n"
    assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    kept = words[:170_000] + ["end", "so"]
    assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_digests_name_the_run_that_repeats_most(spark):
    texts = made_up_texts()
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        runs = plain_runs((text or "").encode().split())
        best = min(runs, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]), default=None)
        named = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period, got[i].exponent_milli) == (len(runs), *named)
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
