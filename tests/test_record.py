"""Strength of manufacturers by whom they beat, on made-up quotes."""

from __future__ import annotations

import math
import random

from bidforge.operators.record import manufacturer_strength

QUOTES = "winning_manufacturers array<bigint>, competing_manufacturers array<bigint>"


def test_one_result(spark):
    quotes = spark.createDataFrame([([1], [1, 2, 1]), ([], [1, 3]), ([4], [4])], QUOTES)
    got = {r[0]: (r[1], r[2], round(r[3], 2)) for r in manufacturer_strength(quotes).collect()}
    assert got == {1: (1, 0, 1.70), 2: (0, 1, 0.59)}
    assert manufacturer_strength(quotes.limit(0)).isEmpty()


def test_strengths_balance_wins_and_chances(spark):
    """At the best solution, each manufacturer's wins equal the sum of its chances to win."""
    rng = random.Random(7)
    rows = []
    for _ in range(150):
        bidders = rng.sample(range(1, 13), rng.randint(2, 6))
        rows.append((sorted(bidders)[: rng.choice([1, 1, 2])] if rng.random() < 0.7 else bidders[:1], bidders))
    found = {r["post_id_manuf"]: r for r in manufacturer_strength(spark.createDataFrame(rows, QUOTES)).collect()}
    strength = {m: r["strength"] for m, r in found.items()}
    chances = {m: 2 * s / (s + 1) for m, s in strength.items()}
    wins = dict.fromkeys(strength, 1)
    for winners, bidders in rows:
        for w in winners:
            for other in set(bidders) - set(winners):
                wins[w] += 1
                chances[w] += strength[w] / (strength[w] + strength[other])
                chances[other] += strength[other] / (strength[w] + strength[other])
    for m, r in found.items():
        assert wins[m] == r["num_wins"] + 1
        assert math.isclose(wins[m], chances[m], rel_tol=0.003)
