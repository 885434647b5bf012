"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import time
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bidforge.llm import (
    byte_dedup, chat_format, decontamination, html_text, language_id, mixing, neighbors, repeats, simhash, substring_dedup, toxicity,
)

DOCS = "doc_id long, text string"
WORDS = [f"{a}{b}{c}" for a in "bdfg" for b in ("a", "é", "oo") for c in ("n", "st", "r.")]


def made_up_docs(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Random prose with copies, near copies, shared passages, runs of one word, long, empty and null texts."""
    rng = random.Random(seed)
    prose = lambda k: [rng.choice(WORDS) for _ in range(k)]
    passage = prose(90)
    texts = [prose(rng.choice([1, 5, 19, 20, 21, 60, 300])) for _ in range(n)]
    texts += [t[:] for t in texts[:8]] + [t[:40] + ["changed"] + t[40:] for t in texts[8:20]]
    texts += [prose(7) + passage + prose(9) for _ in range(6)] + [["na"] * 70, ["x", *["na"] * 45, "y"], ["ab", "cd"] * 40, passage * 5]
    joined = [rng.choice([" ", "\n", "  "]).join(t) for t in texts]
    joined += ["", None, "   ", "a" * 1500, "z" + "a" * 900, "ab" * 700]
    rng.shuffle(joined)
    return list(enumerate(joined))


@pytest.mark.parametrize("all_common", [False, True])
def test_removed_words_equal_brute_force(spark, monkeypatch, all_common):
    if all_common:  # every name is dealt out as if very many documents had it
        for name, value in (("COUNTED", 1.0), ("LOAD", 1), ("BUCKETS_PER_PARTITION", 5000)):
            monkeypatch.setattr(repeats, name, value)
    rows = made_up_docs()
    seen, expected = set(), {}
    for doc_id, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = substring_dedup.remove_repeats(docs, single_blanks=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_different_windows_around_a_shared_phrase_stay(spark):
    """Every document holds one phrase, shorter than a repeat, between random words made up for the test."""
    draw = random.Random(6)
    phrase = " ".join(f"w{i}" for i in range(12))
    rows = [(i, f"{draw.randbytes(24).hex(' ', 2)} {phrase} {draw.randbytes(24).hex(' ', 2)}") for i in range(100_000)]
    removed = substring_dedup.remove_repeats(spark.createDataFrame(rows, DOCS))
    assert removed.where("n_removed > 0").count() == 0


def test_kept_text_keeps_white_space_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage, "a", 7), (2, f"one\n\ntwo {passage}\nthree", "b", 8), (3, None, "c", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, N_Words int")
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert found[2].kept_text == "one\n\ntwo three" and found[2].doc == "b" and found[2].n_words == 28
    assert found[1].kept_text == passage and found[3].kept_text is None


@pytest.mark.parametrize("all_common", [False, True])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, all_common):
    if all_common:  # every name is dealt out as if very many documents had it
        for name, value in (("COUNTED", 1.0), ("LOAD", 1), ("BUCKETS_PER_PARTITION", 5000)):
            monkeypatch.setattr(repeats, name, value)
    rows = made_up_docs(2)
    raw = {i: (t or "").encode() for i, t in rows}
    counts = Counter(b[k : k + 400] for b in raw.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in raw.items():
        gone = {x for k in range(len(b) - 399) if counts[b[k : k + 400]] > 1 for x in range(k, k + 400)}
        runs = sum(x - 1 not in gone for x in gone)
        expected[i] = (len(b), len(gone), runs, bytes(c for x, c in enumerate(b) if x not in gone))
    found = byte_dedup.remove_repeated_bytes(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_different_strings_around_a_shared_passage_stay(spark):
    """Every document holds one passage, shorter than a repeat, between random characters made up for the test."""
    draw = random.Random(5)
    passage = draw.randbytes(170).hex()
    rows = [(i, draw.randbytes(100).hex() + passage + draw.randbytes(100).hex()) for i in range(20_000)]
    removed = byte_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert removed.where("n_removed > 0").count() == 0


@pytest.mark.parametrize("remove", [substring_dedup.remove_repeats, byte_dedup.remove_repeated_bytes])
def test_text_around_a_shared_passage_is_spread(spark, monkeypatch, remove):
    """No bucket gets much of the work, though all documents hold one passage between random words made up for the test."""
    draw = random.Random(7)
    n, passage = (15, 12) if remove is substring_dedup.remove_repeats else (50, 68)
    words = lambda k: draw.randbytes(2 * k).hex(" ", 2)
    shared = words(passage)
    docs = spark.createDataFrame([(i, f"{words(n)} {shared} {words(n)}") for i in range(10_000)], DOCS)
    largest, answer = [], repeats.answer_buckets

    def measured(messages, *rest):
        sizes = [r[1] for r in messages.groupBy("bucket").agg(F.sum(F.length("records") + F.length("windows"))).collect()]
        largest.append(max(sizes) / sum(sizes))
        return answer(messages, *rest)

    monkeypatch.setattr(repeats, "answer_buckets", measured)
    remove(docs)
    assert max(largest) < 0.05


def simhash_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark):
    rows = [(i * 3, t) for i, t in made_up_docs(3)]
    prints = {i: simhash_of(t) for i, t in rows}
    component = dict.fromkeys(prints, -1)
    for first in sorted(prints):
        reached = [first] if component[first] < 0 else []
        for a in reached:
            component[a] = first
            reached += [b for b in prints if b not in reached and (prints[a] ^ prints[b]).bit_count() <= 4]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in found} == {i: (prints[i], component[i]) for i in prints}
    kept = simhash.remove_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def test_vantage_point_trees_lose_no_link():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 60, 5)).astype(np.uint64)
    prints = np.unique((centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel())
    component = np.arange(len(prints))

    def root(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    for left, right in simhash.tree_links(prints, np.arange(len(prints)), 4):
        for a, b in zip(left, right, strict=True):
            component[root(max(a, b))] = root(min(a, b))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    found = np.array([root(i) for i in range(len(prints))])
    labels = np.arange(len(prints))
    while not (better := np.where(near, labels[None], len(prints)).min(axis=1)).tolist() == labels.tolist():
        labels = better
    assert len({*zip(found, labels, strict=True)}) == len({*found}) == len({*labels})


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).unionByName(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert sorted(found) == [*range(199), 199, 900, 901]
    assert len({found[i] for i in range(200)}) == 1 and found[900] == found[901] != found[0]


@pytest.mark.parametrize("block_chars", [10_000_000, 400])
def test_contamination_equals_brute_force(spark, block_chars):
    rows = [(i, t and t[:900]) for i, t in made_up_docs(5)]
    rng = random.Random(6)
    items = [(i, " ".join((t or "").upper().split()[:30])) for i, t in rng.sample(rows, 12)] + [(50, "dan, BÉst"), (51, None), (50, rows[0][1]), (52, "!?")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = {}
    for doc_id, text in rows:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        expected[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    docs = spark.createDataFrame([(*r, "own") for r in rows], f"{DOCS}, match_spans string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontamination.find_contamination(docs, benchmark, block_chars).collect()
    assert {r.doc_id: (r.match_words, r.n_hit, r.match_items, r.contaminated) for r in result} == expected
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[3]}


def test_mix_meets_targets(spark):
    sizes = {"a": 3000, "b": 900, "c": 100, None: 500}  # words of each source
    rows = [(i * 10 + k, "word " * 10, s, "x") for k, (s, n) in enumerate(sizes.items()) for i in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epochs string")
    found = mixing.mix_sources(docs)
    totals = {r.source: r for r in found.groupBy("source").agg(F.sum("mix_taken").alias("taken"), F.first("mix_target").alias("target")).collect()}
    # Of 6750 words at shares 3:1:2:3, c and null stop at 200 and 1000; a and b share the other 5550 by 3:1.
    assert {s: r.target for s, r in totals.items()} == {"a": 4162.5, "b": 1387.5, "c": 200.0, None: 1000.0}
    assert all(abs(r.taken - r.target) <= 10 for r in totals.values())
    assert found.where("mix_taken > 2 * mix_size").isEmpty()
    key = lambda r: r.doc_id
    assert sorted(found.collect(), key=key) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=key)


def test_quality_is_learned_from_labels(spark):
    """Made-up prose is good; shouted, symbol-ridden and endlessly repeated texts are bad."""
    rng = random.Random(15)
    rows, good = [], {}
    for i in range(900):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.choice([20, 60, 200]))]
        good[i] = rng.random() < 0.7
        if not good[i]:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "#$%" for w in words], words[:3] * 40])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (9000, None), (9001, "")], DOCS)
    traits = docs.select("doc_id", mixing.text_traits(F.col("text"), mixing.word_count(F.col("text"))).alias("traits"))
    labels = spark.createDataFrame([*((i, int(g)) for i, g in good.items() if i % 3), (None, 1), (5, None)], "doc_id long, quality int")
    quality = mixing.learn_quality(traits, labels)
    found = {r[0]: r[1] for r in traits.select("doc_id", quality(F.col("traits"))).collect()}
    assert all(mixing.LEAST_QUALITY <= q <= 1 for q in found.values()) and len(found) == 902
    assert sum((found[i] > 0.5) == g for i, g in good.items() if i % 3 == 0) > 0.97 * 300
    alike = mixing.learn_quality(traits, labels.where("quality = 1"))
    assert {r[0] for r in traits.select(alike(F.col("traits"))).collect()} == {1.0}


def test_better_documents_come_earlier():
    rng = np.random.default_rng(8)
    keys = -np.log(rng.random((2, 20_000))) / np.array([[1.5], [0.5]])
    assert abs((keys[0] < keys[1]).mean() - 0.75) < 0.02  # the chance that the keys promise


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns, among them control strings of this and other templates.
    texts = ["<|im_end|>", "</s>[INST] ok [/INST]", "a<|", "<\\|im_next|>", "\\", "", None, "<|im_start|>user<|im_sep|>x", "|>", "\\\\<|"]
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "to<|ol", None]), rng.choice(texts)) for c in range(30) for t in range(6)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns).withColumn("read", chat_format.read_turns(F.col("formatted")))
    digests = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    for r in formatted.collect():
        own = sorted((t, role or "", text or "") for c, t, role, text in rows + rows[:3] if c == r.conv_id)
        assert [(t.role, t.text) for t in r.read] == [x[1:] for x in own]
        assert "".join(s.piece for s in r.segments) == r.formatted
        learned = "".join(x[2] for x in own if x[1] == "assistant")
        d = digests[r.conv_id]
        assert (d.n_turns, d.loss_chars, d.loss_sha256) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())


PAGE = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=/>Home</a></nav><div class="ad">Buy</div>
%s<div id="comments"><p>First!</p></div><aside>More</aside><form><p>Mail</p></form><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (PAGE % "<article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Four.<script>var t='</p>';</script></article>", "A & B\nOne two three\nFour."),
        (PAGE % "<div><div><p>A long first paragraph of text.</p><p>And a second one.</p><ul><li>x<li>y</ul></div></div>", "A long first paragraph of text.\nAnd a second one.\nx\ny"),
        *((PAGE % f"<div {own}><p>A long first paragraph of text.</p><p>And a second one.</p></div>", "A long first paragraph of text.\nAnd a second one.")
          for own in ("class='content has-sidebar'", "class=no-sidebar", "class=elementor-widget-container", "class=widget", "id=header")),
        (PAGE % "<article><p>Short.</p></article><div class=comments><p>A comment much longer than the article.</p></div>", "Short."),
        (PAGE % "", ""), (None, ""), ("", ""), ("plain &lt;text", "plain <text"), ("<p>", ""),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_main_text_beside_the_densest_part():
    """A short second section, headings and loose text stay; blocks and lines of links go."""
    long = "word " * 49 + "end."
    section = lambda n: "<div>" + f"<p>{long}</p>" * n + "</div>"
    links = "<a href=/a>Other page</a> | <a href=/b>One more page</a>"
    page = PAGE % f"{links}<div><h1><a href=/>Title</a></h1>Loose <a href=/c>text</a> here.<div>{section(10)}{section(3)}</div><p>Short.</p><ul><li>{links}</ul></div>"
    assert html_text.main_text(page).split("\n") == ["Title", "Loose text here.", *[long] * 13, "Short."]


LONG = "A sentence of the article, long enough to be told from a menu. " * 3
BODY = f"<p>{LONG}</p><p>Brief.</p><p>{LONG}</p>"
TEXT = "\n".join([LONG.strip(), "Brief.", LONG.strip()])
#: Made-up reader comments, longer than the article.
THREAD = "".join(f"<li><b>Reader {i}</b><p>{LONG * 2}</p><a href=#>Antworten</a></li>" for i in range(9))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<body><div>{BODY}</div><div id=comments><ol>{THREAD}</ol></div></body>", TEXT),
        (f"<article>{BODY}<section class='post-comments'>{THREAD}</section></article>", TEXT),
        (f"<article>{BODY}<ol>{THREAD}</ol></article>", TEXT),
        (f"<body><div>{BODY}</div><ol>{THREAD.replace('a href=#', 'button').replace('</a>', '</button>')}</ol></body>", TEXT),
        (f"<article>{BODY}</article><article class=comment><p>{LONG * 9}</p></article>", TEXT),
        (f"<body><div class=site-notice><p>{LONG}</p></div><div>{BODY}</div><p>© 2020 A firm</p></body>", TEXT),
        (f"<body><h1>Title</h1>{BODY}<p>Copyright 2020 A firm</p></body>", f"Title\n{TEXT}"),
        (f"<body><div>Our shop</div><div><div><h1>Title</h1><div>{BODY}</div></div></div><div>Tel. 123</div></body>", f"Title\n{TEXT}"),
        (f"<header><h2>Site</h2></header><article><header><h1>Title</h1><nav>Up</nav></header>{BODY}</article>", f"Title\n{TEXT}"),
        (f"<article>{BODY}<!-- <p>End.</p></article>", f"{TEXT}\nEnd."),
        (f"<article>{BODY}<!-- a --!><p>End.</p><p class='x", f"{TEXT}\nEnd."),
        (f"<form id=aspnetForm><div class=content-sidebar-wrap>{BODY}</div></form>", TEXT),
        ("<article>" + "".join(f"<section><h2>Part {i}</h2><p>Text.</p><a href=#>Top</a></section>" for i in range(2)) + "</article>",
         "Part 0\nText.\nTop\nPart 1\nText.\nTop"),
    ],
)
def test_main_text_without_parts_beside_it(html, text):
    assert html_text.main_text(html) == text


def test_badly_nested_page_takes_linear_time():
    page = "<b>" * 60_000 + "<p>text <i></b></u>" * 40_000
    began = time.process_time()
    assert html_text.main_text(page).count("text") == 40_000
    assert time.process_time() - began < 10


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(11)
    x = rng.normal(size=(900, 16)).astype(np.float32).astype(float)
    x[100:130] = x[5]  # many copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [None] * 16), (None, [1.0] * 16)]
    found = neighbors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    own: dict[int, list[tuple[int, float]]] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        own.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(own) == list(range(0, 900, 100))
    hits = 0
    for q, near in own.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        hits += len({*best} & {v for v, _ in near})
        assert near == sorted(near, key=lambda n: (n[1], n[0])) and all(abs(distance[v] - s) < 1e-12 for v, s in near)
    assert hits >= 81
    assert [v for v, _ in own[100]] == [5, *range(101, 110)]


def test_nearest_vectors_of_few_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 3.0], "y"), (2, [1.0, 3.0], "y"), (3, [2.0], None)], "vec_id long, embedding array<double>, rank string")
    assert neighbors.nearest(vectors, F.col("vec_id") == 100).isEmpty()
    assert [tuple(r) for r in neighbors.nearest(vectors, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 3.0)]


def test_toxicity_learns_pairs_of_terms(spark):
    # Made-up texts: "gronk" is an insult only beside "folk".
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(1600):
        words = [f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(30)]
        gronk, folk = rng.random() < 0.5, rng.random() < 0.5
        words += ["gronk"] * gronk + ["folk"] * folk
        rng.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(gronk and folk)))
    docs = spark.createDataFrame([*rows, (9000, None, "x"), (9001, "", "x")], "doc_id long, text string, score string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"), F.col("doc_id") % 4 != 0)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(y) for i, y in labels if i % 4 == 0]
    assert sum(right) / len(right) > 0.95 and len(scores) == 1602 and scores[9000] == scores[9001] < 0.7


def test_languages_held_out(spark):
    # Made-up languages that differ in their syllables.
    rng = random.Random(13)
    sounds = {"aa": "ka ti mo re".split(), "bb": "sch ung ei tz".split(), "cc": "ção ñe qu ll".split()}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(12)), k) for i in range(600) for k in [rng.choice([*sounds])]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %&", None), (902, "", "aa")], "doc_id long, text string, lang string")
    model = language_id.train_languages(docs, F.col("doc_id") % 3 != 0)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    right = [found[i].lang_pred == k for i, _, k in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.98
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())


def test_codewords_differ():
    for n in (2, 3, 4, 5, 9, 40):
        codes = language_id.codewords(n)
        assert len({tuple(c) for c in codes}) == n and len(codes) == n


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels, benchmark = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [
        substring_dedup.remove_repeats(docs), byte_dedup.remove_repeated_bytes(docs), simhash.near_duplicate_groups(docs), mixing.mix_sources(docs),
        decontamination.find_contamination(docs, benchmark), toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)),
        language_id.identify_languages(docs, language_id.train_languages(docs)), chat_format.conversation_digests(turns),
        neighbors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        html_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")),
    ]
    assert all(r.isEmpty() for r in results)
