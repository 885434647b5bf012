"""The audit of sources against a statement of it in SQL, on made-up documents."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa

from bidforge.llm.source_audit import SOURCE_AUDIT_SQL, audit_sources

COLUMNS = "lang string, source string, text string"


def expected(rows):
    con = duckdb.connect()
    names = ("lang", "source", "text")
    con.register("documents", pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(names)}))
    return sorted(con.sql(SOURCE_AUDIT_SQL).fetchall())


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_the_sql_statement(spark):
    rng = random.Random(1)
    words = ["Oak", "oak", "élan", "İz", "x1y", "ash-tree", "fir", "a", "日本", "elm", "yew", "bay"]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "en", "de", None, ""]), rng.choice(["s1", "s1", "s1", "s2", "S2", None, "é", "z"])
        chosen = words[: 4 + len(source or "")] if rng.random() < 0.5 else words
        rows.append((lang, source, " ".join(rng.choices(chosen, k=rng.randint(0, 30))) if rng.random() < 0.95 else None))
    rows += [("en", "silent", None), ("en", "numbers", "1 2 3"), ("rare", "s1", "oak"), ("rare", "s2", None)] + rows[:50]
    assert found(audit_sources(spark.createDataFrame(rows, COLUMNS))) == expected(rows)


def test_one_source_may_hold_a_long_text_and_most_rows(spark):
    rows = [("en", "big", "tide rock " * 200_000)] + [("en", "big", f"tide wind{i % 3}") for i in range(200)] + [("en", f"s{i}", "tide rock") for i in range(40)]
    assert found(audit_sources(spark.createDataFrame(rows, COLUMNS))) == expected(rows)


def test_no_documents_and_other_columns(spark):
    assert audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [("en", s, "tide") for s in "ab" for _ in range(20)]
    named = spark.createDataFrame([(*r, 7, "x", 0.5) for r in rows], COLUMNS + ", n long, term string, value double")
    assert found(audit_sources(named)) == expected(rows)
