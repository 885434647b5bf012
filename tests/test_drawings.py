"""Drawing jobs against a plain-Python reading of the same result files."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from bidforge.operators import drawings as D
from bidforge.plans import jobs
from rows import _norm

TITLE = re.compile(r"^(Page[^/]*)/TitleBlock\.json$")
CANVAS = re.compile(r"^(Page[^/]*)/(Sheet[^/]*)/(Canvas[^/]*)/External_Dimensions\.json$")
MEASURE = re.compile(r"^(Page[^/]*)/(Sheet[^/]*)/(Canvas[^/]*)/(Sectional[^/]*)/Measure\.json$")


def _dig(doc, *keys):
    for k in keys:
        if isinstance(k, int):
            if not isinstance(doc, list) or k >= len(doc):
                return None
        elif not isinstance(doc, dict):
            return None
        doc = doc[k] if isinstance(k, int) else doc.get(k)
    return doc


def _exact(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def _num(v):
    d = _exact(v)
    return None if d is None else float(d)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def python_rows(path: str) -> list[tuple]:
    files = pq.read_table(path).to_pylist()
    pages, canvases, measures = {}, {}, []
    for f in files:
        m = re.match(r"^(.*\.pdf-Results)/(.*)$", f["file_path"])
        if not m:
            continue
        result_dir, rel = m.groups()
        name = re.search(r"([^/]*)\.pdf-Results$", result_dir).group(1)
        try:
            doc = json.loads(f["content"], parse_float=Decimal)
        except ValueError:
            continue
        if t := TITLE.match(rel):
            pages[(result_dir, t.group(1))] = (name, [_text(_dig(doc, "material", "material_category", i)) for i in range(3)])
        elif c := CANVAS.match(rel):
            sides = [_num(_dig(doc, "enclosing_cuboid", s)) for s in ("depth", "height", "width")]
            vol = None if None in sides else sides[0] * sides[1] * sides[2]
            canvases[(result_dir, *c.groups())] = (name, vol)
        elif (x := MEASURE.match(rel)) and isinstance(doc, list):
            for i, item in enumerate(doc):
                lo, up = (_dig(item, "label", "size_tolerance", k) for k in ("deviation_lower", "deviation_upper"))
                tol = None if _exact(lo) is None or _exact(up) is None else float(_exact(up) - _exact(lo))
                measures.append((name, result_dir, *x.groups(), i, _num(_dig(item, "label", "size", "nominal_size")),
                                 _num(lo), _num(up), tol))
    out = []
    none3 = [None, None, None]
    for (rd, page), (name, levels) in pages.items():
        out.append((name, rd, "page", page, None, None, None, None, *levels, None, None, None, None, None))
    for (rd, page, sheet, canvas), (name, vol) in canvases.items():
        levels = pages.get((rd, page), (None, none3))[1]
        out.append((name, rd, "canvas", page, sheet, canvas, None, None, *levels, vol, None, None, None, None))
    for name, rd, page, sheet, canvas, sect, i, nom, lo, up, tol in measures:
        levels = pages.get((rd, page), (None, none3))[1]
        vol = canvases.get((rd, page, sheet, canvas), (None, None))[1]
        out.append((name, rd, "measure", page, sheet, canvas, sect, i, *levels, vol, nom, lo, up, tol))
    return out


def _bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_drawing_rows_match_plain_reading(spark, request, which):
    root = request.getfixturevalue(which)
    got = _bag(jobs.drawing_rows(spark, root).collect())
    want = _bag(python_rows(f"{root}/drawing_files.parquet"))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_drawing_summary_from_rows(spark, request, which):
    root = request.getfixturevalue(which)
    rows = python_rows(f"{root}/drawing_files.parquet")
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r[0], []).append(r)
    want = []
    for name, rs in by_name.items():
        tol = [r[15] for r in rs if r[15] is not None]
        want.append((
            name, len({(r[1], r[3]) for r in rs if r[2] == "page"}),
            *[sorted({r[8 + i] for r in rs if r[8 + i] is not None}) for i in range(3)],
            sorted({r[11] for r in rs if r[11] is not None}),
            sum(r[12] is not None for r in rs), (sum(tol) / len(tol)) if tol else None, len(rs),
            sum(t >= 0.1 for t in tol), sum(0.01 <= t < 0.1 for t in tol), sum(t < 0.01 for t in tol),
        ))
    got = _bag(jobs.drawing_summary(spark, root).collect())
    assert got == _bag(want)


def test_drawing_summary_worked_case(spark):
    """One page, a 2x3x4 canvas and tolerances 0.1, 0.01, 0.004 (made-up drawing files)."""
    base = "/drawings/b1/AB-1.pdf-Results/Page1"
    measure = [{"label": {"size": {"nominal_size": n}, "size_tolerance": {"deviation_lower": lo, "deviation_upper": up}}}
               for n, lo, up in [(10, "-0.05", "0.05"), ("12.5", -0.005, 0.005), (3, "", None), (4, "0", "0.004")]]
    files = spark.createDataFrame([
        (f"{base}/TitleBlock.json", json.dumps({"material": {"material_category": ["metal", "steel", "1.4301"]}})),
        (f"{base}/Sheet1/Canvas1/External_Dimensions.json", json.dumps({"enclosing_cuboid": {"depth": 2, "height": "3", "width": 4}})),
        (f"{base}/Sheet1/Canvas1/Sectional1/Measure.json", json.dumps(measure)),
        (f"{base}/Sheet1/Canvas1/Sectional2/Measure.json", "[{\"label\": "),
    ], "file_path string, content string")
    s = D.drawing_summary(D.drawing_rows(files)).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.num_pages, r.n_rows, r.num_nominal_sizes) == (1, 6, 4)
    assert r.volumes_set == [24.0] and r.level_3_set == ["1.4301"]
    assert math.isclose(r.mean_tolerance, (0.1 + 0.01 + 0.004) / 3)
    assert (r.tolerance_01, r.tolerance_001, r.tolerance_0001) == (1, 1, 1)
    bad = D.quarantined_files(files).collect()
    assert [b.file_path.endswith("Sectional2/Measure.json") for b in bad] == [True]


def _volume_label(v: float) -> str:
    edges = [0] + [2 ** i for i in range(25)]
    if v < edges[0]:
        return "<0"
    for lo, hi in zip(edges, edges[1:]):
        if v < hi:
            return f"[{lo}-{hi})"
    return f">={edges[-1]}"


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_part_features_and_price_training_set(spark, request, which):
    from bidforge.plans.reference_sql import ITEM_PRICE_SUMMARY, PART_TABLE
    from rows import duck

    root = request.getfixturevalue(which)
    con = duck(root)
    parts = con.sql(f"SELECT post_id, name FROM ({PART_TABLE})").fetchall()
    means = {name: mean for name, mean in con.sql(f"SELECT item_name, rate_mean FROM ({ITEM_PRICE_SUMMARY})").fetchall()}
    volumes: dict[str, set] = {}
    for r in python_rows(f"{root}/drawing_files.parquet"):
        volumes.setdefault(r[0], set())
        if r[11] is not None:
            volumes[r[0]].add(r[11])
    want_features, want_training = {}, set()
    for post_id, name in parts:
        matched = [d for d in volumes if name and d.startswith(name)]
        top = max((max(volumes[d]) for d in matched if volumes[d]), default=0.0)
        want_features[post_id] = (len(matched), 1 if matched else 0, _norm(top), _volume_label(top))
        if means.get(name) is not None and matched and top > 0:
            want_training.add((post_id, name, _norm(means[name]), len(matched), _norm(top), _volume_label(top)))
    got = {r.post_id: (r.num_werk_results, r.found_werk, _norm(r.max_enclosing_cuboid_volume), r.max_enclosing_cuboid_volume_bucketed)
           for r in jobs.part_drawing_features(spark, root).collect()}
    assert got == want_features
    training = {tuple(_norm(v) for v in r) for r in jobs.price_training_set(spark, root).collect()}
    assert training == want_training
