"""Imports of price exports and drawing trees from small made-up files."""

from __future__ import annotations

import pandas as pd

from bidforge.plans import imports
from bidforge.sources import drawings


def test_price_columns_go_by_header(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("Currency,Other,Quantity,Memo,Rate\nEUR,x,2,BRK-1,3.5\n")
    assert [tuple(r) for r in imports.import_price_file(spark, str(tmp_path / "prices.csv")).collect()] == [("BRK-1", 3.5, 2.0, "EUR")]


def test_drawing_files_are_found_at_any_depth(spark, tmp_path):
    page = tmp_path / "_batch" / "BRK-1 a.pdf-Results" / "Page1"
    page.mkdir(parents=True)
    (page / "TitleBlock.json").write_text('{"material": null}')
    (page / "notes.json").write_text("{}")
    (tmp_path / "empty").mkdir()
    got = imports.import_drawing_tree(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("/_batch/BRK-1 a.pdf-Results/Page1/TitleBlock.json", "BRK-1 a", "page", '{"material": null}')]


def test_small_files_are_read_into_one_frame(tmp_path, monkeypatch):
    for n in range(5):
        (tmp_path / f"{n}.json").write_text(str(n) * 10)
    files = pd.DataFrame({"file_path": [f"/{n}.json" for n in range(5)]})
    (frame,) = drawings.read_files(str(tmp_path), [files])
    assert list(frame["content"]) == [str(n) * 10 for n in range(5)]
    monkeypatch.setattr(drawings, "FRAME_CHARACTERS", 20)
    frames = list(drawings.read_files(str(tmp_path), [files]))
    assert [len(f) for f in frames] == [2, 2, 1] and pd.concat(frames).equals(frame)
