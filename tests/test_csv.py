"""CSV loading: which file is taken, and empty against quoted empty fields."""

from __future__ import annotations

from carelens.sources.csv import load_csv, load_csv_typed, load_first_csv


def test_files_in_subfolders_are_ignored(spark, tmp_path):
    (tmp_path / "m.csv").write_text("a\ntop\n")
    for name in ("x=1", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text("a\nbelow\n")
    assert [tuple(r) for r in load_first_csv(spark, str(tmp_path)).collect()] == [("top",)]


def test_quoted_empty_text_is_kept(spark, tmp_path):
    (tmp_path / "m.csv").write_text('a,b,n\n"",x,1\n,"say ""hi"", you",\n')
    want = [("", "x", 1), (None, 'say "hi", you', None)]
    assert [tuple(r) for r in load_csv(spark, str(tmp_path)).collect()] == want
    assert [tuple(r) for r in load_csv_typed(spark, str(tmp_path), "a string, b string, n int").collect()] == want
    assert [r.a for r in load_first_csv(spark, str(tmp_path)).collect()] == ["", None]
