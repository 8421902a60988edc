"""Tests for boilerplate removal, which uses distinct site counts rather than line frequency."""

import pytest

from farelake.llm import boilerplate
from tests.comparison import assert_same_table
from tests.llm import texts

LONG_TEXT = "\n".join(f"line {i}\nmenu" for i in range(20_000))
PAGES = [
    *((10 + n, f"menu\nown {n}\n\n  on three\r\non two", f"s{n}") for n in range(2)),
    *((10 + n, f"menu\nown {n}", f"s{n}") for n in range(2, 9)),
    *((100 + n, "house style\nmenu", "s0") for n in range(50)),
    (1, "on three\nstory\non three", None),
    (1, "on three\nstory\non three", None),
    (1, "another text of that id\nmenu", None),
    (None, "menu", "s1"),
    (2, None, "s1"),
    (3, "", "s2"),
    (4, LONG_TEXT, "s3"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = texts.with_conflicting_columns(texts.documents(spark, PAGES))
    return boilerplate.remove_boilerplate(docs, min_sites=3).collect()


def results(rows, doc_id):
    return sorted(
        (row.text, row.n_removed_lines) for row in rows if row.doc_id == doc_id
    )


def test_removes_lines_at_or_above_threshold_and_keeps_blank_lines(cleaned):
    assert results(cleaned, 10) == [("own 0\n\non two", 2)]


def test_keeps_line_repeated_within_single_site(cleaned):
    assert results(cleaned, 100) == [("house style", 1)]


def test_handles_edge_case_rows(cleaned):
    assert results(cleaned, 1) == [
        ("another text of that id", 1),
        ("story", 2),
        ("story", 2),
    ]
    assert results(cleaned, None) == [("", 1)]
    assert results(cleaned, 2) + results(cleaned, 3) == [(None, 0), ("", 0)]
    assert results(cleaned, 4) == [(LONG_TEXT.replace("\nmenu", ""), 20_000)]
    assert len(cleaned) == len(PAGES) and texts.preserves_conflicting_columns(cleaned)


def test_optionally_preserves_boilerplate_only_documents(spark):
    docs = texts.documents(spark, [(1, "a\n\nb", "x"), (2, "a\nb\nc", "y")])
    rows = boilerplate.remove_boilerplate(
        docs, min_sites=2, spare_whole_texts=True
    ).collect()
    assert results(rows, 1) + results(rows, 2) == [("a\n\nb", 0), ("c", 2)]


def test_uses_exact_counts_for_estimates_near_threshold(spark):
    site_counts = [*range(195, 206), 1000]
    pages = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"s{n}")
        for n in range(1000)
    ]
    docs = texts.documents(spark, pages)
    lines = boilerplate.find_boilerplate_lines(docs, min_sites=200, sketch_bits=6)
    actual = sorted((row.sites, row.is_exact) for row in lines.collect())
    assert actual[:-1] == [(sites, True) for sites in range(200, 206)]
    assert actual[-1] == (pytest.approx(1000, rel=0.4), False)


def test_empty_input_returns_no_rows(spark):
    assert boilerplate.remove_boilerplate(texts.documents(spark, [])).collect() == []


def test_cleaned_texts_match_reference_sql(spark, samples):
    actual = boilerplate.run_texts_without_boilerplate(
        spark, str(samples / "sf0.01")
    ).toArrow()
    expected = texts.run_sql_on_documents(
        samples / "sf0.01", boilerplate.TEXTS_WITHOUT_BOILERPLATE_SQL
    )
    assert_same_table(actual, expected)
    assert any(actual["n_removed_lines"].to_pylist())
