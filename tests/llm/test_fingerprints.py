"""Tests that sketch decoding (peeling) recovers the exact paragraph diff between two versions."""

import random

import pytest

from farelake.llm import fingerprints
from farelake.llm.fingerprints import paragraph_digests, build_sketch, sketch_difference
from farelake.sources.records import create_dataframe
from tests.llm import texts

SCHEMA = "name string, old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions():
    rng = random.Random(10)

    def generate_text():
        return make_paragraphs(rng.sample(range(150), rng.randint(0, 90)))

    return [
        *(("random", generate_text(), generate_text()) for _ in range(100)),
        (
            "small edit of a long text",
            make_paragraphs(range(5000)),
            make_paragraphs(range(3, 5002)),
        ),
        ("rewritten", make_paragraphs(range(2000)), make_paragraphs(range(1500, 3000))),
        ("same paragraphs", "a\n\n b\r\na", "b\na"),
        *[("nothing", None, " \n")] * 2,
        (None, "", "new"),
    ]


@pytest.fixture(scope="module")
def compared(spark):
    df = texts.with_conflicting_columns(create_dataframe(spark, versions(), SCHEMA))
    df = df.withColumns(
        {"before": paragraph_digests("old"), "after": paragraph_digests("new")}
    )
    return fingerprints.compare_versions(df, "old", "new").collect()


def test_changes_match_set_differences(compared):
    for row in compared:
        before, after = set(row.before), set(row.after)
        assert row.new_change.added == sorted(after - before)
        assert row.new_change.removed == sorted(before - after)
        jaccard = len(before & after) / len(before | after) if before | after else 1
        assert row.new_change.likeness == pytest.approx(jaccard)
    assert len(compared) == len(versions()) and texts.preserves_conflicting_columns(
        compared
    )


def test_sketch_width_scales_with_diff_size_not_text_length(compared):
    widths = {row.name: row.new_change.width for row in compared}
    assert widths["small edit of a long text"] == fingerprints.SKETCH_WIDTH
    assert widths["rewritten"] == 2048
    assert max(len(row.old_fingerprint) for row in compared) == 96


def test_fingerprints_match_only_for_equal_paragraph_sets(compared):
    matching = {
        row.name for row in compared if row.old_fingerprint == row.new_fingerprint
    }
    assert matching == {"same paragraphs", "nothing"}


def test_sketch_difference_reports_whether_decoding_is_complete(spark):
    df = create_dataframe(
        spark,
        [("few", "a\nb", "b\nc"), ("many", "", make_paragraphs(range(500)))],
        SCHEMA,
    )
    difference = sketch_difference(
        *(build_sketch(paragraph_digests(name)) for name in ("old", "new"))
    )
    small_diff, large_diff = (
        row[0] for row in df.orderBy("name").select(difference).collect()
    )
    assert small_diff.complete and sorted(
        change.sign for change in small_diff.changes
    ) == [-1, 1]
    assert not large_diff.complete


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprints.compare_versions(
            create_dataframe(spark, [], SCHEMA), "old", "new"
        ).collect()
        == []
    )


def test_comparison_plan_has_no_shuffle_or_python_udf(spark):
    df = spark.range(3).selectExpr("string(id) as old", "'1' as new")
    plan = texts.get_physical_plan(fingerprints.compare_versions(df, "old", "new"))
    assert "Exchange" not in plan and "Python" not in plan
