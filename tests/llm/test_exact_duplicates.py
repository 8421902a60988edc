"""Tests that the digest index deduplicates documents across batches, reruns and sessions."""

import hashlib

import pyarrow.parquet as pq

from farelake.llm import exact_duplicates
from farelake.llm.exact_duplicates import DigestIndex
from tests.comparison import assert_same_table, to_multiset
from tests.llm import texts

LONG_TEXT = "word " * 500_000


def get_dedup_decisions(index, spark, rows):
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    return to_multiset(index.add(docs).drop("text_sha256"))


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark, tmp_path):
    rows = [
        (1, "ab😀"),
        (3, "a b😀"),
        (2, "a\x0bb😀"),
        (4, "a\xa0b😀"),
        (5, None),
        (6, ""),
        (7, "\n"),
    ]
    rows += [(8, "twice"), (8, "twice"), (None, "twice"), (None, "alone")]
    rows += [(9, LONG_TEXT), (10, LONG_TEXT + " ")]
    assert get_dedup_decisions(
        DigestIndex(spark, str(tmp_path)), spark, rows
    ) == dict.fromkeys(
        [
            *((1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)),
            *((5, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True)),
            *(
                (8, 8, 3, True),
                (8, 8, 3, False),
                (None, 8, 3, False),
                (None, None, 1, True),
            ),
            *((9, 10, 2, False), (10, 10, 2, True)),
        ],
        1,
    )


def test_incremental_batch_uses_persisted_index_and_is_idempotent(spark, tmp_path):
    path = tmp_path / "it's an index"
    DigestIndex(spark, str(path), buckets=3).add(texts.documents(spark, [(5, "old")]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"drop table {table.name}")
    reopened = DigestIndex(spark, str(path), buckets=7)
    for _ in range(2):
        decisions = get_dedup_decisions(reopened, spark, [(1, "o l d"), (2, "new")])
        assert decisions == {(1, 5, 1, False): 1, (2, 2, 1, True): 1}
    expected = {
        (hashlib.sha256(b"old").digest(), 5): 1,
        (hashlib.sha256(b"new").digest(), 2): 1,
    }
    assert (reopened.buckets, to_multiset(reopened.entries())) == (3, expected)


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(texts.documents(spark, [(n, str(n)) for n in range(200)]))
    buckets = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)
    digest = exact_duplicates.text_digest().alias("digest")
    incoming_df = texts.documents(spark, [(1, "x")]).select(digest)
    plan = texts.get_physical_plan(index.unseen(incoming_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_rebuild_preserves_entries_and_compacts_to_one_file_per_bucket(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start in (0, 100):
        index.add(
            texts.documents(spark, [(n, str(n)) for n in range(start, start + 100)])
        )
    for _ in range(2):
        rebuilt = index.rebuilt(str(tmp_path / "new"), buckets=3)
    assert [
        len(list(tmp_path.glob(f"{name}/*.parquet"))) for name in ("old", "new")
    ] == [4, 3]
    assert to_multiset(rebuilt.entries()) == to_multiset(index.entries())
    assert get_dedup_decisions(rebuilt, spark, [(900, "1 50")]) == {
        (900, 150, 1, False): 1
    }


def test_empty_batch_is_noop(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert not get_dedup_decisions(index, spark, []) and index.entries().count() == 0


def test_shorter_texts_are_deduplicated_against_populated_index(
    spark, tmp_path, monkeypatch
):
    rows = [(1, "ab"), (2, "a   b"), (3, "c   d"), (3, "cd"), (4, "e"), (5, "f g h")]
    pq.write_table(
        texts.documents(spark, rows).toArrow(), tmp_path / "documents.parquet"
    )
    original_unseen = DigestIndex.unseen
    duplicate_counts = []

    def unseen_spy(index, incoming_df):
        new_df = original_unseen(index, incoming_df)
        duplicate_counts.append(incoming_df.count() - new_df.count())
        return new_df

    monkeypatch.setattr(DigestIndex, "unseen", unseen_spy)
    actual = exact_duplicates.run_exact_duplicates(spark, str(tmp_path)).toArrow()
    assert duplicate_counts == [0, 2]
    assert_same_table(
        actual,
        texts.run_sql_on_documents(tmp_path, exact_duplicates.EXACT_DUPLICATES_SQL),
    )


def test_dedup_decisions_match_reference_sql(spark, samples):
    actual = exact_duplicates.run_exact_duplicates(
        spark, str(samples / "sf0.01")
    ).toArrow()
    expected = texts.run_sql_on_documents(
        samples / "sf0.01", exact_duplicates.EXACT_DUPLICATES_SQL
    )
    assert_same_table(actual, expected)
