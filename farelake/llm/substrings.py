"""Exact substring deduplication: remove long passages that occur in an earlier document.

Passages that may be duplicated later are partitioned into reference shards of bounded size, and a
suffix automaton is built for each shard. Documents are streamed through the automata to compute
matching statistics, and maximal spans of at least `min_words` are removed.

Matching every document against every shard would be quadratic, so *anchors* (minimisers) route each
window to a shard. A window's anchor is its minimum word n-gram hash; equal windows have equal
anchors, and adjacent windows usually share one. A window is matched against the shard of the first
document with its anchor. If it doesn't match, it is retried with the whole window as the anchor,
which routes it to its first occurrence. Only the automata determine what is removed.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import read_documents, unwrap_rows, text_or_empty, wrap_rows
from farelake.llm.runtime import (
    parts_needed,
    prepare_workers,
    repartition_and_group,
    stored,
    materialise_with_metrics,
)
from farelake.llm.suffix_automaton import SuffixAutomaton
from farelake.llm.words import (
    Words,
    hash_ngrams,
    concat_ranges,
    find_run_bounds,
    sliding_reduce,
    split_words,
)
from farelake.operators.sizing import broadcast_if_small, is_broadcastable
from farelake.sources.scratch import release

MIN_WORDS = 50
SHARD_WORDS = 25_000
# Lane size in shards. Hot shards are salted into lanes, each matched by one task, to limit skew.
LANE_SHARDS = 8

# A passage is a `text` that starts `offset` words into one version of a document.
_PASSAGE_KEYS = ("doc_id", "version", "offset")
_PASSAGE_SCHEMA = "doc_id bigint, version bigint, offset bigint"
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"

KEPT_WORD_DIGESTS_SQL = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select doc_id, place, word, string_agg(word, ' ') over fifty as run, count(*) over fifty as size
    from placed
    window fifty as (partition by doc_id order by place rows between current row and 49 following)
), judged as (
    select doc_id, place, word, size = 50 and doc_id > min(doc_id) over (partition by run) as seen
    from windows
), covered as (
    select *, bool_or(seen) over (partition by doc_id order by place rows 49 preceding) as removed
    from judged
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
"""


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from `text` every passage of at least `min_words` also found under a lower `doc_id`.

    Adds `n_words` (input word count), `n_removed` and `removed_spans` (word offsets, end exclusive).
    Words are compared exactly, ignoring the whitespace between them, and always against the input.

    A null text stays null and has no words. Rows with the same id aren't deduplicated against each
    other, and rows with a null id are excluded from matching. Other columns pass through unless
    their names collide with an output column. A shard may exceed `shard_words` by roughly the
    length of its longest document.
    """
    prepare_workers(docs.sparkSession)
    passages = docs.filter("doc_id is not null").selectExpr(
        "bigint(doc_id) as doc_id", "xxhash64(text) as version", "0L as offset", "text"
    )
    coarse_results = _match_candidate_windows(
        passages, min_words, max(1, min_words // 3), shard_words
    )
    unmatched = coarse_results.filter("not matched").select(*_PASSAGE_KEYS, "text")
    exact_results = _match_candidate_windows(
        unmatched, min_words, min_words, shard_words
    )
    spans = stored(
        coarse_results.union(exact_results)
        .filter("matched")
        .groupBy("doc_id", "version")
        .agg(F.expr("sort_array(collect_set(array(offset, offset + words))) as spans"))
    )
    release(coarse_results, exact_results)
    deduplicated = (
        wrap_rows(docs, doc_id=F.col("doc_id"), version=F.xxhash64("text"))
        .join(broadcast_if_small(spans), ["doc_id", "version"], "left")
        .select(
            "row",
            F.arrow_udf(_remove_spans, _DEDUP_RESULT_SCHEMA)("row.text", "spans").alias(
                "cut"
            ),
        )
    )
    output_columns = {
        name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")
    }
    return unwrap_rows(deduplicated, **output_columns, removed_spans=F.col("cut.spans"))


def _match_candidate_windows(
    passages: DataFrame, width: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return runs of windows sharing an anchor with an earlier document, with a `matched` flag."""
    candidates, metrics = materialise_with_metrics(
        _find_candidate_excerpts(passages, width, anchor_words),
        reference_words=F.expr("sum(if(doc_id = owner, words, 0))"),
    )
    num_shards = parts_needed(metrics["reference_words"], shard_words)
    excerpts = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("owner"), F.lit(num_shards))
    )
    reference_shards = repartition_and_group(
        excerpts.filter("doc_id = owner")["shard", "doc_id", "text"], "shard"
    )
    automata = stored(
        reference_shards.applyInArrow(
            _build_automaton, "shard bigint, automaton binary"
        )
    )
    bundles = _bundle_passages_with_automata(
        excerpts.filter("doc_id > owner"), automata, LANE_SHARDS * shard_words
    )
    match_bundles = functools.partial(_match_passage_bundles, width=width)
    schema = f"{_PASSAGE_SCHEMA}, words bigint, matched boolean, text binary"
    match_results = stored(bundles.mapInArrow(match_bundles, schema))
    release(candidates, automata)
    return match_results


def _bundle_passages_with_automata(
    excerpts: DataFrame, automata: DataFrame, lane_words: int
) -> DataFrame:
    """Bundle `passages` into lanes of about `lane_words` and join each to its shard's `automaton`.

    The automata are broadcast if small enough. Otherwise each is replicated only to its own lanes.
    """
    num_lanes = F.ceil(F.sum("words") / lane_words).alias("lanes")
    lane_counts = stored(excerpts.groupBy("shard").agg(num_lanes))
    salted_excerpts = excerpts.join(
        broadcast_if_small(lane_counts), "shard"
    ).withColumn("lane", F.pmod(F.xxhash64(*_PASSAGE_KEYS), "lanes"))
    passages = F.collect_list(F.struct(*_PASSAGE_KEYS, "text")).alias("passages")
    bundles = repartition_and_group(salted_excerpts, "shard", "lane").agg(passages)
    if is_broadcastable(automata):
        return bundles.join(F.broadcast(automata), "shard")
    replicated_automata = automata.join(
        broadcast_if_small(lane_counts), "shard"
    ).selectExpr("shard", "explode(sequence(0L, lanes - 1)) as lane", "automaton")
    return bundles.join(replicated_automata.hint("merge"), ["shard", "lane"])


def _find_candidate_excerpts(
    passages: DataFrame, width: int, anchor_words: int
) -> DataFrame:
    """Return excerpts whose anchors occur in multiple documents, with the earliest as `owner`."""
    find_anchors = functools.partial(
        _find_anchors, width=width, anchor_words=anchor_words
    )
    anchors = stored(
        passages.mapInArrow(
            find_anchors,
            f"{_PASSAGE_SCHEMA}, anchor bigint, start bigint, windows bigint",
        )
    )
    owners = stored(
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .filter("owner < last")
        .drop("last")
    )
    runs = stored(
        anchors.join(broadcast_if_small(owners), "anchor")
        .groupBy(*_PASSAGE_KEYS)
        .agg(F.expr("collect_set(array(owner, start, start + windows)) as runs"))
    )
    release(anchors, owners)
    extract_runs = functools.partial(_extract_runs, width=width)
    schema = f"{_PASSAGE_SCHEMA}, words bigint, owner bigint, text binary"
    with_runs = passages.join(broadcast_if_small(runs), [*_PASSAGE_KEYS])
    return with_runs.mapInArrow(extract_runs, schema).distinct()


def _find_anchors(
    batches: Iterator[pa.RecordBatch], width: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows with the same anchor."""
    for batch in batches:
        words = split_words(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
        window_counts = np.maximum(words.counts() - width + 1, 0)
        window_starts = concat_ranges(words.first[:-1], window_counts)
        anchors = sliding_reduce(ngram_hashes, width - anchor_words + 1, np.minimum)[
            window_starts
        ]
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        run_bounds = find_run_bounds(row_indices, anchors)
        run_starts = run_bounds[:-1]
        yield (
            batch.select(_PASSAGE_KEYS)
            .take(row_indices[run_starts])
            .append_column("anchor", pa.array(anchors[run_starts].view(np.int64)))
            .append_column(
                "start",
                pa.array(
                    window_starts[run_starts] - words.first[row_indices[run_starts]]
                ),
            )
            .append_column("windows", pa.array(np.diff(run_bounds)))
        )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of each passage's window runs, merging adjacent runs with the same owner."""
    for batch in batches:
        words = split_words(batch["text"])
        output_rows = []
        for row_index, passage in enumerate(batch.drop_columns("text").to_pylist()):
            for owner, runs in itertools.groupby(
                sorted(passage["runs"]), lambda run: run[0]
            ):
                for start, stop in _merge_intervals([run[1:] for run in runs]):
                    text = _slice_words(words, row_index, start, stop + width - 1)
                    output_rows.append(
                        _build_subpassage_row(
                            passage, start, stop + width - 1, owner=owner, text=text
                        )
                    )
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)


def _build_automaton(shard: pa.Table) -> pa.Table:
    passages = sorted(
        zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist(), strict=True)
    )
    automaton = SuffixAutomaton.build(
        (doc_id, text.split()) for doc_id, text in passages
    )
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]})


def _match_passage_bundles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into runs of matched and unmatched windows; only unmatched runs keep text."""
    for batch in batches:
        for serialised_automaton, passages in zip(
            batch["automaton"], batch["passages"], strict=True
        ):
            automaton = SuffixAutomaton.from_bytes(serialised_automaton.as_py())
            output_rows = []
            for passage in passages.as_py():
                words = passage["text"].split()
                match_lengths = automaton.matching_statistics(
                    words, before=passage["doc_id"]
                )
                is_match = np.array(match_lengths[width - 1 :]) >= width
                for start, stop in itertools.pairwise(
                    find_run_bounds(is_match).tolist()
                ):
                    matched = bool(is_match[start])
                    end = stop + width - 1
                    text = b"" if matched else b" ".join(words[start:end])
                    output_rows.append(
                        _build_subpassage_row(
                            passage, start, end, matched=matched, text=text
                        )
                    )
            yield pa.RecordBatch.from_pylist(output_rows)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given spans and their trailing whitespace from each text."""
    words, results = split_words(texts), []
    rows = zip(
        texts.to_pylist(), spans.to_pylist(), words.counts().tolist(), strict=True
    )
    for row_index, (text, text_spans, word_count) in enumerate(rows):
        merged_spans = _merge_intervals(text_spans or [])
        if merged_spans:
            encoded = text.encode()
            starts = words.starts[words.first[row_index] : words.first[row_index + 1]]
            starts = starts - starts[0] + len(encoded) - len(encoded.lstrip())
            offsets = [
                0,
                *np.append(starts, len(encoded))[np.ravel(merged_spans)],
                len(encoded),
            ]
            text = b"".join(
                encoded[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
            )
        results.append(
            (
                text,
                word_count,
                sum(end - start for start, end in merged_spans),
                merged_spans,
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields | {"spans": pa.list_(span_type)}))


def _merge_intervals(intervals: list) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _slice_words(words: Words, row_index: int, start: int, end: int) -> bytes:
    word_offset = words.first[row_index]
    return words.data[
        words.starts[word_offset + start] : words.ends[word_offset + end - 1]
    ].tobytes()


def _build_subpassage_row(passage: dict, start: int, end: int, **fields) -> dict:
    """Build the row for the word range [`start`, `end`) of a passage."""
    span_fields = {"offset": passage["offset"] + start, "words": end - start}
    return {
        "doc_id": passage["doc_id"],
        "version": passage["version"],
        **span_fields,
        **fields,
    }


def run_kept_word_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining words."""
    single_spaced = F.regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )
