"""Mask personal data (PII) and the correlated terms that could re-identify it.

The protected entities are the e-mail addresses, IP addresses, card and phone numbers in the corpus.
An entity `c` mentioned in `n(c)` of `N` documents has information content `IC = log(N / n(c))`. Its
pointwise mutual information with a term `t` is `PMI = log(N * n(c, t) / (n(c) * n(t)))`, where
`n(t)` is the term's document frequency and `n(c, t)` counts documents with both, at any distance.
The ratio `PMI / IC` is the term's *disclosure* score: 0 if it is independent of the entity, 1 if it
occurs only with the entity. A single co-occurrence may be chance, so it is discounted. Disclosing
terms are generalised or removed in every document mentioning the entity. All steps run in the JVM.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    document_key,
    let,
    read_documents,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.identifiers import PREFILTER_PATTERN, IDENTIFIERS, Identifier
from farelake.llm.runtime import stored
from farelake.operators.sizing import broadcast_if_small, is_broadcastable

# Tie-break order for spans with the same start offset.
KINDS = (*IDENTIFIERS, "removed", "generalised")

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds and smoothing for masking terms that disclose an entity."""

    # Terms scoring at least this are replaced by their class: [NUMBER], [NAME] or [WORD].
    generalise_at: float = 0.75
    # Terms scoring at least this are replaced by [REMOVED].
    remove_at: float = 0.9
    # Discounted value of `n(c, t)` when the term and the entity co-occur in only one document.
    single_meeting: float = 0.5


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask personal data throughout each `text` and add the masked `spans`.

    A span has a `kind` and `start` and `end` offsets in code points of the input, end exclusive.
    Spans are sorted by start, then in `KINDS` order, and spans of different kinds may overlap.
    Documents without an identifier are never changed.

    A null text stays null and has no spans. Duplicate rows count as separate documents and get the
    same spans; null ids get no special handling. Other columns pass through unless their names
    collide with an output column.
    """
    candidate_docs = stored(
        docs.filter(F.col("text").rlike(PREFILTER_PATTERN))
        .select(document_key().alias("key"), "text")
        .groupBy("key", "text")
        .agg(F.count("*").alias("copies"))
    )
    mentions = stored(_extract_mentions(candidate_docs))
    entities = stored(_document_entities(mentions))
    disclosing_terms = _find_disclosing_terms(docs, candidate_docs, entities, policy)
    term_spans = _term_spans(candidate_docs, entities, disclosing_terms, policy)
    identifier_spans = mentions.selectExpr(
        "key", "kind", "start", "end", "'[' || upper(kind) || ']' as mask"
    )
    doc_spans = broadcast_if_small(
        stored(_collect_spans(identifier_spans.unionByName(term_spans)))
    )
    rows = wrap_rows(docs, key=document_key()).join(doc_spans, "key", "left")
    output_spans = F.transform(
        "spans", lambda span: F.struct(span.kind, span.start, span.end)
    )
    return unwrap_rows(
        rows,
        text=F.when(F.isnull("spans"), F.col("row.text")).otherwise(
            _mask_spans("row.text", "spans")
        ),
        spans=F.coalesce(output_spans, F.array()).cast(_SPANS_TYPE),
    )


def _matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per regex `match`, with its pattern's `kind` and `start` and `end` offsets.

    Spark doesn't return match offsets, so they come from a running sum of match and gap lengths.
    """

    def extract_matches_and_gaps(kind: str, pattern: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        gaps = F.split("text", pattern)
        return F.struct(
            F.lit(kind).alias("kind"), matches.alias("match"), gaps.alias("before")
        )

    running_window = Window.partitionBy("key", "kind").orderBy("number")
    return (
        texts.select(
            "key",
            "copies",
            F.inline(
                F.array(*(extract_matches_and_gaps(*p) for p in patterns.items()))
            ),
        )
        .selectExpr("*", "posexplode(arrays_zip(match, before)) as (number, piece)")
        .select("key", "copies", "kind", "number", "piece.*")
        .filter("match is not null")
        .withColumn("step", F.length("before") + F.length("match"))
        .withColumn("end", F.sum("step").over(running_window))
        .withColumn("start", F.col("end") - F.length("match"))
        .select("key", "copies", "kind", "match", "start", "end")
    )


def _extract_mentions(candidate_docs: DataFrame) -> DataFrame:
    """Return valid identifier matches, with an `entity` hash of their kind and canonical form."""

    def dispatch_by_kind(
        get_function: Callable[[Identifier], Callable[[Column], Column]],
    ) -> Column:
        cases = (
            F.when(F.col("kind") == kind, get_function(identifier)(F.col("match")))
            for kind, identifier in IDENTIFIERS.items()
        )
        return F.coalesce(*cases)

    patterns = {kind: identifier.pattern for kind, identifier in IDENTIFIERS.items()}
    return (
        _matches(candidate_docs, patterns)
        .filter(dispatch_by_kind(lambda identifier: identifier.is_valid))
        .withColumn(
            "entity",
            F.xxhash64(
                "kind", dispatch_by_kind(lambda identifier: identifier.canonical)
            ),
        )
        .drop("match")
    )


def _distinct_terms(text_col: str) -> Column:
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text_col), F.lit(_TERM_PATTERN), 0)
        )
    )


def _document_entities(mentions: DataFrame) -> DataFrame:
    """Return distinct (`key`, `entity`) pairs with the entity's document frequency, `with_entity`.

    Entities that occur in exactly the same documents have the same disclosing terms, so they are
    merged. This avoids a join explosion on pages that list thousands of addresses.
    """
    distinct_mentions = stored(mentions.select("key", "copies", "entity").distinct())
    entity_stats = stored(
        distinct_mentions.groupBy("entity").agg(
            F.sum("copies").alias("with_entity"),
            F.bit_xor(F.xxhash64("key")).alias("documents"),
        )
    )
    joined = distinct_mentions.join(broadcast_if_small(entity_stats), "entity")
    return joined.selectExpr("key", "documents as entity", "with_entity").distinct()


def _find_disclosing_terms(
    docs: DataFrame,
    candidate_docs: DataFrame,
    entities: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the (`entity`, `term`) pairs whose `disclosure` meets the masking threshold."""
    # Add 1 to the document count so that an entity in every document still has a positive IC.
    information_content = F.log(F.lit(docs.count() + 1.0) / F.col("with_entity"))

    def compute_disclosure(cooccurrences: Column) -> Column:
        smoothed = F.when(cooccurrences > 1, cooccurrences).otherwise(
            policy.single_meeting
        )
        return (
            information_content + F.log(smoothed / F.col("with_term"))
        ) / information_content

    entities = broadcast_if_small(entities)
    docs_with_entities = candidate_docs.join(entities, "key", "semi")
    doc_terms = stored(
        docs_with_entities.select(
            "key", "copies", _distinct_terms("text").alias("term")
        )
    )
    doc_frequencies = stored(
        _document_frequencies(docs, stored(doc_terms.select("term").distinct()))
    )
    # Before aggregating, prune pairs that would miss the threshold even at maximum co-occurrence.
    can_reach_threshold = (
        compute_disclosure(F.least("with_entity", "with_term")) >= policy.generalise_at
    )
    return stored(
        doc_terms.join(broadcast_if_small(doc_frequencies), "term")
        .join(entities, "key")
        .filter(can_reach_threshold)
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"))
        .select(
            "entity", "term", compute_disclosure(F.col("together")).alias("disclosure")
        )
        .filter(F.col("disclosure") >= policy.generalise_at)
    )


def _document_frequencies(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequency, `with_term`, of each `term` in `vocabulary`."""
    terms = docs.select(_distinct_terms("text").alias("term"))
    doc_frequency = F.count("*").alias("with_term")
    if is_broadcastable(vocabulary):
        return (
            terms.join(F.broadcast(vocabulary), "term", "semi")
            .groupBy("term")
            .agg(doc_frequency)
        )
    return terms.groupBy("term").agg(doc_frequency).join(vocabulary, "term")


def _term_spans(
    candidate_docs: DataFrame,
    entities: DataFrame,
    disclosing_terms: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return a span for each occurrence of a term that discloses an entity in the same document.

    Joining on each document's terms first limits fan-out: a term discloses few entities, whereas an
    entity that appears on every page may have any number of disclosing terms.
    """
    disclosing_terms = broadcast_if_small(disclosing_terms)
    at_risk_entities = stored(
        entities.join(disclosing_terms, "entity", "semi").select("key", "entity")
    )
    at_risk_docs = candidate_docs.join(
        broadcast_if_small(at_risk_entities), "key", "semi"
    )
    should_remove = F.col("disclosure") >= policy.remove_at
    mask = (
        F.when(should_remove, "[REMOVED]")
        .when(F.col("match").rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(F.col("match").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    kind = F.when(should_remove, "removed").otherwise("generalised")
    return (
        _matches(at_risk_docs, {"term": _TERM_PATTERN})
        .withColumn("term", F.lower("match"))
        .join(disclosing_terms, "term")
        .join(broadcast_if_small(at_risk_entities), ["key", "entity"], "semi")
        .groupBy("key", "start", "end", "match")
        .agg(F.max("disclosure").alias("disclosure"))
        .select("key", kind.alias("kind"), "start", "end", mask.alias("mask"))
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's sorted `spans`, with `covered` as the maximum end of preceding spans.

    Term spans contained in an identifier are dropped.
    """
    preceding_window = Window.partitionBy("key").orderBy("start", "rank")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    span = F.struct("start", "rank", "end", "kind", "mask", "covered")
    return (
        spans.withColumn("rank", F.array_position(F.lit(list(KINDS)), F.col("kind")))
        .withColumn("covered", F.zeroifnull(F.max("end").over(preceding_window)))
        .filter(F.col("kind").isin(*IDENTIFIERS) | (F.col("end") > F.col("covered")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _mask_spans(text_col: str, spans_col: str) -> Column:
    """Replace each span with its mask, slicing a character array to stay linear in text length."""

    def apply_masks(characters: Column) -> Column:
        def render_gap_and_mask(span: Column) -> Column:
            gap_length = F.greatest(span.start - span.covered, F.lit(0))
            gap = F.slice(
                characters, (span.covered + 1).cast("int"), gap_length.cast("int")
            )
            return F.concat_ws("", gap, F.when(span.end > span.covered, span.mask))

        return F.concat_ws("", F.transform(spans_col, render_gap_and_mask))

    tail = F.substr(text_col, (F.array_max(F.col(spans_col).end) + 1).cast("int"))
    return F.concat(let(F.split(text_col, ""), apply_masks), tail)


def run_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, an identifier span digest, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIERS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIERS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
