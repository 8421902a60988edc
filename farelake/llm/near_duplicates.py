"""Cluster documents into exact similarity classes by the Jaccard similarity of their word shingles.

Candidates are found by prefix filtering: under any global ordering of shingles, two similar sets
must share one of their first few shingles, the *prefix*. Candidates are generated with a
rarest-first ordering and must also share a prefix shingle under each of several random orderings
before their full sets are compared.

Clustering avoids enumerating all pairs in a group of near duplicates. The texts of each prefix
shingle are first linked to one pivot, which connects most of a group in linear time. After that,
only texts in different components are compared, since no other link can change the classes. The
returned links therefore only span each class; `with_link_counts` counts all links.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    WHITESPACE,
    read_documents,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from farelake.llm.runtime import (
    parts_needed,
    prepare_workers,
    stored,
    materialise_with_metrics,
)
from farelake.llm.shingles import shared_shingles
from farelake.operators.graph import connected_components
from farelake.operators.sizing import MEGABYTE, broadcast_if_small, is_broadcastable
from farelake.sources.scratch import release

SHINGLE_WORDS = 5
MIN_PERCENT = 80
RANDOM_ORDERS = 2
CHUNK_BYTES = 4 * MEGABYTE
# When counting links, the self-join on shingle is salted into this many blocks to reduce skew.
PAIR_BLOCKS = 16


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity self-join on a corpus."""

    # One row per text `digest`, with its shingle set `size` and the `first` document of its class.
    classes: DataFrame
    # Pairs of `doc_id` and `other_doc_id` with their `jaccard`, enough to connect every class.
    # Identical texts are represented by their minimum id.
    links: DataFrame


def similarity_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    chunk_bytes: int = CHUNK_BYTES,
) -> SimilarityJoinResult:
    """Link texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    Words are compared after ASCII lowercasing, and shingles by a 64-bit hash. A text shorter than
    `shingle_words` has one shingle. A text that is null or has no words has no shingles or links.
    """
    shingle_sets = _build_shingle_sets(docs, shingle_words, min_percent, chunk_bytes)
    links, components = _find_links_and_components(
        shingle_sets.filter("may_link"), min_percent
    )
    classes = stored(_assign_similarity_classes(shingle_sets, components))
    release(shingle_sets)
    return SimilarityJoinResult(classes, links.drop("a", "b"))


def with_similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Links come from `similarity_join`. A text that is null or has no words forms its own class. All
    input rows are preserved, including duplicates. Rows with null ids are linked normally, and
    `component_id` is null only if the class has no other id. Other columns pass through unless
    their names collide with an output column.
    """
    classes = similarity_join(docs, shingle_words, min_percent, chunk_bytes).classes
    rows = wrap_rows(docs, digest=_text_digest()).join(classes, "digest")
    component_id = F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(
        F.col("row.doc_id")
    )
    return unwrap_rows(rows, n_shingles=F.col("size"), component_id=component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the minimum id in each class, as defined by `with_similarity_classes`.

    If several rows share that id and text, an arbitrary one is kept. Texts with no words are
    deduplicated per id.
    """
    classes = similarity_join(docs, shingle_words, min_percent).classes
    representatives = classes.filter("digest = first.digest").selectExpr(
        "struct(digest, first.doc_id as doc_id) as key", "true as is_first"
    )
    is_wordless = ~text_or_empty().rlike(f"[^{WHITESPACE}]")
    join_key = F.struct(_text_digest().alias("digest"), F.col("doc_id").alias("doc_id"))
    return (
        wrap_rows(docs, key=join_key, is_wordless=is_wordless)
        .join(representatives, "key", "left")
        .filter("is_first or is_wordless")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def with_link_counts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add `n_links`, the exact number of other rows that meet the `similarity_join` threshold.

    Distinct texts are compared once and weighted by their row counts. Unlike clustering, this
    verifies every pair in a group of near duplicates. A text that is null or has no words has no
    links. All input rows are preserved, and columns other than `n_links` pass through.
    """
    shingle_sets = _build_shingle_sets(docs, shingle_words, min_percent, chunk_bytes)
    copy_counts = docs.groupBy(_text_digest().alias("digest")).agg(
        F.count("*").alias("copies")
    )
    texts = stored(
        shingle_sets.select("node", "digest", "size").join(copy_counts, "digest")
    )
    linkable = shingle_sets.filter("may_link")
    neighbour_counts = (
        _verify_candidates(
            _all_candidate_pairs(_postings(linkable), min_percent),
            linkable,
            min_percent,
        )
        .selectExpr(
            "inline(array(struct(a as node, b as other), struct(b as node, a as other)))"
        )
        .join(broadcast_if_small(texts.selectExpr("node as other", "copies")), "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("reached"))
    )
    link_counts = stored(
        texts.join(neighbour_counts, "node", "left").selectExpr(
            "digest", "if(size > 0, copies - 1 + zeroifnull(reached), 0) as n_links"
        )
    )
    release(shingle_sets, texts)
    rows = wrap_rows(docs, digest=_text_digest()).join(link_counts, "digest")
    return unwrap_rows(rows, n_links=F.col("n_links"))


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_percent: int, chunk_bytes: int
) -> DataFrame:
    """Materialise the shingles and prefixes of each distinct text, keyed by a unique `node` id."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    prepare_workers(docs.sparkSession)
    texts, metrics = materialise_with_metrics(
        docs.groupBy(text_or_empty().alias("text"))
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumns(
            {"digest": _text_digest(), "node": F.monotonically_increasing_id()}
        ),
        rows=F.count("*"),
        size=F.sum(F.octet_length("text")),
    )
    chunk_rows = parts_needed(
        metrics["rows"], parts_needed(metrics["size"], chunk_bytes)
    )
    chunked = texts.withColumn("chunk", F.expr(f"node div {chunk_rows}"))
    with shared_shingles(
        chunked, metrics["size"], shingle_words, chunk_bytes
    ) as shared_sets:
        shingle_sets = stored(_with_prefixes(shared_sets, min_percent))
    release(texts)
    return shingle_sets


def _postings(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.selectExpr(
        "node", "size", "shared", "posexplode(prefix) as (place, shingle)"
    ).selectExpr("shingle", "node", "size", "shared - place as rest")


def _text_digest() -> Column:
    return F.unhex(F.sha1(text_or_empty()))


def _find_links_and_components(
    shingle_sets: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and the `component` of every linked `node`."""
    postings = _postings(shingle_sets)
    pivot_links = stored(
        _verify_candidates(
            _pivot_pairs(postings, min_percent), shingle_sets, min_percent
        )
    )
    components = _find_components(pivot_links)
    labelled = postings.join(broadcast_if_small(components), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    cross_component_links, metrics = materialise_with_metrics(
        _verify_candidates(
            _cross_component_pairs(labelled, min_percent), shingle_sets, min_percent
        ),
        found=F.count("*"),
    )
    if metrics["found"]:
        components = _find_components(
            cross_component_links.select("a", "b").union(components)
        )
    return pivot_links.union(cross_component_links), components


def _assign_similarity_classes(
    shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    members = shingle_sets.join(
        broadcast_if_small(components), "node", "left"
    ).selectExpr(
        "digest",
        "size",
        "component",
        "struct(isnull(doc_id) as unnamed, doc_id, digest) as own",
    )
    linked = members.filter("component is not null")
    representatives = stored(
        linked.groupBy("component").agg(F.min("own").alias("first"))
    )
    singletons = members.filter("component is null").selectExpr(
        "digest", "size", "own as first"
    )
    return (
        linked.join(broadcast_if_small(representatives), "component")
        .select(singletons.columns)
        .union(singletons)
    )


def _with_prefixes(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Add the rarest-first `prefix` and the `random_prefixes`, restricted to shared shingles.

    Every ordering starts with the shingles unique to a text. If those fill the whole prefix, the
    set cannot match any other and its shingles are dropped.
    """
    prefix_length = F.expr(f"int(shared - ({min_percent} * size + 99) div 100 + 1)")

    def build_random_prefix(seed: int) -> Column:
        hashes = F.transform(
            "shingles", lambda shingle: F.xxhash64(shingle, F.lit(seed))
        )
        return F.slice(F.sort_array(hashes), 1, prefix_length)

    random_prefixes = F.array(*map(build_random_prefix, range(RANDOM_ORDERS)))
    return (
        shingle_sets.withColumn("shared", F.size("shingles"))
        .withColumn("may_link", (prefix_length > 0) & (F.col("size") > 0))
        .withColumn("shingles", F.when(F.col("may_link"), F.col("shingles")))
        .withColumns(
            {
                "prefix": F.slice("shingles", 1, prefix_length),
                "random_prefixes": random_prefixes,
            }
        )
    )


def _meets_jaccard_threshold(overlap_expr: str, min_percent: int) -> Column:
    """Check whether the overlap meets the Jaccard threshold for sets of `size` and `other_size`."""
    return F.expr(
        f"(100L + {min_percent}) * {overlap_expr} >= {min_percent} * (size + other_size)"
    )


def _passes_position_filter(min_percent: int) -> Column:
    """Check whether two sets can meet the threshold, assuming this is their first common shingle."""
    return _meets_jaccard_threshold("least(rest, other_rest)", min_percent)


def _pivot_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Pair each prefix shingle's texts with a pivot, the one with the most position filter slack."""
    slack_expr = f"{100 + min_percent} * rest - {min_percent} * size"
    pivot = F.expr(
        f"max(struct({slack_expr}, node as a, size as other_size, rest as other_rest))"
    )
    pivots = stored(
        postings.groupBy("shingle")
        .agg(pivot.alias("pivot"), F.count("*").alias("texts"))
        .filter("texts > 1")
        .select("shingle", "pivot.a", "pivot.other_size", "pivot.other_rest")
    )
    pairs = postings.join(pivots, "shingle")
    return pairs.filter(
        F.expr("a <> node") & _passes_position_filter(min_percent)
    ).selectExpr("a", "node as b")


def _cross_component_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return all pairs from different components that pass the prefix and position filters.

    The smaller set of a similar pair has enough remaining shingles to match a set of its own size,
    so only such postings are indexed. Each probe is checked against a component's aggregate bounds
    before it is joined to that component's indexed postings.
    """
    index_postings = postings.selectExpr(
        "shingle",
        "component as other",
        "node as a",
        "size as other_size",
        "rest as other_rest",
    ).filter(f"{100 + min_percent} * other_rest >= {2 * min_percent} * other_size")
    component_bounds = stored(
        index_postings.groupBy("shingle", "other").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_rest").alias("other_rest"),
        )
    )
    is_candidate = F.expr("other_size <= size") & _passes_position_filter(min_percent)
    probe_postings = stored(
        postings.join(component_bounds, "shingle")
        .filter(F.expr("other <> component") & is_candidate)
        .select("shingle", "other", "node", "size", "rest")
    )
    pairs = index_postings.join(
        broadcast_if_small(probe_postings), ["shingle", "other"]
    )
    return pairs.filter(is_candidate).selectExpr("a", "node as b")


def _all_candidate_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return all pairs that pass the prefix and position filters."""
    index_postings = postings.toDF("shingle", "a", "other_size", "other_rest")
    index_postings = index_postings.withColumn(
        "block", F.expr(f"pmod(hash(a), {PAIR_BLOCKS})")
    )
    probe_postings = postings.withColumn(
        "block", F.expr(f"explode(sequence(0, {PAIR_BLOCKS - 1}))")
    )
    pairs = probe_postings.join(index_postings.hint("merge"), ["shingle", "block"])
    return pairs.filter(
        F.expr("a < node") & _passes_position_filter(min_percent)
    ).selectExpr("a", "node as b")


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidates that pass every random prefix filter and meet the Jaccard threshold."""
    # Spark underestimates array columns, so choose the join strategy from the full table's size.
    join_strategy = "broadcast" if is_broadcastable(shingle_sets) else "merge"

    def join_set_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        lookup = shingle_sets.select("node", *columns).hint(join_strategy)
        other_lookup = lookup.toDF("a", *(f"other_{name}" for name in columns))
        return pairs.join(lookup.toDF("b", *columns), "b").join(other_lookup, "a")

    pairs = candidates.selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct()
    prefix_overlaps = F.zip_with(
        "random_prefixes", "other_random_prefixes", F.arrays_overlap
    )
    pairs = join_set_columns(pairs, "random_prefixes").filter(
        ~F.array_contains(prefix_overlaps, False)
    )
    return (
        join_set_columns(pairs.select("a", "b"), "doc_id", "size", "shingles")
        .withColumn("common", F.size(F.array_intersect("shingles", "other_shingles")))
        .filter(_meets_jaccard_threshold("common", min_percent))
        .withColumn("jaccard", F.expr("common / (size + other_size - common)"))
        .select("a", "b", "doc_id", "other_doc_id", "jaccard")
    )


def _find_components(links: DataFrame) -> DataFrame:
    endpoints = "explode(array(a, b))"
    return connected_components(
        links.selectExpr("*", f"{endpoints} as src")
        .selectExpr("src", f"{endpoints} as dst")
        .distinct()
    )


def run_similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its class of exact and near duplicates."""
    classes = with_similarity_classes(read_documents(spark, data_dir))
    return classes.select("doc_id", "n_shingles", "component_id")
