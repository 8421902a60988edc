"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Tokens are summed per *cell*, a combination of one level from each dimension. Iterative proportional
fitting (raking) rescales the cell weights to each dimension's targets in turn until convergence.
Weights are capped at 1 during fitting, so they are valid probabilities and no document is repeated.
Each document is then sampled by hash with its cell's probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import read_documents, unwrap_rows, wrap_rows
from farelake.llm.runtime import prepare_workers, stored, materialise_with_metrics
from farelake.llm.words import TERM_NORMALISATION_TABLE, sizes_to_offsets, split_words
from farelake.operators.sizing import broadcast_if_small

MAX_CELLS = 1_000_000
MAX_ITERATIONS = 300
# Raking stops when every level is within this relative tolerance of its target.
TOLERANCE = 1e-4
TOPIC_BITS = 3

_BUDGET_SHRINK_FACTOR = 0.97
_MIN_TOPIC_WORD_BYTES = 6


@dataclass(frozen=True)
class Mixture:
    """The target composition of a sample."""

    dimensions: Sequence[str] = ("source", "lang", "topic")
    # Relative weights by level, for any of the dimensions. Unlisted levels get zero weight.
    targets: Mapping[str, Mapping[Any, float]] = field(default_factory=dict)
    # Dimensions without targets use their token shares to this power, which upweights rare levels.
    smoothing: float = 0.7
    # Number of tokens to sample. If None or infeasible, use the maximum that the shares allow.
    token_budget: int | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.targets) - set(self.dimensions):
            raise ValueError(f"targets for unknown dimensions: {sorted(unknown)}")
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("target weights must not be negative")


class _Marginal(NamedTuple):
    """One dimension's marginal: the level index of each cell and the target share of each level."""

    levels: np.ndarray
    shares: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.levels, values, len(self.shares))


def fit_probabilities(
    docs: DataFrame, mixture: Mixture, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Return each `cell` with its total `tokens` and fitted sampling `probability`.

    Targets for levels missing from the corpus are ignored. If targets conflict, as when a source
    has only one language, the first dimension is matched exactly and raking approximates the rest.
    Raises `ValueError` if there are more than `MAX_CELLS` cells.
    """
    weight = F.greatest(F.col(tokens_col), F.lit(1))
    cells = docs.groupBy(_cell_key(mixture).alias("cell")).agg(
        F.sum(weight).alias("tokens")
    )
    cells, metrics = materialise_with_metrics(cells, cells=F.count("*"))
    if metrics["cells"] > MAX_CELLS:
        raise ValueError(
            f"{metrics['cells']} cells are too many to fit; merge the small levels"
        )
    table = cells.orderBy("cell").toArrow().combine_chunks()
    sizes = table["tokens"].to_numpy().astype(float)
    marginals = [
        _build_marginal(levels, sizes, mixture.targets.get(name), mixture.smoothing)
        for name, levels in zip(
            mixture.dimensions, table["cell"].flatten(), strict=True
        )
    ]
    probabilities = _calibrate(sizes, marginals[::-1], mixture.token_budget)
    return stored(
        docs.sparkSession.createDataFrame(
            table.append_column("probability", pa.array(probabilities))
        )
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each document's `probability` from `fit_probabilities` and a `sampled` flag.

    The random draw depends only on `doc_id`, `text` and the seed, so it is deterministic across
    reruns and task retries, and duplicate rows get the same result. Null is a separate level, and
    a null or zero token count is treated as one. Other columns pass through unless their names
    collide with an output column.
    """
    probabilities = fit_probabilities(docs, mixture, tokens_col).drop("tokens")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    rows = wrap_rows(docs, cell=_cell_key(mixture), draw=draw)
    rows = rows.join(broadcast_if_small(probabilities), "cell")
    return unwrap_rows(
        rows, probability=F.col("probability"), sampled=F.expr("draw < probability")
    )


def with_tokens_and_topic(docs: DataFrame) -> DataFrame:
    """Add `n_tokens` (the word count) and a derived `topic` for a corpus without topic labels.

    The topic is a short SimHash of the text's longer words, so texts with similar vocabulary tend
    to share a topic. Null and empty texts get topic 0.
    """
    prepare_workers(docs.sparkSession)
    # Mark the UDF non-deterministic so Spark doesn't duplicate the call during predicate pushdown.
    profile_udf = F.arrow_udf(
        _profile_texts, "n_tokens bigint, topic bigint"
    ).asNondeterministic()
    rows = wrap_rows(docs, profile=profile_udf("text"))
    return unwrap_rows(
        rows, n_tokens=F.col("profile.n_tokens"), topic=F.col("profile.topic")
    )


def _profile_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts, TERM_NORMALISATION_TABLE)
    long_indices = np.flatnonzero(words.ends - words.starts >= _MIN_TOPIC_WORD_BYTES)
    hashes = (
        words._replace(starts=words.starts[long_indices], ends=words.ends[long_indices])
        .hashes()
        .view("i8")
    )
    offsets = np.searchsorted(long_indices, words.first)
    topics = sum(
        (2 * np.diff(sizes_to_offsets(hashes >> bit & 1)[offsets]) > np.diff(offsets))
        << bit
        for bit in range(TOPIC_BITS)
    )
    return pa.StructArray.from_arrays([words.counts(), topics], ["n_tokens", "topic"])


def _cell_key(mixture: Mixture) -> Column:
    return F.struct(*mixture.dimensions)


def _build_marginal(
    levels: pa.ChunkedArray,
    sizes: np.ndarray,
    targets: Mapping | None,
    smoothing: float,
) -> _Marginal:
    encoded = levels.combine_chunks().dictionary_encode(null_encoding="encode")
    level_indices = encoded.indices.to_numpy()
    if targets is None:
        return _Marginal(level_indices, np.bincount(level_indices, sizes) ** smoothing)
    weights = [targets.get(level, 0) for level in encoded.dictionary.to_pylist()]
    return _Marginal(level_indices, np.array(weights, float))


def _calibrate(
    sizes: np.ndarray, marginals: list[_Marginal], budget: int | None
) -> np.ndarray:
    """Compute probabilities for the largest sample within budget that meets the feasible shares."""
    is_eligible = np.prod(
        [marginal.shares[marginal.levels] > 0 for marginal in marginals], axis=0
    )
    if not is_eligible.any():
        return np.zeros(len(sizes))
    uncapped, _ = _rake(
        sizes, is_eligible.astype(float), marginals, 1.0, ceiling=np.inf
    )
    uncapped /= uncapped @ sizes
    feasible = [
        marginal._replace(shares=marginal.sums(uncapped * sizes))
        for marginal in marginals
    ]
    # The total is limited by the tokens available per level, or per cell with uncapped weights.
    max_total = 1 / max(
        np.max(marginal.shares / marginal.sums(sizes)) for marginal in feasible
    )
    total = max_total if budget is None else min(budget, max_total)
    fallback_total = min(total, 1 / uncapped.max())
    while total > fallback_total:
        capped, converged = _rake(sizes, uncapped * total, feasible, total, ceiling=1.0)
        if converged:
            return capped
        total *= _BUDGET_SHRINK_FACTOR
    return np.minimum(uncapped * fallback_total, 1.0)


def _rake(
    sizes: np.ndarray,
    weights: np.ndarray,
    marginals: list[_Marginal],
    total: float,
    ceiling: float,
) -> tuple[np.ndarray, bool]:
    """Fit weights capped at `ceiling` to each level's share of `total`, and report convergence."""
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for marginal in marginals:
            actual = marginal.sums(sizes * np.minimum(weights, ceiling))
            has_tokens = actual > 0
            target = total * marginal.shares / marginal.shares[has_tokens].sum()
            factors = np.divide(
                target, actual, out=np.ones(len(target)), where=has_tokens
            )
            weights = weights * factors[marginal.levels]
            max_error = max(max_error, np.abs(factors - 1).max())
        if max_error <= TOLERANCE:
            break
    return np.minimum(weights, ceiling), max_error <= TOLERANCE


def run_mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and flags for smoothed source, language and topic shares."""
    mixed = mix_documents(with_tokens_and_topic(read_documents(spark, data_dir)))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )
