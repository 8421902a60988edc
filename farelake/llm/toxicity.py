"""Toxicity classification based on compression distance.

Two zstandard dictionaries are trained, one on toxic and one on non-toxic documents. Each window of
a text is compressed with both, and the bytes saved by the toxic dictionary are the window's *gain*.
A gain threshold and a logistic regression over the windows that meet it are calibrated on
documents held out from dictionary training.

Toxic documents consist mostly of non-toxic words, so two steps reduce noise. Words and stems are
hashed to fixed-width codes before compression, which prevents spurious partial-word matches. Each
dictionary also contains only its class's discriminative codes (*markers*), rather than the most
frequent ones.
"""

import itertools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    read_documents,
    read_labels,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from farelake.llm.runtime import prepare_workers
from farelake.llm.words import (
    TERM_NORMALISATION_TABLE,
    hash_ngrams,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    count_values,
)

WINDOW_CODES = 48
# Prefixes of longer words are also hashed, so that unseen inflections still match.
STEM_BYTES = (5, 7)
DICTIONARY_CODES = 4096
CALIBRATION_FOLDS = 5
GAIN_THRESHOLDS = range(1, 11)

# A code is a class marker if its rate is at least MARKER_RATIO times that in the other class and
# its log-likelihood ratio (LLR) against equal rates meets a threshold. Calibration selects that
# threshold: small samples can't reach a high LLR, while large ones reach a low LLR by chance.
MARKER_RATIO = 25
MARKER_EVIDENCE_THRESHOLDS = (8.0, 6.0, 4.0)

# Zstandard stores a block uncompressed unless enough bytes are saved, and skips match search in the
# trailing bytes. Zero-padding each window avoids both, so every match affects the compressed size.
_MARGIN_CODES = 4
_TEXT_BATCH_SIZE = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Trained compression dictionaries, window gain threshold and logistic regression weights."""

    ordinary_dictionary: bytes
    toxic_dictionary: bytes
    gain_threshold: int
    weights: tuple[float, ...]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        windows, offsets = _build_windows(texts)
        gains = _compute_compression_gains(
            windows, self.ordinary_dictionary, self.toxic_dictionary
        )
        return _sigmoid(
            _build_features(gains, offsets, self.gain_threshold) @ self.weights
        )


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2500,
    max_text_bytes: int = 16_384,
) -> ToxicityModel:
    """Fit a model on `sample_training_data`. If a class is missing, no text is predicted toxic."""
    sample = sample_training_data(docs, labels, rows_per_class, max_text_bytes)
    examples = sample.toArrow().sort_by("doc_id")
    return fit_model(
        examples["text"].combine_chunks(), examples["toxic"].to_numpy() == 1
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, max_text_bytes: int
) -> DataFrame:
    """Return a stratified sample of documents with `doc_id`, `toxic` (0 or 1) and `text`.

    Selects up to `rows_per_class` rows per class by id hash, then drops texts over
    `max_text_bytes`. Rows are deduplicated by id, keeping the minimum text. Rows with a null id
    or label are ignored, and conflicting labels resolve to toxic.
    """
    labelled = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    non_toxic, toxic = (
        labelled.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .filter(F.octet_length("text") <= max_text_bytes)
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, and `predicted` (1 if `score` >= 0.5).

    Runs in one pass with no shuffle. Null and empty texts have no windows and get the lowest score.
    Duplicate rows get the same score. Other columns pass through unless an output column has the
    same name.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored = wrap_rows(docs, score=score("text"))
    return unwrap_rows(
        scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row of codes per window, and per-text window offsets."""
    codes, code_offsets = _encode_words(texts)
    sizes = np.diff(code_offsets)
    window_offsets = sizes_to_offsets(-(-sizes // WINDOW_CODES))
    flat_windows = np.zeros(window_offsets[-1] * WINDOW_CODES, np.uint64)
    flat_windows[concat_ranges(window_offsets[:-1] * WINDOW_CODES, sizes)] = codes
    padding = ((0, 0), (_MARGIN_CODES, _MARGIN_CODES))
    return np.pad(flat_windows.reshape(-1, WINDOW_CODES), padding), window_offsets


def _compute_compression_gains(
    windows: np.ndarray, non_toxic: bytes, toxic: bytes
) -> np.ndarray:
    return _compute_compressed_sizes(windows, non_toxic) - _compute_compressed_sizes(
        windows, toxic
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash code for each word and each of its stems, and per-text code offsets."""
    words = split_words(texts, TERM_NORMALISATION_TABLE)
    sizes = words.ends - words.starts
    offsets = sizes_to_offsets(1 + np.searchsorted(STEM_BYTES, sizes))
    codes = np.empty(offsets[-1], np.uint64)
    codes[offsets[:-1]] = words.hashes()
    for stem_index, stem_size in enumerate(STEM_BYTES, 1):
        to_stem = np.flatnonzero(sizes > stem_size)
        stems = words._replace(
            starts=words.starts[to_stem], ends=words.starts[to_stem] + stem_size
        )
        codes[offsets[to_stem] + stem_index] = stems.hashes()
    return codes, offsets[words.first]


def _compute_compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    # A target length with the fast strategy disables literal compression; only matches save bytes.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=2, min_match=5, hash_log=16
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def fit_model(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Calibrate by stratified cross-validation, then train the dictionaries on all examples."""
    vocabularies = _build_vocabularies(texts)
    examples = np.array(list(vocabularies), int)
    if is_toxic[examples].all() or not is_toxic[examples].any():
        return ToxicityModel(
            b"", b"", GAIN_THRESHOLDS[0], (-np.log(len(examples) + 2), 0.0, 0.0)
        )

    def train_dictionaries(
        train_indices: np.ndarray,
    ) -> dict[float, tuple[bytes, bytes]]:
        classes = (
            train_indices[~is_toxic[train_indices]],
            train_indices[is_toxic[train_indices]],
        )
        return _build_dictionaries(
            *([vocabularies[i] for i in indices] for indices in classes)
        )

    by_class = examples[np.argsort(is_toxic[examples], kind="stable")]
    folds = [by_class[fold::CALIBRATION_FOLDS] for fold in range(CALIBRATION_FOLDS)]
    features = defaultdict(list)
    for fold in folds:
        windows, offsets = _build_windows(texts.take(fold))
        for min_llr, dictionaries in train_dictionaries(
            np.setdiff1d(examples, fold)
        ).items():
            gains = _compute_compression_gains(windows, *dictionaries)
            for min_gain in GAIN_THRESHOLDS:
                features[min_llr, min_gain].append(
                    _build_features(gains, offsets, min_gain)
                )
    labels = is_toxic[np.concatenate(folds)]
    fits = {
        params: _fit_logistic(np.vstack(rows), labels)
        for params, rows in features.items()
    }
    min_llr, min_gain = best_params = min(fits, key=lambda params: fits[params][0])
    return ToxicityModel(
        *train_dictionaries(examples)[min_llr], min_gain, fits[best_params][1]
    )


def _build_vocabularies(texts: pa.Array) -> dict[int, np.ndarray]:
    """Map each text's index to its distinct codes, dropping near-duplicate texts.

    Duplicates would count as independent evidence. They are detected by their minimum shingle hash.
    """
    by_min_hash: dict[int, tuple[int, np.ndarray]] = {}
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        codes, offsets = _encode_words(texts.slice(start, _TEXT_BATCH_SIZE))
        for text_index, (begin, end) in enumerate(itertools.pairwise(offsets), start):
            text_codes = codes[begin:end]
            min_hash = hash_ngrams(text_codes, min(8, len(text_codes))).min(
                initial=2**64 - 1
            )
            by_min_hash.setdefault(min_hash, (text_index, count_values(text_codes)[0]))
    return dict(by_min_hash.values())


def _build_dictionaries(
    non_toxic: list[np.ndarray], toxic: list[np.ndarray]
) -> dict[float, tuple[bytes, bytes]]:
    """Build the non-toxic and toxic marker dictionaries for each LLR threshold.

    The most frequent markers go last, where matches are cheapest to encode.
    """
    class_counts = [
        count_values(np.concatenate([np.empty(0, np.uint64), *vocabs]))
        for vocabs in (non_toxic, toxic)
    ]
    codes = count_values(
        np.concatenate([class_codes for class_codes, _ in class_counts])
    )[0]
    freqs = np.zeros((2, len(codes)), np.int64)
    for row, (class_codes, counts) in zip(freqs, class_counts, strict=True):
        row[np.searchsorted(codes, class_codes)] = counts

    def build_dict(
        class_freqs: np.ndarray, other_freqs: np.ndarray, min_llr: float
    ) -> bytes:
        markers = np.flatnonzero(_select_markers(class_freqs, other_freqs, min_llr))
        by_frequency = markers[np.argsort(class_freqs[markers], kind="stable")]
        return codes[by_frequency[-DICTIONARY_CODES:]].tobytes()

    return {
        min_llr: (
            build_dict(freqs[0], freqs[1], min_llr),
            build_dict(freqs[1], freqs[0], min_llr),
        )
        for min_llr in MARKER_EVIDENCE_THRESHOLDS
    }


def _select_markers(
    class_freqs: np.ndarray, other_freqs: np.ndarray, min_llr: float
) -> np.ndarray:
    """Return a mask of a class's marker codes, given their document frequencies in both classes."""
    prior = (class_freqs.sum() + 1) / (class_freqs.sum() + other_freqs.sum() + 2)
    totals = np.maximum(class_freqs + other_freqs, 1)
    llr = class_freqs * np.log(np.maximum(class_freqs, 1) / (totals * prior))
    llr += other_freqs * np.log(np.maximum(other_freqs, 1) / (totals * (1 - prior)))
    return (class_freqs / prior >= MARKER_RATIO * other_freqs / (1 - prior)) & (
        llr >= min_llr
    )


def _build_features(
    gains: np.ndarray, offsets: np.ndarray, min_gain: int
) -> np.ndarray:
    """Build per-text features: intercept, log1p of total gain and square root of gain per window.

    Gains below `min_gain` count as zero.
    """
    total = np.diff(sizes_to_offsets(np.where(gains >= min_gain, gains, 0))[offsets])
    per_window = total / np.maximum(np.diff(offsets), 1)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.sqrt(per_window)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge * weights
        )
    log_odds = features @ weights
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(), tuple(
        weights.tolist()
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    model = train_model(docs, read_labels(spark, data_dir).filter(~is_held_out()))
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
