"""Compression-based toxicity classifier using zstandard dictionaries.

One dictionary is trained on toxic passages and one on non-toxic text. Each text is split into windows of eight
consecutive words, and each window is compressed twice: with the non-toxic dictionary alone, and with the toxic
dictionary prepended. Even toxic text is mostly neutral words, which cost the same both times and add no noise. A window
is flagged when the bytes saved reach a calibrated threshold. The score increases with the count and density of flags in
the text's most flagged span, so repeating an insult never lowers it.

Encoding a match takes about as many bytes as a short word. Every word is therefore lower-cased and encoded as a
fixed-width 16-byte code, so that a four-letter insult saves as much as a long one.

Labels are document-level, so toxic passages are extracted around words that are overrepresented in toxic documents.
Thresholds and scores are calibrated out of fold, on documents held out from the toxic dictionary's training data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from factorloom.llm.batches import map_text_batches, chunk_slices, release_memory
from factorloom.llm.classifying import (
    sample_labelled_texts,
    sigmoid,
    with_predicted_label,
)
from factorloom.llm.words import (
    Words,
    lengths_to_bounds,
    ngram_hashes,
    bounds_to_segment_ids,
    concat_ranges,
)

THRESHOLD = 0.7
WINDOW_WORDS = 8
SPAN_WINDOWS = 25
# Zero padding after each window. zstd skips matching at the end of its input and stores incompressible input raw.
PADDING_WORDS = 2

_FOLDS = 5
_CODE_BYTES = 16
_CONTEXT_WORDS = 1
_SEGMENT_BYTES = 2 * _CODE_BYTES
_NON_TOXIC_DICT_BYTES = 2**18
_TOXIC_DICT_BYTES_PER_WORD = 10 * _SEGMENT_BYTES
# The dictionary trainer rejects anything smaller.
_MIN_DICTIONARY_BYTES, _MIN_PASSAGES = 1024, 64
_STEM_CHARACTERS = 5
_FAMILY_SHINGLE_WORDS = 5
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_MIN_LIFT = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the minimum bytes saved to flag a window, and the Platt scaling coefficients."""

    toxic: bytes
    ordinary: bytes
    min_saving: int
    coefficients: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the toxicity probability of each text, without truncation. Null or wordless texts score 0."""
        return map_text_batches(self.scorer, "double", column)

    def scorer(self) -> Callable[[list[str]], pa.Array]:
        """Return a function that scores a batch of texts."""
        compute_savings = _make_savings_fn(self.toxic, self.ordinary)

        def score_batch(texts: list[str]) -> pa.Array:
            words = Words.of(texts)
            windows, window_counts = _build_windows(words.hashes(), words.bounds)
            features = _compute_features(
                _compute_window_flags(compute_savings(windows), self.min_saving),
                window_counts,
            )
            return pa.array(
                np.where(window_counts > 0, sigmoid(features @ self.coefficients), 0)
            )

        return score_batch


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Learn ``labels.toxic`` from a sample of at most ``max_documents`` whole texts and ``max_bytes`` in all.

    Without examples of both classes nothing can be told apart, and every text scores 0. If no word sets the
    toxic examples apart, every text with a word gets the share of toxic labels as its score.
    """
    sample = sample_labelled_texts(documents, labels, "toxic", max_documents, max_bytes)
    return fit_toxicity_model(sample.toArrow().sort_by("lot"))


def fit_toxicity_model(sample: pa.Table) -> ToxicityModel:
    """Fit a model on an Arrow table with ``text``, ``label`` and ``weight`` columns."""
    if len(sample["label"].unique()) < 2:
        return ToxicityModel(b"", b"", 1, np.array([-np.inf, 0, 0]))
    release_memory()
    examples = _Examples.of(sample)
    non_toxic_dict = examples.ordinary_dictionary()
    windows, window_counts = _build_windows(examples.codes, examples.bounds)

    savings = np.zeros(len(windows), np.int64)
    for fold in range(_FOLDS):
        train_mask = examples.families % _FOLDS != fold
        toxic_dict = examples.toxic_dictionary(train_mask, non_toxic_dict)
        holdout_mask = ~train_mask.repeat(window_counts)
        savings[holdout_mask] = _make_savings_fn(toxic_dict, non_toxic_dict)(
            windows[holdout_mask]
        )
    min_saving = examples.calibrate_threshold(savings, window_counts)
    # Long texts get flags by chance. Add one synthetic flagged non-toxic document in case the sample is too small to show this.
    features = _compute_features(
        np.append(_compute_window_flags(savings, min_saving), 1),
        np.append(window_counts, SPAN_WINDOWS),
    )
    weights = examples.shares * sample["weight"].to_numpy()
    coefficients = _fit_platt_scaling(
        features,
        np.append(examples.is_toxic, False),
        np.append(weights / weights.mean(), 1),
    )
    return ToxicityModel(
        examples.toxic_dictionary(True, non_toxic_dict),
        non_toxic_dict,
        min_saving,
        coefficients,
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 at or above the threshold), keeping all rows, including duplicates."""
    return with_predicted_label(documents, model.score(), threshold)


def without_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score below the threshold, preserving the schema."""
    return documents.filter(model.score() < threshold)


def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a window compressor that ignores the dictionary's entropy tables, so only matches save bytes."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=22,
        hash_log=20,
        chain_log=20,
        search_log=4,
        min_match=zstandard.MINMATCH_MAX,
        write_content_size=False,
        write_dict_id=False,
    )
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _build_windows(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into windows, returning zero-padded rows of word codes and the window count per document."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW_WORDS)
    sizes = np.minimum(
        lengths.repeat(counts)
        - concat_ranges(np.zeros_like(counts), counts) * WINDOW_WORDS,
        WINDOW_WORDS,
    )
    windows = np.zeros((len(sizes), WINDOW_WORDS + PADDING_WORDS), "<u8")
    windows[np.arange(windows.shape[1]) < sizes[:, None]] = codes
    return windows, counts


@dataclass(frozen=True)
class _Examples:
    """Labelled training documents. Each near-duplicate cluster in ``families`` has a total weight of 1 and stays in one fold.

    Tokens are stored as hashes in ``codes``, for the compressor, and as vocabulary IDs in ``words``, which index
    ``stems``. ``holders`` and ``held`` are parallel arrays of the distinct (document ID, word ID) pairs.
    """

    codes: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    holders: np.ndarray
    held: np.ndarray
    is_toxic: np.ndarray
    families: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table) -> "_Examples":
        texts, vocabulary, doc_codes, doc_word_ids = (
            sample["text"].combine_chunks(),
            {},
            [],
            [],
        )
        for chunk in chunk_slices(texts):
            words = Words.of(texts[chunk].to_pylist())
            word_ids = np.array(
                [
                    vocabulary.setdefault(word, len(vocabulary))
                    for word in words.vocabulary()
                ],
                np.int32,
            )
            doc_word_ids += np.split(word_ids[words.codes], words.bounds[1:-1])
            doc_codes += np.split(words.hashes(), words.bounds[1:-1])
        min_hashes = [
            ngram_hashes(codes, min(len(codes), _FAMILY_SHINGLE_WORDS)).min()
            for codes in doc_codes
        ]
        _, cluster_ids, cluster_sizes = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        stems = (
            pa.array([word[:_STEM_CHARACTERS] for word in vocabulary], pa.string())
            .dictionary_encode()
            .indices
        )
        distinct_word_ids = list(map(np.unique, doc_word_ids))
        return cls(
            codes=np.concatenate(doc_codes),
            bounds=lengths_to_bounds(list(map(len, doc_codes))),
            words=np.concatenate(doc_word_ids),
            stems=stems.to_numpy(),
            holders=np.arange(len(distinct_word_ids), dtype=np.int32).repeat(
                list(map(len, distinct_word_ids))
            ),
            held=np.concatenate(distinct_word_ids),
            is_toxic=sample["label"].to_numpy() == 1,
            families=cluster_ids,
            shares=1 / cluster_sizes[cluster_ids],
        )

    def votes(
        self,
        doc_ids: np.ndarray,
        values: np.ndarray,
        num_bins: int,
        doc_mask: np.ndarray | bool,
    ) -> list[np.ndarray]:
        """Return weighted counts of each value in the selected documents, as ``[toxic, non-toxic]``."""
        weights = (
            self.shares * (doc_mask & (self.is_toxic == label))
            for label in (True, False)
        )
        return [np.bincount(values, weight[doc_ids], num_bins) for weight in weights]

    def telling_words(self, doc_mask: np.ndarray | bool) -> np.ndarray:
        """Return a mask of toxic keywords: words overrepresented, directly or by stem, in the selected toxic documents."""
        toxic, non_toxic = self.votes(
            self.holders, self.held, len(self.stems), doc_mask
        )
        has_toxic_stem = _is_overrepresented(
            np.bincount(self.stems, toxic), np.bincount(self.stems, non_toxic)
        )[self.stems]
        return _is_overrepresented(toxic, non_toxic) | (
            has_toxic_stem & (_lift(toxic, non_toxic) >= _MIN_LIFT)
        )

    def ordinary_dictionary(self) -> bytes:
        """Train a dictionary on the full text of all non-toxic documents, with toxic keywords removed."""
        keep_mask = (
            ~self.is_toxic.repeat(np.diff(self.bounds))
            & ~self.telling_words(True)[self.words]
        )
        return _train_dictionary(
            self.codes[keep_mask],
            np.unique(lengths_to_bounds(keep_mask)[self.bounds]),
            _NON_TOXIC_DICT_BYTES,
        )

    def toxic_dictionary(
        self, doc_mask: np.ndarray | bool, non_toxic_dict: bytes
    ) -> bytes:
        """Train a dictionary on the passages around keywords in the selected toxic documents, sized by keyword count.

        Rare context words missing from ``non_toxic_dict`` are dropped, since they would be scored as toxic.
        """
        is_keyword = self.telling_words(doc_mask)
        positions = np.flatnonzero(
            is_keyword[self.words]
            & (doc_mask & self.is_toxic).repeat(np.diff(self.bounds))
        )
        # The trainer picks one segment per chunk of its input, so shuffle to spread each keyword's passages across chunks.
        positions = np.random.default_rng(0).permutation(positions)
        doc_ids = np.searchsorted(self.bounds, positions, "right") - 1
        starts = np.maximum(positions - _CONTEXT_WORDS, self.bounds[doc_ids])
        lengths = (
            np.minimum(positions + _CONTEXT_WORDS + 1, self.bounds[doc_ids + 1])
            - starts
        )
        passage_positions = concat_ranges(starts, lengths)
        non_toxic_codes = np.ndarray(
            max(len(non_toxic_dict) - _CODE_BYTES, 0),
            "<u8",
            non_toxic_dict,
            strides=(1,),
        )
        keep_mask = is_keyword[self.words[passage_positions]] | np.isin(
            self.codes[passage_positions], non_toxic_codes
        )
        passages = (
            self.codes[passage_positions[keep_mask]],
            lengths_to_bounds(keep_mask)[lengths_to_bounds(lengths)],
        )
        return _train_dictionary(
            *passages, _TOXIC_DICT_BYTES_PER_WORD * int(is_keyword.sum())
        )

    def calibrate_threshold(
        self, savings: np.ndarray, window_counts: np.ndarray
    ) -> int:
        """Return the savings threshold that best separates windows by document label, taking the median of near ties."""
        histograms = self.votes(
            bounds_to_segment_ids(lengths_to_bounds(window_counts)),
            savings.clip(0, _CODE_BYTES),
            _CODE_BYTES + 1,
            True,
        )
        splits = (
            [np.add.reduceat(histogram, [0, threshold]) for histogram in histograms]
            for threshold in range(1, _CODE_BYTES + 1)
        )
        split_scores = np.array(
            [
                _log_likelihood_ratio(*split).sum() * (_lift(*split)[1] > 1)
                for split in splits
            ]
        )
        return 1 + int(
            np.median(np.flatnonzero(split_scores >= 0.99 * split_scores.max()))
        )


def _lift(toxic: np.ndarray, non_toxic: np.ndarray) -> np.ndarray:
    """Return each item's smoothed ratio of toxic to non-toxic frequency, adding one to its non-toxic count."""
    return toxic / (non_toxic + 1) * (non_toxic.sum() + 1) / (toxic.sum() + 1)


def _log_likelihood_ratio(toxic: np.ndarray, non_toxic: np.ndarray) -> np.ndarray:
    """Return each item's log-likelihood ratio of per-class rates against a single pooled rate."""
    pooled = toxic + non_toxic
    ratio = np.zeros(len(toxic))
    for counts in (toxic, non_toxic):
        nonzero = counts > 0
        ratio[nonzero] += counts[nonzero] * np.log(
            counts[nonzero] * pooled.sum() / (pooled[nonzero] * counts.sum())
        )
    return ratio.clip(0)


def _is_overrepresented(toxic: np.ndarray, non_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of items whose frequency in toxic text meets both the significance and lift thresholds."""
    return (_log_likelihood_ratio(toxic, non_toxic) >= _MIN_LOG_LIKELIHOOD_RATIO) & (
        _lift(toxic, non_toxic) >= _MIN_LIFT
    )


def _encode_words(codes: np.ndarray) -> np.ndarray:
    """Encode each word for the compressor as its hash followed by the byte-swapped hash."""
    return np.stack([codes, codes.byteswap()], axis=-1).ravel()


def _train_dictionary(codes: np.ndarray, bounds: np.ndarray, dict_size: int) -> bytes:
    """Train a zstandard dictionary on the passages delimited by ``bounds``. Return empty bytes if there are none."""
    if not (
        passages := [
            _encode_words(codes[start:end]).tobytes() for start, end in pairwise(bounds)
        ]
    ):
        return b""
    passages *= -(-_MIN_PASSAGES // len(passages))
    params = dict(k=_SEGMENT_BYTES, d=8, f=22, split_point=1.0, level=1)
    return zstandard.train_dictionary(
        max(dict_size, _MIN_DICTIONARY_BYTES), passages, **params
    ).as_bytes()


def _make_savings_fn(
    toxic_dict: bytes, non_toxic_dict: bytes
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the bytes saved per window by adding the toxic dictionary."""
    baseline_compressor = build_compressor(non_toxic_dict)
    toxic_compressor = build_compressor(toxic_dict + non_toxic_dict)

    def compute_savings(windows: np.ndarray) -> np.ndarray:
        payloads = (
            _encode_words(windows).view(f"V{windows.shape[1] * _CODE_BYTES}").tolist()
        )
        return _lengths(baseline_compressor, payloads) - _lengths(
            toxic_compressor, payloads
        )

    return compute_savings


def _lengths(
    compressor: zstandard.ZstdCompressor, payloads: Sequence[bytes]
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, payloads)), np.int64, len(payloads)
    )


def _compute_window_flags(savings: np.ndarray, min_saving: int) -> np.ndarray:
    """Count flags per window: one for reaching ``min_saving``, plus one per additional ``_CODE_BYTES`` saved."""
    return np.maximum((savings - min_saving) // _CODE_BYTES + 1, 0)


def _compute_features(flags: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Build per-document features: an intercept and the square roots of the peak span's flag count and density."""
    flagged_windows = np.arange(len(flags)).repeat(flags)
    doc_ids = (
        np.searchsorted(lengths_to_bounds(window_counts), flagged_windows, "right") - 1
    )
    positions = flagged_windows + doc_ids * SPAN_WINDOWS
    max_flags = np.zeros(len(window_counts))
    np.maximum.at(
        max_flags,
        doc_ids,
        np.searchsorted(positions, positions + SPAN_WINDOWS)
        - np.arange(len(positions)),
    )
    density = np.minimum(max_flags / window_counts.clip(1, SPAN_WINDOWS), 1)
    return np.sqrt(np.column_stack([np.ones(len(window_counts)), max_flags, density]))


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling with Newton's method. A small ridge penalty keeps coefficients finite on separable classes.

    Features must not lower the score, so any with a negative coefficient is dropped and the model is refitted.
    """
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([0.01] + [0.3] * (features.shape[1] - 1))
    for _ in range(50):
        scores = sigmoid(features @ coefficients)
        hessian = features.T * (weights * scores * (1 - scores)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - scores)) - ridge @ coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    keep_mask = np.append(True, coefficients[1:] >= 0)
    return (
        coefficients
        if keep_mask.all()
        else _fit_platt_scaling(features * keep_mask, labels, weights)
    )
