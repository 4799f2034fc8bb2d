"""Language identification: detect the languages in a document and estimate their proportions.

Each language is modelled as a distribution over hashed character trigrams, counted across all labelled documents.
A document is a mixture: each span of a few words is drawn from one language, and its likelihood is the product
of its trigram probabilities. Expectation-maximisation (EM) estimates the mixture weights. Forward selection
then adds languages in descending order of weight, refits the mixture for each set, and selects the set with
the highest likelihood after a per-language penalty (the Bayesian information criterion, BIC).

An extra background component, uniform over all trigrams, absorbs text that matches no known language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factorloom.llm.batches import map_text_batches, chunk_record_batches, sanitize_text
from factorloom.llm.words import (
    lengths_to_bounds,
    to_code_points,
    lower_case,
    bounds_to_segment_ids,
    concat_ranges,
    translate,
)

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# A prime close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPAN_NGRAMS = 32
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model with one row of per-bucket log probabilities for each known language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def infer(self, column: str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``known_share`` and ``mixture``, inferred from the full text.

        ``mixture`` lists the selected known languages with their weights, and ``known_share`` is the sum of
        those weights. ``lang_pred`` is the known language with the largest weight, or the most likely one if all
        weights are zero; ties are broken by name. ``score`` is its weight. The result is ``und`` with zero weights
        if the text is null or contains no letters, or if the model has no languages.
        """
        schema = "lang_pred string, score double, known_share double, mixture array<struct<lang string, share double>>"
        return map_text_batches(lambda: self._infer, schema, column)

    def _infer(self, texts: list[str]) -> pa.Array:
        buckets, bounds = _compute_ngram_buckets(texts)
        scorable = np.flatnonzero(np.diff(bounds) * len(self.languages))
        weights = np.zeros((len(texts), len(self.languages)))
        predicted = np.full(len(texts), len(self.languages))
        if len(scorable):
            spans = _Spans.of(
                self.log_probabilities, buckets, np.diff(bounds)[scorable]
            )
            weights[scorable] = spans.select_mixture()[:-1].T
            most_likely = spans.total(spans.log_likelihoods[:-1]).argmax(axis=0)
            predicted[scorable] = np.where(
                weights[scorable].any(axis=1),
                weights[scorable].argmax(axis=1),
                most_likely,
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        rows, columns = np.nonzero(weights)
        offsets = lengths_to_bounds(np.count_nonzero(weights, axis=1)).astype(np.int32)
        components = pa.StructArray.from_arrays(
            [labels.take(columns), pa.array(weights[rows, columns])], ["lang", "share"]
        )
        fields = {
            "lang_pred": labels.take(predicted),
            "score": pa.array(weights.max(axis=1, initial=0).clip(0, 1)),
            "known_share": pa.array(weights.sum(axis=1).clip(0, 1)),
            "mixture": pa.ListArray.from_arrays(offsets, components),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def fit(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a trigram model on texts with a known ``lang``. Raise ``ValueError`` if ``max_languages`` is exceeded."""
    labelled = documents.filter(col("lang") != UNDETERMINED).select(
        "lang", sanitize_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, occurrences long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    languages = totals.sort_by("lang")["lang"].unique()
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["occurrences"].to_numpy()
    # Witten-Bell smoothing: estimate the probability of an unseen trigram from the number of distinct ones observed.
    distinct_counts = np.count_nonzero(counts, axis=1, keepdims=True)
    probabilities = (counts + distinct_counts / _NUM_BUCKETS) / (
        counts.sum(axis=1, keepdims=True) + distinct_counts
    )
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(probabilities).astype(np.float32)
    )


def with_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace a column for each field of ``LanguageModel.infer``. Duplicate rows are preserved."""
    prediction = model.infer()
    return documents.withColumns(
        {
            name: prediction[name]
            for name in ("lang_pred", "score", "known_share", "mixture")
        }
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows where known languages together make up at least ``min_share`` of the text.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(r"\p{L}"))
    return documents.filter(model.infer()["known_share"] >= min_share)


@dataclass(frozen=True)
class _Spans:
    """Spans for a batch of documents. Matrices have one row per component and one column per span or document."""

    log_likelihoods: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, log_probabilities: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
    ) -> "_Spans":
        span_counts = np.maximum(lengths // _SPAN_NGRAMS, 1)
        bounds = lengths_to_bounds(span_counts)
        doc_indices = bounds_to_segment_ids(bounds)
        span_indices = np.arange(len(doc_indices)) - bounds[doc_indices]
        starts = (
            lengths_to_bounds(lengths)[doc_indices]
            + span_indices * lengths[doc_indices] // span_counts[doc_indices]
        )
        sizes = np.diff(starts, append=len(buckets))
        log_likelihoods = [
            np.add.reduceat(log_probs.take(buckets), starts)
            for log_probs in log_probabilities
        ]
        return cls(
            np.array([*log_likelihoods, -np.log(_NUM_BUCKETS) * sizes]), sizes, bounds
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over the spans of each document."""
        return np.add.reduceat(values, self.bounds[:-1], axis=-1)

    def of_documents(self, doc_indices: np.ndarray) -> "_Spans":
        """Return the spans of the given documents."""
        span_counts = np.diff(self.bounds)[doc_indices]
        span_indices = concat_ranges(self.bounds[doc_indices], span_counts)
        return _Spans(
            self.log_likelihoods[:, span_indices],
            self.sizes[span_indices],
            lengths_to_bounds(span_counts),
        )

    def fit_mixture(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's enabled components and return its mixture weights and log likelihood."""
        span_counts = np.diff(self.bounds)
        log_likelihoods = np.where(
            component_mask.repeat(span_counts, axis=1), self.log_likelihoods, -np.inf
        )
        log_max = log_likelihoods.max(axis=0)
        likelihoods = np.exp(log_likelihoods - log_max)
        weights = component_mask / component_mask.sum(axis=0)
        # Track convergence per document so that results do not depend on the rest of the batch.
        is_active = np.ones(len(span_counts), bool)
        for _ in range(_MAX_ITERATIONS):
            joint = likelihoods * weights.repeat(span_counts, axis=1)
            new_weights = np.where(
                is_active, self.total(joint / joint.sum(axis=0)) / span_counts, weights
            )
            is_active = np.abs(new_weights - weights).max(axis=0) > _TOLERANCE
            weights = new_weights
            if not is_active.any():
                break
        return weights, self.total(
            log_max
            + np.log((likelihoods * weights.repeat(span_counts, axis=1)).sum(axis=0))
        )

    def select_mixture(self) -> np.ndarray:
        """Return each document's mixture weights after greedily adding components while the BIC improves."""
        doc_log_likelihoods = self.total(self.log_likelihoods)
        full_weights, _ = self.fit_mixture(np.ones(doc_log_likelihoods.shape, bool))
        selected_mask = np.arange(len(doc_log_likelihoods))[
            :, None
        ] == doc_log_likelihoods.argmax(axis=0)
        weights = selected_mask.astype(float)
        best_log_likelihood = doc_log_likelihoods.max(axis=0)
        penalties = np.log(self.total(self.sizes)) / 2
        active_docs = np.arange(doc_log_likelihoods.shape[1])
        for _ in range(len(doc_log_likelihoods) - 1):
            new_mask = selected_mask[:, active_docs]
            new_mask[
                np.where(new_mask, -1, full_weights[:, active_docs]).argmax(axis=0),
                np.arange(len(active_docs)),
            ] = True
            new_weights, log_likelihood = self.of_documents(active_docs).fit_mixture(
                new_mask
            )
            improved = (
                log_likelihood - penalties[active_docs]
                > best_log_likelihood[active_docs]
            )
            active_docs = active_docs[improved]
            if not len(active_docs):
                break
            selected_mask[:, active_docs], weights[:, active_docs] = (
                new_mask[:, improved],
                new_weights[:, improved],
            )
            best_log_likelihood[active_docs] = log_likelihood[improved]
        return weights


def _normalize_character(character: str) -> int:
    return lower_case(character) if character.isalpha() else _SPACE


def _compute_ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the text bounds. Non-letters become spaces."""
    code_points, bounds = to_code_points(texts)
    (letters,) = translate(code_points, _normalize_character)
    padded = np.pad(letters, _NGRAM_SIZE // 2, constant_values=_SPACE)
    hashes = np.zeros(len(letters), np.uint32)
    for shift in range(_NGRAM_SIZE):
        hashes ^= padded[shift : shift + len(letters)]
        hashes *= _HASH_MULTIPLIER
    positions = np.flatnonzero(letters != _SPACE)
    return (hashes.take(positions) >> (32 - _BUCKET_BITS)).astype(
        np.intp
    ), np.searchsorted(positions, bounds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in chunk_record_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            buckets, _ = _compute_ngram_buckets(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            )
            counts[language] = counts.get(language, 0) + np.bincount(
                buckets, minlength=_NUM_BUCKETS
            )
    for language, occurrences in counts.items():
        buckets = np.flatnonzero(occurrences)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "occurrences": occurrences[buckets]}
        )
