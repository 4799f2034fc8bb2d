"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Tokens are words and runs of punctuation. Features are unigrams and bigrams of both tokens and token shapes
(letter case, length, and whether a token repeats a preceding one). Shape features generalise to unseen
words. Each feature's value is the square root of its relative frequency, so length alone does not affect the score.

In each epoch, every shard of examples runs the online updates in its own task, starting from the shared
state. Spark then averages the per-shard state deltas.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from factorloom.llm.batches import (
    pack_binary_column,
    map_text_batches,
    chunk_record_batches,
    unpack_binary_column,
)
from factorloom.llm.classifying import (
    sample_labelled_texts,
    sigmoid,
    with_predicted_label,
)
from factorloom.llm.words import (
    SEPARATOR,
    SYMBOL,
    Words,
    ngram_hashes,
    bounds_to_segment_ids,
    word_kind,
)
from factorloom.partitioning import repartition_by_keys
from factorloom.sources.scratch import (
    materialize,
    prompt_shuffle_cleanup,
    scratch_scope,
)

THRESHOLD = 0.3

_BUCKET_BITS = 18
_BIAS_INDEX = 2**_BUCKET_BITS
_NGRAM_SIZES = (1, 2)
_SHARD_BYTES = 8 * 2**20


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing term ``beta``, and L1/L2 regularisation strengths."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the adjusted gradient sum ``z`` and the squared gradient sum ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        weights = self.weights(z[buckets], n[buckets])
        gradient = (sigmoid(weights @ values) - label) * values
        old_n = n[buckets]
        new_n = n[buckets] + gradient**2
        z[buckets] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[buckets] = new_n


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature bucket, followed by the bias."""

    weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that each full text is high quality. Null or whitespace-only texts score 0."""
        return map_text_batches(
            lambda: partial(_score_texts, self.weights), "double", column
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_bytes: int = 128 * 2**20,
    epochs: int = 3,
    params: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Learn ``labels.quality`` from a sample of at most ``max_documents`` whole texts and ``max_bytes`` in all.

    Without any example, every text that has a token scores 0.5.
    """
    z = np.zeros(_BIAS_INDEX + 1)
    n = np.zeros(_BIAS_INDEX + 1)
    with scratch_scope(documents.sparkSession), prompt_shuffle_cleanup(
        documents.sparkSession
    ):
        sample = repartition_by_keys(
            sample_labelled_texts(
                documents, labels, "quality", max_documents, max_bytes
            ),
            "lot",
        )
        schema = "lot long, label int, weight double, buckets binary, values binary"
        examples = materialize(sample.mapInArrow(_featurize_batches, schema))
        class_stats = (
            examples.groupBy("label", "weight")
            .agg(expr("sum(2 * length(buckets)) AS bytes"))
            .collect()
        )
        num_shards = sum(row["bytes"] for row in class_stats) // _SHARD_BYTES + 1
        sharded = repartition_by_keys(
            examples.withColumn("shard", pmod("lot", lit(num_shards))), "shard"
        ).groupBy("shard")
        for _ in range(epochs):
            deltas = sharded.applyInArrow(
                _make_epoch_fn(params, z, n), "bucket long, z double, n double"
            )
            delta_sums = (
                deltas.groupBy("bucket")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            z[delta_sums["bucket"].to_numpy()] += (
                delta_sums["z"].to_numpy() / num_shards
            )
            n[delta_sums["bucket"].to_numpy()] += (
                delta_sums["n"].to_numpy() / num_shards
            )
    weights = params.weights(z, n)
    if len(class_stats) == 2:
        # Correct the bias for the different class sampling rates, which shift all log odds by a constant.
        weights[_BIAS_INDEX] += sum(
            np.log(row["weight"]) * (2 * row["label"] - 1) for row in class_stats
        )
    return QualityModel(weights)


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``) on every row, including duplicates."""
    return with_predicted_label(documents, model.score(), threshold)


def extract_sparse_features(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one feature vector per text in CSR format: bucket indices, values and row offsets."""
    tokens = Words.of(texts, _classify_character, fold=ord)
    text_ids = bounds_to_segment_ids(tokens.bounds)
    hashes = tokens.hashes()
    shapes = np.fromiter(map(_token_shape, tokens.vocabulary()), np.uint64)[
        tokens.codes
    ] * np.uint64(4)
    for lag in (1, 2):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        shapes[lag:] += is_repeat * np.uint64(lag)

    packed_keys = [
        np.flatnonzero(np.diff(tokens.bounds)) << (_BUCKET_BITS + 1) | _BIAS_INDEX
    ]
    for ngram_size in _NGRAM_SIZES:
        end_text_ids = text_ids[ngram_size - 1 :]
        within_text = end_text_ids == text_ids[: len(end_text_ids)]
        for sequence in (hashes, shapes):
            buckets = (
                ngram_hashes(sequence, ngram_size) >> np.uint64(64 - _BUCKET_BITS)
            ).view(np.int64)
            packed_keys.append(
                (end_text_ids << (_BUCKET_BITS + 1) | buckets)[within_text]
            )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    rows = packed_keys >> (_BUCKET_BITS + 1)
    buckets = (packed_keys & (2 * _BIAS_INDEX - 1)).astype(np.int32)
    values = np.where(
        buckets == _BIAS_INDEX, 1, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )
    return (
        buckets,
        values.astype(np.float32),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _classify_character(character: str) -> int:
    return SEPARATOR if character.isspace() else word_kind(character) or SYMBOL


def _token_shape(token: str) -> int:
    flags = (
        token.isalnum() << 3
        | token.isalpha() << 2
        | token.islower() << 1
        | token.isupper()
    )
    return len(token).bit_length() << 4 | flags


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_record_batches(batches):
        buckets, values, bounds = extract_sparse_features(batch["text"].to_pylist())
        examples = batch.select(["lot", "label", "weight"]).append_column(
            "buckets", pack_binary_column(buckets, bounds)
        )
        yield examples.append_column("values", pack_binary_column(values, bounds))


def _make_epoch_fn(
    params: FtrlParams, z: np.ndarray, n: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that trains on a shard for one epoch and returns the deltas to ``z`` and ``n``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        local_z = z.copy()
        local_n = n.copy()
        buckets, bounds = unpack_binary_column(
            shard["buckets"].combine_chunks(), np.int32
        )
        values, _ = unpack_binary_column(shard["values"].combine_chunks(), np.float32)
        for label, start, end in zip(shard["label"].to_pylist(), bounds, bounds[1:]):
            params.update(
                local_z,
                local_n,
                buckets[start:end].astype(np.intp),
                values[start:end],
                label,
            )
        changed = np.flatnonzero((local_n != n) | (local_z != z))
        return pa.table(
            {
                "bucket": changed,
                "z": (local_z - z)[changed],
                "n": (local_n - n)[changed],
            }
        )

    return train_shard


def _score_texts(weights: np.ndarray, texts: list[str]) -> pa.Array:
    buckets, values, bounds = extract_sparse_features(texts)
    logits = np.bincount(
        bounds_to_segment_ids(bounds), weights[buckets] * values, len(texts)
    )
    return pa.array(np.where(np.diff(bounds) > 0, sigmoid(logits), 0))
