"""Concatenate-and-chunk packing: concatenate all documents and split the token stream into fixed-length windows.

Only the last window can be short, and neither text nor token ids are shuffled. The first pass tokenizes each
partition and writes its documents with their token offsets within that partition. A prefix sum over the partition
totals then gives each partition's global offset, so the second pass can chunk every document independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from factorloom.llm.batches import (
    pack_binary_column,
    chunk_record_batches,
    unpack_binary_column,
    sanitize_text,
)
from factorloom.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary, compute_checksums
from factorloom.llm.words import lengths_to_bounds
from factorloom.sources.scratch import materialize

WINDOW_TOKENS = 1024


def concatenate_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, window_size: int = WINDOW_TOKENS
) -> DataFrame:
    """Split documents at window boundaries and return one row per chunk, with its token ``ids`` as binary.

    Each row also has ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``ids_crc32``,
    the document's ``doc_tokens``, a zero-based ``sequence_id``, and the chunk's ``offset`` within that sequence.

    Documents are concatenated in input order, so sort or shuffle them first to control it. A null or empty text
    yields only the EOS token, and a long text spans as many windows as needed. Rows with null or duplicate ids are
    processed like any other, extra columns are ignored, and empty input produces no chunks.
    """
    if window_size < 1:
        raise ValueError(f"a window must hold at least one id, not {window_size}")
    tokenized = materialize(_tokenize(documents, vocabulary))
    dtype = vocabulary.dtype
    totals = (
        tokenized.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("ids"))
        .toArrow()
        .sort_by("partition")
    )
    partition_ids = totals["partition"].to_numpy()
    partition_offsets = lengths_to_bounds(totals["ids"].to_numpy())

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches, "ids"):
            token_ids, bounds = unpack_binary_column(batch["ids"], dtype)
            doc_offsets = (
                partition_offsets[partition_ids.searchsorted(batch["partition"])]
                + batch["before"].to_numpy()
            )
            doc_indices, starts, lengths = split_at_window_bounds(
                doc_offsets, np.diff(bounds), window_size
            )
            sequence_ids, offsets = np.divmod(
                doc_offsets[doc_indices] + starts, window_size
            )
            chunk_bounds = lengths_to_bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids_crc32": compute_checksums(token_ids, chunk_bounds),
                    "doc_tokens": batch["doc_tokens"].take(doc_indices),
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "ids": pack_binary_column(token_ids, chunk_bounds),
                }
            )

    long_columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    return tokenized.mapInArrow(
        chunk_documents,
        ", ".join([*(f"{name} long" for name in long_columns), "ids binary"]),
    )


def build_sequences(
    chunks: DataFrame, vocabulary: Vocabulary, window_size: int = WINDOW_TOKENS
) -> DataFrame:
    """Return one row per window with ``sequence_id``, unpadded ``n_tokens``, ordered ``boundaries`` and ``ids``.

    A short window is padded with the EOS token, unless its length is a power of two.
    """
    collect_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) AS pieces"
    )
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), expr(collect_expr)
    )
    concat_expr = "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids))"
    num_bytes_expr = f"int(IF(bit_count(n_tokens) = 1, n_tokens, {window_size}) * {vocabulary.dtype.itemsize})"
    padding_hex = np.array(vocabulary.end_id, vocabulary.dtype).tobytes().hex()
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        "transform(pieces, piece -> struct(piece.offset, piece.length, piece.doc_id, piece.start)) AS boundaries",
        f"rpad({concat_expr}, {num_bytes_expr}, X'{padding_hex}') AS ids",
    )


def split_at_window_bounds(
    doc_offsets: np.ndarray, doc_lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents at window boundaries, given their offsets in the token stream.

    Return each chunk's document index, start offset within that document, and length.
    """
    first_windows = doc_offsets // window_size
    chunk_counts = (doc_offsets + doc_lengths - 1) // window_size - first_windows + 1
    doc_indices = np.arange(len(doc_offsets)).repeat(chunk_counts)
    window_starts = (
        first_windows[doc_indices]
        + np.arange(len(doc_indices))
        - lengths_to_bounds(chunk_counts)[doc_indices]
    ) * window_size - doc_offsets[doc_indices]
    starts = np.maximum(window_starts, 0)
    return (
        doc_indices,
        starts,
        np.minimum(window_starts + window_size, doc_lengths[doc_indices]) - starts,
    )


def _tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ``ids``, its ``partition``, and its token offset in that partition (``before``).

    A single task attempt writes all three, so they stay consistent even if a retry reads rows in a different order.
    """
    get_encoder = vocabulary.encoder(documents.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in chunk_record_batches(batches, max_bytes=ENCODE_BATCH_BYTES):
            token_ids, bounds = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {
                    "partition": np.full(len(batch), partition_id),
                    "before": token_offset + bounds[:-1],
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(bounds),
                    "ids": pack_binary_column(token_ids, bounds),
                }
            )
            token_offset += len(token_ids)

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "partition long, before long, doc_id long, doc_tokens long, ids binary",
    )
