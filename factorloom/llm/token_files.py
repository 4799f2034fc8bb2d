"""Read and write token ids as compact binary files.

Ids are replaced by their frequency rank in the corpus, most frequent first, so that most fit in one byte. Ranks
use Stream VByte encoding (Lemire, Kurz and Rupp, 2018): each takes one to four bytes, and the lengths are
stored separately, four per control byte. Decoding uses a lookup table indexed by control byte.

A token directory contains:

- ``ranks/``: a Parquet table of ``rank``, ``token_id`` and ``occurrences``;
- ``blocks/start=N/``: one binary file of the documents starting at token offset N in the corpus.

The block layout is little-endian: the magic bytes ``SVB1``; N, the document count and the token count (8 bytes
each); each document's id (8 bytes), token count (8) and ``has_id`` flag (1); the control bytes; the data
bytes; a newline. Blocks are written with Spark's text writer, which passes bytes through unchanged, so any
file system that Spark supports works and failed tasks leave no partial files.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.numbers import elementwise_sum
from factorloom.llm.batches import (
    pack_binary_column,
    chunk_record_batches,
    sanitize_text,
)
from factorloom.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary, compute_checksums
from factorloom.llm.words import lengths_to_bounds
from factorloom.sources.scratch import (
    materialize,
    prompt_shuffle_cleanup,
    scratch_scope,
)

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four values.
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes, zero-padding the input to a multiple of four."""
    padded = np.zeros(len(values) + -len(values) % 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 256**width).view(np.uint8) for width in (1, 2, 3))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from the output of ``encode_values``."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    return buffer.view("<u4")[:count]


@dataclass(frozen=True)
class Block:
    """The contents of one block file. Training code needs only NumPy to read it."""

    start: int
    documents: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the block, excluding the trailing newline."""
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.start, len(self.documents), len(self.ranks)
        )
        return b"".join([header, self.documents.tobytes(), *encode_values(self.ranks)])

    @classmethod
    def from_file(cls, content: bytes) -> "Block":
        """Deserialize a complete file. Raise ``ValueError`` if it is truncated or in another format."""
        if len(content) < _HEADER_BYTES or content[: len(_MAGIC)] != _MAGIC:
            raise ValueError("not a block of token ids")
        _, start, n_documents, n_tokens = struct.unpack_from(_HEADER_FORMAT, content)
        documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
        payload = np.frombuffer(content, np.uint8)[
            _HEADER_BYTES + documents.nbytes : -1
        ]
        control, data = np.split(payload, [(n_tokens + 3) // 4])
        return cls(start, documents, decode_values(control, data, n_tokens))


def write_token_files(
    documents: DataFrame, path: str, vocabulary: Vocabulary, block_tokens: int = 2**22
) -> None:
    """Tokenize ``text`` and write the token ids to a new directory, in ascending ``doc_id`` order.

    Every row is stored. Null or empty text encodes to just the end id. Null document ids sort first, and ties are
    broken by text hash. A file ends with the document that brings it to ``block_tokens`` tokens, so documents are
    never split. Other columns are ignored, and empty input produces no blocks.
    """
    spark = documents.sparkSession
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        tokens = materialize(_tokenize_in_order(documents, vocabulary))
        summaries = tokens.where("occurrences IS NOT NULL")
        id_to_rank = _write_ranks(summaries, f"{path}/ranks", vocabulary.size)
        totals = sorted(summaries.select("shard", "offset").collect())
        shard_starts = dict(
            zip(
                (shard for shard, _ in totals),
                lengths_to_bounds([total for _, total in totals]).tolist(),
            )
        )
        dtype = vocabulary.dtype

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _group_into_blocks(batches, block_tokens):
                metadata = [
                    (row["doc_id"] or 0, row["n_tokens"], row["doc_id"] is not None)
                    for row in rows
                ]
                ranks = id_to_rank[
                    np.frombuffer(b"".join(row["ids"] for row in rows), dtype)
                ]
                block = Block(
                    shard_starts[rows[0]["shard"]] + rows[0]["offset"],
                    np.array(metadata, _DOCUMENT_DTYPE),
                    ranks,
                )
                yield pa.record_batch(
                    {"start": [f"{block.start:016d}"], "content": [block.to_bytes()]}
                )

        blocks = (
            tokens.where("ids IS NOT NULL")
            .drop("occurrences")
            .mapInArrow(encode, "start string, content binary")
        )
        blocks.selectExpr("start", "string(content)").write.partitionBy("start").text(
            f"{path}/blocks", "none"
        )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, its corpus token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian uint32 values, and ``ids_crc32`` holds their checksum.
    Pass ``with_ids=False`` to omit ``ids``, for example in an audit that needs only the checksums.
    """
    ranks = spark.read.parquet(f"{path}/ranks").select("rank", "token_id").toArrow()
    rank_to_id = ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            Block.from_file(content.as_py())
            for batch in batches
            for content in batch["content"]
        ):
            ids = rank_to_id[block.ranks]
            bounds = lengths_to_bounds(block.documents["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    block.documents["doc_id"].copy(), mask=~block.documents["has_id"]
                ),
                "start": block.start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": compute_checksums(ids, bounds),
            }
            yield pa.record_batch(
                columns | ({"ids": pack_binary_column(ids, bounds)} if with_ids else {})
            )

    files = spark.read.load(
        f"{path}/blocks", "binaryFile", recursiveFileLookup=True
    ).select("content")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.mapInArrow(decode, f"{schema}, ids binary" if with_ids else schema)


def _tokenize_in_order(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents into sorted shards, recording each document's token offset within its shard.

    Each shard is one shuffle partition and ends with a summary row holding the ``occurrences`` of every token id.
    """
    get_encoder = vocabulary.encoder(documents.sparkSession)
    vocab_size = vocabulary.size
    int_fields = {
        name: pa.int64() for name in ("shard", "offset", "doc_id", "n_tokens")
    }
    schema = pa.schema(
        {**int_fields, "ids": pa.binary(), "occurrences": pa.list_(pa.int64())}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        offset = 0
        occurrences = np.zeros(vocab_size, np.int64)
        for batch in chunk_record_batches(batches, max_bytes=ENCODE_BATCH_BYTES):
            ids, bounds = get_encoder().encode(batch["text"])
            metadata = (
                np.full(len(batch), shard),
                offset + bounds[:-1],
                batch["doc_id"],
                np.diff(bounds),
            )
            yield pa.record_batch(
                [*metadata, pack_binary_column(ids, bounds), [None] * len(batch)],
                schema,
            )
            occurrences += np.bincount(ids, minlength=vocab_size)
            offset += len(ids)
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "offset": offset, "occurrences": occurrences}], schema
        )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_texts.mapInArrow(tokenize, from_arrow_schema(schema))


def _write_ranks(summaries: DataFrame, path: str, vocab_size: int) -> np.ndarray:
    """Write the full vocabulary ranked by descending frequency, then by id, and return each id's rank."""
    zero_counts = summaries.sparkSession.sql(
        f"SELECT array_repeat(0L, {vocab_size}) AS occurrences"
    )
    total_counts = (
        summaries.select("occurrences")
        .union(zero_counts)
        .select(elementwise_sum("occurrences"))
        .first()[0]
    )
    occurrences = np.array(total_counts, np.int64)
    rank_to_id = np.argsort(-occurrences, kind="stable")
    table = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": rank_to_id,
            "occurrences": occurrences[rank_to_id],
        }
    )
    summaries.sparkSession.createDataFrame(table).coalesce(1).write.parquet(path)
    return np.argsort(rank_to_id).astype("<u4")


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[list[dict]]:
    """Group contiguous rows into blocks. A task may read parts of several shards, so any gap starts a new block."""
    rows: list[dict] = []
    next_position = None
    for row in (
        row
        for batch in chunk_record_batches(batches, "ids")
        for row in batch.to_pylist()
    ):
        if rows and (
            (row["shard"], row["offset"]) != next_position
            or row["offset"] - rows[0]["offset"] >= block_tokens
        ):
            yield rows
            rows = []
        rows.append(row)
        next_position = (row["shard"], row["offset"] + row["n_tokens"])
    if rows:
        yield rows
