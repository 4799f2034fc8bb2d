"""Shared classifier utilities: fold assignment, size-bounded sampling of labelled documents, and predictions."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from factorloom.llm.batches import sanitize_text
from factorloom.sources.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def with_predicted_label(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise."""
    return documents.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct, untruncated texts with a binary ``label`` and a deterministic pseudorandom sort key, ``lot``.

    The sample is stratified: each class gets half of ``max_documents`` and ``max_bytes``. ``weight`` is the number of
    labelled ids that a row represents, which restores the original class distribution. Null ids and null labels are
    ignored, and conflicting labels resolve to the maximum.
    """
    doc_labels = labels.filter(col("doc_id").isNotNull()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    doc_labels = materialize(
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_ids = _limit_per_class(
        doc_labels.withColumn("lot", xxhash64("doc_id")), max_documents // 2
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    texts = materialize(
        texts.selectExpr(
            "xxhash64(text) AS lot", "octet_length(text) AS bytes", "label", "text"
        )
    )

    text_sizes = (
        texts.filter(col("bytes") <= max_bytes // 2)
        .groupBy("lot", "bytes")
        .agg(F.max("label").alias("label"))
    )
    class_window = Window.partitionBy("label")
    sample_weights = (
        _limit_per_class(text_sizes, max_documents // 2)
        .withColumn("bytes_so_far", F.sum("bytes").over(class_window.orderBy("lot")))
        .filter(col("bytes_so_far") <= max_bytes // 2)
        .join(broadcast(doc_labels.groupBy("label").count()), "label")
        .select(
            "lot",
            "label",
            (col("count") / count("*").over(class_window)).alias("weight"),
        )
    )
    return texts.select("lot", "text").join(broadcast(sample_weights), "lot").distinct()


def _limit_per_class(df: DataFrame, n: int) -> DataFrame:
    negatives, positives = (
        df.filter(col("label") == label).orderBy("lot").limit(n) for label in (0, 1)
    )
    return negatives.unionByName(positives)
