"""Jobs that run each operator on a full table from a corpus directory, using the production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each stored as ``<table>.parquet``.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode

from factorloom.llm import (
    concatenation,
    decontamination,
    divergence,
    jaccard,
    language,
    neighbours,
    packing,
    quality,
    quotations,
    site_style,
    token_files,
    toxicity,
    whitening,
)
from factorloom.llm.classifying import in_fold
from factorloom.llm.tokenizing import Vocabulary
from factorloom.sources.scratch import materialize, new_folder_path

# DuckDB SQL equivalent of ``near_duplicate_components``, assuming unique ids.
NEAR_DUPLICATE_COMPONENTS_SQL = (
    Path(__file__)
    .with_name("near_duplicate_components.sql")
    .read_text(encoding="utf-8")
)
# DuckDB SQL equivalent of ``source_divergence``, under the same assumption.
SOURCE_DIVERGENCE_SQL = (
    Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    token_dir = output_dir or new_folder_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, Vocabulary.load()
    )
    return token_files.read_token_files(spark, token_dir, with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = toxicity.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.with_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer every document's languages, with a quarter of the documents held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions = language.with_languages(
        documents, language.fit(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "known_share",
        "mixture",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    similarity_join = jaccard.JaccardJoin(shingle_words=4, percent=85)
    return jaccard.components(read_table(spark, data_dir, "documents"), similarity_join)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.with_contamination(documents, leaks).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    return site_style.extract_main_text(read_table(spark, data_dir, "pages"))


def formatted_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all conversations in reply order, strip quoted text and render them with a chat template."""
    return quotations.format_conversations(
        quotations.link_messages(read_table(spark, data_dir, "conversations"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = quality.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality.with_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return packing.pack(chunks.drop("ids"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings using the top eight principal components, returning one row per vector and component.

    ``identity_error`` is computed from the returned values. ``deviation`` is null if it overflows 64 bits.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(embeddings, components=8)
    whitened = materialize(model.transform(embeddings).drop("embedding"))
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(whitening.identity_error(whitened, len(model.variances))).alias(
            "identity_error"
        ),
    )


def concatenated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all documents, split them into 1,024-token sequences and return chunk positions and checksums."""
    return concatenation.concatenate_and_chunk(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    ).drop("ids")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its 50 most overrepresented terms."""
    return divergence.audit(
        divergence.count_terms(read_table(spark, data_dir, "documents"))
    )
