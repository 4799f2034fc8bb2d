"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the corpus directory. The first four are filters
that pass all columns through unchanged, regardless of their names. Empty input produces empty output.
No stage truncates long texts. Duplicate rows are kept or dropped together, except in the near-duplicate stage,
which keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm import decontamination, jaccard, language, packing, toxicity
from factorloom.llm.jobs import read_table
from factorloom.llm.tokenizing import Vocabulary
from factorloom.sources.scratch import materialize_chain


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are mostly in languages absent from the ``lang`` column.

    Rows with a null ``lang`` are classified like any other. If ``lang`` is all null, every text with a letter is kept.
    """
    return language.filter_known_languages(docs, language.fit(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic, whether or not they are labelled. Null and empty texts are kept."""
    return toxicity.without_toxic(
        docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each cluster.

    Only one copy of a duplicate row is kept, and null ids sort last. Null and empty texts never match another
    text, so they are kept.
    """
    return jaccard.one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts containing a benchmark item with at most 20% of its words edited. Null and empty texts are kept."""
    return decontamination.without_leaks(
        docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. A null text yields only the EOS token."""
    return packing.pack(packing.tokenize_and_chunk(docs, Vocabulary.load()))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate results are materialized as Parquet and deleted after use."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return materialize_chain(read_table(spark, sf_dir, "documents"), steps)
