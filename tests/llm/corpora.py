"""Helpers for building small test corpora. All words, languages and labels are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SYLLABLES = {
    "aa": "ka ki ku to ta te mi mo na ni ro ra".split(),
    "bb": "sch ber ung lich zü pf ach heit wö ge".split(),
    "cc": "жи ло да ве ру по сти кра ны".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score predicted text_hash row carried lot label weight shard start length root node `odd.name`".split()


def make_random_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate a text of random words with two or three syllables each."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate = (9003, make_random_text("twice", 30))
    rows = [
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        duplicate,
        duplicate,
        (9003, make_random_text("same id", 30)),
    ]
    return [
        *rows,
        (None, make_random_text("no id", 30)),
        (None, None),
        (-5, make_random_text("long", 200_000)),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns(
        {name.strip("`"): lit("extra") for name in CONFLICTING_COLUMNS}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ids, texts, any ``extra_ddl`` columns and the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"doc_id long, text string{extra_ddl}"
        ).coalesce(2)
    )


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path to one of the public tokenizer files."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_ids(
    texts: Iterable[str | None], tokenizer: Tokenizer | None = None
) -> list[list[int]]:
    """Tokenize each text in a single call and append the end-of-text id."""
    tokenizer = tokenizer or Tokenizer.from_file(get_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def unordered(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order, for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)
