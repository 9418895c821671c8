"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import INT, LONG, STRING, build_schema

SYLLABLES = "ba ko mi tu len sor vé dra pi non ul çe".split()

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key doc row size shard slot score label words hash line lines site origin draw block place "
    "range extra epochs fold held_out text_hash removed _salt _slice a.b"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from synthetic words, with random punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([*" " * 12, ", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate ids and rows."""
    rng = random.Random(3)
    duplicate_row = (9001, generate_text(rng, 30), "a")
    return [
        duplicate_row,
        duplicate_row,
        (9001, generate_text(rng, 20), "b"),
        (None, generate_text(rng, 20), "a"),
        (None, generate_text(rng, 25), None),
        (None, None, None),
        (9002, None, "a"),
        (9003, "", ""),
        (9004, " \t\r\n\v\f", "b"),
        (-5, "Ünï\xa0code 😀 \0 <|endoftext|> É", "😀"),
        (9005, generate_text(rng, 30_000), "b"),
        (2**62, "x" * 20_000, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame with up to three partitions.

    If `clashing` is true, append CONFLICTING_COLUMNS to exercise column name collisions.
    """
    df = create_literal_df(
        spark, rows, build_schema(doc_id=LONG, text=STRING, source=STRING)
    ).coalesce(3)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing)
    )


def with_extra_columns(rows: Iterable[Sequence]) -> list[tuple]:
    """Append the CONFLICTING_COLUMNS values to each row to match the output of `documents`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def labels(
    spark: SparkSession, label_column: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_literal_df(
        spark, rows, build_schema(doc_id=LONG, **{label_column: INT})
    )


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()
