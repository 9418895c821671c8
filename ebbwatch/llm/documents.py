"""Column expressions and DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# Row limit for broadcasting a table with a few numeric columns (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"{WORD_CHAR_PATTERN}+")), F.lit(0)
    ).cast("long")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same or a null id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Add the join `key` and nest each row in a `doc` struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("doc"))


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id` by majority vote of its 0/1 values. Ties resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        (F.avg(label_col) >= 0.5).cast("int").alias("label")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit.

    Larger tables fall back to a shuffle join, as do all tables if the session disables broadcasts.
    """
    broadcast_disabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    )
    return (
        df if broadcast_disabled or df.count() > MAX_BROADCAST_ROWS else F.broadcast(df)
    )
