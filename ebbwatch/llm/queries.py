"""Predefined corpus jobs. Each takes a SparkSession and the directory of the Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.decontamination import flag_contaminated
from ebbwatch.llm.jaccard_join import near_duplicate_groups
from ebbwatch.llm.language_model import score_texts
from ebbwatch.llm.line_dedup import remove_boilerplate
from ebbwatch.llm.mixing import MixSettings, plan_mix
from ebbwatch.llm.neighbours import build_index
from ebbwatch.llm.quality import fit_quality_model
from ebbwatch.llm.sharding import assign_shards
from ebbwatch.llm.shingle_sets import SimilaritySettings
from ebbwatch.llm.token_files import write_token_files
from ebbwatch.llm.toxicity_training import fit_toxicity_model
from ebbwatch.sources import filesystem
from ebbwatch.sources.scratch import create_scratch_dir

MIX = MixSettings(weights=(3, 1, 2), scale=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out, model.score(F.col("text")).alias("score")
    )
    return scored_df.select("*", _predicted_label())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word contribution to a data mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilaritySettings(width=4, threshold=0.85))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), 24, ["doc_id", checksum]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return a per-document listing of their contents."""
    return token_file_listing(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "removed_lines", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic passages, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out, model.scan(F.col("text")).alias("finding")
    )
    return scored_df.select("doc_id", "held_out", "finding.*").select(
        "doc_id", "held_out", "score", _predicted_label(), "passages"
    )


def token_file_listing(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files and read back each document's offset, token count and checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable. If `path` is omitted, the
    files are written to a shared scratch directory that lasts for the lifetime of the application.
    """
    path = path or create_scratch_dir(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    tokenized_df = write_token_files(docs, path, tokenizer_path, END_ID).documents()
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a corpus table."""
    return filesystem.child(data_dir, f"{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `of`, equals `fold`; false for null ids."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
    return remainder.eqNullSafe(fold).alias("held_out")


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")
