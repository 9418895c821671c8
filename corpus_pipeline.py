"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes a session, the output of the previous stage, and the input table directory. All
stages except the last preserve the input columns, including any extra ones. Every stage processes
texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.decontamination import decontaminate
from ebbwatch.llm.jaccard_join import drop_near_duplicates
from ebbwatch.llm.mixing import mix_sources
from ebbwatch.llm.quality import fit_quality_model
from ebbwatch.llm.queries import MIX, read_table, table_path, token_file_listing
from ebbwatch.llm.resumable import StepCheckpoints
from ebbwatch.llm.token_files import TokenFiles
from ebbwatch.sources.scratch import short_lived_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Scores depend only on the text, and null text is treated as empty. A score of exactly 0.5
    passes, so all rows are kept when there are no labels.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last).

    Identical rows are kept once. Null and blank texts never count as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Rows with a null or duplicate id are checked independently, each on its own text.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget. Upsampling produces duplicate rows.

    Null is treated as its own source, duplicate rows count separately, and texts without words are
    dropped. `n_chars` is recomputed because the text that crosses a budget limit is truncated.
    """
    return mix_sources(docs, MIX).withColumn("n_chars", F.length("text").cast("long"))


def encode_to_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write each row as token ids and return its position, length and checksum.

    Null or empty text encodes to just the end token. Duplicates are kept, and null ids sort last.
    """
    return token_file_listing(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", encode_to_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with short_lived_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def build(spark: SparkSession, data_dir: str, output_dir: str) -> TokenFiles:
    """Like `run`, but persist each stage's output and the token files in `output_dir`.

    An interrupted build resumes after the last completed stage. Changed input tables are
    rejected; also use a new directory after changing the stages or the tokenizer.
    """
    input_paths = [
        table_path(data_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    checkpoints = StepCheckpoints(spark, output_dir, input_paths)
    docs = read_table(spark, data_dir, "documents")
    *intermediate_stages, (final_stage_name, _) = STAGES
    for name, stage in intermediate_stages:
        docs = checkpoints.table(name, partial(stage, spark, docs, data_dir))
    return TokenFiles.open(
        spark, checkpoints.files(final_stage_name, partial(token_file_listing, docs))
    )
