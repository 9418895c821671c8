"""Convert documents to word shingle sets, pruned for a Jaccard similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.blocks import Block, BlockedCorpus, KeyCounts, KeyTotals
from ebbwatch.llm.documents import document_key
from ebbwatch.llm.words import (
    CHUNK_BYTES,
    distinct_pairs,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    shingles,
)
from ebbwatch.llm.workers import release_worker_memory
from ebbwatch.session import session_settings
from ebbwatch.sources.scratch import Materializer, short_lived_tables

_SETS_SCHEMA = """key struct<doc_id: long, text_hash: long>, n_shingles long, fingerprint binary,
    n_shared long, shared array<long>, rarest array<long>"""
# Both the executor and its Python worker hold each Arrow batch in memory, so cap it at one block.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 3 // 4)
}


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate matching settings. Text is split on whitespace, and only A-Z is lowercased.

    Attributes:
        width: Words per shingle. A shorter text yields one shingle, or none if it has no words.
        threshold: The minimum Jaccard similarity for two shingle sets to match.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the width must be positive"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def build_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings, materialize: Materializer
) -> DataFrame:
    """Build and materialize one shingle set per row of `docs`. Shingles are 64-bit hashes.

    Returns:
        `row`, a unique id; `key`; `n_shingles`; the set's 128-bit `fingerprint`; `shared`, the
        `n_shared` shingles that also occur in another row; and `rarest`, the prefix filter: enough
        shared shingles, in ascending document frequency, that any two matching sets have one in
        common. Both arrays are empty for a set with too few shared shingles to match any other.
    """
    spark = docs.sparkSession
    with short_lived_tables(spark) as materialize_temp, session_settings(
        spark, _SMALL_BATCH_CONF
    ):
        corpus = BlockedCorpus(docs, [document_key()], materialize_temp)
        doc_freqs = materialize_temp(
            corpus.sum_by_key(partial(_count_document_frequencies, similarity.width))
        )
        release_worker_memory(spark)
        sets_df = corpus.apply(
            partial(_reduce_sets, similarity), _SETS_SCHEMA, doc_freqs
        )
        return materialize(sets_df.withColumn("row", F.monotonically_increasing_id()))


def _extract_document_shingles(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its distinct (document, shingle) index pairs."""
    hashes, counts = shingles(block.vocabulary[block.words], block.counts, width)
    keys, shingle_idx = np.unique(hashes, return_inverse=True)
    return keys, *distinct_pairs(parent_indices(counts), shingle_idx)


def _count_document_frequencies(width: int, block: Block) -> KeyCounts:
    keys, _, shingle_idx = _extract_document_shingles(width, block)
    return keys, [np.bincount(shingle_idx, minlength=len(keys))]


def _reduce_sets(
    similarity: SimilaritySettings, block: Block, totals: KeyTotals
) -> pa.Table:
    keys, doc_idx, shingle_idx = _extract_document_shingles(similarity.width, block)
    hashes = keys[shingle_idx]
    doc_freqs = totals.measures[0][shingle_idx]
    count_per_doc = partial(np.bincount, minlength=len(block.documents))
    set_sizes = count_per_doc(doc_idx)
    min_overlap = -(
        -set_sizes * similarity.fraction.numerator // similarity.fraction.denominator
    )
    can_match = count_per_doc(doc_idx[doc_freqs > 1]) >= np.maximum(min_overlap, 1)

    shared_mask = (doc_freqs > 1) & can_match[doc_idx]
    shared = hashes[shared_mask].view(np.int64)
    n_shared = count_per_doc(doc_idx[shared_mask])
    freq_order = np.lexsort((doc_freqs[shared_mask], doc_idx[shared_mask]))
    prefix_lengths = np.where(can_match, n_shared - min_overlap + 1, 0)
    prefixes = shared[
        freq_order[concat_ranges(counts_to_offsets(n_shared)[:-1], prefix_lengths)]
    ]
    return pa.table(
        {
            "key": block.documents["key"],
            "n_shingles": set_sizes,
            "fingerprint": _compute_fingerprints(hashes, doc_idx, len(set_sizes)),
            "n_shared": n_shared,
            "shared": list_array(shared, n_shared),
            "rarest": list_array(prefixes, prefix_lengths),
        }
    )


def _compute_fingerprints(
    hashes: np.ndarray, doc_idx: np.ndarray, n_documents: int
) -> list[bytes]:
    sums = np.zeros((2, n_documents), np.uint64)
    np.add.at(sums[0], doc_idx, hashes)
    np.add.at(sums[1], doc_idx, mix64(hashes))
    return [fingerprint.tobytes() for fingerprint in sums.T]
