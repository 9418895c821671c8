"""Detect benchmark contamination with a size-partitioned MinHash containment search.

A document contains an item if it has a given fraction of the item's distinct word shingles. Jaccard
similarity is unsuitable here, as a document may be a thousand times longer than the item. Instead:

1. Items are partitioned by size. A partition's upper bound limits how many shingles a match may be
   missing. Its MinHash sketches keep that many of an item's smallest shingle hashes, plus a margin.
2. Documents are sketched to the same depth: each keeps every hash up to the maximum sketch hash of
   the partitions whose items it is long enough to contain.
3. A pair is pruned only if more of the item's sketch is missing than a match allows, so there are
   no false negatives, regardless of document length.
4. Candidate pairs are verified against the actual shingles.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.llm.documents import broadcast_if_small, document_key, key_documents
from ebbwatch.sources.scratch import Materializer, materialize, short_lived_tables

# Require at least this many shared sketch hashes, so one common phrase does not create a candidate.
_SPARE_HASHES = 3


@dataclass(frozen=True)
class ContainmentSettings:
    """Criteria for a containment match. Words are lowercased runs of letters and digits.

    Attributes:
        threshold: The minimum fraction of the item's distinct shingles the document must contain.
        width: The number of words per shingle. A shorter item is treated as a single shingle.
        min_item_words: The minimum item length. Shorter items would match by chance and are skipped.
    """

    threshold: float = 0.8
    width: int = 5
    min_item_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.min_item_words) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and word counts must be positive"
            )

    def needed(self, n_shingles: Column) -> Column:
        """Return the number of shared shingles required to match an item of this size."""
        return F.ceil(n_shingles * F.lit(Decimal(str(self.threshold)))).cast("int")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each benchmark item found in a document.

    Null and empty texts never match. Duplicate rows in either input do not produce duplicate pairs.
    Rows with a null or non-unique id are each evaluated on their own text. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    return _compute_matches(docs, benchmark, settings).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` and max `containment` (0 if no match)."""
    match_stats = materialize(
        _compute_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    return (
        docs.select(document_key())
        .join(broadcast_if_small(match_stats), "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_benchmark_matches`, leaving the rest unchanged."""
    contaminated_keys = broadcast_if_small(
        _compute_matches(docs, benchmark, settings).select("key")
    )
    return (
        key_documents(docs).join(contaminated_keys, "key", "left_anti").select("doc.*")
    )


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    with short_lived_tables(docs.sparkSession) as store:
        items = store(_sketch_items(benchmark, settings))
        partitions = _size_partitions(items)
        candidates = store(
            _candidates(_sketch_documents(texts, partitions), items, store)
        )
        widths = {partition.width for partition in partitions}
        return materialize(_verify_candidates(candidates, texts, items, widths))


def _sketch_items(benchmark: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Deduplicate benchmark items and compute their `shingles`, size partition and `sketch`."""
    words = F.col("words")
    width = F.col("width")
    n_shingles = F.size("shingles")
    upper_bound = F.pow(2, F.ceil(F.log2(n_shingles))).cast("long")
    sketch_size = (upper_bound - settings.needed(upper_bound) + _SPARE_HASHES).cast(
        "int"
    )
    shingles = F.transform(
        _shingle_starts(words, width),
        lambda start: F.array_join(F.slice(words, start + 1, width), " "),
    )
    return (
        benchmark.select("item_id", _extract_words(F.col("text")))
        .filter(F.size(words) >= settings.min_item_words)
        .distinct()
        .withColumn("width", F.least(F.size(words), F.lit(settings.width)))
        .select("item_id", "width", F.array_distinct(shingles).alias("shingles"))
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "n_shingles": n_shingles,
                "needed": settings.needed(n_shingles),
                "upper_bound": upper_bound,
                "sketch": F.slice(
                    F.sort_array(F.transform("shingles", _hash_shingle)), 1, sketch_size
                ),
            }
        )
    )


def _size_partitions(items: DataFrame) -> list[Row]:
    """Collect one row per shingle width and power-of-two size bound (a few dozen rows at most)."""
    return (
        items.groupBy("width", "upper_bound")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("sketch")).alias("ceiling"),
        )
        .collect()
    )


def _sketch_documents(texts: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Return one row per document shingle `hash` small enough to be in an eligible item's sketch."""
    hashed = _explode_shingles(texts, {p.width for p in partitions}).withColumn(
        "hash", _hash_shingle("shingle")
    )
    predicates = (
        (hashed.width == p.width)
        & (hashed.length >= p.needed)
        & (hashed.hash <= p.ceiling)
        for p in partitions
    )
    return hashed.filter(reduce(lambda a, b: a | b, predicates, F.lit(False))).select(
        "key", "hash"
    )


def _candidates(
    sketches: DataFrame, items: DataFrame, store: Materializer
) -> DataFrame:
    min_hits = F.size("sketch") - (F.col("n_shingles") - F.col("needed"))
    inverted_index = items.select(
        "item", min_hits.alias("least"), F.explode("sketch").alias("hash")
    )
    return (
        sketches.join(broadcast_if_small(store(inverted_index)), "hash")
        .groupBy("key", "item", "least")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("least"))
        .select("key", "item")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, widths: set[int]
) -> DataFrame:
    """Return the candidate pairs whose exact containment meets the threshold."""
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    pair_cols = ["key", "item", "item_id", "n_shingles", "needed"]
    item_shingles = candidates.join(items, "item").select(
        *pair_cols, F.explode("shingles").alias("shingle")
    )
    # Hint a sort-merge join: the planner cannot estimate the exploded size and might broadcast it.
    doc_shingles = _explode_shingles(
        candidate_docs.dropDuplicates(["key"]), widths
    ).hint("merge")
    return (
        item_shingles.join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy(*pair_cols)
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(
            "key",
            "item_id",
            (F.col("count") / F.col("n_shingles")).alias("containment"),
        )
    )


def _explode_shingles(texts: DataFrame, widths: set[int]) -> DataFrame:
    """Return one row per `shingle` of each `width`, with the text's `length` in shingles."""
    words = F.col("words")
    width = F.col("width")
    start = F.col("at")
    offsets = range(max(widths, default=1))
    shingle = F.concat_ws(
        " ", *(F.when(width > k, F.get(words, start + k)) for k in offsets)
    )
    exploded_widths = F.explode(F.lit(sorted(widths)).cast("array<int>")).alias("width")
    return (
        texts.select("key", _extract_words(F.col("text")))
        .select("*", exploded_widths)
        .select("*", F.explode(_shingle_starts(words, width)).alias("at"))
        .select(
            "key",
            width,
            (F.size(words) - width + 1).alias("length"),
            shingle.alias("shingle"),
        )
    )


def _shingle_starts(words: Column, width: Column) -> Column:
    return F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _hash_shingle(shingle: Column | str) -> Column:
    return F.xxhash64(shingle)
