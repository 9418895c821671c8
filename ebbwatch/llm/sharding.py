"""Range-partition a corpus into shards of nearly equal byte size, using sampled boundaries.

Documents are sorted by text hash, which randomizes their order and keeps duplicate texts adjacent.
Quantiles of a size-weighted sample split the key space into many more ranges than there are shards.
Exact range sizes are then computed, and any skewed range, such as a large group of duplicates, is
resampled and split again. Finally, consecutive ranges are assigned to shards by actual byte size.

Only DataFrame functions are used. One row per range is collected, regardless of corpus contents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import materialize

ID_BYTES = 8
_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 16
# A range is skewed above this multiple of the target load, excluding its largest document.
_MAX_SKEW_FACTOR = 2.5
# Hex digits in each half of the sort key (`place`): the text hash, then a unique row id.
_HEX_DIGITS = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    columns: Sequence[Column | str] = ("*",),
    seed: int = 42,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within it.

    A row's `size` is the UTF-8 byte length of its text (0 if null) plus 8 for its id. A shard
    deviates from its target size by at most about 3% plus one document. Duplicate texts share a
    shard unless they form a skewed range that is split across a shard boundary. Duplicate rows and
    null ids each get a slot. With fewer rows than shards, some or all shards are empty.

    Args:
        docs: The input documents.
        n_shards: The number of shards.
        columns: The columns of `docs` to return; only these are materialized and shuffled. Columns
            named `size`, `shard` or `slot` are overwritten.
        seed: The hash seed that determines the order of the texts.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES).alias(
        "size"
    )
    sort_key = F.concat(
        _to_padded_hex(F.xxhash64(F.lit(seed), "text")),
        _to_padded_hex(F.monotonically_increasing_id()),
    ).alias("place")
    records_df = materialize(
        docs.select(F.struct(*columns).alias("doc"), size, sort_key)
    )

    n_ranges = max(
        n_shards * _RANGES_PER_SHARD, 4 * get_shuffle_partitions(docs.sparkSession)
    )
    boundaries, range_stats = _compute_balanced_ranges(records_df, n_ranges)
    range_to_shard, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, n_shards
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    )
    slot = F.get(_array_literal(slot_offsets, "long"), "range") + index_in_range
    shard = F.get(_array_literal(range_to_shard, "int"), "range")
    doc = F.col("doc").withField("size", F.col("size")).withField("shard", shard)
    return (
        records_df.withColumn("range", _range_index(boundaries))
        .withColumn("slot", slot)
        .select(doc.withField("slot", F.col("slot")).alias("doc"))
        .select("doc.*")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 42) -> None:
    """Write `docs` as Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    sharded_df = assign_shards(docs, n_shards, seed=seed)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    records_df: DataFrame, n_ranges: int
) -> tuple[list[str], list[Row]]:
    """Return boundaries that leave no range skewed, and the `rows` and `bytes` of each range."""
    mean_size, total_size = records_df.agg(F.avg("size"), F.sum("size")).first()
    if total_size is None:
        return [], []
    # Give tiny rows a minimum weight; otherwise all empty texts could end up in one task.
    weighted_df = records_df.withColumn(
        "load", F.greatest("size", F.lit(mean_size / 4))
    )
    target_load = total_size / n_ranges

    text_hashes = (
        key[:_HEX_DIGITS]
        for key in _sample_weighted_quantiles(weighted_df, target_load, attempt=0)
    )
    boundaries = sorted(set(text_hashes))
    for attempt in count(1):
        with_range_df = weighted_df.withColumn("range", _range_index(boundaries))
        range_stats = _collect_range_stats(with_range_df)
        skewed_ranges = [
            row.range
            for row in range_stats
            if row.divisible_load > _MAX_SKEW_FACTOR * target_load
        ]
        if not skewed_ranges:
            return boundaries, range_stats
        skewed_df = with_range_df.filter(
            F.array_contains(_array_literal(skewed_ranges, "int"), F.col("range"))
        )
        boundaries = sorted(
            {*boundaries, *_sample_weighted_quantiles(skewed_df, target_load, attempt)}
        )


def _sample_weighted_quantiles(
    weighted_df: DataFrame, target_load: float, attempt: int
) -> list[str]:
    """Return the sort keys where the estimated cumulative load crosses a multiple of `target_load`.

    Each row is sampled with probability `load / load_per_sample`, so the sample, which is sorted in
    a single task, has at most about `_SAMPLES_PER_RANGE` rows per range.
    """
    load_per_sample = target_load / _SAMPLES_PER_RANGE
    uniform = F.pmod(F.xxhash64(F.lit(attempt), "place"), 2**53) / 2**53
    sample_weight = F.greatest("load", F.lit(load_per_sample))
    running_load = F.sum(sample_weight).over(Window.orderBy("place"))
    is_boundary = F.floor(running_load / target_load) > F.floor(
        (running_load - sample_weight) / target_load
    )
    sample_df = weighted_df.filter(
        uniform * load_per_sample < F.col("load")
    ).withColumn("crosses", is_boundary)
    return [row.place for row in sample_df.filter("crosses").select("place").collect()]


def _collect_range_stats(with_range_df: DataFrame) -> list[Row]:
    stats_df = with_range_df.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        (F.sum("load") - F.max("load")).alias("divisible_load"),
    )
    return sorted(stats_df.collect())


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its byte midpoint, and its slot offset in that shard."""
    range_to_shard = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    shard_row_counts = [0] * n_shards
    total_bytes = sum(row.bytes for row in range_stats)
    byte_offset = 0
    for row in range_stats:
        shard = (byte_offset + row.bytes // 2) * n_shards // total_bytes
        range_to_shard[row.range], slot_offsets[row.range] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += row.rows
        byte_offset += row.bytes
    return range_to_shard, slot_offsets


def _range_index(boundaries: Sequence[str]) -> Column:
    """Count the boundaries at or below a row's sort key, using binary search."""
    boundary_array = _array_literal(boundaries, "string")
    steps = _array_literal(
        (1 << bit for bit in reversed(range(len(boundaries).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, index + step - 1) <= F.col("place")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array from a single string literal to avoid thousands of query plan nodes."""
    serialized = F.lit(" ".join(map(str, values)))
    return F.regexp_extract_all(serialized, F.lit(r"\S+"), 0).cast(
        f"array<{element_type}>"
    )


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), _HEX_DIGITS, "0")
