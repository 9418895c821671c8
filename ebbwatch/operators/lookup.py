"""Many-to-one joins between fact and dimension tables with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import materialize

# Several salts can hash to the same partition. Smaller salt buckets limit the resulting skew.
_SALTS_PER_PARTITION = 8


def lookup_join(
    facts: DataFrame, dimension: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `facts` to `dimension`, which has one row per `join_key`.

    A dimension within the session's broadcast threshold is broadcast, so skew does not matter. A
    larger one uses a shuffle join with every hot key salted. Finding the hot keys takes an extra
    scan of the join key column, so `facts` should be cheap to read again.

    Args:
        facts: The fact table to enrich.
        dimension: The dimension table with the columns to add.
        join_key: The column to join on. Fact rows with a null key are kept but never match.
        spread_by: A high-cardinality column of `facts` used to derive the salt.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_key, "left")

    # There are fewer hot keys than shuffle partitions, which bounds this broadcast.
    hot_keys = F.broadcast(materialize(find_hot_keys(facts, join_key)))
    num_salts = F.coalesce("_ways", F.lit(1))
    num_fact_salts = F.when(
        F.col(join_key).isNull(), get_shuffle_partitions(facts.sparkSession)
    ).otherwise(num_salts)
    # Exact duplicates differ only in their input partition ID, which is stable across retries.
    salt = F.pmod(F.hash(spread_by, F.spark_partition_id()), num_fact_salts)
    salted_facts = (
        facts.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_ways")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_dimension = (
        dimension.join(hot_keys, join_key, "left")
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return salted_facts.join(salted_dimension, [join_key, "_salt"], "left").drop(
        "_salt"
    )


def find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Find keys larger than an average shuffle partition and their salt counts (`_ways`)."""
    key_counts = df.groupBy(join_key).count()
    total_rows = key_counts.agg(F.sum("count")).scalar()
    rows_per_partition = F.greatest(
        F.lit(1), total_rows / get_shuffle_partitions(df.sparkSession)
    )
    num_salts = (
        F.ceil(F.col("count") / rows_per_partition * _SALTS_PER_PARTITION)
        .cast("int")
        .alias("_ways")
    )
    return key_counts.filter(F.col("count") > rows_per_partition).select(
        join_key, num_salts
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold_bytes
    )
