"""Data quality metrics for each batch of the review feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import total
from ebbwatch.operators.quality import review_quality_aggregates, with_listed_flag
from ebbwatch.sources.feed import BAD, BLANK, GOOD
from ebbwatch.sources.schemas import INT, LONG, TIMESTAMP_NTZ, build_schema

_COUNT_COLUMNS = (
    "lines",
    "good_lines",
    "blank_lines",
    "bad_lines",
    "bad_stars",
    "bad_dates",
    "orphans",
)

QUALITY_LOG_SCHEMA = build_schema(
    batch_no=INT,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    first_date=TIMESTAMP_NTZ,
    last_date=TIMESTAMP_NTZ,
)


def delivery_quality(parsed_lines: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count lines by status per `batch_no`, with quality issues and date range for good lines."""
    summaries = parsed_lines.groupBy("batch_no", "status", "business_id").agg(
        F.count("*").alias("lines"), *review_quality_aggregates(F.col("date"))
    )

    def when_status(status: str, count: Column) -> Column:
        return F.when(F.col("status") == status, count)

    line_count = F.col("lines")
    count_exprs = {
        "good_lines": when_status(GOOD, line_count),
        "blank_lines": when_status(BLANK, line_count),
        "bad_lines": when_status(BAD, line_count),
        "bad_stars": when_status(GOOD, F.col("bad_stars")),
        "bad_dates": when_status(GOOD, F.col("bad_dates")),
        "orphans": when_status(GOOD, F.when(~F.col("listed"), line_count)),
    }
    return merge_quality(
        with_listed_flag(summaries, businesses).withColumns(count_exprs)
    )


def merge_quality(partial_metrics: DataFrame) -> DataFrame:
    """Merge partial `delivery_quality` aggregates into one row per batch."""
    return partial_metrics.groupBy("batch_no").agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
