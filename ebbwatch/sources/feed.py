"""Parsing and staging for the review feed: raw JSON lines, some of which may be malformed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, VariantType

from ebbwatch.functions.times import day_start
from ebbwatch.sources.export import parse_review_timestamps
from ebbwatch.sources.json_lines import (
    decode,
    count_fields,
    bind_once,
    with_parsed_record,
)
from ebbwatch.sources.schemas import (
    DOUBLE,
    REVIEWS,
    STRING,
    get_column_types,
    build_schema,
)
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.stored import StoredTable

GOOD = "good"
BLANK = "blank"
BAD = "bad"

_JSON_WHITE_SPACE = " \t\r\n"
_JSON_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)'

# Matches Spark's normalized form of a decimal, exponent or negative zero read as a string.
_NORMALIZED_NUMBER_PATTERN = r'\A(0|-?\d+\.\d+(E-?\d+)?|"-?Infinity")\z'

_TEXT_FIELDS = {
    name: dtype for name, dtype in get_column_types(REVIEWS).items() if dtype == STRING
}
_NUMERIC_FIELDS = {
    name: dtype for name, dtype in get_column_types(REVIEWS).items() if dtype != STRING
}


class Delivery(NamedTuple):
    """Metadata for one delivered file: batch number, arrival day (at midnight) and line count."""

    batch_no: int
    day: datetime
    lines: int

    @property
    def name(self) -> str:
        """The identifier for this delivery in stored tables."""
        return f"delivery-{self.batch_no}"

    def rows_of(self, staged_df: DataFrame) -> DataFrame:
        """Filter staged rows to this delivery's `batch_no`."""
        return staged_df.filter(F.col("batch_no") == self.batch_no)

    def is_pending(self, applied_line_count: int | None) -> bool:
        """Return True if not yet applied. Raise if it was applied with a different line count."""
        if applied_line_count not in (None, self.lines):
            raise ValueError(
                f"delivery {self.batch_no} had {applied_line_count} lines when it was applied and has "
                f"{self.lines} now; give later lines a batch_no of their own, or use a new store"
            )
        return applied_line_count is None


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add each line's `status` and the nine typed review columns, null unless the line is `good`.

    A line is `blank` if it contains only whitespace. It is `good` if it is exactly one JSON object
    whose `stars` is numeric and whose vote counts are 64-bit integer literals; any of these may be
    missing or null. All other lines are `bad`. Duplicate keys resolve to the last value, and a
    number or boolean in a string field is read as its JSON literal.
    """
    line, record = F.col("line"), F.col("record")
    # Only the few lines that the typed parser rejects are parsed a second time.
    decoded = F.coalesce(decode(line, REVIEWS), _decode_with_duplicate_keys(line))
    is_blank = F.btrim(line, F.lit(_JSON_WHITE_SPACE)) == ""
    status = F.when(record.isNotNull(), GOOD).when(is_blank, BLANK).otherwise(BAD)
    parsed_df = with_parsed_record(feed, bind_once(decoded, _restore_numeric_literals))
    return parse_review_timestamps(
        parsed_df.select(*feed.columns, status.alias("status"), "record.*")
    )


def select_valid_reviews(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed reviews with their source `line_id` and `batch_no`."""
    return parsed_df.filter(F.col("status") == GOOD).select(
        "line_id", "batch_no", *REVIEWS.names
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, for quarantine."""
    return parsed_df.filter(F.col("status") == BAD).select(
        "line_id", "batch_no", "line"
    )


def deliveries(feed: DataFrame) -> list[Delivery]:
    """List the deliveries in the feed, sorted by ascending `batch_no`."""
    batches_df = feed.groupBy("batch_no").agg(
        day_start(F.max("arrived_at")), F.count("*")
    )
    return sorted(Delivery(*row) for row in batches_df.collect())


def get_pending_deliveries(feed: DataFrame, table: StoredTable) -> list[Delivery]:
    """List deliveries not yet applied to `table`. Applied ones must have `lines` in their notes."""

    def get_applied_line_count(delivery: Delivery) -> int | None:
        metadata = table.notes(delivery.name)
        return None if metadata is None else metadata.get("lines", delivery.lines)

    return [
        delivery
        for delivery in deliveries(feed)
        if delivery.is_pending(get_applied_line_count(delivery))
    ]


def delivered_reviews(
    feed: DataFrame, selected_deliveries: Sequence[Delivery]
) -> DataFrame:
    """Return the valid reviews in the selected deliveries. Other deliveries are not parsed."""
    batch_numbers = [delivery.batch_no for delivery in selected_deliveries]
    return select_valid_reviews(
        parse_lines(feed.filter(F.col("batch_no").isin(batch_numbers)))
    )


def stage(
    feed: DataFrame,
    selected_deliveries: Sequence[Delivery],
    transform: Callable[[DataFrame], DataFrame] = lambda reviews: reviews,
) -> DataFrame:
    """Apply `transform` to the selected deliveries' valid reviews and materialize the result.

    The deliveries are parsed in one pass and partitioned by `batch_no`, so `Delivery.rows_of`
    reads a single partition. `transform` must preserve `batch_no`.
    """
    df = transform(delivered_reviews(feed, selected_deliveries))
    return materialize(df, partition_by=["batch_no"]) if selected_deliveries else df


def profile_field_types(feed: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON value types of lines that are complete objects.

    For each key and type, report the number of `lines`, the first and last batch containing it,
    and whether the key is `declared` in the review schema.
    """
    return (
        count_fields(feed, within=["batch_no"])
        .filter(F.col("field").isNotNull())
        .groupBy("field", "kind")
        .agg(
            F.sum("count").alias("lines"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .withColumn("declared", F.col("field").isin(REVIEWS.names))
    )


def _decode_with_duplicate_keys(text: Column) -> Column:
    """Decode a review like `decode`, but ignore mistyped values overridden by a duplicate key."""

    def validate_and_cast(record: Column) -> Column:
        type_checks = (
            _matches_json_type(record[name], dtype)
            for name, dtype in _NUMERIC_FIELDS.items()
        )
        return F.when(F.least(*type_checks), record.try_cast(REVIEWS))

    # VariantType accepts any value and preserves the distinction between 4, 4.0 and "4".
    variant_schema = build_schema(
        **{**get_column_types(REVIEWS), **dict.fromkeys(_NUMERIC_FIELDS, VariantType())}
    )
    return bind_once(decode(text, variant_schema), validate_and_cast)


def _restore_numeric_literals(record: Column) -> Column:
    """Restore numeric literals in string fields that Spark normalized, such as 1.50 to 1.5.

    Only lines that may be affected are reparsed, with all their numbers quoted.
    """

    def may_be_normalized(name: str) -> Column:
        return (F.octet_length(record[name]) < 32) & record[name].rlike(
            _NORMALIZED_NUMBER_PATTERN
        )

    def replace_text_fields(text_fields: Column) -> Column:
        return F.struct(
            *(
                (text_fields if name in _TEXT_FIELDS else record)[name].alias(name)
                for name in REVIEWS.names
            )
        )

    quoted = F.regexp_replace("line", _JSON_STRING_OR_NUMBER, '"$1$2"')
    restored = bind_once(
        F.from_json(quoted, build_schema(**_TEXT_FIELDS)), replace_text_fields
    )
    return F.when(
        F.greatest(*map(may_be_normalized, _TEXT_FIELDS)), restored
    ).otherwise(record)


def _matches_json_type(value: Column, dtype: DataType) -> Column:
    allowed_types = "VOID|BIGINT|DOUBLE|DECIMAL" if dtype == DOUBLE else "VOID|BIGINT"
    return value.isNull() | F.schema_of_variant(value).rlike(f"^({allowed_types})")
