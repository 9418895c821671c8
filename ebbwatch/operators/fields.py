"""Profile the fields in an export's files and compare them with the declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from ebbwatch.functions.numbers import nan_as_null, safe_divide, total
from ebbwatch.operators.shapes import union_by_name, aggregate_to_rows
from ebbwatch.sources import json_lines
from ebbwatch.sources.export import ALL_TABLES, Export, get_declared_schema
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import DOUBLE, STRING, build_schema

EXPECTED = "expected"
UNEXPECTED = "unexpected"
MISSING = "missing"

_SPARK_TYPES_BY_KIND = {
    "array": ArrayType,
    "boolean": BooleanType,
    "number": NumericType,
    "object": (StructType, MapType),
    "string": DataType,
}


def profile_fields(export: Export, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Profile every observed or declared top-level field of each table in one pass.

    Names are case-sensitive, and mapped fields are reported under their declared names. A key is
    included even if it is always null or appears only once. NaN in a numeric field counts as null.

    Returns:
        `table_name`, `field`, its `status` (expected, unexpected or missing), the JSON types of
        its values (`kinds`), the table's counts of well-formed `records` and `broken_lines`, and
        the field's non-null count (`filled`), `null_rate`, `position` and `data_type`.
    """
    return union_by_name(_profile_table(export, table) for table in tables)


def schema_drift(profile: DataFrame) -> DataFrame:
    """Select the columns of a `profile_fields` result that describe schema drift."""
    return profile.drop("position", "data_type")


def column_inventory(profile: DataFrame) -> DataFrame:
    """List the observed fields with their position, data type and non-null row count."""
    return profile.filter(F.col("status") != MISSING).select(
        "table_name",
        "position",
        F.col("field").alias("column_name"),
        "data_type",
        F.col("filled").alias("filled_rows"),
        F.col("records").alias("table_rows"),
    )


def null_rates(profile: DataFrame, k: int = 10) -> DataFrame:
    """Rank each table's top `k` observed fields by null count. Empty strings are not null.

    An empty table is treated as having its declared fields.
    """
    rank = F.row_number().over(
        Window.partitionBy("table_name").orderBy("filled", "field")
    )
    ranked = profile.filter(
        (F.col("status") != MISSING) | (F.col("records") == 0)
    ).select(
        "table_name",
        F.col("field").alias("column_name"),
        (F.col("records") - F.col("filled")).alias("null_rows"),
        "null_rate",
        rank.alias("rank"),
    )
    return ranked.filter(F.col("rank") <= k)


def previews(
    export: Export, tables: Sequence[str] = ALL_TABLES, count: int = 3
) -> DataFrame:
    """Return the first `count` records of each table as JSON strings, including all fields."""

    def read_json_records(table: str) -> DataFrame:
        if export.is_json(table):
            return export.lines(table).filter(json_lines.is_single_json_object())
        record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        return export.as_stored(table).select(record)

    rows = [
        (table, row[0])
        for table in tables
        for row in read_json_records(table).take(count)
    ]
    return create_literal_df(
        export.spark, rows, build_schema(table_name=STRING, record=STRING)
    )


def _profile_table(export: Export, table: str) -> DataFrame:
    schema = get_declared_schema(table)
    field_mappings = [
        (export.name_in_file(f.name), f.name, f.dataType.typeName()) for f in schema
    ]
    declared_fields = create_literal_df(
        export.spark,
        field_mappings,
        build_schema(field=STRING, name=STRING, read_as=STRING),
    )
    if export.is_json(table):
        double_fields = [
            field
            for field, _, type_name in field_mappings
            if type_name == DOUBLE.typeName()
        ]
        counts = _count_json_fields(export.lines(table), double_fields)
    else:
        counts = _count_column_values(export.as_stored(table))

    has_value = F.col("kind") != "null"
    is_well_formed = F.col("is_whole")
    json_types = F.collect_set(F.when(has_value, F.col("kind")))
    is_line_count_row = F.col("field").isNull()
    field_stats = (
        union_by_name([counts, declared_fields])
        .groupBy("field")
        .agg(
            F.max("name").alias("name"),
            F.array_join(F.sort_array(json_types), ",").alias("kinds"),
            total(F.when(has_value, F.col("count"))).alias("filled"),
            (F.min("place") + 1).alias("position"),
            F.coalesce(F.max("stored_as"), F.max("read_as")).alias("data_type"),
            total(F.when(is_line_count_row & is_well_formed, F.col("count"))).alias(
                "records"
            ),
            total(F.when(is_line_count_row & ~is_well_formed, F.col("count"))).alias(
                "broken_lines"
            ),
        )
    )
    status = F.when(F.col("position").isNull(), MISSING).when(
        F.col("name").isNull(), UNEXPECTED
    )
    # Only the row with a null `field` holds the line counts, so propagate them to every row.
    line_counts = {
        name: F.sum(name).over(Window.partitionBy())
        for name in ("records", "broken_lines")
    }
    return (
        field_stats.withColumns(line_counts)
        .filter(~is_line_count_row)
        .select(
            F.lit(table).alias("table_name"),
            F.coalesce("name", "field").alias("field"),
            status.otherwise(EXPECTED).alias("status"),
            "kinds",
            "records",
            "broken_lines",
            "filled",
            safe_divide(F.col("records") - F.col("filled"), F.col("records")).alias(
                "null_rate"
            ),
            "position",
            F.coalesce("data_type", "kinds").alias("data_type"),
        )
    )


def _count_json_fields(lines: DataFrame, double_fields: Sequence[str]) -> DataFrame:
    is_nan = F.col("is_nan") & (
        F.col("field").isin(double_fields) | (F.col("kind") == "number")
    )
    return json_lines.count_fields(
        lines, options=json_lines.EXPORT_JSON_OPTIONS
    ).withColumns(
        {
            "kind": F.when(is_nan, "null").otherwise(F.col("kind")),
            "stored_as": F.lit(None).cast(STRING),
        }
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count rows and non-null values per column, in the format of `json_lines.count_fields`."""

    def summarize_column(position: int, field: StructField) -> Column:
        value = F.col(f"column_{position}")
        data_type = field.dataType
        json_type = next(
            name
            for name, types in _SPARK_TYPES_BY_KIND.items()
            if isinstance(data_type, types)
        )
        non_null_count = F.count(nan_as_null(value) if data_type == DOUBLE else value)
        return _count_struct(
            position, field.name, json_type, data_type.typeName(), non_null_count
        )

    renamed_df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    column_summaries = (
        summarize_column(position, field) for position, field in enumerate(df.schema)
    )
    counts = aggregate_to_rows(
        renamed_df,
        [_count_struct(-1, None, "null", None, F.count("*")), *column_summaries],
    )
    return counts.withColumn("is_whole", F.lit(True))


def _count_struct(
    position: int,
    field: str | None,
    json_type: str,
    stored_type: str | None,
    count: Column,
) -> Column:
    metadata = {
        "place": position,
        "field": field,
        "kind": json_type,
        "stored_as": stored_type,
    }
    literals = (F.lit(value).alias(name) for name, value in metadata.items())
    return F.struct(*literals, count.alias("count"))
