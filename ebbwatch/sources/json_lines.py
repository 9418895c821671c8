"""Parsing and validation for a raw `line` column expected to contain one JSON object per row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ebbwatch.sources.schemas import STRING, get_column_types, build_schema

# By default, Spark parses a JSON record as nulls if any string exceeds 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Spark accepts single quotes and unquoted NaN by default. Exports do contain NaN.
EXPORT_JSON_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "malformed",
}
STRICT_JSON_OPTIONS = {**EXPORT_JSON_OPTIONS, "allowNonNumericNumbers": "false"}

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_SENTINEL_KEY = "review_id"


def decode(
    text: Column,
    record_type: DataType,
    options: Mapping[str, str] = STRICT_JSON_OPTIONS,
) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON object matching `record_type`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array between two sentinel records, which contain the line's hash so the input
    cannot spoof them. Only a single, complete value leaves all three elements intact.
    `record_type` must be a map, or a struct with the string field `review_id`.
    """
    line_hash = F.xxhash64("line").cast("string")
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_KEY}":"'), line_hash, F.lit('"}'))
    document = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    document_schema = build_schema(values=ArrayType(record_type), malformed=STRING)

    def extract_record(parsed: Column) -> Column:
        values = parsed["values"]
        has_start, has_end = (
            F.get(values, index)[_SENTINEL_KEY] == line_hash for index in (0, 2)
        )
        is_valid = (
            parsed["malformed"].isNull() & (F.size(values) == 3) & has_start & has_end
        )
        return F.when(is_valid, F.get(values, 1))

    return bind_once(F.from_json(document, document_schema, options), extract_record)


def is_single_json_object() -> Column:
    """Check whether an exported line is exactly one JSON object, regardless of its values."""
    return decode(
        F.col("line"), build_schema(**{_SENTINEL_KEY: STRING}), EXPORT_JSON_OPTIONS
    ).isNotNull()


def parse_json_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse exported lines that are exactly one JSON object, setting mistyped fields to null.

    If `decode` supports the schema, only the few lines it rejects are parsed again.
    """
    permissive = F.from_json("line", schema, UNLIMITED_STRING_OPTIONS)
    if get_column_types(schema).get(_SENTINEL_KEY) != STRING:
        return (
            lines.filter(is_single_json_object())
            .select(permissive.alias("record"))
            .select("record.*")
        )
    typed = decode(F.col("line"), schema, EXPORT_JSON_OPTIONS)
    parsed = with_parsed_record(
        lines, F.coalesce(typed, F.when(is_single_json_object(), permissive))
    )
    return parsed.filter(F.col("record").isNotNull()).select("record.*")


def count_fields(
    lines: DataFrame,
    within: Sequence[str] = (),
    options: Mapping[str, str] = STRICT_JSON_OPTIONS,
) -> DataFrame:
    """Compute partial counts of the top-level JSON fields in `lines` in a single pass.

    Returns:
        The grouping columns `within`, plus the `count` of lines with a given `field`, position
        (`place`) and JSON type (`kind`). `is_nan` flags NaN values, quoted or not. Each line is
        also counted once in a row with a null `field`, where `is_whole` indicates whether the
        line is exactly one JSON object.
    """
    # Parsing loses the distinction between 4 and "4", so prefix every string with `s` first.
    record = decode(
        F.regexp_replace("line", _JSON_STRING_PATTERN, '"s$1'),
        MapType(STRING, STRING),
        options,
    )

    def get_type_tag(value: Column) -> Column:
        return F.when(value.isin("sNaN", '"NaN"'), value).otherwise(
            F.substring(value, 1, 1)
        )

    keys = F.map_keys("record").alias("keys")
    type_tags = F.transform(F.map_values("record"), get_type_tag).alias("initials")
    # Most lines share a few key and type signatures, so aggregate before exploding.
    by_signature = with_parsed_record(lines, record).groupBy(*within, keys, type_tags)
    position = F.col("place")
    n_keys = F.coalesce(F.array_size("keys"), F.lit(0))
    key = F.get("keys", position)
    type_tag = F.get("initials", position)
    has_later_duplicate = (position >= 0) & F.array_contains(
        F.slice("keys", position + 2, n_keys), key
    )
    json_type = (
        F.when(type_tag.isNull(), "null")
        .when(type_tag.startswith("s"), "string")
        .when(type_tag == "[", "array")
        .when(type_tag == "{", "object")
        .when(type_tag.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        by_signature.count()
        .withColumn("place", F.explode(F.sequence(F.lit(-1), n_keys - 1)))
        .filter(~has_later_duplicate)
        .select(
            *within,
            "place",
            F.substr(key, F.lit(2)).alias("field"),
            json_type.alias("kind"),
            F.coalesce(type_tag.contains("NaN"), F.lit(False)).alias("is_nan"),
            F.col("keys").isNotNull().alias("is_whole"),
            "count",
        )
    )


def with_parsed_record(lines: DataFrame, record: Column) -> DataFrame:
    """Add a `record` column so that downstream filters and projections do not reparse the line."""
    return lines.withColumn("record", F.explode(F.array(record)))


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return `expression(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), expression)[0]
