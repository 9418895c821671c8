"""Reader for the raw tables in a review site's export directory."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import MapType, StructType

from ebbwatch.functions.numbers import nan_as_null
from ebbwatch.functions.times import parse_time
from ebbwatch.sources import filesystem, json_lines, schemas
from ebbwatch.sources.literals import create_empty_df


class _TableSpec(NamedTuple):
    schema: StructType
    record: str
    optional: Collection[str] = ()


class _TableLocation(NamedTuple):
    name: str
    format: str


_TABLE_SPECS = {
    "businesses": _TableSpec(
        schemas.BUSINESSES, "business", ("address", "postal_code", "hours", "open_date")
    ),
    "user_accounts": _TableSpec(schemas.USER_ACCOUNTS, "user", ["name"]),
    "reviews": _TableSpec(schemas.REVIEWS, "review", ["review_id"]),
    "tips": _TableSpec(schemas.TIPS, "tip", schemas.TIPS.names),
    "checkins": _TableSpec(schemas.CHECKINS, "checkin"),
    "review_feed": _TableSpec(schemas.REVIEW_FEED, "review_feed"),
}

MAIN_TABLES = ("businesses", "user_accounts", "reviews")
ALL_TABLES = (*MAIN_TABLES, "tips", "checkins")

# Most fields appear in the first lines. A full scan runs only if one is missing from this sample.
_SAMPLE_LINE_COUNT = 200

_EXTENSION_PATTERN = r"\.(parquet|jsonl?(\.(gz|bz2|zst))?)"


class Export:
    """Reads the tables in an export directory with their declared schemas.

    A table is a file or directory in JSON Lines or Parquet format. It is resolved by table name
    (`reviews.json`, `reviews.parquet`), falling back to its record name with an optional prefix
    (`site_2024_review.json`). NaN is read as null. A malformed JSON line produces an all-null row
    that matches no user or business; the audit counts these lines and the load quarantines them.

    Table accessors such as `reviews()` raise if a field required by the features or the business
    profile is missing from every record, since the derived metrics would silently be zero.

    Args:
        spark: The SparkSession to read with.
        folder: Path to the export directory.
        field_names: Mapping from declared field names to source field names, such as
            `{"member_since": "joined"}`.
        optional: Additional declared fields that may be missing and are then read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        field_names: Mapping[str, str] | None = None,
        optional: Collection[str] = (),
    ) -> None:
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"the raw folder {folder} does not exist")
        self.spark = spark
        self.folder = folder
        self.field_names = dict(field_names or {})
        self.optional = set(optional)
        self._names = filesystem.list_names(spark, folder)
        self._checked: set[str] = set()

    @classmethod
    def of(cls, spark: SparkSession, source: str | Export) -> Export:
        """Create an export from a path, or return an existing export as is."""
        return source if isinstance(source, Export) else cls(spark, source)

    def has(self, table: str) -> bool:
        """Return whether the table exists in the export."""
        return bool(self._candidates(table))

    def path(self, table: str) -> str:
        """Return the path to the table."""
        return filesystem.child(self.folder, self._locate(table).name)

    def is_json(self, table: str) -> bool:
        """Return whether the table is stored as JSON Lines rather than Parquet."""
        return self._locate(table).format == "json"

    def name_in_file(self, field: str) -> str:
        """Return the source field name for a declared field."""
        return self.field_names.get(field, field)

    def fingerprint(self, table: str) -> str:
        """Return a fingerprint that changes when the table's files or the field mapping change."""
        return f"{filesystem.fingerprint(self.spark, self.path(table))}, fields {self.field_names}"

    def read(self, table: str) -> DataFrame:
        """Read a raw table, leaving timestamps as strings and missing fields as null."""
        return self._load(self.spark.read, table, self.path(table))

    def read_stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Like `read`, but return a streaming DataFrame that ingests files as they arrive."""
        self.require_fields(table)
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source needs a directory or glob. Braces turn a single file into a glob.
        glob_pattern = filesystem.child(self.folder, f"{{{self._locate(table).name}}}")
        return self._load(reader, table, glob_pattern)

    def lines(self, table: str) -> DataFrame:
        """Read a JSON table as unparsed text in a single `line` column."""
        return self.spark.read.text(self.path(table)).toDF("line")

    def as_stored(self, table: str, all_files: bool = True) -> DataFrame:
        """Read a Parquet table with the merged schema if `all_files`, else the first file's schema.

        An empty directory falls back to the declared schema.
        """
        try:
            return self.spark.read.parquet(self.path(table), mergeSchema=all_files)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read(table)

    def records(self, table: str) -> DataFrame:
        """Like `read`, but drop malformed lines (see `broken_lines`)."""
        if not self.is_json(table):
            return self.read(table)
        valid_df = json_lines.parse_json_records(
            self.lines(table), self._schema_in_file(table)
        )
        return _conform_to_schema(valid_df, table)

    def broken_lines(self, table: str) -> DataFrame:
        """Return each `line` that is not exactly one JSON object. Always empty for Parquet."""
        if not self.is_json(table):
            return create_empty_df(
                self.spark, schemas.build_schema(line=schemas.STRING)
            )
        return self.lines(table).filter(~json_lines.is_single_json_object())

    def fields(self, table: str) -> DataFrame:
        """Return the distinct top-level field names (`field`) present in the table's files."""
        if self.is_json(table):
            keys_df = _extract_json_keys(self.lines(table))
            return keys_df.select(F.explode("keys").alias("field")).distinct()
        names = F.explode(F.lit(self.as_stored(table).columns))
        return self.spark.range(1).select(names.alias("field"))

    def absent_fields(
        self, table: str, subset: Collection[str] | None = None
    ) -> list[str]:
        """Return the declared fields (or those in `subset`) missing from every record, sorted."""
        expected = get_declared_schema(table).names if subset is None else subset
        if self.is_json(table):
            sampled_fields = [
                row.keys
                for row in _extract_json_keys(self.lines(table)).take(
                    _SAMPLE_LINE_COUNT
                )
            ]
        else:
            sampled_fields = [self.as_stored(table, all_files=False).columns]
        if missing := set(map(self.name_in_file, expected)).difference(*sampled_fields):
            present_df = self.fields(table).filter(F.col("field").isin(*missing))
            missing -= {row.field for row in present_df.collect()}
        return sorted(name for name in expected if self.name_in_file(name) in missing)

    def require_fields(self, table: str) -> None:
        """Raise if a required field is missing from every record of a non-empty table."""
        if table in self._checked:
            return
        required = set(get_declared_schema(table).names) - {
            *_TABLE_SPECS[table].optional,
            *self.optional,
        }
        if (missing := self.absent_fields(table, required)) and not self.records(
            table
        ).isEmpty():
            raise ValueError(
                f"no record of {self.path(table)} has {', '.join(map(self.name_in_file, missing))}; "
                f"give the export's own name with --field {missing[0]} <name>, "
                f"or go on without it with --optional {missing[0]}"
            )
        self._checked.add(table)

    def tables(self, names: tuple[str, ...] = ALL_TABLES) -> dict[str, DataFrame]:
        """Read the given raw tables into a dict keyed by table name."""
        return {name: self.read(name) for name in names}

    def reviews(self) -> DataFrame:
        """Read the reviews, with `date` parsed as a timestamp."""
        return parse_review_timestamps(self._read_checked("reviews"))

    def accounts(self) -> DataFrame:
        """Read the user accounts."""
        return self._with_ids("user_accounts", "user_id")

    def businesses(self) -> DataFrame:
        """Read the business listings."""
        return self._with_ids("businesses", "business_id")

    def checkins(self) -> DataFrame:
        """Read the optional check-ins table, returning an empty DataFrame if it is missing."""
        if not self.has("checkins"):
            return create_empty_df(self.spark, schemas.CHECKINS)
        return self._read_checked("checkins")

    def feed(self) -> DataFrame:
        """Read the raw lines of the incremental review files delivered after the export."""
        return self.read("review_feed")

    def _read_checked(self, table: str) -> DataFrame:
        self.require_fields(table)
        return self.read(table)

    def _with_ids(self, table: str, key: str) -> DataFrame:
        return self._read_checked(table).filter(F.col(key).isNotNull())

    def _candidates(self, table: str) -> list[str]:
        for stem in (table, rf"([^._].*[_-])?{_TABLE_SPECS[table].record}"):
            if matches := [
                name
                for name in self._names
                if re.fullmatch(stem + _EXTENSION_PATTERN, name)
            ]:
                return matches
        return []

    def _locate(self, table: str) -> _TableLocation:
        names = self._candidates(table)
        if not names:
            raise FileNotFoundError(
                f"{self.folder} holds no {table}.json or {table}.parquet"
            )
        if len(names) > 1:
            raise ValueError(
                f"{self.folder} holds {table} more than once: {', '.join(names)}"
            )
        return _TableLocation(
            names[0], "parquet" if names[0].endswith(".parquet") else "json"
        )

    def _schema_in_file(self, table: str) -> StructType:
        column_types = schemas.get_column_types(get_declared_schema(table))
        return schemas.build_schema(
            **{self.name_in_file(name): dtype for name, dtype in column_types.items()}
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str, path: str
    ) -> DataFrame:
        file_format = self._locate(table).format
        schema = self._schema_in_file(table)
        return _conform_to_schema(
            reader.load(
                path, file_format, schema, **json_lines.UNLIMITED_STRING_OPTIONS
            ),
            table,
        )


def get_declared_schema(table: str) -> StructType:
    """Return the expected schema of a raw table."""
    return _TABLE_SPECS[table].schema


def parse_review_timestamps(raw_reviews: DataFrame) -> DataFrame:
    """Parse `date` as a timestamp, as the operators expect. Unparseable values become null."""
    return raw_reviews.withColumn("date", parse_time(F.col("date")))


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    column_types = schemas.get_column_types(get_declared_schema(table))
    double_columns = (
        name for name, dtype in column_types.items() if dtype == schemas.DOUBLE
    )
    return df.toDF(*column_types).withColumns(
        {name: nan_as_null(F.col(name)) for name in double_columns}
    )


def _extract_json_keys(lines: DataFrame) -> DataFrame:
    """Extract the top-level `keys` from each line that is a single JSON object."""
    record = json_lines.decode(
        F.col("line"),
        MapType(schemas.STRING, schemas.STRING),
        json_lines.EXPORT_JSON_OPTIONS,
    )
    valid_df = json_lines.with_parsed_record(lines, record).filter(
        F.col("record").isNotNull()
    )
    return valid_df.select(F.map_keys("record").alias("keys"))
