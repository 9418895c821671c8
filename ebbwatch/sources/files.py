"""Readers and writers for files consumed by downstream jobs and dashboards.

Each output is a directory of Spark part files. A write overwrites previous output of that kind,
but refuses to overwrite anything else at the path.

CSV files are UTF-8 with a header, escape quotes by doubling them and store nulls as empty fields.
Round trips are lossless, except that empty strings are read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.text import count_parts
from ebbwatch.sources import filesystem
from ebbwatch.sources.schemas import STRING, get_column_types, build_schema

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# `is_complete` needs the _SUCCESS marker even on clusters that disable it.
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV."""
    _overwrite_writer(rows, path).options(**_CSV_WRITE_OPTIONS).csv(
        path, header=True, emptyValue=""
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV with the given schema, failing on a header or type mismatch."""
    _require_complete_output(spark, path)
    reader = _csv_reader(spark)
    return reader.csv(
        path, schema, header=True, enforceSchema=False, multiLine=multiline
    )


class CsvInput:
    """Reader for CSV that may come from an external tool, with columns in any order.

    The input may be a single large file, which is splittable only if it has no multiline values.
    A quick initial scan detects these by looking for lines with unbalanced quotes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        _require_complete_output(spark, path)
        self.spark = spark
        self.path = path
        self.columns = _csv_reader(spark).csv(path, header=True).columns
        self._has_line_breaks = _has_line_breaks(spark, path)

    def read(self, schema: StructType) -> DataFrame:
        """Read all columns, resolving types by name. Columns not in `schema` are strings."""
        column_types = get_column_types(schema)
        file_schema = build_schema(
            **{name: column_types.get(name, STRING) for name in self.columns}
        )
        return read_csv(self.spark, self.path, file_schema, self._has_line_breaks)


def restore_empty_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Restore empty-string keys read from CSV as null. Safe because real keys are never null."""
    return rows.fillna("", list(keys))


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as Parquet, which distinguishes empty strings from nulls."""
    _overwrite_writer(rows, path).parquet(path)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet with the given schema, or infer the schema from the files."""
    _require_complete_output(spark, path)
    return spark.read.load(path, "parquet", schema)


def write_id_list(users: DataFrame, path: str) -> None:
    """Write one `user_id` per line, with no header. IDs are quoted only when necessary."""
    _overwrite_writer(users.select("user_id"), path).options(**_CSV_WRITE_OPTIONS).csv(
        path
    )


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one `user_id` per line. Files are splittable unless an ID contains a line break."""
    _require_complete_output(spark, path)
    if _has_line_breaks(spark, path):
        ids = _csv_reader(spark).csv(path, build_schema(user_id=STRING), lineSep="\n")
        return restore_empty_keys(ids, "user_id")
    # Read as text because Spark's single-line CSV reader would skip whitespace-only IDs.
    line = F.col("value")
    unquoted = F.replace(
        line.substr(F.lit(2), F.length(line) - 2), F.lit('""'), F.lit('"')
    )
    user_id = F.when(line.startswith('"'), unquoted).otherwise(line).alias("user_id")
    return spark.read.text(path, lineSep="\n").filter(line != "").select(user_id)


def count_csv_records(spark: SparkSession, path: str, header: bool = True) -> int:
    """Count the records in a CSV file with any schema. Multiline records count once."""
    reader = _csv_reader(spark).options(
        mode="PERMISSIVE", multiLine=_has_line_breaks(spark, path)
    )
    return (
        reader.csv(path, build_schema(first=STRING), header=header)
        .select(F.lit(1))
        .count()
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the write completed, based on the `_SUCCESS` marker."""
    return filesystem.holds(spark, path, "_SUCCESS")


def _require_complete_output(spark: SparkSession, path: str) -> None:
    """Raise on partially written output, which would otherwise be read with rows missing."""
    if filesystem.holds(spark, path, "_temporary") and not is_complete(spark, path):
        raise FileNotFoundError(
            f"{path} is unfinished; run the job that writes it again"
        )


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted value spans multiple lines, making the file unsplittable."""
    has_unbalanced_quotes = count_parts(F.col("value"), '"') % 2 == 0
    return not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    filesystem.require_safe_to_overwrite(rows.sparkSession, path, r"part-\d+.*")
    return rows.write.mode("overwrite").option(_WRITE_SUCCESS_MARKER, True)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
