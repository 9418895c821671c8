"""Job that converts a raw export to typed tables, which are faster for other jobs to read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import parse_time
from ebbwatch.operators.profiling import for_each_table
from ebbwatch.operators.shapes import union_by_name
from ebbwatch.plans import common
from ebbwatch.sources import files
from ebbwatch.sources.export import ALL_TABLES, Export, get_declared_schema
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.schemas import STRING, build_schema

BROKEN_LINES = "broken_lines.parquet"

# The timestamp field of each table. Check-ins hold a list of timestamps, which stays a string.
_TIME_FIELDS = {
    "businesses": "open_date",
    "user_accounts": "member_since",
    "reviews": "date",
    "tips": "date",
}


def run_export_load(
    spark: SparkSession, raw: str | Export, output_dir: str
) -> DataFrame:
    """Write the five tables as Parquet with their declared schemas, and quarantine malformed lines.

    `output_dir` can then be read as an export. Pass an `Export` to map renamed fields. If a
    required field is absent from every well-formed line, the load fails before writing anything.

    Returns:
        One row per table, based on the written data: `stored_rows`, `broken_lines`, the declared
        fields that were absent and stored as nulls, and the count and range of valid timestamps.
    """
    export = Export.of(spark, raw)
    field_checks = (partial(export.absent_fields, table) for table in ALL_TABLES)
    absent_fields = dict(zip(ALL_TABLES, common.run_concurrently(spark, *field_checks)))
    for table in ALL_TABLES:
        export.require_fields(table)

    paths = {table: child(output_dir, f"{table}.parquet") for table in ALL_TABLES}
    malformed_lines = for_each_table(
        {table: export.broken_lines(table) for table in ALL_TABLES}
    )
    common.run_concurrently(
        spark,
        partial(files.write_parquet, malformed_lines, child(output_dir, BROKEN_LINES)),
        *(
            partial(files.write_parquet, export.records(table), paths[table])
            for table in ALL_TABLES
        ),
    )
    quarantine = files.read_parquet(
        spark, child(output_dir, BROKEN_LINES), build_schema(table_name=STRING)
    )

    def summarize_table(table: str) -> DataFrame:
        timestamp = parse_time(
            F.col(_TIME_FIELDS[table]) if table in _TIME_FIELDS else F.lit("")
        )
        malformed_count = (
            quarantine.filter(F.col("table_name") == table).agg(F.count("*")).scalar()
        )
        return files.read_parquet(spark, paths[table], get_declared_schema(table)).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("stored_rows"),
            malformed_count.alias("broken_lines"),
            F.lit(",".join(absent_fields[table])).alias("absent_fields"),
            F.count(timestamp).alias("dated_rows"),
            F.min(timestamp).alias("first_time"),
            F.max(timestamp).alias("last_time"),
        )

    return common.report("load", union_by_name(map(summarize_table, ALL_TABLES)))
