"""Jobs that validate a raw export before downstream processing."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import fields, quality
from ebbwatch.plans import common
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.scratch import materialize


class AuditResult(NamedTuple):
    """Per-table check results, the `SchemaDriftResult` fields, and non-standard state codes."""

    summary: DataFrame
    fields: DataFrame
    previews: DataFrame
    invalid_states: DataFrame


class SchemaDriftResult(NamedTuple):
    """Each observed or declared field with its table's malformed line count, and record previews."""

    fields: DataFrame
    previews: DataFrame


def run_audit(
    spark: SparkSession, raw: str | Export, processed_dir: str | None = None
) -> AuditResult:
    """Audit the five raw tables, and write the results as CSV if `processed_dir` is given.

    Failed checks are reported in the summary without raising; a missing input raises an error.
    """
    export = Export.of(spark, raw)
    profile, previews = _profile_and_preview_tables(export)
    business_states = materialize(export.records("businesses").select("state"))
    result = AuditResult(
        common.report(
            "audit", quality.audit(profile, export.records("reviews"), business_states)
        ),
        fields.schema_drift(profile),
        previews,
        quality.invalid_state_codes(business_states),
    )
    output_names = (common.AUDIT, common.FIELDS, common.PREVIEWS, common.INVALID_STATES)
    _store(dict(zip(output_names, result)), processed_dir)
    return result


def run_schema_drift_check(
    spark: SparkSession, raw: str | Export, processed_dir: str | None = None
) -> SchemaDriftResult:
    """Report an export's unexpected and missing fields before they break downstream jobs."""
    profile, previews = _profile_and_preview_tables(Export.of(spark, raw))
    result = SchemaDriftResult(fields.schema_drift(profile), previews)
    _store(dict(zip((common.FIELDS, common.PREVIEWS), result)), processed_dir)
    return result


def run_preflight(spark: SparkSession, raw: str | Export) -> DataFrame:
    """Return a one-row summary of an export's row counts, referential integrity and date range."""
    export = Export.of(spark, raw)
    return quality.preflight(
        export.reviews(), export.tables(), export.fields("businesses")
    )


def _profile_and_preview_tables(export: Export) -> list[DataFrame]:
    steps = partial(materialize, fields.profile_fields(export)), partial(
        fields.previews, export
    )
    return common.run_concurrently(export.spark, *steps)


def _store(outputs: dict[str, DataFrame], processed_dir: str | None) -> None:
    if processed_dir is not None:
        writes = (
            partial(common.export_csv, df.coalesce(1), child(processed_dir, name))
            for name, df in outputs.items()
        )
        common.run_concurrently(outputs[common.FIELDS].sparkSession, *writes)
