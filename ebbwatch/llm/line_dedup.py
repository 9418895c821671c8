"""Remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a poor signal, since one site may repeat its own text. Instead, a HyperLogLog
sketch estimates the distinct sites per line hash. Sketches are built per task and then merged, so
even a line that appears in every document shuffles only one small sketch per task. Estimates far
from the threshold are used directly; only borderline lines get an exact distinct count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import broadcast_if_small, document_key, key_documents
from ebbwatch.sources.scratch import Materializer, materialize, short_lived_tables

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateSettings:
    """Criteria for boilerplate. Lines are split on line feeds and trimmed before comparison.

    Attributes:
        min_sites: The minimum number of distinct sites a boilerplate line appears on.
        site: The column that identifies a document's site. Null sites are not counted.
        precision: The HyperLogLog precision. Each sketch has 2 ** precision registers.
    """

    min_sites: int = 5
    site: str = "source"
    precision: int = 10

    @property
    def doubt(self) -> float:
        """The error margin around the threshold within which an estimate is inconclusive."""
        return 1 + self.min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(
            2**self.precision
        )


def remove_boilerplate(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return all rows of `docs` with boilerplate lines removed from `text`.

    Adds or overwrites the `removed_lines` column. Blank lines and null texts are preserved, and a
    text that is all boilerplate becomes empty. Duplicate rows do not increase site counts. Rows
    with a null site or id are cleaned as usual. A text copied across enough sites counts entirely
    as boilerplate, so drop near duplicates first to retain one copy.
    """
    with short_lived_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(docs, settings))
        boilerplate = broadcast_if_small(
            store(_find_boilerplate_hashes(lines, settings, store))
        )
        removals = materialize(
            lines.join(boilerplate, "line", "left_semi")
            .groupBy("key")
            .agg(F.collect_set("position").alias("removed"))
        )
    removed_positions = F.col("removed")
    text = F.col("doc.text")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    doc = F.col("doc").withField(
        "text", F.when(removed_positions.isNull(), text).otherwise(cleaned_text)
    )
    n_removed = F.coalesce(F.array_size(removed_positions), F.lit(0))
    return (
        key_documents(docs)
        .join(removals, "key", "left")
        .withColumn("lines", _split_lines(text))
        .select(doc.withField("removed_lines", n_removed).alias("doc"))
        .select("doc.*")
    )


def _hash_lines(docs: DataFrame, settings: BoilerplateSettings) -> DataFrame:
    """Return the document `key`, `position`, `line` hash and `site` hash of each non-blank line."""
    site_hash = F.when(
        F.col(settings.site).isNotNull(), F.xxhash64(settings.site)
    ).alias("site")
    exploded_lines = F.posexplode(_split_lines(F.col("text"))).alias(
        "position", "content"
    )
    content = F.btrim("content", F.lit(" \t\v\f\r"))
    return (
        docs.select(document_key(), site_hash, "text")
        .select("key", "site", exploded_lines)
        .filter(content != "")
        .select("key", "position", F.xxhash64(content).alias("line"), "site")
    )


def _find_boilerplate_hashes(
    lines: DataFrame, settings: BoilerplateSettings, store: Materializer
) -> DataFrame:
    """Return the hashes of lines that appear on at least `min_sites` distinct sites."""
    n_sites = F.col("sites")
    estimates = store(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", settings.precision)).alias(
                "sites"
            )
        )
        .filter(n_sites >= settings.min_sites - settings.doubt)
    )
    is_above_margin = n_sites > settings.min_sites + settings.doubt
    verified = (
        lines.join(
            broadcast_if_small(estimates.filter(~is_above_margin)), "line", "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(n_sites >= settings.min_sites)
    )
    return estimates.filter(is_above_margin).union(verified).select("line")


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
