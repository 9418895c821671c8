"""Input context for the built-in queries: a raw export and the churn rules to apply."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources.export import Export


@dataclass(frozen=True)
class Study:
    """A configured export and its churn rules. Every query accepts one instead of a path."""

    export: Export
    rules: ChurnRules = DEFAULT_RULES

    @classmethod
    def of(cls, spark: SparkSession, data: str | Study) -> Study:
        """Create a study with the default rules from a path, or return an existing study as is."""
        return data if isinstance(data, Study) else cls(Export(spark, data))

    @property
    def reviews(self) -> DataFrame:
        """The export's reviews."""
        return self.export.reviews()

    @property
    def accounts(self) -> DataFrame:
        """The export's user accounts."""
        return self.export.accounts()

    @property
    def businesses(self) -> DataFrame:
        """The export's business listings."""
        return self.export.businesses()
