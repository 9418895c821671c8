"""Churn and activity analytics for review sites, built on PySpark."""

from ebbwatch.settings import Boosting, ChurnRules, SplitShares
from ebbwatch.sources.export import Export

__all__ = ["Boosting", "ChurnRules", "Export", "SplitShares"]
