"""Right-closed binning: a value equal to an edge belongs to the lower bin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin edges and dashboard labels for activity levels, based on lifetime review count.
ACTIVITY_EDGES = (0, 5, 20, 50, 1_000_000_000)
ACTIVITY_LEVELS = (
    "Low (≤5 reviews)",
    "Medium (6–20)",
    "High (21–50)",
    "Very High (>50)",
)

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_LABELS = ("Q1", "Q2", "Q3", "Q4")


def bin_label(
    value: Column, inner_edges: Sequence[Column | float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bin where `value <= edge`, or the last label if none matches.

    Requires one more label than edges. Duplicate edges produce an empty bin, and null maps to null.
    """
    label_expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(inner_edges, labels[:-1], strict=True):
        label_expr = label_expr.when(value <= edge, label)
    return label_expr.otherwise(labels[-1])


def activity_level(review_count: Column) -> Column:
    """Return an account's activity level, or null if its review count is out of range."""
    lower_bound, *inner_edges, upper_bound = ACTIVITY_EDGES
    in_range = (review_count > lower_bound) & (review_count <= upper_bound)
    return F.when(in_range, bin_label(review_count, inner_edges, ACTIVITY_LEVELS))
