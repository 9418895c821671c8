"""Configuration and defaults for churn rules, dataset splits and model training."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

# Scores at or above the threshold predict churn. The lowered one trades precision for recall.
DEFAULT_THRESHOLD_PCT = 50
LOWERED_THRESHOLD_PCT = 35
DEFAULT_THRESHOLD = DEFAULT_THRESHOLD_PCT / 100


@dataclass(frozen=True)
class ChurnRules:
    """Thresholds for user churn, business inactivity and rating decline.

    Attributes:
        anchor: Reference timestamp for the lookback windows. Timezone-naive, like the data.
        inactivity_days: A user is churned, and a business is quiet, after more than this many
            days without activity before the anchor.
        recent_days: Lookback window for recent reviews, in days before the anchor (inclusive).
        rating_drop: Drop in stars from the all-time mean to the recent mean that marks a decline.
        min_history: Minimum number of reviews required to compare a business's ratings.
    """

    anchor: datetime = datetime(2022, 1, 19)
    inactivity_days: int = 365
    recent_days: int = 360
    rating_drop: float = 0.3
    min_history: int = 10

    def __post_init__(self) -> None:
        if self.anchor.tzinfo is not None:
            raise ValueError(
                "anchor must have no time zone, because review times have none"
            )
        if self.inactivity_days < 1 or self.recent_days < 1:
            raise ValueError("inactivity_days and recent_days must be at least 1")

    @property
    def cutoff(self) -> datetime:
        """The inactivity cutoff. A user or business last active strictly before it is inactive."""
        return self.anchor - timedelta(days=self.inactivity_days)

    @property
    def recent_cutoff(self) -> datetime:
        """The inclusive start of the recent review window."""
        return self.anchor - timedelta(days=self.recent_days)

    def at(self, anchor: datetime) -> ChurnRules:
        """Return a copy of these rules with the given anchor."""
        return replace(self, anchor=anchor)

    def one_window_earlier(self) -> ChurnRules:
        """Return a copy anchored at `cutoff`, the latest anchor with a complete label window."""
        return self.at(self.cutoff)


@dataclass(frozen=True)
class SplitShares:
    """Fractions for the train/validation/test split, stratified by label.

    Attributes:
        test: Fraction of all users held out for the test set.
        validation: Fraction of the remaining users used for early stopping.
        seed: Random seed for split assignment.
    """

    test: float = 0.15
    validation: float = 0.10
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.test < 1 and 0 <= self.validation < 1):
            raise ValueError(
                "the test and validation shares must be at least 0 and below 1"
            )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of the boosted-tree classifier.

    Attributes:
        max_depth: Maximum tree depth.
        learning_rate: Shrinkage applied to each tree after the first.
        row_sample: Fraction of training rows sampled for each tree.
        feature_sample: Fraction of features considered at each split.
        max_rounds: Maximum number of boosting rounds.
        patience: Stop training after this many rounds without improvement in `stop_metric`.
        stop_metric: Validation metric for early stopping: `auc` (area under the ROC curve)
            or `average_precision` (area under the precision-recall curve).
        positive_weight: Class weight for churned users. By default it balances the two classes.
        max_fit_rows: Approximate cap on training rows, which bounds the cost of a fit.
            Validation, testing and scoring are never downsampled.
        max_bins: Maximum number of bins used to discretize a feature.
        min_leaf_rows: Minimum number of training rows per leaf.
        seed: Random seed for reproducible row and feature sampling.
    """

    max_depth: int = 6
    learning_rate: float = 0.08
    row_sample: float = 0.8
    feature_sample: float = 0.8
    max_rounds: int = 800
    patience: int = 50
    stop_metric: str = "auc"
    positive_weight: float | None = None
    max_fit_rows: int = 2_000_000
    max_bins: int = 64
    min_leaf_rows: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.patience, self.max_fit_rows) < 1:
            raise ValueError("max_rounds, patience and max_fit_rows must be at least 1")
        if self.stop_metric not in ("auc", "average_precision"):
            raise ValueError("stop_metric must be auc or average_precision")
        if self.positive_weight is not None and self.positive_weight <= 0:
            raise ValueError("positive_weight must be above 0")


DEFAULT_RULES = ChurnRules()
DEFAULT_SHARES = SplitShares()
COMPACT_SHARES = SplitShares(test=0.20)
DEFAULT_BOOSTING = Boosting()
# For campaigns that target few users, where precision at the top of the ranking matters most.
PRECISION_BOOSTING = Boosting(stop_metric="average_precision", positive_weight=4.1)
