"""DuckDB SQL equivalents of the queries in `ebbwatch.queries.baseline`."""

from ebbwatch.queries.shared_sql import CUTOFF, TYPED_REVIEWS
from ebbwatch.queries.users_sql import USER_LATEST_STATE

RECENCY_SCORES = f"""(
    SELECT user_id, label, silence / (silence + 31536000) AS score
    FROM (SELECT user_id, (max(date) < {CUTOFF})::INT AS label,
                 date_diff('second', max(date) FILTER (date < {CUTOFF}), {CUTOFF}) AS silence
          FROM {TYPED_REVIEWS} WHERE user_id IS NOT NULL GROUP BY user_id)
    WHERE silence IS NOT NULL)"""

_POSITIVE_COUNT = f"(SELECT nullif(count(*), 0) FROM {RECENCY_SCORES} WHERE label = 1)"
_NEGATIVE_COUNT = f"(SELECT nullif(count(*), 0) FROM {RECENCY_SCORES} WHERE label = 0)"

_USERS_WITH_CUMULATIVE_COUNTS = f"""(
    SELECT label, score AS threshold, (sum(label) OVER at_least)::BIGINT AS tp,
           (sum(1 - label) OVER at_least)::BIGINT AS fp
    FROM {RECENCY_SCORES} WINDOW at_least AS (ORDER BY score DESC))"""

_THRESHOLDS = (
    f"(SELECT DISTINCT threshold, tp, fp FROM {_USERS_WITH_CUMULATIVE_COUNTS})"
)


def _rank_sum_auc(scores: str, group_key: str) -> str:
    """Build SQL that computes ROC AUC from the mid-ranks of churned users."""
    return f"""
    SELECT {group_key} AS segment, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(label * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
          FROM {scores} WINDOW ascending AS (PARTITION BY {group_key} ORDER BY score))"""


THRESHOLD_SWEEP = f"""
    SELECT threshold_pct::INT AS threshold_pct,
           count(*) FILTER (label = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (label = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM generate_series(0, 100) grid(threshold_pct) LEFT JOIN {RECENCY_SCORES} ON true
    GROUP BY threshold_pct"""

CLASSIFICATION_METRICS = f"""
    SELECT tp + fp + fn + tn AS users, tp, fp, fn, tn,
           coalesce((tp + tn) / nullif(users, 0), 0) AS accuracy, "precision", recall, f1
    FROM ({THRESHOLD_SWEEP}) WHERE threshold_pct = 50"""

CONFUSION_MATRIX = f"""
    SELECT threshold_pct, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted,
           unnest([tp, fp, fn, tn]) AS users
    FROM ({THRESHOLD_SWEEP}) WHERE threshold_pct IN (35, 50)"""

THRESHOLD_BY_CAMPAIGN_COST = f"""
    SELECT DISTINCT ON (miss_cost)
           miss_cost, threshold_pct, fp, fn, fp + miss_cost * fn AS total_cost, "precision", recall
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS miss_cost FROM ({THRESHOLD_SWEEP}))
    ORDER BY miss_cost, total_cost, threshold_pct DESC"""

THRESHOLD_FOR_TARGET_PRECISION = f"""
    SELECT *, tp / (tp + fp) AS "precision", tp / {_POSITIVE_COUNT} AS recall
    FROM {_THRESHOLDS} WHERE tp >= 4 * fp ORDER BY tp DESC, threshold DESC LIMIT 1"""

ROC_AUC = (
    f"""SELECT * EXCLUDE (segment) FROM ({_rank_sum_auc(RECENCY_SCORES, "true")})"""
)

_LOCATED_SCORES = f"{RECENCY_SCORES} JOIN ({USER_LATEST_STATE}) USING (user_id)"

ROC_AUC_BY_STATE = f"""
    SELECT * RENAME (segment AS state)
    FROM ({_rank_sum_auc(_LOCATED_SCORES, "state")} GROUP BY state)"""

ROC_CURVE = f"""
    WITH corners AS (
        SELECT * FROM {_THRESHOLDS} WINDOW best_first AS (ORDER BY threshold DESC)
        QUALIFY coalesce(2 * tp <> lag(tp) OVER best_first + lead(tp) OVER best_first
                      OR 2 * fp <> lag(fp) OVER best_first + lead(fp) OVER best_first, true))
    SELECT row_number() OVER (ORDER BY tp + fp) - 1 AS point_no, *,
           tp / {_POSITIVE_COUNT} AS tpr, fp / {_NEGATIVE_COUNT} AS fpr
    FROM (SELECT * FROM corners UNION ALL SELECT NULL, 0, 0)"""

PRECISION_RECALL_CURVE = f"""
    SELECT tp + fp AS predicted, threshold, tp, tp / (tp + fp) AS "precision",
           tp / {_POSITIVE_COUNT} AS recall,
           threshold IS NOT DISTINCT FROM
               (SELECT min(score) FROM {RECENCY_SCORES} WHERE score >= 0.5) AS operating_point
    FROM {_THRESHOLDS}
    UNION ALL SELECT 0, NULL, 0, 1, 0, false"""

AVERAGE_PRECISION = f"""
    SELECT count(*) AS users, count(*) FILTER (label = 1) AS positives,
           avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
    FROM {_USERS_WITH_CUMULATIVE_COUNTS}"""
