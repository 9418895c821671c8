"""DuckDB SQL equivalents of `ebbwatch.queries.streams`, each as one batch over all files."""

from ebbwatch.queries.deliveries_sql import REVIEW_FEED_LOAD
from ebbwatch.queries.quality_sql import IS_ORPHAN_REVIEW
from ebbwatch.queries.shared_sql import (
    BAD_STARS,
    FLAGGED_LISTINGS,
    USER_LABELS,
    business_metrics_sql,
    churn_rates_sql,
)

REVIEW_FEED_STREAM_LOAD = f"""
    SELECT batch_no, count(*) AS lines, count(*) FILTER (status = 'good') AS good_lines,
           count(*) FILTER (status = 'blank') AS blank_lines,
           count(*) FILTER (status = 'bad') AS bad_lines,
           count(*) FILTER (status = 'good' AND {BAD_STARS}) AS bad_stars,
           count(*) FILTER (status = 'good' AND date IS NULL) AS bad_dates,
           count(*) FILTER (status = 'good' AND {IS_ORPHAN_REVIEW}) AS orphans,
           min(date) AS first_date, max(date) AS last_date
    FROM review_feed JOIN ({REVIEW_FEED_LOAD}) USING (line_id) GROUP BY batch_no"""

BUSINESS_ACTIVITY_STREAM = f"SELECT * FROM {business_metrics_sql()}"

USER_CHURN_LABEL_STREAM = f"SELECT * FROM {USER_LABELS}"

CHURN_DASHBOARD_STREAM = churn_rates_sql(
    FLAGGED_LISTINGS, "state, main_cat", "churn_flag", "total_business"
)
