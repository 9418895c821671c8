"""DuckDB SQL equivalents of the queries in `ebbwatch.queries.jobs`."""

from ebbwatch.queries import businesses_sql, users_sql
from ebbwatch.queries.deliveries_sql import ALL_REVIEWS
from ebbwatch.queries.quality_sql import IS_ORPHAN_REVIEW
from ebbwatch.queries.shared_sql import (
    ACCOUNT_FEATURES,
    BAD_STARS,
    BUSINESS_PROFILE,
    CUTOFF,
    IS_STATE_CODE,
    RAW_TABLES,
    TYPED_REVIEWS,
    USER_FEATURES,
    business_metrics_sql,
    flagged_listings_sql,
    null_counts_sql,
    churn_rates_sql,
    user_behaviour_sql,
)

_TOP_NULL_COLUMNS = " UNION ALL ".join(f"""
    SELECT table_name, (SELECT count(*) FROM {table}) AS row_count,
           column_name AS worst_column, null_rate AS worst_null_rate
    FROM {null_counts_sql(table)} WHERE rank = 1""" for table in RAW_TABLES)

RAW_DATA_AUDIT = f"""
    SELECT *, coalesce(bad_stars, 0) = 0 AS passed
    FROM ({_TOP_NULL_COLUMNS})
    LEFT JOIN (SELECT 'reviews' AS table_name, min(date) AS first_date, max(date) AS last_date,
                      count(*) - count(date) AS bad_dates,
                      count(*) FILTER ({BAD_STARS}) AS bad_stars
               FROM {TYPED_REVIEWS}) USING (table_name)
    LEFT JOIN (SELECT 'businesses' AS table_name, count(*) AS bad_states
               FROM businesses WHERE NOT {IS_STATE_CODE}) USING (table_name)"""

RAW_DATA_PREFLIGHT = f"""
    SELECT (SELECT count(*) FROM businesses) AS business_rows,
           (SELECT count(*) FROM user_accounts) AS user_rows, count(*) AS review_rows,
           (SELECT count(*) FROM tips) AS tip_rows, (SELECT count(*) FROM checkins) AS checkin_rows,
           min(date) AS first_date, max(date) AS last_date, last_day(max(date)) AS anchor_date,
           count(*) FILTER (unlisted) AS orphan_reviews, orphan_reviews = 0 AS linked,
           (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE businesses))
               AS business_columns
    FROM (SELECT date, {IS_ORPHAN_REVIEW} AS unlisted FROM {TYPED_REVIEWS})"""

USER_CHURN_FEATURES = f"SELECT * FROM {USER_FEATURES}"

USER_FEATURES_COMPACT = f"""
    SELECT user_id, last_review_date,
           coalesce(last_review_date < {CUTOFF}, false)::INT AS churn_label,
           review_count, average_stars, coalesce(stars_mean, 0) AS review_mean_stars, review_cnt
    FROM {user_behaviour_sql()} LEFT JOIN {ACCOUNT_FEATURES} USING (user_id)"""

BUSINESS_CHURN_PROFILE = f"SELECT * FROM {BUSINESS_PROFILE}"


def _overview_sql(**reports: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}', * FROM ({sql})" for name, sql in reports.items()
    )
    return (
        f"SELECT * FROM ({union_sql}) sheets(report, group_key, total, churned, rate)"
    )


DASHBOARD_EXPORTS = _overview_sql(
    business_churn_by_category=businesses_sql.BUSINESS_CHURN_BY_CATEGORY,
    state_business_churn=businesses_sql.BUSINESS_CHURN_BY_STATE,
    business_churn_by_open_year=businesses_sql.BUSINESS_CHURN_BY_OPEN_YEAR,
    business_churn_timeline=f"""
        SELECT printf('%04d-%02d', year, month), NULL, churned_count, NULL
        FROM ({businesses_sql.BUSINESS_CHURN_TIMELINE})""",
    user_activity_retention=users_sql.USER_ACTIVITY_RETENTION,
    user_churn_by_state=users_sql.USER_CHURN_BY_LATEST_STATE,
)

INACTIVITY_DASHBOARD_EXPORTS = _overview_sql(
    business_churn_by_category=businesses_sql.INACTIVITY_BY_CATEGORY,
    state_business_churn=businesses_sql.INACTIVITY_BY_STATE,
    business_churn_by_open_year=businesses_sql.INACTIVITY_BY_OPEN_YEAR,
    business_churn_timeline=f"SELECT *, NULL, NULL FROM ({businesses_sql.LAST_REVIEW_TIMELINE})",
    user_activity_retention=f"""
        SELECT activity_bin, users, users - retained, retention_rate
        FROM ({users_sql.USER_RETENTION_BY_QUARTILE})""",
    user_churn_by_state=users_sql.USER_CHURN_BY_MODAL_STATE,
)

_LATEST_REVIEW_DATE = "(SELECT max(date) FROM newer)"
_NEWER_LISTINGS = flagged_listings_sql(
    business_metrics_sql("newer", f"{_LATEST_REVIEW_DATE} - INTERVAL 360 DAY"),
    f"{_LATEST_REVIEW_DATE} - INTERVAL 365 DAY",
)


def _top_churned_sql(group_key: str, k: int) -> str:
    return businesses_sql.top_k_sql(
        churn_rates_sql("profile", group_key, "churn_flag", "size"),
        f"churned DESC, {group_key}",
        k,
    )


NEWER_EXPORT_REPORTS = f"""
    WITH newer AS MATERIALIZED {ALL_REVIEWS},
    profile AS {_NEWER_LISTINGS},
    months AS (
        SELECT unnest(generate_series(TIMESTAMP '2006-01-01', {_LATEST_REVIEW_DATE}, INTERVAL 1 MONTH))
            AS as_of),
    reports (report, group_key, rank, value) AS (
        SELECT 'top_states_by_churned', state, rank, churned::DOUBLE
        FROM ({_top_churned_sql("state", 5)}) WHERE churned > 0
        UNION ALL SELECT 'top_churned_categories', main_cat, rank, churned
        FROM ({_top_churned_sql("main_cat", 10)})
        UNION ALL SELECT 'rating_decline_watchlist', business_id, NULL, star_hist - star_recent
        FROM profile WHERE is_open = 1 AND rating_drop AND cnt_recent > 0
        UNION ALL SELECT 'monthly_user_churn_backfill', as_of::VARCHAR, NULL, churn_rate
        FROM ({users_sql.monthly_user_churn_sql("newer", "months")})
        UNION ALL SELECT 'monthly_business_flag_backfill', as_of::VARCHAR, NULL, flagged
        FROM ({businesses_sql.monthly_business_flags_sql("newer", "months")}))
    SELECT report, group_key, {_LATEST_REVIEW_DATE} AS anchor, rank, value
    FROM reports WHERE {_LATEST_REVIEW_DATE} IS NOT NULL"""
