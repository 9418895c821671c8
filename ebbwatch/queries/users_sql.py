"""DuckDB SQL equivalents of the queries in `ebbwatch.queries.users`."""

from ebbwatch.queries.shared_sql import (
    ACCOUNT_FEATURES,
    ACTIVITY_LEVELS,
    CLEAN_STATE,
    MONTH_STARTS,
    TYPED_REVIEWS,
    USER_FEATURES,
    USER_LABELS,
    churn_rates_sql,
    parse_timestamp_sql,
)

_LATEST_REVIEW_DATE = f"(SELECT max(date) FROM {TYPED_REVIEWS})"


def _snapshot_sql(split: str, snapshot_date: str) -> str:
    as_of = f"DATE '{snapshot_date}'"
    return f"""(
    SELECT '{split}' AS split, user_id, {as_of} AS as_of,
           (NOT EXISTS (SELECT 1 FROM {TYPED_REVIEWS} later WHERE later.user_id = past.user_id
                        AND date >= {as_of} AND date < {as_of} + 365))::INT AS churn_label,
           past.* EXCLUDE (user_id),
           ({as_of} - ({parse_timestamp_sql("member_since")})::DATE)::INT AS account_age_days
    FROM (SELECT user_id, ({as_of} - max(date)::DATE)::INT AS days_since_last_review,
                 count(*) AS past_reviews, coalesce(sum(useful), 0)::BIGINT AS useful_sum,
                 avg(stars) AS stars_mean, stddev_samp(stars) AS stars_stddev,
                 avg(length(text)) FILTER (date >= {as_of} - 360) AS recent_avg_len
          FROM {TYPED_REVIEWS} WHERE user_id IS NOT NULL AND date < {as_of} GROUP BY user_id) past
    LEFT JOIN user_accounts USING (user_id))"""


USER_LABELS_LATEST_ANCHOR = f"""
    SELECT user_id, first_review_date, last_review_date, {_LATEST_REVIEW_DATE} - INTERVAL 365 DAY AS cutoff,
           coalesce(last_review_date < {_LATEST_REVIEW_DATE} - INTERVAL 365 DAY, false)::INT AS churn_label
    FROM {USER_LABELS}"""

CHURN_BY_ANCHOR_CHOICE = f"""
    SELECT *, churned / nullif(users, 0) AS churn_rate
    FROM (SELECT *, (SELECT count(*) FROM {USER_LABELS}) AS users,
                 (SELECT count(*) FROM {USER_LABELS}
                  WHERE last_review_date < anchor - INTERVAL 365 DAY) AS churned
          FROM (VALUES ('fixed', TIMESTAMP '2022-01-19'),
                       ('latest', {_LATEST_REVIEW_DATE}),
                       ('day', {_LATEST_REVIEW_DATE}::DATE::TIMESTAMP),
                       ('month_end', last_day({_LATEST_REVIEW_DATE})::TIMESTAMP)) kinds(anchor_kind, anchor))"""

USER_STATIC_FEATURES = f"SELECT * FROM {ACCOUNT_FEATURES}"

USER_LATEST_STATE = f"""
    SELECT user_id, date AS last_review_date, business_id, {CLEAN_STATE} AS state
    FROM {TYPED_REVIEWS} LEFT JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY date DESC NULLS LAST, business_id DESC NULLS LAST) = 1"""

USER_MODAL_STATE = f"""
    SELECT user_id, coalesce(state, 'XX') AS state, coalesce(state_reviews, 0) AS state_reviews
    FROM {USER_LABELS}
    LEFT JOIN (
        SELECT * FROM (SELECT user_id, coalesce(state, 'XX') AS state, count(*) AS state_reviews
                       FROM reviews LEFT JOIN businesses USING (business_id)
                       WHERE business_id IS NOT NULL GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY state_reviews DESC, state) = 1
    ) USING (user_id)"""

USER_SNAPSHOT_FEATURES = f"""
    SELECT * EXCLUDE (split, as_of, churn_label) FROM {_snapshot_sql("test", "2021-01-19")}"""

TIME_BASED_SPLIT = f"""
    {_snapshot_sql("train", "2020-01-20")} UNION ALL {_snapshot_sql("test", "2021-01-19")}"""

SPLIT_BALANCE_AND_WEIGHTS = f"""
    WITH sizes AS (
        SELECT churn_label, (15 * labelled + 50) // 100 AS test,
               (labelled - test + 5) // 10 AS validation, labelled - test - validation AS train
        FROM (SELECT churn_label, count(user_id) AS labelled
              FROM (VALUES (0), (1)) labels(churn_label) LEFT JOIN {USER_LABELS} USING (churn_label)
              GROUP BY churn_label))
    SELECT split, churn_label, users, (sum(users) OVER same_split)::BIGINT AS split_users,
           users / nullif(split_users, 0) AS share,
           CASE WHEN split = 'train' AND min(users) OVER same_split > 0
                THEN if(churn_label = 0, 1, (split_users - users) / users) END AS class_weight
    FROM (UNPIVOT sizes ON train, validation, test INTO NAME split VALUE users)
    WINDOW same_split AS (PARTITION BY split)"""

FEATURE_SUMMARY_BY_LABEL = f"""
    SELECT churn_label, feature, count(*) AS users, avg(value) AS mean,
           stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
    FROM (UNPIVOT (SELECT churn_label,
                          COLUMNS(* EXCLUDE (user_id, last_review_date, churn_label))::DOUBLE
                   FROM {USER_FEATURES})
          ON COLUMNS(* EXCLUDE churn_label) INTO NAME feature VALUE value)
    GROUP BY ALL"""

_RETENTION_AGGREGATES = """count(user_id) AS users, count(*) FILTER (churn_label = 1) AS churned,
    1 - churned / nullif(users, 0) AS retention"""

USER_ACTIVITY_RETENTION = f"""
    SELECT act_bin, {_RETENTION_AGGREGATES}
    FROM {USER_LABELS} JOIN user_accounts USING (user_id)
    RIGHT JOIN {ACTIVITY_LEVELS} ON review_count BETWEEN low AND high
    GROUP BY act_bin"""

RETENTION_BY_STATE_AND_ACTIVITY = f"""
    SELECT state, act_bin, {_RETENTION_AGGREGATES}
    FROM {USER_LABELS} JOIN user_accounts USING (user_id) JOIN ({USER_LATEST_STATE}) USING (user_id)
    JOIN {ACTIVITY_LEVELS} ON review_count BETWEEN low AND high
    GROUP BY state, act_bin"""

USER_RETENTION_BY_QUARTILE = f"""
    WITH counted AS (
        SELECT *, quantile_cont(review_count, [0.25, 0.5, 0.75]) OVER () AS edges
        FROM {USER_LABELS} JOIN user_accounts USING (user_id) WHERE review_count IS NOT NULL)
    SELECT activity_bin, count(user_id) AS users, count(*) FILTER (churn_label = 0) AS retained,
           retained / nullif(users, 0) AS retention_rate
    FROM (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4')) quartiles(activity_bin)
    LEFT JOIN counted ON activity_bin = CASE WHEN review_count <= edges[1] THEN 'Q1'
                                             WHEN review_count <= edges[2] THEN 'Q2'
                                             WHEN review_count <= edges[3] THEN 'Q3' ELSE 'Q4' END
    GROUP BY activity_bin"""

USER_CHURN_BY_LATEST_STATE = churn_rates_sql(
    f"{USER_LABELS} JOIN ({USER_LATEST_STATE}) USING (user_id)",
    groups="state",
    churned="churn_label = 1",
    size="total_users",
)

STATE_CHURN_AGAINST_AVERAGE = f"""
    SELECT *, churn_rate / nullif(overall_rate, 0) AS lift,
           churn_rate > overall_rate AS above_average
    FROM (SELECT *, (SELECT sum(churn_label) / count(*) FROM {USER_LABELS}) AS overall_rate
          FROM ({USER_CHURN_BY_LATEST_STATE}))"""

USER_CHURN_BY_MODAL_STATE = churn_rates_sql(
    f"{USER_LABELS} JOIN ({USER_MODAL_STATE}) USING (user_id)",
    groups="state",
    churned="churn_label = 1",
    size="users",
)


def monthly_user_churn_sql(
    reviews: str = TYPED_REVIEWS, months: str = MONTH_STARTS
) -> str:
    """Build SQL that counts existing and churned users as of the start of each month."""
    return f"""
    SELECT as_of::DATE AS as_of, count(user_id) AS users,
           count(user_id) FILTER (latest < seen.as_of - INTERVAL 365 DAY) AS churned,
           churned / nullif(users, 0) AS churn_rate
    FROM (SELECT as_of, user_id, max(date) AS latest
          FROM {months} LEFT JOIN {reviews} ON date < as_of GROUP BY ALL) seen
    GROUP BY seen.as_of"""


MONTHLY_USER_CHURN_BACKFILL = monthly_user_churn_sql()
