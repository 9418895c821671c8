"""DuckDB expressions and subqueries shared by the SQL query modules."""

RAW_TABLES = ("businesses", "user_accounts", "reviews", "tips", "checkins")

CUTOFF = "TIMESTAMP '2021-01-19'"
RECENT_CUTOFF = "TIMESTAMP '2021-01-24'"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a string column as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
        THEN try_cast({column} AS TIMESTAMP) END"""


def number(column: str) -> str:
    """Build SQL that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def list_length_sql(column: str, separator: str) -> str:
    """Build SQL that counts the elements in a delimited string."""
    return f"len(string_split({column}, '{separator}'))::INT"


IS_STATE_CODE = "coalesce(regexp_full_match(state, '[A-Z]{2}'), false)"
CLEAN_STATE = f"CASE WHEN {IS_STATE_CODE} THEN state ELSE 'XX' END"
BAD_STARS = "NOT coalesce(stars BETWEEN 1 AND 5, false)"

MAIN_CATEGORY = r"""coalesce(regexp_replace(string_split(categories, ',')[1],
    '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), 'Unknown')"""

ACTIVITY_LEVELS = """(VALUES
    ('Low (≤5 reviews)', 1, 5),
    ('Medium (6–20)', 6, 20),
    ('High (21–50)', 21, 50),
    ('Very High (>50)', 51, 1000000000)) levels(act_bin, low, high)"""

MONTH_STARTS = """generate_series(TIMESTAMP '2006-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH)
    months(as_of)"""

TYPED_REVIEWS = f"""(
    SELECT * REPLACE ({number("stars")} AS stars, {parse_timestamp_sql("date")} AS date) FROM reviews)"""


def user_labels(reviews: str = TYPED_REVIEWS, cutoff: str = CUTOFF) -> str:
    """Build SQL for each user's review activity and churn label."""
    return f"""(
    SELECT user_id, min(date) AS first_review_date, max(date) AS last_review_date,
           count(*) AS review_cnt, coalesce(max(date) < {cutoff}, false)::INT AS churn_label
    FROM {reviews} WHERE user_id IS NOT NULL GROUP BY user_id)"""


def user_behaviour_sql(reviews: str = TYPED_REVIEWS) -> str:
    """Build SQL that aggregates votes, ratings and review length per user."""
    return f"""(
    SELECT user_id, max(date) AS last_review_date, count(*) AS review_cnt,
           coalesce(sum(useful), 0)::BIGINT AS useful_sum,
           coalesce(sum(funny), 0)::BIGINT AS funny_sum,
           coalesce(sum(cool), 0)::BIGINT AS cool_sum,
           count(stars) AS stars_count, avg(stars) AS stars_mean,
           coalesce(sum(length(text)), 0) / nullif(count(stars), 0) AS avg_len,
           sqrt(var_samp(stars) / count(stars)) AS rating_std
    FROM {reviews} WHERE user_id IS NOT NULL GROUP BY user_id)"""


def business_metrics_sql(
    reviews: str = TYPED_REVIEWS, recent_cutoff: str = RECENT_CUTOFF
) -> str:
    """Build SQL for each reviewed business's review dates, counts and mean ratings."""
    recent_filter = f"FILTER (date >= {recent_cutoff})"
    return f"""(
    SELECT business_id, min(date) AS date_first, max(date) AS date_last,
           count(*) AS cnt_hist, count(*) {recent_filter} AS cnt_recent,
           sum(coalesce(stars, 0)) / count(*) AS star_hist,
           sum(coalesce(stars, 0)) {recent_filter} / count(*) {recent_filter} AS star_recent
    FROM {reviews} WHERE business_id IS NOT NULL GROUP BY business_id)"""


def flagged_listings_sql(metrics: str, cutoff: str = CUTOFF) -> str:
    """Build SQL that joins listings to their review metrics and derives churn flags."""
    return f"""(
    SELECT *, coalesce(is_open = 1, false) AND no_review_recent AND rating_drop AS churn_flag
    FROM (SELECT * REPLACE ({CLEAN_STATE} AS state), {MAIN_CATEGORY} AS main_cat,
                 coalesce(date_last < {cutoff}, false) AS no_review_recent,
                 coalesce(cnt_hist >= 10
                          AND (cnt_recent = 0 OR star_recent + 0.3::DOUBLE < star_hist),
                          false) AS rating_drop
          FROM businesses LEFT JOIN {metrics} USING (business_id)))"""


def churn_rates_sql(source: str, groups: str, churned: str, size: str) -> str:
    """Build SQL for the row count, churned count and churn rate per group."""
    return f"""
    SELECT {groups}, count(*) AS {size}, count(*) FILTER ({churned}) AS churned,
           count(*) FILTER ({churned}) / count(*) AS churn_rate
    FROM {source} GROUP BY ALL"""


def null_counts_sql(table: str) -> str:
    """Build SQL that ranks a table's columns by null and NaN count, highest first."""
    is_nan = "typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'"
    return f"""(
    SELECT '{table}' AS table_name, column_name, null_rows,
           null_rows / nullif((SELECT count(*) FROM {table}), 0) AS null_rate,
           row_number() OVER (ORDER BY null_rows DESC, column_name)::INT AS rank
    FROM (UNPIVOT (SELECT count(if(COLUMNS(*) IS NULL OR {is_nan}, 1, NULL)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE null_rows))"""


USER_LABELS = user_labels()
FLAGGED_LISTINGS = flagged_listings_sql(business_metrics_sql())

ACCOUNT_FEATURES = f"""(
    SELECT user_id, review_count, {number("average_stars")} AS average_stars,
           fans, useful, funny, cool,
           coalesce({list_length_sql("friends", ", ")}, 1) AS friends_count,
           coalesce({list_length_sql("elite", ",")}, 0) AS elite_years,
           CASE WHEN friends NOT IN ('', 'None') THEN friends_count ELSE 0 END AS friends_listed,
           CASE WHEN elite NOT IN ('', 'None') THEN elite_years ELSE 0 END AS elite_listed,
           (2023 - year({parse_timestamp_sql("member_since")}))::INT AS member_years
    FROM user_accounts)"""

USER_FEATURES = f"""(
    SELECT user_id, last_review_date, coalesce(COLUMNS(* EXCLUDE (user_id, last_review_date)), 0)
    FROM (SELECT user_id, last_review_date, (last_review_date < {CUTOFF})::INT AS churn_label,
                 review_count, average_stars, fans, useful, funny, cool,
                 friends_count, elite_years, member_years,
                 useful_sum, funny_sum, cool_sum, stars_mean, avg_len, rating_std
          FROM {user_behaviour_sql()} LEFT JOIN {ACCOUNT_FEATURES} USING (user_id)))"""

BUSINESS_PROFILE = f"""(
    SELECT business_id, name, city, state, categories, {number("stars")} AS stars, review_count,
           is_open, {number("latitude")} AS latitude, {number("longitude")} AS longitude,
           date_first, date_last, cnt_hist, cnt_recent, star_hist, star_recent, checkins_total,
           no_review_recent, rating_drop, churn_flag
    FROM {FLAGGED_LISTINGS}
    LEFT JOIN (SELECT business_id, sum({list_length_sql("date", ", ")})::BIGINT AS checkins_total
               FROM checkins GROUP BY business_id) USING (business_id))"""
