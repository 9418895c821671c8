"""DuckDB SQL equivalents of the queries in `ebbwatch.queries.businesses`."""

from ebbwatch.queries.shared_sql import (
    BUSINESS_PROFILE,
    CUTOFF,
    FLAGGED_LISTINGS,
    MAIN_CATEGORY,
    MONTH_STARTS,
    TYPED_REVIEWS,
    business_metrics_sql,
    number,
    churn_rates_sql,
    parse_timestamp_sql,
)


def top_k_sql(query: str, order: str, k: int) -> str:
    """Build SQL that ranks the rows of `query` by `order` and keeps the top `k`."""
    return f"""
    SELECT row_number() OVER (ORDER BY {order})::INT AS rank, * FROM ({query})
    QUALIFY rank <= {k}"""


BUSINESS_PROFILE_CSV_HANDOFF = f"""
    SELECT * REPLACE (nullif(business_id, '') AS business_id, nullif(name, '') AS name,
                      nullif(city, '') AS city, nullif(categories, '') AS categories)
    FROM {BUSINESS_PROFILE}"""

BUSINESS_FLAG_TOTALS = f"""
    SELECT count(*) AS total_business, count(*) FILTER (is_open = 1) AS open_business,
           count(*) FILTER (no_review_recent) AS quiet, count(*) FILTER (rating_drop) AS declining,
           count(*) FILTER (churn_flag) AS flagged
    FROM {FLAGGED_LISTINGS}"""

BUSINESS_CHURN_BY_CATEGORY = churn_rates_sql(
    FLAGGED_LISTINGS, "main_cat", "churn_flag", "total_business"
)

BUSINESS_CHURN_BY_STATE = churn_rates_sql(
    FLAGGED_LISTINGS, "state", "churn_flag", "total_business"
)

BUSINESS_CHURN_BY_OPEN_YEAR = churn_rates_sql(
    f"{FLAGGED_LISTINGS} WHERE date_first IS NOT NULL",
    groups="year(date_first)::INT AS open_year",
    churned="churn_flag",
    size="total",
)

BUSINESS_CHURN_TIMELINE = f"""
    WITH flagged AS (SELECT date_last FROM {FLAGGED_LISTINGS} WHERE churn_flag),
    years AS (SELECT unnest(generate_series(min(year(date_last)), max(year(date_last)))) AS year
              FROM flagged)
    SELECT year::INT AS year, month::INT AS month, count(date_last) AS churned_count
    FROM (SELECT year, unnest(generate_series(1, 12)) AS month FROM years)
    LEFT JOIN flagged ON year = year(date_last) AND month = month(date_last)
    GROUP BY ALL"""

TOP_STATES_BY_CHURNED = top_k_sql(
    f"SELECT state, churned FROM ({BUSINESS_CHURN_BY_STATE}) WHERE churned > 0",
    order="churned DESC, state",
    k=5,
)

TOP_STATES_BY_CHURN_RATE = top_k_sql(
    BUSINESS_CHURN_BY_STATE, "churn_rate DESC, state", 5
)

TOP_CHURNED_CATEGORIES = top_k_sql(
    BUSINESS_CHURN_BY_CATEGORY, "churned DESC, main_cat", 10
)

LATEST_OPENING_COHORTS = top_k_sql(BUSINESS_CHURN_BY_OPEN_YEAR, "open_year DESC", 5)

CATEGORY_CHURN_CONCENTRATION = f"""
    SELECT main_cat, row_number() OVER largest_first::INT AS rank, churned,
           churned / sum(churned) OVER () AS share,
           sum(churned) OVER largest_first / sum(churned) OVER () AS cumulative_share
    FROM ({BUSINESS_CHURN_BY_CATEGORY}) WHERE churned > 0
    WINDOW largest_first AS (ORDER BY churned DESC, main_cat)"""

OLD_VERSUS_NEW_BUSINESS_CHURN = f"""
    WITH cohorts AS (
        SELECT cohort, count(business_id) AS total, count(*) FILTER (churn_flag) AS churned,
               churned / nullif(total, 0) AS churn_rate
        FROM (VALUES ('before_2015', true), ('from_2015', false)) ages(cohort, older)
        LEFT JOIN {FLAGGED_LISTINGS} ON older = (date_first < TIMESTAMP '2015-01-01')
        GROUP BY cohort)
    SELECT *, churn_rate / (SELECT nullif(churn_rate, 0) FROM cohorts WHERE cohort = 'from_2015')
              AS rate_ratio
    FROM cohorts"""

FLAGGED_BUSINESSES = f"""
    SELECT business_id, name, city, state, main_cat, date_last,
           (DATE '2022-01-19' - date_last::DATE)::INT AS quiet_days, cnt_hist, star_hist
    FROM {FLAGGED_LISTINGS} WHERE churn_flag"""

RATING_DECLINE_WATCHLIST = f"""
    SELECT business_id, name, state, cnt_hist, cnt_recent, star_hist, star_recent,
           star_hist - star_recent AS star_drop
    FROM {FLAGGED_LISTINGS} WHERE is_open = 1 AND rating_drop AND cnt_recent > 0"""

QUIET_AND_DECLINING_LAST_REVIEWS = f"""
    SELECT business_id, count(*) AS rated_reviews, max(date) AS date_last, avg(stars) AS star_hist,
           list_avg(list(stars ORDER BY date DESC, review_id DESC)[:5]) AS star_last,
           date_last < {CUTOFF} AS quiet, round(star_hist - star_last, 9) >= 0.3 AS declining,
           quiet AND declining AS flagged
    FROM {TYPED_REVIEWS} SEMI JOIN businesses USING (business_id)
    WHERE date IS NOT NULL AND stars IS NOT NULL
    GROUP BY business_id HAVING count(*) >= 10"""


def monthly_business_flags_sql(
    reviews: str = TYPED_REVIEWS, months: str = MONTH_STARTS
) -> str:
    """Build SQL counting reviewed, inactive, declining and flagged listings at each month start."""
    return f"""
    WITH seen AS (
        SELECT as_of, business_id, is_open, count(*) AS cnt_hist,
               count(*) FILTER (date >= as_of - INTERVAL 360 DAY) AS cnt_recent,
               sum(stars) / cnt_hist AS star_hist,
               sum(stars) FILTER (date >= as_of - INTERVAL 360 DAY) / cnt_recent AS star_recent,
               max(date) < as_of - INTERVAL 365 DAY AS is_quiet,
               cnt_hist >= 10 AND (cnt_recent = 0 OR star_recent + 0.3::DOUBLE < star_hist)
                   AS is_declining
        FROM {months}
        LEFT JOIN (SELECT business_id, is_open, date, coalesce(typed.stars, 0) AS stars
                   FROM {reviews} typed JOIN businesses USING (business_id)) ON date < as_of
        GROUP BY as_of, business_id, is_open)
    SELECT as_of::DATE AS as_of, count(business_id) AS reviewed,
           count(*) FILTER (is_quiet) AS quiet, count(*) FILTER (is_declining) AS declining,
           count(*) FILTER (is_quiet AND is_declining AND is_open = 1) AS flagged
    FROM seen GROUP BY ALL"""


MONTHLY_BUSINESS_FLAG_BACKFILL = monthly_business_flags_sql()

BUSINESS_INACTIVITY = f"""
    SELECT business_id, date_first AS first_review_date, date_last AS last_review_date,
           coalesce(date_last < {CUTOFF}, false)::INT AS churned, coalesce(state, 'XX') AS state,
           {MAIN_CATEGORY} AS main_cat, is_open, review_count, {number("stars")} AS stars,
           {parse_timestamp_sql("open_date")} AS open_date
    FROM {business_metrics_sql()} LEFT JOIN businesses USING (business_id)"""


def inactivity_rates_sql(group_expr: str, alias: str) -> str:
    """Build SQL for business inactivity rates by `group_expr`, excluding null keys."""
    return churn_rates_sql(
        f"""(SELECT {group_expr} AS {alias}, churned = 1 AS inactive FROM ({BUSINESS_INACTIVITY}))
        WHERE {alias} IS NOT NULL""",
        groups=alias,
        churned="inactive",
        size="total_business",
    )


INACTIVITY_BY_CATEGORY = inactivity_rates_sql("main_cat", "main_cat")

INACTIVITY_BY_STATE = inactivity_rates_sql("state", "state")

INACTIVITY_BY_OPEN_YEAR = inactivity_rates_sql(
    """year(if(EXISTS (SELECT 1 FROM businesses listing SEMI JOIN reviews USING (business_id)
                       WHERE listing.open_date IS NOT NULL), open_date, first_review_date))::INT""",
    "open_year",
)

LAST_REVIEW_TIMELINE = f"""
    SELECT coalesce(strftime(date_last, '%Y-%m'), 'NaT') AS ym, count(*) AS count
    FROM {business_metrics_sql()} GROUP BY ALL"""

BUSINESS_RULE_AGREEMENT = f"""
    SELECT outcome, count(business_id) AS business_count
    FROM unnest(['unreviewed', 'active', 'inactive_unlisted', 'inactive_not_open',
                 'inactive_short_history', 'flagged']) outcomes(outcome)
    LEFT JOIN (
        SELECT business_id,
               CASE WHEN churned IS NULL THEN 'unreviewed'
                    WHEN churned = 0 THEN 'active'
                    WHEN churn_flag IS NULL THEN 'inactive_unlisted'
                    WHEN churn_flag THEN 'flagged'
                    WHEN listing.is_open = 1 THEN 'inactive_short_history'
                    ELSE 'inactive_not_open' END AS outcome
        FROM {FLAGGED_LISTINGS} listing FULL JOIN ({BUSINESS_INACTIVITY}) USING (business_id)
    ) USING (outcome)
    GROUP BY outcome"""
