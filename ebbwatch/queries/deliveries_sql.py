"""DuckDB SQL equivalents of `ebbwatch.queries.deliveries`, each as a full recomputation."""

from ebbwatch.queries.shared_sql import (
    TYPED_REVIEWS,
    USER_LABELS,
    business_metrics_sql,
    flagged_listings_sql,
    parse_timestamp_sql,
    user_behaviour_sql,
    user_labels,
)

_JSON_OBJECT = "CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END"

_JSON_FIELDS = f"""(
    SELECT line_id, batch_no, entry.key AS field, entry.type AS written, entry.value ->> '$' AS text
    FROM review_feed, json_each({_JSON_OBJECT}) entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1)"""

_LAST_DELIVERY_DATE = "(SELECT max(arrived_at)::DATE::TIMESTAMP FROM review_feed)"


def _field_value_sql(field: str) -> str:
    return f"max(text) FILTER (field = '{field}')"


REVIEW_FEED_LOAD = f"""
    WITH good AS (
        SELECT line_id, {_field_value_sql("review_id")} AS review_id, {_field_value_sql("user_id")} AS user_id,
               {_field_value_sql("business_id")} AS business_id,
               try_cast({_field_value_sql("stars")} AS DOUBLE) AS stars,
               try_cast({_field_value_sql("useful")} AS BIGINT) AS useful,
               try_cast({_field_value_sql("funny")} AS BIGINT) AS funny,
               try_cast({_field_value_sql("cool")} AS BIGINT) AS cool,
               {_field_value_sql("text")} AS text, {parse_timestamp_sql(_field_value_sql("date"))} AS date
        FROM review_feed LEFT JOIN {_JSON_FIELDS} USING (line_id)
        WHERE {_JSON_OBJECT} IS NOT NULL
        GROUP BY line_id
        HAVING bool_and(CASE
            WHEN written = 'NULL' THEN true
            WHEN field = 'stars' THEN written IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN field IN ('useful', 'funny', 'cool')
                THEN written IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
            ELSE true END))
    SELECT line_id,
           CASE WHEN good.line_id IS NOT NULL THEN 'good'
                WHEN regexp_full_match(line, '[ \\t\\r\\n]*') THEN 'blank' ELSE 'bad' END AS status,
           good.* EXCLUDE (line_id)
    FROM review_feed LEFT JOIN good USING (line_id)"""

REVIEW_FEED_SCHEMA = f"""
    SELECT field,
           CASE WHEN written = 'VARCHAR' THEN 'string'
                WHEN written IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(written) END AS kind,
           count(*) AS lines, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
           field IN ('review_id', 'user_id', 'business_id', 'stars', 'useful', 'funny', 'cool',
                     'text', 'date') AS declared
    FROM {_JSON_FIELDS} GROUP BY ALL"""

ALL_REVIEWS = f"""(
    SELECT * FROM {TYPED_REVIEWS}
    UNION ALL BY NAME SELECT * FROM ({REVIEW_FEED_LOAD}) WHERE status = 'good')"""

REVIEW_HISTORY_APPEND = f"""
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS ym, count(*) AS review_rows,
           count(line_id) AS from_feed, coalesce(sum(stars), 0) AS star_sum,
           coalesce(sum(length(text)), 0)::BIGINT AS text_chars
    FROM {ALL_REVIEWS} GROUP BY ALL"""

REVIEW_HISTORY_COMPACTION = f"""
    SELECT coalesce(batch_no::VARCHAR, 'export') AS source, count(*) AS review_rows,
           min(date) AS first_date, max(date) AS last_date, coalesce(sum(stars), 0) AS star_sum,
           coalesce(sum(length(text)), 0)::BIGINT AS text_chars
    FROM {ALL_REVIEWS} LEFT JOIN review_feed USING (line_id) GROUP BY ALL"""

BUSINESS_ACTIVITY_MERGE = f"SELECT * FROM {business_metrics_sql(ALL_REVIEWS)}"

USER_ACTIVITY_MERGE = f"SELECT * FROM {user_behaviour_sql(ALL_REVIEWS)}"

USER_LABEL_CHANGES = f"""
    SELECT user_id, earlier.churn_label AS old_label, later.churn_label AS new_label,
           CASE old_label WHEN 0 THEN 'churned' WHEN 1 THEN 'returned' ELSE 'new' END AS change,
           later.last_review_date
    FROM {user_labels(ALL_REVIEWS, f"{_LAST_DELIVERY_DATE} - INTERVAL 365 DAY")} later
    LEFT JOIN {USER_LABELS} earlier USING (user_id)
    WHERE old_label IS DISTINCT FROM new_label"""

_FINAL_BUSINESS_METRICS = business_metrics_sql(
    ALL_REVIEWS, f"{_LAST_DELIVERY_DATE} - INTERVAL 360 DAY"
)

BUSINESS_FLAGS_MOVING_ANCHOR = f"""
    SELECT business_id, date_last, cnt_hist, cnt_recent, star_hist, star_recent,
           no_review_recent, rating_drop, churn_flag
    FROM {flagged_listings_sql(_FINAL_BUSINESS_METRICS, f"{_LAST_DELIVERY_DATE} - INTERVAL 365 DAY")}"""
