"""DuckDB SQL equivalents of the queries in `ebbwatch.queries.quality`."""

from ebbwatch.queries.shared_sql import (
    BAD_STARS,
    IS_STATE_CODE,
    RAW_TABLES,
    TYPED_REVIEWS,
    null_counts_sql,
    number,
)

NUMERIC_COLUMNS = {
    "businesses": ("latitude", "longitude", "stars", "review_count", "is_open"),
    "user_accounts": (
        "review_count",
        "useful",
        "funny",
        "cool",
        "fans",
        "average_stars",
    ),
    "reviews": ("stars", "useful", "funny", "cool"),
}

IS_ORPHAN_REVIEW = (
    "NOT coalesce(business_id IN (SELECT business_id FROM businesses), false)"
)

COLUMN_INVENTORY = " UNION ALL ".join(
    f"""
    SELECT table_name, (cid + 1)::INT AS position, column_name,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long'
                ELSE lower(split_part(type, '(', 1)) END AS data_type,
           (SELECT count(*) FROM {table}) - null_rows AS filled_rows,
           (SELECT count(*) FROM {table}) AS table_rows
    FROM {null_counts_sql(table)} JOIN pragma_table_info('{table}') ON name = column_name"""
    for table in RAW_TABLES
)

COLUMN_NULL_RATES = " UNION ALL ".join(
    f"SELECT * FROM {null_counts_sql(table)} WHERE rank <= 10"
    for table in NUMERIC_COLUMNS
)

INVALID_STATE_CODES = f"""
    SELECT state, count(*) AS business_count
    FROM businesses WHERE NOT {IS_STATE_CODE} GROUP BY state"""

INVALID_REVIEW_ROWS = f"""
    SELECT review_id, count(*) AS copies, bad_stars, bad_date, unknown_business
    FROM (SELECT review_id, {BAD_STARS} AS bad_stars, date IS NULL AS bad_date,
                 {IS_ORPHAN_REVIEW} AS unknown_business
          FROM {TYPED_REVIEWS})
    WHERE bad_stars OR bad_date OR unknown_business GROUP BY ALL"""

ORPHAN_REVIEWS_BY_BUSINESS = f"""
    SELECT business_id, count(*) AS review_rows, min(date) AS date_first, max(date) AS date_last
    FROM {TYPED_REVIEWS} WHERE {IS_ORPHAN_REVIEW} GROUP BY business_id"""

NUMERIC_COLUMN_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(value) AS n,
           avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM (SELECT {number(f"{column}::DOUBLE")} AS value FROM {table})"""
    for table, columns in NUMERIC_COLUMNS.items()
    for column in columns
)
