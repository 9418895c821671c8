"""Explicit schemas for the raw inputs and the tables shared between jobs.

Declaring them avoids a schema inference pass and keeps types stable when a column in a batch
happens to contain only nulls or only integers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
# Wide enough to sum 64-bit integers without overflow.
WIDE_DECIMAL = DecimalType(38, 0)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, suitable for `build_schema`."""
    return {field.name: field.dataType for field in schema}


# Raw inputs. Timestamps are read as strings so that an unparseable value never drops a row.

REVIEWS = build_schema(
    review_id=STRING,
    user_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    useful=LONG,
    funny=LONG,
    cool=LONG,
    text=STRING,
    date=STRING,
)

USER_ACCOUNTS = build_schema(
    user_id=STRING,
    name=STRING,
    review_count=LONG,
    member_since=STRING,
    useful=LONG,
    funny=LONG,
    cool=LONG,
    elite=STRING,
    friends=STRING,
    fans=LONG,
    average_stars=DOUBLE,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

BUSINESSES = build_schema(
    business_id=STRING,
    name=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    postal_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    stars=DOUBLE,
    review_count=LONG,
    is_open=INT,
    categories=STRING,
    hours=build_schema(**dict.fromkeys(WEEKDAYS, STRING)),
    open_date=STRING,
)

CHECKINS = build_schema(business_id=STRING, date=STRING)

TIPS = build_schema(
    user_id=STRING, business_id=STRING, text=STRING, date=STRING, compliment_count=LONG
)

REVIEW_FEED = build_schema(
    line_id=LONG, batch_no=INT, arrived_at=TIMESTAMP_NTZ, line=STRING
)

# Derived tables.

# `line_id` and `batch_no` track the lineage of feed reviews; exported reviews have neither.
TYPED_REVIEWS = build_schema(
    line_id=LONG, batch_no=INT, **{**get_column_types(REVIEWS), "date": TIMESTAMP_NTZ}
)

QUARANTINE = build_schema(line_id=LONG, batch_no=INT, line=STRING)

USER_TOTALS = build_schema(
    user_id=STRING,
    first_review_date=TIMESTAMP_NTZ,
    last_review_date=TIMESTAMP_NTZ,
    review_cnt=LONG,
    useful_sum=WIDE_DECIMAL,
    funny_sum=WIDE_DECIMAL,
    cool_sum=WIDE_DECIMAL,
    text_chars=LONG,
    stars_count=LONG,
    stars_sum=DOUBLE,
    stars_scatter=DOUBLE,
)

BUSINESS_TOTALS = build_schema(
    business_id=STRING,
    date_first=TIMESTAMP_NTZ,
    date_last=TIMESTAMP_NTZ,
    cnt_hist=LONG,
    cnt_recent=LONG,
    sum_hist=DOUBLE,
    sum_recent=DOUBLE,
)

USER_FEATURES = build_schema(
    user_id=STRING,
    last_review_date=TIMESTAMP_NTZ,
    churn_label=INT,
    review_count=LONG,
    average_stars=DOUBLE,
    fans=LONG,
    useful=LONG,
    funny=LONG,
    cool=LONG,
    friends_count=INT,
    elite_years=INT,
    member_years=INT,
    useful_sum=LONG,
    funny_sum=LONG,
    cool_sum=LONG,
    stars_mean=DOUBLE,
    avg_len=DOUBLE,
    rating_std=DOUBLE,
)

COMPACT_FEATURES = build_schema(
    user_id=STRING,
    last_review_date=TIMESTAMP_NTZ,
    churn_label=INT,
    review_count=LONG,
    average_stars=DOUBLE,
    review_mean_stars=DOUBLE,
    review_cnt=LONG,
)

BUSINESS_PROFILE = build_schema(
    business_id=STRING,
    name=STRING,
    city=STRING,
    state=STRING,
    categories=STRING,
    stars=DOUBLE,
    review_count=LONG,
    is_open=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    date_first=TIMESTAMP_NTZ,
    date_last=TIMESTAMP_NTZ,
    cnt_hist=LONG,
    cnt_recent=LONG,
    star_hist=DOUBLE,
    star_recent=DOUBLE,
    checkins_total=LONG,
    no_review_recent=BOOLEAN,
    rating_drop=BOOLEAN,
    churn_flag=BOOLEAN,
)

USER_SCORES = build_schema(user_id=STRING, score=DOUBLE, prediction=INT)

SPLIT_SCORES = build_schema(
    user_id=STRING, split=STRING, churn_label=INT, score=DOUBLE, prediction=INT
)

TRAINING_HISTORY = build_schema(
    round=INT,
    train_ap=DOUBLE,
    validation_ap=DOUBLE,
    train_auc=DOUBLE,
    validation_auc=DOUBLE,
    is_best=BOOLEAN,
)
