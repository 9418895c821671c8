from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ebbwatch import ChurnRules, Export
from ebbwatch.functions.times import timestamp_literal
from ebbwatch.operators import (
    backfill,
    business_reports,
    businesses,
    inactivity_reports,
    users,
)
from tests.support import create_businesses_df, collect_by_key, create_reviews_df

FLAGS = ("no_review_recent", "rating_drop", "churn_flag")


def reviewed(business_id, count, review_date="2020-06-01", stars=5.0):
    return [
        {
            "review_id": f"{review_date} {i}",
            "business_id": business_id,
            "date": review_date,
            "stars": stars,
        }
        for i in range(count)
    ]


def create_open_businesses_df(spark, *business_ids):
    records = [
        {"business_id": business_id, "is_open": int(business_id != "closed")}
        for business_id in business_ids
    ]
    return create_businesses_df(spark, *records)


def flagged(spark, records, rules=ChurnRules(), unreviewed=()):
    businesses_df = create_open_businesses_df(
        spark, *{record["business_id"] for record in records}, *unreviewed
    )
    totals_df = businesses.business_totals(create_reviews_df(spark, *records), rules)
    return businesses.flag_listings(businesses_df, totals_df, rules)


def test_computes_churn_flags(spark):
    records = [
        *reviewed("churned", 10),
        *reviewed("short history", 9),
        *reviewed("closed", 10),
        *reviewed("between the windows", 10, "2021-01-21"),
        *reviewed("undated", 10, None),
        *reviewed("falling", 8),
        *reviewed("falling", 2, "2021-01-24", stars=1.0),
    ]
    assert collect_by_key(
        flagged(spark, records, unreviewed=["unreviewed"]), "business_id", *FLAGS
    ) == {
        "churned": (True, True, True),
        "short history": (True, False, False),
        "closed": (True, True, False),
        "between the windows": (False, True, False),
        "undated": (False, True, False),
        "falling": (False, True, False),
        "unreviewed": (False, False, False),
    }


def test_rating_drop_determines_churn_when_recent_window_exceeds_inactivity_window(
    spark,
):
    records = [
        *reviewed("steady", 10, "2021-06-01"),
        *reviewed("fell", 8),
        *reviewed("fell", 2, "2021-06-01", stars=1.0),
    ]
    profile_df = flagged(spark, records, ChurnRules(inactivity_days=90))
    assert collect_by_key(profile_df, "business_id", "churn_flag") == {
        "steady": False,
        "fell": True,
    }


def test_churn_timeline_covers_full_years_without_gaps(spark):
    records = [*reviewed("a", 10, "2018-03-05"), *reviewed("b", 10, "2020-11-05")]
    rows = business_reports.churn_timeline(flagged(spark, records)).collect()
    months = [(year, month) for year in (2018, 2019, 2020) for month in range(1, 13)]
    assert rows == [(*month, int(month in ((2018, 3), (2020, 11)))) for month in months]


def test_flags_decline_in_latest_reviews_at_exact_threshold(spark):
    records = [
        *reviewed("exact", 5, "2019-01-01", stars=4.6),
        *reviewed("exact", 5, stars=4.0),
        *reviewed("exact", 3, None, stars=1.0),
        *reviewed("exact", 3, "2021-12-01", stars=None),
        *reviewed("too few", 9),
    ]
    businesses_df = create_open_businesses_df(spark, "exact", "too few")
    result_df = businesses.flag_decline_by_last_reviews(
        businesses_df, create_reviews_df(spark, *records)
    )
    assert collect_by_key(result_df, "business_id", "rated_reviews", "flagged") == {
        "exact": (10, True)
    }


@pytest.mark.parametrize(
    "open_dates, years",
    [
        ({"a": "2010-05-05", "b": None}, {2010: 1}),
        ({"a": "junk", "b": None}, {}),
        ({"a": None, "b": None, "unreviewed": "2010-05-05"}, {2020: 2}),
        (None, {2020: 2}),
    ],
)
def test_open_year_uses_same_source_for_all_businesses(spark, open_dates, years):
    if open_dates is None:
        businesses_df = create_open_businesses_df(spark, "a", "b").drop("open_date")
    else:
        records = [
            {"business_id": business_id, "open_date": open_date}
            for business_id, open_date in open_dates.items()
        ]
        businesses_df = create_businesses_df(spark, *records)
    reviews_df = create_reviews_df(spark, *reviewed("a", 1), *reviewed("b", 1))
    report_df = inactivity_reports.inactivity_by_open_year(
        businesses.business_inactivity(businesses_df, reviews_df)
    )
    assert collect_by_key(report_df, "open_year", "total_business") == years


@pytest.mark.parametrize("inactivity_days, recent_days", [(10, 200), (100, 45)])
def test_backfills_match_full_recompute_for_each_month(
    spark, odd_parquet, inactivity_days, recent_days
):
    export = Export(spark, odd_parquet)
    start_date = date(2019, 12, 1)
    rules = ChurnRules(
        datetime(2020, 4, 9), inactivity_days, recent_days, 0.1, min_history=3
    )
    reviews_df = export.reviews()
    businesses_df = export.businesses()
    user_churn_df = backfill.monthly_user_churn(reviews_df, start_date, rules)
    user_counts_by_month = collect_by_key(user_churn_df, "as_of", "users", "churned")
    business_rows = backfill.monthly_business_flags(
        businesses_df, reviews_df, start_date, rules
    ).collect()
    assert len(user_counts_by_month) == len(business_rows) == 5

    for row in business_rows:
        as_of_rules = rules.at(datetime.combine(row.as_of, datetime.min.time()))
        prior_reviews_df = reviews_df.filter(
            F.col("date") < timestamp_literal(as_of_rules.anchor)
        )
        expected_counts = (
            users.user_labels(prior_reviews_df, as_of_rules)
            .agg(F.count("*"), F.sum("churn_label"))
            .first()
        )
        assert user_counts_by_month[row.as_of] == expected_counts
        profile_df = businesses.flag_listings(
            businesses_df,
            businesses.business_totals(prior_reviews_df, as_of_rules),
            as_of_rules,
        )
        assert row[2:] == business_reports.flag_totals(profile_df).first()[2:]
