from __future__ import annotations

from datetime import datetime

import pytest

from ebbwatch import ChurnRules, Export
from ebbwatch.operators import anchors, geography, snapshots, user_reports, users
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import INT, LONG, build_schema
from tests.support import (
    create_accounts_df,
    assert_same_rows,
    create_businesses_df,
    collect_by_key,
    create_reviews_df,
)


def review(user_id, date="2021-06-01", **fields):
    return {"user_id": user_id, "date": date, **fields}


def test_user_is_churned_if_last_review_is_strictly_before_cutoff(spark):
    reviews_df = create_reviews_df(
        spark,
        review("before", "2021-01-18 23:59:59"),
        review("on", "2021-01-19"),
        review("undated", "junk"),
        review(None),
    )
    labels = collect_by_key(users.user_labels(reviews_df), "user_id", "churn_label")
    assert labels == {"before": 1, "on": 0, "undated": 0}
    short_window_df = users.user_labels(reviews_df, ChurnRules(inactivity_days=30))
    assert collect_by_key(short_window_df, "user_id", "churn_label") == {
        "before": 1,
        "on": 1,
        "undated": 0,
    }


def test_behaviour_features(spark):
    reviews_df = create_reviews_df(
        spark,
        *(review("spread", stars=stars) for stars in (1.0, 3.0, 5.0)),
        review("half rated", stars=4.0, text="😀" * 10),
        review("half rated", text="x" * 20),
        review("unrated", text="abc"),
    ).repartition(5)
    features_df = users.user_features(
        reviews_df, create_accounts_df(spark, {"user_id": "never wrote"})
    )
    assert collect_by_key(
        features_df, "user_id", "stars_mean", "avg_len", "rating_std", "friends_count"
    ) == {
        "spread": (3.0, 0.0, pytest.approx((4 / 3) ** 0.5), 0),
        "half rated": (4.0, 30.0, 0.0, 0),
        "unrated": (0.0, 0.0, 0.0, 0),
    }
    compact_df = users.compact_features(reviews_df, create_accounts_df(spark))
    assert collect_by_key(compact_df, "user_id", "review_cnt", "review_count")[
        "half rated"
    ] == (2, None)


def test_merged_rating_std_is_numerically_stable_for_large_values(spark):
    batches = [
        [review("u", stars=1e9 + offset) for offset in offsets]
        for offsets in ((0, 1), (2, 3, 4))
    ]
    first_df, second_df = (
        users.user_totals(create_reviews_df(spark, *batch)) for batch in batches
    )
    merged_row = users.user_behaviour(
        users.merge_user_totals(first_df.unionByName(second_df))
    ).first()
    assert merged_row.rating_std == pytest.approx((2.5 / 5) ** 0.5)


def test_latest_and_modal_state_tie_breaking(spark):
    businesses_df = create_businesses_df(
        spark,
        {"business_id": "b1", "state": "AZ"},
        {"business_id": "b2", "state": "CA"},
    )
    reviews_df = create_reviews_df(
        spark,
        review("tied", business_id="b2"),
        review("tied", business_id="b1"),
        review("tied", business_id=None),
        review("dated wins", "2001-01-01", business_id="b1"),
        *[review("dated wins", None, business_id="b2")] * 2,
        review("nowhere", business_id=None),
    )
    latest_states = collect_by_key(
        geography.latest_state(reviews_df, businesses_df), "user_id", "state"
    )
    assert latest_states == {"tied": "CA", "dated wins": "AZ", "nowhere": "XX"}
    modal_states = collect_by_key(
        geography.modal_state(reviews_df, businesses_df),
        "user_id",
        "state",
        "state_reviews",
    )
    assert modal_states == {
        "tied": ("AZ", 1),
        "dated wins": ("CA", 2),
        "nowhere": ("XX", 0),
    }


def test_derives_anchor_dates_from_reviews(spark):
    reviews_df = create_reviews_df(spark, review(None, "2022-01-19 19:00:00"))
    assert {
        kind: anchors.derive_anchor(reviews_df, kind)
        for kind in anchors.DERIVED_ANCHORS
    } == {
        "latest": datetime(2022, 1, 19, 19),
        "day": datetime(2022, 1, 19),
        "month_end": datetime(2022, 1, 31),
    }
    with pytest.raises(ValueError, match="no review has a readable date"):
        anchors.derive_anchor(create_reviews_df(spark, review("u", "junk")), "day")


def test_future_reviews_do_not_leak_into_training_rows_or_features(spark, odd_parquet):
    export = Export(spark, odd_parquet)
    full_df = snapshots.time_split(export.reviews(), export.accounts())
    truncated_df = snapshots.time_split(
        export.reviews().filter("date < '2021-01-19'"), export.accounts()
    )
    assert_same_rows(
        full_df.filter("split = 'train'"), truncated_df.filter("split = 'train'")
    )
    assert_same_rows(full_df.drop("churn_label"), truncated_df.drop("churn_label"))


@pytest.mark.parametrize(
    "counts, sizes",
    [
        ([1, 2, 3, 10], [1, 1, 1, 1]),
        ([1, 1, 1, 1, 9, None], [4, 0, 0, 1]),
        ([7], [1, 0, 0, 0]),
        ([2**60 + offset for offset in range(4)], [1, 1, 1, 1]),
    ],
)
def test_equal_counts_share_a_quartile(spark, counts, sizes):
    schema = build_schema(review_count=LONG, churn_label=INT)
    users_df = create_literal_df(spark, [(count, 0) for count in counts], schema)
    assert [
        row.users for row in user_reports.retention_by_quartile(users_df).collect()
    ] == sizes
