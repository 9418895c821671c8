from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ebbwatch import Boosting, ChurnRules, SplitShares
from ebbwatch.functions import bins, numbers, text, times
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema

LOW, MEDIUM, HIGH, VERY_HIGH = bins.ACTIVITY_LEVELS


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases, data_type=STRING):
        input_df = create_literal_df(
            spark, [(value,) for value in cases], build_schema(value=data_type)
        )
        results = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(check):
    valid_cases = {
        "2020-02-29": datetime(2020, 2, 29),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        None,
        "2021",
        "2021-02-29",
        "2021-2-3",
        "2021-02-03 ",
        "2021-02-03 23:59:60",
        "2021-02-03 10:00:00.5",
        "2021-02-03 10:00:00Z",
        "２０２１-02-03",
        "0000-01-01",
    ]
    check(times.parse_time, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_time_arithmetic_ignores_session_time_zone_dst(check):
    noon = datetime(2018, 11, 4, 12)
    check(times.day_start, {noon: datetime(2018, 11, 4)}, TIMESTAMP_NTZ)
    check(
        lambda time: times.subtract_days(time, 1),
        {noon: datetime(2018, 11, 3, 12)},
        TIMESTAMP_NTZ,
    )
    check(
        lambda time: times.seconds_between(times.day_start(time), time),
        {noon: 12 * 3600},
        TIMESTAMP_NTZ,
    )


def test_month_boundaries_and_labels(check):
    leap_february = datetime(2020, 2, 1)
    december = datetime(2021, 12, 31, 23)
    check(
        times.month_end, {leap_february: date(2020, 2, 29), None: None}, TIMESTAMP_NTZ
    )
    check(
        lambda time: times.month_label(time, "?"),
        {december: "2021-12", None: "?"},
        TIMESTAMP_NTZ,
    )
    month_starts = {leap_february: date(2020, 2, 1), december: date(2021, 12, 1)}
    check(
        lambda time: times.month_start(times.month_index(time)),
        month_starts,
        TIMESTAMP_NTZ,
    )


def test_calendar_years_since_includes_start_and_end_years(check):
    years = {
        datetime(2022, 1, 1): 1,
        datetime(2021, 12, 31): 2,
        datetime(2024, 1, 1): -1,
    }
    check(
        lambda time: times.calendar_years_since(time, datetime(2022, 1, 19)),
        years,
        TIMESTAMP_NTZ,
    )


def test_state_codes_are_not_trimmed_or_uppercased(check):
    malformed = dict.fromkeys(
        ["ca", "XYZ", " CA", "CA\n", "CA\r", "ÉT", "", None], "XX"
    )
    check(text.clean_state, {"CA": "CA", **malformed})
    check(text.state_or_unknown, {"ca ": "ca ", "": "", None: "XX"})


def test_main_category_returns_trimmed_first_tag(check):
    cases = {
        " Food , Bars": "Food",
        "\t\xa0Fast Food\u3000": "Fast Food",
        ",Bars": "",
        "": "",
    }
    check(text.main_category, {**cases, None: "Unknown"})


def test_counts_entries_in_delimited_strings(check):
    cases = {"a, b": 2, "a,b": 1, "é, 😀, ": 3}
    check(
        lambda value: text.count_parts(value, ", "),
        {**cases, "": 1, "None": 1, None: None},
    )
    check(
        lambda value: text.count_list_entries(value, ", "),
        {**cases, "": 0, "None": 0, None: 0},
    )


def test_activity_level_bins_are_right_inclusive(check):
    levels = {1: LOW, 5: LOW, 6: MEDIUM, 20: MEDIUM, 21: HIGH, 50: HIGH, 51: VERY_HIGH}
    edge_cases = {None: None, 0: None, 10**9: VERY_HIGH, 10**9 + 1: None}
    check(bins.activity_level, {**levels, **edge_cases}, LONG)


def test_rating_validation_and_safe_division(check):
    rating_cases = {1.0: True, 5.0: True, 0.5: False, 6.0: False, None: False}
    check(numbers.is_valid_rating, rating_cases, DOUBLE)
    check(
        lambda value: numbers.safe_divide(F.lit(1), value),
        {4.0: 0.25, 0.0: None, None: None},
        DOUBLE,
    )


def test_default_cutoffs():
    rules = ChurnRules()
    assert (rules.cutoff, rules.recent_cutoff) == (
        datetime(2021, 1, 19),
        datetime(2021, 1, 24),
    )
    assert rules.one_window_earlier().cutoff == datetime(2020, 1, 20)


@pytest.mark.parametrize(
    "make",
    [
        lambda: ChurnRules(anchor=datetime(2022, 1, 1, tzinfo=timezone.utc)),
        lambda: ChurnRules(inactivity_days=0),
        lambda: SplitShares(test=1.0),
        lambda: Boosting(patience=0),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
