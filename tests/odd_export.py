"""A small synthetic export with many edge-case values, generated for the tests."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import RAW_SCHEMAS, write_json_lines

NAN = float("nan")

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "a,b",
    'say "x"',
    "two\nlines",
    "#1",
    "None",
    "back\\",
    "ID1",
    "～",
    "😀",
]
USER_IDS = [*EDGE_CASE_IDS, *(f"id{i}" for i in range(150))]
BUSINESS_IDS = [*EDGE_CASE_IDS, *(f"id{i}" for i in range(30))]

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2021-02-30",
    "2021-1-5",
    "2021-03-04T05:06:07",
    "2021-03-04 24:00:00",
    "2021-03-04 05:06",
    " 2021-03-04",
    "2021-03-04\n",
    "0000-01-01",
]
BOUNDARY_TIMESTAMPS = [
    "2021-01-18 23:59:59",
    "2021-01-19",
    "2021-01-23 23:59:59",
    "2021-01-24 00:00:00",
    "2020-01-20",
    "2020-01-19 23:59:59",
    "2022-01-19",
    "2018-11-04 00:30:00",
    "2015-01-01",
    "2019-06-01",
    "1582-10-10 12:00:00",
    "2031-05-05 05:05:05",
]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 4.5, 0.0, 6.0, -1.0, None, NAN]
TEXTS = [
    None,
    "",
    " ",
    "fine",
    'a "quoted", word\r\nand more',
    "naïve 👍🏽 日本語",
    "long " * 300,
]
STATES = ["PA", "PA", "FL", "AZ", "XX", None, "", "pa", " PA", "PA\n", "ＡＺ", "N.J."]
CATEGORIES = [
    "Food",
    "Food, Bars",
    "\tFood\xa0 , B",
    "food",
    "",
    ",Bars",
    None,
    "Unknown",
    '"B"',
]
NAMES = [
    None,
    "",
    " padded ",
    "None",
    'Jo\'s "Best", Co',
    "back\\",
    '\\"',
    "up\nstairs",
    "a\r\nb",
]
LISTS = [None, "", "None", "a", "a, b, c", "a,b", "a, ", ", , "]
COUNTS = [None, 0, -3, 1, 5, 6, 20, 21, 50, 51, 1_000_000_000, 1_000_000_001]


def tables() -> dict[str, list[dict]]:
    """Generate all six tables, skewed so one business and one user each have a third of reviews."""
    rng = random.Random(7)
    reviews = [_generate_review(rng, i) for i in range(1200)]
    return {
        "reviews": reviews + reviews[:5] * 4,
        "user_accounts": [
            _generate_account(rng, user_id)
            for user_id in [*USER_IDS[:140], "never wrote"]
        ],
        "businesses": [
            _generate_business(rng, business_id)
            for business_id in [*BUSINESS_IDS[:36], "unreviewed"]
        ],
        "checkins": [
            {"business_id": rng.choice(BUSINESS_IDS), "date": rng.choice(LISTS)}
            for _ in range(50)
        ],
        "tips": [
            {},
            {"business_id": None, "date": None},
            {"user_id": "id1", "text": "two\nlines", "compliment_count": 1},
        ],
        "review_feed": [_generate_feed_line(rng, i) for i in range(150)],
    }


def write_parquet(output_dir: Path, records_by_table: Mapping[str, list[dict]]) -> str:
    """Write each table as a directory of three Parquet files."""
    for table_name, records in records_by_table.items():
        (output_dir / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = pa.Table.from_pylist(
                records[part::3], to_arrow_schema(RAW_SCHEMAS[table_name])
            )
            pq.write_table(
                arrow_table, output_dir / f"{table_name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def write_json(output_dir: Path, records_by_table: Mapping[str, list[dict]]) -> str:
    """Write each table as one JSON Lines file."""
    for table_name, records in records_by_table.items():
        write_json_lines(output_dir / f"{table_name}.json", records)
    return str(output_dir)


def _generate_timestamp(rng: random.Random, last_year: int = 2022) -> str | None:
    random_value = rng.random()
    if random_value < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    if random_value < 0.25:
        earlier_timestamps = [ts for ts in BOUNDARY_TIMESTAMPS if ts < str(last_year)]
        return rng.choice(
            BOUNDARY_TIMESTAMPS if last_year > 2021 else earlier_timestamps
        )
    return str(
        datetime(last_year, 1, 19) - timedelta(seconds=rng.randrange(6 * 365 * 86400))
    )


def _generate_review(rng: random.Random, index: int) -> dict:
    business_index = rng.choice(
        [20, rng.randrange(len(BUSINESS_IDS)), rng.randrange(len(BUSINESS_IDS))]
    )
    return {
        "review_id": f"r{index}",
        "user_id": rng.choice(
            ["id0", rng.choice(USER_IDS), rng.choice([*USER_IDS, *[None] * 5])]
        ),
        "business_id": BUSINESS_IDS[business_index] if rng.random() > 0.03 else None,
        "stars": rng.choice(STARS),
        **{
            column: rng.choice([None, -1, 0, 3, 2**40])
            for column in ("useful", "funny", "cool")
        },
        "text": rng.choice(TEXTS),
        "date": _generate_timestamp(
            rng, last_year=(2022, 2017, 2022, 2020)[business_index % 4]
        ),
    }


def _generate_account(rng: random.Random, user_id: str) -> dict:
    return {
        "user_id": user_id,
        "name": rng.choice(NAMES),
        "member_since": _generate_timestamp(rng),
        "elite": rng.choice(LISTS),
        "friends": rng.choice(LISTS),
        "average_stars": rng.choice(STARS),
        "review_count": rng.choice(COUNTS),
        **{
            column: rng.choice(COUNTS) for column in ("useful", "funny", "cool", "fans")
        },
    }


def _generate_business(rng: random.Random, business_id: str) -> dict:
    return {
        "business_id": business_id,
        "name": rng.choice(NAMES),
        "address": None,
        "city": rng.choice(NAMES),
        "state": rng.choice(STATES),
        "postal_code": "00123",
        "latitude": rng.choice([None, NAN, 1e-7, rng.uniform(-90, 90)]),
        "longitude": None,
        "stars": rng.choice(STARS),
        "review_count": rng.choice(COUNTS),
        "is_open": rng.choice([1, 1, 1, 1, 0, 2, None]),
        "categories": rng.choice(CATEGORIES),
        "hours": rng.choice([None, {}, {"monday": "9-5"}]),
        "open_date": _generate_timestamp(rng),
    }


def _generate_feed_line(rng: random.Random, index: int) -> dict:
    review = {
        key: value
        for key, value in _generate_review(rng, -index).items()
        if value is not NAN
    }
    review["user_id"] = rng.choice([review["user_id"], f"new{index % 9}"])
    review["date"] = rng.choice(
        [review["date"]] * 5 + ["2022-03-01 10:00:00", "2021-07-12"]
    )
    line = json.dumps(
        {**review, "extra": rng.choice([None, True, [1], {"stars": "x"}])}
    )
    edge_case_lines = [
        "",
        " \t",
        line[:40],
        "[]",
        "null",
        "12",
        "{}",
        '{"stars":"4"}',
        '{"cool":1.0}',
    ]
    # Batch 2 arrives last, so batch numbers are not in arrival order.
    batch_no, arrived_at = rng.choice(
        [
            (1, datetime(2022, 2, 3, 3)),
            (2, datetime(2022, 7, 7, 23, 59)),
            (7, datetime(2022, 4, 1)),
        ]
    )
    return {
        "line_id": index * 3,
        "batch_no": batch_no,
        "arrived_at": arrived_at,
        "line": line if rng.random() > 0.2 else rng.choice(edge_case_lines),
    }
