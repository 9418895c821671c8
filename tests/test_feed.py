"""Tests that feed parsing matches Python's JSON parser. All input lines are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from ebbwatch.plans.deliveries import run_feed_load
from ebbwatch.sources import feed, schemas
from tests.support import assert_same_rows, collect_by_key, table, write_json_lines

VOTE_COLUMNS = ("useful", "funny", "cool")
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}
BASE_LINE = '{"review_id":"r\\"1", "stars":4.5,"cool":-1,"x":{"a":[1,{"a":null}]},"text":"\\u00e9\\n"}'

VALID_LINES = [
    BASE_LINE,
    "{}",
    ' \t{"stars":4}\r\n',
    '{"stars":1e2,"useful":null,"funny":9223372036854775807,"cool":-9223372036854775808}',
    '{"stars":"x","stars":3,"useful":1.5,"useful":2,"cool":[],"cool":null,"text":"kept"}',
    '{"text":"first","text":"last","STARS":"x","malformed":"x","values":1}',
    '{"\\u0073tars":2,"text":"\\ud83d\\udc4d","other":{"k":1,"k":2}}',
    '{"review_id":12,"user_id":true,"text":2.5,"":0}',
]
INVALID_LINES = [
    '{"stars":"4"}',
    '{"stars":"NaN"}',
    '{"stars":NaN}',
    '{"stars":""}',
    '{"stars":true}',
    '{"stars":3,"stars":"x"}',
    '{"useful":1.0}',
    '{"useful":1e2}',
    '{"useful":01}',
    '{"useful":9223372036854775808}',
    "{'stars':4}",
    '{"stars":4,}',
    '{"text":"raw\t, "stars":4}',
    '{"text":"bad \\x escape"}',
    '{"stars":4} trailing',
    "{}{}",
    "{},{}",
    '{}],"values":[{},{}',
    '{},{"review_id":"0"}]}',
    "[{}]",
    "null",
    '""',
    "7",
    "\xa0",
]
BLANK_LINES = ["", " \t\r\n"]


def generate_mutated_lines(count: int) -> list[str]:
    """Mutate BASE_LINE by truncating it or by inserting, replacing or deleting one character."""
    rng = random.Random(3)
    lines = [BASE_LINE[:length] for length in range(1, len(BASE_LINE))]
    for _ in range(count):
        position = rng.randrange(len(BASE_LINE))
        new_char = rng.choice([*'{}[]",:\\0.e \t', ""])
        lines.append(
            BASE_LINE[:position] + new_char + BASE_LINE[position + rng.randrange(2) :]
        )
    return lines


def parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def get_expected_values(line: str) -> tuple:
    record = parse_json_object(line)
    if record is not None and type(record.get("stars")) in (int, float, type(None)):
        votes = [record.get(column) for column in VOTE_COLUMNS]
        if all(
            vote is None or type(vote) is int and -(2**63) <= vote < 2**63
            for vote in votes
        ):
            string_values = [
                as_text(record.get(key)) for key in ("review_id", "user_id", "text")
            ]
            return "good", record.get("stars"), *votes, *string_values
    return "bad" if line.strip(" \t\r\n") else "blank", *[None] * 7


def create_feed_df(spark, lines):
    records = [{"batch_no": i % 3, "line": line} for i, line in enumerate(lines)]
    return table(spark, schemas.REVIEW_FEED, records)


@pytest.mark.parametrize(
    "status, lines",
    [("good", VALID_LINES), ("bad", INVALID_LINES), ("blank", BLANK_LINES)],
)
def test_assigns_parse_status(spark, status, lines):
    parsed_df = feed.parse_lines(create_feed_df(spark, lines))
    assert collect_by_key(parsed_df, "line", "status") == dict.fromkeys(lines, status)


def test_parsed_values_match_python_json_parser(spark):
    lines = sorted(
        {*VALID_LINES, *INVALID_LINES, *BLANK_LINES, *generate_mutated_lines(3000)}
    )
    columns = ("status", "stars", *VOTE_COLUMNS, "review_id", "user_id", "text")
    values_by_line = collect_by_key(
        feed.parse_lines(create_feed_df(spark, lines)), "line", *columns
    )
    assert values_by_line == {line: get_expected_values(line) for line in lines}


def test_preserves_numeric_literals_in_string_fields(spark):
    literals = ["1.50", "1e5", "-0", "0", "12345678.5", "0.0001", "1E999", "7" * 30]
    expected_by_line = {
        f'{{"x":"\\"1.5","text":1,"stars":2,"text": {literal}}}': literal
        for literal in literals
    }
    expected_by_line['{"text":"1.0E5"}'] = "1.0E5"
    assert (
        collect_by_key(
            feed.parse_lines(create_feed_df(spark, expected_by_line)), "line", "text"
        )
        == expected_by_line
    )


def test_field_types_match_python_json_parser(spark):
    long_line = json.dumps({"text": 'a "quote" ' * 50_000})
    lines = [
        *VALID_LINES,
        *INVALID_LINES,
        *BLANK_LINES,
        *generate_mutated_lines(1000),
        long_line,
        long_line[:-2],
    ]
    expected = Counter(
        (field, "null" if value is None else JSON_TYPE_NAMES.get(type(value), "object"))
        for line in lines
        for field, value in (parse_json_object(line) or {}).items()
    )
    actual_df = feed.profile_field_types(create_feed_df(spark, lines)).select(
        "field", "kind", "lines"
    )
    assert_same_rows(actual_df, [(*pair, count) for pair, count in expected.items()])


def test_load_writes_valid_reviews_and_quarantines_malformed_lines_unchanged(
    spark, tmp_path
):
    lines = ['{"date":"2022-02-01"}', '{"date":"soon"}', ' {"cut \n', " "]
    records = [
        {"line_id": i, "batch_no": 4, "line": line} for i, line in enumerate(lines)
    ]
    write_json_lines(tmp_path / "raw" / "review_feed.json", records)
    load_result = run_feed_load(spark, str(tmp_path / "raw"), str(tmp_path / "store"))
    assert collect_by_key(load_result.reviews, "line_id", "date") == {
        0: datetime(2022, 2, 1),
        1: None,
    }
    assert load_result.quarantine.collect() == [(2, 4, ' {"cut \n')]
