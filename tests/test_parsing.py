"""Fuzz the line parsers against Python's standard library with thousands of randomly corrupted lines.

All lines and corruptions are synthetic.
"""

import json
import random
from collections import defaultdict
from datetime import datetime

import pytest

from fadeout.functions.frames import create_report_df
from fadeout.schema import EVENT_COLUMNS, EVENT_FIELDS
from fadeout.sources.delimited_events import parse_delimited_lines
from fadeout.sources.json_events import infer_fields, landing_report, parse_json_lines
from tests import awkward
from tests.support import event, collect_sorted_rows

VALID_JSON_LINES = [
    '{"ts":12,"page":"Home","userId":7,"length":1.5,"status":null}',
    '{"userId":"a\\"b","x":{"ts":[1,{"y":"}"}]},"page":"\\\\","ts":-3,"ok":true}',
    '{"page":"a","sessionId":9223372036854775807,"ts":0,"length":2e3,"song":"\\n"}',
]
CORRUPTION_TOKENS = [*"{}[]\",:\\ \t0.-e/'", "", "", "null", '"ts":', "\x00", "\x0c"]


def generate_corrupted_lines(n_lines):
    rng = random.Random(0)
    for _ in range(n_lines):
        line = rng.choice(VALID_JSON_LINES)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(CORRUPTION_TOKENS)
                + line[pos + rng.randint(0, 1) :]
            )
        yield line


def make_lines_df(spark, lines):
    return create_report_df(spark, enumerate(lines), "line_id bigint, body string")


def as_object(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def infer_spark_type(value):
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {
        float: "double",
        bool: "boolean",
        dict: "struct",
        list: "array",
        str: "string",
    }[type(value)]


def get_expected_reject_reason(body):
    record = as_object(body)
    if record is None:
        return "malformed"
    for _, source_name, data_type in EVENT_FIELDS:
        expected_type = data_type.simpleString()
        if expected_type != "string" and record.get(source_name) is not None:
            if infer_spark_type(record[source_name]) not in ("bigint", expected_type):
                return "bad_number"
    return next(
        (f"missing_{name}" for name in ("ts", "page") if record.get(name) is None), None
    )


def test_json_lines_are_rejected_with_expected_reason(spark):
    lines = list(generate_corrupted_lines(20_000))
    parsed = (
        parse_json_lines(make_lines_df(spark, lines))
        .select("line_id", "reason")
        .collect()
    )
    assert len(parsed) == len(lines)
    assert [
        (lines[i], reason)
        for i, reason in parsed
        if reason != get_expected_reject_reason(lines[i])
    ] == []


def test_inferred_fields_have_expected_types_and_counts(spark):
    lines = list(generate_corrupted_lines(20_000))
    values_by_field = defaultdict(list)
    for record in filter(None, map(as_object, lines)):
        for name, value in record.items():
            values_by_field[name].append(value)

    def summarize_field(name):
        types = [
            infer_spark_type(value)
            for value in values_by_field[name]
            if value is not None
        ]
        widened_type = "double" if set(types) == {"bigint", "double"} else "string"
        return (
            name,
            types[0] if len(set(types)) == 1 else widened_type,
            len(values_by_field[name]),
            len(types),
        )

    assert set(collect_sorted_rows(infer_fields(make_lines_df(spark, lines)))) == set(
        map(summarize_field, values_by_field)
    )


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_delimited_lines_round_trip_special_characters(spark, delimiter):
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices('"""\\, \ta#', k=rng.randint(0, 5))) or None

    events = [
        event(
            generate_text(),
            artist=generate_text(),
            song=generate_text(),
            auth=generate_text(),
        )
        for _ in range(5000)
    ]
    lines_df = make_lines_df(
        spark, (awkward.as_delimited(row, delimiter) for row in events)
    )
    actual = (
        parse_delimited_lines(lines_df, delimiter)
        .orderBy("line_id")
        .select(*EVENT_COLUMNS)
        .collect()
    )
    expected = [tuple(map(row.get, EVENT_COLUMNS)) for row in events]
    assert [
        (parsed, original)
        for parsed, original in zip(map(tuple, actual), expected)
        if parsed != original
    ] == []


def test_arrival_times_are_utc_during_session_time_zone_dst_gap(spark):
    line = (
        "a.json",
        datetime(2025, 3, 9, 2, 30, 0, 1999),
        '{"ts":1741487400000,"page":"Home"}',
    )
    lines_df = create_report_df(
        spark, [line], "file_name string, received_at timestamp_ntz, body string"
    )
    assert landing_report(lines_df).first().max_delay_ms == 1
