"""Small edge-case tables covering ties, nulls, duplicates and boundary values.

All rows and corrupt lines are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from fadeout.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from fadeout.schema import (
    CANCELLATION_PAGE,
    COUNT_FEATURES,
    COUNT_PAGES,
    EVENT_FIELDS,
    MEAN_FEATURES,
    MEAN_PAGES,
)
from fadeout.sources.tables import SCHEMAS, table_path
from tests.support import START_TS_MS, event, make_user, write_parquet

USERS = (
    ["hot"] * 9
    + list("12345678")
    + [" 1", "1 ", "\u200b", None, "", "\t", "\u00a0 \u3000"]
)
PAGES = (
    ["NextSong"] * 12
    + ["Thumbs Up"] * 3
    + [*MEAN_PAGES, *COUNT_PAGES, "Cancel", "nextsong"]
)
# The last two values sort differently in code point order and UTF-16 order.
ARTISTS = [
    None,
    None,
    "",
    "A",
    "a",
    "A ",
    "\u00e9",
    "e\u0301",
    'x,"y"\\',
    "\uff5e",
    "\U0001f3b5",
]
LOCATIONS = [None, "", "Nowhere", "A-B, XY", "A, B, ZZ", "Open, ", "Tight,QQ"]
TS_OFFSETS_MS = [
    0,
    0,
    1,
    120,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS - 1,
    HOUR_MS,
    DAY_MS - 1,
]

MALFORMED_JSON = [
    "",
    "  ",
    "WARN made-up collector message",
    "null",
    "17",
    '[{"ts":1,"page":"Home"}]',
    '{"ts":1,"page":"Ho',
    '{"ts":1,"page":"Home",}',
    '{"ts":1,"page":"Home"} tail',
    '{"ts":1,"page":"Home"}}',
    '{"ts":1,"page":"Home"}]',
    '{"ts":1,"page":"Home"},{"ts":2,"page":"Home"}',
    '{"ts":1,"page":"Home"}{"ts":2,"page":"Home"}',
    "{'ts':1,'page':'Home'}",
    '{"ts":01,"page":"Home"}',
    '{"ts":1,"page":"Home","length":NaN}',
    '{"ts":1,"page":"Home","note":"\\q"}',
]
INVALID_JSON = [
    "{}",
    '{"ts":1}',
    '{"ts":1,"page":null}',
    '{"TS":1,"page":"Home"}',
    '{"context":{"ts":1,"page":"Home"}}',
    '{"ts":"1","page":"Home"}',
    '{"ts":1.0,"page":"Home"}',
    '{"ts":9223372036854775808,"page":"Home"}',
    '{"ts":1,"page":"Home","status":true}',
    '{"ts":1,"page":"Home","sessionId":""}',
    '{"ts":1,"page":"Home","length":"NaN"}',
]
UNUSUAL_JSON = [
    f' {{ "page" : "H\\u006fme" , "userId" : 17 , "ts" : {START_TS_MS} }} ',
    f'{{"ts":{START_TS_MS},"page":"a}}b","userId":"1","length":5,"level":true,"artist":[1,"x"]}}',
    f'{{"ts":{START_TS_MS},"page":"Home","userId":"2","twice":1,"twice":"x","inner":{{"a":1,"a":2}}}}',
    f'{{"ts":{START_TS_MS},"page":"Home","userId":"2","gone":1,"gone":null,"power":1e2,"":0,"n":"5"}}',
]
BAD_CSV = [
    "",
    "1,2,3",
    "1,2,3,Home" + "," * 13,
    "1,2,,Home" + "," * 12,
    '1,2,3,""' + "," * 12,
    "1,n/a,3,Home" + "," * 12,
    "1,2,3.0,Home" + "," * 12,
    "1, 2,3,Home" + "," * 12,
    "1,2,9223372036854775808,Home" + "," * 12,
    *(
        f"1,2,3,Home{',' * 11}{length},"
        for length in ("NaN", "Infinity", "1e999", "1d", "0x1p3")
    ),
]


def random_events(
    n_events, seed, days=(0, 0, 1, 6, 7, 13, 14, 24, 25, 27, 28, 42, 55, 56, 70)
):
    rng = random.Random(seed)
    events = []
    while len(events) < n_events:
        user_id = rng.choice(USERS)
        is_cancellation = user_id in ("hot", "2", "3", "") and rng.random() < 0.02
        row = event(
            user_id,
            START_TS_MS + rng.choice(days) * DAY_MS + rng.choice(TS_OFFSETS_MS),
            CANCELLATION_PAGE if is_cancellation else rng.choice(PAGES),
            rng.choice([None, 0, 1, 2, 3]),
            auth=rng.choice([None, "Logged In", "Guest"]),
            level=rng.choice([None, "free", "free", "paid", "paid", "Paid"]),
            gender=rng.choice([None, "F", "M"]),
            location=rng.choice(LOCATIONS),
            registration=rng.choice([None, START_TS_MS - 5, START_TS_MS + 20 * DAY_MS]),
            artist=rng.choice(ARTISTS),
            song=rng.choice([None, " ", "long " * 2000, "x"]),
            length=rng.choice([None, 0.0, -1.5, 200.25]),
            status=rng.choice([None, 200, 404]),
        )
        events += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return events


def log():
    boundary_events = [
        event("edge", START_TS_MS + days * DAY_MS) for days in (0, 14, 28)
    ]
    edge_case_events = [
        event("lonely", page="Login", session_id=None),
        event("at once", page=CANCELLATION_PAGE),
        event("tidy", START_TS_MS, "Cancel"),
        event("tidy", START_TS_MS + 21 * DAY_MS, "Submit Downgrade"),
        event("tidy", START_TS_MS + 21 * DAY_MS, CANCELLATION_PAGE),
        event("shouts", page=CANCELLATION_PAGE.upper()),
        # 02:30 on 9 March 2025, a wall-clock time that falls in New York's DST gap.
        event("spring", 1_741_487_400_000),
    ]
    # 41 songs in 40 sessions: the mean, 1.025, is a rounding midpoint with no exact double representation.
    midpoint_events = [event("midpoint", session_id=i % 40) for i in range(41)]
    return (
        random_events(900, seed=1)
        + boundary_events
        + edge_case_events
        + midpoint_events
    )


def as_json(row):
    return json.dumps(
        {raw_name: row.get(column) for column, raw_name, _ in EVENT_FIELDS}
    )


def as_delimited(row, delimiter=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerow(
        row.get(column) for column, _, _ in EVENT_FIELDS
    )
    return buffer.getvalue().removesuffix("\r\n")


def json_lines(bodies, first_id=0):
    return [
        {
            "line_id": line_id,
            "file_name": f"events-{line_id % 3}.json",
            "line_no": line_id // 3 + 1,
            "received_at": datetime(2024, 10, 30)
            + timedelta(hours=line_id, microseconds=999),
            "body": body,
        }
        for line_id, body in enumerate(bodies, first_id)
    ]


def csv_lines():
    events = random_events(60, seed=3)
    header = ",".join(raw_name for _, raw_name, _ in EVENT_FIELDS)
    files = {
        "plain.csv": enumerate(
            [header, *map(as_delimited, events), *BAD_CSV, header], 1
        ),
        "tabs.tsv": enumerate([as_delimited(row, "\t") for row in events] + BAD_CSV, 1),
        "event as header.csv": enumerate([as_delimited(events[0])] * 3, 1),
        "empty/header=.txt": enumerate(["", as_delimited(events[1])], 1),
        "lost header.csv": enumerate(map(as_delimited, events[:2]), 2),
        "long" * 100
        + ".csv": zip([1, 1, 900_000], [header, *map(as_delimited, events[2:4])]),
    }
    lines = [
        (name, line_no, body)
        for name, numbered_lines in files.items()
        for line_no, body in numbered_lines
    ]
    random.Random(4).shuffle(lines)
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "body": body}
        for line_id, (name, line_no, body) in enumerate(lines)
    ]


def random_users(n_users, seed, prefix="u"):
    """Generate users with ties, zeros, one constant feature and a label correlated with two features."""
    rng = random.Random(seed)
    users = []
    for i in range(n_users):
        features = {
            name: rng.choice([1, 1, round(1 + rng.expovariate(1), 2)])
            for name in MEAN_FEATURES
        }
        features |= {name: rng.choice([0, 0, 1, 4]) for name in COUNT_FEATURES}
        features["avg_number_of_errors_per_session"] = 0.07
        risk = (
            features["avg_num_of_adverts_per_session"]
            - features["avg_num_of_thumbs_up_per_session"]
        )
        churned = int(risk + rng.gauss(0, 0.7) > 0.6)
        users.append(
            make_user(
                f"{prefix}{i}", churned, rng.choice(["F", "M", "M", None]), **features
            )
        )
    return users


def make_tables():
    duplicate_lines = [as_json(row) for row in log()[:40]]
    new_lines = [
        as_json(row) for row in random_events(250, seed=2, days=(0, 27, 56, 71, 72))
    ]
    new_user_line = as_json(event("newcomer", level="free"))
    edge_case_users = [
        make_user("u0", 1, "M", avg_num_of_adverts_per_session=500.0),
        make_user("below", 0, "F"),
        make_user("unseen", 1, "X"),
        make_user("lower", 0, "f"),
    ]
    return {
        "listen_log": log(),
        "json_lines": json_lines(
            [
                new_user_line,
                *new_lines,
                *duplicate_lines,
                *MALFORMED_JSON,
                *INVALID_JSON,
                *UNUSUAL_JSON,
                *new_lines[:9],
            ]
        ),
        "csv_lines": csv_lines(),
        "churn_train": random_users(300, seed=5),
        "churn_test": random_users(120, seed=6, prefix="t") + edge_case_users,
    }


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir``. Tables with no rows given are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            table_path(str(data_dir), name), rows_by_table.get(name, []), schema
        )
    return str(data_dir)
