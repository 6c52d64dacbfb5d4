"""Tests for reading event files, quarantining invalid lines, and merging into the event log."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fadeout.functions.frames import create_report_df
from fadeout.functions.times import DAY_MS
from fadeout.operators.cleaning import deduplicate_new_events
from fadeout.plans.ingest import (
    import_archive,
    ingest_files,
    merge_lines,
    read_archive,
    read_quarantine,
)
from fadeout.schema import EVENT_COLUMNS
from fadeout.sources.event_files import EventFiles
from fadeout.sources.event_log import merge_events, read_loads, read_log, write_log
from fadeout.sources.json_events import parse_json_lines
from fadeout.sources.parsed import select_accepted
from tests import awkward
from tests.support import (
    START_TS_MS,
    assert_same_rows,
    event,
    get_file_mtimes,
    make_events_df,
    collect_sorted_rows,
    setting,
    write_parquet,
)


def parse(spark, lines):
    return parse_json_lines(
        create_report_df(spark, ([line] for line in lines), "body string")
    )


def ingest(spark, output_dir, files):
    outcomes = ingest_files(spark, [files], f"{output_dir}/log", f"{output_dir}/bad")
    return (
        outcomes,
        read_log(spark, f"{output_dir}/log"),
        read_quarantine(spark, f"{output_dir}/bad"),
    )


def test_json_files_round_trip_and_account_for_every_line(spark, tmp_path):
    events = awkward.random_events(80, seed=7, days=(0, 3))
    invalid_lines = awkward.MALFORMED_JSON + awkward.INVALID_JSON
    text = "\n".join([*invalid_lines, *map(awkward.as_json, events)])
    (tmp_path / "events.json.gz").write_bytes(gzip.compress(text.encode()))

    outcomes, log_df, quarantine_df = ingest(
        spark, tmp_path, EventFiles(f"{tmp_path}/*.gz")
    )

    assert collect_sorted_rows(log_df) == collect_sorted_rows(
        make_events_df(spark, events)
    )
    assert sorted(row.body for row in quarantine_df.collect()) == sorted(invalid_lines)
    assert quarantine_df.first().file_name.endswith("events.json.gz")
    assert outcomes == {
        "accepted": len(events),
        "bad_number": 6,
        "malformed": len(awkward.MALFORMED_JSON),
        "missing_page": 2,
        "missing_ts": 3,
    }
    partitions = sorted(path.name for path in (tmp_path / "log").glob("event_date=*"))
    assert partitions == ["event_date=2024-10-07", "event_date=2024-10-10"]


def test_non_string_values_in_string_fields_are_read_as_json_text(spark):
    first, second, *_ = select_accepted(parse(spark, awkward.UNUSUAL_JSON)).collect()
    assert (first.user_id, first.page) == ("17", "Home")
    assert (second.page, second.level, second.artist, second.length) == (
        "a}b",
        "true",
        '[1,"x"]',
        5,
    )


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    values = [
        "1.50",
        "1e3",
        "1e999",
        "-0",
        "12345678901234567890.5",
        '[1.50,{"a 2.0":-2E+1},"3.10"]',
    ]
    lines = [
        f'{{"ts":-1,"length":2.50,"page":"a\\"1.0","userId" : {value}}}'
        for value in values
    ]
    actual_df = select_accepted(parse(spark, lines)).select(
        "user_id", "ts", "length", "page"
    )
    assert actual_df.collect() == [(value, -1, 2.5, 'a"1.0') for value in values]


@pytest.mark.parametrize("delimiter, header", [(",", True), ("\t", False), ("|", True)])
def test_delimited_files_round_trip(spark, tmp_path, delimiter, header):
    texts = [
        " padded ",
        '"',
        '""',
        'a"b',
        '"a',
        "a\\",
        '\\"',
        "#1",
        "a,b\tc|d",
        "null",
        "\U0001f3b5",
    ]
    events = [
        event(text, artist=text, song=text, length=-1e-7, status=-1) for text in texts
    ]
    lines = [awkward.as_delimited(row, delimiter) for row in events]
    (tmp_path / "export").write_text(
        "\n".join(lines[:1] * header + ["", *lines]), encoding="utf-8"
    )

    files = EventFiles(f"{tmp_path}/export", "csv", delimiter, header)
    _, log_df, quarantine_df = ingest(spark, tmp_path, files)

    assert collect_sorted_rows(log_df) == collect_sorted_rows(
        make_events_df(spark, events)
    )
    assert collect_sorted_rows(quarantine_df.select("body", "reason")) == [
        ("", "wrong_field_count")
    ]


def test_header_is_skipped_once_per_file_across_input_splits(spark, tmp_path):
    for name in "ab":
        lines = (awkward.as_delimited(event(name, ts)) for ts in range(300))
        (tmp_path / name).write_text("\n".join(lines))
    with setting(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        parsed_df = EventFiles(str(tmp_path), "csv", header=True).parse(spark)
        actual = select_accepted(parsed_df).select("user_id", "ts").collect()
    assert_same_rows(actual, [(name, ts) for name in "ab" for ts in range(1, 300)])


def test_parquet_events_are_validated(spark, tmp_path):
    path = write_parquet(tmp_path / "events.parquet", [event(), event(page=None)])
    outcomes, log_df, _ = ingest(spark, tmp_path, EventFiles(path, "parquet"))
    assert (outcomes, log_df.count()) == ({"accepted": 1, "missing_page": 1}, 1)


def test_archive_import_resolves_columns_by_name_per_file(spark, tmp_path):
    pq.write_table(
        pa.table({"page": ["a"], "ts": [1], "userId": ["1"], "x": [0]}),
        tmp_path / "1.parquet",
    )
    write_parquet(tmp_path / "2.parquet", [event(None, 2, "b", song="")])
    (tmp_path / "3.csv").write_text(
        '"page";x;ts;userId\n"c;";y;3; 3\nshort\nd;y;soon;4'
    )
    (tmp_path / "4.csv").write_text("user_id;ts;page;song\n5;5;e;s")
    archive = [EventFiles(f"{tmp_path}/*.parquet", "parquet")]
    archive += [EventFiles(f"{tmp_path}/*.csv", "csv", ";", by_name=True)]

    outcomes = import_archive(spark, archive, f"{tmp_path}/out")

    assert outcomes == {"accepted": 4, "bad_number": 1, "wrong_field_count": 1}
    assert collect_sorted_rows(
        read_archive(spark, f"{tmp_path}/out").select(
            "ts", "user_id", "page", "song", "source"
        )
    ) == [
        (1, "1", "a", None, "parquet"),
        (2, None, "b", "", "parquet"),
        (3, " 3", "c;", None, "delimited"),
        (5, "5", "e", "s", "delimited"),
    ]
    assert collect_sorted_rows(
        read_log(spark, f"{tmp_path}/*.parquet").select("ts", "user_id")
    ) == [(1, "1"), (2, None)]


@pytest.mark.parametrize("file_type", ["parquet", "csv"])
def test_import_fails_before_writing_if_any_file_lacks_user_id_column(
    spark, tmp_path, file_type
):
    write_parquet(tmp_path / "good.parquet", [event()])
    pq.write_table(
        pa.table({"page": ["a"], "ts": [1], "user": ["1"]}), tmp_path / "bad.parquet"
    )
    (tmp_path / "good.csv").write_text("userId,ts,page\n1,1,a")
    (tmp_path / "bad.csv").write_text("user,ts,page\n1,1,a")
    with pytest.raises(ValueError, match=f"bad.{file_type} has no column for user_id"):
        import_archive(
            spark,
            [EventFiles(f"{tmp_path}/*.{file_type}", file_type, by_name=True)],
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError, match="user_id"):
        read_log(spark, f"{tmp_path}/bad.parquet")


@pytest.mark.parametrize("log", ["log", "log/events.parquet"])
def test_merge_into_unpartitioned_log_fails_before_writing(spark, tmp_path, log):
    write_parquet(tmp_path / "log/events.parquet", [event()])
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="outside event_date"):
        merge_lines(
            parse(spark, [awkward.as_json(event())]),
            f"{tmp_path}/{log}",
            f"{tmp_path}/bad",
            "monday",
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_unknown_file_type_is_rejected():
    with pytest.raises(ValueError, match="file type"):
        EventFiles("events", "xml")


def test_ingest_does_not_overwrite_existing_log(spark, tmp_path):
    (tmp_path / "log").mkdir()
    with pytest.raises(FileExistsError):
        ingest(spark, tmp_path, EventFiles(f"{tmp_path}/events.json"))
    assert [path.name for path in tmp_path.rglob("*")] == ["log"]


def test_deduplication_is_null_safe_and_distinguishes_empty_strings(spark, either_join):
    existing_df = make_events_df(spark, [event(artist=None)] * 2)
    incoming_df = make_events_df(
        spark, [event(artist=None), event(artist=""), event(artist=""), event(ts=1)]
    )
    new_df = deduplicate_new_events(incoming_df, existing_df)
    assert_same_rows(
        new_df.select("ts", "artist").collect(), [(START_TS_MS, ""), (1, None)]
    )


def test_merge_appends_only_to_partitions_with_new_events(spark, tmp_path):
    log_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/bad"
    existing = [
        event(ts=START_TS_MS),
        event(ts=START_TS_MS),
        event(ts=START_TS_MS + DAY_MS),
    ]
    write_log(make_events_df(spark, existing), log_path)
    mtimes_before = get_file_mtimes(log_path)
    late_event = event("late", START_TS_MS + DAY_MS)
    new_event = event("fresh", START_TS_MS + 9 * DAY_MS)
    lines = [
        *map(awkward.as_json, [existing[0], late_event, late_event, new_event]),
        "{",
    ]

    merge_lines(parse(spark, lines), log_path, quarantine_path, "monday")
    mtimes_after = get_file_mtimes(log_path)
    merge_lines(parse(spark, lines), log_path, quarantine_path, "monday")

    assert (
        mtimes_before.items() <= mtimes_after.items()
        and get_file_mtimes(log_path) == mtimes_after
    )
    updated_partitions = {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert updated_partitions == {"event_date=2024-10-08", "event_date=2024-10-16"}
    assert collect_sorted_rows(read_log(spark, log_path)) == collect_sorted_rows(
        make_events_df(spark, [*existing, late_event, new_event])
    )
    assert collect_sorted_rows(
        read_quarantine(spark, quarantine_path).select("load", "body")
    ) == [("monday", "{")]


def test_retry_completes_interrupted_merge(spark, tmp_path):
    events = [event(ts=START_TS_MS + day * DAY_MS) for day in range(4)]
    merge_events(make_events_df(spark, events[:2]), str(tmp_path), "load")
    write_parquet(
        tmp_path / "_staging-stopped/event_date=2024-10-09/part.parquet", events[2:3]
    )

    merge_events(make_events_df(spark, events), str(tmp_path), "load")

    assert collect_sorted_rows(read_log(spark, str(tmp_path))) == collect_sorted_rows(
        make_events_df(spark, events)
    )


def test_out_of_range_timestamps_are_stored_once_with_null_event_date(spark, tmp_path):
    events_df = make_events_df(
        spark, [event(ts=ts) for ts in (-(2**63), -1, 2**63 - 1)]
    )
    path = str(Path(tmp_path, "log"))
    for load_id in ("first", "second"):
        merge_events(events_df, path, load_id)
    stored_df = read_loads(spark, path).filter("event_date IS NULL")
    assert collect_sorted_rows(stored_df.select(*EVENT_COLUMNS)) == collect_sorted_rows(
        events_df
    )
