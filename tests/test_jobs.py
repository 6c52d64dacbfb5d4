"""Integration tests for the batch jobs: outputs, reports and rerun behaviour."""

import logging
from datetime import date, datetime

import pytest

from fadeout import cli
from fadeout.functions.frames import create_report_df
from fadeout.functions.times import DAY_MS, midnight_ms
from fadeout.operators.cleaning import clean_events
from fadeout.operators.features import feature_matrix
from fadeout.plans import end_to_end, snapshots
from fadeout.plans.feature_files import build_feature_files
from fadeout.plans.feature_store import FeatureStore, refresh_from_lines
from fadeout.plans.training import train_churn_model
from fadeout.queries import features_sql, inputs, streams_sql
from fadeout.schema import MATRIX_SCHEMA
from fadeout.sources.event_files import EventFiles
from fadeout.sources.event_log import read_log
from fadeout.sources.tables import read_table, table_path
from fadeout.sources.versioned import KeyedTable
from fadeout.streaming.visits import Visits
from tests import awkward
from tests.brute_force import logistic_scores, pairwise_auc
from tests.support import (
    START_TS_MS,
    SimulatedJobFailure,
    assert_matches_sql,
    event,
    get_file_mtimes,
    make_events_df,
    collect_sorted_rows,
    count_input_rows,
    count_shuffle_write_rows,
    stop_at_call,
    write_parquet,
)


@pytest.fixture
def raw_file(tmp_path):
    path = tmp_path / "events.json"
    path.write_text(
        "\n".join([*awkward.MALFORMED_JSON, *map(awkward.as_json, awkward.log())])
    )
    return str(path)


def test_feature_files_contain_each_user_once(spark, tmp_path, raw_file):
    report = build_feature_files(
        spark, EventFiles(raw_file), f"{tmp_path}/a", f"{tmp_path}/b"
    )

    train_df, test_df = (spark.read.parquet(f"{tmp_path}/{name}") for name in "ab")
    events_df = clean_events(make_events_df(spark, awkward.log()))
    assert train_df.schema == test_df.schema == MATRIX_SCHEMA
    assert collect_sorted_rows(train_df.union(test_df)) == collect_sorted_rows(
        feature_matrix(events_df)
    )
    assert report.lines == {
        "accepted": len(awkward.log()),
        "malformed": len(awkward.MALFORMED_JSON),
    }
    user_id_stats = report.columns[0]
    assert (
        user_id_stats["n_rows"] - user_id_stats["n_null"] - user_id_stats["n_blank"]
        == events_df.count()
    )
    split_stats = {stats["split"]: stats for stats in report.sides}
    assert (split_stats["train"]["n_users"], split_stats["test"]["n_users"]) == (
        train_df.count(),
        test_df.count(),
    )
    assert split_stats["all"]["n_events"] == events_df.count()


@pytest.mark.parametrize("taken", ["train", "test"])
def test_feature_files_are_not_written_if_either_output_exists(
    spark, tmp_path, raw_file, taken
):
    (tmp_path / taken).mkdir()
    with pytest.raises(FileExistsError, match=taken):
        build_feature_files(
            spark, EventFiles(raw_file), f"{tmp_path}/train", f"{tmp_path}/test"
        )
    assert {path.name for path in tmp_path.rglob("*")} == {"events.json", taken}


def test_training_rejects_mismatched_schemas(spark, tmp_path, awkward_dir):
    inputs.test_file(spark, awkward_dir).drop("gender").write.parquet(
        f"{tmp_path}/test"
    )
    with pytest.raises(ValueError, match="gender"):
        train_churn_model(
            spark, table_path(awkward_dir, "churn_train"), f"{tmp_path}/test"
        )


def test_snapshots_are_idempotent_and_individually_replaceable(spark, tmp_path):
    path = str(tmp_path)
    events_df = make_events_df(spark, [event("early")])
    empty_date = date(2024, 1, 1)
    first_date = date(2024, 11, 1)
    second_date = date(2024, 12, 1)
    assert snapshots.build_snapshots(events_df, path, [empty_date, first_date]) == [
        empty_date,
        first_date,
    ]
    write_parquet(
        tmp_path / "as_of=2024-12-01/version=2/stopped.parquet", [], MATRIX_SCHEMA
    )
    assert snapshots.build_snapshots(
        events_df, path, [empty_date, first_date, second_date]
    ) == [second_date]
    assert (
        snapshots.build_snapshots(
            events_df, path, [empty_date, first_date, second_date]
        )
        == []
    )

    corrected_df = make_events_df(spark, [event("late")])
    assert snapshots.build_snapshots(
        corrected_df, path, [first_date], replace=True
    ) == [first_date]
    stored_df = snapshots.read_snapshots(spark, path).select("as_of", "user_id")
    assert collect_sorted_rows(stored_df) == [
        (first_date, "late"),
        (second_date, "early"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(path).select("as_of", "user_id")
    ) == collect_sorted_rows(stored_df)


def test_monthly_snapshots_handle_max_date(spark, tmp_path):
    events_df = make_events_df(
        spark, [event("early"), event("last", midnight_ms(date.max))]
    )
    snapshots.build_snapshots(
        events_df, str(tmp_path), snapshots.get_monthly_snapshot_dates(events_df)
    )
    stored_df = snapshots.read_snapshots(spark, str(tmp_path)).selectExpr(
        "string(as_of)", "user_id"
    )
    assert collect_sorted_rows(stored_df) == [
        ("+10000-01-01", "early"),
        ("+10000-01-01", "last"),
        ("2024-11-01", "early"),
    ]


def test_end_to_end_fits_on_train_split_and_resumes_after_failure(
    spark, tmp_path, sample_dir
):
    output_dir = str(tmp_path)
    with stop_at_call(end_to_end.ChurnModel, "fit"), pytest.raises(SimulatedJobFailure):
        end_to_end.run_end_to_end(
            spark, table_path(sample_dir, "listen_log"), output_dir
        )

    test_auc = end_to_end.run_end_to_end(
        spark, "the log is no longer needed", output_dir
    )

    predictions = (
        end_to_end.read_predictions(spark, output_dir).toPandas().set_index("user_id")
    )
    users = feature_matrix(inputs.events(spark, sample_dir)).toPandas()
    users["split"] = users.user_id.map(predictions.split)
    expected = logistic_scores(users[users.split == "train"], users).set_index(
        "user_id"
    )
    assert len(predictions) == len(users) > len(expected)
    scores = predictions.churn_probability.dropna()
    assert scores.to_dict() == pytest.approx(expected.score.to_dict(), abs=1e-5)
    assert predictions.prediction.dropna().to_dict() == (scores > 0.3).to_dict()
    test_split = expected[expected.split == "test"]
    assert test_auc == pytest.approx(pairwise_auc(test_split.churned, test_split.score))


def test_end_to_end_returns_null_scores_without_churners(spark, tmp_path):
    log_path = write_parquet(
        tmp_path / "log", [event(str(i), gender="F") for i in range(9)]
    )
    assert end_to_end.run_end_to_end(spark, log_path, f"{tmp_path}/out") is None
    predictions_df = end_to_end.read_predictions(spark, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(predictions_df.select("churn_probability", "prediction"))
        == [(None, None)] * 9
    )


def test_refresh_resumes_after_failure_and_is_idempotent(spark, tmp_path, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "json_lines")
    store = FeatureStore(spark, str(tmp_path), inputs.read_raw_log(spark, awkward_dir))
    with stop_at_call(KeyedTable, "upsert", number=2), pytest.raises(
        SimulatedJobFailure
    ):
        refresh_from_lines(store, lines_df.where("line_id < 10"))

    assert len(refresh_from_lines(store, lines_df)) >= 2
    assert_matches_sql(store.read(), features_sql.REFRESHED_MATRIX, awkward_dir)

    mtimes_before = get_file_mtimes(tmp_path)
    assert refresh_from_lines(store, lines_df) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_batch_writes_only_affected_users(spark, tmp_path):
    store = FeatureStore(
        spark, str(tmp_path), make_events_df(spark, [event("busy"), event("idle")])
    )
    for _ in range(2):
        store.add("monday", make_events_df(spark, [event("busy", 5), event("new")]))
    avg_songs_df = store.read().select("user_id", "avg_num_of_songs_per_session")
    assert collect_sorted_rows(avg_songs_df) == [
        ("busy", 2.0),
        ("idle", 1.0),
        ("new", 1.0),
    ]
    written_df = spark.read.parquet(f"{tmp_path}/features/batch=monday").select(
        "user_id"
    )
    assert collect_sorted_rows(written_df) == [("busy",), ("new",)]
    with pytest.raises(ValueError, match="base log"):
        FeatureStore(spark, str(tmp_path)).start()


def test_single_week_of_lines_is_applied_in_two_batches(spark, tmp_path):
    rows = [
        (i, datetime(2025, 1, 10, i), awkward.as_json(event(ts=i % 3)))
        for i in range(4)
    ]
    lines_df = create_report_df(
        spark, rows, "line_id bigint, received_at timestamp_ntz, body string"
    )
    store = FeatureStore(spark, str(tmp_path))
    assert len(refresh_from_lines(store, lines_df)) == 2
    assert store.read().first().avg_num_of_songs_per_session == 3


def test_batch_input_rows_do_not_grow_with_history_size(spark, tmp_path):
    def make_daily_events(day, n_events):
        return [
            event(
                str(i % 5),
                START_TS_MS + day * DAY_MS + i,
                session_id=day if i else None,
                level=str(day % 2),
            )
            for i in range(n_events)
        ]

    rows_read = []
    batch_df = make_events_df(
        spark, make_daily_events(1, 50) + make_daily_events(-1, 10)
    )
    for n_days in (3, 30):
        for day in range(n_days):
            write_parquet(
                tmp_path / f"log-{n_days}/{day}.parquet", make_daily_events(-day, 1000)
            )
        base_df = read_log(spark, f"{tmp_path}/log-{n_days}")
        store = FeatureStore(spark, f"{tmp_path}/store-{n_days}", base_df)
        store.start()
        rows_read.append(
            count_input_rows(
                spark, lambda: store.add("today", batch_df, skip_repeats=True)
            )
        )
    assert 1000 <= rows_read[0] and rows_read[1] <= 1.05 * rows_read[0]
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        feature_matrix(base_df.union(batch_df).distinct())
    )


def test_late_batch_does_not_shuffle_same_day_events_of_unaffected_users(
    spark, tmp_path
):
    existing = [
        event(str(i % 500), START_TS_MS + i, level=str(i % 3)) for i in range(5000)
    ]
    base_df = read_log(spark, write_parquet(tmp_path / "log", existing))
    batch_df = make_events_df(
        spark, [existing[507], event("7", START_TS_MS + 8, level="late")]
    )
    store = FeatureStore(spark, f"{tmp_path}/store", base_df)
    store.start()
    assert (
        count_shuffle_write_rows(
            spark, lambda: store.add("late", batch_df, skip_repeats=True)
        )
        < len(existing) / 10
    )
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        feature_matrix(base_df.union(batch_df).distinct())
    )


def test_cli_runs_jobs_in_sequence(
    spark, tmp_path, raw_file, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)
    log_path, quarantine_path, output_dir = (
        str(tmp_path / name) for name in ("log", "bad", "out")
    )
    with caplog.at_level(logging.INFO, "fadeout"):
        cli.main(["ingest", raw_file, log_path, quarantine_path])
        cli.main(["merge", raw_file, log_path, quarantine_path, "again"])
        cli.main(
            [
                "features",
                log_path,
                f"{output_dir}/train",
                f"{output_dir}/test",
                "--file-type",
                "parquet",
            ]
        )
        cli.main(
            ["snapshot", log_path, f"{output_dir}/snapshots", "--as-of", "2030-01-01"]
        )
        cli.main(["stream", "visits", log_path, f"{output_dir}/visits"])

    assert read_log(spark, log_path).count() == len(awkward.log())
    features_df = spark.read.parquet(f"{output_dir}/train", f"{output_dir}/test")
    snapshot_df = snapshots.read_snapshots(spark, f"{output_dir}/snapshots").drop(
        "as_of"
    )
    assert_matches_sql(features_df, features_sql.FEATURE_MATRIX, awkward_dir)
    assert_matches_sql(snapshot_df, features_sql.FEATURE_MATRIX, awkward_dir)
    assert_matches_sql(
        Visits(spark, f"{output_dir}/visits").read(), streams_sql.VISITS, awkward_dir
    )
    assert "lines per outcome" in caplog.text and "n_churners" in caplog.text
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(["ingest", raw_file, log_path, quarantine_path])
