"""Tests for the CLI, run against the shared test SparkSession."""

import logging

import pytest

from buspulse import cli
from buspulse.catalog import REPORTS, STREAM_JOBS
from buspulse.sources.outputs import SnapshotTable
from buspulse.streaming.health import WindowAlarmJob
from tests.awkward import write_table
from tests.records import make_telemetry_record


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    yield
    logging.getLogger("buspulse").setLevel(logging.NOTSET)


def build_path_args(input_path, workspace) -> list[str]:
    return [
        "--input",
        str(input_path),
        "--output",
        workspace.output.path,
        "--checkpoint",
        workspace.checkpoint.path,
    ]


def test_window_alarms_job_starts_at_latest_record_with_custom_threshold(
    tmp_path, workspace, caplog
):
    command = [
        "--echo",
        "stream",
        "window-alarms",
        *build_path_args(tmp_path / "topic_records.parquet", workspace),
    ]
    command += ["--start-at", "latest", "--tyre-limit", "3.0"]
    write_table(
        tmp_path,
        "topic_records",
        [make_telemetry_record(0, "BEFORE", tyre_pressure=3.0)],
        part="before",
    )
    cli.main(command)
    write_table(
        tmp_path,
        "topic_records",
        [make_telemetry_record(5, "AFTER", tyre_pressure=3.0)],
        part="after",
    )
    cli.main(command)

    results = WindowAlarmJob(workspace).result().collect()
    assert [(row.license_plate, row.alarm_tyre_press) for row in results] == [
        ("AFTER", True)
    ] * 12
    assert "AFTER" in caplog.text


def test_word_count_jobs_write_text_output(tables, tmp_path, workspace):
    (tmp_path / "poem.txt").write_text("stop go\nstop")
    cli.main(
        [
            "word-count",
            "--input",
            str(tmp_path / "poem.txt"),
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    lines = [
        line
        for part_file in (tmp_path / "counts").glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(lines) == ["go\t1", "stop\t2"]

    path_args = build_path_args(f"{tables}/word_draws.parquet", workspace)
    cli.main(
        [
            "stream",
            "word-totals",
            *path_args,
            "--dictionary",
            f"{tables}/word_list.parquet",
            "--batch-size",
            "2",
        ]
    )
    assert sorted(workspace.output.matches("totals/batch=*")) == [
        "totals/batch=0",
        "totals/batch=1",
    ]


def test_report_is_printed_or_saved(tables, workspace, capsys):
    cli.main(["report", "duplicate-plates", "--tables", tables])
    assert "conflicting" in capsys.readouterr().out
    cli.main(
        [
            "report",
            "contact-tel-update",
            "--tables",
            tables,
            "--output",
            workspace.output.path,
        ]
    )
    assert SnapshotTable(workspace.output / "result").read().count() > 0
    assert (workspace.output / "quarantine").exists()


@pytest.mark.parametrize(
    ("source", "more", "complaint"),
    [
        ("absent", [], "does not exist"),
        (".", [], "must not overlap"),
        (".", ["--tyre-limit", "4.5"], "strictly between"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(
    tmp_path, workspace, capsys, source, more, complaint
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "stream",
                "window-alarms",
                *build_path_args(tmp_path / source, workspace),
                *more,
            ]
        )
    assert complaint in capsys.readouterr().err
    assert not workspace.checkpoint.exists()


@pytest.mark.parametrize(
    ("command", "names"), [("stream", STREAM_JOBS), ("report", REPORTS)]
)
def test_help_lists_all_jobs_and_reports(capsys, command, names):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in names)
