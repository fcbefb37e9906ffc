"""End-to-end tests for the CLI, from setup to purge."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake import cli
from farelake.functions.instants import utc_datetime
from farelake.jobs import discover_jobs, discover_streaming_jobs
from farelake.sources.datasets import dataset_glob
from tests.support import append_input_file, message


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_run_and_maintenance_commands(run, tmp_path):
    lake_args = ("--root", tmp_path / "lake", "--suffix", "_cli")
    source_args = ("--option", f"path={tmp_path}/trip_messages.parquet")
    append_input_file(
        tmp_path,
        "trip_messages",
        [message({"vendorID": "acme", "totalAmount": 12.5})] * 2,
    )
    assert "streaming_gold_cli.Taxi" in run("setup", *lake_args)
    run("run", *lake_args, *source_args)
    assert "25.0" in run("show", "gold", *lake_args)
    assert "silver" in run("show", "progress", *lake_args)
    assert run("show", "reconciliation", *lake_args).count("25.0") == 2
    run("restate", *lake_args)
    assert "12.5" in run("show", "gold", *lake_args)
    assert run("recover", *lake_args) == "silver: caught up\ngold: caught up\n"
    for layer in ("bronze", "silver"):
        run("expire", layer, *lake_args, "--before", "2000-01-01")
        assert "acme" in run("show", layer, *lake_args)
        run("expire", layer, *lake_args, "--before", "9999-01-01")
        assert "acme" not in run("show", layer, *lake_args)
    run("widen", *lake_args)
    assert "tipAmount" in run("show", "bronze", *lake_args)
    run("purge", *lake_args)
    assert "acme" not in run("show", "gold", *lake_args)
    run("reset", *lake_args)
    run("run", *lake_args, *source_args)
    assert "25.0" in run("show", "gold", *lake_args)


def test_gold_includes_valid_messages_and_merged_trips(run, tmp_path):
    lake_args = ("--root", tmp_path / "lake", "--suffix", "_screened")
    append_input_file(
        tmp_path, "trip_messages", [message({"vendorID": "acme"}), message("[]")]
    )
    append_input_file(tmp_path, "trip_archive", [{"trip_id": 1, "vendorid": "bygone"}])
    run("merge", tmp_path / "trip_archive.parquet", *lake_args)
    run(
        "run",
        *lake_args,
        "--quarantine",
        "--option",
        f"path={tmp_path}/trip_messages.parquet",
    )
    assert "not_object" in run("show", "quarantine", *lake_args)
    vendors = re.findall(r"^\|(\w+)", run("show", "gold", *lake_args), re.MULTILINE)
    assert sorted(vendors) == ["acme", "bygone", "vendor_Id"]


@pytest.mark.parametrize("name", discover_streaming_jobs())
def test_streaming_job_runs_on_source_and_pipeline_silver_table(
    run, folders, tmp_path_factory, name
):
    lake_args = ("--root", tmp_path_factory.getbasetemp() / "live", "--suffix", "_live")
    source_args = (
        "--option",
        f"path={dataset_glob(folders['small'], 'trip_messages')}",
    )
    if name in ("hourly_totals", "amount_quantiles", "fare_scores"):
        run("run", *lake_args, *source_args)
    zones_path = f"{folders['small']}/taxi_zones.parquet"
    output = run(
        "live", name, *lake_args, *source_args, "--zones", zones_path, "--rows", 1
    )
    assert "only showing top 1 row" in output


def test_preview_backfill_compact_and_erase_commands(run, tmp_path):
    lake_args = ("--root", tmp_path / "lake", "--suffix", "_upkeep")
    source_args = ("--option", f"path={tmp_path}/trip_messages.parquet")
    trips = [
        {"vendorID": name, "totalAmount": 12.5} for name in ("acme", "acme", "other")
    ]
    append_input_file(tmp_path, "trip_messages", map(message, trips))
    assert "25.0" in run(
        "preview", *source_args, "--stage", "gold", "--column", "body=body"
    )
    assert run("preview", *source_args, "--rows", 1).count("acme") == 4
    assert not (tmp_path / "lake").exists()
    run("backfill", *lake_args, *source_args)
    run("run", *lake_args, *source_args)
    run("compact", *lake_args)
    assert "|acme     |2 " in run("live", "amount_quantiles", *lake_args)
    run("restate", *lake_args)
    with pytest.raises(SystemExit, match="would count them again"):
        run("live", "amount_quantiles", *lake_args)
    assert "|acme     |1 " in run("live", "amount_quantiles", *lake_args, "--rebuild")
    run("erase", "acme", *lake_args)
    assert re.findall("acme|other", run("show", "gold", *lake_args)) == ["other"]


def test_job_is_listed_and_writes_output(run, folders, tmp_path):
    assert "profile_bronze_columns: Profile every bronze column" in run("jobs")
    run(
        "job",
        "profile_bronze_columns",
        "--data",
        folders["small"],
        "--output",
        tmp_path / "out",
    )
    assert len(pq.read_table(tmp_path / "out")) == 7
    with pytest.raises(SystemExit, match="no job"):
        run("job", "unheard_of", "--data", folders["small"])


def test_job_accepts_parameters(run, folders, tmp_path):
    job_args = ("job", "forecast_borough_demand", "--data", folders["small"], "--param")
    run(
        *job_args,
        "week_start=2024-01-08",
        "--param",
        "weeks=4",
        "--output",
        tmp_path / "out",
    )
    assert min(
        pq.read_table(tmp_path / "out")["hour_start"].to_pylist()
    ) == utc_datetime(2024, 1, 8)
    with pytest.raises(SystemExit, match="no parameter"):
        run(*job_args, "spark=1")


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    jobs = {
        name
        for name, job in discover_jobs().items()
        if "examples" not in job.__module__
    }
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == jobs
