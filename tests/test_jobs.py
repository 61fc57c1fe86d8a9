"""Tests for running jobs by name through the CLI."""

import json
from dataclasses import replace

import pytest

from pricewright import cli


def test_cli_trains_from_csv_without_symbol_column(spark, tmp_path, capsys):
    lines = [f"2025-01-01 00:{n:02}:00,1,2,0.5,{10 + n * 7 % 11},9" for n in range(60)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["open_time,open,high,low,close,volume", *lines])
    )
    path_args = ["--store", str(tmp_path / "store"), "--bars", str(tmp_path / "a.csv")]
    train_args = (
        "train --symbol A --trials 1 --n-estimators 2 3 --max-depth 2 2".split()
    )
    assert cli.main([*train_args, *path_args], spark) == 0
    assert "production_candidate" in capsys.readouterr().out


def test_cli_runs_query_by_name(snapshot, capsys):
    args = ["query", "quality_gate_report", "--data", str(snapshot.folder)]
    assert cli.main(args, snapshot.spark) == 0
    assert "not_empty" in capsys.readouterr().out


def test_cli_reports_usage_error_for_missing_path_arguments(spark, capsys):
    with pytest.raises(SystemExit):
        cli.main(["ingest", "ingest_bulletins", "--store", "anywhere"], spark)
    assert "ingest_bulletins needs --landing and --archive" in capsys.readouterr().err
