"""Tests for the command-line interface."""

import pytest

from ledgerwatch.cli import main
from ledgerwatch.jobs import JOBS
from tests.helpers import rows
from tests.tables import add_tables


def test_job_accepts_parameters_as_cli_options(spark, input_dir, output_dir):
    add_tables(input_dir, budget_report_rows=[{"data_hora_extracao": "7/1/2030"}])
    main(
        [
            "report_status",
            "--input-dir",
            input_dir,
            "--today",
            "2030-01-07",
            "--result",
            output_dir,
        ]
    )
    assert rows(spark.read.parquet(output_dir), "status") == [("fresh",)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_job_that_writes_output_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["daily_cycle", "--input-dir", "tables"])
    assert "--output-dir" in capsys.readouterr().err
