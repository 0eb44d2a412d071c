"""Tests for the command-line interface."""

import pytest

from dugout.cli import main
from dugout.jobs import JOBS
from tests.support import run_statement


def test_list_prints_all_job_names(capsys):
    assert main(["list"]) == 0
    listed_jobs = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_jobs >= JOBS.keys()


def test_run_saves_job_output(spark, odd_tables, tmp_path):
    assert (
        main(["run", "league_records", odd_tables, "--save", f"{tmp_path}/rows"]) == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/rows")
    assert saved_df.count() == len(run_statement(odd_tables, "league_records"))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "data"], "no job"),
        (["team_form", "data", "--out", "x"], "use --save"),
    ],
)
def test_run_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
