"""The command-line runner lists the jobs and runs one into an output folder."""

from __future__ import annotations

from shiftlake.__main__ import main


def test_list_names_every_job_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in lines}
    assert {"shift_fact_etl", "maintenance_summary", "quarantine_invalid_rows"} <= names
    assert all(len(line.split()) > 1 for line in lines)


def test_run_writes_the_job_result(spark, data_dir, scratch):
    out = f"{scratch}/summary"
    assert main(["run", "maintenance_summary", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
    assert "unknown job" in capsys.readouterr().err
