"""The command-line runner lists reports and runs one into a folder."""

import os

from wardbook.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(available()) and "daily_census" in printed


def test_runs_a_report_to_csv(spark, sf001, tmp_path, capsys):
    assert main(["visit_counts", "--data", sf001, "--out", str(tmp_path / "vc"), "--format", "csv"]) == 0
    folder = capsys.readouterr().out.strip().splitlines()[-1]
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    assert spark.read.option("header", True).csv(folder).count() > 0
