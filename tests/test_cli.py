"""The command line writes a report folder."""

import os

from fareline import cli


def test_report_command_writes_csv(spark, tmp_path, sf_tiny):
    out = str(tmp_path / "peaks")
    cli.main(["report", "peak_passenger_hours", "--tables", sf_tiny, "--output", out])
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    lines = "".join(open(os.path.join(out, f)).read() for f in parts).splitlines()
    assert lines[0] == "Day_Of_Week,Highest_Peak,Second_Highest_Peak,Third_Highest_Peak"
    assert len([line for line in lines if not line.startswith("Day_Of_Week")]) == 7


def test_every_batch_job_is_listed():
    names = cli.batch_jobs()
    assert "max_tip_trips" in names and "zone_flow_pagerank" in names and "run_all_reports" in names
