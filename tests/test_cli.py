"""The command-line runner lists the jobs and writes a job's result."""

import tempfile

from tillwise import jobs
from tillwise.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs.runnable())


def test_run_writes_the_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tillwise-cli-") + "/revenue_by_month"
    assert main(["revenue_by_month", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.revenue_by_month(spark, small_dir).count()
