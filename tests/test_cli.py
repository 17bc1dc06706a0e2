"""The command line runs a named job and writes its result."""

import tempfile

from thermalytics.cli import run_job


def test_run_job_writes_result(spark, odd):
    out = tempfile.mkdtemp(prefix="cli-") + "/daily"
    run_job(spark, "history.daily_statistics", odd, out)
    assert spark.read.parquet(out).count() > 0
