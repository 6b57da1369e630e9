"""The command-line runner lists every job and runs one."""

from mobilytics import jobs
from mobilytics.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "subscriber_enrichment" in names and "drops" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    out = f"{scratch}/cli/top_spenders"
    main(["top_spenders", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).columns == ["month", "rank", "sub_id", "spend"]
