"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from shoplens.__main__ import jobs, main


def test_every_plan_job_is_listed():
    names = set(jobs())
    for expected in ("monthly_growth", "customer_360", "quality_report", "marketing_sheet_ingest",
                     "fx_rate_ingest", "daily_mart_refresh", "order_facts_incremental", "churn_model",
                     "grid_to_records", "spend_coerce"):
        assert expected in names


def test_run_writes_the_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "growth")
    main(["run", "monthly_growth", "--tables", sf_small, "--output", out])
    assert spark.read.parquet(out).count() > 0
