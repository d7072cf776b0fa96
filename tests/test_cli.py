import tempfile

from dropledger.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert "order_rollup" in jobs and "dashboard_overview" in jobs and "table_listing" in jobs


def test_a_job_writes_its_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/facets"
    assert main(["facets", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert set(written.columns) == {"kind", "value", "sort_order"} and written.count() > 0


def test_unknown_job_is_refused():
    import pytest

    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])
