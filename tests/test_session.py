import os

from dropledger.session import new_run_folder, work_root


def test_work_folder_comes_from_the_session(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert work_root(spark) == root


def test_each_run_gets_a_fresh_folder(spark):
    a = new_run_folder(spark, "job")
    b = new_run_folder(spark, "job")
    assert a != b
    for folder in (a, b):
        local = folder.removeprefix("file:")
        if "://" not in local:
            assert os.path.isdir(local)
