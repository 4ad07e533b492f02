"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tidemark.session import checkpoint_dir, configure, run_folder


def test_folders_live_below_the_checkpoint_setting(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == base.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(base.rstrip("/") + "/job-") and a != b


def test_configure_sets_utc(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
