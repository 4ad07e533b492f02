"""The command-line entry runs a report and the whole refresh."""

from __future__ import annotations

from tidemark.__main__ import main
from tidemark.session import run_folder


def test_report_writes_its_output(spark, small_dir):
    out = run_folder(spark, "test-cli-report")
    assert main(["report", "fact_sales_rows", "--sources", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).first()["fact_sales_rows"] > 0


def test_refresh_builds_and_publishes(spark, small_dir, capsys):
    lake = run_folder(spark, "test-cli-lake")
    assert main(["refresh", "--sources", small_dir, "--lake", lake, "--database", "cli_gold"]) == 0
    assert "total_revenue" in capsys.readouterr().out
    assert spark.catalog.tableExists("cli_gold.fact_sales")
