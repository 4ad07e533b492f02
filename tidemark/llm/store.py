"""Cuts a plan by writing it to the cluster's shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder that every executor can read.

    The rows are computed once, survive the loss of executors, and later joins
    see their real size.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
