"""Observed dates and the date dimension built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import date_key, utc_date


def observed_dates(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per source and UTC calendar date, the number of rows with a timestamp that day.

    ``sources`` holds (source name, frame, timestamp column). NULL timestamps
    are left out. Each source is aggregated on its own before the union, so
    only one row per source and date crosses the shuffle.
    """
    parts = [
        df.where(F.col(ts).isNotNull())
        .groupBy(utc_date(ts).alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("source"), "date", "rows")
        for name, df, ts in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def build_date_dimension(dates: DataFrame, date_column: str = "date") -> DataFrame:
    """One row per distinct non-NULL date with its key and calendar attributes.

    day_of_week counts 1 for Sunday to 7 for Saturday; is_weekend is true for
    Saturday and Sunday.
    """
    d = F.col("date")
    distinct = dates.select(F.col(date_column).alias("date")).where(d.isNotNull()).distinct()
    return distinct.select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
