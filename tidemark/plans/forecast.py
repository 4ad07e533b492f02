"""Daily demand per product category: a forecast for four weeks, and how it did over the last four.

Only the last sixteen weeks matter, so each category is one row with one number
per day, days without sales included, whatever the size of the fact.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 28
SPAN = 4 * HORIZON
# Weekday means count as much as this many weeks of the plain mean.
PLAIN_WEEKS = 8
# Variants of the model: with and without weekdays, and shares of the recent trend carried on.
VARIANTS = tuple(product((False, True), (0.0, 0.5)))


def _total(units: Column, start: int, days: int) -> Column:
    return F.aggregate(F.slice(units, start + 1, days), F.lit(0.0), lambda total, day: total + day)


def forecast(units: Column, known: int, weekdays: bool, trend: float) -> Column:
    """Units of the ``HORIZON`` days after the first ``known`` days, from the last eight known weeks.

    The mean of the last four weeks is the level; ``trend`` is the share of its
    rise since the four weeks before that is carried on, and ``weekdays`` scales
    by the weekday's share in all eight weeks.
    """
    level = _total(units, known - HORIZON, HORIZON) / HORIZON
    before = _total(units, known - 2 * HORIZON, HORIZON) / HORIZON
    mean = (level + before) / 2
    rise = (level - before) / HORIZON * trend

    def day(ahead: Column) -> Column:
        plain = F.greatest(level + rise * (ahead + (HORIZON + 1) / 2), F.lit(0.0))
        if not weekdays:
            return plain
        same = F.aggregate(F.sequence(F.lit(1), F.lit(8)), F.lit(0.0),
                           lambda total, week: total + F.get(units, F.lit(known) + ahead % 7 - week * 7))
        return plain * F.when(mean > 0, (same / mean + PLAIN_WEEKS) / (8 + PLAIN_WEEKS)).otherwise(1.0)

    return F.transform(F.sequence(F.lit(0), F.lit(HORIZON - 1)), day)


def _best_variant(daily: DataFrame, known: int) -> tuple[bool, float]:
    """The variant with the least squared error over the last ``HORIZON`` of the ``known`` days, forecast from those before."""
    units = F.col("units")
    actual = F.slice(units, known - HORIZON + 1, HORIZON)

    def error(variant: tuple[bool, float]) -> Column:
        apart = F.zip_with(forecast(units, known - HORIZON, *variant), actual, lambda a, b: (a - b) * (a - b))
        return F.sum(F.aggregate(apart, F.lit(0.0), lambda total, e: total + e))

    errors = daily.agg(*[error(v).alias(f"e{k}") for k, v in enumerate(VARIANTS)]).first()
    return VARIANTS[min(range(len(VARIANTS)), key=lambda k: errors[k])]


def daily_units(fact_sales: DataFrame, dim_product: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """(category, units) with the units of each of the ``SPAN`` days up to the latest order date, and that date."""
    sold = (fact_sales.where("order_ts IS NOT NULL").groupBy("product_id", F.to_date("order_ts").alias("date"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    last = sold.agg(F.max("date")).first()[0]
    if last is None:
        return sold.select(F.lit(None).cast("string").alias("category"), F.array(F.lit(0)).alias("units")).limit(0), None
    first = F.lit(last - dt.timedelta(days=SPAN - 1))
    per_day = (sold.join(dim_product.select("product_id", F.upper("category").alias("category")), "product_id", "left")
               .groupBy("category", F.greatest("date", F.date_sub(first, 1)).alias("date")).agg(F.sum("units").alias("units")))
    by_date = per_day.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("date", "units"))).alias("by_date"))
    days = F.sequence(first, F.lit(last))
    return by_date.select("category", F.transform(days, lambda d: F.coalesce(F.try_element_at("by_date", d), F.lit(0))).alias("units")), last


def category_demand_forecast(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Actual and forecast units per category and day, from four weeks before to four weeks after the latest order date.

    The forecast of past days uses only what was sold before them. Which
    variant of the model is used is decided by how each did over the four
    weeks before the forecast starts. A category without recent sales is forecast as 0.
    """
    daily, last = daily_units(fact_sales, dim_product)
    if last is None:
        return daily.select("category", F.lit(None).cast("date").alias("date"), F.lit(0).cast("long").alias("actual_units"), F.lit(0.0).alias("forecast_units"))
    daily = daily.persist()
    units = F.col("units")
    both = F.concat(*[forecast(units, known, *_best_variant(daily, known)) for known in (SPAN - HORIZON, SPAN)])
    days = daily.select("category", "units", F.posexplode(both).alias("ahead", "forecast_units"))
    return days.select("category", F.date_add(F.lit(last - dt.timedelta(days=HORIZON - 1)), F.col("ahead")).alias("date"),
                       F.get("units", F.col("ahead") + SPAN - HORIZON).cast("long").alias("actual_units"), "forecast_units")
