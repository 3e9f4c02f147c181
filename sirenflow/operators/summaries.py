"""Answers about any period from small stored summaries: response times per town and day, ambulances in use per month.

Sketches merge, so a period is answered from the summaries of its days, and a
new day adds rows without a look at the others. A day that is added again
replaces its earlier summaries.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.session import use_utc

# Size of a sketch: ranks are then off by about 0.3 % of the incidents; days with fewer incidents than this are kept exactly.
SKETCH_SIZE = 1000
# Units that a month's sketch keeps exactly, as a power of 2; beyond, counts are off by about 1 % of both months' units.
UNIT_SKETCH_BITS = 14
UNITS = ("week", "month", "quarter", "year")
_STORED = "town string, day date, incidents long, response binary, added_ns long"


def summarise_days(silver: DataFrame) -> DataFrame:
    """(town, day, incidents, response): how many incidents a town had on a day, and a sketch of their minutes to scene."""
    return silver.where("town is not null").groupBy("town", F.to_date("ts_call").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"), F.kll_sketch_agg_double("minutes_to_scene", F.lit(SKETCH_SIZE)).alias("response")
    )


def add_days(silver: DataFrame, folder: str) -> None:
    """Summarise all incidents of some days and add them to those stored in `folder`."""
    # One short row for each town and day: few files do.
    summarise_days(silver).withColumn("added_ns", F.lit(time.time_ns())).coalesce(8).write.mode("append").parquet(folder)


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries, each day as it was last added."""
    use_utc(spark)
    stored = spark.read.schema(_STORED).parquet(folder)
    last = stored.groupBy("day").agg(F.max("added_ns").alias("added_ns"))
    return stored.join(last, ["day", "added_ns"], "left_semi").drop("added_ns")


def _answers() -> list[Column]:
    merged = F.kll_merge_agg_double("response", F.lit(SKETCH_SIZE))
    quantiles = [F.kll_sketch_get_quantile_double(merged, F.lit(q)).alias(n) for n, q in (("median_response_min", 0.5), ("p90_response_min", 0.9))]
    return [F.sum("incidents").alias("incidents"), *quantiles]


def response_between(days: DataFrame, first_day, last_day) -> DataFrame:
    """(town, incidents, median_response_min, p90_response_min) from `first_day` to `last_day`, both included."""
    return days.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("town").agg(*_answers())


def response_by_period(days: DataFrame, units: tuple[str, ...] = UNITS) -> DataFrame:
    """The same for every calendar week, month, quarter and year with an incident: (town, unit, period_start, ...)."""
    periods = F.array(*[F.struct(F.lit(u).alias("unit"), F.to_date(F.date_trunc(u, "day")).alias("period_start")) for u in units])
    return days.select("town", F.inline(periods), "incidents", "response").groupBy("town", "unit", "period_start").agg(*_answers())


def summarise_months(fact: DataFrame) -> DataFrame:
    """(call_month, units): a sketch of the distinct ambulances that each month's incidents name."""
    return fact.where("ambulance_id is not null").groupBy("call_month").agg(
        F.theta_sketch_agg("ambulance_id", F.lit(UNIT_SKETCH_BITS)).alias("units")
    )


def fleet_turnover(months: DataFrame) -> DataFrame:
    """For any two months: about how many ambulances were active in both, in the first alone, and in the second alone."""
    first = months.select(F.col("call_month").alias("first_month"), F.col("units").alias("a"))
    second = months.select(F.col("call_month").alias("second_month"), F.col("units").alias("b"))

    def units(sketch: Column, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long").alias(name)

    # One row per month on either side; the pairs are the result.
    return first.join(second, F.col("first_month") < F.col("second_month")).select(
        "first_month",
        "second_month",
        units(F.theta_intersection("a", "b"), "both_approx"),
        units(F.theta_difference("a", "b"), "only_first_approx"),
        units(F.theta_difference("b", "a"), "only_second_approx"),
    )
