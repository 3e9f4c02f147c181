"""Expected calls per town and hour, from the calls of earlier months."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Calls that a town must have had in an hour of the week before they count as much as the common daily and weekly course.
COMMON_CALLS = 20.0


def demand_forecast(calls: DataFrame, towns: DataFrame, learn_from: date, first_day: date, end: date, common: float = COMMON_CALLS) -> DataFrame:
    """(town_id, hour_start, expected_calls, plain_calls) for each town and hour from `first_day` to before `end`.

    Only `calls` (town, ts_call) from `learn_from` to before `first_day` count.
    plain_calls is the town's mean for that hour of the week. As most towns have
    few calls in any one hour, expected_calls starts from the town's total, spread
    like the calls of all towns over hours and weekdays. It moves towards the
    town's own mean as its calls in that hour of the week get more.
    """
    days = Counter((learn_from + timedelta(n)).weekday() for n in range((first_day - learn_from).days))
    slots = F.array(*[
        F.struct(F.lit(d).alias("weekday"), F.lit(h).alias("hour"), F.lit(float(n)).alias("hours")) for d, n in days.items() for h in range(24)
    ])
    learnt = calls.where((F.col("ts_call") >= F.lit(learn_from)) & (F.col("ts_call") < F.lit(first_day)))
    counts = learnt.groupBy(F.col("town").alias("name"), F.weekday("ts_call").alias("weekday"), F.hour("ts_call").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    week = towns.select("town_id", "name", F.inline(slots)).join(counts, ["name", "weekday", "hour"], "left").fillna(0, ["n"])

    # One row per town and hour of the week: these sums run over dimensions, not over calls.
    def over(column: str, *keys: str):
        return F.sum(column).over(Window.partitionBy(*keys))

    week = week.withColumns({"town_n": over("n", "town_id"), "town_hours": over("hours", "town_id")})
    week = week.withColumn("even", F.col("town_n") * F.col("hours") / F.col("town_hours"))
    course = F.lit(1.0)
    for key in ("hour", "weekday"):
        course *= (over("n", key) + common) / (over("even", key) + common)
    week = week.withColumn("usual", F.col("even") * course)
    week = week.select(
        "town_id", "weekday", "hour", (F.col("n") / F.col("hours")).alias("plain_calls"),
        (F.col("usual") * (F.col("n") + common) / (F.col("usual") + common) / F.col("hours")).alias("expected_calls"),
    )
    hours = F.sequence(F.lit(first_day).cast("timestamp"), F.lit(end).cast("timestamp") - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    coming = towns.select("town_id", F.explode(hours).alias("hour_start"))
    coming = coming.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    return coming.join(week, ["town_id", "weekday", "hour"], "left").select(
        "town_id", "hour_start", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("expected_calls", "plain_calls")]
    )


def squared_errors(forecast: DataFrame, calls: DataFrame, towns: DataFrame) -> DataFrame:
    """One row: `expected` and `plain`, the sums of squared errors of a forecast against the `calls` that came."""
    came = calls.groupBy(F.col("town").alias("name"), F.date_trunc("hour", "ts_call").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    came = came.join(towns.select("town_id", "name"), "name").drop("name")
    both = forecast.join(came, ["town_id", "hour_start"], "left").fillna(0, ["n"])
    return both.agg(*[F.sum(F.pow(F.col(f"{c}_calls") - F.col("n"), 2)).alias(c) for c in ("expected", "plain")])
