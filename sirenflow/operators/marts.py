"""Gold marts over the incident fact table, and the alerts built on them.

Every mart is one aggregation of the fact table. Exact quantiles use Spark's
`percentile`, whose partial buffers hold value -> count maps: minutes are
two-decimal values, so a buffer is bounded by the number of distinct minutes,
not by the rows of a busy town. One `percentile(x, array(0.5, 0.9))` call
serves both the median and the 90th percentile from one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions.numeric import round1, share_pct
from sirenflow.schema import (
    ALERT_MEDIAN_MIN,
    ALERT_PCT_OVER,
    CRITICAL,
    GOLDEN_HOUR_MIN,
    MIN_TOWN_INCIDENTS,
    SLOW_RESPONSE_MIN,
)


def median_and_p90(col: str) -> Column:
    """Aggregate: array(median, p90) of `col`, interpolating linearly between closest ranks."""
    return F.percentile(F.col(col), F.array(F.lit(0.5), F.lit(0.9)))


def response_by_town(fact: DataFrame) -> DataFrame:
    """Volume and response time per town and month, months in order, slowest town first."""
    return (
        fact.groupBy("town", "call_month")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            median_and_p90("minutes_to_scene").alias("q"),
            F.avg("minutes_to_scene").alias("avg"),
        )
        .select(
            "town",
            "call_month",
            "incidents",
            round1(F.col("q")[0]).alias("median_response_min"),
            round1(F.col("q")[1]).alias("p90_response_min"),
            round1("avg").alias("avg_response_min"),
        )
        .orderBy("call_month", F.desc("median_response_min"), "town")
    )


def response_by_town_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """`response_by_town` with approximate median and p90 for very long histories.

    `percentile_approx` keeps a fixed-size sketch per group, so memory does not
    grow with the distinct values; the quantiles are unrounded sketch values.
    """
    return (
        fact.groupBy("town", "call_month")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.percentile_approx("minutes_to_scene", [0.5, 0.9], accuracy).alias("q"),
            F.avg("minutes_to_scene").alias("avg"),
        )
        .select(
            "town",
            "call_month",
            "incidents",
            F.col("q")[0].alias("median_response_min"),
            F.col("q")[1].alias("p90_response_min"),
            round1("avg").alias("avg_response_min"),
        )
    )


def _golden_hour_aggs(severity_value: str = CRITICAL, limit_min: float = GOLDEN_HOUR_MIN) -> list[Column]:
    critical = F.col("severity") == F.lit(severity_value)
    in_hour = critical & (F.col("total_minutes") <= F.lit(limit_min))
    n = F.count_if(critical)
    return [
        n.alias("critical_incidents"),
        round1(share_pct(F.count_if(in_hour), n)).alias("golden_hour_pct"),
        round1(F.percentile(F.when(critical, F.col("total_minutes")), F.lit(0.5))).alias(
            "median_critical_total_min"
        ),
    ]


def golden_hour(fact: DataFrame) -> DataFrame:
    """Per month: critical cases, share at hospital within the golden hour, their median total time.

    The severity filter sits inside each aggregate, so a month without a
    critical case still appears, as (0, null, null).
    """
    return fact.groupBy("call_month").agg(*_golden_hour_aggs()).orderBy("call_month")


def golden_hour_by_town(fact: DataFrame) -> DataFrame:
    """Golden-hour performance per town; towns without critical cases show (0, null, null)."""
    return fact.groupBy("town").agg(*_golden_hour_aggs())


def station_hourly(fact: DataFrame) -> DataFrame:
    """Dispatch load and mean speeds per station and hour of call."""
    return (
        fact.groupBy("station", "call_hour")
        .agg(
            F.count(F.lit(1)).alias("dispatches"),
            round1(F.avg("minutes_to_scene")).alias("avg_response_min"),
            round1(F.avg("total_minutes")).alias("avg_total_min"),
        )
        .orderBy("station", "call_hour")
    )


def town_stats(fact: DataFrame, slow_min: float = SLOW_RESPONSE_MIN) -> DataFrame:
    """All-time response statistics per town with the share strictly over `slow_min` minutes."""
    return fact.groupBy("town").agg(
        F.count(F.lit(1)).alias("incidents"),
        median_and_p90("minutes_to_scene").alias("q"),
        F.count_if(F.col("minutes_to_scene") > F.lit(slow_min)).alias("over"),
    ).select(
        "town",
        "incidents",
        round1(F.col("q")[0]).alias("median_response_min"),
        round1(F.col("q")[1]).alias("p90_response_min"),
        round1(share_pct(F.col("over"), F.col("incidents"))).alias("pct_over_15min"),
    )


def coverage_gaps(stats: DataFrame, min_incidents: int = MIN_TOWN_INCIDENTS) -> DataFrame:
    """Towns with enough incidents ranked by rounded median, worst first; ties share a rank.

    The rank window has no partition key, but it runs after aggregation, over
    one row per town.
    """
    supported = stats.where(F.col("incidents") >= min_incidents)
    worst = Window.orderBy(F.desc("median_response_min"))
    return supported.withColumn("worst_rank", F.rank().over(worst).cast("bigint")).orderBy(
        "worst_rank", "town"
    )


def spike_alerts(
    stats: DataFrame,
    min_incidents: int = MIN_TOWN_INCIDENTS,
    median_over: float = ALERT_MEDIAN_MIN,
    pct_over: float = ALERT_PCT_OVER,
) -> DataFrame:
    """Towns with enough incidents and a slow median or a large share of slow responses."""
    alert = (F.col("median_response_min") > median_over) | (F.col("pct_over_15min") > pct_over)
    return (
        stats.where((F.col("incidents") >= min_incidents) & alert)
        .select("town", "median_response_min", "pct_over_15min")
        .orderBy(F.desc("median_response_min"), "town")
    )


def alert_lines(alerts: DataFrame) -> DataFrame:
    """One formatted digest line per alert, with its sort key (worst median, then town)."""
    return alerts.select(
        F.col("median_response_min").alias("m"),
        F.coalesce(F.col("town"), F.lit("")).alias("t"),
        F.format_string(
            "- %s: median %.1f min, %.1f%% over 15 min",
            F.coalesce(F.col("town"), F.lit("")),
            F.col("median_response_min"),
            F.col("pct_over_15min"),
        ).alias("line"),
    )


# Strength from which a change of level is more than chance, in 95 of 100 cases.
SURE_SHIFT = 1.36


def response_shifts(silver: DataFrame, sure: float = SURE_SHIFT) -> DataFrame:
    """Per town, the day on which its response time changed level the most, and how strong the change is.

    The sum of minutes up to a day is furthest from what the overall mean would
    give where the level changes. Sums are kept per town and day, in whole
    hundredths of a minute, so that they are exact and the running sums short.
    """
    cents = F.round(F.col("minutes_to_scene") * 100).cast("long")
    days = silver.where("town is not null").groupBy("town", F.to_date("ts_call").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents).alias("sum"), F.sum((cents * cents).cast("decimal(38,0)")).alias("squares")
    )
    town = Window.partitionBy("town")
    until = town.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = days.select(
        "town",
        F.lead("day").over(town.orderBy("day")).alias("shift_day"),
        *[F.sum(c).over(until).alias(f"{c}_before") for c in ("n", "sum")],
        *[F.sum(c).over(town).alias(c) for c in ("n", "sum", "squares")],
    ).where("shift_day is not null")
    apart = F.abs(F.col("sum_before") - F.col("n_before") * F.col("sum") / F.col("n")) / 100
    # The first day of those with the largest score.
    split = summed.withColumn("score", apart).groupBy("town").agg(
        F.min(F.struct((-F.round("score", 6)).alias("order"), "shift_day", "score", "n_before", "sum_before", "n", "sum", "squares")).alias("s")
    ).select("town", "s.*").where("order < 0")
    variance = (F.col("squares").cast("double") - F.col("sum") / F.col("n") * F.col("sum")) / F.col("n") / 10_000
    strength = F.col("score") / F.sqrt(variance * F.col("n"))
    return split.select(
        "town",
        "shift_day",
        F.col("n_before").alias("incidents_before"),
        (F.col("n") - F.col("n_before")).alias("incidents_after"),
        (F.col("sum_before") / F.col("n_before") / 100).alias("mean_before"),
        ((F.col("sum") - F.col("sum_before")) / (F.col("n") - F.col("n_before")) / 100).alias("mean_after"),
        strength.alias("strength"),
        (strength > sure).alias("is_shift"),
    )


def alert_digest(alerts: DataFrame, header: str = "Response-time alerts") -> DataFrame:
    """Fold alerts into one message, a line per town, worst median first; no row without alerts.

    Alerts are at most one per town, so the folded list is bounded by the towns.
    """
    lines = alert_lines(alerts)
    entry = F.struct(F.negative(F.col("m")).alias("k"), F.col("t"), F.col("line"))
    folded = lines.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["line"]).alias("alert_lines"),
    )
    return (
        folded.where(F.col("alert_count") > 0)
        .withColumn(
            "message",
            F.concat_ws(
                "\n",
                F.format_string(f"{header}: %d town(s) need attention", F.col("alert_count")),
                F.array_join("alert_lines", "\n"),
            ),
        )
        .select("alert_count", "alert_lines", "message")
    )


def worst_town_each_month(by_town_month: DataFrame, min_incidents: int = MIN_TOWN_INCIDENTS) -> DataFrame:
    """For each month, the town(s) with the worst rounded median among supported towns."""
    kept = by_town_month.where((F.col("incidents") >= min_incidents) & F.col("town").isNotNull())
    worst = kept.groupBy("call_month").agg(F.max("median_response_min").alias("_worst"))
    return (
        kept.join(worst, "call_month")
        .where(F.col("median_response_min") == F.col("_worst"))
        .select("call_month", "town", "incidents", "median_response_min")
    )


# Incidents that a published group needs, so that it points to no one.
SMALLEST_GROUP = 5


def open_data_release(fact: DataFrame, towns: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Response statistics without small groups: (level, place, incident_type, severity, call_month, incidents, avg_response_min).

    Incidents are grouped by town, type, severity and month. Groups below
    `smallest` are grouped again by district, and those still below it are
    withheld, as are incidents of unknown towns. Minutes are summed in whole
    hundredths, so that districts add up exactly what their towns left.
    """
    keys = ["incident_type", "severity", "call_month"]
    districts = towns.groupBy(F.col("name").alias("town")).agg(F.min("district").alias("district"))
    by_town = fact.groupBy("town", *keys).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(F.round(F.col("minutes_to_scene") * 100).cast("long")).alias("hundredths")
    ).join(districts, "town")
    large = F.col("incidents") >= smallest
    by_district = by_town.where(~large).groupBy("district", *keys).agg(F.sum("incidents").alias("incidents"), F.sum("hundredths").alias("hundredths"))

    def published(groups: DataFrame, level: str) -> DataFrame:
        mean = round1(F.col("hundredths") / F.col("incidents") / 100)
        return groups.where(large).select(F.lit(level).alias("level"), F.col(level).alias("place"), *keys, "incidents", mean.alias("avg_response_min"))

    return published(by_town, "town").union(published(by_district, "district"))


def response_map(towns: DataFrame, stats: DataFrame) -> DataFrame:
    """Town statistics placed on town coordinates; towns without incidents get 0 and nulls.

    The town table is a small dimension; the join keys on the exact town name,
    so misspelt variants in the statistics fall away.
    """
    s = stats.where(F.col("town").isNotNull()).select(
        F.col("town").alias("name"), "incidents", "median_response_min", "pct_over_15min"
    )
    return towns.join(s, "name", "left").select(
        "town_id",
        F.col("name").alias("town"),
        "lat",
        "lon",
        F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
        "median_response_min",
        "pct_over_15min",
    )


def weather_impact(fact: DataFrame) -> DataFrame:
    """Per town, the median response on rainy calls next to dry ones (null rain is dry)."""
    rainy = F.coalesce(F.col("is_raining"), F.lit(False))
    mts = F.col("minutes_to_scene")
    return (
        fact.where(F.col("town").isNotNull())
        .groupBy("town")
        .agg(
            F.count_if(rainy).alias("rainy_incidents"),
            round1(F.percentile(F.when(rainy, mts), F.lit(0.5))).alias("rainy_median_min"),
            F.count_if(~rainy).alias("dry_incidents"),
            round1(F.percentile(F.when(~rainy, mts), F.lit(0.5))).alias("dry_median_min"),
        )
    )


def active_units_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ambulances dispatched per month (HyperLogLog++ sketch)."""
    return fact.groupBy("call_month").agg(
        F.approx_count_distinct("ambulance_id", rsd).alias("units_approx")
    )


def daily_and_norm_medians(silver: DataFrame, norm_days: int = 30) -> DataFrame:
    """Each town's daily median response next to the median of its previous `norm_days` days, neither rounded.

    A median over a trailing range is not decomposable, so each incident's
    minutes are first folded into a (town, day, minutes) -> count table, which
    is bounded by the distinct two-decimal minutes per town and day. Only that
    table is fanned out to the `norm_days` days it counts for, and exact
    weighted medians are taken per (town, target day). No town's history is
    gathered into one task.
    """
    per_day = (
        silver.where(F.col("town").isNotNull())
        .select("town", F.to_date("ts_call").alias("day"), "minutes_to_scene")
    )
    freq = per_day.groupBy("town", "day", "minutes_to_scene").agg(F.count(F.lit(1)).alias("freq"))
    daily = freq.groupBy("town", "day").agg(
        F.sum("freq").alias("day_incidents"),
        F.percentile("minutes_to_scene", F.lit(0.5), F.col("freq")).alias("day_median"),
    )
    fanned = freq.withColumn(
        "target", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", norm_days)))
    )
    norms = fanned.groupBy("town", F.col("target").alias("day")).agg(
        F.sum("freq").alias("norm_incidents"),
        F.percentile("minutes_to_scene", F.lit(0.5), F.col("freq")).alias("norm_median"),
    )
    return daily.join(norms, ["town", "day"], "left").select(
        "town",
        "day",
        F.col("day_incidents").cast("bigint").alias("day_incidents"),
        "day_median",
        F.coalesce(F.col("norm_incidents"), F.lit(0)).cast("bigint").alias("norm_incidents"),
        "norm_median",
    )


def town_daily_vs_norm(silver: DataFrame, norm_days: int = 30) -> DataFrame:
    """Each town's daily median response next to its trailing norm, both to one decimal."""
    return daily_and_norm_medians(silver, norm_days).select(
        "town", "day", "day_incidents", round1("day_median").alias("day_median_min"),
        "norm_incidents", round1("norm_median").alias("norm_median_min"),
    )


def norm_spike_alerts(
    daily: DataFrame, ratio: float = 1.5, min_day: int = 3, min_norm: int = 10
) -> DataFrame:
    """Town-days whose median response exceeds `ratio` times the town's trailing norm.

    Reads `daily_and_norm_medians` rows, so that rounding decides no alert; a day
    needs `min_day` incidents and its norm `min_norm`, so one slow call or a thin
    history does not alert.
    """
    slow = F.round("day_median", 6) > F.round(F.col("norm_median") * F.lit(ratio), 6)
    return daily.where((F.col("day_incidents") >= min_day) & (F.col("norm_incidents") >= min_norm) & slow).select(
        "town",
        "day",
        "day_incidents",
        round1("day_median").alias("day_median_min"),
        "norm_incidents",
        round1("norm_median").alias("norm_median_min"),
        F.round(F.round(F.col("day_median") / F.col("norm_median"), 6), 2).alias("ratio"),
    )


def town_hourly_norm_alerts(silver: DataFrame, weeks: int = 4, ratio: float = 1.5, min_norm: int = 5) -> DataFrame:
    """Each town's median response per day and call hour, next to the same weekday and hour of the `weeks` weeks before.

    An hour alerts when its median exceeds `ratio` times its norm, and the norm
    rests on `min_norm` incidents. Minutes are counted per distinct value first;
    only those counts are copied to the weeks that they are the norm of.
    """
    key = ["town", "day", "call_hour"]
    counts = (
        silver.where(F.col("town").isNotNull())
        .groupBy("town", F.to_date("ts_call").alias("day"), F.hour("ts_call").cast("bigint").alias("call_hour"), "minutes_to_scene")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    median = F.percentile("minutes_to_scene", F.lit(0.5), F.col("n"))
    today = counts.groupBy(*key).agg(F.sum("n").alias("incidents"), median.alias("_median"))
    later = F.explode(F.array(*[F.date_add("day", 7 * week) for week in range(1, weeks + 1)]))
    norm = counts.withColumn("day", later).groupBy(*key).agg(F.sum("n").alias("_norm_n"), median.alias("_norm"))
    slow = F.round("_median", 6) > F.round(F.col("_norm") * F.lit(ratio), 6)
    return today.join(norm, key, "left").select(
        *key,
        "incidents",
        round1("_median").alias("median_min"),
        F.coalesce("_norm_n", F.lit(0)).cast("bigint").alias("norm_incidents"),
        round1("_norm").alias("norm_median_min"),
        F.coalesce((F.col("_norm_n") >= min_norm) & slow, F.lit(False)).alias("alert"),
    )


def lake_health(silver: DataFrame) -> DataFrame:
    """Rows and latest call date of a stored silver table; 'error' when it is empty."""
    return silver.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("event_date").alias("latest_event_date"),
    ).withColumn("status", F.when(F.col("row_count") == 0, "error").otherwise("ok"))
