"""Dashboard metrics: slices of the fact table and the small aggregates drawn from them.

A slice is a filter on the fact table, applied before any aggregation so it
reaches the scan. Every metric here is an aggregate over a slice; none loads
the fact table into one process.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions.numeric import round1, round_whole, share_pct
from sirenflow.schema import CRITICAL, GOLDEN_HOUR_MIN, INCIDENT_TYPES, SEVERITIES
from sirenflow.operators.marts import median_and_p90

WEATHER_CHOICES = ("all", "dry", "rainy")


def slice_predicate(
    severities: Iterable[str] | None = None,
    types: Iterable[str] | None = None,
    weather: str = "all",
) -> Column:
    """Row filter of a dashboard slice. None means no restriction; an empty set selects nothing.

    'rainy' keeps rows raining, 'dry' keeps rows not raining or with no flag.
    """
    if weather not in WEATHER_CHOICES:
        raise ValueError(f"weather must be one of {WEATHER_CHOICES}")
    cond = F.lit(True)
    if severities is not None:
        sev = list(severities)
        cond = cond & (F.col("severity").isin(*sev) if sev else F.lit(False))
    if types is not None:
        typ = list(types)
        cond = cond & (F.col("incident_type").isin(*typ) if typ else F.lit(False))
    if weather == "rainy":
        cond = cond & F.coalesce(F.col("is_raining"), F.lit(False))
    elif weather == "dry":
        cond = cond & ~F.coalesce(F.col("is_raining"), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def slice_incidents(fact: DataFrame, severities=None, types=None, weather: str = "all") -> DataFrame:
    """Fact rows in the slice, unchanged."""
    return fact.where(slice_predicate(severities, types, weather))


def kpi_summary(
    fact: DataFrame, severities=None, types=None, weather: str = "all", p90: str = "interpolated"
) -> DataFrame:
    """Headline numbers of a slice against the whole fact table, in one pass.

    `p90="upper"` takes the sorted value at position ceil(0.9 (n - 1)) instead
    of interpolating. An empty slice gives incidents 0 and null statistics.
    """
    inside = slice_predicate(severities, types, weather)
    critical = inside & (F.col("severity") == F.lit(CRITICAL))
    in_hour = critical & (F.col("total_minutes") <= F.lit(GOLDEN_HOUR_MIN))
    q = F.percentile(F.when(inside, F.col("minutes_to_scene")), F.array(F.lit(0.5), F.lit(0.9)))
    summary = fact.agg(
        F.count_if(inside).alias("incidents"),
        F.count(F.lit(1)).alias("total_incidents"),
        q.alias("q"),
        round_whole(share_pct(F.count_if(in_hour), F.count_if(critical))).alias("golden_hour_pct"),
        F.count_distinct(F.when(inside, F.col("town"))).alias("towns"),
    ).select(
        "incidents",
        "total_incidents",
        round1(F.col("q")[0]).alias("median_response_min"),
        round1(F.col("q")[1]).alias("p90_response_min"),
        "golden_hour_pct",
        "towns",
    )
    if p90 == "upper":
        counts = value_counts(fact.where(inside).withColumn("_all", F.lit(0)), ["_all"], "minutes_to_scene")
        upper = value_at_rank(counts, ["_all"], "minutes_to_scene", F.ceil(F.lit(0.9) * (F.col("n") - 1)))
        return summary.withColumn("p90_response_min", upper.select(round1("_at")).scalar())
    if p90 != "interpolated":
        raise ValueError("p90 must be 'interpolated' or 'upper'")
    return summary


def town_profile(fact: DataFrame) -> DataFrame:
    """Median, p90 and count per town of a slice, fastest first; no minimum support."""
    return (
        fact.where(F.col("town").isNotNull())
        .groupBy("town")
        .agg(median_and_p90("minutes_to_scene").alias("q"), F.count(F.lit(1)).alias("incidents"))
        .select(
            "town",
            round1(F.col("q")[0]).alias("median_response_min"),
            round1(F.col("q")[1]).alias("p90_response_min"),
            "incidents",
        )
        .orderBy("median_response_min", "town")
    )


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, freq): how often each value occurs per group.

    Minutes are two-decimal values, so a group's table is bounded by its
    distinct values however many rows the group has; order statistics read
    from it never sort a whole group in one task.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq"))


def value_at_rank(counts: DataFrame, keys: list[str], value: str, rank: Column) -> DataFrame:
    """Per group, the value at zero-based position `rank` of its ascending sorted values.

    `rank` may use the group size `n`. Works on a `value_counts` table with a
    running count per group.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    g = Window.partitionBy(*keys)
    cum = counts.withColumns(
        {"_upto": F.sum("freq").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
         "n": F.sum("freq").over(g)}
    )
    hit = cum.where((F.col("_upto") - F.col("freq") <= rank) & (rank < F.col("_upto")))
    return hit.select(*keys, F.col(value).alias("_at"), "n")


def town_p90_upper(fact: DataFrame) -> DataFrame:
    """Town profile with a non-interpolated p90: the sorted value at position ceil(0.9 (n - 1))."""
    towns = fact.where(F.col("town").isNotNull())
    medians = towns.groupBy("town").agg(
        F.percentile("minutes_to_scene", F.lit(0.5)).alias("_median"),
        F.count(F.lit(1)).alias("incidents"),
    )
    counts = value_counts(towns, ["town"], "minutes_to_scene")
    upper = value_at_rank(counts, ["town"], "minutes_to_scene", F.ceil(F.lit(0.9) * (F.col("n") - 1)))
    return medians.join(upper, "town", "left").select(
        "town",
        round1("_median").alias("median_response_min"),
        round1("_at").alias("p90_upper_min"),
        "incidents",
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Incident count and mean response per call hour, observed hours only."""
    return fact.groupBy("call_hour").agg(
        F.count(F.lit(1)).alias("incidents"),
        round1(F.avg("minutes_to_scene")).alias("avg_response_min"),
    )


def dense_grid(aggregate: DataFrame, domain: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """Every key of `domain` with its aggregate row; missing keys get 0 in `counts` and null elsewhere.

    The domain is a small, fixed set of keys (24 hours, 4 severities, stations
    by hours); the aggregate is one row per observed key, so the broadcast side
    is bounded by the domain.
    """
    keys = domain.columns
    filled = domain.join(F.broadcast(aggregate), keys, "left")
    cols = [F.col(k) for k in keys] + [
        (F.coalesce(F.col(c), F.lit(0)).cast("bigint") if c in counts else F.col(c)).alias(c)
        for c in aggregate.columns if c not in keys
    ]
    return filled.select(*cols)


def hourly_demand_dense(fact: DataFrame) -> DataFrame:
    """`hourly_demand` over all 24 hours: count 0 and null mean where no call came in."""
    hours = fact.sparkSession.range(24).select(F.col("id").alias("call_hour"))
    return dense_grid(hourly_demand(fact), hours, ("incidents",)).orderBy("call_hour")


def type_counts(fact: DataFrame) -> DataFrame:
    """Incidents per stored incident type, most frequent first."""
    return (
        fact.where(F.col("incident_type").isNotNull())
        .groupBy("incident_type")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.desc("incidents"), "incident_type")
    )


def severity_mix(fact: DataFrame, order: tuple[str, ...] = SEVERITIES, dense: bool = False) -> DataFrame:
    """Count and share per stored severity, in clinical order, then other values.

    Absent levels are omitted, or shown with 0 when `dense`.
    """
    counts = fact.where(F.col("severity").isNotNull()).groupBy("severity").agg(F.count(F.lit(1)).alias("incidents"))
    if dense:
        levels = fact.sparkSession.createDataFrame([(s, 0) for s in order], "severity string, incidents long")
        counts = counts.unionByName(levels).groupBy("severity").agg(F.sum("incidents").alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy())
    pos = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("severity"))
    return (
        counts.withColumn("pct", round1(share_pct(F.col("incidents"), total)))
        .orderBy((pos == 0), pos, "severity")
        .select("severity", "incidents", "pct")
    )


def station_heatmap(fact: DataFrame) -> DataFrame:
    """Station by call-hour counts, one column per hour (h00..h23), zero-filled."""
    grid = (
        fact.where(F.col("station").isNotNull())
        .groupBy("station")
        .pivot("call_hour", list(range(24)))
        .agg(F.count(F.lit(1)))
    )
    return grid.select(
        "station", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)]
    )


def filter_options(fact: DataFrame) -> DataFrame:
    """Distinct incident types and stations for dashboard filters, numbered in code-point order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("incident_type", "station")])
    distinct = fact.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("bigint"))


def fleet_kpi(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct units dispatched in the slice against the fleet size of the stations."""
    units = fact.select("ambulance_id", F.lit(None).cast("bigint").alias("vehicles"))
    fleet = stations.select(F.lit(None).cast("string").alias("ambulance_id"), F.col("ambulance_count").cast("bigint").alias("vehicles"))
    return units.unionByName(fleet).agg(
        F.count_distinct("ambulance_id").alias("units_in_use"),
        F.coalesce(F.sum("vehicles"), F.lit(0)).cast("bigint").alias("fleet_size"),
    )


def response_bands(stats: DataFrame, highlighted: str | None = None, slow_over: float = 20.0) -> DataFrame:
    """Band each town: the highlighted one, slow (median strictly over `slow_over`), or fine.

    By default the highlighted town is the slowest (equal medians: first town in
    code-point order).
    """
    towns = stats.where(F.col("town").isNotNull()).select("town", "median_response_min")
    if highlighted is None:
        worst = Window.orderBy(F.desc_nulls_last("median_response_min"), "town")
        top = F.first("town").over(worst.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        towns = towns.withColumn("_hl", top)
    else:
        towns = towns.withColumn("_hl", F.lit(highlighted))
    band = (
        F.when(F.col("town") == F.col("_hl"), "highlighted")
        .when(F.col("median_response_min") > slow_over, "slow")
        .otherwise("fine")
    )
    return towns.select("town", "median_response_min", band.alias("band"))


def dashboard_extract(fact: DataFrame) -> DataFrame:
    """The eight fact columns the dashboards read, with short names; missing rain is dry."""
    return fact.select(
        "town",
        F.col("incident_type").alias("type"),
        F.col("severity").alias("sev"),
        F.col("call_hour").alias("hour"),
        F.col("minutes_to_scene").alias("resp"),
        F.col("total_minutes").alias("total"),
        "station",
        F.coalesce(F.col("is_raining"), F.lit(False)).alias("rain"),
    )



def dashboard_slices(fact: DataFrame, severities: tuple[str, ...] = SEVERITIES, types: tuple[str, ...] = INCIDENT_TYPES) -> DataFrame:
    """Every panel's numbers for every filter setting: (severity, incident_type, weather, panel, item, incidents, median, p90).

    Incidents are first counted by all that filters and panels look at, and by
    their minutes; each count then joins the settings and panels that show it.
    """
    rainy = F.coalesce("is_raining", F.lit(False)).alias("rainy")
    minutes = fact.groupBy("severity", "incident_type", rainy, "town", "station", "call_hour", "minutes_to_scene").agg(F.count(F.lit(1)).alias("n"))

    def choices(column: str, known: tuple[str, ...]) -> Column:
        return F.explode(F.when(F.col(column).isin(*known), F.array(F.lit("all"), F.col(column))).otherwise(F.array(F.lit("all"))))

    hour = F.col("call_hour").cast("string")
    panels = [("total", F.lit("all")), ("town", F.col("town")), ("hour", hour), ("heatmap", F.concat("station", F.lit("/"), hour))]
    shown = (
        minutes.withColumn("severity", choices("severity", severities))
        .withColumn("incident_type", choices("incident_type", types))
        .withColumn("weather", F.explode(F.array(F.lit("all"), F.when(F.col("rainy"), "rainy").otherwise("dry"))))
        .select("severity", "incident_type", "weather", "minutes_to_scene", "n",
                F.inline(F.array(*[F.struct(F.lit(p).alias("panel"), item.alias("item")) for p, item in panels])))
        .where("item is not null")
    )
    quantiles = F.percentile("minutes_to_scene", F.array(F.lit(0.5), F.lit(0.9)), F.col("n"))
    return shown.groupBy("severity", "incident_type", "weather", "panel", "item").agg(F.sum("n").alias("incidents"), quantiles.alias("q")).select(
        "severity", "incident_type", "weather", "panel", "item", "incidents",
        round1(F.col("q")[0]).alias("median_response_min"), round1(F.col("q")[1]).alias("p90_response_min"),
    )
