"""Fleet and geography: nearest hospitals, drive times, earliest arrival, weather and calendar context.

Hospitals are searched through a grid (`sirenflow.operators.places`). The units
that can win are packed into one array value for each span of time, and each
incident scores the entries of its span inside one column expression: no shuffle,
and no row per (incident, entry) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km, speed_kmh, travel_minutes
from sirenflow.functions.numeric import exact_minutes_between, minutes_between
from sirenflow.functions.numeric import round1
from sirenflow.operators.ordering import count_before_in_sequence, previous_in_sequence
from sirenflow.operators.places import with_nearest
from sirenflow.operators.quality import AREA_LAT, AREA_LON, unit_movements
from sirenflow.schema import DISPATCH_EVENT, RELEASE_EVENT
from sirenflow.session import checkpoint_dir

# Minutes saved below this count as none, and means closer than this as equal.
SAME_SAVING = 0.000001
# Units that one packed value holds; larger fleets make several values.
PACKED_ROWS = 50_000


def pack_dimension(dim: DataFrame, columns: list[str], rows: int = PACKED_ROWS) -> Column:
    """A dimension as an array of arrays of structs (scalar subqueries that Spark evaluates once).

    Rows are dealt to the inner arrays by a hash, about `rows` to each.
    """
    parts = 1 + dim.count() // rows
    keyed = dim.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(parts)))
    packed = F.collect_list(F.struct(*columns)).alias("_packed")
    return F.array(*[keyed.where(F.col("_part") == part).select(packed).scalar() for part in range(parts)])


def _least(packed: str, score) -> Column:
    """The least `score` over all entries of a packed dimension."""
    return F.array_min(F.transform(F.col(packed), lambda part: F.array_min(F.transform(part, score))))


def nearest_facility(incidents: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each located incident's closest hospital by great-circle distance; ties to the lowest id."""
    located = incidents.select("incident_id", "lat", "lon").where("lat is not null and lon is not null")
    return with_nearest(located, hospitals.select("hospital_id", "name", "lat", "lon")).select(
        "incident_id", "nearest.hospital_id", F.col("nearest.name").alias("hospital"), "nearest.km"
    )


def nearest_hospital_audit(incidents: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Incidents taken to a hospital other than the nearest, with both distances.

    Of hospitals that share a name, the lowest id is the one taken to; an unknown name gives no distance.
    """
    located = incidents.select("incident_id", "lat", "lon", "hospital").where("lat is not null and lon is not null and hospital is not null")
    named = hospitals.groupBy(F.col("name").alias("hospital")).agg(F.min(F.struct("hospital_id", "lat", "lon")).alias("taken"))
    nearest = with_nearest(located, hospitals.select("hospital_id", "name", "lat", "lon")).where("hospital <> nearest.name")
    return nearest.join(named, "hospital", "left").select(
        "incident_id",
        "hospital",
        F.col("nearest.name").alias("nearest_hospital"),
        haversine_km(F.col("lat"), F.col("lon"), F.col("taken.lat"), F.col("taken.lon")).alias("taken_km"),
        F.col("nearest.km").alias("nearest_km"),
    )


def travel_estimate(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Expected drive minutes from the dispatching station next to the actual minutes.

    Stations are joined by exact name; incidents whose station is unknown are
    left out.
    """
    st = stations.select(F.col("name").alias("station"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    located = incidents.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    joined = located.join(st, "station")
    km = haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon"))
    speed = speed_kmh(F.hour("ts_dispatch"), F.col("is_raining"))
    return joined.withColumns({"km": km, "speed_kmh": speed}).select(
        "incident_id",
        "station",
        "km",
        "speed_kmh",
        travel_minutes(F.col("km"), F.col("speed_kmh")).alias("expected_travel_min"),
        minutes_between("ts_dispatch", "ts_scene").alias("actual_travel_min"),
    )


def _free_hours(roster: DataFrame) -> Column:
    """The clock hours in which units become free."""
    return roster.select(F.collect_set(F.date_trunc("hour", F.coalesce("free_at", F.timestamp_seconds(F.lit(0)))))).scalar()


def _span(at: Column) -> Column:
    """Number of the span of time that `at` is in: 2i + 1 for the i-th hour of the column `_hours`, even numbers for the gaps around them."""
    hours, hour = F.col("_hours"), F.date_trunc("hour", at)
    return F.size(F.filter(hours, lambda h: h < hour)) + F.size(F.filter(hours, lambda h: h <= hour))


def _candidates(roster: DataFrame) -> DataFrame:
    """The units that can reach some call first, with the spans (see `_span`) of calls that they can win: `first` to `last`.

    Each other unit, and each one outside its spans, is beaten by a unit at the
    same place. Of units free when a call is ready, the first in roster order
    wins: a unit does until the hour in which one before it is free. Of units
    that the call has to wait for, drive times differ by speed only, so the
    first one free wins among hours of one speed: a unit does from the end of
    the last such hour before its own.
    """
    place = ["station_rank", "lat", "lon"]
    free = F.coalesce("free_at", F.timestamp_seconds(F.lit(0)))
    before = Window.partitionBy(place).orderBy("unit_n", "ambulance_id").rowsBetween(Window.unboundedPreceding, -1)
    of_speed = Window.partitionBy(*place, speed_kmh(F.hour(free), F.lit(False))).orderBy(free, "unit_n", "ambulance_id")
    ranked = roster.withColumn("_hours", _free_hours(roster)).withColumns({"_before": F.min(free).over(before), "_last": F.lag(free).over(of_speed)})
    leads = F.col("_before").isNull() | (free < F.col("_before"))
    opens = F.col("_last").isNull() | (F.date_trunc("hour", "_last") < F.date_trunc("hour", free))
    own = _span(free)
    return ranked.where(leads | opens).select(
        *roster.columns,
        F.when(~opens, own).when(F.col("_last").isNull(), 0).otherwise(_span(F.col("_last")) + 1).alias("first"),
        F.when(~leads, own).when(F.col("_before").isNull(), 2 * F.size("_hours")).otherwise(_span(F.col("_before"))).alias("last"),
    )


def earliest_arrival(
    incidents: DataFrame,
    units: DataFrame,
    stations: DataFrame,
    handling_min: float = 2.0,
    chunk_rows: int = PACKED_ROWS,
) -> DataFrame:
    """For each located call, the unit that could reach it first given a fixed availability snapshot.

    Each call is scored alone against every unit: dispatch is the later of call
    plus handling time and the unit's free time; travel uses the speed at the
    dispatch hour and the call's rain flag. Ties go to roster order (station id,
    then unit number). Only the units of each place that can win at that time are
    scored (see `_candidates`), so the work per call hardly grows with the fleet.
    """
    checkpoint_dir(incidents.sparkSession)
    roster = units.join(
        stations.select(F.col("name").alias("station"), "station_id"), "station", "left"
    ).select(
        "ambulance_id",
        "lat",
        "lon",
        "free_at",
        F.coalesce(F.col("station_id"), F.lit(2**62)).alias("station_rank"),
        F.coalesce(F.regexp_extract("ambulance_id", r"-(\d+)$", 1).try_cast("bigint"), F.lit(2**62)).alias("unit_n"),
    )
    call = F.col("ts_call")
    ready = F.timestamp_micros(F.unix_micros(call) + F.lit(int(handling_min * 60_000_000)))

    def score(u: Column) -> Column:
        dispatch = F.greatest(ready, u["free_at"])
        wait = exact_minutes_between(call, dispatch)
        km = haversine_km(u["lat"], u["lon"], F.col("lat"), F.col("lon"))
        travel = travel_minutes(km, speed_kmh(F.hour(dispatch), F.col("is_raining")))
        return F.struct(
            (wait + travel).alias("eta_min"),
            u["station_rank"].alias("r"),
            u["unit_n"].alias("n"),
            u["ambulance_id"].alias("ambulance_id"),
            wait.alias("wait_min"),
        )

    calls = incidents.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & call.isNotNull())
    units_in_span = _candidates(roster).withColumn("_span", F.explode(F.sequence("first", "last"))).checkpoint()
    most = units_in_span.groupBy("_span").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64(*roster.columns), F.lit(1 + most // chunk_rows))
    packed = units_in_span.groupBy("_span", part.alias("_part")).agg(F.collect_list(F.struct(*roster.columns)).alias("_units"))
    packed = packed.groupBy("_span").agg(F.collect_list("_units").alias("_units"))
    least = F.array_min(F.transform("_units", lambda chunk: F.array_min(F.transform(chunk, score))))
    timed = calls.withColumn("_hours", _free_hours(roster)).withColumn("_span", _span(ready))
    best = timed.join(F.broadcast(packed), "_span", "left").select("incident_id", least.alias("b"))
    return best.select("incident_id", "b.ambulance_id", "b.eta_min", "b.wait_min")


def attach_weather(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Each incident with the rain record of its calendar day."""
    days = weather.select("day", F.col("is_raining").alias("day_is_raining"), "rain_mm")
    return (
        incidents.select("incident_id", F.to_date("ts_call").alias("day"), F.col("is_raining").alias("event_is_raining"))
        .join(days, "day", "left")
        .select("incident_id", "day", "day_is_raining", "rain_mm", "event_is_raining")
    )


def calendar_flags(ts: Column) -> dict[str, Column]:
    """Heat season (April-September), its afternoon peak (11-17), weekend night (Fri/Sat date, hour >= 20 or <= 2)."""
    month, hour = F.month(ts), F.hour(ts)
    heat = month.between(4, 9)
    weekend_date = F.dayofweek(ts).isin(6, 7)
    return {
        "heat_season": heat,
        "heat_peak": heat & hour.between(11, 17),
        "weekend_night": weekend_date & ((hour >= 20) | (hour <= 2)),
    }


def calendar_context(incidents: DataFrame) -> DataFrame:
    return incidents.select("incident_id", *[c.alias(n) for n, c in calendar_flags(F.col("ts_call")).items()])


def peak_demand_context(incidents: DataFrame) -> DataFrame:
    """Incident counts per incident type in and out of heat season, its peak and weekend nights."""
    flags = calendar_flags(F.col("ts_call"))
    return (
        incidents.select(*[c.alias(n) for n, c in flags.items()], "incident_type")
        .groupBy("heat_season", "heat_peak", "weekend_night", "incident_type")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def fleet_roster(stations: DataFrame) -> DataFrame:
    """One row per vehicle: AMB-<code>-<n> for n in 1..ambulance_count; empty stations give none."""
    return (
        stations.where(F.col("ambulance_count") > 0)
        .select("short_code", F.col("name").alias("station"), "lat", "lon",
                F.explode(F.sequence(F.lit(1), F.col("ambulance_count"))).alias("n"))
        .select(
            F.format_string("AMB-%s-%d", F.col("short_code"), F.col("n")).alias("ambulance_id"),
            "station",
            F.col("n").cast("bigint").alias("n"),
            "lat",
            "lon",
        )
    )


def busy_intervals(events: DataFrame) -> DataFrame:
    """Busy intervals of units: from a dispatch that starts a busy spell to the next release.

    A unit's movements are numbered by the releases before them; each run of
    movements up to and including a release is one spell, busy when it starts
    with a dispatch. Spells with no release yet are open and left out.
    """
    moves = unit_movements(events)
    numbered = count_before_in_sequence(
        moves, "ambulance_id", F.to_date("event_ts"), "seq", F.col("event_type") == RELEASE_EVENT
    )
    first = F.min(F.struct(F.col("seq"), F.col("event_type").alias("t"), F.col("station").alias("s")))
    spells = numbered.groupBy("ambulance_id", "_before").agg(
        first.alias("f"), F.min(F.when(F.col("event_type") == RELEASE_EVENT, F.col("event_ts"))).alias("end_ts")
    )
    return spells.where((F.col("f.t") == DISPATCH_EVENT) & F.col("end_ts").isNotNull()).select(
        "ambulance_id",
        F.col("f.s").alias("station"),
        F.col("f.seq.ts").alias("start_ts"),
        "end_ts",
    )


def fleet_utilisation(events: DataFrame) -> DataFrame:
    """Busy unit-minutes per station and clock hour; intervals are split at hour boundaries."""
    spans = busy_intervals(events).where(F.col("end_ts") > F.col("start_ts"))
    last_hour = F.date_trunc("hour", F.timestamp_micros(F.unix_micros("end_ts") - 1))
    hours = spans.withColumn(
        "hour_start", F.explode(F.sequence(F.date_trunc("hour", "start_ts"), last_hour, F.expr("INTERVAL 1 HOUR")))
    )
    hour_end = F.timestamp_micros(F.unix_micros("hour_start") + F.lit(3_600_000_000))
    # Whole microseconds are summed, then turned into minutes once: exact in any order.
    inside_us = F.unix_micros(F.least("end_ts", hour_end)) - F.unix_micros(F.greatest("start_ts", "hour_start"))
    return hours.groupBy("station", "hour_start").agg(
        (F.sum(inside_us) / F.lit(60_000_000.0)).alias("busy_unit_minutes"), F.count(F.lit(1)).alias("intervals")
    )


def unit_idle_gaps(events: DataFrame) -> DataFrame:
    """Idle time of units between a release and their next busy spell, per station and day.

    Each busy interval is paired with the same unit's previous one (by start
    time, split by day with the border carried over); the gap runs from that
    release to this dispatch and is counted at the station and date of the
    dispatch. Overlapping spells give no gap.
    """
    spans = busy_intervals(events).withColumn("seq", F.struct("start_ts", "end_ts"))
    paired = previous_in_sequence(spans, "ambulance_id", F.to_date("start_ts"), "seq")
    gap_us = F.unix_micros("start_ts") - F.unix_micros(F.col("_prev.end_ts"))
    gaps = paired.where(F.col("_prev").isNotNull()).select(
        "station", F.to_date("start_ts").alias("day"), gap_us.alias("gap_us")
    ).where(F.col("gap_us") >= 0)
    minutes = F.col("gap_us") / F.lit(60_000_000.0)
    return gaps.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("gaps"),
        (F.sum("gap_us") / F.lit(60_000_000.0)).alias("idle_minutes"),
        round1(F.percentile(minutes, F.lit(0.5))).alias("median_gap_min"),
    )


def station_empty_periods(events: DataFrame, units: DataFrame) -> DataFrame:
    """Unbroken periods in which every unit of a station was busy, by the station that `units` gives each of them.

    Busy units are counted up at dispatches and down at releases; changes at
    one instant are added up first. The count is carried from day to day, so
    that a busy station's history isn't read in one task.
    """
    home = units.select("ambulance_id", F.col("station").alias("home"))
    spans = busy_intervals(events).drop("station").join(home, "ambulance_id").where("home is not null")
    steps = F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("step")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("step"))
    )
    changes = (
        spans.select(F.col("home").alias("station"), F.inline(steps))
        .groupBy("station", "ts").agg(F.sum("step").alias("step")).where("step <> 0")
        .withColumns({"day": F.to_date("ts"), "at": F.struct("ts")})
    )
    earlier = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = changes.groupBy("station", "day").agg(F.sum("step").alias("_day")).select(
        "station", "day", F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_opening")
    )
    same_day = Window.partitionBy("station", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_opening") + F.coalesce(F.sum("step").over(same_day), F.lit(0))
    counted = previous_in_sequence(changes, "station", F.col("day"), "at").join(opening, ["station", "day"]).withColumn("busy", before)
    fleet = units.groupBy("station").agg(F.count(F.lit(1)).alias("fleet"))
    # After a time at which all were busy, the next change is the first release.
    return counted.join(fleet, "station").where("busy = fleet").select(
        "station",
        F.col("_prev.ts").alias("from_ts"),
        F.col("ts").alias("to_ts"),
        exact_minutes_between(F.col("_prev.ts"), F.col("ts")).alias("minutes"),
    )


def _scenes(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """(lat, lon, speed, now) of the scenes inside the service area; `now` is the shortest drive from a station with units."""
    inside = (
        (F.col("lat") > AREA_LAT[0]) & (F.col("lat") < AREA_LAT[1]) & (F.col("lon") > AREA_LON[0]) & (F.col("lon") < AREA_LON[1])
    )
    speed = speed_kmh(F.hour("ts_dispatch"), F.col("is_raining"))
    scenes = incidents.where(inside).select("lat", "lon", speed.alias("speed"))
    manned = stations.where("ambulance_count > 0").select("station_id", "lat", "lon")
    return with_nearest(scenes, manned).select("lat", "lon", "speed", travel_minutes(F.col("nearest.km"), F.col("speed")).alias("now"))


def _savings(scenes: DataFrame, sites: Column) -> DataFrame:
    """What a station at each of `sites` (structs of town_id, lat, lon) would save; summed per site before any shuffle."""

    km = haversine_km(F.col("site.lat"), F.col("site.lon"), F.col("lat"), F.col("lon"))
    pairs = scenes.select("lat", "lon", "speed", "now", F.explode(sites).alias("site")).select(
        "site.town_id", "now", travel_minutes(km, F.col("speed")).alias("minutes")
    )
    gain = F.when(F.col("now") - F.col("minutes") >= SAME_SAVING, F.col("now") - F.col("minutes"))
    return pairs.groupBy("town_id").agg(
        F.count(gain).alias("calls_faster"),
        (F.coalesce(F.sum(gain), F.lit(0.0)) / F.count(F.lit(1))).alias("mean_saved_min"),
        F.avg(F.least("now", "minutes")).alias("mean_travel_min"),
    )


def next_station_site(incidents: DataFrame, stations: DataFrame, towns: DataFrame) -> DataFrame:
    """Drive time to scenes that one more station would save, for a site in each town; most first.

    Scenes outside the service area are left out. Each scene's present drive is
    the shortest from any station with units.
    """
    scenes = _scenes(incidents, stations).withColumn("_towns", pack_dimension(towns, ["town_id", "lat", "lon"]))
    sums = _savings(scenes, F.flatten("_towns"))
    return towns.select("town_id", F.col("name").alias("town")).join(sums, "town_id", "left").select(
        "town_id", "town", F.coalesce("calls_faster", F.lit(0)).cast("bigint").alias("calls_faster"), "mean_saved_min"
    ).orderBy(F.desc("mean_saved_min"), "town_id")


def station_plan(incidents: DataFrame, stations: DataFrame, towns: DataFrame, steps: int = 5, at_once: int = 64) -> DataFrame:
    """The `steps` towns in which new stations together save the most drive time, chosen one after the other.

    A site never saves more than it did before others were chosen. So each step
    measures only the sites whose earlier saving could still win, `at_once` in
    one pass over the scenes. The driver holds one saving per town.
    """
    spark = incidents.sparkSession
    checkpoint_dir(spark)
    scenes = _scenes(incidents, stations).checkpoint()
    sites = {r["town_id"]: r for r in towns.select("town_id", "name", "lat", "lon").collect()}
    saving, plan = dict.fromkeys(sites, float("inf")), []
    while len(plan) < steps:
        measured: dict[int, Row] = {}
        while True:
            best = max((saving[t] for t in measured), default=0.0)
            open_ = sorted((t for t in saving if t not in measured and saving[t] > 0 and saving[t] >= best - SAME_SAVING), key=lambda t: (-saving[t], t))
            if not open_:
                break
            asked = F.array(*[F.struct(*[F.lit(sites[t][c]).alias(c) for c in ("town_id", "lat", "lon")]) for t in open_[:at_once]])
            found = {r["town_id"]: r for r in _savings(scenes, asked).collect()}
            for town in open_[:at_once]:
                measured[town] = found.get(town)
                saving[town] = found[town]["mean_saved_min"] if town in found else 0.0
        if best <= 0:
            break
        chosen = min(t for t in measured if saving[t] > best - SAME_SAVING)
        row, site = measured[chosen], sites[chosen]
        plan.append((len(plan) + 1, chosen, site["name"], row["calls_faster"], row["mean_saved_min"], row["mean_travel_min"]))
        drive = travel_minutes(haversine_km(F.lit(site["lat"]), F.lit(site["lon"]), F.col("lat"), F.col("lon")), F.col("speed"))
        scenes = scenes.withColumn("now", F.least("now", drive))
        del saving[chosen]
    schema = "step long, town_id long, town string, calls_faster long, mean_saved_min double, mean_travel_min double"
    return spark.createDataFrame(plan, schema)
