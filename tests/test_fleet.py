"""Geography and fleet operators against plain-Python versions over the small tables."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sirenflow.functions.geo import DAY_SPEED_KMH, NIGHT_SPEED_KMH, RUSH_SPEED_KMH
from sirenflow.operators import fleet
from sirenflow.plans.gold import lake_silver
from sirenflow.sources import tables


def _km(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def _speed(hour, rain):
    base = RUSH_SPEED_KMH if 8 <= hour <= 11 or 17 <= hour <= 21 else NIGHT_SPEED_KMH if hour == 23 or hour <= 5 else DAY_SPEED_KMH
    return base * (0.65 if rain else 1.0)


def test_nearest_facility_brute_force(spark, lake_small):
    silver = lake_silver(spark, lake_small)
    hosp = tables.hospitals(spark, lake_small).collect()
    got = {r.incident_id: (r.hospital_id, r.km) for r in fleet.nearest_facility(silver, tables.hospitals(spark, lake_small)).collect()}
    for inc in silver.where("lat IS NOT NULL AND lon IS NOT NULL").collect():
        km, hid = min((_km(inc.lat, inc.lon, h.lat, h.lon), h.hospital_id) for h in hosp)
        assert got[inc.incident_id][0] == hid
        assert math.isclose(got[inc.incident_id][1], km, rel_tol=1e-9)


def test_earliest_arrival_brute_force(spark, lake_small):
    silver = lake_silver(spark, lake_small)
    units = tables.fleet_units(spark, lake_small).collect()
    station_id = {s.name: s.station_id for s in tables.stations(spark, lake_small).collect()}
    got = {r.incident_id: r for r in fleet.earliest_arrival(
        silver, tables.fleet_units(spark, lake_small), tables.stations(spark, lake_small)).collect()}
    for inc in silver.where("lat IS NOT NULL AND lon IS NOT NULL").collect():
        best = None
        for u in units:
            dispatch = max(inc.ts_call + timedelta(minutes=2), u.free_at.replace(tzinfo=None) if u.free_at.tzinfo else u.free_at)
            wait = (dispatch - inc.ts_call).total_seconds() / 60
            travel = max(2.0, _km(u.lat, u.lon, inc.lat, inc.lon) * 1.4 / _speed(dispatch.hour, inc.is_raining) * 60)
            key = (wait + travel, station_id.get(u.station, 2**62), int(u.ambulance_id.rsplit("-", 1)[1]))
            if best is None or key < best[0]:
                best = (key, u.ambulance_id, wait)
        row = got[inc.incident_id]
        assert row.ambulance_id == best[1]
        assert math.isclose(row.eta_min, best[0][0], rel_tol=1e-9)
        assert math.isclose(row.wait_min, best[2], rel_tol=1e-9, abs_tol=1e-9)


def test_roster_expands_counts(spark, lake_small):
    stations = tables.stations(spark, lake_small)
    roster = fleet.fleet_roster(stations).collect()
    expected = {f"AMB-{s.short_code}-{n}" for s in stations.collect() for n in range(1, s.ambulance_count + 1)}
    assert {r.ambulance_id for r in roster} == expected


def test_calendar_flags(spark):
    df = spark.createDataFrame(
        [("a", "2026-05-02 01:00:00"), ("b", "2026-05-03 01:00:00"), ("c", "2026-07-10 12:00:00"),
         ("d", "2026-12-11 20:00:00")], "incident_id string, ts string"
    ).selectExpr("incident_id", "to_timestamp(ts) AS ts_call")
    got = {r.incident_id: (r.heat_season, r.heat_peak, r.weekend_night) for r in fleet.calendar_context(df).collect()}
    assert got == {"a": (True, False, True), "b": (True, False, False), "c": (True, True, False),
                   "d": (False, False, True)}


def test_busy_intervals_brute_force(spark, lake_small):
    events = tables.event_log(spark, lake_small)
    moves = {}
    for r in events.where("ambulance_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN "
                          "('ambulance_dispatched', 'ambulance_available')").collect():
        key = (r.ambulance_id, r.event_type, r.event_ts, r.incident_id)
        moves[key] = min([s for s in (moves.get(key), r.station) if s is not None], default=None)
    per_unit = {}
    for (unit, etype, ts, inc), station in moves.items():
        per_unit.setdefault(unit, []).append((ts, etype == "ambulance_dispatched", inc or "", etype, station))
    expected = set()
    for unit, seq in per_unit.items():
        seq.sort(key=lambda e: (e[0], e[1], e[2]))
        start = None
        for ts, is_dispatch, _, _, station in seq:
            if is_dispatch and start is None:
                start = (ts, station)
            elif not is_dispatch:
                if start is not None:
                    expected.add((unit, start[1], start[0], ts))
                start = None
    got = {(r.ambulance_id, r.station, r.start_ts, r.end_ts) for r in fleet.busy_intervals(events).collect()}
    assert got == expected


def test_chunked_fleet_gives_the_same_winners(spark, lake_small):
    silver = lake_silver(spark, lake_small)
    units, stations = tables.fleet_units(spark, lake_small), tables.stations(spark, lake_small)
    whole = sorted(fleet.earliest_arrival(silver, units, stations).collect())
    chunked = sorted(fleet.earliest_arrival(silver, units, stations, chunk_rows=24).collect())
    assert whole == chunked


def test_calls_score_only_units_that_can_win_at_their_time(spark):
    # Made up for the test: one place, and a fleet of which units become free for two days, the later the lower their number.
    start = datetime(2026, 7, 1)
    units = [(f"AMB-AAA-{n}", "A", 24.9, 67.0, start + timedelta(minutes=7 * (400 - n), seconds=n % 5)) for n in range(400)]
    units += [("AMB-AAA-900", "A", 24.9, 67.0, None), ("AMB-BBB-1", "B", 24.95, 67.1, start + timedelta(hours=9))]
    roster = spark.createDataFrame(units, "ambulance_id string, station string, lat double, lon double, free_at timestamp_ntz")
    roster = roster.withColumn("free_at", F.col("free_at").cast("timestamp"))
    stations = spark.createDataFrame([("A", 1), ("B", 2)], "name string, station_id long")
    calls = [(str(i), start + timedelta(minutes=37 * i - 700), 24.93, 67.05 + i % 7 / 50, i % 3 == 0) for i in range(110)]
    incidents = spark.createDataFrame(calls, "incident_id string, ts_call timestamp_ntz, lat double, lon double, is_raining boolean")
    incidents = incidents.withColumn("ts_call", F.col("ts_call").cast("timestamp"))
    best = fleet.earliest_arrival(incidents, roster, stations)
    got = {r.incident_id: r.ambulance_id for r in best.collect()}
    for i, called, lat, lon, rain in calls:
        ready = called + timedelta(minutes=2)

        def eta(unit):
            name, station, u_lat, u_lon, free = unit
            dispatch = max(ready, free or ready)
            travel = max(2.0, _km(u_lat, u_lon, lat, lon) * 1.4 / _speed(dispatch.hour, rain) * 60)
            return (dispatch - called).total_seconds() / 60 + travel, station, int(name.rsplit("-", 1)[1])

        assert got[i] == min(units, key=eta)[0], i
    ranked = roster.withColumns({"station_rank": F.lit(1), "unit_n": F.regexp_extract("ambulance_id", r"(\d+)$", 1).cast("long")})
    spans = fleet._candidates(ranked).select(F.explode(F.sequence("first", "last")).alias("span")).groupBy("span").count()
    # Those that become free in the hour itself, and a few of all others.
    assert spans.agg(F.max("count")).first()[0] <= 20
    # No unit at all: calls stay, without one.
    assert [tuple(r)[1:] for r in fleet.earliest_arrival(incidents.limit(1), roster.limit(0), stations).collect()] == [(None, None, None)]
