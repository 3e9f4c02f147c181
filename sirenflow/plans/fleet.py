"""Fleet and geography jobs: hospitals, drive times, unit choice, weather, calendar and utilisation.

Reference SQL (DuckDB dialect) beside each job states what it returns.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import fleet, forecast, phone_calls, place_names, run_sheets
from sirenflow.operators.incidents import stitch_incidents
from sirenflow.plans.gold import GOLD_CTES, lake_silver
from sirenflow.session import run_dir
from sirenflow.sources import tables
from sirenflow.sources.published import publish_tables
from sirenflow.sources.sinks import store_table

log = logging.getLogger("sirenflow")


def nearest_facility(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.nearest_facility(lake_silver(spark, lake), tables.hospitals(spark, lake))


def nearest_hospital_audit(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.nearest_hospital_audit(lake_silver(spark, lake), tables.hospitals(spark, lake))


def travel_estimate(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.travel_estimate(lake_silver(spark, lake), tables.stations(spark, lake))


def earliest_arrival(spark: SparkSession, lake: str, handling_min: float = 2.0) -> DataFrame:
    return fleet.earliest_arrival(
        lake_silver(spark, lake), tables.fleet_units(spark, lake), tables.stations(spark, lake), handling_min
    )


def attach_weather(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.attach_weather(lake_silver(spark, lake), tables.weather_days(spark, lake))


def calendar_context(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.calendar_context(lake_silver(spark, lake))


def peak_demand_context(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.peak_demand_context(lake_silver(spark, lake))


def fleet_roster(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.fleet_roster(tables.stations(spark, lake))


def fleet_utilisation(spark: SparkSession, lake: str) -> DataFrame:
    return fleet.fleet_utilisation(tables.event_log(spark, lake))


def unit_idle_gaps(spark: SparkSession, lake: str) -> DataFrame:
    """Idle minutes of units between release and next dispatch, per station and day."""
    return fleet.unit_idle_gaps(tables.event_log(spark, lake))


def station_empty_periods(spark: SparkSession, lake: str) -> DataFrame:
    """Periods in which a station had no unit left for a further call."""
    return fleet.station_empty_periods(tables.event_log(spark, lake), tables.fleet_units(spark, lake))


def next_station_site(spark: SparkSession, lake: str) -> DataFrame:
    """Towns by the drive time that one more station there would save."""
    return fleet.next_station_site(lake_silver(spark, lake), tables.stations(spark, lake), tables.towns(spark, lake))


def station_plan(spark: SparkSession, lake: str, steps: int = 5) -> DataFrame:
    """Towns in which new stations together save the most drive time, in the order of choice."""
    return fleet.station_plan(lake_silver(spark, lake), tables.stations(spark, lake), tables.towns(spark, lake), steps)


def match_place_names(spark: SparkSession, lake: str) -> DataFrame:
    """The known town or station behind every way in which events and run sheets write it."""
    written = [
        df.groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("written")).agg(F.count(F.lit(1)).alias("uses"))
        for df in (tables.run_sheets(spark, lake), tables.event_log(spark, lake)) for kind in ("town", "station")
    ]
    known = [df.select(F.lit(kind).alias("kind"), "name") for kind, df in (("town", tables.towns(spark, lake)), ("station", tables.stations(spark, lake)))]
    return place_names.match_place_names(reduce(DataFrame.union, written), reduce(DataFrame.union, known))


def match_run_sheets(spark: SparkSession, lake: str) -> DataFrame:
    """The incident behind each run sheet; sheets without one are stored as the table `lost_runs`."""
    names = store_table(match_place_names(spark, lake), run_dir(spark, "place_names"))
    sheets = tables.run_sheets(spark, lake)
    calls = stitch_incidents(tables.event_log(spark, lake)).select("incident_id", "town", "station", "ts_call")
    matched = store_table(
        run_sheets.match_run_sheets(run_sheets.with_known_names(sheets, names), run_sheets.with_known_names(calls, names)), run_dir(spark, "run_sheets")
    )
    path = run_dir(spark, "lost_runs")
    lost = store_table(sheets.join(matched.where("incident_id is null"), "sheet_id", "left_semi"), path)
    publish_tables(spark, {"lost_runs": (path, lost)})
    return matched


def same_emergency_calls(spark: SparkSession, lake: str) -> DataFrame:
    """The emergency that each phone call reports, and how many calls report it."""
    return phone_calls.same_emergency_calls(tables.phone_calls(spark, lake))


def demand_forecast(
    spark: SparkSession, lake: str, learn_from: date = date(2026, 1, 1), first_day: date = date(2026, 11, 1), end: date = date(2026, 12, 1)
) -> DataFrame:
    """Expected calls of each town for every hour from `first_day` to before `end`, published as `demand_forecast`.

    The squared error is logged next to that of each town's plain mean per hour
    of the week, as far as the calls have come by now.
    """
    towns = tables.towns(spark, lake)
    calls = lake_silver(spark, lake).select("town", "ts_call")
    path = run_dir(spark, "demand_forecast")
    stored = store_table(forecast.demand_forecast(calls, towns, learn_from, first_day, end), path)
    came = calls.where((F.col("ts_call") >= F.lit(first_day)) & (F.col("ts_call") < F.lit(end)))
    log.info("squared errors of the forecast: %s", forecast.squared_errors(stored, came, towns).first().asDict())
    publish_tables(spark, {"demand_forecast": (path, stored)})
    return stored.select("town_id", "hour_start", "expected_calls")


# Great-circle distance in km (sphere of radius 6371 km) between (a_lat, a_lon) and (b_lat, b_lon).
_KM = """2 * 6371.0 * asin(sqrt(pow(sin((radians({b_lat}) - radians({a_lat})) / 2), 2)
  + cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin((radians({b_lon}) - radians({a_lon})) / 2), 2)))"""

# Expected driving speed (km/h) for an hour of day and a rain flag.
_SPEED = """CAST((CASE WHEN {h} BETWEEN 8 AND 11 OR {h} BETWEEN 17 AND 21 THEN 16.0
  WHEN {h} = 23 OR {h} BETWEEN 0 AND 5 THEN 34.0 ELSE 24.0 END)::DOUBLE
  * (CASE WHEN coalesce({rain}, false) THEN 0.65 ELSE 1.0 END)::DOUBLE AS DOUBLE)"""

NEAREST_FACILITY_SQL = f"""{GOLD_CTES},
scored AS (
  SELECT s.incident_id, h.hospital_id, h.name,
    {_KM.format(a_lat='s.lat', a_lon='s.lon', b_lat='h.lat', b_lon='h.lon')} AS km
  FROM silver s, hospitals h WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
)
SELECT incident_id, (min({{'km': km, 'id': hospital_id, 'name': name}})).id AS hospital_id,
  (min({{'km': km, 'id': hospital_id, 'name': name}})).name AS hospital,
  (min({{'km': km, 'id': hospital_id, 'name': name}})).km AS km
FROM scored GROUP BY incident_id"""

NEAREST_HOSPITAL_AUDIT_SQL = f"""{GOLD_CTES},
scored AS (
  SELECT s.incident_id, s.hospital, h.hospital_id, h.name,
    {_KM.format(a_lat='s.lat', a_lon='s.lon', b_lat='h.lat', b_lon='h.lon')} AS km
  FROM silver s, hospitals h WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.hospital IS NOT NULL
),
best AS (
  SELECT incident_id, any_value(hospital) AS hospital, min({{'km': km, 'id': hospital_id, 'name': name}}) AS b,
    min({{'id': hospital_id, 'km': km}}) FILTER (WHERE name = hospital) AS t
  FROM scored GROUP BY incident_id
)
SELECT incident_id, hospital, b.name AS nearest_hospital, t.km AS taken_km, b.km AS nearest_km
FROM best WHERE hospital <> b.name"""

TRAVEL_ESTIMATE_SQL = f"""{GOLD_CTES},
j AS (
  SELECT s.incident_id, s.station, s.ts_dispatch, s.ts_scene, s.is_raining,
    {_KM.format(a_lat='st.lat', a_lon='st.lon', b_lat='s.lat', b_lon='s.lon')} AS km,
    {_SPEED.format(h='hour(s.ts_dispatch)', rain='s.is_raining')} AS speed_kmh
  FROM silver s JOIN stations st ON st.name = s.station WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
)
SELECT incident_id, station, km, speed_kmh, greatest(2.0, km * 1.4 / speed_kmh * 60.0) AS expected_travel_min,
  round((epoch_us(ts_scene) // 1000000 - epoch_us(ts_dispatch) // 1000000) / 60.0, 2) AS actual_travel_min
FROM j"""

EARLIEST_ARRIVAL_SQL = f"""{GOLD_CTES},
roster AS (
  SELECT u.ambulance_id, u.lat, u.lon, timezone('UTC', u.free_at) AS free_at,
    coalesce(st.station_id, 4611686018427387904) AS station_rank,
    coalesce(TRY_CAST(regexp_extract(u.ambulance_id, '-(\\d+)$', 1) AS BIGINT), 4611686018427387904) AS unit_n
  FROM fleet_units u LEFT JOIN stations st ON st.name = u.station
),
pairs AS (
  SELECT s.incident_id, r.ambulance_id, r.station_rank, r.unit_n, s.ts_call,
    greatest(s.ts_call + INTERVAL 2 MINUTE, r.free_at) AS dispatch, s.is_raining,
    {_KM.format(a_lat='r.lat', a_lon='r.lon', b_lat='s.lat', b_lon='s.lon')} AS km
  FROM silver s, roster r WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
scored AS (
  SELECT *, (epoch_us(dispatch) - epoch_us(ts_call)) / 60000000.0 AS wait_min,
    greatest(2.0, km * 1.4 / {_SPEED.format(h='hour(dispatch)', rain='is_raining')} * 60.0) AS travel
  FROM pairs
)
SELECT incident_id, b.ambulance_id, b.eta_min, b.wait_min FROM (
  SELECT incident_id, min({{'eta_min': wait_min + travel, 'r': station_rank, 'n': unit_n,
    'ambulance_id': ambulance_id, 'wait_min': wait_min}}) AS b
  FROM scored GROUP BY incident_id)"""

ATTACH_WEATHER_SQL = f"""{GOLD_CTES}
SELECT s.incident_id, CAST(s.ts_call AS DATE) AS day, w.is_raining AS day_is_raining, w.rain_mm,
  s.is_raining AS event_is_raining
FROM silver s LEFT JOIN weather_days w ON w.day = CAST(s.ts_call AS DATE)"""

_FLAGS = """month(ts_call) BETWEEN 4 AND 9 AS heat_season,
  month(ts_call) BETWEEN 4 AND 9 AND hour(ts_call) BETWEEN 11 AND 17 AS heat_peak,
  dayofweek(ts_call) IN (5, 6) AND (hour(ts_call) >= 20 OR hour(ts_call) <= 2) AS weekend_night"""

CALENDAR_CONTEXT_SQL = f"""{GOLD_CTES} SELECT incident_id, {_FLAGS} FROM silver"""

PEAK_DEMAND_CONTEXT_SQL = f"""{GOLD_CTES}
SELECT heat_season, heat_peak, weekend_night, incident_type, count(*) AS incidents
FROM (SELECT incident_type, {_FLAGS} FROM silver)
GROUP BY heat_season, heat_peak, weekend_night, incident_type"""

FLEET_ROSTER_SQL = """
SELECT printf('AMB-%s-%d', short_code, n) AS ambulance_id, name AS station, n, lat, lon
FROM stations, LATERAL (SELECT unnest(range(1, ambulance_count + 1)) AS n)
WHERE ambulance_count > 0"""

BUSY_INTERVALS_CTE = """
m AS (
  SELECT ambulance_id, event_type, timezone('UTC', event_ts) AS ts, incident_id, min(station) AS station
  FROM event_log WHERE ambulance_id IS NOT NULL AND event_ts IS NOT NULL
    AND event_type IN ('ambulance_dispatched', 'ambulance_available')
  GROUP BY ambulance_id, event_type, event_ts, incident_id
),
o AS (
  SELECT *, coalesce(sum(CASE WHEN event_type = 'ambulance_available' THEN 1 ELSE 0 END) OVER (
    PARTITION BY ambulance_id ORDER BY ts, CASE WHEN event_type = 'ambulance_available' THEN 0 ELSE 1 END,
      incident_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g,
    row_number() OVER (PARTITION BY ambulance_id ORDER BY ts,
      CASE WHEN event_type = 'ambulance_available' THEN 0 ELSE 1 END, incident_id NULLS FIRST) AS rn
  FROM m
),
spells AS (
  SELECT ambulance_id, g, arg_min_null(event_type, rn) AS first_type, arg_min_null(station, rn) AS station,
    min(ts) AS start_ts, min(ts) FILTER (WHERE event_type = 'ambulance_available') AS end_ts
  FROM o GROUP BY ambulance_id, g
),
busy AS (SELECT * FROM spells WHERE first_type = 'ambulance_dispatched' AND end_ts IS NOT NULL AND end_ts > start_ts)"""

FLEET_UTILISATION_SQL = f"""
WITH {BUSY_INTERVALS_CTE},
hours AS (
  SELECT station, start_ts, end_ts, unnest(range(date_trunc('hour', start_ts),
    date_trunc('hour', end_ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
  FROM busy
)
SELECT station, hour_start,
  sum(epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(start_ts, hour_start))) / 60000000.0
    AS busy_unit_minutes,
  count(*) AS intervals
FROM hours GROUP BY station, hour_start"""

UNIT_IDLE_GAPS_SQL = f"""
WITH {BUSY_INTERVALS_CTE},
paired AS (
  SELECT station, start_ts, lag(end_ts) OVER (PARTITION BY ambulance_id ORDER BY start_ts, end_ts) AS prev_end FROM busy
),
gaps AS (
  SELECT station, CAST(start_ts AS DATE) AS day, epoch_us(start_ts) - epoch_us(prev_end) AS gap_us
  FROM paired WHERE prev_end IS NOT NULL AND start_ts >= prev_end
)
SELECT station, day, count(*) AS gaps, sum(gap_us) / 60000000.0 AS idle_minutes,
  round(quantile_cont(gap_us / 60000000.0, 0.5)::DECIMAL(18,6), 1)::DOUBLE AS median_gap_min
FROM gaps GROUP BY station, day"""

STATION_EMPTY_PERIODS_SQL = f"""
WITH {BUSY_INTERVALS_CTE},
steps AS (
  SELECT u.station, b.start_ts AS ts, 1 AS step FROM busy b JOIN fleet_units u USING (ambulance_id)
  UNION ALL SELECT u.station, b.end_ts, -1 FROM busy b JOIN fleet_units u USING (ambulance_id)
),
changes AS (SELECT station, ts, sum(step) AS step FROM steps GROUP BY station, ts HAVING sum(step) <> 0),
levels AS (
  SELECT station, ts AS from_ts, sum(step) OVER w AS busy_units, lead(ts) OVER w AS to_ts FROM changes
  WINDOW w AS (PARTITION BY station ORDER BY ts)
)
SELECT station, from_ts, to_ts, (epoch_us(to_ts) - epoch_us(from_ts)) / 60000000.0 AS minutes
FROM levels l WHERE busy_units = (SELECT count(*) FROM fleet_units u WHERE u.station = l.station)"""

NEXT_STATION_SITE_SQL = f"""{GOLD_CTES},
scenes AS (
  SELECT incident_id, lat, lon, (CASE WHEN hour(ts_dispatch) BETWEEN 8 AND 11 OR hour(ts_dispatch) BETWEEN 17 AND 21 THEN 16.0
    WHEN hour(ts_dispatch) = 23 OR hour(ts_dispatch) <= 5 THEN 34.0 ELSE 24.0 END)::DOUBLE
    * (CASE WHEN is_raining THEN 0.65 ELSE 1.0 END)::DOUBLE AS speed
  FROM silver WHERE lat > 24.7 AND lat < 25.2 AND lon > 66.8 AND lon < 67.4
),
present AS (
  SELECT s.*, (SELECT min(greatest(2.0, {_KM.format(a_lat="t.lat", a_lon="t.lon", b_lat="s.lat", b_lon="s.lon")} * 1.4 / s.speed * 60))
    FROM stations t WHERE t.ambulance_count > 0) AS now_min
  FROM scenes s
),
gains AS (
  SELECT t.town_id, now_min - greatest(2.0, {_KM.format(a_lat="t.lat", a_lon="t.lon", b_lat="p.lat", b_lon="p.lon")} * 1.4 / speed * 60)
    AS gain
  FROM towns t, present p
)
SELECT t.town_id, t.name AS town, count(*) FILTER (WHERE gain >= 0.000001) AS calls_faster,
  avg(CASE WHEN gain IS NULL THEN NULL WHEN gain >= 0.000001 THEN gain ELSE 0 END) AS mean_saved_min
FROM towns t LEFT JOIN gains g ON g.town_id = t.town_id GROUP BY t.town_id, t.name"""

MATCH_PLACE_NAMES_SQL = """
WITH used AS (
  SELECT 'town' AS kind, town AS written FROM run_sheets UNION ALL SELECT 'town', town FROM event_log
  UNION ALL SELECT 'station', station FROM run_sheets UNION ALL SELECT 'station', station FROM event_log
),
names AS (SELECT 'town' AS kind, name FROM towns UNION ALL SELECT 'station', name FROM stations),
uses AS (SELECT kind, written, count(*) AS uses FROM used WHERE written IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT u.kind, written, name, levenshtein(lower(trim(written, E' \\t\\n\\r')), lower(trim(name))) AS edits FROM uses u JOIN names n ON n.kind = u.kind
),
best AS (SELECT DISTINCT ON (kind, written) * FROM pairs WHERE edits <= 2 ORDER BY kind, written, edits, name)
SELECT kind, written, name AS known_name, edits, uses FROM uses LEFT JOIN best USING (kind, written)"""

MATCH_RUN_SHEETS_SQL = f"""
{GOLD_CTES},
place_names AS ({MATCH_PLACE_NAMES_SQL}),
sheets AS (SELECT sheet_id, called_at AT TIME ZONE 'UTC' AS called_at, t.known_name AS town, s.known_name AS station FROM run_sheets r
  LEFT JOIN place_names t ON t.kind = 'town' AND t.written = r.town LEFT JOIN place_names s ON s.kind = 'station' AND s.written = r.station),
calls AS (SELECT incident_id, ts_call, t.known_name AS town, s.known_name AS station FROM stitched i
  JOIN place_names t ON t.kind = 'town' AND t.written = i.town JOIN place_names s ON s.kind = 'station' AND s.written = i.station),
pairs AS (SELECT sheet_id, incident_id, abs(epoch_us(called_at) - epoch_us(ts_call)) AS apart FROM sheets JOIN calls USING (town, station)),
best AS (SELECT DISTINCT ON (sheet_id) * FROM pairs WHERE apart <= 600000000 ORDER BY sheet_id, apart, incident_id)
SELECT sheet_id, incident_id, apart / 1000000.0 AS seconds_apart FROM run_sheets LEFT JOIN best USING (sheet_id)"""

SAME_EMERGENCY_CALLS_SQL = f"""
WITH RECURSIVE placed AS (
  SELECT phone_call_id AS id, called_at, lat, lon FROM phone_calls
  WHERE called_at IS NOT NULL AND lat > 24.7 AND lat < 25.2 AND lon > 66.8 AND lon < 67.4
),
links AS (
  SELECT a.id AS a, b.id AS b FROM placed a JOIN placed b
    ON b.called_at BETWEEN a.called_at - INTERVAL 10 MINUTE AND a.called_at + INTERVAL 10 MINUTE
  WHERE {_KM.format(a_lat="a.lat", a_lon="a.lon", b_lat="b.lat", b_lon="b.lon")} <= 0.3
),
reached AS (
  SELECT phone_call_id AS id, phone_call_id AS other FROM phone_calls
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT id AS phone_call_id, min(other) AS emergency_id, count(*) AS calls FROM reached GROUP BY id"""
