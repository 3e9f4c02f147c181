"""Ingestion jobs: land the recorded event topic into bronze, and rebuild silver over all of bronze.

The topic is read from the lake's recording (`feed_messages`); with a broker,
`sirenflow.streaming.ingest.topic_stream` takes its place unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import incidents
from sirenflow.plans.gold import GOLD_CTES, publish_silver, store_silver
from sirenflow.schema import SILVER_COLUMNS
from sirenflow.sources import tables
from sirenflow.sources.published import read_published, replace_dates
from sirenflow.sources.sinks import store_table
from sirenflow.session import run_dir
from sirenflow.streaming.dispatch_alerts import read_dispatch_alerts, start_dispatch_alerts
from sirenflow.streaming.finished_incidents import read_finished_incidents, start_finished_incidents, tick
from sirenflow.streaming.fleet_board import read_fleet_board, start_fleet_board
from sirenflow.streaming.ingest import (
    DEFAULT_INTERVAL,
    BronzeLocation,
    ingest_once,
    read_bronze,
    recorded_topic_stream,
    start_bronze_ingest,
)


def _recording(spark: SparkSession, lake: str) -> DataFrame:
    return recorded_topic_stream(spark, tables.table_path(lake, "feed_messages"))


def bronze_ingest(spark: SparkSession, lake: str, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Run the timed ingestion until the recording is drained, stop it, and return bronze."""
    location = BronzeLocation(run_dir(spark, "bronze"))
    query = start_bronze_ingest(_recording(spark, lake), location, interval=interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_bronze(spark, location)


def bronze_ingest_once(spark: SparkSession, lake: str) -> DataFrame:
    """Drain the recording into bronze in one run; a second run with the same checkpoint adds nothing."""
    location = BronzeLocation(run_dir(spark, "bronze"))
    ingest_once(_recording(spark, lake), location)
    return read_bronze(spark, location)


def late_event_rebuild(spark: SparkSession, lake: str) -> DataFrame:
    """Land the feed into bronze next to the landed history, then rebuild silver from all of it.

    Late stages arriving on the feed complete incidents that the previous build
    dropped; repeated and replayed messages change nothing.
    """
    location = BronzeLocation(run_dir(spark, "bronze"))
    ingest_once(_recording(spark, lake), location)
    bronze = tables.event_log(spark, lake).unionByName(read_bronze(spark, location))
    return publish_silver(bronze)


def merge_silver(silver: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Silver after `new` events landed next to `old` ones: only the incidents that they touch are stitched again.

    Equal to a rebuild over all events. Rows of other incidents are copied.
    """
    touched = new.where("incident_id is not null").select("incident_id").distinct()
    again = incidents.silver_incidents(old.unionByName(new).join(touched, "incident_id", "left_semi"))
    return silver.join(touched, "incident_id", "left_anti").unionByName(again).select(*SILVER_COLUMNS)


def dates_of_incidents(events: DataFrame) -> DataFrame:
    """(incident_id, event_date): the bronze dates that hold an incident's events. Events without a time don't count."""
    return events.where("incident_id is not null and event_date is not null").select("incident_id", "event_date").distinct()


def merge_late_events(old: DataFrame, dates: DataFrame, new: DataFrame) -> DataFrame:
    """Merge `new` events, landed next to `old` ones, into the published silver table, date by date.

    `dates` is the stored `dates_of_incidents` of the old events. Only the dates
    that hold events of touched incidents are read, from bronze and from silver,
    and written anew; an incident's call date is always one of them.
    """
    spark = new.sparkSession
    landed = dates_of_incidents(new)
    touched = dates.join(landed.select("incident_id").distinct(), "incident_id", "left_semi").union(landed)
    # At most one row for each day of the history.
    days = [r["event_date"] for r in touched.select("event_date").distinct().collect()]
    if days:
        there = F.col("event_date").isin(days)
        path = run_dir(spark, "silver")
        store_silver(merge_silver(read_published(spark, "incidents").where(there), old.where(there), new), path)
        replace_dates(spark, "incidents", days, path)
    return read_published(spark, "incidents")


def stitch_late_only(spark: SparkSession, lake: str) -> DataFrame:
    """Build silver from the landed history, land the feed into bronze, and merge it into silver."""
    history = tables.event_log(spark, lake)
    publish_silver(history)
    dates = store_table(dates_of_incidents(history), run_dir(spark, "incident_dates"))
    location = BronzeLocation(run_dir(spark, "bronze"))
    ingest_once(_recording(spark, lake), location)
    return merge_late_events(history, dates, read_bronze(spark, location))


def live_fleet_status(spark: SparkSession, lake: str) -> DataFrame:
    """The fleet board after the whole recording has gone through its stream."""
    location = BronzeLocation(run_dir(spark, "fleet_board"))
    query = start_fleet_board(_recording(spark, lake), location, available_now=True)
    query.awaitTermination()
    return read_fleet_board(spark, location)


def live_incidents(spark: SparkSession, lake: str) -> DataFrame:
    """Incidents as the stream delivers them; once the recording has ended, a late tick closes those still open.

    The tick comes in a second run of the stream, which resumes from the first one's checkpoint.
    """
    location = BronzeLocation(run_dir(spark, "finished_incidents"))
    clock = f"{location.root}/clock"
    tick(spark, clock, datetime(1970, 1, 1))
    for _ in range(2):
        messages = _recording(spark, lake).unionByName(recorded_topic_stream(spark, clock))
        start_finished_incidents(messages, location, available_now=True).awaitTermination()
        tick(spark, clock, datetime(9999, 1, 1))
    return read_finished_incidents(spark, location)


def live_dispatch_alerts(spark: SparkSession, lake: str) -> DataFrame:
    """The alerts that stand after the whole recording has gone through their stream."""
    location = BronzeLocation(run_dir(spark, "dispatch_alerts"))
    for query in start_dispatch_alerts(_recording(spark, lake), location, available_now=True):
        query.awaitTermination()
    return read_dispatch_alerts(spark, location)


# Parsed topic records, as the bronze sink lands them.
FEED_BRONZE_CTE = r"""
feed_bronze AS (
  SELECT j->>'event_type' AS event_type, timezone('UTC', TRY_CAST(j->>'event_ts' AS TIMESTAMP)) AS event_ts,
    j->>'incident_id' AS incident_id, j->>'town' AS town, TRY_CAST(j->>'lat' AS DOUBLE) AS lat,
    TRY_CAST(j->>'lon' AS DOUBLE) AS lon, j->>'incident_type' AS incident_type, j->>'severity' AS severity,
    j->>'call_text' AS call_text, TRY_CAST(j->>'is_raining' AS BOOLEAN) AS is_raining,
    j->>'ambulance_id' AS ambulance_id, j->>'station' AS station, j->>'hospital' AS hospital,
    value AS raw_json, timestamp AS kafka_ts, CAST(TRY_CAST(j->>'event_ts' AS TIMESTAMP) AS DATE) AS event_date
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(value, '\}\s*$')
          THEN CAST(value AS JSON) END AS j
        FROM feed_messages)
)"""

BRONZE_INGEST_SQL = f"""WITH {FEED_BRONZE_CTE}
SELECT event_type, timezone('UTC', event_ts) AS event_ts, incident_id, town, lat, lon, incident_type, severity,
  call_text, is_raining, ambulance_id, station, hospital, raw_json, timezone('UTC', kafka_ts) AS kafka_ts, event_date
FROM feed_bronze"""

BRONZE_INGEST_ONCE_SQL = BRONZE_INGEST_SQL

LATE_EVENT_REBUILD_SQL = GOLD_CTES.replace(
    "bronze AS (SELECT * FROM event_log)",
    f"{FEED_BRONZE_CTE.strip()}, bronze AS (SELECT * FROM event_log UNION ALL SELECT * FROM feed_bronze)",
) + " SELECT * FROM silver"

STITCH_LATE_ONLY_SQL = LATE_EVENT_REBUILD_SQL

LIVE_FLEET_STATUS_SQL = f"""WITH {FEED_BRONZE_CTE},
moves AS (
  SELECT ambulance_id, event_type, timezone('UTC', event_ts) AS ts, incident_id,
    list_position(['ambulance_available', 'ambulance_dispatched', 'arrived_on_scene', 'departed_scene',
      'arrived_hospital'], event_type) AS place
  FROM feed_bronze WHERE ambulance_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT DISTINCT ON (ambulance_id) ambulance_id, event_type, ts AS event_ts, incident_id,
  event_type = 'ambulance_available' AS is_free
FROM moves WHERE place > 0 ORDER BY ambulance_id, ts DESC, place DESC, incident_id DESC NULLS LAST"""

# The first five stages in order of arrival decide; what came after the close doesn't count.
LIVE_INCIDENTS_SQL = f"""WITH {FEED_BRONZE_CTE.replace(
    "value AS raw_json", "partition AS part, \"offset\" AS place, value AS raw_json")},
ev AS (
  SELECT *, timezone('UTC', event_ts) AS ts, kafka_ts AS taken, first_value(kafka_ts) OVER (PARTITION BY incident_id ORDER BY kafka_ts, part, place) AS opened
  FROM feed_bronze WHERE incident_id IS NOT NULL AND event_ts IS NOT NULL
),
in_time AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY taken, part, place) AS n FROM ev WHERE taken <= opened + INTERVAL 6 HOUR),
firsts AS (SELECT incident_id, event_type, min(n) AS n FROM in_time WHERE event_type IN ('call_received', 'ambulance_dispatched',
  'arrived_on_scene', 'departed_scene', 'arrived_hospital') GROUP BY ALL),
closes AS (SELECT incident_id, max(n) AS n FROM firsts GROUP BY incident_id HAVING count(*) = 5)
SELECT e.incident_id, CASE WHEN any_value(c.n) IS NULL THEN 'timed_out' ELSE 'complete' END AS outcome,
  CASE WHEN any_value(c.n) IS NULL THEN any_value(opened) + INTERVAL 6 HOUR ELSE max(taken) END AS closed_at,
  (min({{'t': ts, 'v': town}}) FILTER (WHERE town IS NOT NULL)).v AS town,
  (min({{'t': ts, 'v': severity}}) FILTER (WHERE severity IS NOT NULL)).v AS severity,
  min(ts) FILTER (WHERE event_type = 'call_received') AS ts_call,
  min(ts) FILTER (WHERE event_type = 'ambulance_dispatched') AS ts_dispatch,
  min(ts) FILTER (WHERE event_type = 'arrived_on_scene') AS ts_scene,
  min(ts) FILTER (WHERE event_type = 'departed_scene') AS ts_depart,
  min(ts) FILTER (WHERE event_type = 'arrived_hospital') AS ts_hospital
FROM in_time e LEFT JOIN closes c USING (incident_id) WHERE c.n IS NULL OR e.n <= c.n GROUP BY e.incident_id"""

LIVE_DISPATCH_ALERTS_SQL = f"""WITH {FEED_BRONZE_CTE},
ev AS (SELECT *, timezone('UTC', event_ts) AS ts FROM feed_bronze WHERE event_ts IS NOT NULL),
moves AS (SELECT DISTINCT ambulance_id, incident_id, ts, event_type = 'ambulance_dispatched' AS sent FROM ev
  WHERE ambulance_id IS NOT NULL AND event_type IN ('ambulance_dispatched', 'ambulance_available')),
steps AS (SELECT *, lag(sent) OVER w AS sent_before, lag(incident_id) OVER w AS incident_before FROM moves
  WINDOW w AS (PARTITION BY ambulance_id ORDER BY ts, sent, incident_id NULLS FIRST)),
calls AS (SELECT incident_id, min(ts) AS ts FROM ev WHERE event_type = 'call_received' AND incident_id IS NOT NULL GROUP BY incident_id)
SELECT 'double_booked' AS kind, incident_id, ambulance_id, ts AS event_ts FROM steps
WHERE sent AND sent_before AND (incident_id IS NULL OR incident_before IS NULL OR incident_id <> incident_before)
UNION ALL SELECT 'slow', incident_id, NULL, ts FROM calls c
WHERE (SELECT max(ts) FROM ev) > ts + INTERVAL 15 MINUTE
  AND NOT EXISTS (SELECT 1 FROM ev e WHERE e.incident_id = c.incident_id AND event_type = 'arrived_on_scene' AND e.ts <= c.ts + INTERVAL 15 MINUTE)"""
