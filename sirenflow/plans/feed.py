"""Jobs over the raw event feed: counts, lateness, replay order, call numbering and exports.

Reference SQL (DuckDB dialect) beside each job states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.operators import feed
from sirenflow.sources import events as event_io
from sirenflow.sources import tables
from sirenflow.sources.sinks import publish_to_topic, record_topic, write_lines
from sirenflow.session import run_dir


def feed_summary(spark: SparkSession, lake: str) -> DataFrame:
    return feed.feed_summary(tables.event_log(spark, lake))


def late_arrival_profile(spark: SparkSession, lake: str) -> DataFrame:
    return feed.late_arrival_profile(tables.event_log(spark, lake))


def replay_order(spark: SparkSession, lake: str) -> DataFrame:
    return feed.replay_order(tables.event_log(spark, lake))


def daily_incident_ids(spark: SparkSession, lake: str) -> DataFrame:
    return feed.daily_incident_ids(tables.event_log(spark, lake))


def events_jsonl_export(spark: SparkSession, lake: str) -> DataFrame:
    """Write parsed events as JSON lines to a new folder and return the lines written."""
    lines = event_io.event_lines(tables.event_log(spark, lake))
    path = run_dir(spark, "events_jsonl")
    write_lines(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def keyed_event_publish(
    spark: SparkSession, lake: str, bootstrap: str | None = None, topic: str = "dispatch.lifecycle.v1"
) -> DataFrame:
    """Publish the events keyed by incident id, else unit id; returns the messages as sent.

    With a broker address the messages go to the Kafka topic (connector
    needed); without one they are appended to a Parquet recording of the topic
    under the lake root, which `recorded_topic_stream` can replay.
    """
    messages = event_io.keyed_messages(tables.event_log(spark, lake))
    if bootstrap:
        publish_to_topic(messages, bootstrap, topic)
        return messages
    path = run_dir(spark, "topic_recording")
    record_topic(messages, path, topic)
    return spark.read.parquet(path).select("key", "value")


FEED_SUMMARY_SQL = """
SELECT count(event_type) AS events, count(*) FILTER (WHERE event_type = 'call_received') AS calls,
  count(*) FILTER (WHERE event_type IS NULL) AS unparsed FROM event_log"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE (epoch_us(kafka_ts) - epoch_us(event_ts)) / 60000000.0 > 60) AS late_events,
  max((epoch_us(kafka_ts) - epoch_us(event_ts)) / 60000000.0) AS max_delay_min
FROM event_log WHERE event_date IS NOT NULL GROUP BY event_date"""

DAILY_INCIDENT_IDS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (raw_json) raw_json, timezone('UTC', event_ts) AS event_ts FROM event_log
  WHERE event_type = 'call_received' AND event_ts IS NOT NULL
)
SELECT raw_json, event_ts, printf('INC-%s-%04d', strftime(event_ts, '%Y%m%d'),
  row_number() OVER (PARTITION BY CAST(event_ts AS DATE) ORDER BY event_ts, raw_json)) AS new_incident_id
FROM c"""

REPLAY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY ts, coalesce(incident_id, ''), event_type NULLS FIRST, ambulance_id NULLS FIRST,
    raw_json NULLS FIRST) AS position,
  ts AS event_ts, incident_id, event_type, ambulance_id, raw_json
FROM (SELECT *, timezone('UTC', event_ts) AS ts FROM event_log WHERE event_ts IS NOT NULL)"""

# One JSON object per parsed event: non-null fields in declared order, six-digit fraction times.
EVENT_LINE_SQL = """'{' || array_to_string(list_filter([
    CASE WHEN event_type IS NOT NULL THEN '"event_type":' || to_json(event_type) END,
    CASE WHEN event_ts IS NOT NULL THEN '"event_ts":"' || strftime(timezone('UTC', event_ts), '%Y-%m-%dT%H:%M:%S.%f') || '"' END,
    CASE WHEN incident_id IS NOT NULL THEN '"incident_id":' || to_json(incident_id) END,
    CASE WHEN town IS NOT NULL THEN '"town":' || to_json(town) END,
    CASE WHEN lat IS NOT NULL THEN '"lat":' || to_json(lat) END,
    CASE WHEN lon IS NOT NULL THEN '"lon":' || to_json(lon) END,
    CASE WHEN incident_type IS NOT NULL THEN '"incident_type":' || to_json(incident_type) END,
    CASE WHEN severity IS NOT NULL THEN '"severity":' || to_json(severity) END,
    CASE WHEN call_text IS NOT NULL THEN '"call_text":' || to_json(call_text) END,
    CASE WHEN is_raining IS NOT NULL THEN '"is_raining":' || to_json(is_raining) END,
    CASE WHEN ambulance_id IS NOT NULL THEN '"ambulance_id":' || to_json(ambulance_id) END,
    CASE WHEN station IS NOT NULL THEN '"station":' || to_json(station) END,
    CASE WHEN hospital IS NOT NULL THEN '"hospital":' || to_json(hospital) END
  ], lambda x: x IS NOT NULL), ',') || '}'"""

EVENTS_JSONL_EXPORT_SQL = f"SELECT {EVENT_LINE_SQL} AS line FROM event_log WHERE event_type IS NOT NULL"

KEYED_EVENT_PUBLISH_SQL = f"""
SELECT coalesce(incident_id, ambulance_id) AS key, {EVENT_LINE_SQL} AS value FROM event_log
WHERE event_type IS NOT NULL"""
