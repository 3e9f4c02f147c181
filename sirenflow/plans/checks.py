"""Data tests on the gold models and audits of raw events, as jobs over a dispatch lake.

Reference SQL (DuckDB dialect) beside each job states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import incidents, marts, quality
from sirenflow.plans.gold import GOLD_CTES, RESPONSE_BY_TOWN_CTE
from sirenflow.schema import INCIDENT_TYPES, SEVERITIES
from sirenflow.sources import tables
from sirenflow.sources.sinks import store_table
from sirenflow.session import checkpoint_dir, run_dir

# Columns the not-null test covers, per model.
NOT_NULL_TESTS = (
    ("staging", ("incident_id",)),
    ("fact_incidents", ("incident_id", "severity", "incident_type", "minutes_to_scene", "town")),
    ("response_by_town", ("median_response_min",)),
)

ACCEPTED_VALUES = {"severity": SEVERITIES, "incident_type": INCIDENT_TYPES}


def model_checks(silver: DataFrame, fact: DataFrame, by_town: DataFrame) -> dict[str, DataFrame]:
    """The three model tests over staging (silver), the fact table and the response mart."""
    models = {"staging": silver, "fact_incidents": fact, "response_by_town": by_town}
    return {
        "check_unique": quality.check_unique({"staging": silver, "fact_incidents": fact}),
        "check_not_null": quality.check_not_null(
            [(m, models[m], list(cols)) for m, cols in NOT_NULL_TESTS]
        ),
        "check_accepted_values": quality.check_accepted_values(fact, ACCEPTED_VALUES),
    }


def _silver(spark: SparkSession, lake: str) -> DataFrame:
    return incidents.silver_incidents(tables.event_log(spark, lake))


def _stitched_once(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """The tests of all models over a stored fact table, which has a row for each one of silver, with its incident_id."""
    checkpoint_dir(spark)
    fact = incidents.fact_incidents(_silver(spark, lake)).checkpoint()
    return model_checks(fact, fact, marts.response_by_town(fact))


def check_unique(spark: SparkSession, lake: str) -> DataFrame:
    return _stitched_once(spark, lake)["check_unique"]


def check_not_null(spark: SparkSession, lake: str) -> DataFrame:
    return _stitched_once(spark, lake)["check_not_null"]


def check_accepted_values(spark: SparkSession, lake: str) -> DataFrame:
    return quality.check_accepted_values(incidents.fact_incidents(_silver(spark, lake)), ACCEPTED_VALUES)


def audit_lifecycle(spark: SparkSession, lake: str) -> DataFrame:
    return quality.audit_lifecycle(tables.event_log(spark, lake))


def audit_calls(spark: SparkSession, lake: str) -> DataFrame:
    return quality.audit_calls(tables.event_log(spark, lake))


def audit_double_booking(spark: SparkSession, lake: str) -> DataFrame:
    return quality.audit_double_booking(tables.event_log(spark, lake))


def schema_drift(spark: SparkSession, lake: str) -> DataFrame:
    return quality.schema_drift(tables.event_log(spark, lake))


def validate_events(spark: SparkSession, lake: str) -> DataFrame:
    """Validate the recorded feed; valid events and quarantined messages go to two outputs.

    Returns (partition, offset, valid, reason) per message.
    """
    checked = quality.validate_events(tables.feed_messages(spark, lake))
    routed = checked.withColumn("outcome", F.when(F.col("valid"), "valid").otherwise("quarantine"))
    # One pass writes both outputs: <root>/outcome=valid and <root>/outcome=quarantine.
    stored = store_table(routed, run_dir(spark, "validated_feed"), partition_by="outcome",
                         cluster_by=("partition", "offset"))
    return stored.select("partition", "offset", "valid", "reason")


CHECK_UNIQUE_SQL = f"""{GOLD_CTES}
SELECT 'staging' AS model, incident_id, count(*) AS n FROM silver
WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_incidents', incident_id, count(*) FROM fact
WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""{GOLD_CTES}, {RESPONSE_BY_TOWN_CTE}
SELECT 'staging' AS model, 'incident_id' AS column_name, count(*) FILTER (WHERE incident_id IS NULL) AS null_rows
  FROM silver
UNION ALL SELECT 'fact_incidents', 'incident_id', count(*) FILTER (WHERE incident_id IS NULL) FROM fact
UNION ALL SELECT 'fact_incidents', 'severity', count(*) FILTER (WHERE severity IS NULL) FROM fact
UNION ALL SELECT 'fact_incidents', 'incident_type', count(*) FILTER (WHERE incident_type IS NULL) FROM fact
UNION ALL SELECT 'fact_incidents', 'minutes_to_scene', count(*) FILTER (WHERE minutes_to_scene IS NULL) FROM fact
UNION ALL SELECT 'fact_incidents', 'town', count(*) FILTER (WHERE town IS NULL) FROM fact
UNION ALL SELECT 'response_by_town', 'median_response_min', count(*) FILTER (WHERE median_response_min IS NULL)
  FROM response_by_town"""

CHECK_ACCEPTED_VALUES_SQL = f"""{GOLD_CTES}
SELECT 'severity' AS column_name, severity AS value, count(*) AS rows FROM fact
WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'serious', 'moderate', 'minor') GROUP BY severity
UNION ALL
SELECT 'incident_type', incident_type, count(*) FROM fact
WHERE incident_type IS NOT NULL AND incident_type NOT IN ('road_accident', 'cardiac', 'heat_stroke', 'violence',
  'fall', 'respiratory', 'maternity', 'other') GROUP BY incident_type"""

AUDIT_LIFECYCLE_SQL = """
WITH d AS (
  SELECT DISTINCT incident_id, event_type, timezone('UTC', event_ts) AS ts FROM event_log
  WHERE incident_id IS NOT NULL AND event_type IS NOT NULL
),
r AS (
  SELECT *, coalesce(nullif(list_position(['call_received', 'ambulance_dispatched', 'arrived_on_scene',
    'departed_scene', 'arrived_hospital'], event_type), 0), 6) AS rk FROM d
),
s AS (SELECT incident_id, list(event_type ORDER BY ts NULLS FIRST, rk, event_type) AS stages FROM r GROUP BY incident_id)
SELECT incident_id, stages FROM s
WHERE stages <> ['call_received', 'ambulance_dispatched', 'arrived_on_scene', 'departed_scene', 'arrived_hospital']"""

AUDIT_CALLS_SQL = r"""
WITH c AS (
  SELECT raw_json, incident_id, timezone('UTC', event_ts) AS event_ts, incident_type,
    severity, call_text, town, lat, lon
  FROM event_log WHERE event_type = 'call_received'
),
r AS (
  SELECT raw_json, incident_id, event_ts, list_filter([
    CASE WHEN NOT coalesce(incident_type IN ('road_accident', 'cardiac', 'heat_stroke', 'violence', 'fall',
      'respiratory', 'maternity', 'other'), false) THEN 'bad_type' END,
    CASE WHEN NOT coalesce(severity IN ('critical', 'serious', 'moderate', 'minor'), false) THEN 'bad_severity' END,
    CASE WHEN call_text IS NULL OR regexp_matches(call_text, '^[ \t\n\r\f\v]*$') THEN 'empty_text' END,
    CASE WHEN town IS NULL OR regexp_matches(town, '^[ \t\n\r\f\v]*$') THEN 'empty_town' END,
    CASE WHEN NOT coalesce(lat > 24.7 AND lat < 25.2 AND lon > 66.8 AND lon < 67.4, false) THEN 'outside_area' END
  ], lambda x: x IS NOT NULL) AS reasons FROM c
)
SELECT DISTINCT ON (raw_json) * FROM r WHERE len(reasons) > 0
ORDER BY raw_json, incident_id NULLS FIRST, event_ts NULLS FIRST, reasons"""

AUDIT_DOUBLE_BOOKING_SQL = """
WITH m AS (
  SELECT DISTINCT ambulance_id, event_type, timezone('UTC', event_ts) AS ts, incident_id FROM event_log
  WHERE ambulance_id IS NOT NULL AND event_ts IS NOT NULL
    AND event_type IN ('ambulance_dispatched', 'ambulance_available')
),
o AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(incident_id) OVER w AS prev_id FROM m
  WINDOW w AS (PARTITION BY ambulance_id ORDER BY ts,
    CASE WHEN event_type = 'ambulance_available' THEN 0 ELSE 1 END, incident_id NULLS FIRST)
)
SELECT ambulance_id, incident_id, ts AS event_ts, prev_id AS previous_incident_id FROM o
WHERE event_type = 'ambulance_dispatched' AND prev_type = 'ambulance_dispatched'
  AND (prev_id IS NULL OR incident_id IS NULL OR prev_id <> incident_id)"""

SCHEMA_DRIFT_SQL = r"""
WITH objects AS (
  SELECT raw_json FROM event_log
  WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' AND regexp_matches(raw_json, '\}\s*$')
),
seen AS (
  SELECT key, count(*) AS rows FROM (SELECT unnest(list_distinct(json_keys(raw_json))) AS key FROM objects)
  GROUP BY key
),
declared AS (
  SELECT unnest(['event_type', 'event_ts', 'incident_id', 'town', 'lat', 'lon', 'incident_type', 'severity',
    'call_text', 'is_raining', 'ambulance_id', 'station', 'hospital']) AS key
)
SELECT coalesce(s.key, d.key) AS key,
  CASE WHEN s.rows IS NULL THEN 'never_seen' WHEN d.key IS NOT NULL THEN 'expected' ELSE 'unexpected' END AS status,
  coalesce(s.rows, 0) AS rows
FROM seen s FULL OUTER JOIN declared d ON s.key = d.key"""


VALIDATE_EVENTS_SQL = r"""
WITH o AS (
  SELECT "partition", "offset",
    CASE WHEN coalesce(json_valid(value) AND regexp_matches(value, '\}\s*$'), false) AND json_type(value) = 'OBJECT'
      THEN CAST(value AS JSON) END AS j
  FROM feed_messages
),
k AS (
  SELECT *,
    json_type(j, '$.event_type') AS k_event_type,
    json_type(j, '$.event_ts') AS k_event_ts,
    json_type(j, '$.incident_id') AS k_incident_id,
    json_type(j, '$.town') AS k_town,
    json_type(j, '$.lat') AS k_lat,
    json_type(j, '$.lon') AS k_lon,
    json_type(j, '$.incident_type') AS k_incident_type,
    json_type(j, '$.severity') AS k_severity,
    json_type(j, '$.call_text') AS k_call_text,
    json_type(j, '$.is_raining') AS k_is_raining,
    json_type(j, '$.ambulance_id') AS k_ambulance_id,
    json_type(j, '$.station') AS k_station,
    json_type(j, '$.hospital') AS k_hospital,
    j->>'$.event_type' AS s_event_type, j->>'$.event_ts' AS s_event_ts, j->>'$.incident_type' AS s_incident_type,
    j->>'$.severity' AS s_severity,
    len(list_filter(json_keys(j), lambda x: x NOT IN ('event_type', 'event_ts', 'incident_id', 'town', 'lat', 'lon', 'incident_type', 'severity', 'call_text', 'is_raining', 'ambulance_id', 'station', 'hospital'))) AS extra
  FROM o
),
r AS (
  SELECT "partition", "offset", CASE
  WHEN j IS NULL THEN 'not one JSON object'
  WHEN extra > 0 THEN 'unknown keys'
  WHEN NOT coalesce(k_event_type = 'VARCHAR' AND s_event_type IN ('call_received', 'ambulance_dispatched',
    'arrived_on_scene', 'departed_scene', 'arrived_hospital', 'ambulance_available'), false)
    THEN 'event_type missing or unknown'
  WHEN NOT coalesce(k_event_ts = 'VARCHAR'
    AND regexp_matches(s_event_ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$')
    AND TRY_CAST(replace(s_event_ts, 'T', ' ') AS TIMESTAMPTZ) IS NOT NULL, false)
    THEN 'event_ts missing or not ISO-8601'
  WHEN NOT (k_incident_type IS NULL OR k_incident_type = 'NULL' OR (k_incident_type = 'VARCHAR' AND s_incident_type IN ('road_accident', 'cardiac',
    'heat_stroke', 'violence', 'fall', 'respiratory', 'maternity', 'other'))) THEN 'incident_type not in vocabulary'
  WHEN NOT (k_severity IS NULL OR k_severity = 'NULL' OR (k_severity = 'VARCHAR' AND s_severity IN ('critical', 'serious', 'moderate',
    'minor'))) THEN 'severity not in vocabulary'
  WHEN NOT (k_lat IS NULL OR k_lat = 'NULL' OR k_lat IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')) THEN 'lat not a number'
  WHEN NOT (k_lon IS NULL OR k_lon = 'NULL' OR k_lon IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')) THEN 'lon not a number'
  WHEN NOT (k_is_raining IS NULL OR k_is_raining = 'NULL' OR k_is_raining = 'BOOLEAN') THEN 'is_raining not a boolean'
  WHEN NOT (k_incident_id IS NULL OR k_incident_id = 'NULL' OR k_incident_id = 'VARCHAR') THEN 'incident_id not a string'
  WHEN NOT (k_town IS NULL OR k_town = 'NULL' OR k_town = 'VARCHAR') THEN 'town not a string'
  WHEN NOT (k_call_text IS NULL OR k_call_text = 'NULL' OR k_call_text = 'VARCHAR') THEN 'call_text not a string'
  WHEN NOT (k_ambulance_id IS NULL OR k_ambulance_id = 'NULL' OR k_ambulance_id = 'VARCHAR') THEN 'ambulance_id not a string'
  WHEN NOT (k_station IS NULL OR k_station = 'NULL' OR k_station = 'VARCHAR') THEN 'station not a string'
  WHEN NOT (k_hospital IS NULL OR k_hospital = 'NULL' OR k_hospital = 'VARCHAR') THEN 'hospital not a string'
  END AS reason FROM k
)
SELECT "partition", "offset", reason IS NULL AS valid, reason FROM r"""
