"""Event schema, label vocabularies and the default thresholds of the dispatch marts.

Everything here is plain data: operators take these as defaults and accept
overrides, so a deployment with other labels or thresholds passes its own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The lifecycle event types, in lifecycle order.
EVENT_TYPES = (
    "call_received",
    "ambulance_dispatched",
    "arrived_on_scene",
    "departed_scene",
    "arrived_hospital",
    "ambulance_available",
)

# Canonical incident types.
INCIDENT_TYPES = (
    "road_accident",
    "cardiac",
    "heat_stroke",
    "violence",
    "fall",
    "respiratory",
    "maternity",
    "other",
)

# Canonical severities, most urgent first (clinical order).
SEVERITIES = ("critical", "serious", "moderate", "minor")

# The five timed stages of an incident: event type -> stitched timestamp column.
STAGES = (
    ("call_received", "ts_call"),
    ("ambulance_dispatched", "ts_dispatch"),
    ("arrived_on_scene", "ts_scene"),
    ("departed_scene", "ts_depart"),
    ("arrived_hospital", "ts_hospital"),
)

RELEASE_EVENT = "ambulance_available"
DISPATCH_EVENT = "ambulance_dispatched"
CALL_EVENT = "call_received"

# Payload fields of an event message, in declared order, with their Spark types.
EVENT_FIELDS = (
    ("event_type", T.StringType()),
    ("event_ts", T.TimestampType()),
    ("incident_id", T.StringType()),
    ("town", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("incident_type", T.StringType()),
    ("severity", T.StringType()),
    ("call_text", T.StringType()),
    ("is_raining", T.BooleanType()),
    ("ambulance_id", T.StringType()),
    ("station", T.StringType()),
    ("hospital", T.StringType()),
)
EVENT_FIELD_NAMES = tuple(name for name, _ in EVENT_FIELDS)

# Incident attributes carried on events; stitching keeps the earliest known value of each.
INCIDENT_ATTRIBUTES = (
    "town",
    "lat",
    "lon",
    "incident_type",
    "severity",
    "call_text",
    "is_raining",
    "ambulance_id",
    "station",
    "hospital",
)

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Bronze: the parsed payload plus the raw text, broker time and the partition date.
BRONZE_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("raw_json", T.StringType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)

# Duration columns of a silver incident: name -> (from stage column, to stage column).
DURATIONS = (
    ("minutes_to_dispatch", "ts_call", "ts_dispatch"),
    ("minutes_to_scene", "ts_call", "ts_scene"),
    ("minutes_on_scene", "ts_scene", "ts_depart"),
    ("minutes_to_hospital", "ts_depart", "ts_hospital"),
    ("total_minutes", "ts_call", "ts_hospital"),
)

SILVER_COLUMNS = (
    ("incident_id",)
    + INCIDENT_ATTRIBUTES
    + tuple(ts for _, ts in STAGES)
    + tuple(name for name, _, _ in DURATIONS)
    + ("event_date",)
)

FACT_COLUMNS = (
    "incident_id",
    "town",
    "incident_type",
    "severity",
    "is_raining",
    "ambulance_id",
    "station",
    "hospital",
    "ts_call",
    "call_hour",
    "call_day",
    "call_month",
    "minutes_to_dispatch",
    "minutes_to_scene",
    "minutes_on_scene",
    "minutes_to_hospital",
    "total_minutes",
    "event_date",
)

# Default thresholds of the marts and alerts.
SLOW_RESPONSE_MIN = 15.0  # a response strictly over this is "over 15 minutes"
ALERT_MEDIAN_MIN = 20.0  # a town median strictly over this alerts
ALERT_PCT_OVER = 80.0  # a share over 15 minutes strictly over this alerts
MIN_TOWN_INCIDENTS = 5  # support needed before a town is ranked or alerted
GOLDEN_HOUR_MIN = 60.0  # call to hospital within this (inclusive) is in the golden hour
CRITICAL = "critical"

# Types of the stored silver table.
SILVER_SCHEMA = (
    "incident_id string, town string, lat double, lon double, incident_type string, severity string, call_text string, "
    "is_raining boolean, ambulance_id string, station string, hospital string, ts_call timestamp, ts_dispatch timestamp, "
    "ts_scene timestamp, ts_depart timestamp, ts_hospital timestamp, minutes_to_dispatch double, minutes_to_scene double, "
    "minutes_on_scene double, minutes_to_hospital double, total_minutes double, event_date date"
)
