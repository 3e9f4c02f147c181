"""Event messages: parsing payloads into bronze rows, and serialising events back to JSON.

`parse_events` is one function for batch and streaming input, so the bronze
table written by the stream equals a batch replay of the same messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.json_text import with_json_object
from sirenflow.schema import BRONZE_SCHEMA, EVENT_FIELD_NAMES, EVENT_SCHEMA

# Options of the payload reader. ISO-8601 times parse with up to six fraction
# digits; zone-less times are read in the session zone, which jobs pin to UTC.
PAYLOAD_OPTIONS: dict[str, str] = {}

# Timestamp layout of serialised events: six fraction digits, no zone.
EVENT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_events(
    messages: DataFrame, value: str = "value", timestamp: str = "timestamp", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Bronze rows from broker messages: the 13 payload fields, raw text, broker time, event date.

    Nothing is dropped or de-duplicated. Keys match case-sensitively, unknown
    keys are ignored and values are kept as sent. A payload that is not exactly
    one JSON object (empty, truncated, an array, prose, an object followed by
    stray text) gives null fields with its raw text kept. `keep` names further
    columns of the messages that stay beside the bronze columns.
    """
    texts = messages.select(F.col(value).cast("string").alias("raw_json"), F.col(timestamp).alias("kafka_ts"), *keep)
    checked = with_json_object(texts, "raw_json", "_obj")
    payload = F.when(F.col("_obj").isNotNull(), F.from_json(F.col("raw_json"), EVENT_SCHEMA, PAYLOAD_OPTIONS))
    return (
        checked.select(payload.alias("e"), "raw_json", "kafka_ts", *keep)
        .select(*[F.col("e").getField(n).alias(n) for n in EVENT_FIELD_NAMES], "raw_json", "kafka_ts", *keep)
        .withColumn("event_date", F.to_date("event_ts"))
        .select(*BRONZE_SCHEMA.fieldNames(), *keep)
    )


def event_json(df: DataFrame) -> Column:
    """One JSON object per event: the non-null payload fields in declared order.

    Times carry six fraction digits and no zone; doubles are written so they
    read back to the same value.
    """
    fields = []
    for name in EVENT_FIELD_NAMES:
        c = F.col(name)
        if name == "event_ts":
            c = F.date_format(c, EVENT_TS_FORMAT)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def event_lines(events: DataFrame) -> DataFrame:
    """A `line` per parsed event (rows with an event type), repeats kept."""
    return events.where(F.col("event_type").isNotNull()).select(event_json(events).alias("line"))


def keyed_messages(events: DataFrame) -> DataFrame:
    """Topic messages for parsed events: key is the incident id, else the unit id."""
    return events.where(F.col("event_type").isNotNull()).select(
        F.coalesce(F.col("incident_id"), F.col("ambulance_id")).alias("key"),
        event_json(events).alias("value"),
    )
