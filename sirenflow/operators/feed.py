"""Operators over the raw event feed: counts, lateness, replay order and call numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.numeric import exact_minutes_between
from sirenflow.operators.ordering import with_position, with_position_within
from sirenflow.schema import CALL_EVENT


def feed_summary(events: DataFrame) -> DataFrame:
    """Events, calls and unparsed payloads in a feed; repeated rows count each time."""
    return events.agg(
        F.count("event_type").alias("events"),
        F.count_if(F.col("event_type") == CALL_EVENT).alias("calls"),
        F.count_if(F.col("event_type").isNull()).alias("unparsed"),
    )


def late_arrival_profile(events: DataFrame, late_after_min: float = 60.0) -> DataFrame:
    """Per bronze date partition: events, late arrivals (broker time over an hour after the event)
    and the worst broker delay in minutes."""
    delay = exact_minutes_between(F.col("event_ts"), F.col("kafka_ts"))
    return (
        events.where(F.col("event_date").isNotNull())
        .select("event_date", delay.alias("delay"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > late_after_min).alias("late_events"),
            F.max("delay").alias("max_delay_min"),
        )
    )


def replay_order(events: DataFrame) -> DataFrame:
    """Events numbered for replay: by time, then incident id (missing first), then event type.

    Unit id and payload break the remaining ties, so a replay is repeatable.
    """
    timed = events.where(F.col("event_ts").isNotNull()).select(
        "event_ts", "incident_id", "event_type", "ambulance_id", "raw_json"
    )
    order = [
        F.col("event_ts"),
        F.coalesce(F.col("incident_id"), F.lit("")),
        F.col("event_type"),
        F.col("ambulance_id"),
        F.col("raw_json"),
    ]
    return with_position(timed, order).select(
        "position", "event_ts", "incident_id", "event_type", "ambulance_id", "raw_json"
    )


def daily_incident_ids(events: DataFrame, digits: int = 4) -> DataFrame:
    """Number each day's calls in time order as INC-yyyyMMdd-nnnn (at least `digits` digits).

    Calls with the same raw payload count once; equal times are ordered by the payload.
    """
    calls = (
        events.where((F.col("event_type") == CALL_EVENT) & F.col("event_ts").isNotNull())
        .select("raw_json", "event_ts")
        .dropDuplicates(["raw_json"])
        .withColumn("_day", F.to_date("event_ts"))
    )
    numbered = with_position_within(calls, ["_day"], [F.col("event_ts"), F.col("raw_json")], "_n")
    new_id = F.format_string(f"INC-%s-%0{digits}d", F.date_format("_day", "yyyyMMdd"), F.col("_n"))
    return numbered.select("raw_json", "event_ts", new_id.alias("new_incident_id"))
