"""Incidents delivered once each, as they end, from the event stream.

Each open incident's events are kept as state until the stream has surely passed
its close: the message that completed its five stages, or the end of its time.
Surely means that the watermark on broker times lies behind it, so messages of
several partitions may arrive in any order. Of a closed incident only its id is
kept, so that late and repeated messages don't open it again.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sirenflow.schema import STAGES
from sirenflow.session import use_utc
from sirenflow.sources.events import parse_events
from sirenflow.streaming.ingest import DEFAULT_INTERVAL, TOPIC_RECORD_SCHEMA, BronzeLocation, check_pairing

OPEN_HOURS = 6
# How far apart in broker time messages may arrive out of order.
DISORDER = "10 minutes"

_STAGE_TIMES = [name for _, name in STAGES]
FINISHED_SCHEMA = "incident_id string, outcome string, closed_at timestamp, town string, severity string, " + ", ".join(
    f"{name} timestamp" for name in _STAGE_TIMES
)
# An event as first seen: when and where the broker took it, and what it says. Times are microseconds.
_SEEN = "struct<at: long, part: int, place: long, event_type: string, event_us: long, town: string, severity: string>"


def close_incident(seen: list[tuple], open_us: int) -> tuple[str, int, list[tuple]]:
    """(outcome, closing time, events that count) of an incident's events, given what is known so far."""
    ordered = sorted(seen, key=lambda e: e[:3])
    ends, missing = ordered[0][0] + open_us, {stage for stage, _ in STAGES}
    for place, event in enumerate(ordered):
        if event[0] > ends:
            return "timed_out", ends, ordered[:place]
        missing.discard(event[3])
        if not missing:
            return "complete", event[0], ordered[: place + 1]
    return "timed_out", ends, ordered


def _first_known(events: list[tuple], field: int) -> str | None:
    return min(((e[4], e[field]) for e in events if e[field] is not None), default=(0, None))[1]


def _finished_row(incident: str, seen: list[tuple], open_us: int) -> pd.DataFrame:
    outcome, closed, events = close_incident(seen, open_us)
    times = {name: min((e[4] for e in events if e[3] == stage), default=None) for stage, name in STAGES}
    row = {"incident_id": incident, "outcome": outcome, "closed_at": closed, "town": _first_known(events, 5), "severity": _first_known(events, 6)}
    df = pd.DataFrame([row | times])
    for name in ("closed_at", *_STAGE_TIMES):
        df[name] = pd.to_datetime(df[name].astype("Int64"), unit="us", utc=True)
    return df


def _follow(open_us: int):
    """Function of an incident's new messages and its state (closed, seen): a row when it has surely closed."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        closed, seen = state.get if state.exists else (False, [])
        if state.hasTimedOut:
            state.update((True, []))
            yield _finished_row(key[0], [tuple(e) for e in seen], open_us)
            return
        if closed:
            return
        # Of messages that say the same, the first one counts.
        first = {tuple(e)[3:]: tuple(e)[:3] for e in seen}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                at, said = row[1:4], row[4:8]
                first[said] = min(first.get(said, at), at)
        events = [(*at, *said) for said, at in first.items()]
        state.update((False, events))
        # Timers count whole milliseconds, and have to lie ahead of the watermark.
        ends_ms = close_incident(events, open_us)[1] // 1000 + 1
        state.setTimeoutTimestamp(max(ends_ms, state.getCurrentWatermarkMs() + 1))

    return follow


def finished_incidents(messages: DataFrame, open_hours: float = OPEN_HOURS, disorder: str = DISORDER) -> DataFrame:
    """One row per incident of a stream of topic records, once it has closed.

    It closes as complete with the message, in order of broker time, partition
    and offset, after which all five stages have occurred; or as timed_out
    `open_hours` after its first message. Attributes and stage times follow the
    rules of `stitch_incidents`, from the messages up to the close alone.
    """
    parsed = parse_events(messages, keep=("partition", "offset"))
    # The test names the time so that it stays above the watermark, which messages without an incident move, too.
    counts = F.when(F.col("kafka_ts").isNotNull() & F.col("event_ts").isNotNull(), F.col("incident_id")).isNotNull()
    events = parsed.withWatermark("kafka_ts", disorder).where(counts).select(
        "incident_id", F.unix_micros("kafka_ts").alias("at"), "partition", "offset",
        "event_type", F.unix_micros("event_ts").alias("event_us"), "town", "severity", "kafka_ts",
    )
    return events.groupBy("incident_id").applyInPandasWithState(
        _follow(int(open_hours * 3_600_000_000)), FINISHED_SCHEMA, f"closed boolean, seen array<{_SEEN}>", "append", GroupStateTimeout.EventTimeTimeout
    )


def tick(spark: SparkSession, folder: str, time: datetime) -> None:
    """Append a message without an incident to a folder of topic records, to tell streams how late it is."""
    use_utc(spark)
    micros = (time.replace(tzinfo=time.tzinfo or timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    record = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("timestamp"))
    fields = [F.col(f.name) if f.name in record.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD_SCHEMA]
    record.select(*fields).write.mode("append").parquet(folder)


def start_finished_incidents(
    messages: DataFrame,
    location: BronzeLocation,
    interval: str = DEFAULT_INTERVAL,
    available_now: bool = False,
    open_hours: float = OPEN_HOURS,
    disorder: str = DISORDER,
) -> StreamingQuery:
    """Append finished incidents to `location`; a restart there loses none and delivers none twice.

    On a quiet topic the clock stands still, and incidents stay open; a `tick` moves it.
    """
    check_pairing(messages.sparkSession, location)
    writer = (
        finished_incidents(messages, open_hours, disorder)
        .writeStream.format("parquet").outputMode("append").option("checkpointLocation", location.checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start(location.data)


def read_finished_incidents(spark: SparkSession, location: BronzeLocation) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(FINISHED_SCHEMA).parquet(location.data)
