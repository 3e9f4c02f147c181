"""Live warnings for the dispatch room: units sent out while still busy, and calls that nobody has reached in time.

Each unit's movements, and each incident's earliest call and arrival, are kept
as state. A message may be late by any time: the alerts it brings about are
raised, and those it disproves withdrawn. Changes are appended to a table; an
alert stands as its last change says. How late it is on the stream, which decides
when a call has waited too long, is kept beside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sirenflow.schema import CALL_EVENT, DISPATCH_EVENT, RELEASE_EVENT, SLOW_RESPONSE_MIN
from sirenflow.session import use_utc
from sirenflow.sources.events import parse_events
from sirenflow.streaming.ingest import DEFAULT_INTERVAL, BronzeLocation, check_pairing

ARRIVAL_EVENT = "arrived_on_scene"
_CHANGES = "kind string, incident_id string, ambulance_id string, event_ts timestamp, stands boolean, change long"
_STATE = "seen array<struct<ts: long, second: int, incident_id: string>>, changes long"


def double_bookings(moves: set[tuple]) -> set[tuple]:
    """(incident, time) of dispatches right after a dispatch to another incident, of one unit's moves (time, is dispatch, incident)."""
    ordered = sorted(moves, key=lambda m: (m[0], m[1], m[2] is not None, m[2] or ""))
    return {
        (now[2], now[0]) for before, now in zip(ordered, ordered[1:])
        if before[1] and now[1] and (before[2] is None or now[2] is None or before[2] != now[2])
    }


def slow_calls(times: set[tuple], incident: str, slow_us: int) -> set[tuple]:
    """(incident, time) of a call unless somebody arrived in time, from the earliest call and arrival (time, is arrival, ...)."""
    call, arrival = (min((t[0] for t in times if t[1] == second), default=None) for second in (0, 1))
    in_time = call is not None and arrival is not None and arrival <= call + slow_us
    return set() if call is None or in_time else {(incident, call)}


def _earliest(times: set[tuple]) -> set[tuple]:
    return {min(t for t in times if t[1] == second) for second in {t[1] for t in times}}


def _follow(slow_us: int):
    """Function of the new events of a unit or incident and its state: what changed among its alerts."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kind, name = key
        seen, changes = state.get if state.exists else ([], 0)
        before = {tuple(s) for s in seen}
        after = set(before)
        for batch in batches:
            incidents = batch["incident_id"].where(batch["incident_id"].notna() & (kind == "double_booked"), None)
            after.update(zip(batch["ts"].tolist(), batch["second"].tolist(), incidents.tolist()))
            if kind == "slow":
                after = _earliest(after)
        standing = [double_bookings(s) if kind == "double_booked" else slow_calls(s, name, slow_us) for s in (before, after)]
        rows = [(*alert, stands) for stands, alerts in ((False, standing[0] - standing[1]), (True, standing[1] - standing[0])) for alert in alerts]
        if after != before:
            state.update(([*after], changes + 1))
        if rows:
            df = pd.DataFrame(rows, columns=["incident_id", "event_ts", "stands"])
            df["event_ts"] = pd.to_datetime(df["event_ts"], unit="us", utc=True)
            yield df.assign(kind=kind, ambulance_id=name if kind == "double_booked" else None, change=changes + 1)[
                ["kind", "incident_id", "ambulance_id", "event_ts", "stands", "change"]
            ]

    return follow


def alert_changes(messages: DataFrame, slow_min: float = SLOW_RESPONSE_MIN) -> DataFrame:
    """Alerts raised and withdrawn by a stream of topic records."""

    def part(kind: str, name: str, first: str, second: str):
        counts = F.col(name).isNotNull() & F.col("event_type").isin(first, second)
        return F.when(counts, F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"), (F.col("event_type") == second).cast("int").alias("second")))

    parts = F.array_compact(F.array(
        part("double_booked", "ambulance_id", RELEASE_EVENT, DISPATCH_EVENT), part("slow", "incident_id", CALL_EVENT, ARRIVAL_EVENT)
    ))
    events = parse_events(messages).where("event_ts is not null").select(
        F.inline(parts), F.unix_micros("event_ts").alias("ts"), "incident_id"
    )
    return events.groupBy("kind", "name").applyInPandasWithState(
        _follow(int(slow_min * 60_000_000)), _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout
    )


def _clock(location: BronzeLocation) -> BronzeLocation:
    return BronzeLocation(f"{location.root.rstrip('/')}/clock")


def start_dispatch_alerts(
    messages: DataFrame, location: BronzeLocation, interval: str = DEFAULT_INTERVAL, available_now: bool = False, slow_min: float = SLOW_RESPONSE_MIN
) -> list[StreamingQuery]:
    """Keep the alerts at `location` up to date, and the time of the latest event; restarts there go on where they stopped."""
    check_pairing(messages.sparkSession, location)
    clock = _clock(location)

    def keep(latest: DataFrame, batch: int) -> None:
        latest.write.mode("append").parquet(clock.data)

    writers = [
        parse_events(messages).agg(F.max("event_ts").alias("latest")).writeStream.outputMode("update")
        .option("checkpointLocation", clock.checkpoint).foreachBatch(keep),
        alert_changes(messages, slow_min).writeStream.format("parquet").outputMode("append")
        .option("path", location.data).option("checkpointLocation", location.checkpoint),
    ]
    return [(w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start() for w in writers]


def read_dispatch_alerts(spark: SparkSession, location: BronzeLocation, slow_min: float = SLOW_RESPONSE_MIN) -> DataFrame:
    """(kind, incident_id, ambulance_id, event_ts) of the alerts that stand now."""
    use_utc(spark)
    latest = spark.read.schema("latest timestamp").parquet(_clock(location).data).agg(F.max("latest")).scalar()
    alert = ["kind", "incident_id", "ambulance_id", "event_ts"]
    last = spark.read.schema(_CHANGES).parquet(location.data).groupBy(*alert).agg(F.max_by("stands", "change").alias("stands"))
    waited = F.unix_micros(latest) - F.unix_micros("event_ts") > int(slow_min * 60_000_000)
    return last.where(F.col("stands") & ((F.col("kind") != "slow") | waited)).select(*alert)
