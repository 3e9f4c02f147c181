"""Late events merged by date, incidents delivered live, and tables that later sessions find. All rows are made up for the tests."""

import json
import os
import subprocess
import sys
from datetime import datetime, timedelta

from conftest import lifecycle, make_events, sorted_rows
from pyspark.sql import functions as F

from sirenflow.operators.incidents import silver_incidents
from sirenflow.operators.quality import audit_double_booking
from sirenflow.plans.gold import publish_silver
from sirenflow.plans.ingest import dates_of_incidents, merge_late_events
from sirenflow.sources.published import date_folders, publish_tables, read_published
from sirenflow.sources.sinks import store_table
from sirenflow.streaming.dispatch_alerts import read_dispatch_alerts, start_dispatch_alerts
from sirenflow.streaming.finished_incidents import close_incident, read_finished_incidents, start_finished_incidents, tick
from sirenflow.streaming.ingest import TOPIC_RECORD_SCHEMA, BronzeLocation, recorded_topic_stream


def _whole(incident, day, hour=10, **attrs):
    return lifecycle(incident, *[f"{day} {hour:02}:{m:02}:00" for m in (0, 2, 9, 14, 24)], **attrs)


def test_late_events_replace_their_dates_only(spark):
    short = _whole("INC-2", "2026-03-02")
    history = make_events(
        spark, _whole("INC-1", "2026-03-01") + short[:3] + _whole("INC-3", "2026-03-03") + _whole("INC-4", "2026-03-04") + _whole("INC-5", "2026-03-05")
    )
    # INC-2 is completed, INC-3 was called a day earlier, INC-4's scene comes before its call now, INC-6 is new.
    moved = {**_whole("INC-3", "2026-03-03")[0], "event_ts": "2026-03-02 23:50:00"}
    early = {**_whole("INC-4", "2026-03-04")[2], "event_ts": "2026-03-04 09:00:00"}
    late = make_events(spark, short[3:] + [moved, early] + _whole("INC-6", "2026-03-07") + [{"event_type": "ambulance_available"}])
    publish_silver(history)
    dates = dates_of_incidents(history)
    before = read_published(spark, "incidents").inputFiles()
    for new in (late, late, late.limit(0)):
        merged = merge_late_events(history, dates, new)
    expected = sorted_rows(silver_incidents(history.unionByName(late)).collect())
    assert sorted_rows(merged.collect()) == expected and {r[0] for r in expected} == {"INC-1", "INC-2", "INC-3", "INC-5", "INC-6"}
    # Dates without late events are the files of the first build.
    after = set(merged.inputFiles())
    assert {f for f in before if "2026-03-01" in f or "2026-03-05" in f} == after & set(before)


def test_new_sessions_find_published_tables(spark, tmp_path):
    """Only the checkpoint folder is configured; each session then has a folder of its own in it."""
    script = """
import sys
from pyspark.sql import SparkSession
from sirenflow.session import run_dir
from sirenflow.sources.published import publish_tables, read_published
from sirenflow.sources.sinks import store_table
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
if sys.argv[2] == "write":
    path = run_dir(spark, "numbers")
    publish_tables(spark, {"numbers": (path, store_table(spark.range(7), path))})
else:
    print("rows", read_published(spark, "numbers").count())
"""
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    runs = [
        subprocess.run([sys.executable, "-c", script, str(tmp_path), step], env=env, capture_output=True, text=True, timeout=300) for step in ("write", "read")
    ]
    assert "rows 7" in runs[1].stdout, runs[0].stderr[-2000:] + runs[1].stderr[-2000:]


def test_date_folders(spark, tmp_path):
    store_table(spark.range(3).withColumn("event_date", F.lit("2026-01-01").cast("date")), f"{tmp_path}/t", partition_by="event_date")
    assert [p.rsplit("/", 1)[1] for p in date_folders(spark, f"{tmp_path}/t")] == ["event_date=2026-01-01"]


START = datetime(2026, 3, 1, 10)


def _land(spark, topic, offset, *events):
    """Record messages given as (minutes after START, incident, stage or payload)."""
    rows = []
    for i, (minutes, incident, stage) in enumerate(events):
        at = START + timedelta(minutes=minutes)
        body = {"incident_id": incident, "event_type": stage, "event_ts": at.isoformat(), "town": f"T{minutes}"}
        rows.append(("t", (offset + i) % 3, offset + i, at.isoformat(), None, json.dumps(body) if stage else "junk"))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string, key string, value string")
    df.withColumn("timestamp", F.to_timestamp("timestamp")).select(*TOPIC_RECORD_SCHEMA.names).coalesce(1).write.mode("append").parquet(topic)


STAGES = ("call_received", "ambulance_dispatched", "arrived_on_scene", "departed_scene", "arrived_hospital")


def test_incidents_come_out_once_as_they_close(spark, tmp_path):
    topic, location = f"{tmp_path}/topic", BronzeLocation(f"{tmp_path}/finished")

    def run():
        start_finished_incidents(recorded_topic_stream(spark, topic), location, available_now=True).awaitTermination()
        return {r.incident_id: (r.outcome, r.closed_at, r.town, r.ts_hospital) for r in read_finished_incidents(spark, location).collect()}

    # "a" ends at minute 30; the stream is an hour further on. "b" lacks a stage, and its first message is not its call.
    _land(spark, topic, 0, *[(10 * k - 10, "a", s) for k, s in enumerate(STAGES)], *[(k, "b", s) for k, s in enumerate(STAGES[1:])], (90, None, None))
    done = {"a": ("complete", START + timedelta(minutes=30), "T-10", START + timedelta(minutes=30))}
    assert run() == done
    # Late and repeated messages of "a" change nothing, also after a restart; "b" is completed just in time, "c" too late.
    _land(spark, topic, 20, (95, "a", "arrived_hospital"), (96, "a", "call_received"), (360, "b", "call_received"), *[(100, "c", s) for s in STAGES[:4]])
    _land(spark, topic, 30, (460.001, "c", "arrived_hospital"), (90, "d", None), (480, None, None))
    done["b"] = ("complete", START + timedelta(minutes=360), "T0", START + timedelta(minutes=3))
    done["c"] = ("timed_out", START + timedelta(minutes=460), "T100", None)
    assert run() == done
    tick(spark, topic, datetime(2027, 1, 1))
    assert run() == done
    assert read_finished_incidents(spark, location).count() == 3


def test_closing_takes_messages_in_their_order_on_the_topic():
    def message(at, part, place, stage, town="T"):
        return (at, part, place, stage, at, town, None)

    stages = [message(10 + k, 0, k, s) for k, s in enumerate(STAGES)]
    assert close_incident(stages[::-1], 100) == ("complete", 14, stages)
    # Of two messages at one time, the one of the lower partition comes first.
    tie = message(14, 1, 0, "call_received", "other")
    assert close_incident([tie, *stages], 100)[2] == stages
    assert close_incident(stages, 4)[0] == "complete" and close_incident(stages, 3) == ("timed_out", 13, stages[:4])


def test_publishing_replaces_the_version_before(spark, tmp_path):
    for n in (4, 2):
        publish_tables(spark, {"few": (f"{tmp_path}/{n}", store_table(spark.range(n), f"{tmp_path}/{n}"))})
    assert read_published(spark, "few").count() == 2


def test_alerts_are_raised_and_withdrawn(spark, tmp_path):
    topic, location, sent = f"{tmp_path}/topic", BronzeLocation(f"{tmp_path}/alerts"), []

    def run(*events):
        """Send events given as (minutes after START, type, incident, unit); returns the alerts that stand."""
        bodies = [{"event_ts": (START + timedelta(minutes=m)).isoformat(), "event_type": t, "incident_id": i, "ambulance_id": u} for m, t, i, u in events]
        rows = [("t", 0, len(sent) + k, "2026-03-01T12:00:00", None, json.dumps(b)) for k, b in enumerate(bodies)]
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string, key string, value string")
        df.withColumn("timestamp", F.to_timestamp("timestamp")).select(*TOPIC_RECORD_SCHEMA.names).coalesce(1).write.mode("append").parquet(topic)
        sent.extend(events)
        for query in start_dispatch_alerts(recorded_topic_stream(spark, topic), location, available_now=True):
            query.awaitTermination()
        found = {(r.kind, r.incident_id, r.ambulance_id, r.event_ts) for r in read_dispatch_alerts(spark, location).collect()}
        moves = [{"event_ts": str(START + timedelta(minutes=m)), "event_type": t, "incident_id": i, "ambulance_id": u} for m, t, i, u in sent]
        audited = audit_double_booking(make_events(spark, moves)).collect()
        assert {f[1:] for f in found if f[0] == "double_booked"} == {(r.incident_id, r.ambulance_id, r.event_ts) for r in audited}
        return {(kind, incident, (ts - START) / timedelta(minutes=1)) for kind, incident, _, ts in found}

    out, free, call, there = "ambulance_dispatched", "ambulance_available", "call_received", "arrived_on_scene"
    # "a" has waited for just 15 minutes, and "b" for less.
    assert run((0, call, "a", None), (2, out, "a", "u"), (5, call, "b", None), (15, out, "b", "u")) == {("double_booked", "b", 15)}
    assert run((15.1, free, None, "v")) == {("double_booked", "b", 15), ("slow", "a", 0)}
    # u had been released in between, and "a" was reached; the call of "b" was earlier than thought.
    assert run((10, free, None, "u"), (15, there, "a", "u"), (-1, call, "b", None)) == {("slow", "b", -1)}
    assert run((16, there, "b", "u"), (2, out, "a", "u"), (3, out, None, "u")) == {("slow", "b", -1), ("double_booked", None, 3)}
    assert run((14, there, "b", "u")) == {("double_booked", None, 3)}
