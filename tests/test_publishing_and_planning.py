"""Published tables, merged silver, curated incidents, the fleet board, and station planning, on small made-up rows."""

from datetime import datetime

import pytest
from conftest import lifecycle, make_events, sorted_rows
from pyspark.sql import functions as F

from sirenflow.operators import fleet, marts
from sirenflow.operators.incidents import silver_incidents
from sirenflow.plans.ingest import merge_silver
from sirenflow.plans.publishing import curated
from sirenflow.sources.published import publish_tables, read_published
from sirenflow.sources.sinks import store_table
from sirenflow.streaming.fleet_board import read_fleet_board, start_fleet_board
from sirenflow.streaming.ingest import BronzeLocation, recorded_topic_stream


def _whole(incident, day="2026-03-02", hour=10, minutes=9, **attrs):
    """Events of an incident whose unit arrives `minutes` after the call."""
    times = [f"{day} {hour:02}:{m:02}:00" for m in (0, 2, minutes, minutes + 5, minutes + 15)]
    return lifecycle(incident, *times, **attrs)


def test_published_tables_are_replaced_together(spark, tmp_path):
    before = spark.conf.get("sirenflow.lake.dir")
    spark.conf.set("sirenflow.lake.dir", str(tmp_path))
    try:
        for version, rows in enumerate([5, 3, 0]):
            path = f"{tmp_path}/v{version}"
            publish_tables(spark, {"numbers": (path, store_table(spark.range(rows), path))})
            assert read_published(spark, "numbers").count() == rows
            assert read_published(spark, "numbers").columns == ["id"]
        # A version that was written but never published changes nothing.
        store_table(spark.range(9), f"{tmp_path}/unpublished")
        assert read_published(spark, "numbers").count() == 0
        with pytest.raises(LookupError):
            read_published(spark, "letters")
    finally:
        spark.conf.set("sirenflow.lake.dir", before)


def test_merge_equals_a_rebuild(spark):
    late = _whole("INC-2")
    old = make_events(spark, _whole("INC-1") + late[:3] + _whole("INC-3"))
    # INC-2 is completed, INC-3 turns out to have been called a day earlier, INC-4 is new; repeats change nothing.
    moved = {**_whole("INC-3")[0], "event_ts": "2026-03-01 23:00:00"}
    new = make_events(spark, late[2:] + [moved] + _whole("INC-4") + _whole("INC-1")[:1])
    rebuilt = sorted_rows(silver_incidents(old.unionByName(new)).collect())
    merged = merge_silver(silver_incidents(old), old, new)
    assert sorted_rows(merged.collect()) == rebuilt and len(rebuilt) == 4
    assert sorted_rows(merge_silver(merged, old.unionByName(new), new).collect()) == rebuilt


def test_curated_incidents(spark):
    events = make_events(
        spark,
        _whole("a", incident_type=" Heart ", severity="URGENT") + _whole("b", town=None, incident_type="kite", severity=None)
        + _whole("c"),
    )
    got = {r.incident_id: (r.type, r.level, r.accepted, r.reasons) for r in curated(silver_incidents(events)).collect()}
    assert got == {
        "a": ("cardiac", "serious", True, []),
        "b": (None, None, False, ["no_town", "bad_type", "bad_severity"]),
        "c": ("cardiac", "critical", True, []),
    }


def test_hourly_norm_takes_the_same_hour_of_four_weeks(spark):
    # Five calls of 10 minutes on the Mondays before; calls of other hours, days and a fifth week don't count.
    norm = [("2026-03-02", 10), ("2026-03-09", 10), ("2026-03-16", 10), ("2026-03-23", 10), ("2026-03-23", 10)]
    other = [("2026-02-23", 10), ("2026-03-23", 11), ("2026-03-24", 10)]
    rows = [(d, h, 10.0) for d, h in norm] + [(d, h, 1.0) for d, h in other] + [("2026-03-30", 10, 15.01)]
    silver = spark.createDataFrame([("T", f"{d} {h}:30:00", m) for d, h, m in rows], "town string, t string, minutes_to_scene double")
    silver = silver.withColumn("ts_call", F.to_timestamp("t"))
    last = marts.town_hourly_norm_alerts(silver).where("day = '2026-03-30'").first()
    assert (last.incidents, last.norm_incidents, last.norm_median_min, last.alert) == (1, 5, 10.0, True)
    equal = silver.withColumn("minutes_to_scene", F.least("minutes_to_scene", F.lit(15.0)))
    assert marts.town_hourly_norm_alerts(equal).where("alert").count() == 0


def _moves(unit, *steps):
    types = {"out": "ambulance_dispatched", "free": "ambulance_available"}
    return [{"ambulance_id": unit, "event_type": types[kind], "event_ts": f"2026-03-{ts}:00", "station": "elsewhere"} for kind, ts in steps]


def test_station_is_empty_while_all_its_units_are_out(spark):
    units = spark.createDataFrame([("u1", "A"), ("u2", "A"), ("u3", "B"), ("u4", "B")], "ambulance_id string, station string")
    events = make_events(
        spark,
        # Released and sent out again at once: the period goes on, past midnight.
        _moves("u1", ("out", "01 22:00"), ("free", "01 23:50"), ("out", "01 23:50"), ("free", "02 00:30"))
        + _moves("u2", ("out", "01 23:00"), ("free", "02 01:00"), ("out", "02 02:00"))
        + _moves("u3", ("out", "01 22:00"), ("free", "01 23:00"))
        + _moves("unknown", ("out", "01 22:00"), ("free", "01 23:00")),
    )
    rows = [tuple(r) for r in fleet.station_empty_periods(events, units).collect()]
    assert rows == [("A", datetime(2026, 3, 1, 23), datetime(2026, 3, 2, 0, 30), 90.0)]


def test_fleet_board_resumes_and_ignores_late_events(spark, tmp_path):
    location, topic = BronzeLocation(f"{tmp_path}/board"), f"{tmp_path}/topic"

    def land(offset, *events):
        rows = [
            ("t", 0, offset + i, '{"ambulance_id": "%s", "event_type": "%s", "event_ts": "2026-03-01T%s:00", "incident_id": "%s"}' % e)
            for i, e in enumerate(events)
        ]
        schema = "topic string, partition int, offset long, value string"
        recorded = spark.createDataFrame(rows, schema).withColumns({"timestamp": F.current_timestamp(), "key": F.lit("k")})
        recorded.select("topic", "partition", "offset", "timestamp", "key", "value").write.mode("append").parquet(topic)
        start_fleet_board(recorded_topic_stream(spark, topic), location, available_now=True).awaitTermination()
        return {r.ambulance_id: (r.event_type, r.incident_id, r.is_free) for r in read_fleet_board(spark, location).collect()}

    first = land(0, ("u1", "ambulance_dispatched", "10:00", "i1"), ("u2", "ambulance_available", "10:00", ""))
    assert first == {"u1": ("ambulance_dispatched", "i1", False), "u2": ("ambulance_available", "", True)}
    # u1's late event doesn't set it back; u2 is sent out in the instant of its release.
    second = land(2, ("u1", "ambulance_available", "09:00", ""), ("u2", "ambulance_dispatched", "10:00", "i2"), ("u3", "tea_break", "11:00", ""))
    assert second == {"u1": ("ambulance_dispatched", "i1", False), "u2": ("ambulance_dispatched", "i2", False)}
