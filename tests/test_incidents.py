"""Stitching, durations, the quality gate and the marts on hand-made incidents."""

from pyspark.sql import functions as F

from conftest import lifecycle, make_events
from sirenflow.operators import incidents, marts, quality

NORMAL = lifecycle("INC-20260101-0001", "2026-01-01 10:00:00.9", "2026-01-01 10:02:01.1", "2026-01-01 10:12:30",
                   "2026-01-01 10:22:30", "2026-01-01 11:00:00")


def silver_of(spark, rows):
    return incidents.silver_incidents(make_events(spark, rows))


def test_durations_cut_to_whole_seconds(spark):
    row = silver_of(spark, NORMAL).first()
    assert (row.minutes_to_dispatch, row.minutes_to_scene, row.minutes_on_scene, row.minutes_to_hospital,
            row.total_minutes) == (2.02, 12.5, 10.0, 37.5, 60.0)
    assert str(row.event_date) == "2026-01-01"


def test_gate_drops_incomplete_and_zero_response(spark):
    missing = lifecycle("INC-20260101-0002", "2026-01-01 10:00:00", "2026-01-01 10:01:00", "2026-01-01 10:05:00",
                        "2026-01-01 10:10:00")
    zero = lifecycle("INC-20260101-0003", "2026-01-01 10:00:00.1", "2026-01-01 10:00:00.2",
                     "2026-01-01 10:00:00.9", "2026-01-01 10:10:00", "2026-01-01 10:20:00")
    ids = [r.incident_id for r in silver_of(spark, NORMAL + missing + zero).collect()]
    assert ids == ["INC-20260101-0001"]
    recon = incidents.build_reconciliation(make_events(spark, NORMAL + missing + zero)).first()
    assert (recon.incidents_in, recon.incidents_clean, recon.incidents_dropped) == (3, 1, 2)


def test_late_stage_completes_incident_on_rebuild(spark):
    early = lifecycle("INC-20260101-0004", "2026-01-01 10:00:00", "2026-01-01 10:01:00", "2026-01-01 10:05:00",
                      "2026-01-01 10:10:00")
    assert silver_of(spark, early).count() == 0
    late = lifecycle("INC-20260101-0004", "2026-01-01 10:00:00", hospital="2026-01-01 10:30:00")[1:]
    assert silver_of(spark, early + late).count() == 1


def test_scene_before_dispatch_passes_gate_but_fails_lifecycle_audit(spark):
    rows = lifecycle("INC-20260101-0005", "2026-01-01 10:00:00", "2026-01-01 10:08:00", "2026-01-01 10:06:00",
                     "2026-01-01 10:20:00", "2026-01-01 10:40:00")
    assert silver_of(spark, rows).count() == 1
    bad = quality.audit_lifecycle(make_events(spark, rows)).first()
    assert bad.stages == ["call_received", "arrived_on_scene", "ambulance_dispatched", "departed_scene",
                          "arrived_hospital"]


def test_repeated_stage_earliest_wins_and_is_audited(spark):
    again = dict(NORMAL[1], event_ts="2026-01-01 10:02:31.1", ambulance_id="AMB-AAA-2")
    row = silver_of(spark, NORMAL + [again]).first()
    assert row.ambulance_id == "AMB-AAA-1" and row.minutes_to_dispatch == 2.02
    assert quality.audit_lifecycle(make_events(spark, NORMAL + [again])).count() == 1
    assert quality.audit_lifecycle(make_events(spark, NORMAL)).count() == 0


def test_conflicting_attribute_takes_earliest_then_smaller(spark):
    rows = [dict(r) for r in NORMAL]
    rows[1]["town"] = "Town Z"
    row = silver_of(spark, rows).first()
    assert row.town == "Town A"
    tie = [dict(r) for r in NORMAL] + [dict(NORMAL[0], town="Town 0", call_text=None)]
    assert silver_of(spark, tie).first().town == "Town 0"


def test_midnight_incident_is_dated_by_call(spark):
    rows = lifecycle("INC-20260101-0006", "2026-01-01 23:55:00", "2026-01-01 23:57:00", "2026-01-02 00:05:00",
                     "2026-01-02 00:15:00", "2026-01-02 00:40:00")
    events = make_events(spark, rows)
    assert events.select("event_date").distinct().count() == 2
    row = silver_of(spark, rows).first()
    assert str(row.event_date) == "2026-01-01" and row.total_minutes == 45.0


def test_release_events_do_not_make_incidents(spark):
    release = {"event_type": "ambulance_available", "event_ts": "2026-01-01 11:30:00", "ambulance_id": "AMB-AAA-1"}
    assert silver_of(spark, NORMAL + [release]).count() == 1
    assert incidents.stitch_incidents(make_events(spark, NORMAL + [release])).count() == 1


def test_repeated_rows_change_nothing(spark):
    once = silver_of(spark, NORMAL).collect()
    thrice = silver_of(spark, NORMAL * 3).collect()
    assert once == thrice


def _fact_from_values(spark, groups):
    """A fact table with given minutes_to_scene per (town, severity, total) built directly."""
    rows = []
    n = 0
    for town, minutes, severity, total in groups:
        for m in minutes:
            n += 1
            rows.append((f"INC-{n:05d}", town, "cardiac", severity, False, "AMB-AAA-1", "Station A", "Hospital A",
                         "2026-03-05 08:00:00", m, total))
    df = spark.createDataFrame(rows, "incident_id string, town string, incident_type string, severity string, "
                                     "is_raining boolean, ambulance_id string, station string, hospital string, "
                                     "ts string, minutes_to_scene double, total_minutes double")
    return df.select(
        "incident_id", "town", "incident_type", "severity", "is_raining", "ambulance_id", "station", "hospital",
        F.to_timestamp("ts").alias("ts_call"), F.lit(8).cast("bigint").alias("call_hour"),
        F.lit("Thursday").alias("call_day"), F.date_trunc("month", F.to_timestamp("ts")).alias("call_month"),
        F.lit(1.0).alias("minutes_to_dispatch"), "minutes_to_scene", F.lit(5.0).alias("minutes_on_scene"),
        F.lit(10.0).alias("minutes_to_hospital"), "total_minutes", F.to_date("ts").alias("event_date"),
    )


def test_quantiles_interpolate(spark):
    fact = _fact_from_values(spark, [("T", [float(x) for x in range(1, 11)], "minor", 30.0)])
    row = marts.response_by_town(fact).first()
    assert (row.median_response_min, row.p90_response_min, row.avg_response_min) == (5.5, 9.1, 5.5)


def test_strict_thresholds_do_not_alert(spark):
    # 5 incidents: median 20.0, 80 % strictly over 15 (15.0 itself is not over).
    fact = _fact_from_values(spark, [("Edge", [15.0, 20.0, 20.0, 25.0, 30.0], "minor", 30.0),
                                     ("Slow", [21.0] * 5, "minor", 30.0)])
    stats = {r.town: r for r in marts.town_stats(fact).collect()}
    assert stats["Edge"].median_response_min == 20.0 and stats["Edge"].pct_over_15min == 80.0
    assert [r.town for r in marts.spike_alerts(marts.town_stats(fact)).collect()] == ["Slow"]


def test_support_and_tied_ranks(spark):
    fact = _fact_from_values(spark, [
        ("A", [21.04] * 5, "minor", 30.0), ("B", [20.96] * 5, "minor", 30.0), ("C", [19.0] * 5, "minor", 30.0),
        ("D", [50.0] * 4, "minor", 30.0),
    ])
    ranks = {r.town: r.worst_rank for r in marts.coverage_gaps(marts.town_stats(fact)).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_month_without_critical_case(spark):
    fact = _fact_from_values(spark, [("A", [10.0, 12.0], "minor", 40.0)])
    row = marts.golden_hour(fact).first()
    assert (row.critical_incidents, row.golden_hour_pct, row.median_critical_total_min) == (0, None, None)
    crit = _fact_from_values(spark, [("A", [10.0, 12.0], "critical", 60.0), ("A", [10.0], "critical", 61.0)])
    row = marts.golden_hour(crit).first()
    assert (row.critical_incidents, row.golden_hour_pct) == (3, 66.7)


def test_alert_digest_lines_and_empty(spark):
    fact = _fact_from_values(spark, [("Zed", [25.5] * 5, "minor", 30.0), ("Abe", [25.5] * 5, "minor", 30.0),
                                     ("Fast", [5.0] * 5, "minor", 30.0)])
    digest = marts.alert_digest(marts.spike_alerts(marts.town_stats(fact))).first()
    assert digest.alert_count == 2
    assert digest.alert_lines == ["- Abe: median 25.5 min, 100.0% over 15 min",
                                  "- Zed: median 25.5 min, 100.0% over 15 min"]
    assert digest.message.split("\n")[1:] == digest.alert_lines
    calm = _fact_from_values(spark, [("Fast", [5.0] * 5, "minor", 30.0)])
    assert marts.alert_digest(marts.spike_alerts(marts.town_stats(calm))).count() == 0


def test_unpivot_then_stitch_returns_incident(spark):
    silver = silver_of(spark, NORMAL)
    back = incidents.stitch_incidents(incidents.lifecycle_unpivot(silver)).collect()
    assert back == silver.select(*incidents.STITCHED_COLUMNS).collect()


def test_silver_ignores_row_order_and_partitioning(spark, lake_small):
    from sirenflow.sources import tables

    events = tables.event_log(spark, lake_small)
    base = sorted(incidents.silver_incidents(events).collect())
    shuffled = events.unionByName(events).repartition(7, "raw_json").orderBy(F.rand(3))
    assert sorted(incidents.silver_incidents(shuffled).collect()) == base


def test_silver_write_counts_match_reconciliation(spark, lake_small):
    from sirenflow.plans.gold import write_silver
    from sirenflow.session import run_dir
    from sirenflow.sources import tables

    events = tables.event_log(spark, lake_small)
    stored, counts = write_silver(events, run_dir(spark, "silver"))
    recon = incidents.build_reconciliation(events).first().asDict()
    assert counts == recon
    assert stored.count() == recon["incidents_clean"]
    assert sorted(stored.collect()) == sorted(incidents.silver_incidents(events).collect())


def test_norm_spike_alert_thresholds(spark):
    daily = spark.createDataFrame(
        [("A", "2026-03-31", 3, 30.0, 10, 19.9), ("B", "2026-03-31", 3, 30.0, 10, 20.0),
         ("C", "2026-03-31", 2, 60.0, 50, 10.0), ("D", "2026-03-31", 5, 60.0, 9, 10.0),
         ("E", "2026-03-31", 5, 60.0, 12, None), ("F", "2026-03-31", 3, 29.96, 10, 19.96)],
        "town string, day string, day_incidents long, day_median double, norm_incidents long, norm_median double",
    )
    alerts = marts.norm_spike_alerts(daily).collect()
    # Rounded to one decimal, F's medians would be exactly 1.5 times apart.
    assert sorted((a.town, a.ratio) for a in alerts) == [("A", 1.51), ("F", 1.5)]


def test_lake_health_reports_empty_silver_as_error(spark):
    empty = silver_of(spark, NORMAL).where(F.lit(False))
    row = marts.lake_health(empty).first()
    assert (row.row_count, row.latest_event_date, row.status) == (0, None, "error")
    row = marts.lake_health(silver_of(spark, NORMAL)).first()
    assert (row.row_count, str(row.latest_event_date), row.status) == (1, "2026-01-01", "ok")
