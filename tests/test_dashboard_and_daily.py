"""Dashboard slices and metrics, the JSON-lines export, and the daily run's stop-on-failure rule."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import lifecycle, make_events
from sirenflow.operators import dashboard, incidents
from sirenflow.plans import daily
from sirenflow.plans.gold import lake_fact
from sirenflow.session import run_dir
from sirenflow.sources import tables
from sirenflow.sources.events import event_lines


def test_empty_sets_select_nothing_and_empty_slice_has_null_stats(spark, lake_small):
    fact = lake_fact(spark, lake_small)
    assert dashboard.slice_incidents(fact, severities=[]).count() == 0
    kpi = dashboard.kpi_summary(fact, types=[]).first()
    assert kpi.incidents == 0 and kpi.total_incidents == fact.count()
    assert (kpi.median_response_min, kpi.p90_response_min, kpi.golden_hour_pct) == (None, None, None)
    assert kpi.towns == 0


def test_weather_slices_partition_the_fact(spark, lake_small):
    fact = lake_fact(spark, lake_small)
    rainy = dashboard.slice_incidents(fact, weather="rainy").count()
    dry = dashboard.slice_incidents(fact, weather="dry").count()
    assert rainy + dry == fact.count()
    with pytest.raises(ValueError):
        dashboard.slice_predicate(weather="snowy")


def test_upper_rank_p90_brute_force(spark, lake_small):
    fact = lake_fact(spark, lake_small)
    per_town = {}
    for r in fact.where("town IS NOT NULL").collect():
        per_town.setdefault(r.town, []).append(r.minutes_to_scene)
    got = {r.town: (r.p90_upper_min, r.incidents) for r in dashboard.town_p90_upper(fact).collect()}
    import math

    for town, values in per_town.items():
        values.sort()
        want = round(round(values[math.ceil(0.9 * (len(values) - 1))], 6) + 1e-12, 1)
        assert got[town] == (want, len(values))


def test_dense_hours_cover_the_day(spark, lake_small):
    rows = dashboard.hourly_demand_dense(lake_fact(spark, lake_small)).collect()
    assert [r.call_hour for r in rows] == list(range(24))
    assert all(r.avg_response_min is None for r in rows if r.incidents == 0)


def test_heatmap_has_no_nulls(spark, lake_small):
    grid = dashboard.station_heatmap(lake_fact(spark, lake_small))
    assert grid.columns == ["station"] + [f"h{h:02d}" for h in range(24)]
    nulls = grid.select(sum(F.col(c).isNull().cast("int") for c in grid.columns[1:]).alias("n")).agg(F.sum("n")).first()[0]
    assert nulls == 0


def test_jsonl_lines_read_back_to_the_fields(spark, lake_small):
    events = tables.event_log(spark, lake_small).where("event_type IS NOT NULL")
    lines = event_lines(events).collect()
    rows = events.collect()
    assert len(lines) == len(rows)
    fields = ["event_type", "incident_id", "town", "lat", "lon", "incident_type", "severity", "call_text",
              "is_raining", "ambulance_id", "station", "hospital"]
    want = sorted(json.dumps({f: r[f] for f in fields if r[f] is not None}, sort_keys=True) for r in rows)
    got = []
    for line in lines:
        obj = json.loads(line.line)
        assert list(obj)[0] == "event_type"
        assert len(obj.pop("event_ts").split(".")[1]) == 6
        got.append(json.dumps(obj, sort_keys=True))
    assert sorted(got) == want


def _clean_silver(spark):
    # Five slow incidents in one town and five fast ones elsewhere, all with canonical labels.
    rows = []
    for i in range(5):
        rows += lifecycle(f"INC-20260301-{i:04d}", f"2026-03-0{i + 1} 10:00:00", f"2026-03-0{i + 1} 10:01:00",
                          f"2026-03-0{i + 1} 10:30:00", f"2026-03-0{i + 1} 10:40:00", f"2026-03-0{i + 1} 11:00:00",
                          town="Slowtown")
        rows += lifecycle(f"INC-20260302-{i:04d}", f"2026-03-0{i + 1} 12:00:00", f"2026-03-0{i + 1} 12:01:00",
                          f"2026-03-0{i + 1} 12:05:00", f"2026-03-0{i + 1} 12:15:00", f"2026-03-0{i + 1} 12:30:00",
                          town="Quickpur")
    return incidents.silver_incidents(make_events(spark, rows))


def test_daily_run_alerts_only_when_tests_pass(spark):
    sent = []
    report = daily.refresh_gold(_clean_silver(spark), run_dir(spark, "gold"))
    assert report.passed
    alerts = daily.daily_alerts(report, sent.append).collect()
    assert [a.town for a in alerts] == ["Slowtown"] and len(sent) == 1 and "Slowtown" in sent[0]
    dirty = _clean_silver(spark).withColumn("severity", F.lit("Severe"))
    failed = daily.refresh_gold(dirty, run_dir(spark, "gold"))
    assert failed.failures == {"check_accepted_values": 1}
    assert daily.daily_alerts(failed, sent.append).count() == 0 and len(sent) == 1


def test_daily_run_fails_on_empty_silver(spark):
    with pytest.raises(daily.EmptyLakeError):
        daily.refresh_gold(_clean_silver(spark).where(F.lit(False)), run_dir(spark, "gold"))


def test_dense_severity_mix_and_upper_p90(spark, lake_small):
    fact = lake_fact(spark, lake_small)
    only_minor = fact.where("severity = 'minor'")
    dense = [(r.severity, r.incidents) for r in dashboard.severity_mix(only_minor, dense=True).collect()]
    assert [s for s, _ in dense] == ["critical", "serious", "moderate", "minor"]
    assert [n for s, n in dense if s != "minor"] == [0, 0, 0]
    values = sorted(r.minutes_to_scene for r in fact.collect())
    import math

    want = round(round(values[math.ceil(0.9 * (len(values) - 1))], 6) + 1e-12, 1)
    assert dashboard.kpi_summary(fact, p90="upper").first().p90_response_min == want


def test_response_bands_default_and_explicit_highlight(spark):
    stats = spark.createDataFrame(
        [("Beta", 25.0), ("Alpha", 25.0), ("Gamma", 20.0), ("Delta", 20.1), (None, 99.0)],
        "town string, median_response_min double",
    )
    bands = {r.town: r.band for r in dashboard.response_bands(stats).collect()}
    assert bands == {"Alpha": "highlighted", "Beta": "slow", "Gamma": "fine", "Delta": "slow"}
    chosen = {r.town: r.band for r in dashboard.response_bands(stats, highlighted="Gamma").collect()}
    assert chosen == {"Alpha": "slow", "Beta": "slow", "Gamma": "highlighted", "Delta": "slow"}


def test_severity_mix_order_and_shares(spark):
    rows = [("minor",)] * 2 + [("critical",)] + [("Severe",)] + [("URGENT",)] + [(None,)] * 3
    fact = spark.createDataFrame(rows, "severity string")
    mix = [(r.severity, r.incidents, r.pct) for r in dashboard.severity_mix(fact).collect()]
    assert mix == [("critical", 1, 20.0), ("minor", 2, 40.0), ("Severe", 1, 20.0), ("URGENT", 1, 20.0)]


def test_heatmap_cells_match_plain_counts(spark, lake_small):
    fact = lake_fact(spark, lake_small)
    counts = {}
    for r in fact.where("station IS NOT NULL").select("station", "call_hour").collect():
        counts[(r.station, r.call_hour)] = counts.get((r.station, r.call_hour), 0) + 1
    for row in dashboard.station_heatmap(fact).collect():
        for h in range(24):
            assert row[f"h{h:02d}"] == counts.get((row.station, h), 0)
