"""Operators on a few made-up rows, with results worked out by hand."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from conftest import lifecycle, make_events
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km
from sirenflow.operators import classify, dashboard, feed, fleet, marts, quality, run_sheets, summaries
from sirenflow.operators.incidents import fact_incidents, silver_incidents
from sirenflow.operators.place_names import match_place_names
from sirenflow.operators.places import with_nearest


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def _fact(spark, *incidents):
    """Fact rows of incidents given as (id, hour of call, minutes to scene, attributes)."""
    events = []
    for name, hour, minutes, attrs in incidents:
        times = [f"2026-03-02 {hour:02}:{m:02}:00" for m in (0, 1, minutes, minutes + 5, minutes + 10)]
        events += lifecycle(name, *times, **attrs)
    return fact_incidents(silver_incidents(make_events(spark, events)))


def test_station_and_type_marts(spark):
    fact = _fact(spark, ("a", 9, 4, {}), ("b", 9, 9, {"incident_type": "fall"}), ("c", 23, 8, {}), ("d", 9, 30, {"town": "Town B"}), ("e", 9, 31, {"town": None}))
    assert rows(marts.station_hourly(fact)) == [("Station A", 9, 4, 18.5, 28.5), ("Station A", 23, 1, 8.0, 18.0)]
    assert [tuple(r) for r in dashboard.type_counts(fact).collect()] == [("cardiac", 4), ("fall", 1)]
    assert [tuple(r) for r in dashboard.town_profile(fact).collect()] == [("Town A", 8.0, 8.8, 3), ("Town B", 30.0, 30.0, 1)]
    assert rows(dashboard.filter_options(fact)) == [("incident_type", "cardiac", 1), ("incident_type", "fall", 2), ("station", "Station A", 1)]
    stations = spark.createDataFrame([(3,), (0,), (None,)], "ambulance_count int")
    assert rows(dashboard.fleet_kpi(fact, stations)) == [(1, 3)]


def test_planted_duplicates_and_nulls_are_found(spark):
    models = {"m": spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 3), (None, 4)], "incident_id string, x int")}
    assert rows(quality.check_unique(models)) == [("m", "a", 2)]
    assert rows(quality.check_not_null([("m", models["m"], ["incident_id", "x"])])) == [("m", "incident_id", 2), ("m", "x", 1)]


def test_two_copies_of_a_bad_call_count_once(spark):
    call = {"event_type": "call_received", "event_ts": "2026-03-02 10:00:00", "incident_id": "i", "town": " ", "lat": 24.7, "lon": 67.0,
            "incident_type": "cardiac", "severity": "high", "call_text": "help", "raw_json": "{1}"}
    good = {**call, "town": "T", "lat": 24.9, "severity": "minor", "raw_json": "{2}"}
    found = quality.audit_calls(make_events(spark, [call, {**call, "kafka_ts": "2026-03-02 12:00:00"}, good, good]))
    assert rows(found, "incident_id", "reasons") == [("i", ["bad_severity", "empty_town", "outside_area"])]


def test_unit_sent_out_while_busy(spark):
    def move(ts, incident, kind="ambulance_dispatched", unit="u"):
        return {"ambulance_id": unit, "event_type": kind, "event_ts": f"2026-03-{ts}:00", "incident_id": incident}

    events = [move("01 23:00", "a"), move("01 23:00", "a"), move("02 00:10", "b"), move("02 00:20", None, "ambulance_available"),
              move("02 00:20", "c"), move("02 00:21", "c"), move("02 00:22", "a", unit="v")]
    assert rows(quality.audit_double_booking(make_events(spark, events))) == [("u", "b", datetime(2026, 3, 2, 0, 10), "a")]


def test_feed_summary_and_schema_drift(spark):
    events = make_events(spark, [
        {"event_type": "call_received", "raw_json": '{"event_type": "call_received", "x": 1}'},
        {"event_type": "ambulance_available", "raw_json": '{"event_type": "ambulance_available", "town": null}'},
        {"raw_json": "{"}, {"raw_json": None},
    ])
    assert rows(feed.feed_summary(events)) == [(2, 1, 2)]
    assert rows(quality.schema_drift(events, ("event_type", "town", "lat"))) == [
        ("event_type", "expected", 2), ("lat", "never_seen", 0), ("town", "expected", 1), ("x", "unexpected", 1)]


def test_weather_and_drive_times(spark):
    silver = silver_incidents(make_events(spark, lifecycle("a", *[f"2026-03-02 23:{m}:00" for m in (40, 50, 58, 59, 59)], lat=0.0, lon=0.0, is_raining=True)))
    days = spark.createDataFrame([(date(2026, 3, 2), False, None), (date(2026, 3, 3), True, 4.0)], "day date, is_raining boolean, rain_mm double")
    assert rows(fleet.attach_weather(silver, days)) == [("a", date(2026, 3, 2), False, None, True)]
    stations = spark.createDataFrame([("Station A", 0.0, 1.0), ("Station B", 0.0, 0.0)], "name string, lat double, lon double")
    drive = fleet.travel_estimate(silver, stations).first()
    # A degree of the equator; 34 km/h at night, 0.65 of it in rain, and roads 1.4 times as long.
    assert drive.km == pytest.approx(6371 * np.pi / 180) and drive.speed_kmh == pytest.approx(22.1)
    assert drive.expected_travel_min == pytest.approx(drive.km * 1.4 / 22.1 * 60) and drive.actual_travel_min == 8.0


def test_nearest_of_many_places_equals_brute_force(spark):
    r = np.random.default_rng(7)
    # Over the whole globe, in one city, and at the poles and the date line; some places share a position.
    lat = np.concatenate([r.uniform(-90, 90, 3000), 24.9 + r.normal(0, 0.05, 3000), [90, -90, 0, 0, 24.9, 24.9]])
    lon = np.concatenate([r.uniform(-180, 180, 3000), 67 + r.normal(0, 0.05, 3000), [0, 50, 180, -180, 67, 67]])
    ask = r.permutation(len(lat))[:400]
    p_lat, p_lon = np.append(lat[ask] + r.normal(0, 0.01, 400), [90, 0, 24.9, 0]), np.append(lon[ask], [120, 179.999, 67, 0])
    places = spark.createDataFrame([(int(i), float(a), float(o)) for i, (a, o) in enumerate(zip(lat, lon))], "id int, lat double, lon double")
    points = spark.createDataFrame([(int(i), float(a), float(o)) for i, (a, o) in enumerate(zip(p_lat, p_lon))], "point int, lat double, lon double")
    found = {q.point: q for q in with_nearest(points, places).select("point", "nearest.id", "nearest.km").collect()}
    a, o, b, q = (np.radians(v) for v in (p_lat[:, None], p_lon[:, None], lat, lon))
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((q - o) / 2) ** 2, 1)))
    assert len(found) == len(p_lat)
    for i in range(len(p_lat)):
        assert found[i].km == pytest.approx(km[i].min(), abs=1e-6)
    assert found[402].id == 6004
    assert with_nearest(points, places.limit(0)).count() == 0


def test_periods_are_answered_from_stored_days(spark, tmp_path):
    r = np.random.default_rng(8)
    minutes = np.round(r.gamma(3, 4, 30_000), 2)
    days = [date(2026, 3, 1 + int(d)) for d in r.integers(0, 20, len(minutes))]
    silver = spark.createDataFrame([("T", datetime(d.year, d.month, d.day, 12), float(m)) for d, m in zip(days, minutes)],
                                   "town string, ts_call timestamp, minutes_to_scene double")
    last = F.to_date("ts_call") == "2026-03-20"
    summaries.add_days(silver.where(~last), str(tmp_path))
    summaries.add_days(silver.where(last), str(tmp_path))
    summaries.add_days(silver.where(last), str(tmp_path))
    stored = summaries.read_days(spark, str(tmp_path))
    assert stored.count() == 20
    for first, end in ((date(2026, 3, 1), date(2026, 3, 20)), (date(2026, 3, 7), date(2026, 3, 7)), (date(2026, 3, 19), date(2026, 4, 1))):
        inside = np.sort([m for d, m in zip(days, minutes) if first <= d <= end])
        answer = summaries.response_between(stored, first, end).first()
        assert answer.incidents == len(inside)
        for q, value in ((0.5, answer.median_response_min), (0.9, answer.p90_response_min)):
            at = np.searchsorted(inside, value), np.searchsorted(inside, value, "right")
            assert value in inside and at[0] - 0.01 * len(inside) - 1 <= q * len(inside) <= at[1] + 0.01 * len(inside) + 1
    weeks = summaries.response_by_period(stored, ("week",))
    assert [r.period_start for r in weeks.orderBy("period_start").collect()] == [date(2026, 2, 23), date(2026, 3, 2), date(2026, 3, 9), date(2026, 3, 16)]


def test_fleet_turnover_of_months(spark):
    active = [("2026-01-01", range(0, 30_000)), ("2026-02-01", range(20_000, 60_000)), ("2026-04-01", range(5))]
    fact = spark.createDataFrame([(d, r.start, r.stop) for d, r in active], "d string, a long, b long").select(
        F.to_timestamp("d").alias("call_month"), F.explode(F.transform(F.sequence("a", F.col("b") - 1), lambda n: n.cast("string"))).alias("ambulance_id"))
    found = {(r.first_month.month, r.second_month.month): tuple(r)[2:] for r in summaries.fleet_turnover(summaries.summarise_months(fact)).collect()}
    assert set(found) == {(1, 2), (1, 4), (2, 4)}
    assert np.abs(np.array(found[1, 2]) - [10_000, 20_000, 30_000]).max() < 0.05 * 60_000
    assert found[1, 4][0] <= 5 + 0.05 * 30_000 and found[2, 4][0] == 0


def test_distance_is_symmetric(spark):
    df = spark.createDataFrame([(10.0, 20.0, -30.0, 170.0)], "a double, b double, c double, d double")
    there, back = df.select(haversine_km(*map(F.col, "abcd")), haversine_km(*map(F.col, "cdab"))).first()
    assert there == pytest.approx(back)


def test_station_plan_equals_plain_greedy(spark):
    r = np.random.default_rng(9)
    scenes = np.column_stack([r.uniform(24.71, 25.19, 200), r.uniform(66.81, 67.39, 200)])
    sites = np.column_stack([r.uniform(24.71, 25.19, 30), r.uniform(66.81, 67.39, 30)])
    # Two sites at one place save the same: the lower id counts.
    sites[20] = sites[10]
    silver = spark.createDataFrame([(float(a), float(o), datetime(2026, 3, 2, 12), None) for a, o in scenes] + [(0.0, 0.0, datetime(2026, 3, 2, 12), None)],
                                   "lat double, lon double, ts_dispatch timestamp, is_raining boolean")
    stations = spark.createDataFrame([(1, 24.75, 66.9, 2), (2, 25.0, 67.1, 0)], "station_id long, lat double, lon double, ambulance_count int")
    towns = spark.createDataFrame([(i, f"T{i}", float(a), float(o)) for i, (a, o) in enumerate(sites)], "town_id long, name string, lat double, lon double")

    def drive(site):
        a, b = np.radians(site), np.radians(scenes)
        h = np.sin((b[:, 0] - a[0]) / 2) ** 2 + np.cos(a[0]) * np.cos(b[:, 0]) * np.sin((b[:, 1] - a[1]) / 2) ** 2
        return np.maximum(2, 2 * 6371 * np.arcsin(np.sqrt(h)) * 1.4 / 24 * 60)

    now, expected = drive((24.75, 66.9)), []
    for step in range(1, 8):
        means = [np.minimum(now, drive(s)).mean() for s in sites]
        best = int(np.argmin(np.round(means, 7)))
        expected.append((step, best, float(now.mean() - means[best]), float(means[best])))
        now = np.minimum(now, drive(sites[best]))
    for at_once in (64, 4):
        found = [(p.step, p.town_id, p.mean_saved_min, p.mean_travel_min) for p in fleet.station_plan(silver, stations, towns, 7, at_once).collect()]
        assert [f[:2] for f in found] == [e[:2] for e in expected] and np.allclose(found, expected)
    first = fleet.next_station_site(silver, stations, towns).first()
    assert (first.town_id, first.mean_saved_min) == (expected[0][1], pytest.approx(expected[0][2]))
    assert fleet.station_plan(silver, stations.where("ambulance_count = 0"), towns).count() == 0


def test_place_names_within_two_edits(spark):
    r = np.random.default_rng(10)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    names = sorted({"".join(r.choice(list("abÄc "), r.integers(2, 7))).strip().title() for _ in range(40)} - {""})
    written = {"".join(r.choice(list("abäcC \t"), r.integers(0, 8))) for _ in range(300)} | {"x" * 3000, ""}
    uses = spark.createDataFrame([("town", w, 2) for w in written] + [("town", None, 5), ("station", names[0], 1), ("town", "", 1)], "kind string, written string, uses long")
    known = spark.createDataFrame([("town", n) for n in names], "kind string, name string")
    found = {(q.kind, q.written): (q.known_name, q.edits, q.uses) for q in match_place_names(uses, known).collect()}
    assert found.pop(("station", names[0])) == (None, None, 1)
    assert len(found) == len(written)
    for w in written:
        distance, name = min((edits(w.strip().lower(), n.lower()), n) for n in names) if len(w) < 50 else (99, None)
        assert found["town", w] == ((name, distance) if distance <= 2 else (None, None)) + (3 if w == "" else 2,)


def test_change_of_level(spark):
    def day(n):
        return datetime(2026, 3, n, 9)

    silver = spark.createDataFrame(
        [("A", day(n), 10.0 + n % 2) for n in range(1, 11)] + [("A", day(n), 20.0 + n % 2) for n in range(11, 21)]
        + [("B", day(1), 5.0), ("B", day(1), 9.0)] + [("C", day(n), 7.01) for n in (1, 2, 3)] + [(None, day(1), 1.0)] + [("D", day(n), float(m)) for n, m in ((1, 3), (2, 1), (3, 3))],
        "town string, ts_call timestamp, minutes_to_scene double",
    )
    found = {q.town: q for q in marts.response_shifts(silver).collect()}
    assert set(found) == {"A", "D"}
    a = found["A"]
    assert (a.shift_day, a.incidents_before, a.incidents_after, a.mean_before, a.mean_after, a.is_shift) == (date(2026, 3, 11), 10, 10, 10.5, 20.5, True)
    # D's scores of both days are equal: the first one splits.
    assert found["D"].shift_day == date(2026, 3, 2) and not found["D"].is_shift


def test_run_sheets_find_the_nearest_call(spark):
    def at(minutes):
        return datetime(2026, 3, 2, 10) + timedelta(minutes=minutes)

    names = spark.createDataFrame([("town", "t.", "T"), ("town", "T", "T"), ("station", "s", "S"), ("town", "far", None)], "kind string, written string, known_name string")
    calls = [("b", "T", "s", at(0)), ("a", "t.", "s", at(10)), ("c", "T", "s", at(40)), ("d", "far", "s", at(5)), ("e", "T", None, at(5)), ("f", "T", "s", None)]
    sheets = [(1, "t.", "s", at(5)), (2, "T", "s", at(20)), (3, "T", "s", at(20.001)), (4, "far", "s", at(5)), (5, "T", "s", None), (6, "T", "s", at(35)), (7, "T", "s", at(35))]
    incidents = spark.createDataFrame(calls, "incident_id string, town string, station string, ts_call timestamp")
    written = spark.createDataFrame(sheets, "sheet_id long, town string, station string, called_at timestamp")
    found = run_sheets.match_run_sheets(run_sheets.with_known_names(written, names), run_sheets.with_known_names(incidents, names))
    # Sheet 1 lies between two calls, sheet 2 just in reach of one, sheet 3 just out of it.
    assert rows(found) == [(1, "a", 300.0), (2, "a", 600.0), (3, None, None), (4, None, None), (5, None, None), (6, "c", 300.0), (7, "c", 300.0)]


def test_waits_before_retries(spark):
    start = datetime(2026, 3, 2, 10)
    tries = [  # attempt, status, seconds after start of request and answer, wait that the server asked for
        (1, 429, 0, 1, " 12 "), (2, 429, 13, 14, "soon"), (3, 503, 16, None, "9"), (4, 429, 20, 21, "99"), (5, 500, 50, 51, None), (6, 429, 80, 81, None)]
    replies = spark.createDataFrame([(a, "i", "m", a, s, start + timedelta(seconds=q)) for a, s, q, _, _ in tries],
                                    "reply_id long, incident_id string, model string, attempt int, http_status int, requested_at timestamp")
    requests = spark.createDataFrame([(a, None if t is None else start + timedelta(seconds=t), w) for a, _, _, t, w in tries], "reply_id long, answered_at timestamp, retry_after string")
    assert rows(classify.audit_retry_waits(replies, requests)) == [
        (1, 12.0, 12.0, False), (2, 2.0, 2.0, False), (3, 4.0, None, None), (4, 30.0, 29.0, True), (5, 16.0, 29.0, False)]


def test_slices_show_what_filters_let_pass(spark):
    fact = _fact(spark, ("a", 9, 4, {}), ("b", 9, 8, {"is_raining": True}), ("c", 10, 10, {"severity": "odd", "town": None}))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in dashboard.dashboard_slices(fact).collect()}
    assert found["all", "all", "all", "total", "all"] == (3, 8.0, 9.6)
    assert found["critical", "cardiac", "rainy", "heatmap", "Station A/9"] == (1, 8.0, 8.0)
    assert found["all", "cardiac", "dry", "hour", "10"] == (1, 10.0, 10.0) and ("odd", "all", "all", "total", "all") not in found
    # Each setting equals its slice, panel by panel.
    for severity, weather in (("all", "all"), ("critical", "all"), ("all", "dry"), ("critical", "rainy")):
        part = dashboard.slice_incidents(fact, None if severity == "all" else [severity], None, weather)
        towns = {(r.town, r.incidents, r.median_response_min, r.p90_response_min) for r in dashboard.town_profile(part).collect()}
        assert {(k[4], *v) for k, v in found.items() if k[:4] == (severity, "all", weather, "town")} == towns


def test_small_groups_are_not_released(spark):
    towns = spark.createDataFrame([("A", "north"), ("B", "north"), ("C", "south")], "name string, district string")
    counts = {("A", "fall"): 5, ("B", "fall"): 3, ("A", "cardiac"): 2, ("B", "cardiac"): 3, ("C", "fall"): 4, ("a", "fall"): 9}
    data = [(town, kind, None, datetime(2026, 3, 1), 1.0 + n) for (town, kind), many in counts.items() for n in range(many)]
    fact = spark.createDataFrame(data, "town string, incident_type string, severity string, call_month timestamp, minutes_to_scene double")
    # The district's cardiac group joins two towns; B's and C's falls, and the unknown town, are withheld.
    assert rows(marts.open_data_release(fact, towns), "level", "place", "incident_type", "incidents", "avg_response_min") == [
        ("district", "north", "cardiac", 5, 1.8), ("town", "A", "fall", 5, 3.0)]
