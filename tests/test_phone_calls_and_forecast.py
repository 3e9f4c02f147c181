import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

from sirenflow.operators.classify import reusable_replies
from sirenflow.operators.forecast import demand_forecast, squared_errors
from sirenflow.operators.links import linked_groups
from sirenflow.operators.phone_calls import same_emergency_calls

NOON = datetime(2026, 3, 1, 12)
CALLS = "phone_call_id long, called_at timestamp, lat double, lon double"


def groups_of(ids, links):
    """Smallest id of each id's group, by walking all links."""
    near = {i: set() for i in ids}
    for a, b in links:
        near[a].add(b), near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo.extend(near[at])
    return found


def close(a, b):
    (_, t, lat, lon), (_, u, lat2, lon2) = a, b
    p, q = math.radians(lat), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon) / 2) ** 2
    return abs(t - u) <= timedelta(minutes=10) and 2 * 6371 * math.asin(math.sqrt(h)) <= 0.3


def emergencies(spark, rows):
    return {r[0]: (r[1], r[2]) for r in same_emergency_calls(spark.createDataFrame(rows, CALLS)).collect()}


def expected_emergencies(rows):
    inside = [r for r in rows if r[1] and r[2] and 24.7 < r[2] < 25.2 and 66.8 < r[3] < 67.4]
    links = [(a[0], b[0]) for i, a in enumerate(inside) for b in inside[:i] if close(a, b)]
    found = groups_of([r[0] for r in rows], links)
    sizes = Counter(found.values())
    return {i: (g, sizes[g]) for i, g in found.items()}


def test_groups_of_long_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1000, 1300)] + [(5, i) for i in range(2000, 2100)] + [(7, 7)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(180)]
    want = groups_of({i for a, b in links for i in (a, b) if a != b}, [(a, b) for a, b in links if a != b])
    # In one task, and after some rounds that merge neighbours.
    for at_once in (10_000, 200):
        got = {r["id"]: r["group_id"] for r in linked_groups(spark.createDataFrame(links, "a long, b long"), at_once).collect()}
        assert got.keys() == want.keys()
        assert len(set(zip(got.values(), (want[i] for i in got)))) == len(set(want.values())) == len(set(got.values()))
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_calls_at_the_limits_and_without_a_place(spark):
    # Made-up calls: 300 m are 0.002698 degrees of latitude.
    rows = [
        (9, NOON, 24.9, 67.0), (2, NOON + timedelta(minutes=10), 24.9, 67.0),
        (3, NOON + timedelta(minutes=20, microseconds=1), 24.9, 67.0),
        (4, NOON, 25.0, 67.0), (5, NOON, 25.0026, 67.0), (6, NOON, 25.0052, 67.0), (7, NOON, 25.0081, 67.0),
        (11, None, 24.9, 67.0), (12, NOON, None, None), (13, NOON, 0.0, 0.0), (14, NOON, 24.7, 67.0), (15, NOON, 24.7001, 67.0),
    ]
    got = emergencies(spark, rows)
    assert got == expected_emergencies(rows)
    assert got[9] == got[2] == (2, 2) and got[3] == (3, 1) and got[6] == (4, 3) and got[7] == (7, 1) and got[14] == (14, 1)
    assert emergencies(spark, []) == {}


def test_crowded_and_sparse_calls_equal_all_pairs(spark):
    rng = random.Random(11)
    # Two crowds whose nearest calls are about 300 m apart, and calls spread thinly around them.
    rows = [(NOON + timedelta(seconds=rng.randrange(500)), 24.95 + rng.random() / 900, 67.1 + k * 0.00405 + rng.random() / 900) for k in (0, 1) for _ in range(150)]
    rows += [(NOON + timedelta(seconds=rng.randrange(7200)), 24.9 + rng.random() / 30, 67.1 + rng.random() / 30) for _ in range(700)]
    rows = [(i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]
    want = expected_emergencies(rows)
    assert len({g for g, _ in want.values()}) > 50
    assert emergencies(spark, rows) == want


def test_forecast_learns_from_earlier_calls_only_and_covers_all_hours(spark):
    towns = spark.createDataFrame([(1, "Busy"), (2, "Quiet"), (3, "Silent")], "town_id long, name string")
    first, end = date(2026, 3, 2), date(2026, 3, 4)
    rng = random.Random(5)
    # Made-up calls: most come at six in the evening.
    past = [("Busy" if n % 10 else "Quiet", datetime(2026, 1, 5 + n % 26, 18 if n % 3 else rng.randrange(24))) for n in range(600)]
    later = [("Silent", datetime(2026, 3, 2, 4))] * 50

    def forecast(calls):
        df = demand_forecast(spark.createDataFrame(calls, "town string, ts_call timestamp"), towns, date(2026, 1, 5), first, end)
        return df, {(r["town_id"], r["hour_start"]): r["expected_calls"] for r in df.collect()}

    df, got = forecast(past + later)
    assert forecast(past)[1] == got and len(got) == 3 * 48 and min(got.values()) >= 0
    assert got[3, datetime(2026, 3, 2, 4)] == 0
    assert got[1, datetime(2026, 3, 2, 18)] > 5 * got[1, datetime(2026, 3, 2, 3)]
    assert got[1, datetime(2026, 3, 2, 18)] > got[2, datetime(2026, 3, 2, 18)] > 0
    # Without any calls in these two days, errors are the squares of what was expected; town 3 had 50 calls in one hour.
    came = spark.createDataFrame(later, "town string, ts_call timestamp")
    errors = squared_errors(df, came, towns).first()
    assert math.isclose(errors["expected"], sum(v * v for v in got.values()) + 2500, rel_tol=1e-9)


def test_forecast_beats_plain_means(spark, lake_mid):
    from sirenflow.plans.gold import lake_silver
    from sirenflow.sources import tables

    towns, calls = tables.towns(spark, lake_mid), lake_silver(spark, lake_mid).select("town", "ts_call").cache()
    first, end = date(2026, 11, 1), date(2026, 12, 1)
    made = demand_forecast(calls, towns, date(2026, 1, 1), first, end)
    errors = squared_errors(made, calls.where(f"ts_call >= '{first}' and ts_call < '{end}'"), towns).first()
    assert 0 < errors["expected"] <= errors["plain"]


def test_only_replies_to_the_same_text_are_reused(spark):
    # Made-up calls and replies.
    calls = spark.createDataFrame([("A", "fell down"), ("B", "chest pain"), ("C", None), ("D", "fire")], "incident_id string, call_text string")
    fall, heart, junk = '{"incident_type": "fall", "severity": "minor"}', '{"incident_type": "cardiac"}', '{"incident_type": "dragon"}'
    rows = [
        (1, "A", 1, 200, fall, "fell down"), (2, "A", 2, 200, heart, "fell down"), (3, "A", 2, 200, fall, "fell down"),
        (4, "A", 3, 200, heart, "Fell down"), (5, "A", 4, 200, junk, "fell down"), (6, "A", 5, 503, None, "fell down"),
        (7, "B", 1, 200, heart, "chest pain "), (8, "C", 1, 200, heart, None), (9, "D", 1, 200, junk, "fire"), (10, "X", 1, 200, fall, "fell down"),
    ]
    log = spark.createDataFrame(
        [(i, c, NOON + timedelta(minutes=m), s, r, t) for i, c, m, s, r, t in rows],
        "reply_id long, incident_id string, requested_at timestamp, http_status int, reply_text string, sent_text string",
    )
    got = reusable_replies(calls, log.drop("sent_text"), log.select("reply_id", "sent_text")).collect()
    assert [tuple(r) for r in got] == [("A", 3, "fall", "minor")]


def test_boxes_of_calls_are_never_held_whole_by_a_task(spark, monkeypatch):
    kind, plans = type(spark.range(0)), []
    stored = kind.checkpoint

    def checkpoint(frame, *args):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return stored(frame, *args)

    monkeypatch.setattr(kind, "checkpoint", checkpoint)
    rows = [(i, NOON + timedelta(minutes=4 * i), 24.9, 67.0 + i % 3 / 400) for i in range(20)]
    assert emergencies(spark, rows) == expected_emergencies(rows)
    # The outermost calls of a box are an array, whose size Spark can't estimate.
    joins = [plan for plan in plans if "b_outer" in plan]
    assert joins and all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in joins)
