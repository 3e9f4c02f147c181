"""Physical plans keep the properties that matter on large histories."""

import contextlib
import io

from sirenflow.operators import feed, fleet, incidents, marts
from sirenflow.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_stitch_scan_is_pruned_and_filtered(spark, lake_small):
    plan = _plan(incidents.silver_incidents(tables.event_log(spark, lake_small)))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(incident_id)]" in scan
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "raw_json" not in read_schema and "kafka_ts" not in read_schema


def test_mart_reads_only_the_columns_it_needs(spark, lake_small):
    fact = incidents.fact_incidents(incidents.silver_incidents(tables.event_log(spark, lake_small)))
    plan = _plan(marts.response_by_town(fact))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("call_text", "hospital", "station", "ambulance_id", "lat", "lon", "raw_json"):
        assert unused not in read_schema, unused
    # Partial aggregation before each shuffle: stitch on incident id, mart on (town, month).
    assert plan.count("partial_") >= 2


def test_fleet_scoring_has_no_pair_producing_join(spark, lake_small):
    silver = incidents.silver_incidents(tables.event_log(spark, lake_small))
    plan = _plan(fleet.earliest_arrival(silver, tables.fleet_units(spark, lake_small), tables.stations(spark, lake_small)))
    plan += _plan(fleet.nearest_facility(silver, tables.hospitals(spark, lake_small)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _sections(plan: str) -> list[tuple[str, list[str]]]:
    """(operator name, detail lines) for each numbered node of a formatted plan."""
    out, current = [], None
    for line in plan.splitlines():
        if line.startswith("(") and ") " in line:
            current = (line.split(") ", 1)[1].strip(), [])
            out.append(current)
        elif current is not None:
            current[1].append(line)
    return out


def test_global_numbering_never_shuffles_rows_to_one_task(spark, lake_small):
    plan = _plan(feed.replay_order(tables.event_log(spark, lake_small)))
    exchanges = [lines for name, lines in _sections(plan) if name.startswith("Exchange")]
    assert exchanges
    for lines in exchanges:
        text = " ".join(lines)
        assert "raw_json" not in text
        if "SinglePartition" in text:
            inputs = [line for line in lines if line.startswith("Input")][0]
            assert "_pid" in inputs and "_n" in inputs and "event_ts" not in inputs


def test_unit_sequences_are_windowed_by_unit_and_day(spark, lake_small):
    from sirenflow.operators import quality

    events = tables.event_log(spark, lake_small)
    for df in (quality.audit_double_booking(events), fleet.fleet_utilisation(events)):
        windows = [lines for name, lines in _sections(_plan(df)) if name.startswith("Window")]
        assert windows
        for lines in windows:
            inputs = [line for line in lines if line.startswith("Input")][0]
            arguments = " ".join(line for line in lines if line.startswith("Arguments"))
            if "event_type" in inputs:
                assert "_chunk" in arguments.split("windowspecdefinition(")[1]


def test_silver_reads_prune_date_folders(spark, lake_small):
    from sirenflow.plans.gold import write_silver
    from sirenflow.session import run_dir

    path = run_dir(spark, "silver")
    stored, _ = write_silver(tables.event_log(spark, lake_small), path)
    bounded = tables.read_silver(spark, path, first_day="2026-03-01", last_day="2026-03-31")
    days = {r.event_date.isoformat() for r in bounded.select("event_date").distinct().collect()}
    assert days and all("2026-03-01" <= d <= "2026-03-31" for d in days)
    assert bounded.count() == stored.where("event_date BETWEEN '2026-03-01' AND '2026-03-31'").count()
    scan = [lines for name, lines in _sections(_plan(bounded)) if name.startswith("Scan parquet")][0]
    assert any(line.startswith("PartitionFilters") and "event_date" in line for line in scan)


def test_reports_on_several_columns_read_the_events_once(spark, lake_small):
    from sirenflow.plans.checks import check_accepted_values
    from sirenflow.plans.classification import classifier_accuracy
    from sirenflow.plans.dashboard import filter_options

    def scans(job) -> int:
        return sum(name.startswith("Scan parquet") for name, _ in _sections(_plan(job(spark, lake_small))))

    assert scans(filter_options) == 1 and scans(check_accepted_values) == 1
    # One scan each of replies and events.
    assert scans(classifier_accuracy) == 2
