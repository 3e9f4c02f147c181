"""From lifecycle events to incidents: stitching, durations, the quality gate and the fact table.

All operators are lazy `DataFrame -> DataFrame` functions. Stitching is a
single `groupBy(incident_id)`: one shuffle on a key with a handful of rows per
value, with partial aggregation on the map side, so repeated or replayed
events cost nothing after the combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.numeric import minutes_between
from sirenflow.schema import (
    DURATIONS,
    FACT_COLUMNS,
    INCIDENT_ATTRIBUTES,
    SILVER_COLUMNS,
    STAGES,
)

STITCHED_COLUMNS = ("incident_id",) + INCIDENT_ATTRIBUTES + tuple(ts for _, ts in STAGES)


def incident_events(events: DataFrame) -> DataFrame:
    """Events that belong to an incident (releases and unparsed payloads carry no id)."""
    return events.where(F.col("incident_id").isNotNull())


def earliest_known(value: str, ts: str = "event_ts") -> Column:
    """Aggregate: the value of the earliest event where `value` is known.

    Events at the same instant resolve to the smaller value, so the result does
    not depend on row order, partitioning or repeated rows.
    """
    known = F.col(value).isNotNull() & F.col(ts).isNotNull()
    pair = F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))
    return F.min(F.when(known, pair)).getField("v")


def stitch_incidents(events: DataFrame) -> DataFrame:
    """One row per incident id: earliest known attributes and earliest time of each stage.

    Incidents missing stages are kept, with null times. Event types other than
    the five stages count for attributes only.
    """
    aggs = [earliest_known(a).alias(a) for a in INCIDENT_ATTRIBUTES]
    aggs += [F.min(F.when(F.col("event_type") == etype, F.col("event_ts"))).alias(ts) for etype, ts in STAGES]
    return (
        incident_events(events)
        .select("incident_id", "event_type", "event_ts", *INCIDENT_ATTRIBUTES)
        .groupBy("incident_id")
        .agg(*aggs)
        .select(*STITCHED_COLUMNS)
    )


def add_durations(incidents: DataFrame) -> DataFrame:
    """Add the five stage durations in minutes and the call date (`event_date`)."""
    cols = {name: minutes_between(start, end) for name, start, end in DURATIONS}
    cols["event_date"] = F.to_date("ts_call")
    return incidents.withColumns(cols)


def passes_gate() -> Column:
    """Complete, plausibly ordered incident: five times, positive response, no negative stage."""
    complete = F.lit(True)
    for _, ts in STAGES:
        complete = complete & F.col(ts).isNotNull()
    return (
        complete
        & (F.col("minutes_to_scene") > 0)
        & (F.col("minutes_to_dispatch") >= 0)
        & (F.col("minutes_on_scene") >= 0)
        & (F.col("minutes_to_hospital") >= 0)
    )


def quality_gate(incidents: DataFrame) -> DataFrame:
    """Keep incidents that pass `passes_gate`."""
    return incidents.where(passes_gate())


def silver_incidents(events: DataFrame) -> DataFrame:
    """Clean incidents (the silver table's rows) from bronze events."""
    return quality_gate(add_durations(stitch_incidents(events))).select(*SILVER_COLUMNS)


def fact_incidents(silver: DataFrame) -> DataFrame:
    """The incident fact table: call hour, weekday and month; no coordinates, text or later times."""
    return silver.withColumns(
        {
            "call_hour": F.hour("ts_call").cast("bigint"),
            "call_day": F.date_format("ts_call", "EEEE"),
            "call_month": F.date_trunc("month", "ts_call"),
        }
    ).select(*FACT_COLUMNS)


def build_reconciliation(events: DataFrame) -> DataFrame:
    """One row: incidents seen, incidents kept by the gate, and the difference."""
    stitched = add_durations(stitch_incidents(events))
    return stitched.agg(
        F.count(F.lit(1)).alias("incidents_in"),
        F.count_if(passes_gate()).alias("incidents_clean"),
    ).withColumn("incidents_dropped", F.col("incidents_in") - F.col("incidents_clean"))


def stage_funnel(events: DataFrame) -> DataFrame:
    """Incidents reaching each stage, complete, and passing the gate: seven rows."""
    stitched = add_durations(stitch_incidents(events))
    counts = [F.count(F.col(ts)).alias(etype) for etype, ts in STAGES]
    complete = F.lit(True)
    for _, ts in STAGES:
        complete = complete & F.col(ts).isNotNull()
    counts += [F.count_if(complete).alias("complete"), F.count_if(passes_gate()).alias("passed_gate")]
    names = [etype for etype, _ in STAGES] + ["complete", "passed_gate"]
    one_row = stitched.agg(*counts)
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (stage, incidents)").withColumn(
        "incidents", F.col("incidents").cast("bigint")
    )


def lifecycle_unpivot(silver: DataFrame) -> DataFrame:
    """Five event rows per clean incident, shaped as the lifecycle emits them.

    Stitching the result returns the incident's stitched columns, so the rows can
    be replayed into bronze or used to backfill another lake.
    """
    common = ["incident_id", "town", "lat", "lon", "incident_type", "severity", "is_raining"]
    null_s = F.lit(None).cast("string")

    def event(etype: str, ts: str, text: bool, unit: bool, hospital: bool) -> Column:
        return F.struct(
            F.lit(etype).alias("event_type"),
            F.col(ts).alias("event_ts"),
            *[F.col(c) for c in common],
            (F.col("call_text") if text else null_s).alias("call_text"),
            (F.col("ambulance_id") if unit else null_s).alias("ambulance_id"),
            (F.col("station") if unit else null_s).alias("station"),
            (F.col("hospital") if hospital else null_s).alias("hospital"),
        )

    rows = F.array(
        event("call_received", "ts_call", True, False, False),
        event("ambulance_dispatched", "ts_dispatch", False, True, False),
        event("arrived_on_scene", "ts_scene", False, True, False),
        event("departed_scene", "ts_depart", False, True, True),
        event("arrived_hospital", "ts_hospital", False, True, True),
    )
    order = [
        "event_type", "event_ts", "incident_id", "town", "lat", "lon", "incident_type",
        "severity", "call_text", "is_raining", "ambulance_id", "station", "hospital",
    ]
    return silver.select(F.inline(rows)).select(*order)
