"""Data tests and audits. Each returns a DataFrame of violations or counts; callers decide to fail.

Model tests (unique, not-null, accepted values) guard the gold tables. Audits
look at raw events: lifecycle order, call labels and positions, unit double
booking, payload validity and schema drift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.json_text import is_json_number, json_kind, object_keys, with_json_object
from sirenflow.operators.ordering import previous_in_sequence
from sirenflow.schema import (
    CALL_EVENT,
    DISPATCH_EVENT,
    EVENT_FIELD_NAMES,
    EVENT_TYPES,
    INCIDENT_TYPES,
    RELEASE_EVENT,
    SEVERITIES,
    STAGES,
)

# Service area: calls must lie strictly inside this box (degrees north, degrees east).
AREA_LAT = (24.7, 25.2)
AREA_LON = (66.8, 67.4)


def check_unique(models: dict[str, DataFrame], column: str = "incident_id") -> DataFrame:
    """(model, value, n) for each non-null `column` value seen more than once in a model."""
    parts = [df.select(F.lit(name).alias("model"), F.col(column).alias(column)) for name, df in models.items()]
    return (
        reduce(DataFrame.unionByName, parts)
        .where(F.col(column).isNotNull())
        .groupBy("model", column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(tests: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """(model, column_name, null_rows) for every tested column, zero counts included.

    Each model is scanned once, counting nulls of all its tested columns together.
    """
    parts = []
    for model, df, columns in tests:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(
            counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)").select(
                F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(df: DataFrame, accepted: dict[str, tuple[str, ...]]) -> DataFrame:
    """(column_name, value, rows) for non-null values outside the accepted lists (exact match)."""
    # A value that is accepted or null becomes a null, and is left out.
    bad = [
        F.struct(F.lit(c).alias("column_name"), F.when(~F.col(c).isin(*values), F.col(c)).alias("value"))
        for c, values in accepted.items()
    ]
    return df.select(F.inline(F.array(*bad))).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def audit_lifecycle(events: DataFrame) -> DataFrame:
    """Incidents whose event sequence is not exactly the five stages once each, in time order.

    Equal times sort in stage order, then other types by name. The sequence of
    each incident is a handful of events, folded by one `groupBy`.
    """
    stage_names = [etype for etype, _ in STAGES]
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in stage_names]), F.col("event_type")), F.lit(0))
    rank = F.when(rank == 0, len(stage_names) + 1).otherwise(rank)
    distinct = (
        events.where(F.col("incident_id").isNotNull() & F.col("event_type").isNotNull())
        .select("incident_id", "event_type", "event_ts")
        .dropDuplicates(["incident_id", "event_type", "event_ts"])
    )
    step = F.struct(F.col("event_ts"), rank.alias("r"), F.col("event_type"))
    folded = distinct.groupBy("incident_id").agg(
        F.transform(F.sort_array(F.collect_list(step)), lambda s: s["event_type"]).alias("stages")
    )
    expected = F.array(*[F.lit(s) for s in stage_names])
    return folded.where(F.col("stages") != expected)


def _blank(col: Column) -> Column:
    return col.isNull() | F.regexp_like(col, F.lit(r"^\s*$"))


def audit_calls(events: DataFrame, lat_box=AREA_LAT, lon_box=AREA_LON) -> DataFrame:
    """Calls with a bad label, empty text or town, or a position outside the service area.

    Failing calls with the same raw payload count once, by the smallest of
    their rows. `reasons` lists the failed rules in a fixed order.
    """
    calls = events.where(F.col("event_type") == CALL_EVENT)
    inside = (
        (F.col("lat") > lat_box[0]) & (F.col("lat") < lat_box[1])
        & (F.col("lon") > lon_box[0]) & (F.col("lon") < lon_box[1])
    )
    checks = [
        ("bad_type", ~F.coalesce(F.col("incident_type").isin(*INCIDENT_TYPES), F.lit(False))),
        ("bad_severity", ~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False))),
        ("empty_text", _blank(F.col("call_text"))),
        ("empty_town", _blank(F.col("town"))),
        ("outside_area", ~F.coalesce(inside, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())
    return (
        calls.select("raw_json", "incident_id", "event_ts", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .groupBy("raw_json").agg(F.min(F.struct("incident_id", "event_ts", "reasons")).alias("row"))
        .select("raw_json", "row.*")
    )


def unit_movements(events: DataFrame) -> DataFrame:
    """Dispatch and release events of units, identical ones once, with their order within a unit.

    Repeats of one movement that disagree on the station keep the smallest.

    `seq` orders a unit's events: time, a release before a dispatch at the same
    instant, then incident id (null first).
    """
    moves = (
        events.where(
            F.col("ambulance_id").isNotNull()
            & F.col("event_ts").isNotNull()
            & F.col("event_type").isin(DISPATCH_EVENT, RELEASE_EVENT)
        )
        .groupBy("ambulance_id", "event_type", "event_ts", "incident_id")
        .agg(F.min("station").alias("station"))
    )
    is_dispatch = (F.col("event_type") == DISPATCH_EVENT).cast("int")
    return moves.withColumn(
        "seq", F.struct(F.col("event_ts").alias("ts"), is_dispatch.alias("d"), F.col("incident_id").alias("id"))
    )


def audit_double_booking(events: DataFrame) -> DataFrame:
    """Dispatches of a unit whose previous movement was a dispatch to another incident.

    The previous movement comes from `previous_in_sequence`, which splits each
    unit's history by day, so a busy unit is not sorted in one task.
    """
    moves = unit_movements(events)
    with_prev = previous_in_sequence(moves, "ambulance_id", F.to_date("event_ts"), "seq")
    prev = F.col("_prev")
    other_incident = prev["id"].isNull() | F.col("incident_id").isNull() | (prev["id"] != F.col("incident_id"))
    return with_prev.where(
        (F.col("event_type") == DISPATCH_EVENT) & (prev["d"] == 1) & other_incident
    ).select("ambulance_id", "incident_id", "event_ts", prev["id"].alias("previous_incident_id"))


def validate_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every message with `valid` and, when invalid, the first failed rule as `reason`.

    Rules: exactly one JSON object; only the declared keys; event_type one of
    the event types and event_ts an ISO-8601 date-time string, both present;
    incident_type and severity, when given, in their vocabularies; lat and lon
    numbers; is_raining a boolean; the other fields strings. Matching is exact.
    The payload is parsed once; each field's JSON type is projected once.
    """
    parsed = with_json_object(messages, value, "_obj")
    obj = F.col("_obj")
    typed = parsed.withColumns(
        {f"_k_{n}": json_kind(obj, f"$.{n}") for n in EVENT_FIELD_NAMES}
        | {f"_s_{n}": F.try_variant_get(obj, f"$.{n}", "string") for n in ("event_type", "event_ts", "incident_type", "severity")}
        | {"_extra": F.size(F.array_except(object_keys(obj), F.array(*[F.lit(n) for n in EVENT_FIELD_NAMES])))}
    )

    def kind(n: str) -> Column:
        return F.col(f"_k_{n}")

    def optional(n: str) -> Column:
        return kind(n).isNull() | (kind(n) == "VOID")

    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
    ts_text = F.col("_s_event_ts")
    ts_ok = (
        (kind("event_ts") == "STRING")
        & F.regexp_like(ts_text, F.lit(iso))
        & F.try_to_timestamp(F.regexp_replace(ts_text, "T", " ")).isNotNull()
    )
    string_fields = ["incident_id", "town", "call_text", "ambulance_id", "station", "hospital"]
    rules = [
        ("not one JSON object", obj.isNull()),
        ("unknown keys", F.col("_extra") > 0),
        ("event_type missing or unknown",
         ~((kind("event_type") == "STRING") & F.col("_s_event_type").isin(*EVENT_TYPES))),
        ("event_ts missing or not ISO-8601", ~ts_ok),
        ("incident_type not in vocabulary",
         ~(optional("incident_type") | ((kind("incident_type") == "STRING") & F.col("_s_incident_type").isin(*INCIDENT_TYPES)))),
        ("severity not in vocabulary",
         ~(optional("severity") | ((kind("severity") == "STRING") & F.col("_s_severity").isin(*SEVERITIES)))),
        ("lat not a number", ~(optional("lat") | is_json_number(kind("lat")))),
        ("lon not a number", ~(optional("lon") | is_json_number(kind("lon")))),
        ("is_raining not a boolean", ~(optional("is_raining") | (kind("is_raining") == "BOOLEAN"))),
    ] + [(f"{f} not a string", ~(optional(f) | (kind(f) == "STRING"))) for f in string_fields]
    reason = F.coalesce(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(msg)) for msg, cond in rules])
    return (
        typed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .select(*messages.columns, "valid", "reason")
    )


def schema_drift(events: DataFrame, declared: tuple[str, ...] = EVENT_FIELD_NAMES) -> DataFrame:
    """Top-level payload keys against the declared fields: expected, unexpected, never seen.

    Each row counts how many stored payloads (repeats included) hold the key.
    """
    parsed = with_json_object(events.select("raw_json"), "raw_json", "_obj")
    keys = parsed.select(F.explode(F.array_distinct(object_keys(F.col("_obj")))).alias("key"))
    seen = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    spark = events.sparkSession
    fields = spark.createDataFrame([(k,) for k in declared], "key string").withColumn("declared", F.lit(True))
    joined = seen.join(F.broadcast(fields), "key", "full")
    status = (
        F.when(F.col("rows").isNull(), "never_seen")
        .when(F.col("declared").isNotNull(), "expected")
        .otherwise("unexpected")
    )
    return joined.select("key", status.alias("status"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
