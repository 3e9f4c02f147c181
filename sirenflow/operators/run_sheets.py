"""Run sheets that stations keep by hand, matched to recorded incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WITHIN_S = 600


def with_known_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """`df` with the known names (`match_place_names`) of its columns town and station, null where there is none."""
    for kind in ("town", "station"):
        known = names.where((F.col("kind") == kind) & F.col("known_name").isNotNull()).select(F.col("written").alias(kind), F.col("known_name").alias("_known"))
        df = df.join(known, kind, "left").drop(kind).withColumnRenamed("_known", kind)
    return df


def match_run_sheets(sheets: DataFrame, incidents: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """(sheet_id, incident_id, seconds_apart): for each sheet, the incident of its town and station that was called nearest in time.

    Both sides carry known names. Times at most `within_s` seconds apart can
    match; equal distances go to the smaller incident id. Sheets and incidents
    meet by stretches of that length, so no town's whole history is compared.
    """
    stretch = F.floor(F.col("us") / (within_s * 1_000_000))
    asked = sheets.select("sheet_id", "town", "station", F.unix_micros("called_at").alias("us"))
    near = asked.withColumn("stretch", F.explode(F.sequence(stretch - 1, stretch + 1)))
    calls = incidents.where("ts_call is not null").select("incident_id", "town", "station", F.unix_micros("ts_call").alias("us"))
    calls = calls.select("incident_id", "town", "station", stretch.alias("stretch"), F.col("us").alias("call_us"))
    apart = F.abs(F.col("us") - F.col("call_us"))
    best = near.join(calls, ["town", "station", "stretch"]).where(apart <= within_s * 1_000_000).groupBy("sheet_id").agg(
        F.min(F.struct(apart.alias("apart"), "incident_id")).alias("best")
    )
    return sheets.select("sheet_id").join(best, "sheet_id", "left").select(
        "sheet_id", "best.incident_id", (F.col("best.apart") / 1_000_000).alias("seconds_apart")
    )
