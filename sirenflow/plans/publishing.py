"""Jobs that publish the lake: current tables under fixed names, and incidents curated for the daily alerts."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.functions.labels import normalize_severity, normalize_type
from sirenflow.operators import incidents, marts
from sirenflow.plans.classification import SEVERITY_LABEL_SQL, TYPE_LABEL_SQL
from sirenflow.plans.daily import EmptyLakeError, daily_alerts, refresh_gold
from sirenflow.plans.gold import COVERAGE_GAPS_SQL, GOLD_CTES, GOLDEN_HOUR_SQL, RESPONSE_BY_TOWN_SQL, STATION_HOURLY_SQL
from sirenflow.plans.gold import lake_fact, lake_silver, write_silver
from sirenflow.session import run_dir
from sirenflow.sources import tables
from sirenflow.sources.published import publish_tables, read_published
from sirenflow.sources.sinks import store_table, write_csv

log = logging.getLogger("sirenflow")

PUBLISHED = (
    "incidents", "fct_incidents", "mart_response_by_town", "mart_golden_hour", "mart_station_hourly", "mart_coverage_gaps",
)


def publish_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Build silver, fact and marts, publish them together, and count the rows that readers of each name now find."""
    root = run_dir(spark, "release")
    silver, _ = write_silver(tables.event_log(spark, lake), f"{root}/incidents")
    fact = store_table(incidents.fact_incidents(silver), f"{root}/fct_incidents")
    built = {
        "mart_response_by_town": marts.response_by_town(fact),
        "mart_golden_hour": marts.golden_hour(fact),
        "mart_station_hourly": marts.station_hourly(fact),
        "mart_coverage_gaps": marts.coverage_gaps(marts.town_stats(fact)),
    }
    stored = {"incidents": silver, "fct_incidents": fact}
    stored |= {name: store_table(df, f"{root}/{name}") for name, df in built.items()}
    publish_tables(spark, {name: (f"{root}/{name}", df) for name, df in stored.items()})
    counts = [
        read_published(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in PUBLISHED
    ]
    return reduce(DataFrame.unionByName, counts)


def curated(silver: DataFrame) -> DataFrame:
    """Silver rows with canonical labels (`type`, `level`), `reasons` for quarantine, and whether they are `accepted`."""
    faults = [("no_town", "town"), ("bad_type", "type"), ("bad_severity", "level")]
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in faults]))
    labelled = silver.withColumns({"type": normalize_type("incident_type"), "level": normalize_severity("severity")})
    return labelled.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def curate_incidents(spark: SparkSession, lake: str, deliver=None) -> DataFrame:
    """Repair labels, keep incidents that would fail the daily tests in quarantine, and alert on the others.

    One pass writes both: accepted incidents and, with their stored labels and
    the reasons, those in quarantine.
    """
    judged = store_table(
        curated(lake_silver(spark, lake)), run_dir(spark, "curated"), partition_by="accepted", cluster_by=("incident_id",)
    )
    accepted = judged.where("accepted").withColumns({"incident_type": F.col("type"), "severity": F.col("level")})
    accepted, gold = accepted.drop("type", "level", "reasons", "accepted"), run_dir(spark, "gold")
    try:
        daily_alerts(refresh_gold(accepted, gold), deliver)
    except EmptyLakeError:
        store_table(incidents.fact_incidents(accepted), f"{gold}/fct_incidents")
        log.warning("no incident was accepted; no alerts")
    return judged.select(
        "incident_id", "town", F.col("type").alias("incident_type"), F.col("level").alias("severity"), "accepted", "reasons"
    )


def open_data_release(spark: SparkSession, lake: str) -> DataFrame:
    """Write response statistics that anyone may see, in groups too large to point to a person, as CSV; returns them."""
    release = store_table(marts.open_data_release(lake_fact(spark, lake), tables.towns(spark, lake)), run_dir(spark, "open_data"))
    write_csv(release.coalesce(1), run_dir(spark, "open_data_csv"))
    return release


PUBLISH_LAKE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in zip(PUBLISHED, [
        f"{GOLD_CTES} SELECT * FROM silver", f"{GOLD_CTES} SELECT * FROM fact", RESPONSE_BY_TOWN_SQL, GOLDEN_HOUR_SQL,
        STATION_HOURLY_SQL, COVERAGE_GAPS_SQL,
    ])
)

CURATE_INCIDENTS_SQL = f"""{GOLD_CTES},
labelled AS (
  SELECT incident_id, town, {TYPE_LABEL_SQL.replace("raw_label", "incident_type")} AS incident_type,
    {SEVERITY_LABEL_SQL.replace("raw_label", "severity")} AS severity
  FROM silver
),
judged AS (
  SELECT *, list_filter([CASE WHEN town IS NULL THEN 'no_town' END, CASE WHEN incident_type IS NULL THEN 'bad_type' END,
    CASE WHEN severity IS NULL THEN 'bad_severity' END], lambda x: x IS NOT NULL) AS reasons
  FROM labelled
)
SELECT incident_id, town, incident_type, severity, len(reasons) = 0 AS accepted, reasons FROM judged"""

OPEN_DATA_RELEASE_SQL = f"""{GOLD_CTES},
known AS (SELECT name AS town, min(district) AS district FROM towns GROUP BY name),
by_town AS (SELECT district, town, incident_type, severity, call_month, count(*) AS n, sum(minutes_to_scene) AS m FROM fact JOIN known USING (town) GROUP BY ALL),
groups AS (
  SELECT 'town' AS level, town AS place, incident_type, severity, call_month, n, m FROM by_town WHERE n >= 5
  UNION ALL SELECT 'district', district, incident_type, severity, call_month, sum(n), sum(m) FROM by_town WHERE n < 5 GROUP BY ALL HAVING sum(n) >= 5
)
SELECT level, place, incident_type, severity, call_month, CAST(n AS BIGINT) AS incidents,
  round((m / n)::DECIMAL(18,6), 1)::DOUBLE AS avg_response_min FROM groups"""
