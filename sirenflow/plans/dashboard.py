"""Dashboard jobs: slices of the fact table and the metrics the dashboards draw.

The default slice of each job is the whole fact table, except `slice_incidents`
and `kpi_summary`, whose parameters default to the slices named in their
docstrings. Reference SQL (DuckDB dialect) beside each job states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.operators import dashboard, marts
from sirenflow.plans.gold import GOLD_CTES, TOWN_STATS_CTE, fact_incidents, lake_fact
from sirenflow.sources import tables
from sirenflow.sources.published import publish_tables, read_published
from sirenflow.sources.sinks import store_table, write_json_records
from sirenflow.session import run_dir


def dashboard_extract(spark: SparkSession, lake: str) -> DataFrame:
    """Write the dashboard extract as JSON records to a new folder; returns the extract rows."""
    extract = dashboard.dashboard_extract(lake_fact(spark, lake))
    path = run_dir(spark, "dashboard_extract")
    write_json_records(extract, path)
    return spark.read.schema(extract.schema).json(path)


def slice_incidents(
    spark: SparkSession,
    lake: str,
    severities=("critical", "serious"),
    types=("road_accident", "cardiac", "fall"),
    weather: str = "rainy",
) -> DataFrame:
    """Fact rows of a slice; by default critical and serious road accidents, cardiac cases and falls in rain."""
    return dashboard.slice_incidents(lake_fact(spark, lake), severities, types, weather)


def kpi_summary(spark: SparkSession, lake: str, severities=None, types=None, weather: str = "rainy") -> DataFrame:
    """Headline numbers of a slice; by default all incidents in rain."""
    return dashboard.kpi_summary(lake_fact(spark, lake), severities, types, weather)


def publish_slices(spark: SparkSession) -> DataFrame:
    """Work out every panel for every filter setting from the published fact table, and publish them as `dashboard_slices`."""
    path = run_dir(spark, "dashboard_slices")
    slices = store_table(dashboard.dashboard_slices(read_published(spark, "fct_incidents")), path)
    publish_tables(spark, {"dashboard_slices": (path, slices)})
    return slices


def dashboard_slices(spark: SparkSession, lake: str) -> DataFrame:
    """Publish the fact table of the lake, then the dashboards' numbers from it."""
    fact_incidents(spark, lake)
    return publish_slices(spark)


def town_profile(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.town_profile(lake_fact(spark, lake))


def town_p90_upper(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.town_p90_upper(lake_fact(spark, lake))


def hourly_demand(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.hourly_demand(lake_fact(spark, lake))


def hourly_demand_dense(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.hourly_demand_dense(lake_fact(spark, lake))


def type_counts(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.type_counts(lake_fact(spark, lake))


def severity_mix(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.severity_mix(lake_fact(spark, lake))


def station_heatmap(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.station_heatmap(lake_fact(spark, lake))


def filter_options(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.filter_options(lake_fact(spark, lake))


def fleet_kpi(spark: SparkSession, lake: str) -> DataFrame:
    return dashboard.fleet_kpi(lake_fact(spark, lake), tables.stations(spark, lake))


def response_bands(spark: SparkSession, lake: str, highlighted: str | None = None) -> DataFrame:
    return dashboard.response_bands(marts.town_stats(lake_fact(spark, lake)), highlighted)


DASHBOARD_EXTRACT_SQL = f"""{GOLD_CTES}
SELECT town, incident_type AS type, severity AS sev, call_hour AS hour, minutes_to_scene AS resp,
  total_minutes AS total, station, coalesce(is_raining, false) AS rain FROM fact"""

SLICE_INCIDENTS_SQL = f"""{GOLD_CTES}
SELECT * FROM fact WHERE severity IN ('critical', 'serious') AND incident_type IN ('road_accident', 'cardiac', 'fall')
  AND coalesce(is_raining, false)"""

KPI_SUMMARY_SQL = f"""{GOLD_CTES}
SELECT count(*) FILTER (WHERE coalesce(is_raining, false)) AS incidents, count(*) AS total_incidents,
  round((quantile_cont(minutes_to_scene, 0.5) FILTER (WHERE coalesce(is_raining, false)))::DECIMAL(18,6), 1)::DOUBLE
    AS median_response_min,
  round((quantile_cont(minutes_to_scene, 0.9) FILTER (WHERE coalesce(is_raining, false)))::DECIMAL(18,6), 1)::DOUBLE
    AS p90_response_min,
  round((100.0 * count(*) FILTER (WHERE coalesce(is_raining, false) AND severity = 'critical' AND total_minutes <= 60)
    / nullif(count(*) FILTER (WHERE coalesce(is_raining, false) AND severity = 'critical'), 0))::DECIMAL(18,6), 0)::DOUBLE
    AS golden_hour_pct,
  count(DISTINCT town) FILTER (WHERE coalesce(is_raining, false)) AS towns
FROM fact"""

TOWN_PROFILE_SQL = f"""{GOLD_CTES}
SELECT town, round(quantile_cont(minutes_to_scene, 0.5)::DECIMAL(18,6), 1)::DOUBLE AS median_response_min,
  round(quantile_cont(minutes_to_scene, 0.9)::DECIMAL(18,6), 1)::DOUBLE AS p90_response_min,
  count(*) AS incidents
FROM fact WHERE town IS NOT NULL GROUP BY town ORDER BY median_response_min, town"""

TOWN_P90_UPPER_SQL = f"""{GOLD_CTES}
SELECT town, round(quantile_cont(minutes_to_scene, 0.5)::DECIMAL(18,6), 1)::DOUBLE AS median_response_min,
  round((list_sort(list(minutes_to_scene))[CAST(ceil(0.9 * (count(*) - 1)) AS BIGINT) + 1])::DECIMAL(18,6), 1)::DOUBLE
    AS p90_upper_min,
  count(*) AS incidents
FROM fact WHERE town IS NOT NULL GROUP BY town"""

HOURLY_DEMAND_SQL = f"""{GOLD_CTES}
SELECT call_hour, count(*) AS incidents, round(avg(minutes_to_scene)::DECIMAL(18,6), 1)::DOUBLE AS avg_response_min
FROM fact GROUP BY call_hour"""

HOURLY_DEMAND_DENSE_SQL = f"""{GOLD_CTES},
observed AS (
  SELECT call_hour, count(*) AS incidents,
    round(avg(minutes_to_scene)::DECIMAL(18,6), 1)::DOUBLE AS avg_response_min
  FROM fact GROUP BY call_hour
)
SELECT h.range AS call_hour, coalesce(o.incidents, 0) AS incidents, o.avg_response_min
FROM range(24) h LEFT JOIN observed o ON o.call_hour = h.range ORDER BY 1"""

TYPE_COUNTS_SQL = f"""{GOLD_CTES}
SELECT incident_type, count(*) AS incidents FROM fact WHERE incident_type IS NOT NULL
GROUP BY incident_type ORDER BY incidents DESC, incident_type"""

SEVERITY_MIX_SQL = f"""{GOLD_CTES},
c AS (SELECT severity, count(*) AS incidents FROM fact WHERE severity IS NOT NULL GROUP BY severity)
SELECT severity, incidents,
  round((100.0 * incidents / sum(incidents) OVER ())::DECIMAL(18,6), 1)::DOUBLE AS pct FROM c"""

STATION_HEATMAP_SQL = f"""{GOLD_CTES}
SELECT station,
  count(*) FILTER (WHERE call_hour = 0) AS h00,
  count(*) FILTER (WHERE call_hour = 1) AS h01,
  count(*) FILTER (WHERE call_hour = 2) AS h02,
  count(*) FILTER (WHERE call_hour = 3) AS h03,
  count(*) FILTER (WHERE call_hour = 4) AS h04,
  count(*) FILTER (WHERE call_hour = 5) AS h05,
  count(*) FILTER (WHERE call_hour = 6) AS h06,
  count(*) FILTER (WHERE call_hour = 7) AS h07,
  count(*) FILTER (WHERE call_hour = 8) AS h08,
  count(*) FILTER (WHERE call_hour = 9) AS h09,
  count(*) FILTER (WHERE call_hour = 10) AS h10,
  count(*) FILTER (WHERE call_hour = 11) AS h11,
  count(*) FILTER (WHERE call_hour = 12) AS h12,
  count(*) FILTER (WHERE call_hour = 13) AS h13,
  count(*) FILTER (WHERE call_hour = 14) AS h14,
  count(*) FILTER (WHERE call_hour = 15) AS h15,
  count(*) FILTER (WHERE call_hour = 16) AS h16,
  count(*) FILTER (WHERE call_hour = 17) AS h17,
  count(*) FILTER (WHERE call_hour = 18) AS h18,
  count(*) FILTER (WHERE call_hour = 19) AS h19,
  count(*) FILTER (WHERE call_hour = 20) AS h20,
  count(*) FILTER (WHERE call_hour = 21) AS h21,
  count(*) FILTER (WHERE call_hour = 22) AS h22,
  count(*) FILTER (WHERE call_hour = 23) AS h23
FROM fact WHERE station IS NOT NULL GROUP BY station"""

FILTER_OPTIONS_SQL = f"""{GOLD_CTES},
v AS (
  SELECT DISTINCT 'incident_type' AS kind, incident_type AS value FROM fact WHERE incident_type IS NOT NULL
  UNION SELECT DISTINCT 'station', station FROM fact WHERE station IS NOT NULL
)
SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value) AS position FROM v"""

FLEET_KPI_SQL = f"""{GOLD_CTES}
SELECT (SELECT count(DISTINCT ambulance_id) FROM fact) AS units_in_use,
  (SELECT CAST(sum(ambulance_count) AS BIGINT) FROM stations) AS fleet_size"""

RESPONSE_BANDS_SQL = f"""{GOLD_CTES}, {TOWN_STATS_CTE},
t AS (SELECT town, median_response_min FROM town_stats WHERE town IS NOT NULL),
top AS (SELECT town AS hl FROM t ORDER BY median_response_min DESC NULLS LAST, town LIMIT 1)
SELECT town, median_response_min,
  CASE WHEN town = (SELECT hl FROM top) THEN 'highlighted' WHEN median_response_min > 20 THEN 'slow' ELSE 'fine' END
    AS band
FROM t"""

DASHBOARD_SLICES_SQL = f"""{GOLD_CTES},
shown AS (
  SELECT unnest(CASE WHEN severity IN ('critical', 'serious', 'moderate', 'minor') THEN ['all', severity] ELSE ['all'] END) AS severity,
    incident_type, coalesce(is_raining, false) AS rainy, town, station, call_hour, minutes_to_scene FROM fact
),
typed AS (
  SELECT severity, unnest(CASE WHEN incident_type IN ('road_accident', 'cardiac', 'heat_stroke', 'violence', 'fall', 'respiratory', 'maternity',
    'other') THEN ['all', incident_type] ELSE ['all'] END) AS incident_type, rainy, town, station, call_hour, minutes_to_scene FROM shown
),
settings AS (SELECT *, unnest(['all', CASE WHEN rainy THEN 'rainy' ELSE 'dry' END]) AS weather FROM typed),
items AS (
  SELECT *, 'total' AS panel, 'all' AS item FROM settings UNION ALL SELECT *, 'town', town FROM settings
  UNION ALL SELECT *, 'hour', call_hour::VARCHAR FROM settings UNION ALL SELECT *, 'heatmap', station || '/' || call_hour FROM settings
)
SELECT severity, incident_type, weather, panel, item, count(*) AS incidents,
  round(quantile_cont(minutes_to_scene, 0.5)::DECIMAL(18,6), 1)::DOUBLE AS median_response_min,
  round(quantile_cont(minutes_to_scene, 0.9)::DECIMAL(18,6), 1)::DOUBLE AS p90_response_min
FROM items WHERE item IS NOT NULL GROUP BY ALL"""
