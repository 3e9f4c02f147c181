"""Incident and gold jobs over a dispatch lake: silver, fact table, marts and alerts.

Each job takes the session and the lake folder holding the stored tables, and
returns a lazy DataFrame. Jobs that publish a table write it to a fresh folder
under the lake root of the session (`sirenflow.session.lake_dir`), make it the
current version of its name (`sirenflow.sources.published`), and return the
stored rows.

The SQL constants state, in DuckDB's dialect, what each job returns; tests run
them over the same Parquet tables registered as views and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import incidents, marts, summaries
from sirenflow.sources import tables
from sirenflow.schema import SILVER_COLUMNS
from sirenflow.sources.published import publish_tables
from sirenflow.sources.sinks import publish_view, store_table
from sirenflow.session import run_dir

log = logging.getLogger("sirenflow")


# Bronze events of the incident jobs.
BRONZE_CTE = "bronze AS (SELECT * FROM event_log)"

# One row per incident id: earliest known attributes and earliest stage times.
STITCHED_CTE = """
ev AS (SELECT *, timezone('UTC', event_ts) AS ts FROM bronze WHERE incident_id IS NOT NULL),
stitched AS (
  SELECT incident_id,
    (min({'t': ts, 'v': town}) FILTER (WHERE town IS NOT NULL AND ts IS NOT NULL)).v AS town,
    (min({'t': ts, 'v': lat}) FILTER (WHERE lat IS NOT NULL AND ts IS NOT NULL)).v AS lat,
    (min({'t': ts, 'v': lon}) FILTER (WHERE lon IS NOT NULL AND ts IS NOT NULL)).v AS lon,
    (min({'t': ts, 'v': incident_type}) FILTER (WHERE incident_type IS NOT NULL AND ts IS NOT NULL)).v AS incident_type,
    (min({'t': ts, 'v': severity}) FILTER (WHERE severity IS NOT NULL AND ts IS NOT NULL)).v AS severity,
    (min({'t': ts, 'v': call_text}) FILTER (WHERE call_text IS NOT NULL AND ts IS NOT NULL)).v AS call_text,
    (min({'t': ts, 'v': is_raining}) FILTER (WHERE is_raining IS NOT NULL AND ts IS NOT NULL)).v AS is_raining,
    (min({'t': ts, 'v': ambulance_id}) FILTER (WHERE ambulance_id IS NOT NULL AND ts IS NOT NULL)).v AS ambulance_id,
    (min({'t': ts, 'v': station}) FILTER (WHERE station IS NOT NULL AND ts IS NOT NULL)).v AS station,
    (min({'t': ts, 'v': hospital}) FILTER (WHERE hospital IS NOT NULL AND ts IS NOT NULL)).v AS hospital,
    min(ts) FILTER (WHERE event_type = 'call_received') AS ts_call,
    min(ts) FILTER (WHERE event_type = 'ambulance_dispatched') AS ts_dispatch,
    min(ts) FILTER (WHERE event_type = 'arrived_on_scene') AS ts_scene,
    min(ts) FILTER (WHERE event_type = 'departed_scene') AS ts_depart,
    min(ts) FILTER (WHERE event_type = 'arrived_hospital') AS ts_hospital
  FROM ev GROUP BY incident_id
),
timed AS (
  SELECT *,
    round((epoch_us(ts_dispatch) // 1000000 - epoch_us(ts_call) // 1000000) / 60.0, 2) AS minutes_to_dispatch,
    round((epoch_us(ts_scene) // 1000000 - epoch_us(ts_call) // 1000000) / 60.0, 2) AS minutes_to_scene,
    round((epoch_us(ts_depart) // 1000000 - epoch_us(ts_scene) // 1000000) / 60.0, 2) AS minutes_on_scene,
    round((epoch_us(ts_hospital) // 1000000 - epoch_us(ts_depart) // 1000000) / 60.0, 2) AS minutes_to_hospital,
    round((epoch_us(ts_hospital) // 1000000 - epoch_us(ts_call) // 1000000) / 60.0, 2) AS total_minutes,
    CAST(ts_call AS DATE) AS event_date,
    (ts_call IS NOT NULL AND ts_dispatch IS NOT NULL AND ts_scene IS NOT NULL AND ts_depart IS NOT NULL
      AND ts_hospital IS NOT NULL) AS complete
  FROM stitched
),
gated AS (
  SELECT *, coalesce(complete AND minutes_to_scene > 0 AND minutes_to_dispatch >= 0
      AND minutes_on_scene >= 0 AND minutes_to_hospital >= 0, false) AS passed
  FROM timed
)"""

SILVER_CTE = """
silver AS (
  SELECT incident_id, town, lat, lon, incident_type, severity, call_text, is_raining, ambulance_id, station,
    hospital, ts_call, ts_dispatch, ts_scene, ts_depart, ts_hospital, minutes_to_dispatch, minutes_to_scene,
    minutes_on_scene, minutes_to_hospital, total_minutes, event_date
  FROM gated WHERE passed
)"""

FACT_CTE = """
fact AS (
  SELECT incident_id, town, incident_type, severity, is_raining, ambulance_id, station, hospital, ts_call,
    CAST(hour(ts_call) AS BIGINT) AS call_hour, dayname(ts_call) AS call_day,
    date_trunc('month', ts_call) AS call_month, minutes_to_dispatch, minutes_to_scene, minutes_on_scene,
    minutes_to_hospital, total_minutes, event_date
  FROM silver
)"""

TOWN_STATS_CTE = """
town_stats AS (
  SELECT town, count(*) AS incidents,
    round(quantile_cont(minutes_to_scene, 0.5)::DECIMAL(18,6), 1)::DOUBLE AS median_response_min,
    round(quantile_cont(minutes_to_scene, 0.9)::DECIMAL(18,6), 1)::DOUBLE AS p90_response_min,
    round((100.0 * count(*) FILTER (WHERE minutes_to_scene > 15) / count(*))::DECIMAL(18,6), 1)::DOUBLE
      AS pct_over_15min
  FROM fact GROUP BY town
)"""

RESPONSE_BY_TOWN_CTE = """
response_by_town AS (
  SELECT town, call_month, count(*) AS incidents,
    round(quantile_cont(minutes_to_scene, 0.5)::DECIMAL(18,6), 1)::DOUBLE AS median_response_min,
    round(quantile_cont(minutes_to_scene, 0.9)::DECIMAL(18,6), 1)::DOUBLE AS p90_response_min,
    round(avg(minutes_to_scene)::DECIMAL(18,6), 1)::DOUBLE AS avg_response_min
  FROM fact GROUP BY town, call_month
)"""

SPIKE_ALERTS_CTE = """
spike_alerts AS (
  SELECT town, median_response_min, pct_over_15min FROM town_stats
  WHERE incidents >= 5 AND (median_response_min > 20 OR pct_over_15min > 80)
)"""

GOLD_CTES = f"WITH {BRONZE_CTE}, {STITCHED_CTE}, {SILVER_CTE}, {FACT_CTE}"

STITCH_INCIDENTS_SQL = f"""WITH {BRONZE_CTE}, {STITCHED_CTE}
SELECT incident_id, town, lat, lon, incident_type, severity, call_text, is_raining, ambulance_id, station,
  hospital, ts_call, ts_dispatch, ts_scene, ts_depart, ts_hospital FROM stitched"""

SILVER_BUILD_SQL = f"{GOLD_CTES} SELECT * FROM silver"

BUILD_RECONCILIATION_SQL = f"""WITH {BRONZE_CTE}, {STITCHED_CTE}
SELECT count(*) AS incidents_in, count(*) FILTER (WHERE passed) AS incidents_clean,
  count(*) - count(*) FILTER (WHERE passed) AS incidents_dropped FROM gated"""

STAGE_FUNNEL_SQL = f"""WITH {BRONZE_CTE}, {STITCHED_CTE}
SELECT * FROM (
  SELECT 'call_received' AS stage, count(ts_call) AS incidents FROM gated UNION ALL
  SELECT 'ambulance_dispatched', count(ts_dispatch) FROM gated UNION ALL
  SELECT 'arrived_on_scene', count(ts_scene) FROM gated UNION ALL
  SELECT 'departed_scene', count(ts_depart) FROM gated UNION ALL
  SELECT 'arrived_hospital', count(ts_hospital) FROM gated UNION ALL
  SELECT 'complete', count(*) FILTER (WHERE complete) FROM gated UNION ALL
  SELECT 'passed_gate', count(*) FILTER (WHERE passed) FROM gated)"""

FACT_INCIDENTS_SQL = f"{GOLD_CTES} SELECT * FROM fact"

RESPONSE_BY_TOWN_SQL = f"""{GOLD_CTES}, {RESPONSE_BY_TOWN_CTE}
SELECT * FROM response_by_town ORDER BY call_month, median_response_min DESC"""

GOLDEN_HOUR_SQL = f"""{GOLD_CTES}
SELECT call_month, count(*) FILTER (WHERE severity = 'critical') AS critical_incidents,
  round((100.0 * count(*) FILTER (WHERE severity = 'critical' AND total_minutes <= 60)
    / nullif(count(*) FILTER (WHERE severity = 'critical'), 0))::DECIMAL(18,6), 1)::DOUBLE AS golden_hour_pct,
  round((quantile_cont(total_minutes, 0.5) FILTER (WHERE severity = 'critical'))::DECIMAL(18,6), 1)::DOUBLE
    AS median_critical_total_min
FROM fact GROUP BY call_month ORDER BY call_month"""

GOLDEN_HOUR_BY_TOWN_SQL = f"""{GOLD_CTES}
SELECT town, count(*) FILTER (WHERE severity = 'critical') AS critical_incidents,
  round((100.0 * count(*) FILTER (WHERE severity = 'critical' AND total_minutes <= 60)
    / nullif(count(*) FILTER (WHERE severity = 'critical'), 0))::DECIMAL(18,6), 1)::DOUBLE AS golden_hour_pct,
  round((quantile_cont(total_minutes, 0.5) FILTER (WHERE severity = 'critical'))::DECIMAL(18,6), 1)::DOUBLE
    AS median_critical_total_min
FROM fact GROUP BY town"""

STATION_HOURLY_SQL = f"""{GOLD_CTES}
SELECT station, call_hour, count(*) AS dispatches,
  round(avg(minutes_to_scene)::DECIMAL(18,6), 1)::DOUBLE AS avg_response_min,
  round(avg(total_minutes)::DECIMAL(18,6), 1)::DOUBLE AS avg_total_min
FROM fact GROUP BY station, call_hour ORDER BY station, call_hour"""

TOWN_STATS_SQL = f"{GOLD_CTES}, {TOWN_STATS_CTE} SELECT * FROM town_stats"

COVERAGE_GAPS_SQL = f"""{GOLD_CTES}, {TOWN_STATS_CTE}
SELECT *, CAST(rank() OVER (ORDER BY median_response_min DESC) AS BIGINT) AS worst_rank
FROM town_stats WHERE incidents >= 5 ORDER BY worst_rank"""

SPIKE_ALERTS_SQL = f"""{GOLD_CTES}, {TOWN_STATS_CTE}, {SPIKE_ALERTS_CTE}
SELECT * FROM spike_alerts ORDER BY median_response_min DESC"""

ALERT_DIGEST_SQL = f"""{GOLD_CTES}, {TOWN_STATS_CTE}, {SPIKE_ALERTS_CTE},
folded AS (
  SELECT count(*) AS alert_count,
    list(printf('- %s: median %.1f min, %.1f%% over 15 min', coalesce(town, ''), median_response_min,
      pct_over_15min) ORDER BY median_response_min DESC, coalesce(town, '')) AS alert_lines
  FROM spike_alerts HAVING count(*) > 0
)
SELECT alert_count, alert_lines,
  printf('Response-time alerts: %d town(s) need attention', alert_count) || chr(10) || array_to_string(alert_lines, chr(10))
    AS message
FROM folded"""

WORST_TOWN_EACH_MONTH_SQL = f"""{GOLD_CTES}, {RESPONSE_BY_TOWN_CTE},
kept AS (SELECT * FROM response_by_town WHERE incidents >= 5 AND town IS NOT NULL)
SELECT call_month, town, incidents, median_response_min FROM kept k
WHERE median_response_min = (SELECT max(median_response_min) FROM kept m WHERE m.call_month = k.call_month)"""

RESPONSE_MAP_SQL = f"""{GOLD_CTES}, {TOWN_STATS_CTE}
SELECT t.town_id, t.name AS town, t.lat, t.lon, coalesce(s.incidents, 0) AS incidents,
  s.median_response_min, s.pct_over_15min
FROM towns t LEFT JOIN town_stats s ON s.town = t.name"""

WEATHER_IMPACT_SQL = f"""{GOLD_CTES}
SELECT town,
  count(*) FILTER (WHERE coalesce(is_raining, false)) AS rainy_incidents,
  round((quantile_cont(minutes_to_scene, 0.5) FILTER (WHERE coalesce(is_raining, false)))::DECIMAL(18,6), 1)::DOUBLE
    AS rainy_median_min,
  count(*) FILTER (WHERE NOT coalesce(is_raining, false)) AS dry_incidents,
  round((quantile_cont(minutes_to_scene, 0.5) FILTER (WHERE NOT coalesce(is_raining, false)))::DECIMAL(18,6), 1)::DOUBLE
    AS dry_median_min
FROM fact WHERE town IS NOT NULL GROUP BY town"""

# Daily medians and those of the 30 days before, per town.
DAILY_MEDIANS_CTE = """
days AS (SELECT town, CAST(ts_call AS DATE) AS day, minutes_to_scene FROM silver WHERE town IS NOT NULL),
daily AS (
  SELECT town, day, count(*) AS day_incidents, quantile_cont(minutes_to_scene, 0.5) AS day_median FROM days GROUP BY town, day
),
medians AS (
  SELECT d.town, d.day, d.day_incidents, d.day_median,
    count(p.minutes_to_scene) AS norm_incidents, quantile_cont(p.minutes_to_scene, 0.5) AS norm_median
  FROM daily d LEFT JOIN days p
    ON p.town = d.town AND p.day >= d.day - INTERVAL 30 DAY AND p.day <= d.day - INTERVAL 1 DAY
  GROUP BY d.town, d.day, d.day_incidents, d.day_median
)"""

TOWN_DAILY_VS_NORM_SQL = f"""{GOLD_CTES}, {DAILY_MEDIANS_CTE}
SELECT town, day, day_incidents, round(day_median::DECIMAL(18,6), 1)::DOUBLE AS day_median_min,
  norm_incidents, round(norm_median::DECIMAL(18,6), 1)::DOUBLE AS norm_median_min
FROM medians"""

NORM_SPIKE_ALERTS_SQL = f"""{GOLD_CTES}, {DAILY_MEDIANS_CTE}
SELECT town, day, day_incidents, round(day_median::DECIMAL(18,6), 1)::DOUBLE AS day_median_min,
  norm_incidents, round(norm_median::DECIMAL(18,6), 1)::DOUBLE AS norm_median_min,
  round(round(day_median / norm_median, 6)::DECIMAL(18,6), 2)::DOUBLE AS ratio
FROM medians
WHERE day_incidents >= 3 AND norm_incidents >= 10 AND round(day_median, 6) > round(norm_median * 1.5, 6)"""

TOWN_HOURLY_NORM_ALERTS_SQL = f"""{GOLD_CTES},
calls AS (
  SELECT town, CAST(ts_call AS DATE) AS day, CAST(hour(ts_call) AS BIGINT) AS call_hour, minutes_to_scene AS m
  FROM silver WHERE town IS NOT NULL
),
today AS (SELECT town, day, call_hour, count(*) AS n, quantile_cont(m, 0.5) AS med FROM calls GROUP BY ALL),
norms AS (
  SELECT t.town, t.day, t.call_hour, t.n, t.med, count(c.m) AS norm_n, quantile_cont(c.m, 0.5) AS norm
  FROM today t LEFT JOIN calls c ON c.town = t.town AND c.call_hour = t.call_hour
    AND t.day - c.day IN (7, 14, 21, 28)
  GROUP BY ALL
)
SELECT town, day, call_hour, n AS incidents, round(med::DECIMAL(18,6), 1)::DOUBLE AS median_min,
  norm_n AS norm_incidents, round(norm::DECIMAL(18,6), 1)::DOUBLE AS norm_median_min,
  coalesce(norm_n >= 5 AND round(med, 6) > round(1.5 * norm, 6), false) AS alert
FROM norms"""

LAKE_HEALTH_SQL = f"""{GOLD_CTES}
SELECT count(*) AS row_count, max(event_date) AS latest_event_date,
  CASE WHEN count(*) = 0 THEN 'error' ELSE 'ok' END AS status FROM silver"""


def lake_events(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's landed bronze events."""
    return tables.event_log(spark, lake)


def lake_silver(spark: SparkSession, lake: str) -> DataFrame:
    """Clean incidents stitched from the lake's bronze (lazy; nothing is written)."""
    return incidents.silver_incidents(lake_events(spark, lake))


def lake_fact(spark: SparkSession, lake: str) -> DataFrame:
    """The incident fact table of the lake (lazy; nothing is written)."""
    return incidents.fact_incidents(lake_silver(spark, lake))


def store_silver(clean: DataFrame, path: str) -> DataFrame:
    """Write silver rows to a new folder, partitioned by call date; returns the stored rows.

    Tasks are balanced by size: a busy day is split, and quiet ones share a task.
    """
    clean.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(path)
    return tables.read_silver(clean.sparkSession, path)


def write_silver(events: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Build silver from all of bronze, write it partitioned by call date, and count the build.

    The counts (incidents in, kept, dropped) are observed during the write, so
    bronze is scanned once. Bronze must be read whole: an incident's events can
    sit in several date partitions.
    """
    from pyspark.sql import Observation

    build = Observation("silver_build")
    judged = incidents.add_durations(incidents.stitch_incidents(events)).withColumn("_pass", incidents.passes_gate())
    counted = judged.observe(
        build, F.count(F.lit(1)).alias("incidents_in"), F.count_if(F.col("_pass")).alias("incidents_clean")
    )
    stored = store_silver(counted.where(F.col("_pass")).select(*SILVER_COLUMNS), path)
    seen = build.get
    n_in, n_clean = seen.get("incidents_in", 0), seen.get("incidents_clean", 0)
    counts = {"incidents_in": n_in, "incidents_clean": n_clean, "incidents_dropped": n_in - n_clean}
    log.info("silver build at %s: %s", path, counts)
    return stored, counts


def publish_silver(events: DataFrame) -> DataFrame:
    """Build silver from all of bronze and make it the current table `incidents`, in place of the one before."""
    spark, path = events.sparkSession, run_dir(events.sparkSession, "silver")
    stored, _ = write_silver(events, path)
    publish_tables(spark, {"incidents": (path, stored)})
    return stored


def silver_build(spark: SparkSession, lake: str) -> DataFrame:
    """Stitch bronze into clean incidents and write the silver table; returns the stored rows."""
    return publish_silver(lake_events(spark, lake))


def stitch_incidents(spark: SparkSession, lake: str) -> DataFrame:
    """Every incident id with its earliest attributes and stage times, complete or not."""
    return incidents.stitch_incidents(lake_events(spark, lake))


def build_reconciliation(spark: SparkSession, lake: str) -> DataFrame:
    """Incidents seen in bronze, kept by the gate, and dropped."""
    return incidents.build_reconciliation(lake_events(spark, lake))


def stage_funnel(spark: SparkSession, lake: str) -> DataFrame:
    """Incidents reaching each stage, complete, and passing the gate."""
    return incidents.stage_funnel(lake_events(spark, lake))


def _publish(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Store a gold table and make it the current table and view `name`, in place of the one before."""
    path = run_dir(spark, name)
    stored = store_table(df, path)
    publish_tables(spark, {name: (path, stored)})
    return publish_view(stored, name)


def fact_incidents(spark: SparkSession, lake: str) -> DataFrame:
    """Build and store the incident fact table; returns the stored rows."""
    return _publish(lake_fact(spark, lake), spark, "fct_incidents")


def response_by_town(spark: SparkSession, lake: str) -> DataFrame:
    """Store and return the town-month response mart."""
    mart = marts.response_by_town(lake_fact(spark, lake))
    return _publish(mart, spark, "mart_response_by_town").orderBy(
        "call_month", F.desc("median_response_min"), "town"
    )


def response_by_town_approx(spark: SparkSession, lake: str) -> DataFrame:
    """Town-month response volume with sketch-based quantiles."""
    return marts.response_by_town_approx(lake_fact(spark, lake))


def golden_hour(spark: SparkSession, lake: str) -> DataFrame:
    """Store and return the monthly golden-hour mart."""
    return _publish(marts.golden_hour(lake_fact(spark, lake)), spark, "mart_golden_hour").orderBy("call_month")


def golden_hour_by_town(spark: SparkSession, lake: str) -> DataFrame:
    return marts.golden_hour_by_town(lake_fact(spark, lake))


def station_hourly(spark: SparkSession, lake: str) -> DataFrame:
    """Store and return the station-by-hour mart."""
    mart = marts.station_hourly(lake_fact(spark, lake))
    return _publish(mart, spark, "mart_station_hourly").orderBy("station", "call_hour")


def town_stats(spark: SparkSession, lake: str) -> DataFrame:
    return marts.town_stats(lake_fact(spark, lake))


def coverage_gaps(spark: SparkSession, lake: str) -> DataFrame:
    """Store and return the ranked shortlist of poorly covered towns."""
    mart = marts.coverage_gaps(marts.town_stats(lake_fact(spark, lake)))
    return _publish(mart, spark, "mart_coverage_gaps").orderBy("worst_rank", "town")


def spike_alerts(spark: SparkSession, lake: str) -> DataFrame:
    return marts.spike_alerts(marts.town_stats(lake_fact(spark, lake)))


def alert_digest(spark: SparkSession, lake: str, deliver=None) -> DataFrame:
    """The folded alert message; delivered through `deliver(message)` (default: the log)."""
    digest = store_table(
        marts.alert_digest(marts.spike_alerts(marts.town_stats(lake_fact(spark, lake)))), run_dir(spark, "alert_digest")
    )
    send = deliver or (lambda text: log.warning("%s", text))
    for row in digest.select("message").take(1):
        send(row["message"])
    return digest


def worst_town_each_month(spark: SparkSession, lake: str) -> DataFrame:
    return marts.worst_town_each_month(marts.response_by_town(lake_fact(spark, lake)))


def response_map(spark: SparkSession, lake: str) -> DataFrame:
    return marts.response_map(tables.towns(spark, lake), marts.town_stats(lake_fact(spark, lake)))


def weather_impact(spark: SparkSession, lake: str) -> DataFrame:
    return marts.weather_impact(lake_fact(spark, lake))


def active_units_approx(spark: SparkSession, lake: str) -> DataFrame:
    return marts.active_units_approx(lake_fact(spark, lake))


def town_daily_vs_norm(spark: SparkSession, lake: str) -> DataFrame:
    return marts.town_daily_vs_norm(lake_silver(spark, lake))


def norm_spike_alerts(spark: SparkSession, lake: str) -> DataFrame:
    """Town-days far slower than the town's own previous 30 days."""
    return marts.norm_spike_alerts(marts.daily_and_norm_medians(lake_silver(spark, lake)))


def town_hourly_norm_alerts(spark: SparkSession, lake: str) -> DataFrame:
    """Hours in which a town responds much slower than in the same hour of the weeks before."""
    return marts.town_hourly_norm_alerts(lake_silver(spark, lake))


def period_response(spark: SparkSession, lake: str) -> DataFrame:
    """Response times of each town in every week, month, quarter and year, answered from stored daily summaries."""
    folder = run_dir(spark, "day_summaries")
    summaries.add_days(lake_silver(spark, lake), folder)
    return summaries.response_by_period(summaries.read_days(spark, folder))


def response_shifts(spark: SparkSession, lake: str) -> DataFrame:
    """The day on which each town's response time changed level."""
    return marts.response_shifts(lake_silver(spark, lake))


def fleet_turnover(spark: SparkSession, lake: str) -> DataFrame:
    """Ambulances in use in both, or in only one, of any two months, answered from stored monthly summaries."""
    months = store_table(summaries.summarise_months(lake_fact(spark, lake)), run_dir(spark, "month_summaries"))
    return summaries.fleet_turnover(months)


def lifecycle_unpivot(spark: SparkSession, lake: str) -> DataFrame:
    """Clean incidents turned back into their five lifecycle events, for replay and backfill."""
    return incidents.lifecycle_unpivot(lake_silver(spark, lake))


def lake_health(spark: SparkSession, lake: str) -> DataFrame:
    """Write silver, read it back from storage, and report its rows and latest call date."""
    return marts.lake_health(silver_build(spark, lake))

LIFECYCLE_UNPIVOT_SQL = f"""{GOLD_CTES}
SELECT 'call_received' AS event_type, ts_call AS event_ts, incident_id, town, lat, lon, incident_type, severity,
  call_text, is_raining, NULL::VARCHAR AS ambulance_id, NULL::VARCHAR AS station, NULL::VARCHAR AS hospital FROM silver
UNION ALL SELECT 'ambulance_dispatched', ts_dispatch, incident_id, town, lat, lon, incident_type, severity, NULL,
  is_raining, ambulance_id, station, NULL FROM silver
UNION ALL SELECT 'arrived_on_scene', ts_scene, incident_id, town, lat, lon, incident_type, severity, NULL,
  is_raining, ambulance_id, station, NULL FROM silver
UNION ALL SELECT 'departed_scene', ts_depart, incident_id, town, lat, lon, incident_type, severity, NULL,
  is_raining, ambulance_id, station, hospital FROM silver
UNION ALL SELECT 'arrived_hospital', ts_hospital, incident_id, town, lat, lon, incident_type, severity, NULL,
  is_raining, ambulance_id, station, hospital FROM silver"""

RESPONSE_SHIFTS_SQL = f"""{GOLD_CTES},
days AS (SELECT town, event_date AS day, count(*) AS n, sum(minutes_to_scene) AS m FROM silver WHERE town IS NOT NULL GROUP BY ALL),
whole AS (SELECT town, avg(minutes_to_scene) AS mean, stddev_pop(minutes_to_scene) AS sd, count(*) AS total, sum(minutes_to_scene) AS minutes
  FROM silver GROUP BY town),
running AS (SELECT town, lead(day) OVER w AS shift_day, sum(n) OVER w AS n, sum(m) OVER w AS m FROM days WINDOW w AS (PARTITION BY town ORDER BY day)),
best AS (SELECT DISTINCT ON (town) *, abs(m - n * mean) AS score FROM running JOIN whole USING (town) WHERE shift_day IS NOT NULL
  ORDER BY town, round(abs(m - n * mean), 6) DESC, shift_day)
SELECT town, shift_day, CAST(n AS BIGINT) AS incidents_before, CAST(total - n AS BIGINT) AS incidents_after, m / n AS mean_before,
  (minutes - m) / (total - n) AS mean_after, score / (sd * sqrt(total)) AS strength, score / (sd * sqrt(total)) > 1.36 AS is_shift
FROM best WHERE round(score, 6) > 0"""
