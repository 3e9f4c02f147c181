"""The daily gold refresh: check the silver lake, build the fact table and marts, test, then alert.

Order matters: an empty silver table fails the run; any failing data test
stops it before alerting. Only a clean run returns the spike alerts and sends
the digest.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import incidents, marts
from sirenflow.plans.checks import CHECK_ACCEPTED_VALUES_SQL, CHECK_NOT_NULL_SQL, CHECK_UNIQUE_SQL, model_checks
from sirenflow.plans.gold import SPIKE_ALERTS_SQL, write_silver
from sirenflow.sources import tables
from sirenflow.sources.sinks import publish_view, store_table
from sirenflow.session import run_dir

log = logging.getLogger("sirenflow")


class EmptyLakeError(RuntimeError):
    """The silver table holds no rows."""


@dataclass
class DailyReport:
    """What one daily run did: where it stored the gold tables and which tests failed."""

    gold_root: str
    health: dict
    failures: dict[str, int] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return not self.failures


def refresh_gold(silver: DataFrame, gold_root: str) -> DailyReport:
    """Health check, fact and marts stored as tables, staging view, and the data tests."""
    health = marts.lake_health(silver).first().asDict()
    if health["status"] == "error":
        raise EmptyLakeError("silver table is empty")
    publish_view(silver, "stg_incidents")
    fact = store_table(incidents.fact_incidents(silver), f"{gold_root}/fct_incidents")
    publish_view(fact, "fct_incidents")
    built = {
        "response_by_town": marts.response_by_town(fact),
        "golden_hour": marts.golden_hour(fact),
        "station_hourly": marts.station_hourly(fact),
        "town_stats": marts.town_stats(fact),
    }
    built["coverage_gaps"] = marts.coverage_gaps(built["town_stats"])
    stored = {name: store_table(df, f"{gold_root}/{name}") for name, df in built.items()}
    for name, df in stored.items():
        publish_view(df, name)
    checks = model_checks(silver, fact, stored["response_by_town"])
    failures = {}
    violations = checks["check_not_null"].where(F.col("null_rows") > 0).agg(F.sum("null_rows")).first()[0]
    if violations:
        failures["check_not_null"] = int(violations)
    for name in ("check_unique", "check_accepted_values"):
        n = checks[name].count()
        if n:
            failures[name] = n
    report = DailyReport(gold_root, health, failures, {"fact_incidents": fact, **stored})
    for name, n in failures.items():
        log.error("data test %s failed: %d violations", name, n)
    return report


def daily_alerts(report: DailyReport, deliver: Callable[[str], None] | None = None) -> DataFrame:
    """Spike alerts of a clean run (digest delivered when there are any); zero rows after a failed test."""
    alerts = marts.spike_alerts(report.tables["town_stats"])
    if not report.passed:
        return alerts.where(F.lit(False))
    send = deliver or (lambda text: log.warning("%s", text))
    for row in marts.alert_digest(alerts).select("message").collect():
        send(row["message"])
    return alerts


def daily_run(spark: SparkSession, lake: str, deliver: Callable[[str], None] | None = None) -> DataFrame:
    """Rebuild silver from the lake's bronze, refresh gold, test, and alert only if everything passed."""
    silver, _ = write_silver(tables.event_log(spark, lake), run_dir(spark, "silver"))
    report = refresh_gold(silver, run_dir(spark, "gold"))
    return daily_alerts(report, deliver)



# Spike alerts, returned only when every data test passes.
DAILY_RUN_SQL = f"""
SELECT * FROM ({SPIKE_ALERTS_SQL})
WHERE (SELECT count(*) FROM ({CHECK_UNIQUE_SQL})) = 0
  AND (SELECT coalesce(sum(null_rows), 0) FROM ({CHECK_NOT_NULL_SQL})) = 0
  AND (SELECT count(*) FROM ({CHECK_ACCEPTED_VALUES_SQL})) = 0"""
