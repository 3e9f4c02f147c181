"""Text-model jobs: learn incident type and severity from call text on earlier calls, predict later calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.operators.text_model import train_and_predict
from sirenflow.plans.gold import lake_silver
from sirenflow.schema import INCIDENT_TYPES, SEVERITIES

TRAIN_BEFORE = "2026-10-01"


def call_type_model(spark: SparkSession, lake: str, cutoff: str = TRAIN_BEFORE) -> DataFrame:
    """Predicted incident type for each test call (accuracy is logged)."""
    run = train_and_predict(lake_silver(spark, lake), "incident_type", INCIDENT_TYPES, "pred_type", cutoff)
    return run.predictions


def call_severity_model(spark: SparkSession, lake: str, cutoff: str = TRAIN_BEFORE) -> DataFrame:
    """Predicted severity for each test call (accuracy and the majority baseline are logged)."""
    run = train_and_predict(lake_silver(spark, lake), "severity", SEVERITIES, "pred_severity", cutoff)
    return run.predictions
