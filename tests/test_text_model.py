"""Text models: trained on earlier calls only, accurate on later ones, repeatable."""

from sirenflow.operators.text_model import train_and_predict
from sirenflow.plans.gold import lake_silver
from sirenflow.schema import INCIDENT_TYPES, SEVERITIES


def test_type_model_is_accurate_and_repeatable(spark, lake_mid):
    silver = lake_silver(spark, lake_mid)
    run = train_and_predict(silver, "incident_type", INCIDENT_TYPES, "pred_type")
    assert run.accuracy >= 0.90
    again = train_and_predict(silver, "incident_type", INCIDENT_TYPES, "pred_type")
    assert sorted(run.predictions.collect()) == sorted(again.predictions.collect())
    test_ids = {r.incident_id for r in silver.where("ts_call >= '2026-10-01'").collect()}
    assert {r.incident_id for r in run.predictions.collect()} <= test_ids


def test_severity_model_beats_or_matches_majority(spark, lake_mid):
    run = train_and_predict(lake_silver(spark, lake_mid), "severity", SEVERITIES, "pred_severity")
    assert run.accuracy >= run.baseline_accuracy
    assert {r.pred_severity for r in run.predictions.collect()} <= set(SEVERITIES)
