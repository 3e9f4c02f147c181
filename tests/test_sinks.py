"""File sinks read back to the rows that were written."""

from conftest import assert_same_rows
from sirenflow.operators import dashboard
from sirenflow.plans.classification import evaluate, lake_predictions
from sirenflow.plans.gold import lake_fact
from sirenflow.session import run_dir
from sirenflow.sources.sinks import write_json_records


def test_predictions_csv_has_header_and_rows(spark, lake_mid):
    out = run_dir(spark, "evaluation")
    stored = evaluate(lake_predictions(spark, lake_mid), out)["predictions"]
    back = (
        spark.read.option("header", True).option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .schema(stored.schema).csv(f"{out}/predictions_csv")
    )
    assert back.columns == stored.columns
    assert_same_rows(back.collect(), stored.collect())
    header = spark.read.text(f"{out}/predictions_csv").where("value LIKE '\"incident_id\",%'").count()
    assert header >= 1


def test_dashboard_records_round_trip(spark, lake_small):
    extract = dashboard.dashboard_extract(lake_fact(spark, lake_small))
    path = run_dir(spark, "extract")
    write_json_records(extract, path)
    back = spark.read.schema(extract.schema).json(path)
    assert_same_rows(back.collect(), extract.collect())
    assert back.where("rain IS NULL").count() == 0
