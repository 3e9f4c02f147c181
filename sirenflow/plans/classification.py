"""Classification jobs: sampling and requests for the model, reply parsing, evaluation and retry outcomes.

Reference SQL (DuckDB dialect) beside each job states what it returns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import classify
from sirenflow.operators.classify import DEFAULT_MODEL, INSTRUCTIONS
from sirenflow.plans.gold import GOLD_CTES, lake_silver
from sirenflow.sources import tables
from sirenflow.sources.sinks import store_table, write_csv
from sirenflow.session import checkpoint_dir, lake_dir, run_dir

log = logging.getLogger("sirenflow")


def seeded_sample(spark: SparkSession, lake: str, limit: int = 100, seed: int = 42) -> DataFrame:
    return classify.seeded_sample(lake_silver(spark, lake), limit, seed)


def classification_requests(spark: SparkSession, lake: str) -> DataFrame:
    return classify.classification_requests(lake_silver(spark, lake))


def parse_replies(spark: SparkSession, lake: str) -> DataFrame:
    return classify.parse_replies(tables.model_replies(spark, lake))


def normalize_type(spark: SparkSession, lake: str) -> DataFrame:
    return classify.type_label_profile(tables.event_log(spark, lake))


def normalize_severity(spark: SparkSession, lake: str) -> DataFrame:
    return classify.severity_label_profile(tables.event_log(spark, lake))


def audit_retry_waits(spark: SparkSession, lake: str) -> DataFrame:
    """Classifier requests that were retried, the wait that was due, and the one that was kept."""
    return classify.audit_retry_waits(tables.model_replies(spark, lake), tables.read_table(spark, lake, "reply_requests"))


def reply_retry_summary(spark: SparkSession, lake: str) -> DataFrame:
    return classify.reply_retry_summary(tables.model_replies(spark, lake))


def lake_predictions(spark: SparkSession, lake: str) -> DataFrame:
    """Final classifier replies of the lake joined to the true labels of its clean incidents."""
    return classify.predictions(lake_silver(spark, lake), tables.model_replies(spark, lake))


def evaluate(preds: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Store predictions once, write them as CSV, and build the three reports from the stored rows."""
    stored = store_table(preds, f"{out_dir}/predictions")
    write_csv(stored, f"{out_dir}/predictions_csv")
    reports = {
        "classifier_accuracy": classify.classifier_accuracy(stored),
        "per_class_accuracy": classify.per_class_accuracy(stored),
        "top_confusions": classify.top_confusions(stored),
    }
    for name, report in reports.items():
        for row in report.collect():
            log.info("%s: %s", name, row.asDict())
    return {"predictions": stored, **reports}


def classify_and_evaluate(spark: SparkSession, lake: str) -> DataFrame:
    """Final replies joined to truth: stored, written as CSV and scored; returns the predictions."""
    return evaluate(lake_predictions(spark, lake), run_dir(spark, "evaluation"))["predictions"]


def label_all_calls(spark: SparkSession, lake: str, client_factory: Callable[[], object], **options) -> DataFrame:
    """From the text of every clean incident to a model's labels, scored against the true ones.

    `client_factory` and `options` are those of `classify.classify_calls`. All
    attempts are stored before they are used, so that no request is sent again.
    """
    out = run_dir(spark, "labelled_calls")
    silver = lake_silver(spark, lake)
    log = store_table(classify.classify_calls(classify.classification_requests(silver), client_factory, **options), f"{out}/attempts")
    labelled = classify.labelled_calls(silver, log, options.get("model", DEFAULT_MODEL))
    return evaluate(labelled, out)["predictions"].select(
        "incident_id", "incident_type", "severity", "attempts", "http_status", "reply_text", "pred_type", "pred_severity"
    )


_ANSWERS = "reply_id long, incident_id string, model string, attempt int, requested_at timestamp, http_status int, reply_text string, sent_text string"


def label_new_calls(spark: SparkSession, lake: str, client_factory: Callable[[], object], **options) -> DataFrame:
    """Labels of all clean incidents: those of recorded replies where the text is unchanged; a model is asked for the rest.

    Its replies are added, with the texts sent, to `model_answers` under the lake
    root, and later runs reuse them. reply_id is that of a recorded reply in
    `lake`, else null. `client_factory` and `options` are those of
    `classify.classify_calls`.
    """
    checkpoint_dir(spark)
    answers = f"{lake_dir(spark)}/model_answers"
    calls = lake_silver(spark, lake).select("incident_id", "call_text").checkpoint()
    recorded = classify.reusable_replies(calls, tables.model_replies(spark, lake), tables.read_table(spark, lake, "reply_requests")).checkpoint()
    rest = calls.join(recorded, "incident_id", "left_anti")

    def answered() -> DataFrame:
        stored = spark.read.schema(_ANSWERS).parquet(answers)
        return classify.reusable_replies(rest, stored, stored)

    # The folder exists from the first run on.
    spark.createDataFrame([], _ANSWERS).write.mode("append").parquet(answers)
    new = rest.join(answered(), "incident_id", "left_anti")
    attempts = classify.classify_calls(classify.classification_requests(new), client_factory, **options)
    attempts.join(new.withColumnRenamed("call_text", "sent_text"), "incident_id").select(
        *[c.split()[0] for c in _ANSWERS.split(", ")]
    ).write.mode("append").parquet(answers)
    known = recorded.union(answered().withColumn("reply_id", F.lit(None).cast("long")))
    return calls.select("incident_id").join(known, "incident_id", "left")


def classifier_accuracy(spark: SparkSession, lake: str) -> DataFrame:
    return classify.classifier_accuracy(lake_predictions(spark, lake))


def per_class_accuracy(spark: SparkSession, lake: str) -> DataFrame:
    return classify.per_class_accuracy(lake_predictions(spark, lake))


def top_confusions(spark: SparkSession, lake: str) -> DataFrame:
    return classify.top_confusions(lake_predictions(spark, lake))


def confusion_matrix(spark: SparkSession, lake: str) -> DataFrame:
    return classify.confusion_matrix(lake_predictions(spark, lake))


# Canonical label of a raw type / severity text, as a DuckDB expression over `raw_label`.
TYPE_LABEL_SQL = """CASE
  WHEN translate(lower(regexp_replace(raw_label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), ' -', '__') IN
    ('road_accident', 'cardiac', 'heat_stroke', 'violence', 'fall', 'respiratory', 'maternity', 'other')
  THEN translate(lower(regexp_replace(raw_label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), ' -', '__')
  ELSE map_extract(MAP {'accident': 'road_accident', 'traffic_accident': 'road_accident', 'rta': 'road_accident',
    'heart': 'cardiac', 'heart_attack': 'cardiac', 'heatstroke': 'heat_stroke', 'heat': 'heat_stroke',
    'assault': 'violence', 'fight': 'violence', 'breathing': 'respiratory', 'asthma': 'respiratory',
    'pregnancy': 'maternity', 'labour': 'maternity', 'labor': 'maternity', 'delivery': 'maternity',
    'unknown': 'other'}, translate(lower(regexp_replace(raw_label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), ' -', '__'))[1]
END"""

SEVERITY_LABEL_SQL = """CASE
  WHEN lower(regexp_replace(raw_label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) IN ('critical', 'serious', 'moderate', 'minor')
  THEN lower(regexp_replace(raw_label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))
  ELSE map_extract(MAP {'severe': 'critical', 'urgent': 'serious', 'medium': 'moderate', 'mild': 'minor',
    'low': 'minor'}, lower(regexp_replace(raw_label, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')))[1]
END"""

NORMALIZE_TYPE_SQL = f"""
SELECT raw_label AS raw, {TYPE_LABEL_SQL} AS canonical, rows
FROM (SELECT incident_type AS raw_label, count(*) AS rows FROM event_log WHERE incident_type IS NOT NULL GROUP BY 1)"""

NORMALIZE_SEVERITY_SQL = f"""
SELECT raw_label AS raw, {SEVERITY_LABEL_SQL} AS canonical, rows
FROM (SELECT severity AS raw_label, count(*) AS rows FROM event_log WHERE severity IS NOT NULL GROUP BY 1)"""

REPLY_RETRY_SUMMARY_SQL = """
WITH r AS (
  SELECT incident_id, model, count(*) AS attempts, arg_max(http_status, (attempt, reply_id)) AS last_status
  FROM model_replies GROUP BY incident_id, model
)
SELECT model,
  CASE WHEN last_status = 200 THEN 'ok'
    WHEN NOT (last_status = 429 OR last_status BETWEEN 500 AND 599) THEN 'rejected'
    WHEN attempts >= 5 THEN 'exhausted' ELSE 'open' END AS outcome,
  count(*) AS requests, sum(attempts) AS attempts
FROM r GROUP BY ALL"""

# Canonical labels of each reply: status 200, unfenced text that is one JSON object, string labels.
REPLY_LABELS_CTE = r"""
unfenced AS (
  SELECT reply_id, incident_id, model, attempt,
    CASE WHEN http_status = 200 THEN
      regexp_replace(regexp_replace(regexp_replace(reply_text, '^\s+|\s+$', '', 'g'), '^```json|^```', ''), '```$', '')
    END AS body
  FROM model_replies
),
objects AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '\}\s*$')
    THEN CAST(body AS JSON) END AS j
  FROM unfenced
),
raw_labels AS (
  SELECT reply_id, incident_id, model, attempt,
    CASE WHEN json_type(j, '$.incident_type') = 'VARCHAR' THEN j->>'$.incident_type' END AS t,
    CASE WHEN json_type(j, '$.severity') = 'VARCHAR' THEN j->>'$.severity' END AS s
  FROM objects
),
reply_labels AS (
  SELECT reply_id, incident_id, model, attempt, TYPE_OF_T AS pred_type, SEVERITY_OF_S AS pred_severity FROM raw_labels
)"""
REPLY_LABELS_CTE = REPLY_LABELS_CTE.replace("TYPE_OF_T", TYPE_LABEL_SQL.replace("raw_label", "t")).replace(
    "SEVERITY_OF_S", SEVERITY_LABEL_SQL.replace("raw_label", "s")
)

PARSE_REPLIES_SQL = f"WITH {REPLY_LABELS_CTE} SELECT reply_id, pred_type, pred_severity FROM reply_labels"

PREDICTIONS_CTE = f"""{REPLY_LABELS_CTE},
final AS (
  SELECT incident_id, model, arg_max(reply_id, (attempt, reply_id)) AS reply_id FROM model_replies
  GROUP BY incident_id, model
),
predictions AS (
  SELECT f.incident_id, f.model, s.call_text, s.incident_type, s.severity, s.town, l.pred_type, l.pred_severity
  FROM final f JOIN reply_labels l ON l.reply_id = f.reply_id JOIN silver s ON s.incident_id = f.incident_id
)"""

CLASSIFY_AND_EVALUATE_SQL = f"{GOLD_CTES}, {PREDICTIONS_CTE} SELECT * FROM predictions"

CLASSIFIER_ACCURACY_SQL = f"""{GOLD_CTES}, {PREDICTIONS_CTE}
SELECT model, count(*) AS sample_size,
  count(*) FILTER (WHERE pred_type = incident_type) / count(*) AS type_accuracy,
  count(*) FILTER (WHERE pred_severity = severity) / count(*) AS severity_accuracy,
  count(*) FILTER (WHERE pred_type IS NULL) AS unparseable
FROM predictions GROUP BY model"""

PER_CLASS_ACCURACY_SQL = f"""{GOLD_CTES}, {PREDICTIONS_CTE}
SELECT model, incident_type, count(*) FILTER (WHERE pred_type = incident_type) / count(*) AS accuracy,
  count(*) AS n
FROM predictions WHERE incident_type IS NOT NULL GROUP BY model, incident_type"""

TOP_CONFUSIONS_SQL = f"""{GOLD_CTES}, {PREDICTIONS_CTE},
pairs AS (
  SELECT model, incident_type AS truth, pred_type AS predicted, count(*) AS n FROM predictions
  WHERE pred_type IS NOT NULL AND pred_type IS DISTINCT FROM incident_type GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY n DESC, truth NULLS FIRST, predicted) AS rank FROM pairs
)
SELECT model, rank, truth, predicted, n FROM ranked WHERE rank <= 5"""

CONFUSION_MATRIX_SQL = f"""{GOLD_CTES}, {PREDICTIONS_CTE}
SELECT model, 'incident_type' AS field, incident_type AS truth, pred_type AS predicted, count(*) AS n
FROM predictions GROUP BY ALL
UNION ALL
SELECT model, 'severity', severity, pred_severity, count(*) FROM predictions GROUP BY ALL"""

SEEDED_SAMPLE_SQL = f"""{GOLD_CTES}
SELECT incident_id, call_text, incident_type, severity, town FROM silver WHERE incident_id IS NOT NULL
ORDER BY md5('42:' || incident_id), incident_id LIMIT 100"""

_INSTRUCTIONS_SQL = INSTRUCTIONS.replace("'", "''")

CLASSIFICATION_REQUESTS_SQL = f"""{GOLD_CTES}
SELECT incident_id, CASE WHEN call_text IS NOT NULL THEN CAST(to_json(struct_pack(
    model := '{DEFAULT_MODEL}', temperature := 0.0::DOUBLE, max_tokens := 60::INTEGER,
    response_format := struct_pack(type := 'json_object'),
    messages := [struct_pack(role := 'system', content := '{_INSTRUCTIONS_SQL}'),
                 struct_pack(role := 'user', content := 'Call: "' || call_text || '"')])) AS VARCHAR) END AS request
FROM silver"""

AUDIT_RETRY_WAITS_SQL = r"""
WITH tries AS (
  SELECT *, lead(requested_at) OVER (PARTITION BY incident_id, model ORDER BY attempt, requested_at, reply_id) AS next_at FROM model_replies
),
due AS (
  SELECT t.reply_id, http_status = 429 AS limited, 2.0 ** (attempt - 1) AS backoff, next_at, answered_at, trim(retry_after, E' \t\n\r') AS asked
  FROM tries t LEFT JOIN reply_requests r USING (reply_id) WHERE next_at IS NOT NULL AND (http_status = 429 OR http_status BETWEEN 500 AND 599)
),
waits AS (
  SELECT reply_id, (CASE WHEN NOT limited THEN backoff WHEN regexp_full_match(asked, '[0-9]+(\.[0-9]+)?') THEN least(30, asked::DOUBLE)
    ELSE least(30, backoff) END)::DOUBLE AS required_wait_s, (epoch_us(next_at) - epoch_us(answered_at)) / 1000000.0 AS waited_s
  FROM due
)
SELECT *, waited_s < required_wait_s AS too_early FROM waits"""
