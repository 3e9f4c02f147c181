"""Call-text classification: sampling, model requests, calls with retries, reply parsing and scoring.

The model is remote and slow, so it is the one step that runs Python on the
executors: `classify_calls` sends each distinct request once from
`mapInPandas`, one client per partition. Everything around it (sampling,
request building, parsing replies, joining truth, scoring) is native Spark.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions.labels import normalize_severity, normalize_type, strip_space, with_reply_labels
from sirenflow.schema import INCIDENT_TYPES, SEVERITIES

# The classifier loop runs in Python workers: ship this module's code with the tasks, so executors
# need only pandas and PySpark installed, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MODEL = "triage-classifier"
MAX_ATTEMPTS = 5
MAX_WAIT_S = 30.0
REQUEST_TIMEOUT_S = 30.0


class RequestRejected(RuntimeError):
    """The model refused a request in a way that no further attempt can mend (a wrong key, say)."""


def seeded_sample(incidents: DataFrame, limit: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(limit, n) distinct incidents, repeatable for a seed, any incident eligible.

    Rows are ranked by the MD5 digest of "<seed>:<incident id>" and the first
    `limit` are kept: a top-k that holds `limit` rows per task, never the table.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("incident_id")))
    return (
        incidents.where(F.col("incident_id").isNotNull())
        .select("incident_id", "call_text", "incident_type", "severity", "town")
        .orderBy(key, "incident_id")
        .limit(limit)
    )


INSTRUCTIONS = (
    "You sort emergency calls for an ambulance service. Read the caller's words and answer with one JSON "
    "object with exactly two keys, incident_type and severity.\n"
    "incident_type is one of: " + ", ".join(INCIDENT_TYPES) + ".\n"
    "severity is one of: " + ", ".join(SEVERITIES) + ".\n"
    "Choosing severity: critical when life is at risk now (not breathing, unconscious, heavy bleeding, "
    "chest pain with collapse); serious when the patient needs hospital care soon; moderate when the patient "
    "is stable but hurt or ill; minor when the problem is small and the patient is comfortable.\n"
    "Examples:\n"
    'Call: "Bike hit by a bus, rider not moving" -> {"incident_type": "road_accident", "severity": "critical"}\n'
    'Call: "Mother fainted in the heat at the market, now awake" -> {"incident_type": "heat_stroke", '
    '"severity": "moderate"}\n'
    'Call: "Contractions every five minutes, first baby" -> {"incident_type": "maternity", "severity": "serious"}'
)


def classification_requests(
    incidents: DataFrame, model: str = DEFAULT_MODEL, instructions: str = INSTRUCTIONS
) -> DataFrame:
    """One chat request per incident: temperature 0, at most 60 reply tokens, a JSON-object reply.

    The user message quotes the call text verbatim; a null text gives a null request.
    """
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(instructions).alias("content")),
        F.struct(F.lit("user").alias("role"), F.concat(F.lit('Call: "'), F.col("call_text"), F.lit('"')).alias("content")),
    )
    body = F.struct(
        F.lit(model).alias("model"),
        F.lit(0.0).alias("temperature"),
        F.lit(60).alias("max_tokens"),
        F.struct(F.lit("json_object").alias("type")).alias("response_format"),
        messages.alias("messages"),
    )
    request = F.when(F.col("call_text").isNotNull(), F.to_json(body))
    return incidents.select("incident_id", request.alias("request"))


@dataclass
class Reply:
    """One answer of a model endpoint: HTTP status, reply text (200 only), Retry-After seconds."""

    status: int
    text: str | None = None
    retry_after: float | None = None


def is_retryable(status: int | None) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


def retry_wait(status: int | None, attempt: int, retry_after: float | None) -> float:
    """Seconds to wait after an attempt: what a 429 asks for, else 1, 2, 4, 8 and so on; never more than 30."""
    if status == 429 and retry_after is not None:
        return min(float(retry_after), MAX_WAIT_S)
    return min(float(2 ** (attempt - 1)), MAX_WAIT_S)


def call_with_retries(
    send: Callable[[], Reply],
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    now: Callable[[], float] = time.time,
    stop_on_rejection: bool = False,
) -> list[tuple[int, float, int | None, str | None]]:
    """Attempts of one request as (attempt, requested_at epoch seconds, status, text).

    Stops at the first 200, at a status that is not retried, or after `max_attempts`.
    A transport error or timeout counts as a retryable attempt with no status.
    With `stop_on_rejection`, a status that is not retried raises RequestRejected.
    """
    attempts = []
    for attempt in range(1, max_attempts + 1):
        started = now()
        try:
            reply = send()
        except (OSError, TimeoutError):
            reply = Reply(status=None)
        attempts.append((attempt, started, reply.status, reply.text if reply.status == 200 else None))
        if stop_on_rejection and reply.status != 200 and not is_retryable(reply.status):
            raise RequestRejected(f"the model answered with status {reply.status}")
        if reply.status == 200 or not is_retryable(reply.status) or attempt == max_attempts:
            break
        sleep(retry_wait(reply.status, attempt, reply.retry_after))
    return attempts


ATTEMPT_SCHEMA = (
    "_request bigint, model string, attempt int, requested_at timestamp, http_status int, reply_text string"
)


def classify_calls(
    requests: DataFrame,
    client_factory: Callable[[], object],
    model: str = DEFAULT_MODEL,
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    partitions: int | None = None,
    stop_on_rejection: bool = True,
    timeout: float = REQUEST_TIMEOUT_S,
) -> DataFrame:
    """Send `requests` (incident_id, request) to a model and log every attempt, in the columns of recorded replies.

    `client_factory()` builds one client per partition; `client.send(request,
    timeout)` returns a `Reply`, or raises TimeoutError after `timeout` seconds.
    `partitions` bounds how many clients call the endpoint at once. Store the
    log before using it: calls are side effects and Spark may recompute a lost
    partition. Null requests are not sent. A refused request (a wrong key, say)
    fails the job, unless `stop_on_rejection` is off.

    Each distinct request is sent once and its attempts (at most
    `max_attempts` rows) are joined back to every incident holding it.
    """
    todo = requests.where("request is not null").select("incident_id", "request", F.xxhash64("request").alias("_request"))
    distinct = todo.groupBy("_request", "request").count().select("_request", "request")
    if partitions:
        distinct = distinct.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for key, request in zip(pdf["_request"], pdf["request"]):
                for attempt, at, status, text in call_with_retries(
                    lambda: client.send(request, timeout), max_attempts, sleep, stop_on_rejection=stop_on_rejection
                ):
                    out.append((key, model, attempt, pd.Timestamp(int(at * 1_000_000), unit="us"), status, text))
            log = pd.DataFrame(out, columns=["_request", "model", "attempt", "requested_at", "http_status", "reply_text"])
            yield log.astype({"http_status": "Int32"})

    log = distinct.mapInPandas(run, ATTEMPT_SCHEMA).join(todo.select("incident_id", "_request"), "_request")
    return log.select(
        F.xxhash64("incident_id", "model", "attempt").alias("reply_id"),
        "incident_id", "model", "attempt", "requested_at", "http_status", "reply_text",
    )


def _with_predictions(replies: DataFrame) -> DataFrame:
    """Add pred_type and pred_severity; nulls unless status 200 with a usable object."""
    text = F.when(F.col("http_status") == 200, F.col("reply_text"))
    labelled = with_reply_labels(replies.withColumn("_text", text), "_text")
    return labelled.withColumns(
        {"pred_type": F.col("labels.incident_type"), "pred_severity": F.col("labels.severity")}
    ).drop("_text", "labels")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Canonical (pred_type, pred_severity) per reply; nulls unless status 200 with a usable object."""
    return _with_predictions(replies).select("reply_id", "pred_type", "pred_severity")


def final_replies(replies: DataFrame) -> DataFrame:
    """The last attempt of each (incident_id, model): highest attempt, then highest reply id; with its labels."""
    last = F.max(F.struct("attempt", "reply_id", "http_status", "reply_text"))
    return _with_predictions(
        replies.groupBy("incident_id", "model").agg(last.alias("r")).select("incident_id", "model", "r.*")
    )


def predictions(incidents: DataFrame, replies: DataFrame) -> DataFrame:
    """Truth next to prediction for each (incident, model) with a final reply and a clean incident."""
    preds = final_replies(replies).select("incident_id", "model", "pred_type", "pred_severity")
    truth = incidents.select("incident_id", "call_text", "incident_type", "severity", "town")
    return preds.join(truth, "incident_id").select(
        "incident_id", "model", "call_text", "incident_type", "severity", "town", "pred_type", "pred_severity"
    )


def reusable_replies(incidents: DataFrame, replies: DataFrame, requests: DataFrame) -> DataFrame:
    """(incident_id, reply_id, pred_type, pred_severity) of incidents whose text a model has already labelled as it is now.

    `requests` (reply_id, sent_text) says what each of `replies` answered. Of
    several usable replies the latest counts, then the greatest reply_id.
    """
    usable = _with_predictions(replies).where("pred_type is not null").join(requests.select("reply_id", "sent_text"), "reply_id")
    current = incidents.select("incident_id", F.col("call_text").alias("sent_text"))
    last = F.max(F.struct("requested_at", "reply_id", "pred_type", "pred_severity"))
    return usable.join(current, ["incident_id", "sent_text"]).groupBy("incident_id").agg(last.alias("r")).select(
        "incident_id", "r.reply_id", "r.pred_type", "r.pred_severity"
    )


def labelled_calls(incidents: DataFrame, log: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Every incident with the outcome of its request in an attempt log of `model`; 0 attempts where it had no text."""
    final = final_replies(log).drop("reply_id", "model").withColumnRenamed("attempt", "attempts")
    truth = incidents.select("incident_id", "call_text", "incident_type", "severity", "town")
    return truth.join(final, "incident_id", "left").withColumns(
        {"attempts": F.coalesce("attempts", F.lit(0)).cast("bigint"), "http_status": F.col("http_status").cast("bigint"),
         "model": F.lit(model)}
    )


def _hit(pred: str, truth: str) -> Column:
    return F.coalesce(F.col(pred) == F.col(truth), F.lit(False))


def classifier_accuracy(preds: DataFrame) -> DataFrame:
    """Per model: sample size, type and severity accuracy (null predictions are wrong), unusable replies."""
    return preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("sample_size"),
        (F.count_if(_hit("pred_type", "incident_type")) / F.count(F.lit(1))).alias("type_accuracy"),
        (F.count_if(_hit("pred_severity", "severity")) / F.count(F.lit(1))).alias("severity_accuracy"),
        F.count_if(F.col("pred_type").isNull()).alias("unparseable"),
    )


def per_class_accuracy(preds: DataFrame) -> DataFrame:
    """Per model and true type: recall and support."""
    return (
        preds.where(F.col("incident_type").isNotNull())
        .groupBy("model", "incident_type")
        .agg(
            (F.count_if(_hit("pred_type", "incident_type")) / F.count(F.lit(1))).alias("accuracy"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def top_confusions(preds: DataFrame, k: int = 5) -> DataFrame:
    """Per model, the k commonest wrong (truth, predicted) type pairs; null predictions ignored."""
    wrong = preds.where(F.col("pred_type").isNotNull() & ~F.col("pred_type").eqNullSafe(F.col("incident_type")))
    pairs = wrong.groupBy("model", F.col("incident_type").alias("truth"), F.col("pred_type").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("model").orderBy(F.desc("n"), F.asc_nulls_first("truth"), "predicted")
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("model", "rank", "truth", "predicted", "n")
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Counts of (truth, predicted) for incident type and severity per model, nulls as values."""
    stacked = preds.select(
        "model",
        F.inline(
            F.array(
                F.struct(F.lit("incident_type").alias("field"), F.col("incident_type").alias("truth"),
                         F.col("pred_type").alias("predicted")),
                F.struct(F.lit("severity").alias("field"), F.col("severity").alias("truth"),
                         F.col("pred_severity").alias("predicted")),
            )
        ),
    )
    return stacked.groupBy("model", "field", "truth", "predicted").agg(F.count(F.lit(1)).alias("n"))


def reply_retry_summary(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Outcome of each (incident, model) request under the retry rules, counted per model.

    ok: last attempt 200; rejected: last status not retried; exhausted: the
    attempt budget spent on retryable statuses; open: still retrying.
    """
    per_request = replies.groupBy("incident_id", "model").agg(
        F.max(F.struct("attempt", "reply_id", "http_status")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    status = F.col("last.http_status")
    retryable = (status == 429) | status.between(500, 599)
    outcome = (
        F.when(status == 200, "ok")
        .when(~retryable, "rejected")
        .when(F.col("attempts") >= max_attempts, "exhausted")
        .otherwise("open")
    )
    return per_request.groupBy("model", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("attempts").alias("attempts")
    )


def label_profile(events: DataFrame, column: str, canonical: Callable[[Column], Column]) -> DataFrame:
    """Each distinct stored label with how often it occurs and its canonical form."""
    return (
        events.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw", canonical(F.col("raw")).alias("canonical"), "rows")
    )


def type_label_profile(events: DataFrame) -> DataFrame:
    return label_profile(events, "incident_type", normalize_type)


def severity_label_profile(events: DataFrame) -> DataFrame:
    return label_profile(events, "severity", normalize_severity)


def audit_retry_waits(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """(reply_id, required_wait_s, waited_s, too_early) for each attempt that was retried after a retryable status.

    The wait follows `retry_wait`: what the server asked for after a 429, if it
    is a plain number, else 2 ** (attempt - 1) seconds; after a 429 at most
    MAX_WAIT_S. It counts from the time of the answer; unknown times give nulls.
    """
    attempts = Window.partitionBy("incident_id", "model").orderBy("attempt", "requested_at", "reply_id")
    retried = replies.withColumn("_next", F.lead("requested_at").over(attempts)).where(
        F.col("_next").isNotNull() & ((F.col("http_status") == 429) | F.col("http_status").between(500, 599))
    )
    asked = strip_space(F.col("retry_after"))
    plain = F.when(F.regexp_like(asked, F.lit(r"^[0-9]+(\.[0-9]+)?$")), asked.try_cast("double"))
    backoff = F.pow(F.lit(2.0), F.col("attempt") - 1)
    wait = F.when(F.col("http_status") == 429, F.least(F.coalesce(plain, backoff), F.lit(float(MAX_WAIT_S)))).otherwise(backoff)
    waited = (F.unix_micros("_next") - F.unix_micros("answered_at")) / 1_000_000
    return retried.join(requests.select("reply_id", "answered_at", "retry_after"), "reply_id", "left").select(
        "reply_id", wait.alias("required_wait_s"), waited.alias("waited_s"), (waited < wait).alias("too_early")
    )
