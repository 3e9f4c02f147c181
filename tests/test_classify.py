"""Retries, the classifier call loop, sampling and evaluation metrics."""

import pytest

from sirenflow.operators import classify
from sirenflow.operators.classify import Reply, RequestRejected, call_with_retries, retry_wait


class Clock:
    def __init__(self):
        self.t, self.waits = 0.0, []

    def now(self):
        return self.t

    def sleep(self, s):
        self.waits.append(s)
        self.t += s


def _run(replies):
    clock, it = Clock(), iter(replies)
    attempts = call_with_retries(lambda: next(it), sleep=clock.sleep, now=clock.now)
    return [a[2] for a in attempts], clock.waits


def test_retry_rules():
    assert _run([Reply(429, retry_after=3), Reply(200, "{}")]) == ([429, 200], [3.0])
    assert _run([Reply(429, retry_after=90), Reply(200, "{}")]) == ([429, 200], [30.0])
    assert _run([Reply(429), Reply(503), Reply(200, "{}")]) == ([429, 503, 200], [1.0, 2.0])
    assert _run([Reply(400)]) == ([400], [])
    statuses, waits = _run([Reply(500)] * 5)
    assert statuses == [500] * 5 and waits == [1.0, 2.0, 4.0, 8.0]
    assert retry_wait(500, 6, None) == 30.0
    with pytest.raises(RequestRejected):
        call_with_retries(lambda: Reply(401), stop_on_rejection=True)


class EchoModel:
    """A stand-in endpoint: rejects texts with 'bad', throttles once, then labels by keyword."""

    def __init__(self):
        self.seen = {}

    def send(self, request, timeout):
        n = self.seen.get(request, 0)
        self.seen[request] = n + 1
        if "bad" in request:
            return Reply(401)
        if n == 0:
            return Reply(429, retry_after=0)
        label = "cardiac" if "chest" in request else "fall"
        return Reply(200, '{"incident_type": "%s", "severity": "serious"}' % label)


def test_classify_calls_logs_attempts_once_per_distinct_request(spark):
    reqs = spark.createDataFrame(
        [("i1", "chest pain"), ("i2", "fell down"), ("i3", "chest pain"), ("i4", "bad key"), ("i5", None)],
        "incident_id string, request string",
    )
    log = classify.classify_calls(reqs, EchoModel, model="m", sleep=lambda s: None, partitions=2,
                                  stop_on_rejection=False).collect()
    by = {}
    for r in log:
        by.setdefault(r.incident_id, []).append((r.attempt, r.http_status))
    assert sorted(by) == ["i1", "i2", "i3", "i4"]
    assert sorted(by["i1"]) == [(1, 429), (2, 200)] and sorted(by["i3"]) == sorted(by["i1"])
    assert by["i4"] == [(1, 401)]


class LateModel:
    """A stand-in endpoint that times out for texts with 'slow', and else calls everything a fall."""

    def send(self, request, timeout):
        if "slow" in request:
            raise TimeoutError
        return Reply(200, '{"incident_type": "fall", "severity": "minor"}')


def test_from_texts_to_labels_and_scores(spark):
    calls = spark.createDataFrame(
        [("i1", "fell", "fall", "minor", "T"), ("i2", "slow", "fall", "minor", "T"), ("i3", None, "fall", "minor", "T"),
         ("i4", "fell", "cardiac", "minor", "T")],
        "incident_id string, call_text string, incident_type string, severity string, town string",
    )
    log = classify.classify_calls(classify.classification_requests(calls), LateModel, sleep=lambda s: None).cache()
    labelled = classify.labelled_calls(calls, log)
    got = {r.incident_id: (r.attempts, r.http_status, r.pred_type, r.pred_severity) for r in labelled.collect()}
    assert got == {"i1": (1, 200, "fall", "minor"), "i2": (5, None, None, None), "i3": (0, None, None, None),
                   "i4": (1, 200, "fall", "minor")}
    score = classify.classifier_accuracy(labelled).first()
    assert (score.sample_size, score.type_accuracy, score.severity_accuracy, score.unparseable) == (4, 0.25, 0.5, 2)


def _preds(spark, rows):
    return spark.createDataFrame(rows, "incident_id string, model string, call_text string, incident_type string, "
                                       "severity string, town string, pred_type string, pred_severity string")


def test_null_prediction_counts_as_wrong(spark):
    preds = _preds(spark, [("a", "m", "t", "fall", "minor", "T", "fall", "minor"),
                           ("b", "m", "t", "cardiac", "critical", "T", None, None)])
    acc = classify.classifier_accuracy(preds).first()
    assert (acc.sample_size, acc.type_accuracy, acc.severity_accuracy, acc.unparseable) == (2, 0.5, 0.5, 1)
    assert classify.top_confusions(preds).count() == 0
    assert {(r.incident_type, r.accuracy, r.n) for r in classify.per_class_accuracy(preds).collect()} == {
        ("fall", 1.0, 1), ("cardiac", 0.0, 1)}


def test_published_severity_table_gives_32_percent(spark):
    table = {"critical": {"critical": 4, "serious": 12}, "serious": {"critical": 5, "serious": 28},
             "moderate": {"critical": 4, "serious": 30}, "minor": {"critical": 0, "serious": 17}}
    rows, n = [], 0
    for truth, cells in table.items():
        for pred, count in cells.items():
            for _ in range(count):
                n += 1
                rows.append((f"i{n}", "m", "t", "fall", truth, "T", "fall", pred))
    acc = classify.classifier_accuracy(_preds(spark, rows)).first()
    assert acc.sample_size == 100 and acc.severity_accuracy == pytest.approx(0.32)
    matrix = classify.confusion_matrix(_preds(spark, rows))
    assert matrix.where("field = 'severity'").groupBy().sum("n").first()[0] == 100


def test_top_confusions_rank_ties_by_label(spark):
    rows = [(f"i{i}", "m", "t", truth, "minor", "T", pred, "minor") for i, (truth, pred) in enumerate(
        [("fall", "cardiac")] * 3 + [("cardiac", "fall")] * 3 + [(None, "fall")] + [("violence", "other")] * 2
        + [("fall", "other"), ("other", "fall"), ("maternity", "fall")])]
    top = [(r.rank, r.truth, r.predicted, r.n) for r in classify.top_confusions(_preds(spark, rows)).orderBy("rank").collect()]
    assert top == [(1, "cardiac", "fall", 3), (2, "fall", "cardiac", 3), (3, "violence", "other", 2),
                   (4, None, "fall", 1), (5, "fall", "other", 1)]


def test_seeded_sample_is_repeatable_and_exact(spark, lake_small):
    from sirenflow.plans.gold import lake_silver

    silver = lake_silver(spark, lake_small)
    a = [r.incident_id for r in classify.seeded_sample(silver, 20, 42).collect()]
    b = [r.incident_id for r in classify.seeded_sample(silver, 20, 42).collect()]
    c = [r.incident_id for r in classify.seeded_sample(silver, 20, 7).collect()]
    assert a == b and len(set(a)) == 20 and a != c
    assert classify.seeded_sample(silver, 10**6, 42).count() == silver.count()


def test_requests_name_every_label_and_quote_the_text(spark):
    import json

    from sirenflow.schema import INCIDENT_TYPES, SEVERITIES

    df = spark.createDataFrame([("i1", 'He said "help" twice'), ("i2", None)], "incident_id string, call_text string")
    out = {r.incident_id: r.request for r in classify.classification_requests(df).collect()}
    assert out["i2"] is None
    body = json.loads(out["i1"])
    system, user = body["messages"][0]["content"], body["messages"][1]["content"]
    assert all(t in system for t in INCIDENT_TYPES) and all(s in system for s in SEVERITIES)
    assert 'He said "help" twice' in user and body["temperature"] == 0 and body["max_tokens"] == 60
