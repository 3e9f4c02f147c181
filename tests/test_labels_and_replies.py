"""Label cleaning and reply parsing, against hand cases and a plain-Python reading of the recorded replies."""

import json

import pytest
from pyspark.sql import functions as F

from sirenflow.functions.labels import SEVERITY_SYNONYMS, TYPE_SYNONYMS, normalize_severity, normalize_type
from sirenflow.operators.classify import parse_replies
from sirenflow.schema import INCIDENT_TYPES, SEVERITIES
from sirenflow.sources import tables


def _map(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def _spellings(label):
    """A label in other cases and with white space around it."""
    return [label, label.upper(), label.title(), f"  {label}", f"{label}\n", f"\t{label.swapcase()} "]


def test_types_are_found_whatever_their_case_space_and_separators(spark):
    known = {t: t for t in INCIDENT_TYPES} | TYPE_SYNONYMS
    cases = [(v, t) for label, t in known.items() for s in "_ -" for v in _spellings(label.replace("_", s))]
    assert _map(spark, normalize_type, [v for v, _ in cases]) == [t for _, t in cases]
    # A letter more or less, or a separator too many, is another label.
    others = [label + "s" for label in known] + [label[1:] for label in known] + [t.replace("_", "__") for t in INCIDENT_TYPES if "_" in t]
    assert set(_map(spark, normalize_type, [o for o in others if o not in known] + ["   ", None])) == {None}


def test_severities_keep_their_separators(spark):
    known = {s: s for s in SEVERITIES} | SEVERITY_SYNONYMS
    cases = [(v, s) for label, s in known.items() for v in _spellings(label)]
    assert _map(spark, normalize_severity, [v for v, _ in cases]) == [s for _, s in cases]
    assert set(_map(spark, normalize_severity, [f"{label[:2]}{s}{label[2:]}" for label in known for s in "_ -"] + [" ", None])) == {None}


def test_canonical_and_synonyms_map_to_vocabulary(spark):
    types = list(INCIDENT_TYPES) + list(TYPE_SYNONYMS)
    assert set(_map(spark, normalize_type, types)) == set(INCIDENT_TYPES)
    sevs = list(SEVERITIES) + list(SEVERITY_SYNONYMS)
    assert set(_map(spark, normalize_severity, sevs)) == set(SEVERITIES)


def _python_labels(status, text):
    """Plain-Python reading of one reply, used as the brute-force reference."""
    if status != 200 or text is None:
        return None, None
    body = text.strip()
    body = body[7:] if body.startswith("```json") else body[3:] if body.startswith("```") else body
    body = body[:-3] if body.endswith("```") else body

    def reject(_):
        raise ValueError

    try:
        value = json.loads(body, parse_constant=reject)
    except ValueError:
        return None, None
    if not isinstance(value, dict):
        return None, None
    t, s = (v.strip().lower() if isinstance(v, str) else None
            for v in (value.get("incident_type"), value.get("severity")))
    t = t.replace(" ", "_").replace("-", "_") if t is not None else None
    t = t if t in INCIDENT_TYPES else TYPE_SYNONYMS.get(t)
    s = s if s in SEVERITIES else SEVERITY_SYNONYMS.get(s)
    return t, s


# Replies written for this test; they imitate what a chat model sends back.
HAND_REPLIES = [
    (1, 200, '{"severity": "moderate", "incident_type": "maternity"}', ("maternity", "moderate")),
    (2, 200, '```json\n {"incident_type": "respiratory", "severity": "serious"}\n```', ("respiratory", "serious")),
    (20, 200, '{"incident_type": "fall", "severity": "minor", "incident_type": "violence"}', ("violence", "minor")),
    (3, 200, "The caller has chest pain.", (None, None)),
    (4, 200, "", (None, None)),
    (5, 200, "[1]", (None, None)),
    (6, 200, "{'incident_type': 'cardiac', 'severity': 'critical'}", (None, None)),
    (7, 200, '{"incident_type": "fall", "severity": "minor"} Hope this helps!', (None, None)),
    (8, 200, '{"severity": "Severe", "incident_type": "Heart Attack", "confidence": 0.9}', ("cardiac", "critical")),
    (9, 200, '{"incident_type": 3, "severity": null}', (None, None)),
    (10, 429, None, (None, None)),
    (11, 500, '{"incident_type": "fall", "severity": "minor"}', (None, None)),
    (12, 200, '  ```\n{"incident_type": "heat", "severity": "urgent"}```  ', ("heat_stroke", "serious")),
]


def test_hand_replies(spark):
    df = spark.createDataFrame([(i, s, t) for i, s, t, _ in HAND_REPLIES], "reply_id long, http_status int, reply_text string")
    got = {r.reply_id: (r.pred_type, r.pred_severity) for r in parse_replies(df).collect()}
    assert got == {i: want for i, _, _, want in HAND_REPLIES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_replies_match_plain_python(spark, folder):
    from conftest import DATA_ROOT

    replies = tables.model_replies(spark, f"{DATA_ROOT}/{folder}")
    rows = replies.select("reply_id", "http_status", "reply_text").collect()
    want = {r.reply_id: _python_labels(r.http_status, r.reply_text) for r in rows}
    got = {r.reply_id: (r.pred_type, r.pred_severity) for r in parse_replies(replies).collect()}
    assert got == want
