"""Payload validation rules on hand-made messages."""

from sirenflow.operators.quality import validate_events

# Messages made up for this test; they imitate the event topic's payloads.
GOOD = '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00.123456", "incident_id": "INC-20260301-0001", "lat": 24.9, "lon": 67, "is_raining": false, "severity": null}'
CASES = [
    (1, GOOD, True),
    (2, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00", "mood": "calm"}', False),
    (3, '{"event_type": "ping", "event_ts": "2026-03-01T10:00:00"}', False),
    (4, '{"event_type": "call_received"}', False),
    (5, '{"event_type": "call_received", "event_ts": "01/03/2026 10:00"}', False),
    (6, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00", "incident_type": "Cardiac"}', False),
    (7, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00", "severity": " minor"}', False),
    (8, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00", "lat": "24.9"}', False),
    (9, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00", "is_raining": "no"}', False),
    (10, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00", "town": 5}', False),
    (11, "[1, 2]", False),
    (12, "", False),
    (13, '{"event_type": "call_received", "event_ts": "2026-03-01T10:00:00"} trailing', False),
    (14, "event_type=call_received;incident_id=", False),
    (15, '{"event_type": "arrived_hospital", "event_ts": "2026-03-01T10:00:00Z", "hospital": "H", "incident_type": "fall"}', True),
    (16, None, False),
]


def test_validation_rules(spark):
    df = spark.createDataFrame([(0, i, v) for i, v, _ in CASES], "partition int, offset long, value string")
    got = {r.offset: (r.valid, r.reason) for r in validate_events(df).collect()}
    for offset, _, valid in CASES:
        assert got[offset][0] is valid, (offset, got[offset])
        assert (got[offset][1] is None) is valid
