import json

from sirenflow.streaming.fleet_board import read_fleet_board, start_fleet_board
from sirenflow.streaming.ingest import BronzeLocation, recorded_topic_stream


def test_board_stays_whole_when_new_folders_begin(spark, tmp_path):
    # Made-up messages: unit A reports once, B in every micro-batch.
    location, topic = BronzeLocation(str(tmp_path / "board")), str(tmp_path / "topic")
    for n in range(5):
        units = ["A", "B"] if n == 0 else ["B"]
        rows = [
            ("t", 0, 2 * n + i, None, json.dumps({"event_type": "ambulance_dispatched", "ambulance_id": u, "incident_id": f"{u}{n}", "event_ts": f"2026-01-01T0{n}:00:00"}))
            for i, u in enumerate(units)
        ]
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
        df.selectExpr("topic", "partition", "offset", "timestamp'2026-01-01' as timestamp", "key", "value").write.mode("append").parquet(topic)
        start_fleet_board(recorded_topic_stream(spark, topic), location, available_now=True, batches=2).awaitTermination()
        board = {r["ambulance_id"]: r["incident_id"] for r in read_fleet_board(spark, location).collect()}
        assert board == {"A": "A0", "B": f"B{n}"}
    assert len(list((tmp_path / "board").rglob("part=*"))) == 3
