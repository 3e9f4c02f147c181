"""Bronze ingestion: the stream equals a batch parse, restarts lose and repeat nothing, pairs are guarded."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from sirenflow.session import run_dir
from sirenflow.sources import tables
from sirenflow.sources.events import parse_events
from sirenflow.streaming.ingest import (
    BronzeLocation,
    ingest_once,
    read_bronze,
    recorded_topic_stream,
    start_bronze_ingest,
)


def _land(spark, lake, slices):
    landing = run_dir(spark, "landing")
    tables.feed_messages(spark, lake).repartitionByRange(slices, "partition", "offset").write.parquet(landing)
    return landing


def test_ingest_once_equals_batch_parse_and_is_idempotent(spark, lake_small):
    feed = tables.feed_messages(spark, lake_small)
    location = BronzeLocation(run_dir(spark, "bronze"))
    ingest_once(recorded_topic_stream(spark, tables.table_path(lake_small, "feed_messages")), location)
    landed = read_bronze(spark, location)
    assert_same_rows(landed.collect(), parse_events(feed).collect())
    ingest_once(recorded_topic_stream(spark, tables.table_path(lake_small, "feed_messages")), location)
    assert read_bronze(spark, location).count() == feed.count()


def test_restart_loses_and_repeats_nothing(spark, lake_small):
    landing = _land(spark, lake_small, 3)
    location = BronzeLocation(run_dir(spark, "bronze"))
    first = start_bronze_ingest(recorded_topic_stream(spark, landing, max_files_per_trigger=1), location,
                                interval="1 second")
    while first.lastProgress is None or first.lastProgress.get("numInputRows", 0) == 0:
        first.awaitTermination(1)
    first.stop()
    partial = read_bronze(spark, location).count()
    ingest_once(recorded_topic_stream(spark, landing, max_files_per_trigger=1), location)
    final = read_bronze(spark, location)
    feed = tables.feed_messages(spark, lake_small)
    assert 0 < partial < feed.count()
    assert_same_rows(final.collect(), parse_events(feed).collect())


def test_new_checkpoint_on_old_sink_is_refused(spark, lake_small):
    root = run_dir(spark, "bronze")
    ingest_once(recorded_topic_stream(spark, tables.table_path(lake_small, "feed_messages")), BronzeLocation(root))

    class FreshCheckpoint(BronzeLocation):
        @property
        def checkpoint(self):
            return f"{self.root}/_another_checkpoint"

    with pytest.raises(RuntimeError):
        ingest_once(recorded_topic_stream(spark, tables.table_path(lake_small, "feed_messages")), FreshCheckpoint(root))


def test_history_lands_as_bronze_parses_it(spark, lake_small):
    """Parsing the stored raw payloads gives back the stored fields."""
    events = tables.event_log(spark, lake_small)
    again = parse_events(events.select(F.col("raw_json").alias("value"), F.col("kafka_ts").alias("timestamp")))
    assert_same_rows(again.collect(), events.collect())


def test_late_events_complete_incidents(spark, lake_small):
    from sirenflow.plans import gold, ingest

    before = {r.incident_id for r in gold.silver_build(spark, lake_small).collect()}
    after = {r.incident_id for r in ingest.late_event_rebuild(spark, lake_small).collect()}
    assert before <= after and len(after) > len(before)


def test_published_events_replay_into_the_same_bronze_fields(spark, lake_small):
    from sirenflow.schema import EVENT_FIELD_NAMES
    from sirenflow.sources.events import keyed_messages
    from sirenflow.sources.sinks import record_topic

    events = tables.event_log(spark, lake_small).where("event_type IS NOT NULL")
    recording = run_dir(spark, "recording")
    record_topic(keyed_messages(events), recording, "events")
    location = BronzeLocation(run_dir(spark, "bronze"))
    ingest_once(recorded_topic_stream(spark, recording), location)
    replayed = read_bronze(spark, location).select(*EVENT_FIELD_NAMES, "event_date")
    assert_same_rows(replayed.collect(), events.select(*EVENT_FIELD_NAMES, "event_date").collect())


def test_old_checkpoint_on_new_sink_is_refused(spark, lake_small):
    root = run_dir(spark, "bronze")
    ingest_once(recorded_topic_stream(spark, tables.table_path(lake_small, "feed_messages")), BronzeLocation(root))

    class FreshSink(BronzeLocation):
        @property
        def data(self):
            return f"{self.root}/another_sink"

    with pytest.raises(RuntimeError):
        ingest_once(recorded_topic_stream(spark, tables.table_path(lake_small, "feed_messages")), FreshSink(root))
