"""A live board of the fleet: what each ambulance did last, kept up to date from the event stream.

The stream's state holds one row per unit. Each micro-batch appends the units
whose latest event changed; the board is the latest of these rows per unit, so
batches that are repeated after a failure change nothing. Now and then a new
folder is begun with the whole board, so that reading it never takes more than
the last two folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sirenflow.schema import RELEASE_EVENT
from sirenflow.session import use_utc
from sirenflow.sources.events import parse_events
from sirenflow.sources.published import date_folders
from sirenflow.streaming.ingest import DEFAULT_INTERVAL, BronzeLocation

# Of events at the same time, the type later in this list is the later one.
UNIT_EVENTS = ("ambulance_available", "ambulance_dispatched", "arrived_on_scene", "departed_scene", "arrived_hospital")
# A folder holds the changes of so many micro-batches.
BATCHES = 500
_CHANGE = "ambulance_id string, last struct<event_ts timestamp, place int, incident_id string>"


def latest_unit_events(events: DataFrame) -> DataFrame:
    """(ambulance_id, last): the latest event of each unit, whatever the order of arrival."""
    place = F.array_position(F.array(*[F.lit(t) for t in UNIT_EVENTS]), F.col("event_type")).cast("int")
    known = events.where("ambulance_id is not null and event_ts is not null").withColumn("place", place).where("place > 0")
    return known.groupBy("ambulance_id").agg(F.max(F.struct("event_ts", "place", "incident_id")).alias("last"))


def start_fleet_board(
    messages: DataFrame, location: BronzeLocation, interval: str = DEFAULT_INTERVAL, available_now: bool = False, batches: int = BATCHES
) -> StreamingQuery:
    """Keep the board at `location` up to date; a restart with the same location and `batches` goes on where it stopped."""

    def append(changes: DataFrame, batch: int) -> None:
        part = batch // batches
        if part and batch % batches == 0:
            changes = changes.union(_latest(changes.sparkSession, [f"{location.data}/part={part - 1}"]))
        changes.write.mode("append").parquet(f"{location.data}/part={part}")

    writer = (
        latest_unit_events(parse_events(messages))
        .writeStream.outputMode("update")
        .option("checkpointLocation", location.checkpoint)
        .foreachBatch(append)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _latest(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_CHANGE).parquet(*folders).groupBy("ambulance_id").agg(F.max("last").alias("last"))


def read_fleet_board(spark: SparkSession, location: BronzeLocation) -> DataFrame:
    """(ambulance_id, event_type, event_ts, incident_id, is_free): one row per unit seen so far."""
    use_utc(spark)
    # The newest folder may still be without the whole board; the one before has it.
    folders = sorted(date_folders(spark, location.data), key=lambda folder: int(folder.rsplit("=", 1)[1]))[-2:]
    event_type = F.element_at(F.array(*[F.lit(t) for t in UNIT_EVENTS]), F.col("last.place"))
    return _latest(spark, folders).select(
        "ambulance_id",
        event_type.alias("event_type"),
        "last.event_ts",
        "last.incident_id",
        (event_type == RELEASE_EVENT).alias("is_free"),
    )
