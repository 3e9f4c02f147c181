"""Bronze ingestion: land the event topic as an append-only Parquet table, partitioned by event date.

One streaming query reads the topic from the earliest offset, parses every
message with `parse_events` (nothing dropped or de-duplicated) and appends to a
Parquet file sink. The checkpoint and the sink's commit log together make a
restart lose and repeat nothing. The query is stateless: no watermark is
needed, and a late event simply lands in the partition of its own date.

Sources: Kafka (`topic_stream`, needs the Spark Kafka connector), or a
recording of the topic as Parquet files with the same record columns
(`recorded_topic_stream`), for offline runs and tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sirenflow.session import use_utc
from sirenflow.sources.events import parse_events

DEFAULT_INTERVAL = "30 seconds"

# Columns of a topic record, as the Kafka source yields them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class BronzeLocation:
    """The sink folder of a bronze table and its checkpoint, derived from one root so they stay paired."""

    root: str

    @property
    def data(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


def topic_stream(
    spark: SparkSession,
    bootstrap: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset (value as text, broker timestamp).

    `max_offsets_per_trigger` bounds each micro-batch, so draining a long
    backlog (also with `available_now`) runs as several bounded batches.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return (
        reader.load()
        .selectExpr("topic", "partition", "offset", "timestamp", "CAST(key AS STRING) AS key",
                    "CAST(value AS STRING) AS value")
    )


def _exact_glob(path: str) -> str:
    """A glob matching exactly `path`, so a single recorded file can feed a file stream."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def recorded_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a recording of the topic: Parquet files holding topic records (a folder, a file or a glob)."""
    use_utc(spark)
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_exact_glob(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def check_pairing(spark: SparkSession, location: BronzeLocation) -> None:
    """Refuse a checkpoint and a sink that do not belong together.

    The file sink skips batch ids it has committed before, so a new checkpoint
    on an old sink would silently drop new data; an old checkpoint on a new
    sink would resume after offsets whose rows were never written there.
    """
    sink_log = f"{location.data}/_spark_metadata"
    commits = f"{location.checkpoint}/commits"
    sink_used, checkpoint_used = _exists(spark, sink_log), _exists(spark, commits)
    if sink_used and not checkpoint_used:
        raise RuntimeError(f"{location.data} has committed batches but {location.checkpoint} is new; "
                           "use the checkpoint that wrote them or a new bronze root")
    if checkpoint_used and not sink_used:
        raise RuntimeError(f"{location.checkpoint} has progress but {location.data} holds no batches; "
                           "use the sink it wrote to or a new bronze root")


def start_bronze_ingest(
    messages: DataFrame,
    location: BronzeLocation,
    interval: str | None = DEFAULT_INTERVAL,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending parsed messages to the bronze sink, partitioned by event date.

    `available_now=True` drains what is on the topic and stops; otherwise
    micro-batches run every `interval`.
    """
    spark = messages.sparkSession
    check_pairing(spark, location)
    writer = (
        parse_events(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", location.checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(location.data)


def ingest_once(messages: DataFrame, location: BronzeLocation, timeout_s: float | None = None) -> None:
    """Drain everything currently available into bronze, commit it, and stop."""
    query = start_bronze_ingest(messages, location, available_now=True)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("bronze ingestion did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, location: BronzeLocation) -> DataFrame:
    """The committed rows of a bronze sink (read through the sink's commit log)."""
    from sirenflow.schema import BRONZE_SCHEMA

    use_utc(spark)
    return spark.read.schema(BRONZE_SCHEMA).parquet(location.data)
