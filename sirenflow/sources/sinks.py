"""Writers for the tables and files the jobs publish.

Stored tables go to a folder made for the run (`store_table`), so a rebuild
never removes data it did not write; readers pick the new folder up through
the returned DataFrame or a temp view.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("sirenflow")


def store_table(
    df: DataFrame, path: str, partition_by: str | None = None, cluster_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `df` as Parquet to a new folder and return the stored table read back.

    A partitioned table is first range-partitioned on the partition column,
    then on `cluster_by` (or a hash of the row when none is given), so each
    task writes a few neighbouring partition folders instead of a file in
    every folder, and a large folder, or a column with few values, is still
    split across many tasks.
    """
    if partition_by:
        spread = [F.col(c) for c in cluster_by] or [F.xxhash64(*[F.col(c) for c in df.columns])]
        df = df.repartitionByRange(F.col(partition_by), *spread)
        writer = df.write.mode("errorifexists").partitionBy(partition_by)
    else:
        writer = df.write.mode("errorifexists")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL under `name`, replacing the previous view."""
    df.createOrReplaceTempView(name)
    return df


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (for JSON-lines exports)."""
    lines.select(column).write.mode("errorifexists").text(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON records, one object per line, nulls kept as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header row, text kept exactly.

    Spark's CSV writer trims white space around values by default; that is
    turned off, and every field is quoted so line breaks inside texts survive
    (read back with `multiLine`).
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", True)
        .csv(path)
    )


def record_topic(messages: DataFrame, path: str, topic: str) -> None:
    """Append (key, value) messages to a Parquet recording of a topic, readable by `recorded_topic_stream`.

    Offsets number the messages of this write from 0 per recording partition;
    the timestamp is the write time.
    """
    numbered = messages.withColumns({"partition": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    numbered.select(
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("_id") - F.shiftleft(F.col("partition").cast("bigint"), 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value",
    ).write.mode("append").parquet(path)


def publish_to_topic(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Send (key, value) rows to a Kafka topic (needs the Spark Kafka connector)."""
    (
        messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .save()
    )
