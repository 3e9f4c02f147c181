"""Readers for the stored tables of a dispatch lake.

A lake folder holds one Parquet table per name (`<name>.parquet`, a file or a
folder of files). Readers return lazy DataFrames, so column pruning and filters
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.schema import SILVER_COLUMNS, SILVER_SCHEMA
from sirenflow.session import use_utc


def table_path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(lake, name))


def event_log(spark: SparkSession, lake: str) -> DataFrame:
    """The landed bronze events: parsed payload, raw text, broker time, event date."""
    return read_table(spark, lake, "event_log")


def feed_messages(spark: SparkSession, lake: str) -> DataFrame:
    """Recorded messages of the event topic (topic, partition, offset, timestamp, key, value)."""
    return read_table(spark, lake, "feed_messages")


def model_replies(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "model_replies")


def run_sheets(spark: SparkSession, lake: str) -> DataFrame:
    """Run sheets that stations keep by hand."""
    return read_table(spark, lake, "run_sheets")


def phone_calls(spark: SparkSession, lake: str) -> DataFrame:
    """Calls to the emergency line, as the callers made them."""
    return read_table(spark, lake, "phone_calls")


def towns(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "towns")


def stations(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "stations")


def hospitals(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "hospitals")


def fleet_units(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "fleet_units")


def weather_days(spark: SparkSession, lake: str) -> DataFrame:
    return read_table(spark, lake, "weather_days")


def read_silver(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Read a silver table written by `write_silver`, optionally pruned to call dates.

    An empty table holds no files, so the schema is given. `event_date` comes from the partition folders; date bounds prune folders
    before any file is opened.
    """
    use_utc(spark)
    df = spark.read.schema(SILVER_SCHEMA).parquet(path)
    if first_day is not None:
        df = df.where(df.event_date >= first_day)
    if last_day is not None:
        df = df.where(df.event_date <= last_day)
    return df.select(*SILVER_COLUMNS)
