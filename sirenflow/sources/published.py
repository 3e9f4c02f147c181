"""Tables under fixed names: later jobs find the current version by name alone.

Each version is written to a folder of its own. Publishing adds one small file
to a list of versions, for all tables of a run together; readers take the
latest entry of a name. So a run that fails before leaves all tables as they
were, and readers of an older version are not disturbed. A version may also keep
some date folders of the one before, and replace only the others.
"""

from __future__ import annotations

import json
import time
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.session import lake_dir, use_utc

# `parts` lists the date folders of a table that don't lie in `path` together; else it is null.
_VERSIONS = "table_name string, published_ns long, path string, schema string, parts array<string>"


def _publish(spark: SparkSession, entries: list[tuple]) -> None:
    # Literals stay in the JVM, which is much quicker than rows that come from Python.
    rows = F.array(*[F.struct(*[F.lit(value) for value in entry]).cast(T.StructType.fromDDL(_VERSIONS)) for entry in entries])
    spark.range(0, 1, 1, 1).select(F.inline(rows)).write.mode("append").parquet(f"{lake_dir(spark)}/published")


def publish_tables(spark: SparkSession, stored: dict[str, tuple[str, DataFrame]]) -> None:
    """Make stored tables the current versions of their names; `stored` maps a name to its folder and rows."""
    now = time.time_ns()
    _publish(spark, [(name, now, path, df.schema.json(), None) for name, (path, df) in stored.items()])


def _current(spark: SparkSession, name: str) -> Row:
    versions = spark.read.schema(_VERSIONS).parquet(f"{lake_dir(spark)}/published").where(F.col("table_name") == name)
    last = versions.orderBy(F.desc("published_ns")).first()
    if last is None:
        raise LookupError(f"no table was published as {name}")
    return last


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table."""
    use_utc(spark)
    last = _current(spark, name)
    schema = T.StructType.fromJson(json.loads(last["schema"]))
    if last["parts"] is None:
        return spark.read.schema(schema).parquet(last["path"]).select(*schema.names)
    # Date folders are read together with those that were written with them.
    together: dict[str, list[str]] = {}
    for part in last["parts"]:
        together.setdefault(part.rsplit("/", 1)[0], []).append(part)
    reads = [spark.read.schema(schema).option("basePath", path).parquet(*parts).select(*schema.names) for path, parts in together.items()]
    return reduce(DataFrame.union, reads) if reads else spark.createDataFrame([], schema)


def date_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders (column=value) of a stored table."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [f"{path}/{f.getPath().getName()}" for f in found if "=" in f.getPath().getName()]


def replace_dates(spark: SparkSession, name: str, days: list[date], path: str) -> None:
    """Publish a new version of a table by date: its `days` come from the stored table at `path`, the others stay as they are."""
    last = _current(spark, name)
    replaced = {f"event_date={day}" for day in days}
    kept = last["parts"] if last["parts"] is not None else date_folders(spark, last["path"])
    parts = [p for p in kept if p.rsplit("/", 1)[1] not in replaced] + date_folders(spark, path)
    _publish(spark, [(name, time.time_ns(), lake_dir(spark), last["schema"], parts)])
