import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Python workers import the library and any test-defined helpers shipped into tasks.
_HERE = os.path.dirname(os.path.abspath(__file__))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(_HERE), _HERE] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sirenflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sirenflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("sirenflow.lake.dir", f"{scratch}/lake")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def lake_mid():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def lake_odd():
    return f"{DATA_ROOT}/odd"


def normalize(value):
    """Comparable form of a result value: floats to 9 places, zone-free times, tuples for lists."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def sorted_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _key(row):
    return tuple((v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Rows equal as multisets; floats may differ by a relative `rel` (engines round transcendental math apart)."""
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(normalize(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def make_events(spark, rows):
    """Bronze rows from dicts; times are 'yyyy-MM-dd HH:mm:ss[.ffffff]' UTC strings; absent fields are null."""
    from pyspark.sql import functions as F
    from sirenflow.schema import BRONZE_SCHEMA

    text_schema = ", ".join(
        f"{f.name} {'string' if f.dataType.typeName() in ('timestamp', 'date') else f.dataType.simpleString()}"
        for f in BRONZE_SCHEMA.fields
    )
    data = [tuple(r.get(f.name) for f in BRONZE_SCHEMA.fields) for r in rows]
    df = spark.createDataFrame(data, text_schema)
    df = df.withColumn("event_ts", F.to_timestamp("event_ts")).withColumn("kafka_ts", F.to_timestamp("kafka_ts"))
    df = df.withColumn("kafka_ts", F.coalesce("kafka_ts", "event_ts"))
    return df.withColumn("event_date", F.to_date("event_ts"))


def lifecycle(incident, call, dispatch=None, scene=None, depart=None, hospital=None, **attrs):
    """Event dicts of one incident; a stage left as None is not emitted."""
    base = {"incident_id": incident, "town": "Town A", "lat": 24.9, "lon": 67.0, "incident_type": "cardiac",
            "severity": "critical", "is_raining": False}
    base.update(attrs)
    unit = {"ambulance_id": "AMB-AAA-1", "station": "Station A"}
    stages = [
        ("call_received", call, {"call_text": "help"}),
        ("ambulance_dispatched", dispatch, unit),
        ("arrived_on_scene", scene, unit),
        ("departed_scene", depart, {**unit, "hospital": "Hospital A"}),
        ("arrived_hospital", hospital, {**unit, "hospital": "Hospital A"}),
    ]
    return [{**base, **extra, "event_type": t, "event_ts": ts} for t, ts, extra in stages if ts is not None]
