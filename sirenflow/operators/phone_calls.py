"""Phone calls that report the same emergency: close in time and place, directly or through other calls.

Calls are sorted into boxes so small that all calls of a box are linked: ten
minutes by some 200 m. A busy box is one node, however many calls it holds.
Boxes next to each other are linked if any two of their calls are. Their
outermost calls settle that nearly always; only where they don't are the calls
on the facing sides compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from sirenflow.operators.links import linked_groups
from sirenflow.operators.quality import AREA_LAT, AREA_LON
from sirenflow.session import checkpoint_dir

WITHIN_MIN = 10
WITHIN_KM = 0.3


def _close(a: Column, b: Column, within_us: int, within_km: float) -> Column:
    return (F.abs(a["us"] - b["us"]) <= within_us) & (haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= within_km)


def same_emergency_calls(
    calls: DataFrame, within_min: int = WITHIN_MIN, within_km: float = WITHIN_KM, lat_box=AREA_LAT, lon_box=AREA_LON
) -> DataFrame:
    """(phone_call_id, emergency_id, calls) per row of `calls` (phone_call_id, called_at, lat, lon).

    Calls are linked if they came at most `within_min` minutes and `within_km`
    apart. emergency_id is the smallest phone_call_id that links lead to, and
    calls the number of calls with it. A call without a time, or from outside
    the service area, is an emergency of its own.
    """
    checkpoint_dir(calls.sparkSession)
    within_us = within_min * 60_000_000
    # The diagonal of a box is a little shorter than `within_km`, also where a degree of longitude is longest.
    km = math.radians(1) * EARTH_RADIUS_KM
    widest, narrowest = (math.cos(math.radians(f(abs(x) for x in lat_box))) for f in (min, max))
    lat_step = 0.99 * within_km / math.sqrt(2) / km
    lon_step = lat_step / widest
    # Boxes that far apart can still hold linked calls.
    lat_reach, lon_reach = math.ceil(within_km / km / lat_step), math.ceil(within_km / km / narrowest / lon_step)

    inside = (F.col("lat") > lat_box[0]) & (F.col("lat") < lat_box[1]) & (F.col("lon") > lon_box[0]) & (F.col("lon") < lon_box[1])
    at = {
        "us": F.unix_micros("called_at"),
        "t": F.floor(F.col("us") / within_us), "y": F.floor((F.col("lat") - lat_box[0]) / lat_step), "x": F.floor((F.col("lon") - lon_box[0]) / lon_step),
    }
    placed = calls.where(inside & F.col("called_at").isNotNull()).select("phone_call_id", "lat", "lon", at["us"].alias("us"))
    placed = placed.select("*", *[at[c].alias(c) for c in "tyx"])
    call = F.struct("us", "lat", "lon")
    sides = [F.col("us"), F.col("lat"), F.col("lon"), F.col("lat") + F.col("lon"), F.col("lat") - F.col("lon")]
    boxes = placed.groupBy("t", "y", "x").agg(
        F.min("phone_call_id").alias("box"), F.count(F.lit(1)).alias("n"),
        F.array_distinct(F.array(*[f(call, side) for side in sides for f in (F.min_by, F.max_by)])).alias("outer"),
        *[f(c).alias(f"{name}_{c}") for c in ("us", "lat", "lon") for name, f in (("min", F.min), ("max", F.max))],
    ).checkpoint()

    # Each pair of boxes once: from a box to those after it.
    steps = [
        (t, y, x) for t in (0, 1) for y in range(-lat_reach, lat_reach + 1) for x in range(-lon_reach, lon_reach + 1) if (t, y, x) > (0, 0, 0)
    ]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(s, "tyx")]) for s in steps]))
    sent = boxes.select("t", "y", "x", F.col("box").alias("a"), step.alias("step")).select(
        *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in "tyx"], "a"
    )
    met = F.exists("a_outer", lambda p: F.exists("b_outer", lambda q: _close(p, q, within_us, within_km)))
    # No calls of a box lie further in if all of them are outermost.
    whole = F.size("outer") == F.col("n")
    # Boxes with their outermost calls are much larger than Spark estimates: merged, as each task would hold all of them if broadcast.
    after = boxes.select("t", "y", "x", F.col("box").alias("b"), F.col("outer").alias("b_outer"), whole.alias("b_whole"))
    pairs = sent.join(after.hint("merge"), ["t", "y", "x"])
    pairs = pairs.join(boxes.select(F.col("box").alias("a"), F.col("outer").alias("a_outer"), whole.alias("a_whole")).hint("merge"), "a")
    pairs = pairs.select("a", "b", met.alias("met"), (F.col("a_whole") & F.col("b_whole")).alias("whole")).checkpoint()
    links = pairs.where("met").select("a", "b")

    # What is left: boxes with linked calls further in, if any, that no chain joins yet.
    groups = linked_groups(links)
    open_pairs = pairs.where("not met and not whole")
    for end in "ab":
        group = groups.select(F.col("id").alias(end), F.col("group_id").alias(f"{end}_group"))
        open_pairs = open_pairs.join(group, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    open_pairs = open_pairs.where("a_group <> b_group").select("a", "b")
    boxed_calls = placed.join(boxes.select("t", "y", "x", "box"), ["t", "y", "x"]).select("box", call.alias("call"))
    extent = boxes.select("box", *[c for c in boxes.columns if c[:4] in ("min_", "max_")])

    def facing(end: str, other: str) -> DataFrame:
        """Calls of one box of each open pair that are near enough to the extent of the other."""
        lat_margin, lon_margin = 1.01 * within_km / km, 1.01 * within_km / km / narrowest
        near = F.lit(True)
        for c, margin in (("us", within_us), ("lat", lat_margin), ("lon", lon_margin)):
            near &= F.col(f"call.{c}").between(F.col(f"min_{c}") - margin, F.col(f"max_{c}") + margin)
        pair = open_pairs.join(extent.withColumnRenamed("box", other), other)
        return pair.join(boxed_calls.withColumnRenamed("box", end), end).where(near).select("a", "b", F.col("call").alias(f"{end}_call")).distinct()

    found = facing("a", "b").join(facing("b", "a"), ["a", "b"]).where(_close(F.col("a_call"), F.col("b_call"), within_us, within_km))
    groups = linked_groups(links.union(found.select("a", "b").distinct()))

    boxed = boxes.select("t", "y", "x", "box", "n").join(groups.withColumnRenamed("id", "box"), "box", "left").withColumn(
        "group_id", F.coalesce("group_id", "box")
    )
    emergencies = boxed.groupBy("group_id").agg(F.min("box").alias("emergency_id"), F.sum("n").alias("calls"))
    named = boxed.join(emergencies, "group_id").select("t", "y", "x", "emergency_id", "calls")
    linked = placed.join(named, ["t", "y", "x"]).select("phone_call_id", "emergency_id", "calls")
    alone = calls.where(~F.coalesce(inside & F.col("called_at").isNotNull(), F.lit(False)))
    return linked.union(alone.select("phone_call_id", "phone_call_id", F.lit(1).cast("long")))
