"""Known names behind the ways in which they were written, slips of the pen included.

Two texts that are up to two edits apart become equal once up to two characters
are dropped from each. So names meet in a join on what is left of them after all
such drops, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.labels import strip_space

MOST_EDITS = 2


def _shortened(text: Column, drops: int) -> Column:
    """The text, and what is left of it after up to `drops` characters are dropped."""
    left = F.array(text)
    for _ in range(drops):
        less = F.transform(left, lambda t: F.transform(
            F.filter(F.sequence(F.lit(1), F.char_length(t)), lambda i: F.char_length(t) > 0),
            lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)),
        ))
        left = F.array_distinct(F.concat(left, F.flatten(less)))
    return left


def match_place_names(written: DataFrame, known: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """(kind, written, known_name, edits, uses) for each distinct value of `written` (kind, written, uses).

    The known name (`known`: kind, name) of the same kind with the fewest edits,
    at most `most_edits`, counts; ties go to the smaller name. Case and white
    space at the ends don't matter. Values without such a name have nulls.
    """
    uses = written.where("written is not null").groupBy("kind", "written").agg(F.sum("uses").alias("uses")).withColumn(
        "plain", F.lower(strip_space(F.col("written")))
    )
    names = known.select("kind", "name", F.lower(strip_space(F.col("name"))).alias("plain_name"))
    # Remarks in place of a name are too long to be one.
    longest = names.agg(F.coalesce(F.max(F.char_length("plain_name")), F.lit(0)) + most_edits).scalar()
    asked = uses.where(F.char_length("plain") <= longest).select("kind", "plain").distinct()
    met = asked.withColumn("part", F.explode(_shortened(F.col("plain"), most_edits))).join(
        names.withColumn("part", F.explode(_shortened(F.col("plain_name"), most_edits))), ["kind", "part"]
    )
    edits = F.levenshtein("plain", "plain_name").cast("long")
    best = met.withColumn("edits", edits).where(F.col("edits") <= most_edits).groupBy("kind", "plain").agg(F.min(F.struct("edits", "name")).alias("best"))
    return uses.join(best, ["kind", "plain"], "left").select("kind", "written", F.col("best.name").alias("known_name"), "best.edits", "uses")
