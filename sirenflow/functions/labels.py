"""Label cleaning: map free-form incident types and severities onto the vocabularies.

Labels come from two places: event payloads typed by call takers, and the
replies of a text classifier. Both are cleaned with the same rules, as native
column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.json_text import json_string, strict_json_object, with_json_object
from sirenflow.schema import INCIDENT_TYPES, SEVERITIES

# Accepted synonyms of the canonical incident types (after cleaning).
TYPE_SYNONYMS = {
    "accident": "road_accident",
    "traffic_accident": "road_accident",
    "rta": "road_accident",
    "heart": "cardiac",
    "heart_attack": "cardiac",
    "heatstroke": "heat_stroke",
    "heat": "heat_stroke",
    "assault": "violence",
    "fight": "violence",
    "breathing": "respiratory",
    "asthma": "respiratory",
    "pregnancy": "maternity",
    "labour": "maternity",
    "labor": "maternity",
    "delivery": "maternity",
    "unknown": "other",
}

# Accepted synonyms of the canonical severities (after cleaning).
SEVERITY_SYNONYMS = {
    "severe": "critical",
    "urgent": "serious",
    "medium": "moderate",
    "mild": "minor",
    "low": "minor",
}

# ASCII white space, as stripped at both ends of a label.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def _lookup(cleaned: Column, canonical: tuple[str, ...], synonyms: dict[str, str]) -> Column:
    table = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.when(cleaned.isin(*canonical), cleaned).otherwise(F.try_element_at(table, cleaned))


def normalize_type(col: Column | str, canonical=INCIDENT_TYPES, synonyms=TYPE_SYNONYMS) -> Column:
    """Canonical incident type of a raw label, else null.

    Strip white space, lower-case, turn spaces and hyphens into underscores;
    keep the result when canonical, else map a known synonym, else null.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.translate(F.lower(strip_space(c)), " -", "__")
    return _lookup(cleaned, tuple(canonical), synonyms)


def normalize_severity(col: Column | str, canonical=SEVERITIES, synonyms=SEVERITY_SYNONYMS) -> Column:
    """Canonical severity of a raw label, else null (no separator replacement)."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.lower(strip_space(c))
    return _lookup(cleaned, tuple(canonical), synonyms)


def unfence(text: Column) -> Column:
    """Reply text without surrounding white space and without a ```json (or ```) code fence."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    no_head = F.regexp_replace(stripped, r"^```json|^```", "")
    return F.regexp_replace(no_head, r"```$", "")


def reply_labels(text: Column) -> Column:
    """Struct(incident_type, severity) of canonical labels read from a model reply, nulls for junk.

    The unfenced reply must be exactly one strict JSON object; a label that is
    missing, null or not a JSON string maps to null.
    """
    obj = strict_json_object(unfence(text))
    return F.struct(
        normalize_type(json_string(obj, "$.incident_type")).alias("incident_type"),
        normalize_severity(json_string(obj, "$.severity")).alias("severity"),
    )


def with_reply_labels(replies: DataFrame, text: str = "reply_text", name: str = "labels") -> DataFrame:
    """Add `name` = `reply_labels(text)`, parsing each reply once before reading both labels."""
    parsed = with_json_object(replies.withColumn("_unfenced", unfence(F.col(text))), "_unfenced", "_obj")
    obj = F.col("_obj")
    labels = F.struct(
        normalize_type(json_string(obj, "$.incident_type")).alias("incident_type"),
        normalize_severity(json_string(obj, "$.severity")).alias("severity"),
    )
    return parsed.withColumn(name, labels).drop("_obj", "_unfenced")
