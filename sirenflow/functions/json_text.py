"""Strict JSON tests on text columns, built on Spark's VARIANT parser (JVM-side).

`try_parse_json` rejects single quotes, NaN and repeated keys but stops after
the first complete value. Wrapping the text in brackets turns trailing text
into a syntax error, so "exactly one JSON object" is decided without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_json_object(text: Column) -> Column:
    """VARIANT of `text` when it is exactly one JSON object (white space around it allowed), else null.

    Cheap tests only: the text ends with a brace, the bracketed text parses,
    it has no second element, and the first one reads as a map (an object).
    """
    closes = F.coalesce(F.regexp_like(text, F.lit(r"\}\s*$")), F.lit(False))
    wrapped = F.try_parse_json(F.when(closes, F.concat(F.lit("["), text, F.lit("]"))))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.try_variant_get(wrapped, "$[0]", "map<string,variant>").isNotNull()
    return F.when(single & is_object, first)


def with_json_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add `name`: the VARIANT of column `text` when it is exactly one JSON object, else null.

    The bracketed text is parsed once into its own column; the tests read that
    column, so the parse is not repeated for each test.
    """
    closes = F.coalesce(F.regexp_like(F.col(text), F.lit(r"\}\s*$")), F.lit(False))
    parsed = df.withColumn(f"_{name}_wrapped", F.try_parse_json(F.when(closes, F.concat(F.lit("["), F.col(text), F.lit("]")))))
    wrapped = F.col(f"_{name}_wrapped")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.try_variant_get(wrapped, "$[0]", "map<string,variant>").isNotNull()
    return parsed.withColumn(name, F.when(single & is_object, F.try_variant_get(wrapped, "$[0]", "variant"))).drop(
        f"_{name}_wrapped"
    )


def json_kind(value: Column, path: str) -> Column:
    """Type name of the JSON value at `path` ('STRING', 'BOOLEAN', 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)',
    'VOID' for null, 'OBJECT<...>', 'ARRAY<...>'), or null when absent."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def is_json_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def json_string(value: Column, path: str) -> Column:
    """The string at `path`, or null when it is absent, null or not a JSON string."""
    return F.when(json_kind(value, path) == "STRING", F.try_variant_get(value, path, "string"))


def object_keys(value: Column) -> Column:
    """Top-level keys of a VARIANT object, in document order."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
