"""Typed air readings from raw JSON payloads.

A payload is valid when it is a JSON object whose ``location`` is a string and
whose ``timestamp``, ``pm2_5``, ``pm10`` and ``o3`` are JSON numbers. A null, a
number sent as text or a missing key among those, or text that is not a JSON
object, makes it a reject. Optional measurements are taken when they are JSON
numbers, ``ClosedDown`` when it is a JSON boolean; unknown keys are ignored.

Parsing runs in the JVM (``from_json`` against a declared schema): a field whose
JSON token has the wrong type comes back null while the other fields of the
row are kept, and ``location`` is read as a variant so that only a JSON string
is accepted as a location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_NUMBERS = ["timestamp", "pm2_5", "pm10", "o3"]
OPTIONAL_NUMBERS = ["no2", "so2", "co2", "temperature", "humidity", "pressure", "wind_speed"]

# Column order of a typed air reading.
READING_COLUMNS = ["location", "timestamp", "pm2_5", "pm10", "o3", *OPTIONAL_NUMBERS, "closed_down"]

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("location", T.VariantType())]
    + [T.StructField(name, T.DoubleType()) for name in REQUIRED_NUMBERS + OPTIONAL_NUMBERS]
    + [T.StructField("ClosedDown", T.BooleanType())]
)

READING_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("timestamp", T.DoubleType())]
    + [T.StructField(n, T.DoubleType()) for n in ["pm2_5", "pm10", "o3", *OPTIONAL_NUMBERS]]
    + [T.StructField("closed_down", T.BooleanType())]
)


# Spark's reader otherwise takes NaN, also in quotes, for a number and accepts single quotes.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def is_one_json_value(value: Column) -> Column:
    """The text is exactly one JSON value.

    ``from_json`` stops after the first value. What follows it shows when the text is read as the
    only element of an array, or, if it starts by closing that array, as the first of two.
    """
    elements = lambda end: F.json_array_length(F.concat(F.lit("["), value, F.lit(end)))
    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def strict_json(value: Column, schema: T.StructType | str) -> Column:
    """``value`` as ``schema``; null unless the text is exactly one JSON value."""
    return F.when(is_one_json_value(value), F.from_json(value, schema, STRICT_JSON))


def parse_air_payload(value: Column) -> Column:
    """Struct of the typed reading plus ``_valid``; other columns mean something only where that is true."""
    # Parsing first and testing only what parsed well keeps the parser out of a condition, where it would run per field.
    j = F.from_json(value, PAYLOAD_SCHEMA, STRICT_JSON)
    loc = j.getField("location")
    loc_is_string = F.coalesce(F.schema_of_variant(loc) == F.lit("STRING"), F.lit(False))
    valid = loc_is_string
    for name in REQUIRED_NUMBERS:
        valid = valid & j.getField(name).isNotNull()
    valid = valid & is_one_json_value(value)
    fields = [F.when(loc_is_string, F.variant_get(loc, "$", "string")).alias("location")]
    fields += [j.getField(n).alias(n) for n in REQUIRED_NUMBERS + OPTIONAL_NUMBERS]
    fields += [j.getField("ClosedDown").alias("closed_down"), valid.alias("_valid")]
    return F.struct(*fields)


def parse_air_messages(df: DataFrame, value: str = "value",
                       keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into (readings, rejects).

    ``keep`` names input columns carried through (default ``seq``). Readings
    have ``keep`` + READING_COLUMNS; rejects have ``keep`` + the raw value.
    """
    keep = keep if keep is not None else ["seq"]
    parsed = df.select(*keep, F.col(value).alias("_raw"), parse_air_payload(F.col(value)).alias("_p"))
    readings = (parsed.filter(F.col("_p._valid"))
                .select(*keep, *[F.col("_p." + c).alias(c) for c in READING_COLUMNS]))
    rejects = parsed.filter(~F.col("_p._valid")).select(*keep, F.col("_raw").alias(value))
    return readings, rejects
