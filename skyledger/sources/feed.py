"""Parse the provider's JSON responses.

Bodies are parsed to Spark's variant type, which preserves each value's JSON type. Parsing with a fixed schema would
silently coerce the number 7 to the condition "7", or lose a whole message because one field has the wrong type.

Arrays are unnested with the outer form of ``explode``. From the plain form Spark infers a filter for empty arrays and
pushes it below the projection, where it parses every body several more times.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from skyledger.functions.clock import MINUTE, interval_lit
from skyledger.functions.exact import fahrenheit_to_celsius

# The message body schema and the expected JSON type of each reading field.
BODY_SCHEMA = "struct<unit: string, readings: array<variant>>"
READING_FIELDS = {"time": "string", "temperature": "number", "condition": "string"}
UNITS = ("C", "F")

_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
_MAX_ABS_VALUE = 100_000


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    types_by_prefix = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    lookup = create_map(
        *[lit(text) for pair in types_by_prefix.items() for text in pair]
    )
    type_name = try_element_at(lookup, substring(schema_of_variant(value), 1, 3))
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and parse each body into ``content``. Parts that don't match the schema become null."""
    # JSON allows duplicate keys in an object, and the last value is used. Spark only accepts them with this setting.
    messages_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the body in an
    # array followed by a random sentinel that no sender can predict.
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), col("body"), lit(f',"{sentinel}"]')))
    is_single_value = try_variant_get("wrapped", "$[1]", "string") == sentinel
    return (
        messages_df.dropDuplicates(["message_id"])
        .withColumn("wrapped", wrapped)
        .withColumn(
            "content",
            when(is_single_value, try_variant_get("wrapped", "$[0]", BODY_SCHEMA)),
        )
        .drop("wrapped")
    )


def _extract_declared_field(name: str, data_type: str) -> Column:
    value = try_variant_get("reading", f"$.{name}", "variant")
    return when(json_type(value) == READING_FIELDS[name], value.try_cast(data_type))


def _parse_utc_time(text: Column) -> Column:
    minutes = substring(text, 21, 2).try_cast("int") * 60 + substring(
        text, 24, 2
    ).try_cast("int")
    offset_sign = substring(text, 20, 1)
    offset_minutes = (
        when(offset_sign == "+", minutes)
        .when(offset_sign == "-", -minutes)
        .otherwise(0)
    )
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    return when(
        text.rlike(_TIME_PATTERN), local_time - interval_lit(MINUTE) * offset_minutes
    )


def _to_celsius(temperature: Column, unit: Column) -> Column:
    celsius = when(unit == "F", fahrenheit_to_celsius(temperature)).otherwise(
        temperature.cast("decimal(9,3)")
    )
    return when(F.abs(temperature) < _MAX_ABS_VALUE, celsius)


def unpack_messages(messages_df: DataFrame) -> DataFrame:
    """Return one ``loaded`` row per reading, in UTC and Celsius, and one ``quarantined`` row per invalid message.

    A missing or wrongly typed field becomes null without affecting the rest. Only quarantined rows keep their ``body``.
    """
    content = col("content")
    is_readable = col("readable")
    readings = when(content.unit.isin(*UNITS), content.readings)
    unpacked_df = (
        _parse_messages(messages_df)
        .select(
            "message_id",
            "station_id",
            col("received_at").cast("date").alias("fetch_date"),
            content.unit.alias("unit"),
            readings.isNotNull().alias("readable"),
            when(readings.isNull(), col("body")).alias("body"),
            readings.alias("readings"),
        )
        .select("*", posexplode_outer("readings").alias("position", "reading"))
        .filter(~is_readable | col("position").isNotNull())
        .withColumns(
            {
                "time": _extract_declared_field("time", "string"),
                "number": _extract_declared_field("temperature", "decimal(28,22)"),
            }
        )
    )
    return unpacked_df.select(
        "message_id",
        coalesce(col("position") + 1, lit(0)).alias("reading_no"),
        when(is_readable, "loaded").otherwise("quarantined").alias("status"),
        "station_id",
        _parse_utc_time(col("time")).alias("observation_date"),
        _to_celsius(col("number"), col("unit")).alias("temperature"),
        _extract_declared_field("condition", "string").alias("condition"),
        "fetch_date",
        "body",
    )


def profile_fields(messages_df: DataFrame) -> DataFrame:
    """Count the occurrences of each reading field by JSON type, and flag those that match the declared schema."""
    readings_df = _parse_messages(messages_df).select(
        "message_id",
        "station_id",
        "received_at",
        explode_outer("content.readings").alias("reading"),
    )
    fields_df = readings_df.select(
        "*",
        explode(col("reading").try_cast("map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    per_message_df = fields_df.groupBy(
        "field_name",
        json_type(col("value")).alias("json_type"),
        "station_id",
        "message_id",
        "received_at",
    ).count()
    declared_fields = [
        struct(lit(name), lit(type_name)) for name, type_name in READING_FIELDS.items()
    ]
    return (
        per_message_df.groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("reading_count"),
            count("*").alias("message_count"),
            count_distinct("station_id").alias("station_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn(
            "is_declared", struct("field_name", "json_type").isin(*declared_fields)
        )
    )
