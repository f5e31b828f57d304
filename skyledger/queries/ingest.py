"""Queries for ingesting observations and quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.quality import latest_versions
from skyledger.operators.repairs import repair_fahrenheit
from skyledger.plans.ingest import FeedLoad, split_observations
from skyledger.queries import sql_parts as sql
from skyledger.queries.inputs import resolve_output_dir, read_readings
from skyledger.sources.declared import read_observations, read_source
from skyledger.sources.feed import profile_fields

_FEED = """
    messages AS (
        SELECT *, body_json ->> '$.unit' AS unit, json_type(body_json, '$.readings') = 'ARRAY' AS has_readings
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS body_json FROM feed_messages)),
    elements AS (
        SELECT * EXCLUDE (body, body_json, list), unnest(list) AS reading, generate_subscripts(list, 1) AS reading_no
        FROM (SELECT *, json_extract(body_json, '$.readings[*]') AS list FROM messages WHERE has_readings))"""


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail staging validation and return them with their rejection reasons."""
    _, rejected = split_observations(
        read_observations(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return rejected


QUARANTINE_REJECTED_ROWS_SQL = """
    SELECT *, concat_ws(',', if(temperature IS NULL, 'null_temperature', NULL),
                        if(observation_date IS NULL, 'null_observation_date', NULL),
                        if(fetch_date IS NULL, 'null_fetch_date', NULL),
                        if(temperature < -40, 'below_min', NULL), if(temperature > 50, 'above_max', NULL)) AS reasons
    FROM observations WHERE reasons <> ''"""


def load_feed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load provider responses as readings in UTC and Celsius, quarantining malformed messages."""
    feed_load = FeedLoad(spark, resolve_output_dir(spark, output_dir))
    feed_load.load(read_source(spark, data_dir, "feed_messages"))
    return feed_load.outcome()


LOAD_FEED_MESSAGES_SQL = rf"""
    WITH {_FEED},
    typed AS (
        SELECT *, reading ->> '$.time' AS stamp,
               if(json_type(reading, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                  CAST(TRY_CAST(reading ->> '$.temperature' AS DECIMAL(18, 9)) * 1000000000::HUGEINT AS HUGEINT),
                  NULL) AS billionths,
               if(unit = 'F', (billionths - 32000000000) * 5, billionths * 9) AS ninths
        FROM elements WHERE unit IN ('C', 'F'))
    SELECT message_id, reading_no, 'loaded' AS status, station_id,
           CASE WHEN regexp_full_match(stamp,
                    '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(stamp AS TIMESTAMPTZ))) END AS observation_date,
           CASE WHEN abs(billionths) < 100000000000000
                THEN CAST(sign(ninths) * ((2 * abs(ninths) + 9000000) // 18000000) AS BIGINT) * 0.001
                END AS temperature,
           if(json_type(reading, '$.condition') = 'VARCHAR', reading ->> '$.condition', NULL) AS condition,
           CAST(received_at AS DATE) AS fetch_date
    FROM typed
    UNION ALL
    SELECT message_id, 0, 'quarantined', station_id, NULL, NULL, NULL, CAST(received_at AS DATE)
    FROM messages WHERE (has_readings AND unit IN ('C', 'F')) IS NOT TRUE"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the provider feed, flagging those missing from the declared schema."""
    return profile_fields(read_source(spark, data_dir, "feed_messages"))


FEED_SCHEMA_DRIFT_SQL = f"""
    WITH {_FEED},
    fields AS (
        SELECT message_id, station_id, received_at, field.key AS field_name,
               CASE WHEN field.type = 'VARCHAR' THEN 'string'
                    WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(field.type) END AS kind
        FROM (SELECT * FROM elements WHERE json_type(reading) = 'OBJECT'), LATERAL json_each(reading) AS field)
    SELECT field_name, kind AS json_type, count(*) AS reading_count, count(DISTINCT message_id) AS message_count,
           count(DISTINCT station_id) AS station_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
           (field_name, kind) IN (('time', 'string'), ('temperature', 'number'), ('condition', 'string')) AS is_declared
    FROM fields GROUP BY field_name, kind"""


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each reading, with its row count before deduplication."""
    return latest_versions(read_readings(spark, data_dir))


DEDUPLICATE_READINGS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY station_id, observation_date) AS copies
    FROM observations WHERE {sql.is_valid()}
    QUALIFY row_number() OVER (PARTITION BY station_id, observation_date ORDER BY created_at DESC NULLS LAST,
        id DESC NULLS LAST, temperature DESC, fetch_date DESC, condition DESC NULLS LAST) = 1"""


def fahrenheit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect batches reported in Fahrenheit and return their rows converted to Celsius for manual approval."""
    return repair_fahrenheit(read_observations(spark, data_dir))


FAHRENHEIT_REPAIRS_SQL = f"""
    WITH convertible AS (
        SELECT * FROM observations WHERE temperature BETWEEN -40 AND 122 AND temperature <> 85 AND fetch_date NOTNULL),
    suspects AS (
        SELECT *
        FROM (SELECT station_id, fetch_date, median({sql.to_hundredths("temperature")}) AS mid FROM convertible GROUP BY 1, 2)
        WINDOW weeks AS (PARTITION BY station_id ORDER BY fetch_date RANGE BETWEEN 10 PRECEDING AND 10 FOLLOWING)
        QUALIFY count(*) OVER weeks >= 3 AND 3 * abs(mid - median(mid) OVER weeks)
            > greatest(3600, abs(5 * (mid - 3200) - 9 * median(mid) OVER weeks)))
    SELECT c.* REPLACE ({sql.ratio("CAST((temperature - 32) * 5000 AS BIGINT)", "9")} * 0.1 AS temperature),
           temperature AS reported_temperature
    FROM convertible c JOIN suspects USING (station_id, fetch_date)
    WHERE abs({sql.to_hundredths("c.temperature")} - mid) <= 2700"""
