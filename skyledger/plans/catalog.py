"""Expose the source, staging view and marts to SQL users under stable names, with descriptions and lineage.

All four layers are catalog views. They store no data, and each is replaced atomically.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from skyledger.operators.staging import build_staging_sql
from skyledger.plans.descriptions import COLUMN_DESCRIPTIONS, LAYER_DESCRIPTIONS
from skyledger.plans.marts import STAGING_VIEW, Marts
from skyledger.sources.declared import read_observations
from skyledger.sources.files import Folder
from skyledger.sources.published import quote_identifier

UPSTREAM_PROPERTY = "depends_on"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def layer_names(marts: Marts) -> tuple[str, ...]:
    """Return the default names of the source, staging view, daily table and trends table."""
    return (
        f"observations{marts.suffix}",
        f"{STAGING_VIEW}{marts.suffix}",
        marts.daily_name,
        marts.trends_name,
    )


def publish_layers(
    schema: str, input_dir: str, marts: Marts, names: Sequence[str] | None = None
) -> None:
    """Create or replace the views for the four layers in ``schema``. Call this after every build.

    The source and staging views always read the current source files. Each mart view is pinned to the version
    published at the time of the call, and is skipped if there is none.
    """
    spark, names = marts.daily.spark, names or layer_names(marts)
    relations = [
        f"{quote_identifier(schema)}.{quote_identifier(name)}" for name in names
    ]
    source_path = quote_identifier(
        f"{Folder(spark, input_dir).uri}/observations.parquet"
    )
    queries = [
        f"SELECT {', '.join(read_observations(spark, input_dir, marts.keys).columns)} FROM parquet.{source_path}",
        build_staging_sql(relations[0], marts.bounds, marts.keys),
        *(table.as_sql() for table in (marts.daily, marts.trends) if table.version),
    ]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}")
    for relation, query, description, upstream in zip(
        relations, queries, LAYER_DESCRIPTIONS, [None, *names]
    ):
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} COMMENT {_quote_literal(COLUMN_DESCRIPTIONS[name])}"
            for name in spark.sql(query).columns
        )
        lineage_ddl = (
            f"TBLPROPERTIES ({_quote_literal(UPSTREAM_PROPERTY)} = {_quote_literal(upstream)})"
            if upstream
            else ""
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {relation} ({columns_ddl}) COMMENT {_quote_literal(description)} {lineage_ddl} AS {query}"
        )


def _describe_relation(spark: SparkSession, schema: str, name: str) -> DataFrame:
    relation = f"{quote_identifier(schema)}.{quote_identifier(name)}"
    df = spark.table(relation)
    description = spark.catalog.getTable(relation).description
    upstream = dict(spark.sql(f"SHOW TBLPROPERTIES {relation}").collect()).get(
        UPSTREAM_PROPERTY
    )
    entries = [
        struct(
            lit(name).alias("relation"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(upstream).cast("string").alias(UPSTREAM_PROPERTY),
            count("*").alias("row_count"),
            count_if(df[quote_identifier(field.name)].isNull()).alias("null_count"),
            lit(description).cast("string").alias("relation_description"),
            lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
        )
        for field in df.schema
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def build_data_dictionary(
    spark: SparkSession, schema: str, names: Sequence[str]
) -> DataFrame:
    """Return catalog metadata, row count and null count for every column, scanning each named relation once."""
    return reduce(
        DataFrame.union, [_describe_relation(spark, schema, name) for name in names]
    )
