"""Apply change log corrections to the source and measure how they and late-arriving rows affect published marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count_if,
    datediff,
    explode,
    getbit,
    hour,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from skyledger.functions.bits import BITSET_WIDTH, bitset_agg
from skyledger.functions.clock import first_run_date_after
from skyledger.functions.exact import (
    STATISTIC_TYPE,
    floor_divide,
    from_hundredths,
    mean_from_sum,
    round_divide,
    sum_hundredths,
)
from skyledger.functions.labels import quality_flag
from skyledger.operators.daily import (
    aggregate_by_condition,
    merge_totals,
    summarize_totals,
)
from skyledger.operators.days import DAY_KEY
from skyledger.operators.joins import skew_safe_left_join, anti_join
from skyledger.operators.partitions import spread
from skyledger.operators.staging import stage_observations
from skyledger.operators.trends import compute_trends
from skyledger.settings import POOLED
from skyledger.sources.declared import OBSERVATION_COLUMNS
from skyledger.sources.scratch import materialize

SUPPORTED_CHANGE_TYPES = ("upsert", "delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per id, regardless of log order. Ties go to the highest ``change_id``."""
    order_columns = ["changed_at", "change_id"]
    payload_columns = [
        column for column in changes.columns if column not in ("id", *order_columns)
    ]
    return (
        changes.filter(col("change_kind").isin(*SUPPORTED_CHANGE_TYPES))
        .groupBy("id")
        .agg(F.max(struct(*order_columns, *payload_columns)).alias("winner"))
        .select("id", "winner.*")
    )


def get_unsupported_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct log entries with an unsupported change type, for manual review."""
    return changes.filter(~col("change_kind").isin(*SUPPORTED_CHANGE_TYPES)).distinct()


def get_upserted_rows(latest_changes: DataFrame) -> DataFrame:
    """Convert the upserts in ``latest_changes`` to rows with the source schema."""
    upserts = latest_changes.filter(col("change_kind") == "upsert")
    return upserts.withColumnRenamed("changed_at", "created_at").select(
        *OBSERVATION_COLUMNS
    )


def apply_changes(observations: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the corrected source: drop all rows of each changed id, then add one row per upsert."""
    return anti_join(observations, latest_changes.select("id")).unionByName(
        get_upserted_rows(latest_changes)
    )


def find_stale_days(
    stored: DataFrame, current: DataFrame, keys: Sequence[str] = POOLED
) -> DataFrame:
    """Find the days that need a backfill because the ``stored`` daily mart differs from the ``current`` one.

    Each day is reported as ``missing`` (only in ``current``), ``orphaned`` (only in ``stored``) or ``outdated``
    (the columns listed in ``changed_columns`` differ).
    """
    join_keys = [*keys, "data_date"]
    columns = sorted(stored.drop(*join_keys).columns)
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *[when(~old[column].eqNullSafe(new[column]), column) for column in columns]
    )
    return (
        stored.select(*join_keys, struct(*columns).alias("old"))
        .join(
            current.select(*join_keys, struct(*columns).alias("new")), join_keys, "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            when(old.isNull(), "missing")
            .when(new.isNull(), "orphaned")
            .otherwise("outdated")
            .alias("finding"),
            old.total_observations.alias("stored_observations"),
            new.total_observations.alias("source_observations"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def _tag_row_versions(observations: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Union the source and upserted rows, tagging each with its version: ``old``, ``new`` or ``both``.

    Ids are joined in blocks. This shrinks the change lookup table and keeps rows that were stored together adjacent
    in a shuffle, where they compress well.
    """
    block = floor_divide(col("id"), BITSET_WIDTH)
    bit_index = pmod("id", lit(BITSET_WIDTH)).cast("int")
    bitsets = materialize(
        latest_changes.groupBy(block.alias("id_block")).agg(
            bitset_agg(bit_index).alias("changed_ids")
        )
    )
    return (
        skew_safe_left_join(
            observations.withColumn("id_block", block), bitsets, "id_block"
        )
        .withColumn(
            "version",
            when(getbit("changed_ids", bit_index) == 1, "old").otherwise("both"),
        )
        .drop("id_block", "changed_ids")
        .unionByName(
            get_upserted_rows(latest_changes).withColumn("version", lit("new"))
        )
    )


def find_restated_trends(
    observations: DataFrame, changes: DataFrame, run_date: date
) -> DataFrame:
    """Find the per-station trends mart rows that the changes would add, remove or update, directly or indirectly.

    Readings are aggregated once, and only the aggregates are split into old and new versions of the daily mart. Trends
    are then computed for both versions of the affected stations together. As the source grows, both steps scale the
    number of tasks rather than the task size.
    """
    keys = ("station_id", "version")
    version = col("version")
    carry_columns = ["is_changed"]
    staged = stage_observations(
        _tag_row_versions(observations, materialize(get_latest_changes(changes))),
        keys=keys,
    )
    totals = aggregate_by_condition(
        spread(staged, observations.count() + changes.count(), *DAY_KEY), keys
    )
    versions = when(version == "both", lit(["old", "new"])).otherwise(array(version))
    versioned_totals = totals.withColumn("is_changed", version != "both").withColumn(
        "version", explode(versions)
    )
    daily = materialize(
        summarize_totals(
            merge_totals(versioned_totals, keys, carry_columns), keys, carry_columns
        )
    )
    affected = (
        spread(daily, daily.count(), "station_id")
        .withColumn(
            "is_changed", F.max("is_changed").over(Window.partitionBy("station_id"))
        )
        .filter("is_changed")
    )
    trends = compute_trends(affected, run_date, keys)

    values = struct(
        *[column for column in trends.columns if column not in (*DAY_KEY, "version")]
    )
    pivoted = trends.groupBy(*DAY_KEY).agg(
        *[F.max(when(version == v, values)).alias(v) for v in ("old", "new")]
    )
    old, new = col("old"), col("new")
    return pivoted.filter(~old.eqNullSafe(new)).select(
        *DAY_KEY,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("restatement"),
        *[
            col(side)[column].alias(f"{side}_{column}")
            for column in ("avg_temperature", "rolling_avg_7day", "daily_trend")
            for side in ("old", "new")
        ],
    )


def build_day_versions(readings: DataFrame) -> DataFrame:
    """Build the version history of each station-day, with one version per nightly run that saw new rows for it.

    Rows are aggregated by the run that first saw them and then accumulated, so no run has to be replayed.
    """
    arrivals = (
        readings.filter(col("created_at").isNotNull())
        .groupBy(
            "station_id",
            col("fetch_date").alias("data_date"),
            first_run_date_after(col("created_at")).alias("valid_from"),
        )
        .agg(
            F.count("*").alias("readings"),
            sum_hundredths(col("temperature")).alias("total"),
            bitset_agg(hour("observation_date")).alias("hours"),
        )
    )
    version_window = Window.partitionBy(*DAY_KEY).orderBy("valid_from")
    versions = arrivals.select(
        *DAY_KEY,
        row_number().over(version_window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        F.sum("readings").over(version_window).alias("total_observations"),
        bit_count(bit_or("hours").over(version_window))
        .cast("long")
        .alias("unique_hours_observed"),
        F.sum("total").over(version_window).alias("total"),
    )
    return versions.withColumns(
        {
            "avg_temperature": mean_from_sum(col("total"), col("total_observations")),
            "data_quality_flag": quality_flag(col("unique_hours_observed")),
        }
    ).drop("total")


def profile_late_arrivals(versions: DataFrame) -> DataFrame:
    """Summarize the changes in :func:`build_day_versions` output by the number of nights since collection.

    ``settled_percent`` is the cumulative share of station-days that have reached their final version by that night,
    which indicates the lookback a backfill needs. The result has one row per delay, so the date range bounds its size.
    """
    version_window = Window.partitionBy(*DAY_KEY).orderBy("valid_from")
    mean = col("avg_temperature")
    count = col("total_observations")
    settled_days = col("settled_days")
    stats_by_delay = (
        versions.withColumns(
            {
                "added": count - lag(count, 1, 0).over(version_window),
                "revision": mean - lag(mean).over(version_window),
            }
        )
        .groupBy(datediff("valid_from", "data_date").alias("nights_after"))
        .agg(
            F.sum("added").alias("readings_added"),
            count_if(col("version_no") == 1).alias("new_days"),
            F.count("revision").alias("revised_days"),
            F.max(F.abs("revision")).cast(STATISTIC_TYPE).alias("largest_revision"),
            count_if(col("valid_to").isNull()).alias("settled_days"),
        )
    )
    running_window = Window.orderBy("nights_after")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = round_divide(
        10_000 * F.sum(settled_days).over(running_window),
        F.sum(settled_days).over(total_window),
    )
    return stats_by_delay.withColumn(
        "settled_percent", from_hundredths(share, "decimal(5,2)")
    ).drop("settled_days")
