"""Physical plans have the pushdowns, shuffle counts and join strategies needed to scale."""

import re
from datetime import date

import pytest

from skyledger.operators.checks import freshness
from skyledger.queries.catalog import discover_queries
from skyledger.queries.inputs import read_usable_days
from skyledger.sources.declared import read_observations
from skyledger.sources.scratch import materialize

QUERIES = discover_queries()


@pytest.fixture
def plan_of(limit_broadcasts, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    limit_broadcasts("-1")
    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_filters_and_projections_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(read_usable_days(spark, small_dir))
    assert "GreaterThanOrEqual(temperature,-40.000)" in plan
    assert "condition" not in re.search(r"ReadSchema: .*", plan).group()
    assert "EqualTo(fetch_date,2024-04-08)" in plan_of(
        freshness(read_observations(spark, small_dir), date(2024, 4, 9))
    )


def test_trends_use_single_window_before_retention_filter(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["trend_retention"].run(spark, small_dir))
    assert (count_nodes(plan, "Window"), count_nodes(plan, "Expand")) == (1, 0)
    assert plan.index("2024-01-10") > plan.index(") Window")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_observations", 0),
        ("check_temperature_range", 1),
        ("deduplicate_readings", 1),
        ("daily_counts", 2),
        ("observation_gaps", 2),
        ("temperature_spikes", 2),
        ("rolling_24h_extremes", 2),
        ("hourly_gap_fill", 2),
        ("calendar_trends", 2),
        ("analog_weeks", 2),
        ("heat_and_frost_spells", 2),
        ("stuck_sensor_runs", 3),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, small_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name].run(spark, small_dir))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )


@pytest.mark.parametrize(
    "name", ["delivery_weather_at_departure", "delivery_temperature_exposure"]
)
def test_deliveries_join_by_hour_to_readings_aggregated_per_timestamp(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name].run(spark, small_dir))
    shuffle_keys = [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]
    assert shuffle_keys[:4] == [
        "station_id, day",
        "station_id, day",
        "station_id, at, lane",
        "station_id, lane, block",
    ]
    assert (
        len(shuffle_keys),
        count_nodes(plan, "Generate"),
        plan.count("observations.parquet"),
    ) == (5, 0, 1)


def test_quantiles_shuffle_only_one_sketch_per_region_and_month(
    spark, small_dir, plan_of, limit_broadcasts
):
    limit_broadcasts("10MB")
    plan = plan_of(QUERIES["approx_temperature_quantiles"].run(spark, small_dir))
    assert re.findall(r"hashpartitioning\((\w+)#\d+L, (\w+)", plan) == [
        ("region_id", "month_start")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "neighbour_consistency_check",
        "temperature_grid",
        "delivery_weather_at_departure",
        "delivery_temperature_exposure",
        "freshness_calendar",
        "region_tree_rollup",
        "feed_schema_drift",
    ],
)
def test_query_uses_equi_joins_without_broadcast(spark, small_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython",
        plan_of(QUERIES[name].run(spark, small_dir)),
    )


def test_materialize_keeps_size_estimates_realistic_across_iterative_joins(
    spark, capsys
):
    df = spark.range(1000)
    for _ in range(4):
        df = materialize(df.join(df.distinct(), "id", "full").join(df, "id", "full"))
    df.explain("cost")
    assert set(re.findall(r"sizeInBytes=\S+ (\w+)", capsys.readouterr().out)) == {"KiB"}
