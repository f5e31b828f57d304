"""One small edge case per query, with expected results calculated by hand rather than by a reference implementation."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta

import pytest
from pytest import approx

from skyledger.queries.catalog import discover_queries
from tests.tables import make_reading, make_constant_day, values, write_tables


@dataclass
class Example:
    tables: dict[str, list[dict]]
    columns: str
    expected: list
    where: str = "true"


def rows(columns: str, *row_tuples: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in row_tuples]


def days(first: str, *means: float | None, **fields) -> list[dict]:
    """Build the minimum readings for one usable day per mean, starting at ``first``. A mean of None skips that day."""
    daily_means = [
        (date.fromisoformat(first) + timedelta(offset), mean)
        for offset, mean in enumerate(means)
    ]
    return [
        row
        for day, mean in daily_means
        if mean is not None
        for row in make_constant_day(day, mean, 12, **fields)
    ]


def records(
    first: str, num_days: int, low: float, high: float, station_id: int = 1
) -> list[dict]:
    dates = (
        date.fromisoformat(first) + timedelta(offset) for offset in range(num_days)
    )
    return rows(
        "station_id record_date low_temp high_temp",
        *[(station_id, day, low, high) for day in dates],
    )


def make_stations_in_regions(*region_ids: int | None) -> list[dict]:
    return rows("station_id region_id", *enumerate(region_ids, start=1))


def climate_normals() -> Example:
    """Duplicate days use the minimum low and maximum high; sentinel values and rows with low > high are excluded."""
    archive = (
        records("2020-01-01", 1, -1, 3)
        + records("2020-01-01", 1, 0, 4)
        + records("2021-01-05", 1, 0, 0.1)
    )
    archive += records("2021-01-06", 1, -99.9, 5) + records("2021-01-07", 1, 6, 5)
    columns = "day_count year_count normal_mean p10_low p90_high frost_days"
    return Example(
        {"climate_archive": archive}, columns, [(2, 2, "0.78", "-1.0", "4.0", 1)]
    )


def seasonal_anomalies() -> Example:
    """The baseline window spans the year boundary, with ten days for January 1 but only nine for January 2."""
    tables = {
        "observations": days("2024-01-01", 3.01, 9),
        "climate_archive": records("2021-12-24", 11, 0, 2),
    }
    return Example(
        tables,
        "baseline_days anomaly anomaly_label",
        [(10, "2.01", "above_average"), (9, None, "unknown")],
    )


def record_breaking_days() -> Example:
    """Day 60 has insufficient history, ties don't break a record, and the previous record reports its earliest date."""
    archive = (
        records("2020-01-01", 31, 0, 5)
        + records("2021-01-01", 28, 0, 5)
        + records("2021-01-29", 1, 0, 6)
    )
    return Example(
        {"observations": days("2024-01-01", 6, 6.01, -1), "climate_archive": archive},
        "data_date record_kind previous_record previous_date",
        [
            ("2024-01-02", "high", "6.00", "2021-01-29"),
            ("2024-01-03", "low", "0.00", "2020-01-01"),
        ],
    )


def long_term_trend() -> Example:
    """Ten pairwise slopes are 0.1 per year and five are negative due to an outlier; a month with 19 days is excluded."""
    yearly_means = enumerate([1, 1.1, 1.2, 1.3, 1.4, -20], start=2015)
    archive = sum(
        (records(f"{year}-03-01", 20, mean, mean) for year, mean in yearly_means),
        records("2021-03-01", 19, 9, 9),
    )
    return Example(
        {"climate_archive": archive},
        "pair_count sign_sum slope_per_decade",
        [(15, 5, approx(1))],
    )


def frost_free_seasons() -> Example:
    """A low of exactly zero is frost-free; 60 such days qualify as a season, but 59 do not."""
    frost_rows = [
        row
        for day in ("2021-03-31", "2021-05-31", "2021-07-30")
        for row in records(day, 1, -0.1, 20)
    ]
    archive = (
        frost_rows + records("2021-04-01", 60, 0, 14) + records("2021-06-01", 59, 0, 14)
    )
    columns = "last_frost first_frost season_days growing_degree_days"
    return Example(
        {"climate_archive": archive},
        columns,
        [("2021-03-31", "2021-05-31", 60, "120.00")],
    )


def temperature_return_levels() -> Example:
    """Annual maxima of 30 to 34 have an L-scale of 1, and the ten-year Gumbel variate is 1.6732 above the mean variate."""
    archive = sum(
        (records(f"{2015 + n}-01-01", 300, -5, 30 + n) for n in range(5)),
        records("2020-01-01", 299, -9, 49),
    )
    expected = [
        ("cold", 5, approx(-5)),
        ("heat", 5, approx(32 + 1.6732 / math.log(2), abs=1e-3)),
    ]
    return Example(
        {"climate_archive": archive}, "extreme_kind year_count level_10y", expected
    )


def analog_weeks() -> Example:
    """When two weeks tie on distance, the later one ranks first, even if it has no next-day data."""
    observations = days("2024-01-01", 3, 1, 1, 1, 1, 1, 1, 3, None, 1, 1, 1, 1, 1, 1, 1)
    expected = [("2024-01-08", "4.0000", None), ("2024-01-07", "4.0000", "3.00")]
    return Example(
        {"observations": observations},
        "analog_end squared_distance next_day_avg",
        expected,
    )


def heat_and_frost_spells() -> Example:
    """30.004 rounds to 30 and ends a heat wave; a date gap splits four frost days into two runs below the minimum length."""
    observations = days("2024-02-28", 31, 35, 35, 30.004, 31, -1, -1, None, -1, -1)
    expected = [("heat", "2024-02-28", "2024-03-01", "2024-02-29")]
    return Example(
        {"observations": observations},
        "spell_kind start_date end_date peak_date",
        expected,
    )


def smoothed_daily_temperature() -> Example:
    """An error of 40 is clipped to 8 with weight 1/4; two days later, an error of 28 is clipped to 16 with weight 7/16."""
    expected = [(None, 0), (1, approx(2)), (2, approx(9))]
    return Example(
        {"observations": days("2024-01-01", 0, 40, None, 30)},
        "gap_days smoothed",
        expected,
    )


def diurnal_profile() -> Example:
    """The monthly mean of 2 is averaged over readings, not hours; ties for the warmest hour go to the earlier one."""
    observations = [
        make_reading(f"2024-01-01 0{hour}:30", value)
        for hour, value in ((1, -0.004), (1, 0), (5, 4), (7, 4))
    ]
    expected = [(1, 1, "-2.00", False), (5, 0, "2.00", True), (7, 0, "2.00", False)]
    return Example(
        {"observations": observations},
        "observation_hour freezing_count departure is_warmest",
        expected,
    )


def local_day_summary() -> Example:
    """At UTC+5:45, daytime runs from 00:15 to 12:15 UTC (end exclusive), and the local date changes at 18:15 UTC."""
    times = ("00:14", "00:15", "12:14", "12:15", "18:15")
    tables = {
        "observations": [
            make_reading(f"2024-03-10 {time}", 2**index)
            for index, time in enumerate(times)
        ],
        "stations": rows("station_id utc_offset_minutes", (1, 345)),
    }
    expected = [("2024-03-10", "3.00", "4.50"), ("2024-03-11", None, "16.00")]
    return Example(tables, "local_date daytime_avg night_avg", expected)


def condition_transitions() -> Example:
    """Each hour uses its most severe condition, ignoring case and padding; transitions don't span an unknown hour."""
    conditions = [
        (0, "sun"),
        (1, "\tSUN "),
        (2, "sun"),
        (2, "Hail"),
        (3, "odd"),
        (4, "sun"),
    ]
    tables = {
        "observations": [
            make_reading(f"2024-01-01 0{hour}:00", 1, condition=text)
            for hour, text in conditions
        ],
        "condition_terms": rows(
            "term condition_family severity", ("sun", "clear", 0), ("hail", "storm", 4)
        ),
    }
    return Example(
        tables,
        "from_family to_family probability",
        [("clear", "clear", 0.5), ("clear", "storm", 0.5)],
    )


def dashboard_cube() -> Example:
    """The unknown region and the grand total both have a null region_id; a station with two months of data counts once."""
    observations = [
        make_reading("2024-01-06", 1),
        make_reading("2024-02-05", 2),
        make_reading("2024-02-05", 6, station_id=9),
    ]
    return Example(
        {"observations": observations, "stations": make_stations_in_regions(7)},
        "rollup_level region_id station_count avg_temperature",
        [(3, None, 1, "6.00"), (3, 7, 1, "1.50"), (7, None, 2, "3.00")],
        where="rollup_level IN (3, 7)",
    )


def regional_extreme_days() -> Example:
    """Ties are broken by earlier date, then lower station ID; stations without a region are not ranked."""
    observations = days("2024-01-01", 5, 5) + days("2024-01-01", 5, 9, station_id=2)
    observations += days("2024-01-01", 40, station_id=3)
    expected = [(2, "2024-01-02"), (1, "2024-01-01"), (2, "2024-01-01")]
    tables = {
        "observations": observations,
        "stations": make_stations_in_regions(7, 7, None),
    }
    return Example(
        tables, "station_id data_date", expected, where="extreme_kind = 'warmest'"
    )


def regional_range_check() -> Example:
    """Each limit comes from the region or its nearest ancestor that sets it, else the default; limits are inclusive."""
    hierarchy = [(1, None, -5, 10), (2, 1, None, 20), (3, 2, None, None)]
    regions = rows("region_id parent_id min_daily_avg max_daily_avg", *hierarchy)
    observations = days("2024-01-01", -5, -5.01, 20, 20.01)
    return Example(
        {
            "observations": observations,
            "stations": make_stations_in_regions(3),
            "climate_regions": regions,
        },
        "avg_temperature max_daily_avg max_daily_range violation",
        [
            ("-5.01", "20.00", "40.00", "too_cold"),
            ("20.01", "20.00", "40.00", "too_hot"),
        ],
    )


def region_tree_rollup() -> Example:
    """Stations are weighted equally at every level, and a region that is its own parent is counted once."""
    observations = [
        row
        for station_id in (1, 2, 3)
        for row in days("2024-01-01", 3 * station_id - 3, station_id=station_id)
    ]
    regions = rows("region_id parent_id", (1, 1), (2, 1))
    tables = {
        "observations": observations,
        "stations": make_stations_in_regions(1, 2, 2),
        "climate_regions": regions,
    }
    return Example(
        tables,
        "region_depth station_count avg_temperature",
        [(1, 3, "3.00"), (2, 2, "4.50")],
    )


def temperature_grid() -> Example:
    """Inverse distance weighting works across the antimeridian: twice the distance gives a quarter of the weight."""
    tables = {
        "observations": days("2024-01-01", 0) + days("2024-01-01", 10, station_id=2),
        "stations": rows(
            "station_id latitude longitude", (1, 0.0, 179.99), (2, 0.0, -179.98)
        ),
    }
    return Example(
        tables,
        "grid_lat grid_lon station_count temperature",
        [("0.00", "-180.00", 2, approx(2))],
    )


def degree_days() -> Example:
    """Year-to-date totals reset in January and carry over a month with no data."""
    observations = days("2023-12-31", 5, 14.5, 15) + days("2024-03-01", 13, 25, 26.25)
    columns = "heating_degree_days heating_year_to_date cooling_year_to_date"
    expected = [
        ("10.00", "10.00", "0.00"),
        ("0.50", "0.50", "0.00"),
        ("2.00", "2.50", "1.25"),
    ]
    return Example({"observations": observations}, columns, expected)


def energy_by_assessment() -> Example:
    """Meter-days deduplicate to the highest reading; negatives are dropped, but zeros and days without weather are kept."""
    usage = [
        (1, "2024-01-05", 2),
        (1, "2024-01-05", 3.01),
        (2, "2024-01-05", 0),
        (3, "2024-01-05", -1),
    ]
    usage_rows = [
        {**row, "station_id": 1}
        for row in rows("meter_id usage_date kwh", *usage, (1, "2024-01-06", 7))
    ]
    return Example(
        {"observations": days("2024-01-05", 15), "energy_usage": usage_rows},
        "assessment day_type meter_days avg_kwh",
        [("cold", "weekday", 2, "1.51"), ("unknown", "weekend", 1, "7.00")],
    )


def load_reconciliation() -> Example:
    """Each station covers one verdict; rows_sent is summed over successful loads unless any of the values is null."""
    loads = [
        (1, "failed", 5),
        (3, "success", 1),
        (3, "success", None),
        (4, "success", 1),
        (4, "success", 1),
    ]
    loads = rows(
        "station_id load_state rows_sent",
        *loads,
        (5, "success", 0),
        (6, "success", 1),
        (6, "running", 9),
    )
    tables = {
        "observations": [
            make_reading("2024-01-01", None, station_id=station_id)
            for station_id in range(2, 7)
        ],
        "load_runs": [{**load, "fetch_date": "2024-01-01"} for load in loads],
    }
    return Example(
        tables,
        "verdict",
        ["not_loaded", "unconfirmed", "unknown", "shortfall", "surplus", "match"],
    )


def freshness_calendar() -> Example:
    """Passing days before the station opened are ignored, and a date with no observations still gets a row."""
    tables = {
        "observations": days("2024-04-04", 1, None, 1)
        + make_constant_day("2024-04-08", 99, 11),
        "stations": rows("station_id opened_on", (1, "2024-04-05")),
    }
    return Example(
        tables,
        "status days_since_pass",
        [("fail", None), ("pass", 0), ("fail", 1), ("warn", 2)],
    )


def ingestion_lag_percentiles() -> Example:
    """A lag of -0.5 seconds floors to -1, the median of four values is the second, and arrival at exactly 03:00 is late."""
    ingestion_times = (
        "2024-01-01 11:59:59.5",
        "2024-01-01 12:00:10.9",
        "2024-01-02 02:59:59",
        "2024-01-02 03:00:00",
    )
    observations = [
        make_reading("2024-01-01 12:00", None, created_at=time)
        for time in (*ingestion_times, None)
    ]
    columns = "row_count p50_seconds p95_seconds late_rows future_rows"
    return Example({"observations": observations}, columns, [(4, 10, 15 * 3600, 1, 1)])


def source_column_profile() -> Example:
    """Value counts are case- and whitespace-sensitive; they include empty strings but exclude nulls, however frequent."""
    conditions = ("Fog", "Fog", "fog", "Fog ", "", None, None, None)
    observations = [
        make_reading("2024-01-01", 1, condition=text, id=None) for text in conditions
    ]
    return Example(
        {"observations": observations},
        "column_name null_count distinct_count single_count top_count",
        [("condition", 3, 4, 3, 2), ("id", 8, 0, 0, 0)],
        where="column_name IN ('id', 'condition')",
    )


def station_quality_scorecard() -> Example:
    """Two stations tie for rank 1, so the next has rank 3; a missing day lowers a station's score."""
    observations = days("2024-01-01", 1) * 2 + days("2024-01-01", 1, station_id=2)
    observations += days("2024-01-01", 1, None, 1, station_id=3) + days(
        "2024-01-01", 99, station_id=4
    )
    expected = [
        (12, 0, "100.00", 1),
        (0, 0, "100.00", 1),
        (0, 1, "66.67", 3),
        (0, 0, "0.00", 4),
    ]
    columns = "repeated_readings missing_days usable_percent quality_rank"
    return Example({"observations": observations}, columns, expected)


def check_station_references() -> Example:
    """Service dates are inclusive; if they are reversed, one row is flagged both before opening and after closing."""
    service_periods = [
        (1, "2024-01-02", "2023-12-31"),
        (2, "2024-01-01", "2024-01-01"),
        (3, None, None),
    ]
    tables = {
        "observations": [
            make_reading("2024-01-01", None, station_id=station_id)
            for station_id in (1, 2, 9, 9)
        ],
        "stations": rows("station_id opened_on closed_on", *service_periods),
    }
    expected = [
        (1, "after_closing", 1),
        (1, "before_opening", 1),
        (3, "never_reported", 0),
        (9, "unknown_station", 2),
    ]
    return Example(tables, "station_id problem row_count", expected)


def deduplicate_readings() -> Example:
    """The latest valid version is kept, with ties broken by highest ID; a null created_at sorts last."""
    versions = [
        (9, 1, None),
        (2, 2, "2024-01-02"),
        (1, 3, "2024-01-02"),
        (5, 85, "2024-01-03"),
    ]
    observations = [
        make_reading("2024-01-01", value, id=row_id, created_at=time)
        for row_id, value, time in versions
    ]
    return Example(
        {"observations": observations}, "id temperature copies", [(2, "2.000", 3)]
    )


def feed_schema_drift() -> Example:
    """A duplicated synthetic message counts once; null is a JSON type, nested fields are omitted, and any unit is accepted."""
    body = '{"unit":"K","x":1,"x":2,"readings":[{"temperature":1,"wind":{"time":2}},{"temperature":null},7]}'
    messages = rows(
        "message_id station_id received_at body", *[(1, 1, "2024-04-10", body)] * 2
    )
    expected = [
        ("temperature", "null", 1, False),
        ("temperature", "number", 1, True),
        ("wind", "object", 1, False),
    ]
    return Example(
        {"feed_messages": messages},
        "field_name json_type reading_count is_declared",
        expected,
    )


def approx_frequent_conditions() -> Example:
    """A condition in 2 of 200 rows after trimming spaces just meets the frequency threshold; nulls are excluded."""
    conditions = ["Fog", " Fog ", "\tFog", *["Sun"] * 197, *[None] * 50]
    observations = [
        make_reading("2024-01-01", 1, condition=text) for text in conditions
    ]
    expected = [("Fog", 2, 200), ("Sun", 197, 200)]
    return Example(
        {"observations": observations},
        "weather_condition estimated_count month_total",
        expected,
    )


def _make_late_rows() -> dict[str, list[dict]]:
    ingestion_times = {
        1: "2024-01-02 02:59:59",
        2: "2024-01-02 03:00",
        6: "2024-01-03 01:00",
        40: None,
    }
    late_rows = [
        make_reading("2024-01-01", value, created_at=time)
        for value, time in ingestion_times.items()
    ]
    return {
        "observations": [*late_rows, make_reading("2024-01-01 12:00", 0, station_id=2)]
    }


def daily_summary_history() -> Example:
    """A row ingested at exactly 03:00 misses the cutoff and is processed in the next run along with a later row."""
    expected = [("2024-01-02", "2024-01-03", "1.00"), ("2024-01-03", None, "3.00")]
    return Example(
        _make_late_rows(),
        "valid_from valid_to avg_temperature",
        expected,
        where="station_id = 1",
    )


def late_arrival_profile() -> Example:
    """One station-day is final after the first nightly run; the second run revises the other by two rows and two degrees."""
    columns = "nights_after readings_added new_days largest_revision settled_percent"
    return Example(
        _make_late_rows(),
        columns,
        [(1, 2, 2, None, "50.00"), (2, 2, 0, "2.00", "100.00")],
    )


EXAMPLES = {name: globals()[name] for name in discover_queries() if name in globals()}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected examples concurrently, since queries on tables this small spend most of their time waiting."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list:
        example = EXAMPLES[name]()
        result = discover_queries()[name].run(
            spark.newSession(), write_tables(base_dir / name, **example.tables)
        )
        return values(result.filter(example.where), *example.columns.split())

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_worked_example
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_example, name) for name in selected_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert results[name].result() == EXAMPLES[name]().expected
