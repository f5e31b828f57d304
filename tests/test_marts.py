from datetime import date

import pytest
from pyspark.sql.functions import lit

from skyledger.operators.checks import DataCheckFailed
from skyledger.plans.marts import STAGING_VIEW, Marts, register_staging_view
from skyledger.settings import BY_STATION, TemperatureBounds
from tests.faults import Crash, crash_before_publishing
from tests.tables import create_dataframe, make_constant_day, values

EARLIER = date(2024, 4, 8)
RUN_DATE = date(2024, 4, 9)


def days(spark, daily_means: dict):
    return create_dataframe(
        spark,
        [
            row
            for day, mean in daily_means.items()
            for row in make_constant_day(day, mean)
        ],
    )


def test_rebuild_overwrites_previous_data_and_views_expose_new_data(spark, output_dir):
    marts = Marts(spark, output_dir, BY_STATION)
    marts.rebuild(days(spark, {"2024-02-01": 1}), RUN_DATE)
    source_df = days(spark, {"2024-04-01": 2})
    marts.rebuild(source_df, RUN_DATE)
    marts.offer_views()
    register_staging_view(source_df)
    for view in (
        "daily_weather_summary_by_station",
        "weather_trends_by_station",
        STAGING_VIEW,
    ):
        assert values(
            spark.sql(f"SELECT DISTINCT data_date FROM {view}"), "data_date"
        ) == ["2024-04-01"]


def test_resume_completes_rebuild_that_crashed_between_tables(spark, output_dir):
    Marts(spark, output_dir).rebuild(
        days(spark, {"2024-01-09": 1, "2024-04-07": 2}), EARLIER
    )
    source_df = days(spark, {"2024-01-09": 1, "2024-04-07": 3, "2024-04-08": 4})
    with crash_before_publishing("weather_trends"), pytest.raises(Crash):
        Marts(spark, output_dir).rebuild(source_df, RUN_DATE)

    marts = Marts(spark, output_dir)
    assert values(marts.daily.read(), "avg_temperature") == ["1.00", "3.00", "4.00"]
    assert values(marts.trends.read(), "avg_temperature") == ["1.00", "2.00"]
    for _ in range(2):
        marts.resume(source_df, RUN_DATE)
        assert values(marts.trends.read(), "avg_temperature") == ["3.00", "4.00"]
        assert (marts.daily.version, marts.trends.version) == (2, 2)


def test_resume_with_different_bounds_rebuilds_both_tables(spark, output_dir):
    marts = Marts(spark, output_dir)
    source_df = days(spark, {"2024-04-07": 3, "2024-04-08": 40})
    marts.rebuild(source_df, RUN_DATE)
    marts.resume(source_df, RUN_DATE, TemperatureBounds(-10, 35))
    assert values(marts.trends.read(), "avg_temperature") == ["3.00"]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_backfill_overwrites_only_requested_date_range(spark, output_dir, grain):
    marts = Marts(spark, output_dir, BY_STATION, grain)
    marts.build_daily(
        days(
            spark, {"2024-02-01": 1, "2024-03-09": 1, "2024-03-10": 1, "2024-04-01": 1}
        ),
        RUN_DATE,
    )
    february_paths = marts.daily.folders(["2024-02-01"])
    corrected_df = days(
        spark,
        {
            "2024-02-01": 2,
            "2024-03-09": 2,
            "2024-03-10": 2,
            "2024-03-20": 2,
            "2024-04-02": 2,
        },
    )
    for _ in range(2):
        marts.backfill(corrected_df, date(2024, 3, 10), date(2024, 4, 1))
        assert dict(values(marts.daily.read(), "data_date", "avg_temperature")) == {
            "2024-02-01": "1.00",
            "2024-03-09": "1.00",
            "2024-03-10": "2.00",
            "2024-03-20": "2.00",
        }
    assert marts.daily.folders(["2024-02-01"]) == february_paths


def test_any_source_column_can_be_location_key(spark, output_dir):
    marts = Marts(spark, output_dir, ["city"])
    marts.rebuild(
        days(spark, {"2024-04-08": 1}).withColumn("city", lit("Exampleton")), RUN_DATE
    )
    assert values(marts.business_summary(), "city", "trend") == [
        ("Exampleton", "stable")
    ]


def test_business_summary_raises_on_empty_daily_table(spark, output_dir):
    marts = Marts(spark, output_dir)
    marts.rebuild(days(spark, {}), RUN_DATE)
    with pytest.raises(DataCheckFailed):
        marts.business_summary()
