from datetime import date

from skyledger.operators.staging import stage_observations
from skyledger.plans.catalog import build_data_dictionary, layer_names, publish_layers
from skyledger.plans.marts import Marts
from skyledger.settings import BY_STATION, TemperatureBounds
from skyledger.sources.declared import read_observations
from tests.awkward import awkward_tables
from tests.tables import assert_same_rows, append_source_file, make_constant_day, values

RUN_DATE = date(2024, 4, 9)


def test_new_session_sees_live_staging_view_documented_marts_and_lineage(
    spark, tmp_path, output_dir
):
    source = append_source_file(
        tmp_path / "it's here", awkward_tables()["observations"]
    )
    bounds = TemperatureBounds(-10.5, 35)
    marts = Marts(spark, output_dir, BY_STATION)
    marts.rebuild(read_observations(spark, source), RUN_DATE, bounds)
    spark.sql("CREATE SCHEMA `lasting`")
    spark.sql("CREATE VIEW lasting.other AS SELECT 1 AS one")
    for _ in range(2):
        publish_layers("lasting", source, marts)
    append_source_file(
        tmp_path / "it's here", make_constant_day("2024-04-10", 1, condition=None)
    )

    dashboard_session = spark.newSession()
    names = layer_names(marts)
    observations = read_observations(spark, source)
    layers = (
        observations,
        stage_observations(observations, bounds),
        marts.daily.read(),
        marts.trends.read(),
    )
    data_dictionary = build_data_dictionary(
        dashboard_session, "lasting", names
    ).collect()
    for name, upstream, layer_df in zip(names, (None, *names), layers):
        assert_same_rows(dashboard_session.table(f"lasting.{name}"), layer_df)
        arrow_table = layer_df.toArrow()
        expected = [
            (
                name,
                column,
                dtype,
                upstream,
                len(arrow_table),
                arrow_table[column].null_count,
            )
            for column, dtype in layer_df.dtypes
        ]
        assert [
            entry[:6] for entry in data_dictionary if entry.relation == name
        ] == expected
    assert all(
        entry.relation_description.strip() and entry.column_description.strip()
        for entry in data_dictionary
    )
    assert dashboard_session.catalog.getTable(f"lasting.{names[1]}").tableType == "VIEW"
    assert values(dashboard_session.table("lasting.other"), "one") == [1]
