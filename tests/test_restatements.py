from datetime import date

from skyledger.operators.corrections import find_restated_trends
from tests.tables import create_dataframe, make_reading, make_constant_day, values

RUN_DATE = date(2024, 4, 9)


def make_withdrawals(spark, ids: list[int]):
    delete_fields = {
        "change_kind": "delete",
        "station_id": 1,
        "changed_at": "2024-04-09 08:00",
    }
    return create_dataframe(
        spark,
        [
            {"change_id": i, "id": reading_id, **delete_fields}
            for i, reading_id in enumerate(ids)
        ],
        "observation_changes",
    )


def test_change_affects_only_matching_id(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, None]
    rows = [
        row
        for station_id in range(len(ids))
        for row in make_constant_day("2024-04-01", 5, 11, station_id=station_id)
    ]
    rows += [
        make_reading("2024-04-01 11:00", 5, id=reading_id, station_id=station_id)
        for station_id, reading_id in enumerate(ids)
    ]
    restated_df = find_restated_trends(
        create_dataframe(spark, rows),
        make_withdrawals(spark, [-(2**63), -1, 64, 2**63 - 1]),
        RUN_DATE,
    )
    assert values(restated_df, "station_id") == [0, 3, 6, 7]
