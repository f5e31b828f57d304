import random
from collections import defaultdict
from datetime import date

import pytest
from skyledger.operators.components import connected_components
from skyledger.queries import spatial as queries
from tests import brute_force
from tests.comparison import assert_matches_sql
from tests.tables import make_constant_day, values, write_tables


def register(coordinates, **fields) -> list[dict]:
    return [
        {"station_id": i, "latitude": lat, "longitude": lon, **fields}
        for i, (lat, lon) in enumerate(coordinates)
    ]


def assert_rows(result_df, expected: set[tuple]) -> None:
    rows = [tuple(row) for row in result_df.collect()]
    assert (set(rows), len(rows)) == (expected, len(expected))


@pytest.fixture(scope="module")
def city_dir(tmp_path_factory):
    """A city dataset wider than the search radius, with a dense centre, many co-located stations and a long outlying chain."""
    rng = random.Random(5)
    coordinates = [
        (rng.gauss(50, stddev), rng.gauss(8, stddev))
        for stddev in (0.00002, 0.02, 0.3)
        for _ in range(60)
    ]
    coordinates += [(50.1, 8.1)] * 70 + [(50.5 + 0.2 * step, 8.0) for step in range(8)]
    stations = [
        {**row, "closed_on": rng.choice([None, None, "2024-01-01"])}
        for row in register(coordinates)
    ]
    observations = [
        row
        for station_id, (latitude, _) in enumerate(coordinates)
        for day, frost_probability in enumerate(
            (0.9, 0.02, 0.0, 0.1, 0.0, 0.5), start=1
        )
        if day in (1, 6) or (latitude < 50.4 and rng.random() < 0.7)
        for row in make_constant_day(
            date(2024, 4, day),
            round(20 * (rng.random() - frost_probability), 1),
            12,
            station_id=station_id,
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("city"), stations=stations, observations=observations
    )


def test_nearest_stations_match_sql_on_dense_city(spark, city_dir):
    assert_matches_sql(
        queries.nearest_stations(spark, city_dir),
        queries.NEAREST_STATIONS_SQL,
        city_dir,
    )


def test_frost_outbreaks_match_brute_force_flood_fill(spark, data_dir):
    assert_rows(
        queries.frost_outbreaks(spark, data_dir), brute_force.frost_outbreaks(data_dir)
    )


def test_spatial_gap_fill_matches_brute_force(spark, data_dir):
    assert_rows(
        queries.spatial_gap_fill(spark, data_dir),
        brute_force.spatial_gap_fill(data_dir),
    )


def test_nearest_stations_handles_antipodal_points(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, stations=register([(10.0, 20.0), (-10.0, -160.0)])
    )
    neighbours = values(
        queries.nearest_stations(spark, input_dir), "neighbour_id", "distance_km"
    )
    assert neighbours == [
        (1, pytest.approx(20015.087, abs=0.001)),
        (0, pytest.approx(20015.087, abs=0.001)),
    ]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1000)] + [(-1, -n) for n in range(1, 300)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    adjacency = defaultdict(list)
    nodes_by_component = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.find_connected_components(adjacency, adjacency.get))
    )
