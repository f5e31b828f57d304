"""Brute-force reference implementations for jobs that have no SQL equivalent."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from skyledger.queries import sql_parts as sql
from tests.comparison import connect


def find_connected_components(
    nodes: Iterable[Hashable], get_adjacent: Callable[[Hashable], Iterable[Hashable]]
) -> list[list]:
    """Find connected components using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        components.append([unvisited.pop()])
        for node in components[-1]:
            discovered = unvisited.intersection(get_adjacent(node))
            unvisited -= discovered
            components[-1].extend(discovered)
    return components


def _load_daily_values_and_neighbours(data_dir: str, column: str) -> tuple[dict, dict]:
    connection = connect(data_dir)
    neighbours = defaultdict(list)
    for station, neighbour in connection.execute(
        f"SELECT * FROM {sql.NEIGHBOUR_PAIRS}"
    ).fetchall():
        neighbours[station].append(neighbour)
    query = f"SELECT station_id, data_date, {column} FROM {sql.USABLE} JOIN {sql.LOCATED_STATIONS} USING (station_id)"
    return {
        (station, day): value
        for station, day, value in connection.execute(query).fetchall()
    }, neighbours


def frost_outbreaks(data_dir: str) -> set[tuple]:
    lows, neighbours = _load_daily_values_and_neighbours(data_dir, "lowest_reading")

    def get_adjacent(node):
        station, day = node
        return [
            (station, day - timedelta(1)),
            (station, day + timedelta(1)),
            *[(n, day) for n in neighbours[station]],
        ]

    return {
        (
            *min((day, station) for station, day in component),
            max(day for _, day in component),
            len(component),
            len({station for station, _ in component}),
            min(lows[node] for node in component),
        )
        for component in find_connected_components(
            [node for node, low in lows.items() if low < 0], get_adjacent
        )
    }


def spatial_gap_fill(data_dir: str) -> set[tuple]:
    averages, neighbours = _load_daily_values_and_neighbours(
        data_dir, "avg_temperature"
    )
    dates_by_station = defaultdict(list)
    for station, day in averages:
        dates_by_station[station].append(day)
    gaps = {
        (station, min(dates) + timedelta(offset))
        for station, dates in dates_by_station.items()
        for offset in range((max(dates) - min(dates)).days)
    } - set(averages)
    rows, iteration = set(), 0
    while True:
        iteration += 1
        donors = {
            (s, day): [averages[n, day] for n in neighbours[s] if (n, day) in averages]
            for s, day in gaps
        }
        if not any(donors.values()):
            return rows | {(*gap, None, None, 0) for gap in gaps}
        for gap, donor_values in donors.items():
            if donor_values:
                averages[gap] = (sum(donor_values) / len(donor_values)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                rows.add((*gap, averages[gap], iteration, len(donor_values)))
                gaps.remove(gap)
