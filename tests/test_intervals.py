import random

from pyspark.sql import functions as F

from skyledger.functions.clock import DAY
from skyledger.operators.intervals import BLOCK_WIDTHS, aggregate_over_intervals


def test_interval_aggregates_match_brute_force_for_all_lengths(spark):
    rng = random.Random(9)

    def sample_near_boundary(width: int) -> int:
        return rng.randrange(-3, 4) * width + rng.choice(
            [-1, 0, 0, 1, rng.randrange(width)]
        )

    points, intervals = [], []
    for width in (DAY, *BLOCK_WIDTHS):
        for centre in (0, 7 * width):
            points += [
                (
                    rng.randrange(2),
                    centre + sample_near_boundary(width),
                    rng.randrange(999),
                )
                for _ in range(60)
            ]
            endpoints = [
                sorted(centre + sample_near_boundary(width) for _ in range(2))
                for _ in range(60)
            ]
            intervals += [(rng.randrange(3), first, last) for first, last in endpoints]

    result = aggregate_over_intervals(
        spark.createDataFrame(
            [(n, *interval) for n, interval in enumerate(intervals)],
            "n int, station_id long, first long, last long",
        ),
        spark.createDataFrame(
            [(s, ts, v, v, v) for s, ts, v in points],
            "station_id long, at long, a int, b int, c int",
        ),
        {"a": F.sum, "b": F.min, "c": F.max},
    )
    values_by_interval = [
        [v for s, ts, v in points if s == station and first <= ts <= last]
        for station, first, last in intervals
    ]
    expected = [
        (sum(values), min(values), max(values)) if values else (None, None, None)
        for values in values_by_interval
    ]
    assert [(row.a, row.b, row.c) for row in result.orderBy("n").collect()] == expected
