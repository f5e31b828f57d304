"""Edge-case data for a small station network: ties, nulls, duplicates, boundary values, poles and cycles.

All data is synthetic, including the deliberately malformed provider responses.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from functools import cache

from tests.tables import make_reading

CONDITIONS = [
    *[
        "Light rain",
        "light snow",
        " Full sun ",
        "\tTHICK FOG\N{NO-BREAK SPACE}",
        "Sleet",
        "Grey sky",
    ]
    * 3,
    *[None, "", "  ", "null", 'a "b", c\\\r\nd', "THIC\N{KELVIN SIGN} FOG"],
    *["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"],
    *["\N{FULLWIDTH TILDE}", "\N{CLOUD WITH RAIN}"],
]
EDGE_TEMPERATURES = (
    "-40 -40.001 50 50.001 0 -0.004 -0.005 10 10.004 20.005 30 30.004".split()
)
CONDITION_TERMS = [
    ("light rain", "rain", 1),
    ("light snow", "snow", 2),
    ("sleet", "ice", 2),
    ("full sun", "clear", 0),
    ("grey sky", "cloud", 1),
    ("thick fog", "fog", 3),
]

# A cluster across the antimeridian with co-located stations, a cluster at the North Pole, a chain along a meridian,
# an isolated station, and two stations with missing or invalid coordinates.
STATION_COORDINATES = [
    *[(10.0, 179.99), (10.0, -179.95), (10.05, 180.0), (10.05, -180.0), (10.0, 179.99)],
    *[(89.95, 0.0), (89.95, 180.0), (90.0, 45.0), (89.8, -90.0)],
    *[(-45.0 + 0.2 * step, 7.0) for step in range(4)],
    *[(0.0, 0.0), (None, 5.0), (120.0, 45.0)],
]
REPORTING_STATION_IDS = [*range(1, len(STATION_COORDINATES) + 1), 99]


def _date_range(start_date: str, end_date: str) -> list[date]:
    start = date.fromisoformat(start_date)
    return [
        start + timedelta(days)
        for days in range((date.fromisoformat(end_date) - start).days + 1)
    ]


def _generate_daily_observations(
    rng: random.Random, station: int, day: date
) -> list[dict]:
    baseline = rng.choice([-35, -3, -3, -1, 0, 2, 5, 8, 15, 25, 31, 31, 46])
    start = datetime.combine(day, time.min) - timedelta(hours=station % 3 * 2)
    is_stuck = rng.random() < 0.3
    rows = []
    for hour in rng.sample(
        range(24),
        rng.choice([0, 1, 11, 12, 19, 20, 24, 24, 24] if station > 2 else [20, 24]),
    ):
        minutes = (
            [0] if station > 1 else [0, 0, 30, rng.randrange(60), rng.random() * 60]
        )
        for minute in minutes:
            noise = (
                0
                if is_stuck
                else rng.choice([0, 0, 0.005, -0.005, 0.25, 1, -1, 8, 8.001, -9])
            )
            temperature = (
                rng.choice(EDGE_TEMPERATURES)
                if rng.random() < 0.02
                else round(baseline + noise, 3)
            )
            lag = timedelta(
                hours=rng.choice([24] * 12 + [27, 27 - 1e-6 / 3600, 400, -2])
            )
            fields = {
                "station_id": station,
                "fetch_date": day,
                "created_at": datetime.combine(day, time.min) + lag,
            }
            observed_at = start + timedelta(hours=hour, minutes=minute)
            rows.append(
                make_reading(
                    observed_at, temperature, condition=rng.choice(CONDITIONS), **fields
                )
            )
    return rows


def _observations(rng: random.Random) -> list[dict]:
    shared_dates = [
        *_date_range("2024-03-08", "2024-03-11"),
        *_date_range("2024-03-24", "2024-04-09"),
    ]
    historical_dates = [
        *_date_range("1969-12-31", "1970-01-01"),
        *_date_range("2023-02-27", "2023-03-01"),
    ]
    winter_dates = [
        *_date_range("2023-12-28", "2024-01-12"),
        *_date_range("2024-02-28", "2024-03-02"),
    ]
    rows = [
        row
        for station in REPORTING_STATION_IDS
        for day in (
            shared_dates
            if station > 2
            else [*historical_dates, *winter_dates, *shared_dates]
        )
        for row in _generate_daily_observations(rng, station, day)
    ]
    for row_id, row in enumerate(rows):
        row["id"] = row_id
    for column in ("id", "observation_date", "temperature", "fetch_date", "created_at"):
        for row in rng.sample(rows, 40):
            row[column] = None
    rows += [dict(row) for row in rng.sample(rows, 150)]
    rows += [
        {**row, "id": rng.randrange(50), "temperature": "-9999"}
        for row in rng.sample(rows, 20)
    ]
    rows += [
        {**row, "condition": rng.choice(CONDITIONS)} for row in rng.sample(rows, 50)
    ]
    rows += [make_reading("2024-04-08 01:00", None, station_id=50, id=-1)]
    rows += [
        make_reading(f"2024-04-08 0{hour}:00", 0, station_id=51, id=-2 - hour)
        for hour in range(3)
    ]
    rng.shuffle(rows)
    return rows


def _generate_changes(rng: random.Random, observations: list[dict]) -> list[dict]:
    targets = [row for row in rng.sample(observations, 150) if row["id"] is not None]
    targets += [
        make_reading(f"2024-03-15 {hour:02d}:00", 3, id=900_000 + hour, station_id=3)
        for hour in range(24)
    ]
    changes = [
        {
            **row,
            "change_id": change_id,
            "change_kind": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "review", "UPSERT"]
            ),
            "temperature": rng.choice([1, 22.225, -7, None]),
            "fetch_date": rng.choice(
                [row["fetch_date"]] * 6 + [None, "2024-03-31", "2024-04-01"]
            ),
            "changed_at": rng.choice(["2024-04-10 01:00", "2024-04-10 02:00"]),
        }
        for change_id, row in enumerate(targets * 2)
    ]
    return changes + changes[:20]


def _generate_messages() -> list[dict]:
    def make_body(unit, *readings) -> str:
        return json.dumps({"unit": unit, "readings": list(readings)}, indent=1)

    def make_entry(timestamp, temperature=1, **extra_fields) -> dict:
        return {"time": timestamp, "temperature": temperature, **extra_fields}

    bodies = [
        make_body(
            "C",
            make_entry("2024-03-10T02:30:00Z", 0.0005, condition=" Fog\n"),
            make_entry("2024-04-10T00:10:00+05:45", -0.0005),
        ),
        make_body(
            "F",
            make_entry("2024-04-10T23:00:00-01:30", 32.0009),
            make_entry("2024-02-30T00:00:00Z", 31.9991),
            make_entry("pending", -40),
        ),
        make_body(
            "C",
            make_entry("2024-04-10T03:00:00", "4.5"),
            make_entry("2024-04-10T24:00:00Z", 100000),
            make_entry(17, 99999.9, condition=7),
        ),
        make_body(
            "C",
            make_entry("2024-04-10T03:00:00Z\n", None),
            make_entry("2024-04-10T03:00:00+25:00", True),
            make_entry(None, 1e-05),
        ),
        make_body(
            "C",
            5,
            None,
            "text",
            [make_entry("2024-04-10T03:00:00Z")],
            {},
            {"Time": {"a": 1}, "a.b": [], "": 1e30},
        ),
        make_body("C"),
        make_body("K", {"kelvin": 280}),
        make_body("c", make_entry("2024-04-10T03:00:00Z")),
        make_body(["C"], {"listed": False}),
        make_body("C", make_entry("2024-04-10T03:00:00Z"))[:-9],
        make_body("C", make_entry("2024-04-10T03:00:00Z")) + " trailing",
        make_body("C", make_entry("2024-04-10T03:00:00Z")) + ",{}",
        *[
            '{"unit":"C","readings":{"0":1}}',
            '{"unit":"C","readings":null}',
            '{"readings":[{"lone":1}]}',
        ],
        *[
            "{'unit':'C','readings':[]}",
            '[{"unit":"C","readings":[]}]',
            "<html>down</html>",
            "null",
            "",
            None,
        ],
    ]
    rows = [
        {
            "message_id": index,
            "station_id": index % 3,
            "received_at": f"2024-04-1{index % 2} 23:59",
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    return rows + rows[::4]


def _generate_load_runs(rng: random.Random) -> list[dict]:
    runs = [
        {
            "station_id": station,
            "fetch_date": day,
            "attempt": attempt + 1,
            "load_state": rng.choice(
                ["success", "success", "success", "failed", "running"]
            ),
            "finished_at": rng.choice(
                [
                    None,
                    *[
                        f"{day + timedelta(1)} 03:05:00{suffix}"
                        for suffix in ("", "", ".000001")
                    ],
                ]
            ),
            "rows_sent": rng.choice([None, 0, 12, 24, 24]),
        }
        for station in REPORTING_STATION_IDS
        for day in _date_range("2024-04-05", "2024-04-09")
        for attempt in range(rng.randrange(4))
    ]
    on_time_run = {
        "fetch_date": "2024-04-08",
        "attempt": 1,
        "load_state": "success",
        "finished_at": "2024-04-09 01:00",
    }
    runs += [{**on_time_run, "station_id": station} for station in (50, 51, 52)]
    outage_errors = [
        (1, "Timed out "),
        (1, "refused: a"),
        (1, "refused: b"),
        (9, "timed out: 30 s"),
        (10, None),
        (10, ""),
    ]
    failed_run = {"fetch_date": "2024-03-20", "attempt": 1, "load_state": "failed"}
    runs += [
        {**failed_run, "station_id": station, "error_text": error}
        for station, error in outage_errors
    ]
    runs += [
        {**failed_run, "station_id": station, "load_state": state}
        for station, state in ((9, "success"), (18, "running"))
    ]
    return [
        {**run, "load_id": load_id, "started_at": "2024-04-01"}
        for load_id, run in enumerate(runs)
    ]


def _generate_stations(rng: random.Random) -> list[dict]:
    return [
        {
            "station_id": station,
            "station_name": f" Post {station % 5}",
            "region_id": [40, 40, 3, 101, 103, None, 777, 110, 120][station % 9],
            "latitude": latitude,
            "longitude": longitude,
            "elevation_m": rng.choice([None, -2_000_000_000, 2_000_000_000, 12]),
            "utc_offset_minutes": rng.choice([None, -720, 0, 345, 840]),
            "opened_on": rng.choice([None, "2020-01-01", "2024-03-30", "2024-04-20"]),
            "closed_on": rng.choice([None, None, None, "2024-03-26", "2030-01-01"]),
        }
        for station, (latitude, longitude) in enumerate(
            [*STATION_COORDINATES, (math.nan, 1.0), (-90.0, 0.0)], start=1
        )
    ]


def _generate_regions() -> list[dict]:
    parents = {
        **{n: n - 1 or None for n in range(1, 41)},
        100: 101,
        101: 102,
        102: 100,
        103: 102,
        110: 110,
        120: 555,
    }
    limits = {1: {"min_daily_avg": -3}, 2: {"max_daily_avg": 25}}
    limits |= {30: {"max_daily_avg": 8}, 100: {"max_daily_range": 17}}
    return [
        {"region_id": n, "parent_id": p, "region_name": "Land", **limits.get(n, {})}
        for n, p in parents.items()
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    rows = []
    for station, start_date in (
        (1, "2019-12-01"),
        (2, "2021-02-10"),
        (3, "2024-03-20"),
        (60, "2022-01-01"),
    ):
        for day in _date_range(start_date, "2024-03-27"):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                low = round(
                    rng.gauss(-8 * math.cos(day.timetuple().tm_yday / 58.1), 2),
                    rng.choice([0, 1]),
                )
                high = round(low + rng.choice([0, 5, 5, 7.5, 7.5, 10.1, -1]), 1)
                low = rng.choice([low] * 30 + [None, -99.9])
                rows.append(
                    {
                        "station_id": station,
                        "record_date": day,
                        "low_temp": low,
                        "high_temp": high,
                    }
                )
    return rows + rows[::50] + _generate_southern_archive()


def _generate_southern_archive() -> list[dict]:
    """Generate seven years with summers that cross the year boundary. One has a data gap that could hide a frost."""
    rows = []
    for day in _date_range("2015-01-01", "2017-10-31") + _date_range(
        "2018-03-10", "2021-12-31"
    ):
        low = round(
            2
            + 7 * math.cos(day.timetuple().tm_yday / 58.1)
            + day.year % 4 * math.sin(day.toordinal()),
            1,
        )
        rows.append(
            {
                "station_id": 11,
                "record_date": day,
                "low_temp": low,
                "high_temp": round(low + 6.5, 1),
            }
        )
    return rows


def _generate_energy_usage(rng: random.Random) -> list[dict]:
    kwh_values = [None, -1, 0, 7.125, 20, 33.335]
    return [
        {
            "meter_id": meter,
            "station_id": station,
            "usage_date": day,
            "kwh": rng.choice(kwh_values),
        }
        for meter, station in ((1, 1), (2, 2), (2, 1), (3, 5), (4, 99), (5, 404))
        for day in _date_range("2024-03-05", "2024-04-09") * 2
    ]


def _generate_deliveries(rng: random.Random, observations: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    offsets = [
        boundary * hour + delta * microsecond
        for boundary in (0, 1, -2, 3)
        for delta in (-1, 0, 0, 1)
    ]
    durations = [
        0 * microsecond,
        microsecond,
        37 * microsecond,
        hour / 7000,
        hour / 50,
        hour / 3,
    ]
    durations += [hour, 5.5 * hour, 24 * hour, 300 * hour, -hour]
    rows = []
    for index, row in enumerate(r for r in observations[:500] if r["observation_date"]):
        departure = row["observation_date"] + rng.choice(offsets)
        trip = {
            "station_id": row["station_id"],
            "departed_at": departure,
            "promised_at": departure + rng.choice([0, 1, 1, -1]) * hour,
            "arrived_at": departure + rng.choice(durations),
            "distance_km": rng.choice([0, 55.5, -3]),
        }
        rows.append(
            {
                "delivery_id": index,
                **{name: value for name, value in trip.items() if rng.random() > 0.03},
            }
        )
    return [
        *rows,
        {
            "delivery_id": -1,
            "station_id": 1,
            "departed_at": "1969-12-31 12:00",
            "arrived_at": "2024-04-01",
        },
    ]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Return all source tables, generated deterministically from a fixed seed."""
    rng = random.Random(11)
    observations = _observations(rng)
    return {
        "observations": observations,
        "observation_changes": _generate_changes(rng, observations),
        "feed_messages": _generate_messages(),
        "load_runs": _generate_load_runs(rng),
        "stations": _generate_stations(rng),
        "climate_regions": _generate_regions(),
        "condition_terms": [
            dict(zip(("term", "condition_family", "severity"), term))
            for term in CONDITION_TERMS
        ],
        "climate_archive": _generate_archive(rng),
        "energy_usage": _generate_energy_usage(rng),
        "deliveries": _generate_deliveries(rng, observations),
    }
