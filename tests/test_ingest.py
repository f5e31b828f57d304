import gzip
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from skyledger.plans.ingest import FeedLoad, load_extract, split_observations
from skyledger.sources.csv_extract import write_extract
from skyledger.sources.declared import OBSERVATION_COLUMNS, read_source
from skyledger.sources.feed import unpack_messages
from tests.faults import Crash, crash_before_publishing
from tests.tables import assert_same_rows, create_dataframe, make_reading, values

HEADER = ",".join(OBSERVATION_COLUMNS)


def test_csv_extract_round_trips_exactly(spark, awkward_dir, tmp_path, output_dir):
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "#1",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        ",",
        "\0",
        'x",\n' * 2500,
    ]
    source_df = read_source(spark, awkward_dir, "observations").unionByName(
        create_dataframe(
            spark,
            [
                {},
                *[
                    make_reading("2024-03-10 02:30:00.000001", "-0.001", condition=text)
                    for text in texts
                ],
            ],
        )
    )
    write_extract(source_df, str(tmp_path / "extract"))
    loaded, quarantined = load_extract(spark, str(tmp_path / "extract"), output_dir)
    assert_same_rows(loaded, source_df)
    assert quarantined.count() == 0


def test_csv_extract_is_gzip_compressed(spark, tmp_path):
    rows = [
        make_reading(f"2024-03-{day:02d} {hour:02d}:00", hour)
        for day in range(1, 31)
        for hour in range(24)
    ]
    write_extract(create_dataframe(spark, rows).coalesce(1), str(tmp_path / "extract"))
    (compressed,) = (
        file.read_bytes() for file in (tmp_path / "extract").glob("part-*")
    )
    text = gzip.decompress(compressed).decode()
    assert (text.splitlines()[0], text.count("\n")) == (HEADER, len(rows) + 1)
    assert len(compressed) < len(text) / 5


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_csv_records_are_quarantined_with_raw_text(
    spark, tmp_path, output_dir, line_end
):
    # These malformed records are synthetic test data.
    malformed = [
        '2,1,2024-01-01 00:00:00,ERR,"a,b",2024-01-01,',
        "3,1,soon,1,,2024-01-01,",
        "4,1,,1,,2024-02-30,",
        "5,1",
    ]
    malformed += ["6,1,,1234567,,,", "7,1,,1,,,,surplus"]
    extract_path = tmp_path / "extract.csv"
    extract_path.write_bytes(
        line_end.join(
            [HEADER, '1,1,2024-01-01T05:00:00,1.5,"",2024-01-01,', *malformed, ""]
        ).encode()
    )
    loaded, quarantined = load_extract(spark, str(extract_path), output_dir, line_end)
    assert values(loaded, *loaded.columns) == [
        (1, 1, "2024-01-01 05:00:00", "1.500", "", "2024-01-01", None)
    ]
    assert values(quarantined, "raw_record") == malformed


def test_csv_extract_with_mismatched_header_is_rejected(spark, tmp_path, output_dir):
    extract_path = tmp_path / "extract.csv"
    extract_path.write_text(
        HEADER.replace("id,station_id", "station_id,id") + "\n1,2,,,,,\n"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        load_extract(spark, str(extract_path), output_dir)


def test_union_of_accepted_and_rejected_rows_equals_source(
    spark, awkward_dir, output_dir
):
    observations = read_source(spark, awkward_dir, "observations")
    accepted, rejected = split_observations(observations, output_dir)
    assert_same_rows(accepted.unionByName(rejected.drop("reasons")), observations)


def test_feed_readings_are_converted_to_utc_and_celsius(spark):
    # This provider response is synthetic test data.
    readings = [
        {
            "time": "2024-04-10T00:10:00+05:45",
            "temperature": 212,
            "condition": " Fog\n",
        },
        {"time": "2024-03-10T02:30:00Z", "temperature": 31.9991, "condition": 7},
        {"time": "2024-02-30T00:00:00Z", "temperature": "50"},
        "not an object",
    ]
    message = {
        "message_id": 1,
        "received_at": "2024-04-10",
        "body": json.dumps({"unit": "F", "readings": readings}),
    }
    unpacked = unpack_messages(create_dataframe(spark, [message] * 2, "feed_messages"))
    assert values(
        unpacked, "reading_no", "observation_date", "temperature", "condition"
    ) == [
        (1, "2024-04-09 18:25:00", "100.000", " Fog\n"),
        (2, "2024-03-10 02:30:00", "-0.001", None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_accepts_duplicate_json_keys_and_quarantines_trailing_content(spark):
    # These provider responses are synthetic test data.
    valid_body = '{"unit":"C","readings":[{"temperature":1}]}'
    duplicate_keys_body = (
        '{"x":1,"x":2,"unit":"C","readings":[{"y":1,"y":[],"temperature":1}]}'
    )
    bodies = [duplicate_keys_body, f'{valid_body},"end of body"', f"{valid_body}]"]
    messages = [
        {"message_id": message_id, "body": body}
        for message_id, body in enumerate(bodies)
    ]
    unpacked = unpack_messages(
        create_dataframe(spark.newSession(), messages, "feed_messages")
    )
    assert values(unpacked, "status", "temperature") == [
        ("loaded", "1.000"),
        *[("quarantined", None)] * 2,
    ]


def test_feed_load_is_idempotent_after_crash(spark, awkward_dir, output_dir):
    messages = read_source(spark, awkward_dir, "feed_messages")
    loader = FeedLoad(spark, output_dir)
    loader.load(messages.filter("message_id IN (0, 6)"))
    with crash_before_publishing("feed_quarantine"), pytest.raises(Crash):
        loader.load(messages)
    for _ in range(2):
        loader.load(messages)
        assert_same_rows(loader.outcome(), unpack_messages(messages).drop("body"))
    assert "<html>down</html>" in values(loader.quarantine.read(), "body")
