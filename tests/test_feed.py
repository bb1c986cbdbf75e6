import json
import random
from datetime import datetime

from hourwise.functions.timestamps import parse_text_timestamp
from hourwise.operators.feed import parse_feed_timestamps, parse_feed
from hourwise.plans import ingest
from hourwise.schemas import FEED
from hourwise.sources import layouts
from hourwise.sources.warehouse import Warehouse
from tests.rows import at, make_df, make_feed_line, values

# Maps each raw JSON value to its expected timestamp and format.
VALID_TIMESTAMPS = {
    "1706738400": (at(), "epoch"),
    '"1706738400"': (at(), "epoch"),
    "1706738400.000001": (at(seconds=0.000001), "epoch"),
    "1.7067384e9": (at(), "epoch"),
    "-1.5": (datetime(1969, 12, 31, 23, 59, 58, 500000), "epoch"),
    '"0086400"': (datetime(1970, 1, 2), "epoch"),
    '"20240131"': (datetime(1970, 8, 23, 6, 15, 31), "epoch"),
    "253402300799": (datetime(9999, 12, 31, 23, 59, 59), "epoch"),
    "-62135596800": (datetime.min, "epoch"),
    '"2024-01-31"': (datetime(2024, 1, 31), "iso"),
    '"2024-01-31 22:00"': (at(), "iso"),
    '"2024-01-31T22:00Z"': (at(), "iso"),
    '"2024-01-31T22:00:00.25Z"': (at(seconds=0.25), "iso"),
    '"2024-01-31T22:00:00+02:00"': (at(-2), "iso"),
    '"2024-01-31 22:00-00:30"': (at(0, 30), "iso"),
    '"2024-03-10 02:30:00"': (datetime(2024, 3, 10, 2, 30), "iso"),
    '"2000-01-01T00:00+01:00"': (datetime(1999, 12, 31, 23), "iso"),
}
INVALID_TIMESTAMPS = [
    *(
        "null",
        "true",
        "[1]",
        '{"ts": 1}',
        "0",
        "0.0",
        "253402300800",
        "1706738400000",
        "1e300",
    ),
    *(
        f'"{text}"'
        for text in (
            *(
                "",
                "0",
                "-5",
                "1.5",
                "junk",
                "\\u0661\\u0662",
                "1706738400\\n",
                "9" * 50,
            ),
            *(
                "1999-12-31 23:59:59",
                "2024-02-30",
                "2024-01-31 24:00",
                "2024-01-31 22:00:60",
                "9999-12-31T23:00-05:00",
            ),
            *(
                "2024-01",
                "2024-1-5",
                "22:00:00",
                "20240131T220000",
                "2024-W05-3",
                " 2024-01-31",
                "2024-01-31\\n",
            ),
            *(
                "2024-01-31Z",
                "2024-01-31T22",
                "2024-01-31T22:00:00.1234567",
                "2024-01-31T22:00+0200",
            ),
        )
    ),
]

REQUIRED_JSON_FIELDS = '"application_id": 1, "service_id": "10", "project_id": -7, "service": "", "ts": 1706738400'
VALID_PAYLOAD = f"{{{REQUIRED_JSON_FIELDS}}}"


def having(extra_fields: str) -> str:
    return f"{{{REQUIRED_JSON_FIELDS}, {extra_fields}}}"


# The invalid payloads are synthetic test data.
PAYLOADS_BY_STATUS = {
    "accepted": [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\t",
        having(
            '"total_count": "9223372036854775807", "p90_latency": 1e2, "success_rate": null'
        ),
        having(
            '"debug": {"ts": "x", "ts": [], "service": 1}, "line_seal": 1, "unparsed": "x"'
        ),
    ],
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "upstream timed out",
            f"[{VALID_PAYLOAD}]",
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (" x", ",", "]", "]}", VALID_PAYLOAD, f",{VALID_PAYLOAD}")
        ),
        *(VALID_PAYLOAD[:length] for length in (1, 5, 19, 37, -1)),
        VALID_PAYLOAD.replace('"', "'"),
        having('"success_rate": {"a": 1, "a": 2}') + " x",
        *map(
            having,
            (
                "",
                '"p90_latency": NaN',
                '"total_count": 01',
                '"note": "\\q"',
                '"note": "\t"',
                '"note": [1',
            ),
        ),
    ],
    "bad_identity": [
        "{}",
        f'{{"inner": {VALID_PAYLOAD}}}',
        VALID_PAYLOAD.replace("service_id", "Service_id"),
        VALID_PAYLOAD.replace('""', "5"),
        VALID_PAYLOAD.replace('""', '[{"a": 1, "a": 2}]'),
        *(
            VALID_PAYLOAD.replace("-7", invalid_id)
            for invalid_id in (
                "null",
                "7.0",
                "7e0",
                "true",
                '"07"',
                '"+7"',
                '" 7"',
                str(2**63),
            )
        ),
    ],
    "bad_ts": [
        VALID_PAYLOAD.replace("1706738400", invalid_ts)
        for invalid_ts in ('0, "total_count": "n/a"', '{"a": 1, "a": 2}')
    ],
    "bad_measure": [
        *map(
            having,
            ('"total_count": 12.0', '"success_rate": "99.5"', '"p90_latency": [1]'),
        ),
        having('"success_rate": {"a": 1, "a": 2}'),
    ],
}


def make_feed_df(spark, payloads):
    return make_df(
        spark,
        FEED,
        (
            {"line_id": line_id, "payload": payload}
            for line_id, payload in enumerate(payloads)
        ),
    )


def test_parses_valid_timestamp_formats_and_nulls_invalid_ones(spark):
    expected = {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS, (None, None))}
    actual = values(
        parse_feed_timestamps(
            make_feed_df(spark, (f'{{"ts": {text}}}' for text in expected))
        ),
        "line_id",
        "ts",
        "form",
    )
    assert {
        text: row[1:] for text, row in zip(expected, actual, strict=True)
    } == expected


def test_string_column_uses_same_timestamp_parsing_rules(spark):
    feed_df = make_feed_df(spark, ["1706738400", "2024-01-31T23:00+01:00", "0", None])
    assert [
        ts for (ts,) in feed_df.select(parse_text_timestamp(feed_df.payload)).collect()
    ] == [at(), at(), None, None]


def test_each_line_gets_first_matching_validation_status(spark):
    expected = {
        payload: status
        for status, payloads in PAYLOADS_BY_STATUS.items()
        for payload in payloads
    }
    parsed = parse_feed(make_feed_df(spark, expected)).collect()
    assert {row.payload: row.verdict for row in parsed} == expected
    assert {
        (row.verdict == "accepted", row.service_id, row.service, row.ts)
        for row in parsed
    } == {
        (True, 10, "", at()),
        (False, None, None, None),
    }


def test_malformed_status_matches_strict_json_object_parsing(spark):
    # Generate synthetic fuzz inputs by truncating a valid payload and applying single-character edits.
    rng = random.Random(15)
    base_payload = having(
        '"p90_latency": -1.5e2, "total_count": "7", "debug": {"a": [1, "x\\n", null], "b": {}}'
    )
    fuzzed_payloads = {base_payload[:length] for length in range(len(base_payload))}
    for _ in range(6000):
        position = rng.randrange(len(base_payload) + 1)
        char = rng.choice(["", *'{}[]",:\\ \n\x000.-+eu/'])
        fuzzed_payloads.add(
            base_payload[:position] + char + base_payload[position + rng.randrange(2) :]
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    parsed = values(
        parse_feed(make_feed_df(spark, fuzzed_payloads)), "payload", "verdict"
    )
    assert len(parsed) == len(fuzzed_payloads)
    assert [
        payload
        for payload, status in parsed
        if is_json_object(payload) == (status == "malformed")
    ] == []


def test_feed_ingestion_is_idempotent(spark, table):
    windows = table(ingest.FEED_WINDOWS)
    quarantine = table(ingest.REJECTED_LINES)
    service_name = 'café "\U0001f600"\n'
    lines = [
        make_feed_line(1, at(), service=service_name),
        make_feed_line(2, at(), service=service_name),
    ]
    lines += [make_feed_line(3, at(), ts=-62135596800), make_feed_line(4, at(), ts=0)]
    for batch in (lines[1:], lines):
        ingest.ingest_feed(make_df(spark, FEED, batch), windows, quarantine)
    assert values(windows.read(), "line_id", "service") == [
        (1, service_name),
        (2, service_name),
        (3, "checkout"),
    ]
    assert values(quarantine.read(), "verdict", "payload") == [
        ("bad_ts", lines[3]["payload"])
    ]


def test_feed_to_features_uses_latest_record_with_plausible_timestamp(spark, table):
    warehouse = Warehouse(
        table(ingest.FEED_WINDOWS), table(layouts.FEATURES), table(layouts.AUDIT)
    )
    quarantine = table(ingest.REJECTED_LINES)
    lines = [
        make_feed_line(1, at(0), at(2), total_count=7, ts=1706738400, service_id="10"),
        make_feed_line(2, at(0), total_count=5),
        make_feed_line(3, at(1)),
        make_feed_line(4, at(9), at(1)),
        make_feed_line(5, at(1), ts=86400),
    ]
    runs = [
        ingest.feed_to_features(make_df(spark, FEED, lines), warehouse, quarantine)
        for _ in range(2)
    ]
    assert [run.status for run in runs] == ["success", "up_to_date"]
    assert values(warehouse.source.read(), "line_id") == [(1,), (3,)]
    assert (
        values(warehouse.features.read(), "ts_hour", "total_requests")
        == [(at(0), 7)] * 2
    )
    assert values(quarantine.read(), "line_id", "verdict") == [
        (4, "future_ts"),
        (5, "ancient_ts"),
    ]
