"""Input tables sampled from a small set of edge-case values, so that ties and exact boundaries are common."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourwise.sources.dataset import TABLES
from tests.rows import at, feature, make_feed_line, make_request, make_ticket, window

EDGE_CASE_NAMES = [
    "",
    "Pay",
    "pay",
    "pay ",
    "café",
    "café",
    'a\t"b"\n',
    "\U0001f600",
    "￮",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet files; tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate input tables for a few services, with two days of windows and four weeks of features."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_service_fields() -> dict:
        use_default_project = rng.random() < 0.9
        return {
            "application_id": choice([1, 1, 2]),
            "service_id": choice([-1, 0, 10, 2**62]),
            "project_id": 100 if use_default_project else choice([0, -5, 101]),
            "service": "pay" if rng.random() < 0.9 else choice(EDGE_CASE_NAMES),
        }

    def random_timestamp():
        hour = choice([0, 0, 1, 2, 3, 6, 7, 25, 26, 27, 30, 52, 53])
        return at(hour, 5 * rng.randrange(12), choice([0] * 8 + [1, 299]))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(all_rows)
        return all_rows

    def random_metrics() -> list:
        rates = [None, -1, 0, 50, 94.5, 95, 99, 100, 100.4]
        targets = [None, 95, 99, 99, 100]
        counts = [None, 0, -3, 1, 10, 10, 190]
        counts_and_latencies = [
            choice(counts),
            choice(counts),
            choice([None, 0, 500.5]),
            choice([None, -1, 200, 400, 900]),
        ]
        return [
            choice(rates),
            choice(targets),
            choice(rates),
            choice(targets),
            *counts_and_latencies,
        ]

    def random_source_row() -> dict:
        ts = random_timestamp()
        delay = at(minutes=choice([-65, 0, 5, 5, 5, 6, 25, 30, 85, 1500])) - at()
        return window(
            ts, *random_metrics(), **random_service_fields(), ingested_at=ts + delay
        )

    def random_feature_rows() -> list[dict]:
        rows_by_key = {}
        for _ in range(5000):
            hour = at(-24 * rng.randrange(28) + choice([0, 1, 2, 3, 6]))
            metric = (
                choice(["success_rate", "latency"] * 200 + ["Latency"])
                if hour < at(3)
                else "success_rate"
            )
            bad_windows = choice([0, 0, 1, 6, 12])
            is_latency = metric == "latency"
            latency = (
                choice([None, 0, 100, 100, 110, 120, 200, 5000]) if is_latency else None
            )
            row = feature(
                hour,
                metric,
                **random_service_fields(),
                success_rate_avg=choice([0, 98.5, 99, 100]),
                total_windows=choice([12, 12, 12, 0]),
                bad_windows=bad_windows,
                breach_ratio=bad_windows / 12,
                total_requests=choice([0, 10, 10, 20, 30, 4000]),
                avg_latency=latency,
                p90_latency=latency and 2 * latency,
                updated_at=hour + (at(minutes=choice([85, 85, 120, 3000])) - at()),
            )
            rows_by_key[(*list(row.values())[:4], metric, hour, row["updated_at"])] = (
                row
            )
        return list(rows_by_key.values())

    def random_feed_line(line_id: int) -> dict:
        row = random_source_row()
        ts = row.pop("ts")
        epoch = int((ts - at().replace(1970, 1, 1, 0)).total_seconds())
        raw_ts = choice(
            [
                str(ts),
                str(ts),
                f"{ts.isoformat()}+01:00",
                epoch,
                str(epoch),
                epoch + 0.5,
                0,
                86400,
                "soon",
            ]
        )
        malformed_fields = choice(
            [{}] * 9
            + [
                {"project_id": None},
                {"total_count": "7"},
                {"total_count": 1.5},
                {"service": 5},
            ]
        )
        line = make_feed_line(
            line_id,
            ts,
            row.pop("ingested_at"),
            **{**row, "ts": raw_ts, **malformed_fields},
        )
        return {
            **line,
            "payload": choice(
                [line["payload"]] * 12 + [None, "", "[]", line["payload"][:-1]]
            ),
        }

    def random_run(number: int) -> dict:
        started_at = at(
            -24 * rng.randrange(20) + choice([1, 2, 3]), choice([0, 24, 25])
        )
        return {
            "run_id": f"run-{number}",
            "started_at": started_at,
            "finished_at": started_at + (at(minutes=choice([-1, 0, 1, 3000])) - at()),
            "status": choice(["success", "success", "noop"]),
            "total_hours_processed": choice([0, 1, 30]),
            "batch_mode": choice([0, 1]),
            "batch_count": 0,
            "duration_seconds": choice([0.25, 7.5]),
        }

    def random_request(request_id: int) -> dict:
        response_fields = {
            "status_code": choice([None, 200, 499, 500]),
            "response_time": choice([None, 0, 100, 100, 250.5, 9000]),
        }
        ts = random_timestamp() + (at(seconds=choice([0, 0, 0.000001, 0.9999])) - at())
        return make_request(
            request_id,
            ts,
            **random_service_fields(),
            **response_fields,
            caller_id=choice([None, 1, 1, 2, rng.randrange(99)]),
        )

    def random_slo_change(change_id: int) -> dict:
        return {
            "change_id": change_id,
            "service_id": choice([0, 10, 2**62]),
            "valid_from": random_timestamp(),
            "success_target": choice([None, 95, 99]),
            "response_target_percent": choice([None, 95, 99]),
            "response_threshold": choice([None, 100, 300]),
        }

    def random_incident(incident_id: int) -> dict:
        scope = {**random_service_fields(), **choice([{}, {}, {"service_id": None}])}
        opened_at = choice([random_timestamp()] * 20 + [at(-300)])
        closed_at = choice(
            [random_timestamp(), opened_at, opened_at + (at(minutes=10) - at())] * 9
            + [None]
        )
        kind = choice(["outage", "slowdown", "Maintenance"] * 3 + ["maintenance"])
        return make_ticket(incident_id, opened_at, closed_at, **scope, kind=kind)

    return {
        "metrics_5m": with_duplicates([random_source_row() for _ in range(2000)]),
        "stored_features": with_duplicates(random_feature_rows()),
        "rollup_runs": [random_run(i) for i in range(60)],
        "metrics_feed": [random_feed_line(i) for i in range(600)],
        "request_log": with_duplicates([random_request(i) for i in range(1500)]),
        "slo_targets": [random_slo_change(i) for i in range(120)],
        "incidents": [random_incident(i) for i in range(120)],
    }
