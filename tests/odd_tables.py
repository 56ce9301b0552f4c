"""Small synthetic input tables with many nulls, duplicates, ties and boundary cases."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from itertools import count
from urllib.parse import quote_plus

from tests.builders import make_s3_event, make_notification, page, raw, record, run

BUCKETS = ["alpha", "beta", "gamma", "Ωmega"]
DAYS = [
    date(2024, 3, 10),
    date(2024, 3, 11),
    *(date(2024, 5, 10) + timedelta(days=n) for n in range(40)),
]

INVALID_DATE_STRINGS = [
    "oops",
    "",
    "2024-6-12",
    "2024-02-30",
    "2024-06-12 ",
    "2024-06-12\n",
    "0000-06-12",
    "12/06/2024",
]
EDGE_CASE_TICKERS = [
    None,
    "",
    " ",
    "007",
    "aaa3",
    "AAA3 ",
    "A/B=%2F",
    "AÇÃO3",
    "__HIVE_DEFAULT_PARTITION__",
    "L" * 300,
]
EDGE_CASE_NAMES = [None, "", "  ", " acme ", "ACME", "AÇO S/A", "AÇO S/A"]
SHARE_TYPES = ["ON", "ON", "ON NM", " on  nm", "PN", "PNA N1", "UNT", "UNTX", "", None]
UNPARSEABLE_WEIGHTS = [None, "", "n/a", "NaN", "1e3", "1,2,3", "1,5\n", ",5"]
EDGE_CASE_WEIGHTS = [
    *UNPARSEABLE_WEIGHTS,
    " 2,5 ",
    "2.875",
    "-1,5",
    "0,000",
    "-0,000",
    "150,0",
]
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0",
    "-5",
    "1,5",
    " 42 ",
    "4380195841",
    "99.999.999.999.999.999.999",
    "1.0.0",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    objects = _generate_objects(rng, snapshots)
    return {
        "raw_snapshots": snapshots,
        "snapshot_redeliveries": _generate_redeliveries(rng),
        "portfolio_pages": _generate_pages(rng),
        "object_notifications": _generate_notifications(rng, objects),
        "refine_runs": _generate_runs(rng, objects),
        "lake_objects": objects,
        "index_buckets": [
            ("alpha", "ALPHA", date(2024, 5, 1), None),
            ("beta", "Beta", date(2024, 5, 12), date(2024, 6, 5)),
            ("never-loaded", "NEVER", date(2024, 6, 1), date(2024, 12, 1)),
            ("retired-early", "EARLY", date(2024, 6, 9), date(2024, 6, 1)),
        ],
        "market_calendar": [
            (day, day.weekday() < 5) for day in DAYS if day != date(2024, 5, 26)
        ],
    }


def _generate_portfolio(
    rng: random.Random, bucket: str, day: date | str, size: int, landed_at: datetime
) -> list[tuple]:
    rows = []
    for position in range(size):
        if rng.random() < 0.07:
            continue

        def maybe_edge_case(value, edge_cases):
            return value if rng.random() < 0.92 else rng.choice(edge_cases)

        row = raw(
            day,
            maybe_edge_case(f"T{position:02}", EDGE_CASE_TICKERS),
            maybe_edge_case(
                (
                    "3,3"
                    if position == 1
                    else f"{40 // (position + 1)},{rng.choice([0, 125, 250, 333]):03}"
                ),
                EDGE_CASE_WEIGHTS,
            ),
            maybe_edge_case("4.380.195.841", EDGE_CASE_QUANTITIES),
            bucket=bucket,
            kind=maybe_edge_case(SHARE_TYPES[position % len(SHARE_TYPES)], SHARE_TYPES),
            name=(
                f"COMPANY {position // 2}"
                if position > 3
                else maybe_edge_case(f"FIRM {position}", EDGE_CASE_NAMES)
            ),
            landed=landed_at.isoformat(),
            file=f"{landed_at:%H%M%S}{rng.choice(['_0.parquet'] * 5 + ['_1.parquet', '.tmp'])}",
        )
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    return rows


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    rows = []
    for bucket, size in zip(BUCKETS, [24, 20, 6, 2]):
        previous: list[tuple] = []
        for day in DAYS[: -3 if bucket == "gamma" else None]:
            landed_at = datetime.combine(
                day + timedelta(days=rng.choice([0, 0, 0, 9])), datetime.min.time()
            )
            landed_at += timedelta(
                hours=2, minutes=30, microseconds=rng.randrange(10**6)
            )
            random_value = rng.random()
            if random_value < 0.1 and day != date(2024, 6, 12):
                continue
            if random_value < 0.25 and previous:
                current = [
                    (bucket, str(day), "copy.parquet", landed_at, *row[4:])
                    for row in previous
                ]
            else:
                current = _generate_portfolio(rng, bucket, day, size, landed_at)
            if random_value > 0.9:
                current += _generate_portfolio(
                    rng, bucket, day, size // 2, landed_at + timedelta(hours=1)
                )
            rows += current
            previous = current
        for invalid_date in INVALID_DATE_STRINGS:
            rows += _generate_portfolio(
                rng, bucket, invalid_date, 2, datetime(2024, 6, 12, 18)
            )
    rows += _generate_corporate_actions()
    rows += [raw(12, "HOT3", "0,1", bucket="beta")] * 700
    rows += [
        raw(day, None, "n/a", None, bucket="hollow", kind=None, name=None)
        for day in (11, 12)
    ]
    rng.shuffle(rows)
    return rows


def _generate_corporate_actions() -> list[tuple]:
    """Generate corporate actions for one ticker across three indexes.

    Includes a split that one index reports late, a reverse split, a quantity jump in a single index and two payouts.
    """
    holdings_by_day = {
        3: {"alpha": (100, "ON"), "beta": (70, "ON"), "gamma": (9, "ON")},
        4: {"alpha": (200, "ON ED NM"), "beta": (140, "on  ed")},
        5: {"gamma": (18, "ON ED")},
        6: {"alpha": (1000, "ON EJ"), "beta": (140, "ON EJ"), "gamma": (0, "ON")},
        7: {"alpha": (100, "ON EJ"), "beta": (14, "ON EXTRA"), "gamma": (-18, None)},
        8: {"alpha": (200, "ON EJ")},
    }
    return [
        raw(
            day,
            "SPLIT3",
            quantity=str(quantity),
            bucket=bucket,
            kind=share_type,
            name="OTHER" if bucket == "gamma" else "SAME",
        )
        for day, holdings in holdings_by_day.items()
        for bucket, (quantity, share_type) in holdings.items()
    ]


def _generate_redeliveries(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(14):
        bucket = rng.choice([*BUCKETS, "newcomer"])
        day = rng.choice([*DAYS[::8], date(2024, 6, 25), "oops"])
        rows += _generate_portfolio(
            rng, bucket, day, 8, datetime(2024, 6, 1) + timedelta(days=rng.randrange(3))
        )
    rng.shuffle(rows)
    return rows


def _generate_pages(rng: random.Random) -> list[tuple]:
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        "{} {}",
        "{'a': 1}",
        '{"results": [{"cod": "A"',
    ]
    malformed_bodies += ['{"results": [1]}', '{"results": [null]}', '{"results": {}}']
    malformed_bodies += ['{"page": 3, "results": []}', '{"page": {"totalPages": "2"}}']
    empty_bodies = ["{}", '{"results": null}', '{"page": null, "results": []}']
    ids, rows = count(1), []
    for _ in range(110):
        fetched_at = datetime.combine(
            rng.choice([*DAYS[:1], *DAYS[-4:], date(2024, 6, 20)]), datetime.min.time()
        )
        fetched_at += timedelta(
            hours=2, minutes=30, seconds=rng.randrange(40), microseconds=999_999
        )
        fetch_kwargs = {
            "bucket": rng.choice([*BUCKETS, "newcomer"]),
            "fetched": fetched_at.isoformat(),
        }
        total_pages = rng.randint(1, 3)
        schema_drift = rng.choice(
            [{}] * 8 + [{"part": None}, {"Tipo": None, "": {"nested": [1]}}]
        )
        for page_number in [
            *range(1, total_pages + 1),
            *rng.choices(range(total_pages + 2), k=rng.choice([0, 0, 1])),
        ]:
            records = [
                record(
                    rng.choice(["T00", "T01", "T02", "", None]),
                    rng.choice(["1,5", "2,5", "n/a"]),
                    **schema_drift,
                )
            ] * 2
            body = rng.choice(
                [records] * 12
                + [
                    [{}, *records],
                    rng.choice(malformed_bodies),
                    rng.choice(empty_bodies),
                ]
            )
            if rng.random() < 0.95:
                status = rng.choice([200] * 25 + [399, 400, None])
                rows.append(
                    page(
                        next(ids),
                        page_number,
                        body,
                        rng.choice([total_pages] * 12 + [None, 0]),
                        status=status,
                        **fetch_kwargs,
                    )
                )
    rows += [
        page(next(ids), 1, body, bucket=f"broken-{n}")
        for n, body in enumerate(malformed_bodies + empty_bodies)
    ]
    rows.append(page(next(ids), 0, ["T00"], bucket="only-page-zero"))
    rng.shuffle(rows)
    return rows


def _generate_objects(rng: random.Random, snapshots: list[tuple]) -> list[tuple]:
    objects = {
        (bucket, f"raw/dt={dt}/{file}"): landed_at
        for bucket, dt, file, landed_at, *_ in snapshots
        if "\n" not in dt
    }
    keys = [
        "raw/",
        "top.parquet",
        "/rooted",
        "Raw/dt=2024-06-12/a.parquet",
        "raw/misc/a.parquet",
        "raw/dt=x.parquet",
    ]
    keys += [
        "raw/dt=2024-06-12=x/a b+c%zz é.parquet",
        "raw/old/raw/dt=2024-06-11/a.parquet",
        "refined/ticker=A/a.parquet",
    ]
    keys += [f"raw/dt={day}/_SUCCESS" for day in DAYS[::8]]
    objects.update(
        {(bucket, key): datetime(2024, 6, 12, 18) for bucket in BUCKETS for key in keys}
    )
    return [
        (bucket, key, rng.choice([0, 1_048_575, 1_048_576]), landed_at)
        for (bucket, key), landed_at in objects.items()
    ]


def _generate_notifications(rng: random.Random, objects: list[tuple]) -> list[tuple]:
    def generate_event(bucket: str, key: str, landed_at: datetime) -> dict | None:
        event_key = rng.choice([quote_plus(key), quote_plus(key, safe="/"), key])
        event_name = rng.choice(
            ["ObjectCreated:Put"] * 8
            + ["ObjectRemoved:Delete", "objectcreated:put", None]
        )
        event_time = landed_at.isoformat(timespec="milliseconds")
        event_time = rng.choice(
            [event_time] * 8
            + [
                None,
                event_time + "Z",
                "2024-02-30T10:00:00.000",
                "2024-03-10T02:45:00.000",
            ]
        )
        complete_event = make_s3_event(
            event_key, bucket, event_name, event_time, rng.choice([5, 2**40, None])
        )
        return rng.choice(
            [complete_event] * 20
            + [make_s3_event(None, bucket), make_s3_event(event_key, None), {}, None]
        )

    ids, rows = count(1), []
    for bucket, key, _, landed_at in rng.sample(objects, len(objects) // 2):
        events = [
            generate_event(bucket, key, landed_at),
            *(
                generate_event(other[0], other[1], other[3])
                for other in rng.sample(objects, 2)
            ),
        ]
        received_at = landed_at.replace(
            microsecond=landed_at.microsecond // 1000 * 1000
        ) + timedelta(minutes=5)
        for _ in range(rng.choice([1, 1, 2, 4])):
            rows.append(
                make_notification(
                    next(ids), events[: rng.choice([1, 1, 3])], received_at.isoformat()
                )
            )
            received_at += rng.choice(
                [
                    timedelta(0),
                    timedelta(minutes=10),
                    timedelta(minutes=10, microseconds=1),
                ]
            )
    valid_payload = json.dumps(
        {"Records": [make_s3_event("raw/dt=2024-06-12/a.parquet")]}
    )
    rows += [
        make_notification(next(ids), payload)
        for payload in [
            None,
            "",
            "{}",
            '{"Records": []}',
            valid_payload[:-2],
            valid_payload + valid_payload,
            f"[{valid_payload}]",
        ]
    ]
    rng.shuffle(rows)
    return rows


def _generate_runs(rng: random.Random, objects: list[tuple]) -> list[tuple]:
    delays = [
        timedelta(seconds=seconds) for seconds in (-0.000001, 0, 240, 600, 600.000001)
    ]
    durations = [
        None,
        timedelta(0),
        timedelta(minutes=-1),
        timedelta(minutes=4),
        timedelta(minutes=6),
        timedelta(days=3),
    ]
    rows: list[tuple] = []
    for bucket, key, _, landed_at in rng.choices(
        [entry for entry in objects if entry[1].startswith("raw/dt=")], k=400
    ):
        started_at = landed_at + rng.choice(delays)
        duration = rng.choice(durations)
        run_id = len(rows) + 1
        state = rng.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", "RUNNING"])
        retry_of = rng.choice([None, None, run_id, run_id - 1, run_id + 1, 1, 10**9])
        ended_at = None if duration is None else (started_at + duration).isoformat()
        run_kwargs = {
            "bucket": bucket,
            "retry_of": retry_of,
            "error": rng.choice([None, "", "lost", "lost\n  at 1", "\n"]),
        }
        rows.append(
            run(
                run_id,
                key[7:].split("/")[0],
                state,
                started_at.isoformat(),
                ended_at,
                **run_kwargs,
            )
        )
    rows.append(
        run(900, "2024-06-20", "STOPPED", "2024-06-20T23:00", "2024-06-22T00:00")
    )
    for attempt in range(37):
        started_at = datetime(2024, 6, 13) + timedelta(seconds=attempt)
        rows.append(
            run(
                1000 - attempt,
                "2024-06-12",
                "FAILED",
                started_at.isoformat(),
                bucket="gamma",
                retry_of=1001 - attempt,
            )
        )
    rng.shuffle(rows)
    return rows
