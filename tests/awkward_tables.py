"""A small synthetic shop dataset with a high rate of edge cases.

Covers ties, duplicates, nulls, empty strings, gaps at boundary values, sessions spanning hours, days and months,
timestamps in a daylight-saving gap and at the extremes of the date range, and deliberately malformed CSV and JSON.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# ("u", "a_b") and ("u_a", "b") collide in the readable ID. The last two user IDs sort differently in UTF-16.
USERS = ["u", "u_a", "", "10", "2", "é", "e\u0301", " u", "ｚ", "😀"]
CATEGORIES = ["a_b", "b", "B", "", 'x,"y"']
PRODUCTS = [
    "p1",
    "p2",
    "p3",
    "P1",
    "",
    " p1 ",
    'a,"b"\\',
    "two\r\nlines",
    "cr\r",
    "#文",
    '""',
    "ｚ",
    "😀",
    "null",
]
TYPES = [
    "open_page",
    "open_page",
    "cart_add",
    "cart_add",
    "checkout",
    "zoom_photo",
    "",
    "a>b",
]
IN_SESSION_GAPS = [0, 0, 0, 0, 1, 1, 2, 5, 30, 31, 59, 60, 150, 299, 300]
SESSION_BREAK_GAPS = [
    301,
    302,
    600,
    601,
    900,
    901,
    3600,
    18000,
    18001,
    86400,
    86401,
    600000,
]
START_TIMES = [
    datetime(2025, 3, 9, 1, 50),
    datetime(2025, 3, 16, 23, 40),
    datetime(2025, 3, 30, 23, 30),
]
EXTREME_TIMES = [
    datetime(1969, 12, 31, 23, 59, 58, 500000),
    datetime(1970, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]

TIME = pa.timestamp("us")
EVENT = {
    "category": "string",
    "product": "string",
    "user_id": "string",
    "event_time": TIME,
    "event_type": "string",
}
CSV_NAMES = {"userId": "user_id", "eventTime": "event_time", "eventType": "event_type"}


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate all tables in the dataset, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng, 1500)
    late = [
        _shift_event_time(event, rng.choice([0, 1, -300, 300, -301, 301, 450, 5000]))
        for event in rng.sample(events, 200)
    ]
    tagged = [
        {**event, "session_id": rng.choice(["s1", "s1", "s2", "", None])}
        for event in _generate_events(rng, 300)
    ]
    return {
        "shop_events": _table(
            _generate_received_events(rng, events), **EVENT, received_at=TIME
        ),
        "late_events": _table(late, **EVENT),
        "tagged_events": _table(tagged, **EVENT, session_id="string"),
        "session_buffers": _generate_session_buffers(rng, events),
        "event_csv_lines": _generate_csv_lines(rng),
        "events": _generate_foreign_events(),
        **_generate_lookup_tables(rng),
    }


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rows: list, **column_types) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _shift_event_time(event: dict, seconds: int) -> dict:
    time = event["event_time"]
    return (
        event
        if time is None or time in EXTREME_TIMES
        else {**event, "event_time": time + timedelta(seconds=seconds)}
    )


def _generate_user_events(
    rng: random.Random, user: str, time: datetime, count: int, switch_prob: float
) -> list[dict]:
    category = rng.choice(CATEGORIES[:2])
    product = rng.choice(PRODUCTS)
    events = []
    for _ in range(count):
        time += timedelta(
            seconds=rng.choice(
                SESSION_BREAK_GAPS
                if rng.random() < switch_prob / 2
                else IN_SESSION_GAPS
            )
        )
        category = (
            rng.choice(CATEGORIES) if rng.random() < switch_prob / 2 else category
        )
        product = rng.choice(PRODUCTS) if rng.random() < switch_prob else product
        jitter = timedelta(milliseconds=rng.choice([0, 0, 1, 999]))
        event = dict(
            zip(EVENT, [category, product, user, time + jitter, rng.choice(TYPES)])
        )
        if rng.random() < switch_prob / 2:
            event[rng.choice(list(EVENT))] = None
        events += [event] * rng.choice([1] * 12 + [2, 2, 5])
    return events


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    """Generate events, a third of them from a crawler that stays on one category and product for hours."""
    events = _generate_user_events(
        rng, "crawler", datetime(2025, 3, 31, 20), count // 3, 0.01
    )
    for user in USERS:
        for start_time in START_TIMES:
            events += _generate_user_events(rng, user, start_time, count // 45, 0.3)
    return events + [
        dict(zip(EVENT, ["b", "p1", "u", time, "cart_add"])) for time in EXTREME_TIMES
    ]


def _generate_received_events(rng: random.Random, events: list[dict]) -> list[dict]:
    def sample_arrival_time(time: datetime | None) -> datetime:
        sent_at = START_TIMES[1] if time is None or time in EXTREME_TIMES else time
        return sent_at + timedelta(
            seconds=rng.choice([0, 0, 0, 1, 2, 300, 301, 3600, 3601, 200000, -5, -9000])
        )

    rows = [
        {**event, "received_at": sample_arrival_time(event["event_time"])}
        for event in events
    ]
    return rng.sample(rows, len(rows))


def _generate_session_buffers(rng: random.Random, events: list[dict]) -> pa.Table:
    rows = []
    for index in range(250):
        offset = rng.randrange(len(events))
        session_events = events[offset : offset + rng.choice([1, 1, 2, 3, 8])]
        times = [
            event["event_time"] for event in session_events if event["event_time"]
        ] or START_TIMES[:1]
        end = max(times) - timedelta(seconds=rng.choice([0] * 8 + [0.5, 400]))
        stored_events = rng.choice(
            [session_events[::-1]] * 12 + [None, [], [None, *session_events]]
        )
        row = (
            f"b{index}",
            session_events[0]["user_id"],
            session_events[0]["category"],
            min(times),
            end,
            stored_events,
        )
        rows += [row] * rng.choice([1] * 9 + [2])
    rows.append(("endless", "2", "b", START_TIMES[2], EXTREME_TIMES[-1], None))
    key_fields = {"session_id": "string", "user_id": "string", "category": "string"}
    session_events = pa.list_(pa.struct(pa.schema(EVENT)))
    return _table(
        rows,
        **key_fields,
        session_start_time=TIME,
        session_end_time=TIME,
        events=session_events,
    )


def _generate_csv_lines(rng: random.Random) -> pa.Table:
    default_header = ["category", "product", "userId", "eventTime", "eventType"]
    headers = {
        "plain.csv": default_header,
        "_reordered, 100%+é.csv": default_header[::-1],
        "nested/extra.csv": ["device", *default_header, "userId"],
        "quoted.csv": default_header,
        "misnamed.csv": [name.lower() for name in default_header],
        "headless.csv": default_header,
    }
    invalid_times = [
        "2025-02-30 10:00:00",
        "2025-03-03 24:00:00",
        "2025-3-3 10:00:00",
        "2025-03-03T10:00:00",
        "2025-03-03",
        "",
    ]
    malformed_lines = [
        "",
        "\r",
        ",,,,",
        ",".join(default_header),
        *(f"b,p1,u,{time},checkout" for time in invalid_times),
    ]
    malformed_prefixes = ['b,"p,u', 'b,p"1,u', 'b,"p"1,u', 'b, "p",u', "b,u", "b,p,,u"]
    malformed_lines += [
        f"{prefix},2025-03-03 10:00:00,x" for prefix in malformed_prefixes
    ]

    def format_field(value: object, always_quote: bool) -> str:
        text = "" if value is None else str(value).partition(".")[0].replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quote or set(text) & set(',"')
            else text
        )

    rows = [("bare.csv", 1, ",".join(default_header))]
    events = _generate_events(rng, 600)
    for index, (name, header) in enumerate(headers.items()):
        records = [
            [event.get(CSV_NAMES.get(column, column), "x") for column in header]
            for event in events[index::6]
        ]
        lines = [
            ",".join(format_field(value, name == "quoted.csv") for value in record)
            for record in [header, *records]
        ]
        numbered_lines = [
            (name, line_no, line + "\r" * (index % 2))
            for line_no, line in enumerate(lines + malformed_lines, 1)
        ]
        rows += numbered_lines[1:] if name == "headless.csv" else numbered_lines
    return _table(
        rng.sample(rows, len(rows)),
        file_name="string",
        line_no="int64",
        line_text="string",
    )


def _generate_foreign_events() -> pa.Table:
    values = [
        "7",
        '"007"',
        "999999999",
        "1000000000",
        "-1",
        "1.0",
        "1e2",
        '""',
        '" 5"',
        '"5\\n"',
        '"٣"',
        "[1]",
        "null",
    ]
    props = [f'{{"a": {{"k": 1}}, "k": {value}}}' for value in values]
    props += [
        None,
        "",
        "5",
        '[{"k": 1}]',
        "{'k': 1}",
        '{"k": 1} x',
        '{"k": 1}}',
        '{"k": 1,',
        '{"K": 1}',
        ' {"k": 2}\n',
    ]
    rows = [
        (1, EXTREME_TIMES[0], index or None, "view", 1.0, payload)
        for index, payload in enumerate(props)
    ]
    rows.append((2, None, 1, None, None, '{"k": 1}'))
    return _table(
        rows,
        event_id="int64",
        ts=TIME,
        user_id="int64",
        event_type="string",
        value="double",
        props="string",
    )


def _generate_lookup_tables(rng: random.Random) -> dict[str, pa.Table]:
    chain = rng.sample([f"guest{index}" for index in range(40)], 40)
    pairs = [
        *zip(["u", *chain], [*chain, "u_a"]),
        ("😀", "ｚ"),
        ("ｚ", "😀"),
        ("2", "2"),
        ("", "10"),
    ]
    pairs += [("é", None), (None, "lonely"), (None, None)]
    links = [(index, *pair, START_TIMES[0]) for index, pair in enumerate(pairs)]
    reviews = [
        ("crawler", True, 7),
        ("u", False, 8),
        ("2", None, 9),
        ("", True, 14),
        ("absent", False, 10),
    ]
    reviews = [
        (user, is_robot, datetime(2025, 4, day)) for user, is_robot, day in reviews
    ]
    catalog = [
        ("p1", "b", Decimal("9.99")),
        ("p2", None, None),
        ("", "new", Decimal("1.00")),
        ("unsold", "b", None),
    ]
    settings = [
        ("a_b", 30, 2),
        ("b", 2**31 - 1, 5000),
        ("B", 0, -1),
        ("", None, None),
        ("unused", 60, 1),
    ]
    return {
        "user_links": _table(
            links,
            link_id="int64",
            user_id="string",
            linked_user_id="string",
            linked_at=TIME,
        ),
        "robot_reviews": _table(
            reviews, user_id="string", is_robot="bool", reviewed_at=TIME
        ),
        "product_catalog": _table(
            catalog,
            product="string",
            category="string",
            list_price=pa.decimal128(10, 2),
        ),
        "category_settings": _table(
            settings, category="string", gap_seconds="int32", top_n="int32"
        ),
    }
