"""Small test tables. All IDs, profiles and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.tables import ATTRIBUTES

NAN, INF = float("nan"), float("inf")
RATING_SCHEMA = "seq bigint, user_id string, business_id string, stars double"
USER_COUNTS = (
    "review_count",
    "useful",
    "fans",
    "compliment_hot",
    "compliment_more",
    "compliment_note",
)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_PAIR = {"user_id": _TEXT, "business_id": _TEXT}
_LINES = {"line_id": _LONG, "line": _TEXT}
_COLUMNS = {
    "train_ratings": {"seq": _LONG, **_PAIR, "stars": _DOUBLE},
    "holdout_pairs": {"seq": _LONG, **_PAIR, "stars": _DOUBLE},
    "user_profiles": {
        "seq": _LONG,
        "user_id": _TEXT,
        "average_stars": _DOUBLE,
        **dict.fromkeys(USER_COUNTS, _LONG),
    },
    "business_profiles": {
        "seq": _LONG,
        "business_id": _TEXT,
        "stars": _DOUBLE,
        "review_count": _LONG,
        "is_open": pa.int32(),
        "attributes": pa.struct(dict.fromkeys(ATTRIBUTES, _TEXT)),
    },
    "train_lines": {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT},
    "holdout_lines": _LINES,
    "user_lines": _LINES,
    "business_lines": _LINES,
    "rating_feed": {
        "event_id": _LONG,
        **_PAIR,
        "stars": _DOUBLE,
        "rated_at": _INSTANT,
        "received_at": _INSTANT,
    },
    "score_requests": {
        "request_id": _LONG,
        **_PAIR,
        "requested_at": _INSTANT,
        "received_at": _INSTANT,
    },
}

# IDs that differ only in case or whitespace, collide when concatenated, or identify both a user and a business.
_USERS = [
    "",
    "1",
    "12",
    "U1",
    "u1 ",
    "both",
    'a,"b"',
    "é",
    "￮",
    "😀",
    *[f"u{n}" for n in range(50)],
]
_BUSINESSES = [
    "",
    "23",
    "3",
    "B1",
    " b1",
    "both",
    "￮",
    "😀",
    *[f"b{n}" for n in range(72)],
]
_STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 12 + [
    2.5,
    3.7,
    -1.0,
    0.0,
    10.0,
    None,
    NAN,
    INF,
    -INF,
]
_STAR_TEXTS = ["4", "2.0", "5.0", "3.5", " 1.0 ", "+4.", ".5", "4e0", "-1"] * 3 + [
    "",
    "n/a",
    "NaN",
    "1e999",
    "4f",
    "٤",
]
_FLAGS = ["True", "False", None, None, "true", "TRUE", "True ", "yes", "None", ""]
_NOISES = ["quiet", "average", "loud", "very_loud", None, "Loud", "u'quiet'", ""]
# The feeds span the start of daylight saving time in the tests' time zone.
FEED_START = datetime(2025, 3, 7, tzinfo=UTC)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(_COLUMNS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in _COLUMNS:
        write_table(
            data_dir / f"{name}.parquet" / "first.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def with_row_numbers(rows, first: int = 1, step: int = 1) -> list[tuple]:
    return [
        (first + n * step, *(row if isinstance(row, tuple) else (row,)))
        for n, row in enumerate(rows)
    ]


def make_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate all ten tables with unordered rows, user/business/pair skew, nulls, duplicates and invalid values."""
    rng = random.Random(seed)

    def random_pair(extra_ids: list[str]) -> tuple:
        user = "u0" if rng.random() < 0.33 else rng.choice([*_USERS, None, *extra_ids])
        business = (
            "b0"
            if rng.random() < 0.33
            else rng.choice([*_BUSINESSES, None, *extra_ids])
        )
        return user, business

    def random_csv_line() -> str:
        user, business = (entity_id or "" for entity_id in random_pair([]))
        valid = f"{user},{business},{rng.choice(_STAR_TEXTS)}"
        malformed = [
            f"{valid},extra,",
            "",
            "  ",
            user,
            f"{user},{business}",
            valid.replace(",", ";"),
        ]
        return rng.choice([valid] * 12 + malformed)

    def random_count():
        return rng.choice([0, 1, 2, 7, 40, 900, None, -3])

    def random_user() -> tuple:
        stars = rng.choice([1.5, 2.9, 3.4, 4.1, 4.8, None, NAN])
        return (
            rng.choice([*_USERS, None, "new0"]),
            stars,
            *[random_count() for _ in USER_COUNTS],
        )

    def random_business() -> tuple:
        attributes = {
            name: rng.choice(_NOISES if name == "NoiseLevel" else _FLAGS)
            for name in ATTRIBUTES
        }
        stars = rng.choice([2.0, 3.5, 4.0, 4.5, None, INF])
        is_open = rng.choice([1, 1, 1, 1, 0, None])
        return (
            rng.choice([*_BUSINESSES, None, "new1"]),
            stars,
            random_count(),
            is_open,
            rng.choice([attributes] * 5 + [None]),
        )

    def make_json_line(table: str, profile: tuple) -> str:
        record = dict(
            zip(
                list(_COLUMNS[table])[1:],
                [None if v in (NAN, INF) else v for v in profile],
                strict=True,
            )
        )
        if rng.random() < 0.4:
            record[rng.choice(list(record))] = rng.choice(
                ["7", True, 2.5, 2**40, [1], {"Seats": 4, "DriveThru": True}]
            )
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            [text] * 20 + [text[:-4], f"{text} {text}", f"[{text}]", "", "null"]
        )

    def make_feed(make_payload) -> list[tuple]:
        rows = []
        for row_id in range(400):
            event_time = FEED_START + timedelta(
                hours=3 * rng.randrange(48), microseconds=rng.choice([0, 0, 0, 1, -1])
            )
            received_at = event_time + timedelta(
                hours=rng.choice([0, 0, -1, 23.5, 24, 24.5, 100])
            )
            rows.append(
                (
                    row_id,
                    *random_pair(cold_start_ids),
                    *make_payload(),
                    rng.choice([event_time] * 30 + [None]),
                    received_at,
                )
            )
        return rows + rng.sample(rows, 40) + rows[:1] * 100

    cold_start_ids = [f"new{n}" for n in range(8)]
    disconnected_ratings = [
        ("lone", "alone", 5.0),
        ("v1", "c1", 2.0),
        ("v1", "c2", 4.0),
        ("v2", "c2", 1.0),
    ]
    users = [random_user() for _ in range(110)]
    businesses = [random_business() for _ in range(160)]
    headers = {
        "a.csv": "user_id,business_id,stars",
        "b 1%.csv": "user,business,rating",
        "_c.csv": "u3,b3,4",
        "d": "",
    }
    tables = {
        "train_ratings": [(*random_pair([]), rng.choice(_STARS)) for _ in range(1800)]
        + disconnected_ratings,
        "holdout_pairs": [
            (*random_pair(cold_start_ids), rng.choice(_STARS)) for _ in range(400)
        ]
        + [
            ("1", "23", 4.0),
            ("12", "3", 2.0),
            (None, None, 3.0),
            ("lone", "alone", 5.0),
            ("v1", "b0", 1.0),
        ],
        "user_profiles": users,
        "business_profiles": businesses,
        "train_lines": [
            (name, h if n % 50 == 0 else random_csv_line())
            for name, h in headers.items()
            for n in range(120)
        ],
        "holdout_lines": [
            headers["a.csv"] if n % 50 == 0 else random_csv_line() for n in range(150)
        ],
        "user_lines": [
            make_json_line("user_profiles", p)
            for p in [random_user() for _ in range(50)] + users[-20:]
        ],
        "business_lines": [
            make_json_line("business_profiles", p)
            for p in [random_business() for _ in range(70)] + businesses[-20:]
        ],
    }
    tables = {
        name: with_row_numbers(rows, first=-40, step=3) for name, rows in tables.items()
    }
    tables |= {
        "rating_feed": make_feed(lambda: [rng.choice(_STARS)]),
        "score_requests": make_feed(list),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
