"""Generate a small extract full of edge cases: nulls, ties, boundary values, hot keys and corrupt row images.

All names, passwords, card numbers and corrupt strings here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.schema.company import (
    AUDITED_TABLES,
    EMPLOYEES,
    LOGIN_ATTEMPTS,
    USER_ACCOUNTS,
)
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.sources.extracts import FEEDS_WITH_DUPLICATES

NOW = datetime(2025, 6, 2, 12)
TICK = timedelta(microseconds=1)

EXTRACT_SPECS = (*HOSPITAL_TABLES, EMPLOYEES, USER_ACCOUNTS, LOGIN_ATTEMPTS)
ROW_COUNTS = {
    "departments": 4,
    "doctors": 8,
    "patients": 14,
    "beds": 16,
    "user_accounts": 12,
    "login_attempts": 400,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "O'Neil",
    'say "hi",',
    "a\\",
    "top\r\nbottom",
    "\ttab",
    '{"salary":1}',
]
_TEXTS += ["🙂" * 50, "x" * 51]
_USERNAMES = ["root"] * 6 + [
    "ada",
    "ada",
    "Ada",
    "bo",
    "cy",
    "",
    "' oR 1=1",
    "o'hara",
    "a';--",
    "u" * 51,
    "%",
]
_PASSWORDS = ["open", "open", "open ", "", "şifre", "p" * 300]
_EMAILS = ["{}@x.example", " {}@X.EXAMPLE ", "{}@x.example\t", "İÖ{}@x.example", "  "]
_WRITERS = ["admin", "hr_manager"] * 3 + [
    "Admin",
    "finance_analyst",
    "customer_service",
    "migration_tool",
]
_VALUES_BY_COLUMN = {
    ("beds", "status"): ["free"] * 5 + ["occupied", "repair", "Free"],
    ("appointments", "status"): ["pending", "done", "no_show"] * 3
    + ["cancelled", "done ", ""],
    "floor": [-2, 0, 20, 20, 21],
    "capacity": [1, 5, 9, 9, 0],
    "days": [1, 7, 30, 0, -1],
    "sex": ["E", "K"] * 5 + ["e"],
    "blood_type": ["0+", "AB-"] * 5 + ["O+"],
    "department": ["Finance", "Finance", "Help Desk", "finance", "Finance "],
    "salary": [
        "61000",
        " 0.05 ",
        "-0.004",
        "-0",
        "0.45",
        "1e3",
        "12\n",
        "n/a",
        "",
        "999999999999.99",
        "٣",
    ],
    "role": ["user", "user", "admin", "Admin", "é", "r" * 21],
    "username": _USERNAMES,
    "initial_password": _PASSWORDS,
    "offered_password": _PASSWORDS,
    "ip_address": ["203.0.113.9"] * 4 + ["192.0.2.1", "192.0.20.1", "2001:db8::1"],
    "success": [False] * 5 + [True, None],
    "type": ["payment", "refund", "failed_payment", "Payment"],
    "amount": [
        Decimal(text)
        for text in (
            "12.50",
            "7",
            "0.005",
            "0.004",
            "-3.10",
            "99999999.994",
            "99999999.995",
        )
    ],
    "birth_date": [
        date(1939, 12, 31),
        date(1940, 1, 1),
        date(1899, 3, 1),
        date(1980, 2, 29),
    ],
    "hire_date": [date(2009, 12, 31), date(2010, 1, 1), date(2024, 5, 5), None],
}
# Cutoffs used by the jobs, plus a timestamp in the DST gap of the test session's time zone.
_BOUNDARY_TIMESTAMPS = [
    NOW,
    NOW - timedelta(days=1),
    NOW - timedelta(days=7),
    datetime(2025, 6, 2),
    datetime(2025, 6, 3),
    datetime(2024, 12, 1),
    datetime(2025, 4, 1),
    datetime(2025, 3, 9, 2, 30),
]
_LOG_BOUNDARY_TIMESTAMPS = [
    datetime(2025, 6, day, hour)
    for day, hour in [(3, 2), (7, 0), (9, 12), (12, 0), (12, 14), (12, 15), (13, 18)]
]


def write_edge_case_extract(output_dir, seed=7):
    """Write the extract to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    for spec in EXTRACT_SPECS:
        write_table(
            output_dir,
            spec,
            _simulate_delivery(
                rng, spec, [_row(rng, spec, key) for key in _keys(spec.name)]
            ),
        )
    write_table(
        output_dir, CHANGE_LOG, _simulate_delivery(rng, CHANGE_LOG, _entries(rng))
    )
    return str(output_dir)


def write_table(output_dir, spec, records):
    """Write a list of dicts as one Parquet table of an extract, filling missing columns with nulls."""
    schema = pa.schema(
        [(column.name, _ARROW_TYPES[column.type]) for column in spec.columns]
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{output_dir}/{spec.name}.parquet"
    )


def _keys(table_name):
    """Return non-contiguous primary keys for a table, starting from a negative value."""
    return range(-6, 7 * ROW_COUNTS.get(table_name, 40) - 6, 7)


def _simulate_delivery(rng, spec, records):
    if spec.name in FEEDS_WITH_DUPLICATES:
        records = records + rng.sample(records, 5) + [records[-1]] * 12
    return rng.sample(records, len(records))


def _row(rng, spec, key):
    return {
        spec.key: key,
        **{
            column.name: _random_value(rng, spec, column) for column in spec.columns[1:]
        },
    }


def _random_value(rng, spec, column):
    non_nullable = spec.name == "departments" or (column.name, column.type) == (
        "created_at",
        "timestamp",
    )
    if not non_nullable and rng.random() < 0.05:
        return None
    candidates = _VALUES_BY_COLUMN.get(
        (spec.name, column.name)
    ) or _VALUES_BY_COLUMN.get(column.name)
    if candidates:
        return rng.choice(candidates)
    if column.parent:
        return rng.choice([1, rng.choice([*_keys(column.parent), 2**40])])
    if column.name == "attempted_at":
        minutes_ago = rng.choice([-10, 0, 10, 30, 30, 40, 60, 70, 1440])
        return NOW - timedelta(minutes=minutes_ago) + rng.choice([-1, 0, 0]) * TICK
    if column.type.startswith("timestamp"):
        timestamp = rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice([-1, 0, 0, 1]) * TICK
        return (
            timestamp.replace(tzinfo=timezone.utc)
            if column.type == "timestamp"
            else timestamp
        )
    if column.name == "email":
        return rng.choice(_EMAILS).format(rng.randrange(9))
    return (
        rng.choice(_TEXTS)
        if column.max_length is None or rng.random() < 0.1
        else f"0{rng.randrange(60)}"
    )


def _entries(rng):
    logged_specs = [*HOSPITAL_TABLES[1:], *AUDITED_TABLES, *AUDITED_TABLES]
    batch_times = sorted(
        [NOW + timedelta(minutes=rng.randrange(20_000)) for _ in range(110)]
        + _LOG_BOUNDARY_TIMESTAMPS * 2
    )
    entries, row_images = [], {}
    for batch_index, batch_time in enumerate(batch_times):
        changed_by = rng.choice(_WRITERS)
        changed_at = batch_time - timedelta(hours=5) * (rng.random() < 0.1)
        spec = rng.choice(logged_specs)
        seq = batch_index * 100
        for _ in range(rng.choice([1, 1, 2, 3, 9])):
            spec = rng.choice([spec] * 3 + [rng.choice(logged_specs)])
            seq += rng.choice([1] * 9 + [2])
            operation = rng.choice(
                ["INSERT", "UPDATE"] * 8 + ["DELETE"] * 5 + ["TRUNCATE"]
            )
            row_id = rng.choice(
                [1, *rng.choices(_keys(spec.name), k=2), 5000 + rng.randrange(3)]
            )
            after = (
                None
                if operation == "DELETE"
                else _maybe_corrupt_image(rng, _image(rng, spec, row_id))
            )
            before = (
                None
                if operation == "INSERT"
                else row_images.get((spec.name, row_id)) or _image(rng, spec, row_id)
            )
            row_images[spec.name, row_id] = after
            values = (
                seq,
                9000 - batch_index,
                spec.name,
                operation,
                row_id,
                before,
                after,
                changed_by,
                changed_at,
            )
            entries.append(dict(zip(CHANGE_LOG.column_names, values)))
    return [
        *entries,
        {**entries[-1], "seq": 2**50, "batch_id": 1, "table_name": "unheard_of"},
    ]


def _image(rng, spec, row_id):
    fields = (item for item in _row(rng, spec, row_id).items() if rng.random() > 0.03)
    return "{" + ",".join(f'"{name}":{_to_json(value)}' for name, value in fields) + "}"


def _to_json(value):
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, datetime):
        value = f"{value:%Y-%m-%dT%H:%M:%S.%f}" + ("Z" if value.tzinfo else "")
    return json.dumps(value, ensure_ascii=False, default=str)


def _maybe_corrupt_image(rng, image):
    invalid_dates_image = image.replace('_at":"20', '_at":"no').replace(
        '_date":"20', '_date":"no'
    )
    variants = [
        image[:-1],
        image + "}",
        f"[{image}]",
        "",
        None,
        "{}",
        f" {image}\n",
        invalid_dates_image,
    ]
    return rng.choice([image] * 50 + variants)
