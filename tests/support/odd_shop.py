"""A small synthetic shop dataset covering the edge cases that the input may contain.

It includes nulls in every nullable column, duplicate rows, orphaned foreign keys, boundary ids,
ties, near-identical names, maximum amounts, cycles in the reporting hierarchy, timestamps in
daylight saving gaps, and deliberately malformed CSV lines.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from songmart.sources.schemas import FILE_KINDS, TABLES, Field
from tests.support.dumps import make_corrupt_dump

_ROW_COUNTS = {
    "invoice_lines": 900,
    "invoices": 150,
    "shop_customers": 25,
    "employees": 12,
    "tracks": 24,
    "albums": 10,
    "artists": 5,
    "genres": 6,
    "playlists": 20,
    "catalog_updates": 60,
}

_FOREIGN_KEY_TARGETS = {
    "invoice_id": "invoices",
    "customer_id": "shop_customers",
    "support_rep_id": "employees",
    "reports_to": "employees",
    "track_id": "tracks",
    "album_id": "albums",
    "artist_id": "artists",
    "genre_id": "genres",
    "playlist_id": "playlists",
}

_EXTREME_IDS = [-(2**63), 2**63 - 1, 0, -1, 2**40]
_UNKNOWN_IDS = [777_777, -777_777]

_NOTE_EMOJI = "\U0001f3b5"
_TEXTS = [
    "Rock",
    "rock",
    "Rock ",
    "",
    "NULL",
    "\u00e9",
    "e\u0301",
    _NOTE_EMOJI,
    "\uff21",
    "x" * 230,
]
_ADDRESSES = ["12", "12 Elm Row", "12 Oak Way", " 7 Mill End", "", "Quay", "Quay 9"]
_TIMES = [
    datetime(1500, 2, 28, 23, 59, 59),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2000, 12, 31),
    datetime(2001, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 14, 2, 30, 0, 500_000),
    datetime(2021, 3, 14, 3, 30),
    datetime(2023, 12, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1, 0, 0, 0, 1),
    datetime(2026, 1, 1),
]
_PRICES = [
    Decimal(price) for price in ("0.99", "0.99", "1.99", "0", "-0.01", "99999999.99")
]
_QUANTITIES = [1, 1, 1, 2, 0, -3, 2**31 - 1]

# Raw CSV field values for each data type, as (valid, invalid) lists.
_CSV_VALUES = {
    LongType: (
        [
            "1",
            "2",
            "3",
            "4",
            '"5"',
            "006",
            "-0",
            "9223372036854775807",
            "-9223372036854775808",
        ],
        ["9223372036854775808", "+1", " 1", "1.0", "1e3", "١", '""', "null", "-"],
    ),
    IntegerType: (
        ["1", "2", "-3", "2147483647", "-2147483648"],
        ["2147483648", "-2147483649"],
    ),
    DecimalType: (
        ["0.99", "1.5", "-2", '"99999999.99"'],
        ["1.999", '"1,5"', "123456789", ".5", "1.", "NaN"],
    ),
    TimestampNTZType: (
        [
            "2021-03-14 02:30:00",
            '"2024-02-29 23:59:59"',
            "2000-02-29 00:00:00",
            "0001-01-01 00:00:00",
        ],
        [
            "1900-02-29 00:00:00",
            "2021-01-01 24:00:00",
            "0000-01-01 00:00:00",
            "2021-01-01",
        ],
    ),
    StringType: (
        [
            "0171",
            " a ",
            '"a,b"',
            '"a ""b"""',
            '""',
            '""""',
            "a\\",
            '"a\\"',
            _NOTE_EMOJI * 10,
            "null",
        ],
        ['a"b', '"a', '"a"b', ' "a"', "y" * 221, '"' + '""' * 221 + '"', "a,b"],
    ),
}
_NULL_TOKENS = ["", "NULL", '"NULL"']


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every export table, keyed by table name."""
    rng = random.Random(seed)
    ids = {
        name: [
            *_EXTREME_IDS,
            *rng.sample(range(1, 2 * count), count - len(_EXTREME_IDS)),
        ]
        for name, count in _ROW_COUNTS.items()
    }
    tables = {}
    for name in _ROW_COUNTS:
        key, *fields = TABLES[name].fields
        tables[name] = [
            {
                key.name: row_id,
                **{field.name: _random_value(field, ids, rng) for field in fields},
            }
            for row_id in ids[name]
        ]
    tables["playlist_tracks"] = _playlist_entries(ids, rng)
    for rows in tables.values():
        rows.extend(rng.choices(rows, k=len(rows) // 3))
        rng.shuffle(rows)
    return {
        **tables,
        "csv_lines": make_edge_case_csv_lines(rng),
        **make_corrupt_dump(rng),
    }


def make_edge_case_csv_lines(
    rng: random.Random, records_per_file: int = 25
) -> list[dict]:
    """Generate lines of valid, malformed, wrong-header and headerless files of every kind."""
    lines = [("unknown", 1, 1, "a,b"), ("unknown", 1, 2, '"')]
    for kind, table in FILE_KINDS.items():
        valid_header = ",".join(table.columns)
        files = {
            2: (valid_header, 0),
            3: (valid_header, 0.5),
            5: (valid_header.upper(), 0),
            8: (None, 0),
            9: (valid_header, 0),
        }
        lines += [(kind, 1, 1, valid_header), (kind, 3, 1000, "")]
        for file_no, (header, error_rate) in files.items():
            lines += [(kind, file_no, 1, header)] if header else []
            for line_no in range(2, 2 + records_per_file):
                fields = (
                    _random_csv_value(f, error_rate / len(table.fields), rng)
                    for f in table.fields
                )
                lines.append((kind, file_no, line_no, ",".join(fields)))
    return [dict(zip(TABLES["csv_lines"].columns, line)) for line in lines]


def _random_value(field: Field, ids: dict[str, list[int]], rng: random.Random):
    if rng.random() < 0.08:
        return None
    if field.name in _FOREIGN_KEY_TARGETS:
        return rng.choice(
            _UNKNOWN_IDS
            if rng.random() < 0.07
            else ids[_FOREIGN_KEY_TARGETS[field.name]]
        )
    typical_timestamp = datetime(2021, 1, 1) + timedelta(
        hours=rng.randrange(5 * 365 * 24)
    )
    choices = {
        StringType: _ADDRESSES if field.name.endswith("address") else _TEXTS,
        TimestampNTZType: [typical_timestamp, rng.choice(_TIMES)],
        DecimalType: _PRICES,
    }
    return rng.choice(choices.get(type(field.type), _QUANTITIES))


def _playlist_entries(ids: dict[str, list[int]], rng: random.Random) -> list[dict]:
    """Generate each playlist by randomly editing the previous one. The first two stay empty."""
    entries, tracks = [], []
    for playlist_id in [*ids["playlists"][2:], *_UNKNOWN_IDS]:
        added = rng.sample([*ids["tracks"], *_UNKNOWN_IDS], rng.randrange(4))
        tracks = [track for track in tracks if rng.random() < 0.7] + added
        entries += [{"playlist_id": playlist_id, "track_id": track} for track in tracks]
    return entries


def _random_csv_value(field: Field, error_rate: float, rng: random.Random) -> str:
    valid_values, invalid_values = _CSV_VALUES[type(field.type)]
    if rng.random() < error_rate:
        return rng.choice(invalid_values)
    return rng.choice(_NULL_TOKENS if rng.random() < 0.1 else valid_values)
