"""A synthetic shop dataset small enough to verify every report by hand.

It has nine sales (invoice lines 1 to 9) totalling 12.55. Customer 1 has five of them for 6.05,
customer 2 has two for 2.00, and customer 3 has two for 4.50.
"""

from datetime import datetime
from decimal import Decimal


def _rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts. Amounts are given as floats for brevity and converted to Decimal."""

    def float_to_decimal(value):
        return Decimal(str(value)) if isinstance(value, float) else value

    return [
        dict(zip(columns.split(), map(float_to_decimal, row), strict=True))
        for row in rows
    ]


_PLAYLISTS = {1: [1, 1, 2], 2: [1, 2, 3, 5], 3: [3, 5, 99], 4: [], 99: [4, 5]}

TINY_SHOP = {
    "genres": _rows("genre_id genre_name", (1, "Rock"), (2, "Rock"), (3, None)),
    "artists": _rows("artist_id artist_name", (1, "Band")),
    "albums": _rows(
        "album_id title artist_id", (1, "Live", 1), (2, "Live", 1), (3, "Lost", 99)
    ),
    "tracks": _rows(
        "track_id track_name album_id genre_id composer length_ms",
        (1, "Intro", 1, 1, "Ada", 10),
        (2, "Intro", 1, 2, "Ada", 20),
        (3, "Solo", 2, 99, "", None),
        (4, None, 3, 3, None, 40),
        (5, "Unsold", 3, 2, "Ben", 50),
    ),
    "employees": _rows(
        "employee_id reports_to birth_date country address",
        (10, 20, datetime(1990, 12, 31), "Peru", "7 Elm Row"),
        (20, 10, None, None, "7 Oak Way"),
        (30, 20, datetime(2000, 1, 1), "Chad", None),
    ),
    "shop_customers": _rows(
        "customer_id country support_rep_id",
        (1, "Peru", 30),
        (2, None, 10),
        (3, "Peru", 99),
        (4, "Laos", 10),
    ),
    "invoices": _rows(
        "invoice_id customer_id invoice_date billing_address billing_country billing_city total",
        (1, 1, datetime(2021, 1, 5), "7", "Peru", "Lima", 2.05),
        (2, 1, datetime(2022, 1, 31, 23, 59, 59), None, "Peru", None, 4.01),
        (3, 2, datetime(2021, 1, 5, 0, 30), "7 Elm Row", "Peru", "Lima", None),
        (4, 3, None, None, None, None, 4.5),
        (5, 99, datetime(2021, 6, 1), None, None, None, 1.0),
    ),
    "invoice_lines": _rows(
        "invoice_line_id invoice_id track_id quantity unit_price",
        (1, 1, 1, 1, 1.0),
        (1, 1, 1, 1, 1.0),
        (2, 1, 2, 1, 1.05),
        (3, 2, 1, 5, 1.0),
        (4, 2, 2, -1, 1.0),
        (5, 2, 4, None, 1.0),
        (6, 3, 1, 2, 1.0),
        (7, 3, 2, 1, None),
        (8, 4, 3, 3, 1.5),
        (9, 4, 1, 0, 1.0),
        (10, 5, 5, 1, 1.0),
        (11, None, 99, 1, 2.0),
        (12, 4, 99, None, None),
    ),
    "playlists": _rows(
        "playlist_id playlist_name", (1, "Mix"), (2, "Mix"), (3, None), (4, "New")
    ),
    "playlist_tracks": [
        {"playlist_id": playlist_id, "track_id": track_id}
        for playlist_id, tracks in _PLAYLISTS.items()
        for track_id in tracks
    ],
}
