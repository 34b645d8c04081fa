"""Explicit source schemas: column names, data types and string lengths. Nothing is inferred."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is in code points and applies only to string columns."""

    name: str
    type: DataType
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. `file_kind` is its file name prefix, if it is delivered as CSV."""

    name: str
    file_kind: str | None
    fields: tuple[Field, ...]
    has_id: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.is_text]

    @property
    def key(self) -> list[str]:
        """The primary key columns: the leading ID column, or all columns if there is none."""
        return self.columns[:1] if self.has_id else self.columns

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _bigint(name: str) -> Field:
    return Field(name, LongType())


def _int(name: str) -> Field:
    return Field(name, IntegerType())


def _money(name: str) -> Field:
    return Field(name, DecimalType(10, 2))


def _timestamp(name: str) -> Field:
    return Field(name, TimestampNTZType())


def _text(name: str, max_length: int | None = None) -> Field:
    return Field(name, StringType(), max_length)


def _postal_address(prefix: str = "") -> tuple[Field, ...]:
    return (
        _text(f"{prefix}address", 70),
        _text(f"{prefix}city", 40),
        _text(f"{prefix}state", 40),
        _text(f"{prefix}country", 40),
        _text(f"{prefix}postal_code", 10),
    )


_CONTACT_FIELDS = (
    *_postal_address(),
    _text("phone", 24),
    _text("fax", 24),
    _text("email", 60),
)

# Schemas of the shop's export. The numbers are maximum string lengths.
_SOURCE_TABLES = (
    SourceTable(
        "invoice_lines",
        "invoiceline",
        (
            _bigint("invoice_line_id"),
            _bigint("invoice_id"),
            _bigint("track_id"),
            _money("unit_price"),
            _int("quantity"),
        ),
    ),
    SourceTable(
        "invoices",
        "invoice",
        (
            _bigint("invoice_id"),
            _bigint("customer_id"),
            _timestamp("invoice_date"),
            *_postal_address("billing_"),
            _money("total"),
        ),
    ),
    SourceTable(
        "shop_customers",
        "customer",
        (
            _bigint("customer_id"),
            _text("first_name", 40),
            _text("last_name", 20),
            _text("company", 80),
            *_CONTACT_FIELDS,
            _bigint("support_rep_id"),
        ),
    ),
    SourceTable(
        "employees",
        "employee",
        (
            _bigint("employee_id"),
            _text("last_name", 20),
            _text("first_name", 20),
            _text("title", 30),
            _bigint("reports_to"),
            _timestamp("birth_date"),
            _timestamp("hire_date"),
            *_CONTACT_FIELDS,
        ),
    ),
    SourceTable(
        "tracks",
        "track",
        (
            _bigint("track_id"),
            _text("track_name", 200),
            _bigint("album_id"),
            _bigint("media_type_id"),
            _bigint("genre_id"),
            _text("composer", 220),
            _int("length_ms"),
            _bigint("size_bytes"),
            _money("unit_price"),
        ),
    ),
    SourceTable(
        "albums",
        "album",
        (_bigint("album_id"), _text("title", 160), _bigint("artist_id")),
    ),
    SourceTable("artists", "artist", (_bigint("artist_id"), _text("artist_name", 120))),
    SourceTable("genres", "genre", (_bigint("genre_id"), _text("genre_name", 120))),
    SourceTable(
        "playlists", "playlist", (_bigint("playlist_id"), _text("playlist_name", 120))
    ),
    SourceTable(
        "playlist_tracks",
        "playlisttrack",
        (_bigint("playlist_id"), _bigint("track_id")),
        has_id=False,
    ),
    SourceTable(
        "media_types", "mediatype", (_bigint("media_type_id"), _text("media_name", 120))
    ),
    SourceTable(
        "catalog_updates",
        None,
        (
            _bigint("update_id"),
            _timestamp("changed_at"),
            _bigint("album_id"),
            _text("title", 160),
            _bigint("artist_id"),
            _text("artist_name", 120),
        ),
    ),
    SourceTable(
        "csv_lines",
        None,
        (
            _text("file_kind"),
            _bigint("file_no"),
            _bigint("line_no"),
            _text("line_text"),
        ),
        has_id=False,
    ),
)

TABLES = {table.name: table for table in _SOURCE_TABLES}

# Tables delivered as CSV files, keyed by file kind.
FILE_KINDS = {table.file_kind: table for table in _SOURCE_TABLES if table.file_kind}

# Staging tables in a Parquet export. Media types are only delivered as CSV.
EXPORTED_TABLES = tuple(
    table for table in FILE_KINDS.values() if table.name != "media_types"
)
