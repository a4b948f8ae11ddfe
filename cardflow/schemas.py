"""Declared layouts of the two delivered feeds and of the tables built from them.

Both feeds are comma-separated text with a header line. Fields bind by
position, never by the header's names, so the order below is part of the
contract with the senders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Kinds a delivered field can be read as.
LONG = "long"
STRING = "string"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp"

_SPARK_TYPES = {
    LONG: T.LongType(),
    STRING: T.StringType(),
    BOOLEAN: T.BooleanType(),
    TIMESTAMP: T.TimestampType(),
}


@dataclass(frozen=True)
class FeedLayout:
    """Name and ordered, typed fields of one delivered CSV feed."""

    feed: str
    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def header(self) -> str:
        """The header line a sender is expected to write."""
        return ",".join(self.names)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, _SPARK_TYPES[k], True) for n, k in self.fields]
        )

    @property
    def string_schema(self) -> T.StructType:
        """The same fields, all read as text (used to split before typing)."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])

    def typed_fields(self) -> list[str]:
        """Fields whose text can fail to read (everything but plain text)."""
        return [n for n, k in self.fields if k != STRING]


# The client feed: eight fields in this order.
CLIENTS = FeedLayout(
    "clients",
    (
        ("id", LONG),
        ("first_name", STRING),
        ("last_name", STRING),
        ("email", STRING),
        ("gender", STRING),
        ("country", STRING),
        ("phone", STRING),
        ("birthdate", TIMESTAMP),
    ),
)

# The financial (card account) feed: six fields in this order, names as delivered.
FINANCIAL = FeedLayout(
    "financial",
    (
        ("id", LONG),
        ("cc_t", STRING),
        ("cc_n", LONG),
        ("cc_mc", STRING),
        ("a", BOOLEAN),
        ("ac_t", STRING),
    ),
)

LAYOUTS = {CLIENTS.feed: CLIENTS, FINANCIAL.feed: FINANCIAL}

# Readable names for the financial columns, by position.
ACCOUNT_NAMES = (
    "id",
    "credit_card_type",
    "credit_card_number",
    "credit_card_currency",
    "active",
    "account_type",
)

# Client columns an extract may carry; names, gender, phone and birth date stay behind.
CLIENT_ALLOWLIST = ("id", "email", "country")

# Column order of an extract: the key, the allowed client columns, then the account.
EXTRACT_COLUMNS = ("id", "email", "country") + ACCOUNT_NAMES[1:]

# Countries the standard extract selects.
DEFAULT_COUNTRIES = ("Poland", "France")

# Columns of a landed feed: one row per physical line of a delivered file.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("cut_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
