"""Field tables of the two feeds.

Each feed is described once, as rows of (payload key, wire name, wire type, table column, table
type). Normalising, encoding, decoding, typing and validation are all derived from these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# The ten symbols both feeds subscribe to, lower case as they appear in the stream names.
SUBSCRIBED_SYMBOLS = (
    "btcusdt",
    "ethusdt",
    "bnbusdt",
    "xrpusdt",
    "solusdt",
    "adausdt",
    "dogeusdt",
    "maticusdt",
    "dotusdt",
    "avaxusdt",
)


@dataclass(frozen=True)
class Field:
    key: str  # key inside the exchange payload (case-sensitive)
    wire: str  # field name of the flat wire record on the topic
    wire_type: str  # "string", "bigint" or "boolean"
    column: str  # column of the typed table
    column_type: str  # "float", "string", "bigint", "boolean" or "timestamp"


@dataclass(frozen=True)
class Feed:
    name: str
    payload_path: tuple[str, ...]  # where the payload object sits inside a frame
    fields: tuple[Field, ...]
    wire_order: tuple[str, ...]  # field order of the wire schema
    table_order: tuple[str, ...]  # column order of the typed table
    topic: str
    table: str
    interval: str | None  # the one channel interval kept by the subscription filter

    def field(self, wire: str) -> Field:
        for f in self.fields:
            if f.wire == wire:
                return f
        raise KeyError(wire)

    def by_column(self, column: str) -> Field:
        for f in self.fields:
            if f.column == column:
                return f
        raise KeyError(column)

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(f.key for f in self.fields)

    @property
    def wire_fields(self) -> tuple[Field, ...]:
        return tuple(self.field(w) for w in self.wire_order)

    @property
    def table_fields(self) -> tuple[Field, ...]:
        return tuple(self.by_column(c) for c in self.table_order)

    def wire_ddl(self) -> str:
        return ", ".join(f"`{f.wire}` {f.wire_type.upper()}" for f in self.wire_fields)

    def table_ddl(self, numeric: str = "float") -> str:
        def sql_type(f: Field) -> str:
            if f.column_type == "float":
                return "DECIMAL(28,8)" if numeric == "decimal" else "FLOAT"
            return f.column_type.upper()

        return ", ".join(f"`{f.column}` {sql_type(f)}" for f in self.table_fields)


KLINE = Feed(
    name="kline",
    payload_path=("data", "k"),
    fields=(
        Field("c", "close", "string", "close", "float"),
        Field("o", "open", "string", "open", "float"),
        Field("h", "high", "string", "high", "float"),
        Field("l", "low", "string", "low", "float"),
        Field("q", "volume", "string", "volume", "float"),
        Field("s", "symbol", "string", "symbol", "string"),
        Field("i", "interval", "string", "interval", "string"),
        Field("n", "numTrades", "bigint", "num_trades", "bigint"),
        Field("x", "klineClosed", "boolean", "isKlineClosed", "boolean"),
        Field("T", "closeTime", "bigint", "closetime", "timestamp"),
        Field("t", "startTime", "bigint", "starttime", "timestamp"),
    ),
    wire_order=(
        "close", "open", "high", "low", "interval", "klineClosed",
        "symbol", "volume", "numTrades", "closeTime", "startTime",
    ),
    table_order=(
        "close", "high", "low", "open", "volume", "symbol",
        "interval", "num_trades", "isKlineClosed", "closetime", "starttime",
    ),
    topic="kline_data",
    table="kline_1m_data",
    interval="1m",
)

BOOK = Feed(
    name="book",
    payload_path=("data",),
    fields=(
        Field("u", "update_id", "bigint", "update_id", "bigint"),
        Field("s", "symbol", "string", "symbol", "string"),
        Field("b", "bestbidprice", "string", "bestbidprice", "float"),
        Field("B", "bestbidqty", "string", "bestbidqty", "float"),
        Field("a", "bestaskprice", "string", "bestaskprice", "float"),
        Field("A", "bestaskqty", "string", "bestaskqty", "float"),
        Field("E", "eventtime", "bigint", "eventtime", "timestamp"),
        Field("T", "transactiontime", "bigint", "transactiontime", "timestamp"),
    ),
    wire_order=(
        "update_id", "symbol", "bestbidprice", "bestbidqty",
        "bestaskprice", "bestaskqty", "eventtime", "transactiontime",
    ),
    table_order=(
        "update_id", "symbol", "bestbidprice", "bestbidqty",
        "bestaskprice", "bestaskqty", "eventtime", "transactiontime",
    ),
    topic="order_book_data",
    table="order_book_data",
    interval=None,
)

FEEDS = {KLINE.name: KLINE, BOOK.name: BOOK}


def feed_by_name(name: str) -> Feed:
    return FEEDS[name]
