"""Key columns and schemas for the order data.

Regions contain systems, systems contain stations, and a type is a tradable item. A *market* is one item in
one system of one region. An order's *content* is all of its columns except its ID.
"""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

SELL = 0
BUY = 1

PRICE = "DECIMAL(18,2)"
MONEY = "DECIMAL(38,2)"

CONTENT_COLUMNS = {
    "region_id": "BIGINT",
    "system_id": "BIGINT",
    "station_id": "BIGINT",
    "type_id": "BIGINT",
    "bid": "INT",
    "price": PRICE,
    "volume": "INT",
}

CONTENT_KEYS = list(CONTENT_COLUMNS)
MARKET_KEYS = ["region_id", "system_id", "type_id"]
REGIONAL_BOOK_KEYS = ["region_id", "type_id"]
REGIONAL_SIDE_KEYS = ["region_id", "type_id", "bid"]
ITEM_SIDE_KEYS = ["type_id", "bid"]
REPORT_CONTENT_KEYS = [
    "region_id",
    "system_id",
    "station_id",
    "type_id",
    "bid",
    "price",
    "vol_remain",
]

ORDER_COLUMNS = {"id": "BIGINT", **CONTENT_COLUMNS}

SUMMARY_COLUMNS = {
    "type_id": "BIGINT",
    "region_id": "BIGINT",
    "system_id": "BIGINT",
    "avg_buy": "DOUBLE",
    "min_buy": "DOUBLE",
    "max_buy": "DOUBLE",
    "avg_sell": "DOUBLE",
    "min_sell": "DOUBLE",
    "max_sell": "DOUBLE",
    "buy_volume": "BIGINT",
    "sell_volume": "BIGINT",
}

TOTALS_COLUMNS = {
    "order_count": "BIGINT",
    "min_price": PRICE,
    "max_price": PRICE,
    "total_volume": "BIGINT",
    "total_value": MONEY,
}

REPORT_COLUMNS = {
    "report_id": "BIGINT",
    "order_id": "BIGINT",
    "region_id": "BIGINT",
    "system_id": "BIGINT",
    "station_id": "BIGINT",
    "type_id": "BIGINT",
    "bid": "INT",
    "price": PRICE,
    "min_volume": "INT",
    "vol_remain": "INT",
    "vol_entered": "INT",
    "issued_at": "TIMESTAMP_NTZ",
    "duration_days": "INT",
    "reporter_id": "BIGINT",
    "reported_at": "TIMESTAMP_NTZ",
    "received_at": "TIMESTAMP_NTZ",
}

# Report fields available in a dump line: all except the report ID and the arrival timestamp.
DUMP_REPORT_FIELDS = [
    name for name in REPORT_COLUMNS if name not in ("report_id", "received_at")
]

DUMP_LINE_COLUMNS = {
    "line_id": "BIGINT",
    "file_name": "STRING",
    "dump_day": "DATE",
    "line_no": "BIGINT",
    "line": "STRING",
}

DUMP_REJECT_COLUMNS = {
    "line_id": "BIGINT",
    "file_name": "STRING",
    "line_no": "BIGINT",
    "reason": "STRING",
    "field_name": "STRING",
    "line": "STRING",
}

SCRIPT_LINE_COLUMNS = {
    "line_id": "BIGINT",
    "script_name": "STRING",
    "line_no": "BIGINT",
    "line": "STRING",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def select_columns(columns: ColumnTypes, *names: str) -> dict[str, str]:
    """Return the named columns and their types, in the order given."""
    return {name: columns[name] for name in names}
