"""Schema and storage layout definitions for all persisted tables."""

from orderlake.schemas import (
    DUMP_LINE_COLUMNS,
    DUMP_REJECT_COLUMNS,
    DUMP_REPORT_FIELDS,
    MARKET_KEYS,
    ORDER_COLUMNS,
    PRICE,
    REGIONAL_BOOK_KEYS,
    REGIONAL_SIDE_KEYS,
    REPORT_COLUMNS,
    REPORT_CONTENT_KEYS,
    SUMMARY_COLUMNS,
    TOTALS_COLUMNS,
    select_columns,
)
from orderlake.sources.tables import (
    Table,
    partition_by_day,
    partition_by_range,
    partition_by_value,
)

# Tables are partitioned by their lookup or merge key.
_MARKET_PARTITIONING = partition_by_range(*MARKET_KEYS)
_ORDER_PARTITIONING = partition_by_range("order_id")
_DUMP_DAY_PARTITIONING = partition_by_value("dump_day", "DATE")

# Static data

_STATIC_COLUMNS = {
    "table_name": "STRING",
    "id": "BIGINT",
    "region_id": "BIGINT",
    "name": "STRING",
}

REGIONS = Table("regions", select_columns(_STATIC_COLUMNS, "id", "name"))
SYSTEMS = Table("systems", select_columns(_STATIC_COLUMNS, "id", "region_id", "name"))
TYPES = Table("types", select_columns(_STATIC_COLUMNS, "id", "name"))
STATIC_TABLES = (REGIONS, SYSTEMS, TYPES)

SCRIPT_REJECTS = Table(
    "script_rejects",
    {
        "script_name": "STRING",
        "file_name": "STRING",
        "line_no": "BIGINT",
        "problem": "STRING",
        "line": "STRING",
    },
)
UPSTREAM_REJECTS = Table("upstream_rejects", {**_STATIC_COLUMNS, "problem": "STRING"})
STATIC_CHANGES = Table(
    "static_changes",
    {**_STATIC_COLUMNS, "old_name": "STRING", "merge_action": "STRING"},
)

# Orders

STAGED_ORDERS = Table("orders_raw", ORDER_COLUMNS)
ORDERS = Table(
    "orders", ORDER_COLUMNS, partition_by_range("system_id", "type_id", "id")
)
# The orders table with merge metadata columns. These columns are not visible when reading through ORDERS.
MERGED_ORDERS = Table(
    ORDERS.name,
    {
        **ORDER_COLUMNS,
        "stored_id": "BIGINT",
        "staged_id": "BIGINT",
        "merge_action": "STRING",
    },
    ORDERS.layout,
)
DUMP_REJECTS = Table("dump_rejects", DUMP_REJECT_COLUMNS, sparse=True)
DUMP_AUDIT = Table(
    "dump_audit",
    {
        "file_name": "STRING",
        "rows_read": "BIGINT",
        "rows_accepted": "BIGINT",
        "rows_rejected": "BIGINT",
        "blank_lines": "BIGINT",
    },
)

# Summaries

SUMMARY = Table("profit_mv", SUMMARY_COLUMNS, _MARKET_PARTITIONING)

# The main outputs of a refresh, and the audit tables that record its input counts and rejected rows.
MAIN_TABLES = (*STATIC_TABLES, ORDERS, SUMMARY)
AUDIT_TABLES = (SCRIPT_REJECTS, DUMP_REJECTS, DUMP_AUDIT)

NAMED_SUMMARY = Table(
    "summary_report",
    {
        **SUMMARY_COLUMNS,
        "region_name": "STRING",
        "system_name": "STRING",
        "type_name": "STRING",
    },
    sort_by=tuple(MARKET_KEYS),
)
DAILY_SUMMARY = Table(
    "daily_summary",
    {"dump_day": "DATE", **SUMMARY_COLUMNS},
    _DUMP_DAY_PARTITIONING,
    tuple(MARKET_KEYS),
)
DAILY_REJECTS = Table(
    "daily_rejects",
    {**DUMP_REJECT_COLUMNS, **select_columns(DUMP_LINE_COLUMNS, "dump_day")},
    _DUMP_DAY_PARTITIONING,
)
SIDE_TOTALS = Table(
    "side_totals",
    {**select_columns(ORDER_COLUMNS, *MARKET_KEYS, "bid"), **TOTALS_COLUMNS},
    _MARKET_PARTITIONING,
)

# Tables built from the report feed

REPORT_HISTORY = Table(
    "report_history", REPORT_COLUMNS, partition_by_range("order_id", "report_id")
)
LATEST_REPORTS = Table("latest_reports", REPORT_COLUMNS, _ORDER_PARTITIONING)
# Duplicate reports share a timestamp, so a new dump is deduplicated against only the day partitions it covers.
DUMP_HISTORY = Table(
    "dump_history",
    {
        **select_columns(REPORT_COLUMNS, "report_id", *DUMP_REPORT_FIELDS),
        "dump_day": "DATE",
    },
    partition_by_day("reported_at"),
    sort_by=("order_id",),
)
ORDER_SIGHTINGS = Table(
    "order_sightings",
    select_columns(
        REPORT_COLUMNS, "order_id", "reported_at", "report_id", "price", "vol_remain"
    ),
    partition_by_range("order_id", "report_id"),
)
ORDER_VERSIONS = Table(
    "order_versions",
    {
        "order_id": "BIGINT",
        "version_no": "INT",
        "price": PRICE,
        "vol_remain": "INT",
        "valid_from": "TIMESTAMP_NTZ",
        "valid_to": "TIMESTAMP_NTZ",
    },
    partition_by_range("order_id", "version_no"),
)
ORDER_SKETCHES = Table(
    "order_sketches",
    {"region_id": "BIGINT", "report_day": "DATE", "sketch": "BINARY"},
    sort_by=("report_day",),
)
CURRENT_ORDERS = Table(
    "current_orders",
    select_columns(
        REPORT_COLUMNS, "order_id", "report_id", *REPORT_CONTENT_KEYS, "reported_at"
    ),
    _ORDER_PARTITIONING,
)
HOURLY_PRICES = Table(
    "hourly_prices",
    {
        "hour_start": "TIMESTAMP_NTZ",
        **select_columns(REPORT_COLUMNS, *REGIONAL_SIDE_KEYS),
        **TOTALS_COLUMNS,
        "avg_price": "DOUBLE",
    },
    partition_by_day("hour_start"),
    sort_by=tuple(REGIONAL_BOOK_KEYS),
)
BARGAIN_ALERTS = Table(
    "bargain_alerts",
    {
        **select_columns(REPORT_COLUMNS, "order_id", *REGIONAL_BOOK_KEYS, "price"),
        "best_buy": PRICE,
        "buyer_system_id": "BIGINT",
        "unit_profit": PRICE,
    },
    _ORDER_PARTITIONING,
)
QUOTES = Table(
    "quotes",
    {
        "hour": "BIGINT",
        **select_columns(
            REPORT_COLUMNS, "report_id", *REGIONAL_SIDE_KEYS, "price", "reported_at"
        ),
    },
    partition_by_range("hour", *REGIONAL_BOOK_KEYS, "report_id"),
)
CROSSED_QUOTES = Table(
    "crossed_quotes",
    {
        **select_columns(
            REPORT_COLUMNS, "report_id", *REGIONAL_BOOK_KEYS, "price", "reported_at"
        ),
        "match_count": "BIGINT",
        "best_buy": PRICE,
        "buy_report_id": "BIGINT",
    },
    partition_by_range("report_id"),
)
COVERAGE_SPANS = Table(
    "coverage_spans",
    {
        "system_id": "BIGINT",
        "span_start": "TIMESTAMP_NTZ",
        "span_end": "TIMESTAMP_NTZ",
        "report_count": "BIGINT",
    },
    partition_by_day("span_end"),
    sort_by=("system_id", "span_start"),
)
