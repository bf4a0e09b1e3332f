"""Builders for small test DataFrames."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import ORDER_COLUMNS, REPORT_COLUMNS, to_ddl

START = datetime(2024, 3, 1)

_DEFAULT_CONTENT = {
    "region_id": 1,
    "system_id": 10,
    "station_id": 100,
    "type_id": 34,
    "bid": 0,
    "price": 5,
}


def orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one order per dict of overrides. Rows default to sell orders with sequential IDs from 1."""
    rows = [
        {"id": order_id, **_DEFAULT_CONTENT, "volume": 1, **row}
        for order_id, row in enumerate(overrides, start=1)
    ]
    return spark.createDataFrame(map(_with_decimal_price, rows), to_ddl(ORDER_COLUMNS))


def reports(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one report per dict of overrides. Rows default to reports of order 1 with sequential IDs from 1."""
    defaults = {
        "order_id": 1,
        **_DEFAULT_CONTENT,
        "vol_remain": 10,
        "reported_at": START,
        "received_at": START,
    }
    rows = [
        {"report_id": report_id, **defaults, **row}
        for report_id, row in enumerate(overrides, start=1)
    ]
    return spark.createDataFrame(map(_with_decimal_price, rows), to_ddl(REPORT_COLUMNS))


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _with_decimal_price(row: dict) -> dict:
    return {
        **row,
        "price": (
            None
            if row["price"] is None
            else Decimal(str(row["price"])).quantize(Decimal("0.01"))
        ),
    }
