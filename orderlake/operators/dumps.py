"""Parse CSV order dump lines into typed orders and rejected records.

A malformed line is rejected with a reason, and the rest of its file still loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import text
from orderlake.schemas import (
    CONTENT_KEYS,
    CONTENT_COLUMNS,
    DUMP_REJECT_COLUMNS,
    DUMP_REPORT_FIELDS,
)

# Dump fields in positional order. Any further fields are read only for the report history.
DUMP_FIELDS = [
    "order_id",
    "region_id",
    "system_id",
    "station_id",
    "type_id",
    "bid",
    "price",
    "min_volume",
    "vol_remain",
]

_STORED_COLUMN_NAMES = [
    "volume" if name == "vol_remain" else name for name in DUMP_FIELDS
]
_SIMPLE_FIELD_PATTERNS = [
    (
        text.SIMPLE_PRICE_PATTERN
        if name == "price"
        else (
            text.SIMPLE_INT_PATTERN
            if name in CONTENT_KEYS
            else text.SIMPLE_TEXT_PATTERN
        )
    )
    for name in _STORED_COLUMN_NAMES
]
_INVALID_MARKER = "?"


def is_header() -> Column:
    """Check whether a line is the first in its file, which is skipped regardless of its content."""
    return F.col("line_no") == 1


def is_data() -> Column:
    """Check whether a line is a data line: neither a header nor blank."""
    return ~is_header() & ~text.is_blank(F.col("line"))


def split_by_latest_day(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those before the latest ``dump_day`` and those on that day."""
    latest_day = lines.agg(F.max("dump_day")).first()[0]
    return lines.filter(F.col("dump_day") < latest_day), lines.filter(
        F.col("dump_day") == latest_day
    )


def extract_line_fields(lines: DataFrame) -> DataFrame:
    """Extract each data line's nine fields as raw strings, null if empty. An unclosed quote makes them all null."""
    line = F.col("line")
    field_count = len(DUMP_FIELDS)
    fields = F.when(
        text.starts_with_simple_fields(line, [text.SIMPLE_TEXT_PATTERN] * field_count),
        text.split_simple_fields(line, field_count),
    )
    fields = fields.when(
        ~text.has_unclosed_quote(line), text.parse_leading_fields(line, field_count)
    )
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(DUMP_FIELDS)
    )
    return (
        lines.filter(is_data())
        .select("line_id", fields.alias("fields"))
        .selectExpr("line_id", *field_exprs)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed content columns to each line, or a rejection ``reason`` and the invalid ``field_name``.

    Nearly all lines contain only plain numbers. A single regex selects those for a fast path that splits and
    casts them. Only the remaining lines are fully parsed, with their numbers normalized or marked invalid.
    """
    line = F.col("line")
    fields = F.col("fields")
    field_count = len(DUMP_FIELDS)
    is_simple = fields.isNull()
    numbers = F.when(is_simple, text.split_simple_fields(line, field_count)).otherwise(
        F.transform(fields, _normalize_number)
    )
    parsed = (
        lines.withColumn(
            "fields",
            F.when(
                ~text.starts_with_simple_fields(line, _SIMPLE_FIELD_PATTERNS),
                text.parse_leading_fields(line, field_count),
            ),
        )
        .withColumn("numbers", numbers)
        .withColumn(
            "fault", F.when(~is_simple, _parse_error(line, fields, F.col("numbers")))
        )
    )
    casts_sql = ", ".join(
        f"if(fault IS NULL, CAST(numbers[{_STORED_COLUMN_NAMES.index(name)}] AS {data_type}), NULL) AS {name}"
        for name, data_type in CONTENT_COLUMNS.items()
    )
    # The generator blocks predicate pushdown. Without it, a filter on the parsed columns would be pushed down
    # with the whole parser expression inlined into each of its terms.
    return parsed.selectExpr(
        *lines.columns,
        f"inline(array(struct({casts_sql}, fault.reason, fault.field_name)))",
    )


def drop_accepted_text(parsed: DataFrame) -> DataFrame:
    """Keep the raw text only for rejected lines, which makes parsed lines much cheaper to stage."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def select_accepted_orders(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return one order per accepted line, with the line's id and any columns named in ``keep``."""
    accepted = parsed.filter(is_data() & F.col("reason").isNull())
    return accepted.select(F.col("line_id").alias("id"), *CONTENT_KEYS, *keep)


def extract_distinct_reports(parsed: DataFrame) -> DataFrame:
    """Extract reports with all fourteen fields from accepted lines. Fields that loads ignore are null if invalid.

    Lines with equal values are deduplicated, taking ``dump_day`` and ``report_id`` from the first occurrence.
    """
    accepted = parsed.filter(is_data() & F.col("reason").isNull())
    with_fields = accepted.withColumn(
        "fields", text.parse_leading_fields(F.col("line"), len(DUMP_REPORT_FIELDS))
    )

    def get_field(position: int) -> Column:
        return F.get("fields", position - 1)

    reports = with_fields.withColumns(
        {
            "order_id": text.to_long(get_field(1)),
            "min_volume": text.to_long(get_field(8)).try_cast("INT"),
            "vol_remain": F.col("volume"),
            "vol_entered": text.to_long(get_field(10)).try_cast("INT"),
            "issued_at": text.parse_timestamp(get_field(11)),
            "duration_days": text.parse_duration_days(get_field(12)),
            "reporter_id": text.to_long(get_field(13)),
            "reported_at": text.parse_timestamp(get_field(14)),
        }
    )
    first_occurrences = reports.groupBy(DUMP_REPORT_FIELDS).agg(
        F.min(F.struct("dump_day", "line_id")).alias("first")
    )
    return first_occurrences.selectExpr(
        "first.line_id AS report_id", *DUMP_REPORT_FIELDS, "first.dump_day"
    )


def rejected_lines(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return the rejected data lines with their source location, reason and any columns named in ``keep``."""
    return parsed.filter(is_data() & F.col("reason").isNotNull()).select(
        *DUMP_REJECT_COLUMNS, *keep
    )


def load_audit(parsed: DataFrame) -> DataFrame:
    """Count the data lines read, accepted and rejected per file, along with the blank lines."""
    return parsed.groupBy("file_name").agg(
        F.count_if(is_data()).alias("rows_read"),
        F.count_if(is_data() & F.col("reason").isNull()).alias("rows_accepted"),
        F.count_if(is_data() & F.col("reason").isNotNull()).alias("rows_rejected"),
        F.count_if(~is_header() & ~is_data()).alias("blank_lines"),
    )


def split_audit_aggregates() -> list[Column]:
    """Build per-split aggregates for unnumbered parsed lines: the count and first id of accepted and rejected lines."""
    is_accepted = F.col("reason").isNull()
    status_conditions = {
        "accepted": is_accepted,
        "rejected": ~is_accepted & ~text.is_blank(F.col("line")),
    }
    counts = [
        F.count_if(condition).alias(status)
        for status, condition in status_conditions.items()
    ]
    first_ids = [
        F.min(F.when(condition, F.col("line_id"))).alias(f"first_{status}")
        for status, condition in status_conditions.items()
    ]
    return counts + first_ids


def with_file_audit(splits: DataFrame) -> DataFrame:
    """Add file-level ``load_audit`` counts to split metadata that includes the ``split_audit_aggregates``."""

    def sum_excluding_header(count_column: str, first_id_column: str) -> Column:
        return F.expr(
            f"sum({count_column} - int(first_no = 1 AND {first_id_column} <=> first_id)) OVER (PARTITION BY file_name)"
        )

    accepted = sum_excluding_header("accepted", "first_accepted")
    rejected = sum_excluding_header("rejected", "first_rejected")
    return splits.select(
        "*",
        (accepted + rejected).alias("rows_read"),
        accepted.alias("rows_accepted"),
        rejected.alias("rows_rejected"),
        (sum_excluding_header("lines", "first_id") - accepted - rejected).alias(
            "blank_lines"
        ),
    )


def extract_orders_from_splits(parsed: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the same orders as ``select_accepted_orders`` for unnumbered lines.

    Only headers that parse as valid orders need to be removed by the anti join.
    """
    headers = splits.filter("first_no = 1 AND first_accepted = first_id").selectExpr(
        "first_id AS id"
    )
    return (
        parsed.filter("reason IS NULL")
        .selectExpr("line_id AS id", *CONTENT_KEYS)
        .join(headers, "id", "left_anti")
    )


def _normalize_number(field: Column, index: Column) -> Column:
    is_content_field = index.isin(
        [_STORED_COLUMN_NAMES.index(name) for name in CONTENT_KEYS]
    )
    price = text.to_price(field).cast("STRING")
    integer = text.to_int(field).cast("STRING")
    normalized = F.when(field.rlike(rf"\A{text.SIMPLE_INT_PATTERN}\z"), field)
    normalized = normalized.when(
        index == _STORED_COLUMN_NAMES.index("price"), price
    ).otherwise(integer)
    return F.when(is_content_field, F.coalesce(normalized, F.lit(_INVALID_MARKER)))


def _parse_error(line: Column, fields: Column, numbers: Column) -> Column:
    def build_error(reason: Column, field_name: Column | None = None) -> Column:
        return F.struct(
            reason.alias("reason"), F.lit(field_name).cast("STRING").alias("field_name")
        )

    invalid_position = F.array_position(numbers, _INVALID_MARKER).cast("INT")
    reason = F.when(
        text.is_number(F.element_at(fields, invalid_position)), "out_of_range"
    ).otherwise("not_a_number")
    return (
        F.when(text.has_unclosed_quote(line), build_error(F.lit("open_quote")))
        .when(F.size(fields) < len(DUMP_FIELDS), build_error(F.lit("too_few_fields")))
        .when(
            invalid_position > 0,
            build_error(
                reason, F.element_at(F.lit(_STORED_COLUMN_NAMES), invalid_position)
            ),
        )
    )
