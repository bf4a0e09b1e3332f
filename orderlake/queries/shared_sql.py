"""DuckDB SQL fragments shared by multiple queries."""

CONTENT = "region_id, system_id, station_id, type_id, bid, price, volume"
KNOWN_MARKET = "region_id IS NOT NULL AND system_id IS NOT NULL AND type_id IS NOT NULL"
BEST_FIRST = "CASE bid WHEN 1 THEN -price ELSE price END"
BEST_PRICE = "CASE bid WHEN 1 THEN max(price) ELSE min(price) END"
VALUE = "price::DECIMAL(38,2) * volume"

CONTENT_GROUPS = f"""
SELECT max(id) AS id, {CONTENT}, count(*) AS copies FROM orders_raw WHERE system_id IS NOT NULL GROUP BY ALL
"""

OFFERS = f"SELECT * FROM stored_orders WHERE bid IN (0, 1) AND price > 0 AND volume > 0 AND {KNOWN_MARKET}"

DISTINCT_REPORTS = "SELECT DISTINCT * FROM order_reports"

REPORTED_OFFERS = f"""
SELECT *, vol_remain AS volume FROM ({DISTINCT_REPORTS})
WHERE bid IN (0, 1) AND price > 0 AND vol_remain > 0 AND type_id IS NOT NULL
"""

# Splitting a line on quotes yields alternating unquoted and quoted segments; only unquoted commas are delimiters.
DUMP_FIELDS = """
SELECT *, [
    nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN string_split(array_to_string(
        list_transform(pieces, lambda piece, i: if(i % 2 = 1, replace(piece, ',', chr(10)), piece)), '"'
    ), chr(10))
] AS fields, len(pieces) % 2 = 0 AS open_quote
FROM (SELECT *, string_split(line, '"') AS pieces FROM dump_lines WHERE line_no != 1 AND trim(line, ' ') != '')
"""

NUMBER_PATTERN = "[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*"
_FIELD_POSITIONS = {
    "region_id": 2,
    "system_id": 3,
    "station_id": 4,
    "type_id": 5,
    "bid": 6,
    "price": 7,
    "volume": 9,
}
_PARSED_VALUES = ", ".join(
    f"""CASE WHEN regexp_full_match(fields[{position}], '{NUMBER_PATTERN}')
        THEN try_cast(trim(fields[{position}]) AS {"DECIMAL(18,2)" if name == "price" else "INT"})
    END{"::BIGINT" if name.endswith("_id") else ""} AS {name}"""
    for name, position in _FIELD_POSITIONS.items()
)
_PARSE_ERROR_CASES = " ".join(
    f"""WHEN {name} IS NULL THEN
        [if(regexp_full_match(fields[{position}], '{NUMBER_PATTERN}'), 'out_of_range', 'not_a_number'), '{name}']"""
    for name, position in _FIELD_POSITIONS.items()
)

PARSED_DUMP = f"""
SELECT *, CASE WHEN open_quote THEN ['open_quote'] WHEN len(fields) < 9 THEN ['too_few_fields'] {_PARSE_ERROR_CASES} END AS fault
FROM (SELECT *, {_PARSED_VALUES} FROM ({DUMP_FIELDS}))
"""

ACCEPTED_DUMP = f"SELECT line_id AS id, {CONTENT}, dump_day FROM ({PARSED_DUMP}) WHERE fault IS NULL"
DUMP_CONTENTS = f"SELECT DISTINCT {CONTENT} FROM ({ACCEPTED_DUMP})"

CHECKED_SCRIPTS = r"""
WITH matched AS (
    SELECT *, regexp_extract(
        line,
        '^INSERT INTO (regions|systems|types) VALUES\((NULL|-?\d+),((NULL|-?\d+),)?'
            || '(NULL|''([^''\\]|\\''|\\\\)*'')\)$',
        ['target', 'id', 'with_comma', 'region', 'name']
    ) AS part
    FROM script_lines WHERE trim(line, ' ') != ''
), typed AS (
    SELECT *, try_cast(part.id AS INT)::BIGINT AS id, try_cast(part.region AS INT)::BIGINT AS region_id,
           regexp_replace(nullif(part.name, 'NULL')[2:-2], '\\(.)', '\1', 'g') AS name
    FROM matched
), judged AS (
    SELECT *, CASE
        WHEN part.target = '' OR part.target != script_name OR (part.region != '') != (script_name = 'systems')
            THEN 'malformed'
        WHEN part.id = 'NULL' THEN 'null_id'
        WHEN id IS NULL OR (region_id IS NULL AND part.region NOT IN ('', 'NULL')) THEN 'out_of_range'
        WHEN length(name) > if(script_name = 'types', 128, 64) THEN 'name_too_long'
    END AS fault
    FROM typed
)
SELECT script_name, line_no, id, region_id, name, coalesce(
    fault, CASE WHEN line_no > min(line_no) OVER (PARTITION BY script_name, id, fault) THEN 'duplicate_id' END
) AS problem
FROM judged
"""

LOADED_SCRIPTS = f"""
SELECT script_name AS table_name, id, region_id, name FROM ({CHECKED_SCRIPTS}) WHERE problem IS NULL
"""


def build_side_totals_sql(orders_sql: str, key_prefix: str = "") -> str:
    """Build SQL that aggregates orders per market side. ``key_prefix`` is an optional group key plus its comma."""
    return f"""
    SELECT {key_prefix} region_id, system_id, type_id, bid, count(*) AS order_count,
           min(price) AS min_price, max(price) AS max_price, sum(volume)::BIGINT AS total_volume,
           sum({VALUE}) AS total_value, total_value::DOUBLE / nullif(total_volume, 0) AS avg_price
    FROM ({orders_sql}) WHERE bid IN (0, 1) AND {KNOWN_MARKET} GROUP BY {key_prefix} region_id, system_id, type_id, bid
    """


def build_summary_sql(orders_sql: str, key_prefix: str = "") -> str:
    """Build SQL for the two-sided market summary by joining the buy and sell totals."""
    return f"""
    WITH sides AS ({build_side_totals_sql(orders_sql, key_prefix)})
    SELECT {key_prefix} type_id, region_id, system_id,
           buy.avg_price AS avg_buy, buy.min_price::DOUBLE AS min_buy, buy.max_price::DOUBLE AS max_buy,
           sell.avg_price AS avg_sell, sell.min_price::DOUBLE AS min_sell, sell.max_price::DOUBLE AS max_sell,
           buy.total_volume AS buy_volume, sell.total_volume AS sell_volume
    FROM sides buy JOIN sides sell USING ({key_prefix} region_id, system_id, type_id)
    WHERE buy.bid = 1 AND sell.bid = 0
    """


STORED_SUMMARY = build_summary_sql("FROM stored_orders")
STAGED_SUMMARY = build_summary_sql(CONTENT_GROUPS)
DUMP_SUMMARY = build_summary_sql(DUMP_CONTENTS)
