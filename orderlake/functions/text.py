"""Column expressions for parsing fields and numbers from CSV lines.

Fields are delimited by commas outside double quotes. Enclosing quotes are stripped, and a doubled quote
inside a quoted field is unescaped. No pattern uses unbounded backtracking, so matching takes linear time
and constant stack depth regardless of line length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import PRICE

# Fields that need no unescaping, and numbers that need no rounding or range check.
SIMPLE_TEXT_PATTERN = r'(?>[^",]*)'
SIMPLE_INT_PATTERN = r"\d{1,9}"
SIMPLE_PRICE_PATTERN = r"\d{1,16}(?:\.\d{1,2})?"

_CSV_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_BALANCED_QUOTES_TAIL_PATTERN = r'(?:,(?>[^"]*)(?:"(?>[^"]*)"(?>[^"]*))*+)?+\z'
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?:19|[2-9]\d)\d\d-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
_DURATION_PATTERN = r"\A(\d{1,9}) d, 0 h\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Returns false for null."""
    return F.ltrim(line).eqNullSafe("")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count.bitwiseAND(1) == 1


def starts_with_simple_fields(line: Column, patterns: Sequence[str]) -> Column:
    """Check whether quotes are balanced and the leading fields, quoted or not, match the simple ``patterns``."""
    return line.rlike(
        r"\A"
        + ",".join(f'(?:"{field}"|{field})' for field in patterns)
        + _BALANCED_QUOTES_TAIL_PATTERN
    )


def split_simple_fields(line: Column, num_fields: int) -> Column:
    """Split leading fields several times faster than ``parse_leading_fields``; assumes ``starts_with_simple_fields``."""
    return F.split(F.replace(F.substring_index(line, ",", num_fields), F.lit('"')), ",")


def parse_leading_fields(line: Column, num_fields: int) -> Column:
    """Parse up to ``num_fields`` leading fields from a line with balanced quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.transform(F.slice(raw_fields, 1, num_fields), _unquote)


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number, with an optional sign, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def to_int(text: Column) -> Column:
    """Parse text as an INT, rounding half away from zero. Returns null if invalid or out of range."""
    return _to_decimal(text, "DECIMAL(18,0)").try_cast("INT")


def to_long(text: Column) -> Column:
    """Parse text as a BIGINT, rounding half away from zero. Returns null if invalid or out of range."""
    rounded = _to_decimal(text, "DECIMAL(20,0)").try_cast("BIGINT")
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("BIGINT")).otherwise(
        rounded
    )


def to_price(text: Column) -> Column:
    """Parse a price to whole cents, rounding half away from zero. Returns null if invalid or out of range."""
    return _to_decimal(text, PRICE)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2024-03-09 18:21:00``. Returns null if invalid or before 1900."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("TIMESTAMP_NTZ"))


def parse_duration_days(text: Column) -> Column:
    """Extract the days from a duration formatted exactly like ``90 d, 0 h``. Returns null for any other text."""
    return F.regexp_extract(text, _DURATION_PATTERN, 1).try_cast("INT")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.length(text) + F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def _to_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude as a double first: casting 1e-99999999 directly to decimal would expand every digit.
    magnitude = F.abs(text.try_cast("DOUBLE"))
    return (
        F.when(~is_number(text), None)
        .when(magnitude < 1e-3, F.lit(0).cast(decimal_type))
        .when(magnitude < 1e19, text.try_cast(decimal_type))
    )
