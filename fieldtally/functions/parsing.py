"""Lenient parsing of input strings: invalid values become null.

Spark's casts are too permissive (year only, time only, named time zones), so a regex validates the
format and the cast validates the value. Arguments are column names or SQL expressions, because a load
converts a dozen columns per batch and SQL strings are much faster to build than Column expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fieldtally.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from fieldtally.schemas import MONEY

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_US_TIMESTAMP_PATTERN = rf"\A(\d\d)/(\d\d)/(\d\d\d\d)( {_TIME_PATTERN})?\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Unix epoch seconds at the start of year 1 and the end of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_800)
# The Excel serial date for 1970-01-01, in days since 1899-12-30.
_UNIX_EPOCH_EXCEL_SERIAL = 25_569


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return expr(
        rf"IF({text} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def parse_time(text: str) -> Column:
    """Parse an ISO date with optional time, fraction and offset (default UTC), rounding to whole seconds."""
    return _safe_timestamp_seconds(_iso_to_epoch_seconds_sql(text))


def parse_money(text: str) -> Column:
    """Parse a decimal, rounding half away from zero to cents; null if it has thousands separators or symbols."""
    return expr(_safe_decimal_sql(text, MONEY.simpleString()))


def parse_cell_time(text: str, is_number: str) -> Column:
    """Parse a cell as an Excel serial date, a ``parse_time`` format, or ``MM/dd/yyyy`` with an optional time."""
    epoch_days_sql = (
        f"nanvl(try_cast({text} AS double), NULL) - {_UNIX_EPOCH_EXCEL_SERIAL}"
    )
    text_seconds_sql = _iso_to_epoch_seconds_sql(
        f"regexp_replace({text}, r'{_US_TIMESTAMP_PATTERN}', '$3-$1-$2$4')"
    )
    return _safe_timestamp_seconds(
        f"IF({is_number}, floor(({epoch_days_sql}) * {SECONDS_PER_DAY} + 0.5), {text_seconds_sql})"
    )


def parse_cell_money(text: str, is_number: str) -> Column:
    """Parse a cell as a monetary amount.

    Numeric cells serialise a double to 17 digits; its shortest representation recovers the entered value.
    """
    return parse_money(f"IF({is_number}, string(try_cast({text} AS double)), {text})")


def parse_cell_text(text: str, is_number: str) -> Column:
    """Return a cell's text, formatting whole numbers as integers: ``1.2E3`` and ``1200.0`` become ``1200``."""
    digits_sql = f"coalesce(string({_safe_decimal_sql(text, 'decimal(38,0)')}), {text})"
    return expr(
        f"IF({is_number} AND try_cast({text} AS double) % 1 = 0, {digits_sql}, {text})"
    )


def _safe_decimal_sql(text: str, decimal_type: str) -> str:
    """Build SQL for a decimal cast, guarding against magnitudes that would make it fail or hang.

    The magnitude is checked as a double, since that cast accepts any exponent.
    """
    magnitude_sql = f"abs(try_cast({text} AS double))"
    bounded_sql = f"CASE WHEN {magnitude_sql} < 1e-20 THEN '0' WHEN {magnitude_sql} < 1e39 THEN {text} END"
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({bounded_sql} AS {decimal_type}), NULL)"


def _iso_to_epoch_seconds_sql(text: str) -> str:
    utc_suffix_sql = f"""
        CASE WHEN octet_length({text}) = 10 THEN 'T00:00:00Z'
             WHEN endswith({text}, 'Z') OR substring({text}, -6, 1) IN ('+', '-') THEN ''
             ELSE 'Z' END"""
    timestamp_sql = f"IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({text} || {utc_suffix_sql} AS timestamp_ltz), NULL)"
    return f"unix_seconds(timestamp_micros(unix_micros({timestamp_sql}) + {MICROS_PER_SECOND // 2}))"


def _safe_timestamp_seconds(seconds: str) -> Column:
    start, end = _EPOCH_SECONDS_RANGE
    return expr(
        f"timestamp_seconds(IF({seconds} >= {start} AND {seconds} < {end}, {seconds}, NULL))"
    )
