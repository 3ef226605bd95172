"""Strict parsers for raw strings, passed as a column name or SQL expression.

Each parser ignores surrounding spaces and returns null for invalid input. Values are validated
with a regex before casting because Spark's casts are more permissive than the source formats:
they accept "1e3" as an amount and "2026" as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER = DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
MINUTE = r"[0-9]{2}:[0-9]{2}"
ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
TIMESTAMP_WITH_SECONDS = rf"{DATE}[ T]{MINUTE}:[0-9]{{2}}(?:\.[0-9]+)?"
TIMESTAMP_WITHOUT_SECONDS = rf"({DATE})(?:[ T]({MINUTE}))?({ZONE})?"

# An explicit time zone doubles the cost of a cast, so omit it when the session time zone is UTC.
_UTC_SUFFIX_SQL = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"


def matches(text: str, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`, ignoring surrounding spaces."""
    return F.expr(_matches(text, pattern))


def read_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits `data_type`; " 7", "007" and "+7" all yield 7."""
    return _cast_if_matches(text, INTEGER, data_type)


def read_amount(text: str) -> Column:
    """Parse a plain decimal string as a monetary amount, rounded half up to cents."""
    return _cast_if_matches(text, DECIMAL, AMOUNT_TYPE)


def read_date(text: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, DATE, "date")


def read_time(text: str) -> Column:
    """Parse a valid date with an optional time and UTC offset as a timestamp.

    Values without an offset are interpreted as UTC, regardless of the session time zone.
    """
    date_sql, time_sql, zone_sql = (
        f"regexp_extract({text}, r'{TIMESTAMP_WITHOUT_SECONDS}', {group})"
        for group in (1, 2, 3)
    )
    return F.expr(f"""try_cast(CASE
            WHEN {_matches(text, TIMESTAMP_WITH_SECONDS)} THEN trim({text}) || {_UTC_SUFFIX_SQL}
            WHEN {_matches(text, TIMESTAMP_WITH_SECONDS + ZONE)} THEN trim({text})
            WHEN {_matches(text, TIMESTAMP_WITHOUT_SECONDS)} THEN concat(
                {date_sql}, 'T', rpad({time_sql}, 5, '00:00'), ':00', if({zone_sql} = '', 'Z', {zone_sql}))
        END AS timestamp)""")


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *{pattern} *\z'"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"if({_matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
    )
