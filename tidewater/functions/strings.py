"""String, shape and number expressions.

The raw inputs are untyped text. These helpers turn text into typed values with exact, documented
rules, and return NULL (never raise) when a value does not follow the rule, so that callers can
route such lines to a quarantine instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string shape of a creation time: yyyy-MM-dd, one white-space character, HH:mm:ss.
# Only the shape is checked: 2024-02-30 25:61:00 passes.
DATETIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A time written exactly as yyyy-MM-dd HH:mm:ss (a single space between date and time).
EXACT_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Whole-string shape of a day: yyyy-MM-dd.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading and trailing characters at or below U+0020 (spaces, tabs, CR, LF, other controls).
_CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters with code at most U+0020.

    Spark's ``trim`` removes only spaces; this also removes tabs, CR, LF and other controls,
    and leaves a no-break space (U+00A0) alone.
    """
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def pattern_literal(separator: str) -> str:
    """A SQL raw string literal of the pattern that matches ``separator`` literally."""
    return "r'" + re.escape(separator) + "'"


def split_drop_trailing_sql(expr: str, separator: str) -> str:
    """SQL text of a split of ``expr`` on a literal separator, dropping trailing empty pieces.

    An empty string gives one empty piece; a string made only of separators gives no piece.
    """
    parts = f"split({expr}, {pattern_literal(separator)})"
    last_filled = f"array_max(transform({parts}, (x, i) -> IF(x <> '', i + 1, 0)))"
    return f"CASE WHEN {expr} = '' THEN {parts} ELSE slice({parts}, 1, {last_filled}) END"


def split_drop_trailing(expr: str, separator: str) -> Column:
    """Split a column (name or SQL expression) on a literal separator and drop trailing empty
    pieces (see ``split_drop_trailing_sql``)."""
    return F.expr(split_drop_trailing_sql(expr, separator))


def has_datetime_shape(c: Column | str) -> Column:
    """True when the whole string has the shape ``yyyy-MM-dd HH:mm:ss`` (see DATETIME_SHAPE)."""
    return F.coalesce(_col(c).rlike(DATETIME_SHAPE), F.lit(False))


def has_date_shape(c: Column | str) -> Column:
    """True when the whole string has the shape ``yyyy-MM-dd``."""
    return F.coalesce(_col(c).rlike(DATE_SHAPE), F.lit(False))


def clock_seconds(c: Column | str) -> Column:
    """Seconds on a clock without zone or daylight saving, of a string written exactly as
    ``yyyy-MM-dd HH:mm:ss`` that is a real calendar time; NULL otherwise (wrong shape, or an
    impossible date or hour). Differences are the same in every session time zone."""
    col = _col(c)
    time = F.when(col.rlike(EXACT_TIME), col).try_cast("timestamp_ntz")
    return (F.unix_date(time.cast("date")).cast("long") * 86400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))


def day_of(c: Column | str) -> Column:
    """The day part (first 10 characters) of a time string."""
    return F.substring(_col(c), 1, 10)


def month_of(c: Column | str) -> Column:
    """The month part (first 7 characters) of a time or day string."""
    return F.substring(_col(c), 1, 7)


def integer_sql(expr: str, sql_type: str = "bigint") -> str:
    """SQL text of a strict integer parse of ``expr`` (a column name or SQL expression): optional
    sign and digits, spaces around ignored; NULL otherwise, including on overflow."""
    t = f"trim({expr})"
    return f"CASE WHEN {t} RLIKE r'{_INTEGER_TEXT}' THEN try_cast({t} AS {sql_type}) END"


def number_sql(expr: str) -> str:
    """SQL text of a strict finite decimal number parse of ``expr``: optional sign, digits with an
    optional fraction, optional exponent, spaces around ignored; NULL for anything else (empty,
    ``N/A``, ``inf``, overflow). The pattern admits no NaN or infinity spelling; the bound
    catches exponent overflow."""
    t = f"trim({expr})"
    d = f"try_cast({t} AS double)"
    return f"CASE WHEN {t} RLIKE r'{_DECIMAL_TEXT}' AND abs({d}) < double('inf') THEN {d} END"


def decimal_text_sql(expr: str, precision: int = 12, scale: int = 2) -> str:
    """SQL text of a decimal number text as ``decimal(precision, scale)``, rounded half up; NULL
    when the text is not a finite decimal number or does not fit."""
    t = f"trim({expr})"
    return (f"CASE WHEN {t} RLIKE r'{_DECIMAL_TEXT}' "
            f"THEN try_cast({t} AS decimal({precision},{scale})) END")
