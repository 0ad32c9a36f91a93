"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none evaluates Python per row."""

from tidewater.functions.strings import (
    DATETIME_SHAPE,
    DATE_SHAPE,
    EXACT_TIME,
    clock_seconds,
    day_of,
    decimal_text_sql,
    has_date_shape,
    has_datetime_shape,
    integer_sql,
    java_trim,
    month_of,
    number_sql,
    pattern_literal,
    split_drop_trailing,
    split_drop_trailing_sql,
)

__all__ = [
    "DATETIME_SHAPE",
    "DATE_SHAPE",
    "EXACT_TIME",
    "clock_seconds",
    "day_of",
    "decimal_text_sql",
    "has_date_shape",
    "has_datetime_shape",
    "integer_sql",
    "java_trim",
    "month_of",
    "number_sql",
    "pattern_literal",
    "split_drop_trailing",
    "split_drop_trailing_sql",
]
