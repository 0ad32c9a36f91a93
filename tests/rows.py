"""Builders of small raw-line tables for tests. All rows are made up for the tests."""

from __future__ import annotations

from tidewater.schemas import LINE_TABLE_SCHEMA, ORDER_FIELDS


def order_line(**fields) -> str:
    """A 48-field order line: numeric fields default to 0, strings to empty."""
    values = []
    for name, kind in ORDER_FIELDS:
        default = "" if kind == "string" else "0"
        values.append(str(fields.get(name, default)))
    return "##".join(values)


def payment_line(id, type, order_id, card="", remark="") -> str:
    return ",".join([id, type, order_id, card, "CREDIT", "2020-01-01 00:00:00",
                     "2020-01-01 00:00:00", remark])


def line_table(spark, values, file="f/dt=2020-01-01/a.txt", files=None):
    """A line table; ``files`` optionally gives each value's file."""
    rows = [((files[i] if files else file), i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_TABLE_SCHEMA)
