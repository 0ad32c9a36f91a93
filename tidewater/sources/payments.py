"""Payment lines -> eight string fields.

A line is valid when, split on ',' with limit 8, it gives exactly 8 fields; commas beyond the
seventh stay in ``remark``. Fields are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.schemas import PAYMENT_COLUMNS, PAYMENT_SEPARATOR
from tidewater.sources.ingest import Ingested, finish_parse, with_fields


def parse_payments(lines: DataFrame, keys: list[str] | None = None) -> Ingested:
    """Parse a line table of payment lines; ``.valid`` has file, line and the 8 fields."""
    keys = keys or ["file", "line"]
    n = len(PAYMENT_COLUMNS)
    staged = with_fields(lines, keys, f"split(value, '{PAYMENT_SEPARATOR}', {n})")
    typed = [f"get(_f, {i}) AS {c}" for i, c in enumerate(PAYMENT_COLUMNS)]
    checks = [(f"size(_f) = {n}", "fewer than 8 fields")]
    return finish_parse(staged, keys, typed, checks, list(PAYMENT_COLUMNS))


def valid_payments(lines: DataFrame) -> DataFrame:
    """Valid payment lines with their arrival keys and the 8 string fields."""
    return parse_payments(lines).valid
