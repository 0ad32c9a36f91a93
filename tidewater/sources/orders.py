"""Order export lines -> typed order records.

A line is valid when, split on '##' with limit 48, it gives exactly 48 fields (surplus '##' stay
in ``remark``), the integer fields parse as 64- or 32-bit integers and the eight amount fields as
finite decimal numbers (spaces around numbers ignored). String fields are kept exactly, empty
strings included. Every order job uses this one definition of a valid order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.functions import integer_sql, number_sql, pattern_literal
from tidewater.schemas import ORDER_COLUMNS, ORDER_FIELDS, ORDER_SEPARATOR
from tidewater.sources.ingest import Ingested, finish_parse, with_fields, with_struct

def _number(i: int, kind: str) -> str:
    raw = f"get(_f, {i})"
    return number_sql(raw) if kind == "double" else integer_sql(raw, kind)


def parse_orders(lines: DataFrame, keys: list[str] | None = None) -> Ingested:
    """Parse a line table (``file``, ``line``, ``value``) of order exports.

    All input rows are kept in ``Ingested.parsed``; ``.valid`` holds one typed row per valid
    line (repeats included) and ``.rejected`` the rest with a reason.
    """
    keys = keys or ["file", "line"]
    n = len(ORDER_FIELDS)
    staged = with_fields(lines, keys, f"split(value, {pattern_literal(ORDER_SEPARATOR)}, {n})")
    # The parsed numbers are produced once, behind one-row generators, so that the validity
    # filter and the output read the same values instead of each parsing the text again. Integers
    # and decimals go in separate steps to keep each generated method small enough to be compiled
    # by the JVM's just-in-time compiler.
    group_of = {}
    for group, kinds in (("_i", ("bigint", "int")), ("_d", ("double",))):
        fields = [(name, _number(i, kind)) for i, (name, kind) in enumerate(ORDER_FIELDS)
                  if kind in kinds]
        staged = with_struct(staged, group, fields)
        group_of.update({name: group for name, _ in fields})
    typed = [f"get(_f, {i}) AS {name}" if kind == "string" else f"{group_of[name]}.{name} AS {name}"
             for i, (name, kind) in enumerate(ORDER_FIELDS)]
    checks = [(f"size(_f) = {n}", "wrong field count")]
    checks += [(f"{group_of[name]}.{name} IS NOT NULL", f"bad {name}")
               for name, kind in ORDER_FIELDS if kind != "string"]
    return finish_parse(staged, keys, typed, checks, list(ORDER_COLUMNS))


def valid_orders(lines: DataFrame) -> DataFrame:
    """Valid order lines with their arrival keys and the 48 typed fields."""
    return parse_orders(lines).valid
