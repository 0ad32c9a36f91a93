"""Latest-version selection: one row per key, the row that sorts last by an ordering.

This is the merge rule of every current-state table (orders by order number, payments by payment
id, products by id). It is one aggregation with partial aggregation on the map side, so a key
that holds a large share of the rows is reduced inside each input partition before the shuffle,
and no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """For each distinct ``keys`` value keep the row with the greatest ``order`` tuple.

    ``order`` names columns compared left to right (NULLs lowest). Rows equal in ``order`` must be
    equal in ``columns``, as exact copies are. Returns ``keys`` followed by ``columns`` (default:
    every other column of ``df``). The plan is written as SQL expression text, so building it
    costs a few calls into the JVM whatever the number of columns.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ranked = ", ".join([*[f"`{o}` AS _o{i}" for i, o in enumerate(order)],
                        "struct(" + ", ".join(f"`{c}`" for c in columns) + ") AS _r"])
    return (df.groupBy(*keys)
            .agg(F.expr(f"max(struct({ranked}))").alias("_best"))
            .selectExpr(*[f"`{k}`" for k in keys], *[f"_best._r.`{c}` AS `{c}`" for c in columns]))


def merge_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``current``: per key, the row greatest in ``order`` wins.

    Both frames carry ``keys``, the ``order`` columns and the payload columns, so the merge is
    associative: merging batches one by one, in any grouping, gives the same table as merging
    them all at once, and merging a batch twice changes nothing. The result keeps ``current``'s
    column order.
    """
    cols = current.columns
    merged = latest_by_key(current.unionByName(updates.select(*cols)), keys, order, cols)
    return merged.select(*cols)
