"""Tables that a stream keeps current, stored as the changes of its batches.

Every batch adds a folder of its own, and readers combine the folders. No stored file is ever replaced or deleted, so a
stop at any moment loses nothing: a batch that runs again adds another folder, and readers take one complete folder for
each batch. From time to time everything so far is combined into a single folder, where readers then start. A batch
thus writes only its own changes, however large the table is.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_by_key
from tidewater.sources import fs

COMPACT_EVERY = 50


class ChangeTable(NamedTuple):
    """A table under ``path`` with the columns of ``schema``. ``combine`` reduces the changes of any number of batches to
    the table's rows; it must give the same result when parts were combined before."""

    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def add(self, changes: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY) -> DataFrame:
        """Store the changes of a batch and return them as stored. Adding a batch again changes nothing."""
        stored = self._write(changes, batch_id, batch_id)
        if (batch_id + 1) % compact_every == 0:
            self._write(self.read(changes.sparkSession), 0, batch_id)
        return stored

    def _write(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        folder = os.path.join(self.path, f"{first:010d}-{last:010d}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(folder)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The stored changes of all batches, each batch once. At most ``compact_every`` batches and what repeated runs
        left are listed beyond the last combined folder."""
        spans = []
        for folder in fs.list_dir(spark, self.path):
            first, last, _ = os.path.basename(folder).split("-")
            spans.append((int(first), -int(last), folder))
        chosen, done = [], -1
        for first, last, folder in sorted(spans):
            if first > done and fs.exists(spark, f"{folder}/_SUCCESS"):
                chosen.append(folder)
                done = -last
        return spark.read.schema(self.schema).parquet(*chosen) if chosen else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after all batches so far."""
        return self.combine(self.changes(spark))


def totals_table(path: str, schema: str, keys: Sequence[str], measures: Sequence[str]) -> ChangeTable:
    """A table of sums per key, to which every batch adds its own."""
    def combine(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*keys).agg(*[F.sum(m).cast(changes.schema[m].dataType).alias(m) for m in measures])

    return ChangeTable(path, schema, combine)


def latest_table(path: str, schema: str, key: str, order: Sequence[str]) -> ChangeTable:
    """A table with one row per key, the greatest in ``order``, whatever the order in which batches arrive."""
    return ChangeTable(path, schema, lambda changes: latest_by_key(changes, [key], order, changes.columns)
                       .select(*changes.columns))
