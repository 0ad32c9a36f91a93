"""Dense positions in a total order, computed without a single-partition window.

``global_positions`` sorts with range partitioning (so a heavy key is spread over several
partitions), freezes the sorted partitions with a reliable checkpoint, counts rows per partition
and adds each partition's offset. The offsets table has one row per partition, a bound known in
advance, so broadcasting it is safe. ``group_sequence`` numbers rows within groups from the same
positions: the first position of each group comes from one aggregation, joined back by key, which
adaptive execution splits when one group is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

_PARTITION = "_part"
_ROW_ID = "_row_id"


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position"
                     ) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (which must be a total order for the result
    to be deterministic). Partitions of the result follow position order."""
    checkpoint_dir(df.sparkSession)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    sorted_df = (df.orderBy(*order)
                 .select("*", F.spark_partition_id().alias(_PARTITION),
                         F.monotonically_increasing_id().alias(_ROW_ID)))
    # The checkpoint fixes which rows landed in which partition, so the counts below and the
    # positions are computed from the same rows even if a task is re-run.
    frozen = sorted_df.checkpoint(eager=True)
    counts = frozen.groupBy(_PARTITION).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PARTITION, F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    index_in_partition = F.col(_ROW_ID) - F.shiftleft(F.col(_PARTITION).cast("bigint"), 33)
    cols = [c for c in df.columns]
    return (frozen.join(F.broadcast(offsets), _PARTITION)
            .select(*cols, (F.col("_offset") + index_in_partition + 1).alias(name)))


def group_sequence(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                   name: str = "seq", last_flag: str | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``; optionally flag each group's last
    row in column ``last_flag``."""
    groups = list(groups)
    pos = global_positions(df, [*groups, *order], "_pos")
    # Stored, since adaptive execution splits a large group only where the join follows a shuffle on both sides.
    bounds = pos.groupBy(*groups).agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last")).checkpoint()
    out = pos.join(bounds, groups)
    extra = [(F.col("_pos") - F.col("_first") + 1).cast("int").alias(name)]
    if last_flag:
        extra.append((F.col("_pos") == F.col("_last")).alias(last_flag))
    return out.select(*df.columns, *extra)
