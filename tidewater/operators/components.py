"""Connected components of a bipartite graph (items linked through shared attribute values).

Links are kept as (item, attribute) edges, never as item pairs, so an attribute value shared by
a third of all items costs one edge per item rather than a quadratic number of pairs. Each round
propagates the least item label through the attributes and then jumps each label to its own
label (pointer jumping), which shortens long chains. Labels are checkpointed every round, so the
lineage stays short and a lost executor re-runs at most one round.

Both lookups of a round (an attribute's least label, a label's own label) join many rows to one
row per key, behind an aggregate, where adaptive execution cannot split a skewed partition. A key
that holds a large share of the rows (an attribute shared by a third of all items, or the label of
a giant component) is therefore salted: its rows are spread over many partitions and its one
lookup row is copied to each. Hot keys are those above a threshold of at least total / 10,000
rows, so there are at most 10,000 of them and their list is small enough to broadcast whatever
the data size. The answer does not depend on which keys are treated as hot.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

log = logging.getLogger(__name__)


MAX_HOT_KEYS = 10_000


def _hot_keys(df: DataFrame, key: str, total: int, min_rows: int) -> DataFrame:
    """Values of ``key`` held by more than max(min_rows, total / MAX_HOT_KEYS) rows of ``df``:
    at most MAX_HOT_KEYS of them, since ``df`` has ``total`` rows."""
    threshold = max(min_rows, -(-total // MAX_HOT_KEYS))
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > threshold).select(F.col(key).alias("_hot")))


def _salted_lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str,
                   hot: DataFrame | None, salts: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``table`` (one row per ``table_key``) on key = table_key, spreading the
    rows of each hot key over ``salts`` partitions by a hash of the item. With no hot keys
    (``hot`` is None) this is the plain join."""
    if hot is None:
        return rows.join(table, rows[key] == table[table_key], how)
    hot = F.broadcast(hot)
    salted_rows = (rows.join(hot, rows[key] == hot["_hot"], "left")
                   .withColumn("_salt", F.when(F.col("_hot").isNotNull(),
                                               F.pmod(F.xxhash64("item"), F.lit(salts)))
                               .otherwise(F.lit(0)))
                   .drop("_hot"))
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")
    copies = (table.join(hot, table[table_key] == hot["_hot"], "left")
              .withColumn("_salt", F.explode(F.when(F.col("_hot").isNotNull(), every_salt)
                                             .otherwise(F.array(F.lit(0).cast("bigint")))))
              .drop("_hot"))
    return (salted_rows.join(copies, (salted_rows[key] == copies[table_key])
                             & (salted_rows["_salt"] == copies["_salt"]), how)
            .drop(salted_rows["_salt"]).drop(copies["_salt"]))


def bipartite_components(items: DataFrame, edges: DataFrame, hot_min_rows: int = 100_000,
                         salts: int | None = None) -> DataFrame:
    """Label every item with the least item id of its connected component.

    ``items`` has column ``item`` (string ids, unique); ``edges`` has ``item`` and ``attr``.
    Returns (item, component). Stops when no label changes; labels only ever decrease, so
    that happens. Keys held by more than
    ``hot_min_rows`` rows (and more than total / 10,000) are spread over ``salts`` partitions
    (default: the session's shuffle partition count).
    """
    spark = items.sparkSession
    checkpoint_dir(spark)
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("item", "attr").distinct().checkpoint(eager=True)
    labels = items.select("item", F.col("item").alias("label")).checkpoint(eager=True)
    n_edges, n_items = edges.count(), labels.count()
    # No key can be hot in a table of at most hot_min_rows rows: then the plain joins are used.
    hot_attrs = (_hot_keys(edges, "attr", n_edges, hot_min_rows).checkpoint(eager=True)
                 if n_edges > hot_min_rows else None)
    for round_no in count(1):
        attr_min = (edges.join(labels, "item")
                    .groupBy("attr").agg(F.min("label").alias("_al")))
        via_attr = (_salted_lookup(edges, "attr", attr_min.withColumnRenamed("attr", "_a"), "_a",
                                   hot_attrs, salts)
                    .groupBy("item").agg(F.min("_al").alias("_m")))
        hooked = (labels.join(via_attr, "item", "left")
                  .select("item", F.col("label").alias("_old"),
                          F.least("label", F.coalesce("_m", "label")).alias("label")))
        # Large components are found from the labels at the start of the round; the jump is
        # correct for any choice of hot labels.
        hot_labels = (_hot_keys(labels, "label", n_items, hot_min_rows)
                      if n_items > hot_min_rows else None)
        parent = hooked.select(F.col("item").alias("_p"), F.col("label").alias("_pl"))
        jumped = (_salted_lookup(hooked, "label", parent, "_p", hot_labels, salts, "left")
                  .select("item", "_old",
                          F.least("label", F.coalesce("_pl", "label")).alias("label")))
        # The checkpoint that freezes this round's labels also counts the labels it changed.
        changes = Observation(f"components_round_{round_no}")
        jumped = (jumped.observe(changes, F.count_if(F.col("label") != F.col("_old")).alias("n"))
                  .checkpoint(eager=True))
        changed = changes.get["n"]
        labels = jumped.select("item", "label")
        log.info("components: round %d, labels changed: %d", round_no, changed)
        if changed == 0:
            return labels.select("item", F.col("label").alias("component"))
