"""Mix sources to target weights by systematic sampling.

Each source has a target in words, and so a number of copies that each of its documents is expected to
give: target / source size. The documents of a source stand in one order; the running sum of their
expected copies, shifted by one random offset, passes whole numbers, and a document is taken once per
whole number passed. The order goes by size, so the copies are spread evenly over short and long
documents and the words taken stay close to the target.

The running sum needs no task that sees a whole source: documents fall into blocks by source, size
class and a hash, block counts give each block its first position, and positions inside a block are
counted locally. Positions and sums are integers, so a re-run takes the same documents.

Defined results for odd input: a null text has no words, and documents without words follow the rate
of their source; null is a source of its own; repeated rows are sampled one by one; a source without
words has target 0; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import payload, read_documents, stored, unpacked

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_ROWS = 50_000

# Expected copies are counted in units of 2^-30.
_UNIT = 1 << 30


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code-point order, null last, get ``weights`` in turn and share ``total_share`` of all
    words by weight. A target stops at ``most_repeats`` times its source; the others share the excess.
    That is the water level L for which the sum of min(limit, weight * L) is the total: the sources
    that reach their limit are the first ones by limit / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "turn")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        totals.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most_repeats))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("open", total_share * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("share", F.col("open") / F.sum("weight").over(after))
        .withColumn("full", F.col("level") <= F.col("share")))
    # The first source that stays below its limit sets the level for all that follow.
    water = F.min(F.when(~F.col("full"), F.struct("level", "turn", "share"))).over(everything)
    return level.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        F.col("weight") * water.getField("share")).alias("target"))


def _copies(rows: DataFrame, seed: int, weights, total_share: float, most_repeats: int,
            block_rows: int) -> DataFrame:
    """``rows`` (source, size, order, ...) with source_size, target and copies."""
    blocks = max(1, -(-rows.count() // block_rows))
    size_class = F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")
    rows = rows.select("*", F.struct(F.coalesce("source", F.lit("")), F.col("source").isNull(), size_class,
                                     F.pmod("order", F.lit(blocks)).cast("int")).alias("block"))
    counts = stored(rows.groupBy("block", "source").agg(
        F.count("*").alias("n"), F.sum("size").alias("words")), "mix-blocks")
    totals = counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, total_share, most_repeats).select(
        F.col("source").alias("s"), "source_size", "target")
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("s")))
        .select("block", "start", "source_size", "target",
                F.when(F.col("source_size") > 0,
                       F.round(F.col("target") / F.col("source_size") * _UNIT)).otherwise(0)
                .cast("long").alias("rate"),
                F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_UNIT)).alias("offset")), "mix-starts")
    inside = Window.partitionBy("block").orderBy("size", "order")
    place = F.pmod(F.col("start") + F.row_number().over(inside) - 1, F.lit(_UNIT))
    phase = (place * (F.col("rate") % _UNIT) + F.col("offset")) % _UNIT
    return (rows.join(starts, "block")
            .withColumn("copies", F.floor((phase + F.col("rate")) / float(_UNIT)).cast("long")))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 0,
                weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_repeats: int = MOST_REPEATS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The mix itself: ``docs`` with every row repeated as often as it is taken, columns unchanged."""
    rows = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.xxhash64(F.lit(seed), *_plain(docs)).alias("order"), payload(docs))
    taken = _copies(rows, seed, weights, total_share, most_repeats, block_rows).where("copies > 0")
    return unpacked(taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))),
                    docs.columns)


def _plain(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]


def mixture_report(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every row of ``documents``, beside the target of its source."""
    docs = read_documents(spark, data_dir)
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("order")), "mix-sizes")
    return _copies(rows, seed, WEIGHTS, TOTAL_SHARE, MOST_REPEATS, BLOCK_ROWS).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
