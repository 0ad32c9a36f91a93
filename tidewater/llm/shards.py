"""Random sharding by a two-pass external shuffle.

The first pass scatters the documents into buckets that fit in a task's memory, by a seeded hash. The
second pass shuffles each bucket by Fisher-Yates and lays the buckets end to end, which gives every
document a place in one random order of the whole corpus. Cutting that order into equal stretches
gives shards whose row counts differ by one at most.

Defined results for odd input: a null text has no bytes and stays null; rows are scattered by all
their plain columns but the text, so rows without an identifier spread too; repeated rows each take
a place of their own; an empty table gives empty shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import payload, read_documents

BUCKET_BYTES = 32 * 1024 * 1024
ROW_BYTES = 16

_PLAIN = (T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.BinaryType)


def shuffled(docs: DataFrame, text: str = "text", seed: int = 0,
             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(row, place): every document as a struct and its place, from 0, in one random order."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    keys = [F.col(f"`{f.name}`") for f in docs.schema if f.name != text and isinstance(f.dataType, _PLAIN)]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(buckets)).cast("int").alias("bucket")
    # One row per bucket: the rows before it. The text column is not read for this.
    starts = (docs.select(bucket).groupBy("bucket").count()
              .select("bucket", (F.sum("count").over(
                  Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
                  - F.col("count")).alias("start")))
    # An explicit partition count and sorted input make the seeded shuffle repeat itself when a task
    # is run again.
    gathered = (docs.select(bucket, F.xxhash64(*keys, F.col(text)).alias("order"), payload(docs))
                .repartition(buckets, "bucket").sortWithinPartitions("bucket", "order")
                .groupBy("bucket").agg(F.collect_list("row").alias("rows")))
    return (gathered.join(starts, "bucket")
            .select("start", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
            .select("row", (F.col("start") + F.col("at")).alias("place")))


def into_shards(docs: DataFrame, shards: int, text: str = "text", seed: int = 0,
                bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(row, shard, slot): shards 0 to ``shards`` - 1 with row counts at most one apart, and each
    document's place in its shard, gapless from 0."""
    short, longer = divmod(docs.count(), shards)
    edge = longer * (short + 1)
    place = F.col("place")
    rest = place - edge
    early = place < edge
    short = max(short, 1)
    return shuffled(docs, text, seed, bucket_bytes).select(
        "row",
        F.when(early, F.floor(place / (short + 1) if longer else place))
        .otherwise(longer + F.floor(rest / short)).cast("int").alias("shard"),
        F.when(early, place % (short + 1)).otherwise(rest % short).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text", seed: int = 0) -> None:
    """Write the documents as Parquet, one ``shard=N`` folder per shard. A task holds one bucket or a
    few, each a stretch of the random order, so it writes to few folders. ``slot`` gives the order."""
    (into_shards(docs, shards, text, seed).select("row.*", "shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """The shard and slot of every row of ``documents``, with its size and a checksum of the text as
    it arrived there."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return into_shards(read_documents(spark, data_dir), shards, seed=seed).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
