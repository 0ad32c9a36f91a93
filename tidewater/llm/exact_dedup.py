"""Exact de-duplication by a tree merge of sorted digest runs.

Every document goes to one of many runs by a hash of its identifier. Inside a run, Spark sorts the
digests and reduces equal ones to the identifier that stays and a count. Runs then merge
``fan_in`` at a time, level by level, until one run is left; each level keeps the preferred identifier
of every digest. The decisions travel back down the same tree: a digest's winner goes to the runs
that hold it, and only then to the documents of each run. A text that a third of all documents
share is thus spread over all runs, and no task ever holds its whole group.

Texts count as equal when their SHA-256, their length and an independent 64-bit hash all agree. The
three together are the merge key, so a collision of one of them never joins two texts.

Defined results for odd input: a null text is an empty one; a null identifier is the last choice to
stay; of rows that repeat both identifier and text, exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import payload, read_documents, stored, unpacked

RUNS = 4096
FAN_IN = 64

_DIGEST = ["sha", "size", "check"]


def _digested(docs: DataFrame, text: str, doc_id: str, runs: int, row) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("id"), F.unhex(F.sha2(whole, 256)).alias("sha"),
        F.octet_length(whole).alias("size"), F.xxhash64(whole).alias("check"),
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(runs)).cast("int").alias("run"), *row)


def _merged_runs(rows: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """(run, digest, keep, copies): for each run of ``rows``, the identifier that stays of each of its
    digests and the size of the whole group."""
    best = [F.max("keep").alias("keep"), F.sum("copies").alias("copies")]
    level = (rows.select("run", *_DIGEST, F.col("id").alias("keep"), F.lit(1).cast("long").alias("copies"))
             .groupBy("run", *_DIGEST).agg(*best))
    levels = [stored(level, "digest-runs")]
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .groupBy("run", *_DIGEST).agg(*best))
        levels.append(stored(level, "digest-runs") if runs > 1 else level)
    decided = levels.pop()
    while levels:
        below = levels.pop().select(F.col("run").alias("below"), *_DIGEST,
                                    F.floor(F.col("run") / fan_in).cast("int").alias("run"))
        decided = (below.join(decided, ["run", *_DIGEST])
                   .select(F.col("below").alias("run"), *_DIGEST, "keep", "copies"))
    return decided


def _resolved(rows: DataFrame, decided: DataFrame) -> DataFrame:
    """``rows`` with the winner of their group. Rows that repeat the winning identifier share its
    run, so the one that stays is picked there."""
    same = Window.partitionBy("run", *_DIGEST).orderBy(F.col("id").desc_nulls_last())
    return (rows.join(decided, ["run", *_DIGEST])
            .withColumn("kept", F.col("id").eqNullSafe(F.col("keep")) & (F.row_number().over(same) == 1)))


def mark_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: its identifier, the one that stays of its group (the largest), the group
    size, whether it stays, and the text's digest. Texts are read and hashed once."""
    rows = stored(_digested(docs, text, doc_id, runs, []), "digests")
    return _resolved(rows, _merged_runs(rows, runs, fan_in)).select(
        F.col("id").alias(doc_id), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"),
        "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    rows = _digested(docs, text, doc_id, runs, [payload(docs)])
    return unpacked(_resolved(rows, _merged_runs(rows, runs, fan_in)).where("kept"), docs.columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents`` and which row of each stays."""
    return mark_duplicates(read_documents(spark, data_dir))
