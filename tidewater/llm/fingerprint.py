"""MinHash fingerprints of whole documents, and pairs of similar documents by banding.

A fingerprint is 128 MinHash values of the document's word shingles, 16 bits each, written as hex. The
share of equal values estimates the Jaccard similarity of two documents. ``similar_pairs`` joins a stated
set of queries with all documents on bands of the signature and confirms each hit on the full shingle
sets.

Defined results for odd input: a null text is an empty one; texts without words all have the same
fingerprint; equal texts have equal fingerprints; rows with a null identifier come last in the order of
documents, and rows that share an identifier are ordered by their text's hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.minhash import MinHash
from tidewater.llm.near_dedup import SIMILARITY_PERCENT, confirmed
from tidewater.llm.shingles import shingle_run
from tidewater.llm.tables import read_documents, stored

PERMUTATIONS = 128
BANDS = 32
ROWS_PER_RANGE = 10_000


def fingerprint_of(text: bytes, minhash: MinHash) -> np.ndarray:
    return minhash.signature(shingle_run(text)).astype(">u2")


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    return float((left == right).mean())


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(id, fingerprint) of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(PERMUTATIONS)
        for batch in batches:
            found = [fingerprint_of(value.as_py() or b"", minhash).tobytes().hex() for value in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=["id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(sign, f"id {kind}, fingerprint string"))


def similar_pairs(queries: DataFrame, docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(a, b): each query document with the documents similar to it. Bands of four values are joined, so
    a pair at the wanted similarity is missed with probability (1 - s^4)^32, about 6 in 10^6 at 0.75."""
    width = 4 * PERMUTATIONS // BANDS

    def banded(rows: DataFrame) -> DataFrame:
        bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                            lambda n: F.xxhash64(n, F.substring("fingerprint", n * width + 1, F.lit(width))))
        return fingerprints(rows, text, doc_id).select("id", F.explode(bands).alias("band"))

    pairs = (banded(queries).withColumnRenamed("id", "a").join(banded(docs).withColumnRenamed("id", "b"), "band")
             .where("a != b").select("a", "b").distinct())
    return confirmed(stored(pairs, "band-pairs"), docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), percent)


def beside_next(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """(range, guest, id, text), partitioned by range and sorted, such that every document is followed by
    its successor in descending order of the (numeric) identifier.

    The identifiers are cut into ranges. The first document of each range is copied to the end of the
    range before it as a ``guest``, and the very first one to the end of the last range. The driver
    holds two numbers per range; texts are shuffled once.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("id"))
    ranges = max(1, -(-ids.count() // rows_per_range))
    shares = [n / ranges for n in range(1, ranges)]
    cuts = ids.agg(F.percentile_approx("id", shares, 4 * ranges)).first()[0] if shares else []
    cuts = np.array(sorted(set(cuts or [])), dtype=np.int64)

    def range_of(values: pd.Series) -> np.ndarray:
        """0 for the largest identifiers; missing ones count as the least."""
        known = values.fillna(np.iinfo(np.int64).min).astype("int64")
        return len(cuts) - np.searchsorted(cuts, known, side="left")

    @F.pandas_udf("int")
    def placed(values: pd.Series) -> pd.Series:
        return pd.Series(range_of(values))

    tops = ids.groupBy(placed("id").alias("range")).agg(F.max("id").alias("top")).orderBy("range").collect()
    before = {row["top"]: tops[at - 1]["range"] for at, row in enumerate(tops) if row["top"] is not None}
    firsts = np.array(sorted(before), dtype=np.int64)
    homes = np.array([before[top] for top in sorted(before)], dtype=np.int64)

    @F.pandas_udf("int")
    def visited(values: pd.Series) -> pd.Series:
        """The range that a document also visits as a guest; null for most."""
        at = np.minimum(np.searchsorted(firsts, values.fillna(0).astype("int64")), max(0, len(firsts) - 1))
        guest = values.isin(firsts).to_numpy()
        return pd.Series(homes[at] if len(homes) else np.zeros(len(values), dtype=np.int64)).where(guest).astype("Int32")

    own, visit = F.col("own"), F.col("visit")
    places = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("guest")),
        F.when(visit.isNotNull(), F.struct(visit.alias("range"), F.lit(True).alias("guest")))))
    number = F.col(doc_id).cast("long")
    return (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        placed(number).alias("own"), visited(number).alias("visit"))
            .select(F.explode(places).alias("place"), "id", "text").select("place.*", "id", "text")
            .repartition("range")
            .sortWithinPartitions("range", "guest", F.col("id").desc_nulls_last(), F.xxhash64("text")))


def compared_with_next(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """For each document: its fingerprint, that of an edited text whose second half is the beginning of the
    next document, and the likeness of its own to the edited text's and to the next document's."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(PERMUTATIONS)
        held = None  # the document that waits for its successor
        for batch in batches:
            found = []
            for place, guest, doc, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and held[0] != place:
                    held = None
                own = fingerprint_of(value.encode(), minhash)
                if held:
                    _, last, before, signed = held
                    half = len(before) // 2
                    edited = (before[:len(before) - half] + value[:half]).encode()
                    changed = fingerprint_of(edited, minhash)
                    found.append((last, len(before), hashlib.sha256(edited).hexdigest(), signed.tobytes().hex(),
                                  changed.tobytes().hex(), likeness(signed, changed), likeness(signed, own)))
                held = None if guest else (place, doc, value, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in found], field.type) for n, field in enumerate(result)], schema=result)

    kind = docs.schema[doc_id].dataType.simpleString()
    result = pa.schema([("id", pa.int32() if kind == "int" else pa.int64()), ("n_chars", pa.int64()),
                        ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return beside_next(docs, text, doc_id, rows_per_range).mapInArrow(
        compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents``, compared with an edited copy and the next document."""
    return compared_with_next(read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
