"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints that differ in at most two bits are found through the codewords of a Hamming code, the anchors. The
code covers 63 of the 64 bits: every string of 63 bits is within one bit of exactly one codeword. Two fingerprints
that differ in two bits have a string half way between them, whose codeword is thus within 1 + 2/2 = 2 bits of both.
So each distinct fingerprint is copied to the at most 32 anchors within 2 bits, and all links show up between the
fingerprints of one anchor. An anchor has only 2 * 2017 strings that near, so no group can grow with the data,
however many alike documents there are.

Words are the runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased. Defined results for odd
input: a text with fewer words than a shingle is one shingle; null texts and texts without words have the
fingerprint zero and are linked like any other; rows that repeat, or have no identifier, stay; an empty table
gives no rows; columns may have any names. Texts may have any length: words are taken up in portions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.tables import payload, read_documents, stored

WORDS_PER_SHINGLE = 3
MAX_DISTANCE = 2  # the anchors' reach is worked out for this
_SEED = 42
_WORDS_AT_ONCE = 1 << 16
_CODE_BITS = 63  # bit 63 takes no part in the choice of anchors


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """64-bit hashes of the text's shingles, repeats included, in portions."""
    rest, words = text.lower(), []
    while rest:
        found = rest.split(None, _WORDS_AT_ONCE)
        rest = found.pop() if len(found) > _WORDS_AT_ONCE else b""
        words += found
        if len(words) >= width:
            runs = map(b" ".join, zip(*(words[at:] for at in range(width)), strict=False))
            yield np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(_SEED)), np.uint64, len(words) - width + 1)
            words = words[len(words) - width + 1:]
            text = b""
    if text and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), _SEED)], dtype=np.uint64)


def fingerprint(text: bytes, width: int = WORDS_PER_SHINGLE) -> int:
    """The text's fingerprint as a signed integer: each bit is 1 if it is set in over half the shingle hashes."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(text, width):
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(text: str, width: int = WORDS_PER_SHINGLE) -> Column:
    """Column of the fingerprints of the column ``text``."""

    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint((value.as_py() or "").encode(), width) for value in batch], pa.int64())

    return F.arrow_udf(digest, "long")(text)


def anchors(prints: np.ndarray) -> list[np.ndarray]:
    """The codewords within two bits of each fingerprint, without its bit 63.

    A string is a codeword if the places of its ones, counted from 1, have an exclusive or of zero. Otherwise that
    value is the place to change, or the exclusive or of the two places to change; place 0 stands for no change.
    """
    places = np.arange(_CODE_BITS + 1)
    flips = np.concatenate(([0], np.left_shift(1, places[:-1])))
    code = prints & ((1 << _CODE_BITS) - 1)
    fault = np.bitwise_xor.reduce(np.where(code[:, None] & flips, places, 0), axis=1)
    other = places ^ fault[:, None]
    near = code[:, None] ^ flips ^ flips[other]
    return [row[:1] if at == 0 else row[once] for at, row, once in zip(fault, near, places < other, strict=True)]


def _anchor_lists(prints: str) -> Column:
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(anchors(batch.to_numpy()), pa.list_(pa.int64()))

    return F.arrow_udf(find, "array<long>")(prints)


def links(prints: DataFrame) -> DataFrame:
    """(a, b) for all distinct values a < b of the column ``print`` that differ in at most two bits."""
    near = stored(prints.select("print").distinct()
                  .select("print", F.explode(_anchor_lists("print")).alias("anchor")), "anchors")
    left, right = (near.select("anchor", F.col("print").alias(name)) for name in "ab")
    return left.join(right, "anchor").where(f"a < b AND bit_count(a ^ b) <= {MAX_DISTANCE}").select("a", "b").distinct()


def group_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  width: int = WORDS_PER_SHINGLE) -> DataFrame:
    """(row, print, component_id) for each document: the row as a struct, its fingerprint and the smallest
    identifier among all documents that can be reached over linked fingerprints."""
    rows = stored(docs.select(payload(docs), F.col(doc_id).alias("id"), fingerprints(text, width).alias("print")), "prints")
    # One row per distinct fingerprint from here on, so large groups of copies cost nothing more.
    least = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "distinct_prints")
    found = components(links(least)).withColumnRenamed("node", "print")
    grouped = least.join(found, "print", "left").select("print", "id", F.coalesce("component", "print").alias("component"))
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    group_of = stored(grouped.join(first, "component").select("print", "component_id"), "print_groups")
    return rows.join(group_of, "print").select("row", "print", "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``."""
    rows = group_similar(read_documents(spark, data_dir).select("doc_id", "text"))
    return rows.select("row.doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
