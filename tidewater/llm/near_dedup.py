"""Near-duplicate groups by an LSH forest over MinHash signatures.

Documents with equal shingle sets form a class at once. For the classes, each tree of the forest sorts
all signatures by its own sequence of MinHash values. Next neighbours in the orders of a few trees are compared
first, which chains most of each group together. What remains are links between different groups.

For these, all documents that agree in the first value of a tree form a run, and all pairs of a run are
looked at, whatever its size; large runs are split into blocks that meet each other in separate tasks. Pairs whose
signatures are clearly unlike are passed over. A document with few others near it lists them, and each link is
confirmed on the full shingle sets of both texts. Where many texts are near each other, as those on one template
are, their shingle sets are counted against each other in the block, and only links that join something come out.

A link between documents of similarity s is missed only if they agree in the first value of no tree, which has
probability (1 - s)^trees, below 1e-7 at 0.75, or if their signatures are unlike by chance, which is rarer.

Defined results for odd input: a document without words is empty and linked with nothing; one with fewer
than five words is one shingle; rows that share an identifier stand for one document in links and stay or
go together; a row with a null identifier is in no group; texts may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.minhash import MinHash
from tidewater.llm.shingles import jaccard_counts, shingle_hashes
from tidewater.llm.tables import payload, read_documents, stored, unpacked

SIMILARITY_PERCENT = 75
TREES = 12
DEPTH = 8
# The signatures of two documents at the wanted similarity agree less than this once in 10^8 times.
LEAST_AGREEMENT = 0.5
CHAINED_TREES = 3
# A document with more near ones than this in a block is compared there, not by listed pairs.
LISTED = 16
# Most documents and shingles of a block, on average; they bound the memory of a task, not what is compared.
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 1 << 20
FILTER_BITS = 1 << 24


def signatures(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
               trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """(id, n_shingles, same, orders, firsts, sketch): the size and a digest of the document's shingle set, its
    sort key in each tree, the first value of each tree, and one byte of each MinHash value."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(trees * depth)
        for batch in batches:
            sizes, same, orders, firsts, sketches = [], [], [], [], []
            for value in batch.column(1):
                found = shingle_hashes(value.as_py() or b"")
                sizes.append(len(found))
                if not len(found):
                    same.append(None), orders.append(None), firsts.append(None), sketches.append(None)
                    continue
                signature = minhash.signature(found)
                keys = signature.reshape(trees, depth).astype(">u4")
                same.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                orders.append([key[:1].tobytes() + key[1:].astype(">u2").tobytes() for key in keys])
                firsts.append(keys[:, 0].tobytes())
                sketches.append(signature.astype(np.uint8).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                                   pa.array(orders, pa.list_(pa.binary())), pa.array(firsts, pa.binary()),
                                   pa.array(sketches, pa.binary())],
                                  names=["id", "n_shingles", "same", "orders", "firsts", "sketch"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(sign, f"id {kind}, n_shingles long, same binary, orders array<binary>, firsts binary, sketch binary"))


def next_neighbours(signed: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) that follow each other in some tree's order and whose signatures agree enough.
    ``signed`` has (id, orders, sketch)."""
    kind = signed.schema["id"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            # The last row of the batch before is the first neighbour of this one.
            table = pa.Table.from_batches([batch])
            table = (table if before is None else pa.concat_tables([before, table])).combine_chunks()
            if not table.num_rows:
                continue
            before = table.slice(table.num_rows - 1)
            first = np.array([f"{t}:".encode() + k[:4] for t, k in
                              zip(table["tree"].to_pylist(), table["key"].to_pylist(), strict=True)])
            sketch = _matrix(table["sketch"], np.uint8)
            at = np.flatnonzero((first[1:] == first[:-1]) & ((sketch[1:] == sketch[:-1]).mean(axis=1) >= LEAST_AGREEMENT))
            yield pa.record_batch([table["id"].take(at).combine_chunks(), table["id"].take(at + 1).combine_chunks()],
                                  names=["a", "b"])

    ordered = (signed.select("id", "sketch", F.posexplode("orders").alias("tree", "key"))
               .repartitionByRange("tree", "key").sortWithinPartitions("tree", "key"))
    return (ordered.mapInArrow(walk, f"a {kind}, b {kind}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Tables with the places of their whole blocks: consecutive rows of one ``block``, also over several batches."""
    rest: pa.Table | None = None
    for batch in chain(batches, [None]):
        parts = [rest] if rest is not None else []
        if batch is not None:
            parts.append(pa.Table.from_batches([batch]))
        table = pa.concat_tables(parts) if parts else None
        if table is None or not table.num_rows:
            continue
        code = table["block"].combine_chunks().dictionary_encode().indices.to_numpy()
        cuts = [0, *(np.flatnonzero(code[1:] != code[:-1]) + 1).tolist()]
        if batch is None:
            cuts.append(table.num_rows)
        rest = table.slice(cuts[-1])
        if len(cuts) > 1:
            yield table, [slice(*ends) for ends in pairwise(cuts)]


def _agreement(sketch: np.ndarray) -> np.ndarray:
    """In how many values each two rows agree."""
    if len(sketch) <= 32:
        return (sketch[:, None] == sketch).sum(axis=2)
    agreed = np.zeros((len(sketch), len(sketch)), dtype=np.uint16)
    for values in np.ascontiguousarray(sketch.T):
        agreed += values[:, None] == values
    return agreed


def meetings(signed: DataFrame) -> DataFrame:
    """(block, a, b): all pairs of different ``group`` that agree in the first value of a tree and enough of their
    signatures, each in one block. Where ``b`` is null, ``a`` has many such partners in the block, and all
    rows of this sort in a block are to be compared. ``signed`` has (id, group, n_shingles, orders, firsts, sketch)."""
    kind = signed.schema["id"].dataType.simpleString()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in _blocks(batches):
            group = table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            tree, side, split = (table[n].to_numpy() for n in ("tree", "side", "split"))
            sketch, firsts = _matrix(table["sketch"], np.uint8), _matrix(table["firsts"], np.uint32)
            low, high, many = [], [], []
            for block in blocks:
                own = group[block]
                new = own[:, None] != own
                if split[block.start]:
                    new &= side[block][:, None] != side[block]
                if not new.any():
                    continue
                # A pair that agrees in an earlier tree too has met there.
                for values in firsts[block, :tree[block.start]].T:
                    new &= values[:, None] != values
                near = new & (_agreement(sketch[block]) >= LEAST_AGREEMENT * sketch.shape[1])
                few = near.sum(axis=1) <= LISTED
                a, b = np.nonzero(near & few[:, None])
                once = (a < b) | ~few[b]
                low.append(a[once] + block.start)
                high.append(b[once] + block.start)
                many.append(np.flatnonzero(~few & (near & ~few).any(axis=1)) + block.start)
            if low:
                a, b, alone = map(np.concatenate, (low, high, many))
                ids = table["id"].combine_chunks()
                yield pa.record_batch([table["block"].combine_chunks().take(pa.array(np.concatenate([a, alone]))),
                                       ids.take(pa.array(np.concatenate([a, alone]))),
                                       ids.take(pa.array([*b.tolist(), *[None] * len(alone)], pa.int64()))],
                                      names=["block", "a", "b"])

    rows = (signed.select("*", F.posexplode("orders").alias("tree", "key"))
            .select("id", "group", "n_shingles", "firsts", "sketch", "tree", F.substring("key", 1, 4).alias("first")))
    size = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)
    runs = (rows.groupBy("tree", "first").agg(F.ceil(size).cast("int").alias("sides"), F.min("group").alias("least"),
                                              F.max("group").alias("most"))
            .where("least != most").select("tree", "first", "sides"))
    # Every two sides of a run meet in one block, and each side meets itself in another.
    dealt = (rows.join(runs, ["tree", "first"]).withColumn("side", F.expr("cast(pmod(xxhash64(id), sides) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
             .select("id", "group", "firsts", "sketch", "tree", "side", (F.col("side") != F.col("other")).alias("apart"),
                     F.concat_ws(":", "tree", F.hex("first"), F.least("side", "other"), F.greatest("side", "other")).alias("block"))
             .withColumn("split", F.col("apart").cast("int")).drop("apart"))
    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(meet, f"block string, a {kind}, b {kind}")


def _texts_of(wanted: DataFrame, docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``docs`` (id, text) whose identifier is a ``b`` in ``wanted``, and a few more. A bitmap of hashed identifiers,
    of at most ``bits`` bits, goes to every task, so the texts of all other documents are not shuffled."""
    def place(of: str) -> list[Column]:
        return [F.expr(f"pmod(xxhash64({of}), {bits}L) div 64").alias("word"),
                F.expr(f"shiftleft(1L, cast(pmod(xxhash64({of}), 64L) as int))").alias("bit")]

    bitmap = wanted.select(*place("b")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    word, bit = place("id")
    return (docs.select("*", word, bit).join(F.broadcast(bitmap), "word")
            .where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("id", "text"))


def linked(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that connect all that the links between any two documents would connect."""
    first = stored(confirmed(stored(next_neighbours(classes.withColumn("orders", F.slice("orders", 1, CHAINED_TREES))),
                                    "chains"), docs), "links")
    grouped = (classes.join(components(first), F.col("id") == F.col("node"), "left")
               .withColumn("group", F.coalesce("component", "id")))
    met = stored(meetings(grouped), "meetings")
    return (first.union(confirmed(met.where("b IS NOT NULL"), docs))
            .union(crowd_links(met.where("b IS NULL").select("block", F.col("a").alias("b")), docs)))


def _common(sets: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """How many values each two of the sets have in common."""
    _, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[at] > 1
    column = (np.cumsum(n > 1) - 1)[at][shared]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[row[part], column[part] - start] = 1
        common += (holds @ holds.T).astype(np.int32)
    return common


def crowd_links(crowded: DataFrame, docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links (a, b) that connect all documents ``b`` of a ``block`` whose full shingle sets have ``percent`` % of
    their union in common, directly or through others of the block. ``docs`` has (id, text)."""
    kind = docs.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in _blocks(batches):
            ids, texts = table["b"].combine_chunks(), table["text"]
            low, high = [], []
            for block in blocks:
                sets = [shingle_hashes(texts[n].as_py() or b"") for n in range(block.start, block.stop)]
                sizes, common = np.array([len(s) for s in sets]), _common(sets)
                left = np.ones(len(sets), dtype=bool)
                for start in range(len(sets)):
                    reached = [start] if left[start] else []
                    left[start] = False
                    while reached:
                        at = reached.pop()
                        alike = 100 * common[at].astype(np.int64) >= percent * (sizes[at] + sizes - common[at])
                        new = np.flatnonzero(left & alike).tolist()
                        left[new] = False
                        reached += new
                        low += [at + block.start] * len(new)
                        high += [n + block.start for n in new]
            yield pa.record_batch([ids.take(pa.array(low, pa.int64())), ids.take(pa.array(high, pa.int64()))], names=["a", "b"])

    met = (_texts_of(crowded, docs).select(F.col("id").alias("b"), F.col("text").cast("binary").alias("text"))
           .join(crowded, "b").select("block", "b", "text").repartition("block").sortWithinPartitions("block"))
    return met.mapInArrow(compare, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Those of the distinct pairs (a, b) whose full shingle sets have ``percent`` % of their union in common.
    ``docs`` has (id, text). The text of ``a`` travels once and meets all its partners."""
    kind = docs.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, own = None, []
        for batch in batches:
            found: list[tuple] = []
            for a, b, value in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "text")), strict=True):
                if a != home:
                    home, own = a, []
                shingles = shingle_hashes(value or b"")
                if a == b:
                    own.append(shingles)
                    continue
                for mine in own:
                    common, union = jaccard_counts(mine, shingles)
                    if 100 * common >= percent * union > 0:
                        found.append((a, b))
            yield pa.record_batch([pa.array([x[i] for x in found], batch.schema.field("a").type) for i in (0, 1)],
                                  names=["a", "b"])

    wanted = pairs.select("a", "b").union(pairs.select("a", F.col("a").alias("b")).distinct())
    met = (_texts_of(wanted, docs).select(F.col("id").alias("b"), F.col("text").cast("binary").alias("text")).join(wanted, "b")
           .select("a", "b", "text").repartition("a").sortWithinPartitions("a", F.col("a") != F.col("b")))
    return met.mapInArrow(compare, f"a {kind}, b {kind}")


def near_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component): every row's shingle count and the least identifier of its group."""
    signed = stored(signatures(docs, text, doc_id), "signatures")
    classes = stored(signed.where("same IS NOT NULL AND id IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("id", "n_shingles", "orders", "firsts", "sketch")).alias("first")).select("same", "first.*"), "classes")
    groups = components(linked(classes, docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))))
    grouped = stored(classes.select("same", "id").join(groups, F.col("id") == F.col("node"), "left")
                     .select("same", F.coalesce("component", "id").alias("component")), "class-groups")
    return (signed.join(grouped, "same", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the document of the least identifier of each group, all columns unchanged."""
    gone = stored(near_groups(docs, text, doc_id).where("component != id").select(F.col("id").alias("gone"))
                  .distinct(), "near-duplicates")
    rows = docs.select(F.col(doc_id).alias("id"), payload(docs))
    return unpacked(rows.join(gone, F.col("id") == F.col("gone"), "left_anti"), docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` and which row of each stays."""
    return near_groups(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
