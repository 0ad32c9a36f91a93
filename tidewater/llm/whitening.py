"""Whitening of embedding vectors: centred, turned onto the principal components and scaled to unit variance.

Entries are first rounded down to multiples of 1 / ``STEPS``. In whole numbers, sums and products over any
number of vectors are exact, whatever their order, so every run gives the same components. Repeated vectors
count once in the fit.

The fit needs one pass over the distinct vectors: each task adds up its vectors' outer products, and Spark adds
the tasks' sums entry by entry. Only this matrix, as wide as a vector is long, reaches the driver.

Defined results for odd input: vectors that are null or hold null or non-finite entries are dropped, as are those
whose length isn't the most frequent one (of equally frequent ones, the greatest); empty tables, and tables with
a single distinct vector, have no components and give no rows; components without variance are left out; repeated
rows and null identifiers stay. Columns may have any names. A vector may have any length, and the cost grows with its cube.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spectrum import characteristic_polynomial, eigenvectors, greatest_roots
from tidewater.llm.tables import payload, read_table, stored

STEPS = 256
_EXACT = 1 << 53  # doubles hold all whole numbers up to here


class Components(NamedTuple):
    """Principal components of ``n`` vectors of whole numbers with the given ``sums`` per dimension."""

    n: int
    sums: list[int]
    directions: np.ndarray  # unit vectors, one per row
    spreads: list[float]  # n times the standard deviation along each
    explained: list[float]  # share of each in the total variance


def whole_numbers(vector: str, steps: int = STEPS) -> Column:
    """The vector's entries in units of 1 / steps, rounded down; null for vectors that can't be used."""
    usable = F.forall(vector, lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda e: F.floor(e.cast("double") * steps)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, j, high, low) with the task's sum of x[i] * x[j] = high * 2^60 + low, where x[0] is 1."""
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column(0))
        x = np.column_stack([np.ones(len(x), dtype=np.int64), x])
        greatest = max(abs(int(x.min())), abs(int(x.max())))
        rows = _EXACT // greatest ** 2
        if rows:
            for at in range(0, len(x), rows):
                part = x[at:at + rows].astype(float)
                total = total + (part.T @ part).astype(np.int64).astype(object)
        else:
            total = total + x.astype(object).T @ x.astype(object)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        values = total[i, j]
        high, low = ([Decimal(int(v)) for v in part] for part in (values >> 60, values & ((1 << 60) - 1)))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(
            pa.array(part, pa.decimal128(38, 0)) for part in (high, low))], names=["i", "j", "high", "low"])


def fit(vectors: DataFrame, components: int) -> Components | None:
    """The greatest ``components`` principal components of the column ``x`` of ``vectors``; None without vectors."""
    sums = (vectors.select("x").mapInArrow(_products, "i int, j int, high decimal(38,0), low decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect())
    if not sums:
        return None
    size = max(row[0] for row in sums)
    total = [[0] * (size + 1) for _ in range(size + 1)]
    for i, j, high, low in sums:
        total[i][j] = total[j][i] = (int(high) << 60) + int(low)
    n, each = total[0][0], total[0][1:]
    scatter = [[n * total[i + 1][j + 1] - each[i] * each[j] for j in range(size)] for i in range(size)]
    roots = greatest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    trace = sum(scatter[i][i] for i in range(size))
    return Components(n, each, eigenvectors(scatter, roots), [math.sqrt(root) for root in roots],
                      [float(root / trace) for root in roots])


def project(found: Components, vector: str = "x") -> Column:
    """(deviation, whitened) of each vector: the exact sum over dimensions of (n * x - sums)^2, and its place on
    every component in standard deviations."""
    n, sums, turn = found.n, found.sums, found.directions.T / np.array(found.spreads)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            x = _matrix(vectors) if len(vectors) else np.empty((0, len(sums)), dtype=np.int64)
            # Plain integers only where no square of a deviation, nor their sum, can overflow.
            most = n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums))
            kind = np.int64 if len(sums) * most ** 2 < 1 << 63 else object
            apart = x.astype(kind) * n - np.array(sums, dtype=kind)
            squares = (apart * apart).sum(axis=1)
            exact = (pa.array(squares).cast(pa.decimal128(38, 0)) if kind is np.int64
                     else pa.array([Decimal(int(v)) for v in squares], pa.decimal128(38, 0)))
            yield pa.StructArray.from_arrays([exact, pa.array(list(apart.astype(float) @ turn), pa.list_(pa.float64()))],
                                             names=["deviation", "whitened"])

    return F.arrow_udf(place, "deviation decimal(38,0), whitened array<double>")(vector)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity matrix, by its worst entry."""
    entries = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
               for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0]


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 4, steps: int = STEPS) -> DataFrame:
    """(row, n, deviation, whitened, explained, identity_error) for each usable vector: the row as a struct, the
    number of distinct vectors, and the arrays described at ``project`` and ``Components``."""
    rows = vectors.select(payload(vectors), whole_numbers(vector, steps).alias("x")).where("x is not null")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    length = usual["size"] if usual else 0
    rows = rows.where(F.size("x") == length)
    found = None
    if length:
        distinct = stored(rows.select("x").distinct(), "vectors")
        found = fit(distinct, components)
    if found is None or not found.spreads:
        return (rows.limit(0).withColumn("found", F.lit(None).cast("struct<deviation: decimal(38,0), whitened: array<double>>"))
                .select("row", F.lit(0).cast("long").alias("n"), "found.*", F.array(F.lit(0.0)).alias("explained"),
                        F.lit(0.0).alias("identity_error")))
    error = identity_error(distinct.select(project(found).alias("found")).select("found.whitened"), len(found.spreads))
    return (rows.select("row", F.lit(found.n).cast("long").alias("n"), project(found).alias("found"))
            .select("row", "n", "found.*", F.array(*map(F.lit, found.explained)).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on each of the four greatest components, one row per component.
    ``deviation`` is null where it exceeds a long."""
    rows = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return (rows.select("row.vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
                    "identity_error"))
