"""Language-model scores from the lattice of subword segmentations.

A word's probability is the sum over all of its segmentations into pieces of an existing vocabulary, by a
forward recursion in log space. The vocabulary's own scores weight the segmentations first; one pass over
the training words replaces them by the expected use of each piece, with the old scores as the prior.
A document's score adds up its words and the end of the text.

Each distinct word is scored once. The most frequent words of ordinary length, a fixed number, go to every task, which adds
them up while it reads the texts; only the rest are joined by word. No word is left out, and none of the
frequent ones makes a hot key. A plain word model with add-one smoothing is reported beside.

Defined results for odd input: a null text is an empty one and scores as its end alone; A-Z count as a-z;
words may have any length; rows that repeat both identifier and text each get a row;
without training documents the vocabulary's own scores remain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import held_out
from tidewater.llm.lattice import LatticeBuilder, Vocabulary, default_model, read_vocabulary
from tidewater.llm.tables import read_documents, stored

FREQUENT_WORDS = 200_000
PRIOR_USES = 1000.0

_FREQUENT_BYTES = 64
_WORDS_HELD = 400_000


def words_of(text: bytes | None) -> list[bytes]:
    """Words between spaces and 0x09-0x0D, with A-Z lower-cased."""
    return (text or b"").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, trained): uses of each word in all documents and in those with ``learn``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: tuple[Counter, Counter] = Counter(), Counter()

        def flushed() -> pa.RecordBatch:
            words = list(sums[0] | sums[1])
            other, own = ([part[word] for word in words] for part in sums)
            return pa.record_batch([pa.array(words, pa.binary()), pa.array(np.add(other, own), pa.int64()),
                                    pa.array(own, pa.int64())], names=["word", "n", "trained"])

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                sums[learn].update(words_of(text.as_py()))
                if len(sums[0]) + len(sums[1]) > _WORDS_HELD:
                    yield flushed()
                    sums = Counter(), Counter()
        if sums[0] or sums[1]:
            yield flushed()

    return (docs.select("text", "learn").mapInArrow(count, "word binary, n long, trained long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")))


def _chunks(words: pa.Array) -> list[bytes]:
    return [b" " + word for word in words.to_pylist()]


def learned_weights(counts: DataFrame, vocabulary: Vocabulary, texts: int) -> np.ndarray:
    """Log probability of each piece from its expected use in the training words. ``texts`` training texts
    each end with the end piece."""
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(shared.value, shared.value.weights)
        uses = np.zeros(len(shared.value.weights))
        for batch in batches:
            if batch.num_rows:
                uses += builder.expected_pieces(_chunks(batch.column(0)), batch.column(1).to_numpy())
        at = np.flatnonzero(uses)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(uses[at])], names=["piece", "uses"])

    # At most one row per piece of the vocabulary comes back.
    summed = (counts.where("trained > 0").select("word", "trained").mapInArrow(expect, "piece int, uses double")
              .groupBy("piece").agg(F.sum("uses").alias("uses"))).toPandas()
    uses = PRIOR_USES * np.exp(vocabulary.weights)
    uses[summed["piece"]] += summed["uses"]
    uses[vocabulary.end] += texts
    return np.log(uses / uses.sum())


def scored_words(counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """``counts`` with ``score``, the log10 probability of each word."""
    shared = counts.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(*shared.value)
        for batch in batches:
            if batch.num_rows:
                total = builder.log_totals(_chunks(batch.column(0))) / math.log(10)
                yield pa.record_batch([*batch.columns, pa.array(total)], names=["word", "n", "trained", "score"])

    return counts.select("word", "n", "trained").mapInArrow(score, "word binary, n long, trained long, score double")


def score_documents(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id",
                    frequent_words: int = FREQUENT_WORDS, model: str | None = None) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every document, learned from those where
    ``learn`` holds. Scores are log10 probabilities of the whole text."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    vocabulary = read_vocabulary(model or default_model())
    counts = stored(word_counts(texts), "words")
    trained, words = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    ends = texts.where("learn").count()
    tokens, distinct = trained + ends, words + (ends > 0)
    weights = learned_weights(counts, vocabulary, ends)
    table = stored(scored_words(counts, vocabulary, weights), "scored-words")

    def base(uses: float | Column) -> float | Column:
        return (F.log10(uses + 1.0) if isinstance(uses, Column) else math.log10(uses + 1)) - math.log10(tokens + distinct + 1)

    frequent = (table.where(F.octet_length("word") <= _FREQUENT_BYTES).orderBy(F.desc("n"), "word").limit(frequent_words)
                .select("word", "trained", "score").toPandas())
    known = dict(zip(map(bytes, frequent["word"]), zip(frequent["trained"] > 0, map(base, frequent["trained"]),
                                                       frequent["score"], strict=True), strict=True))
    shared = spark.sparkContext.broadcast(known)
    end = (1, int(ends > 0), base(ends), float(weights[vocabulary.end]) / math.log(10))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over frequent words for each text, and a row for each other word of it."""
        find = shared.value.get
        for batch in batches:
            owners, rest, uses, sums = [], [], [], []
            for at, value in enumerate(batch.column(2)):
                n, seen, plain, score = end
                for word, count in Counter(words_of(value.as_py())).items():
                    n += count
                    if found := find(word):
                        seen += count * found[0]
                        plain += count * found[1]
                        score += count * found[2]
                    else:
                        owners.append(at)
                        rest.append(word)
                        uses.append(count)
                # No word holds a space, so this key meets none and falls anywhere.
                owners.append(at)
                rest.append(b" %d" % at)
                uses.append(0)
                sums.append((len(rest) - 1, n, seen, plain, score))
            at, columns = np.array([row[0] for row in sums], dtype=np.int64), []
            for place, kind in ((1, np.int64), (2, np.int64), (3, np.float64), (4, np.float64)):
                column = np.zeros(len(rest), dtype=kind)
                column[at] = [row[place] for row in sums]
                columns.append(pa.array(column))
            yield pa.record_batch([batch.column(0).take(pa.array(owners, pa.int64())),
                                   batch.column(1).take(pa.array(owners, pa.int64())), pa.array(rest, pa.binary()),
                                   pa.array(uses, pa.int64()), *columns],
                                  names=["id", "same", "word", "uses", "tokens", "seen", "plain", "total"])

    kind = docs.schema[doc_id].dataType.simpleString()
    parts = texts.select("id", F.xxhash64("text").alias("same"), "text").mapInArrow(
        add_up, f"id {kind}, same long, word binary, uses long, tokens long, seen long, plain double, total double")
    joined = parts.join(table.select("word", "trained", "score"), "word", "left")
    uses, none = F.col("uses"), F.lit(0)
    summed = joined.groupBy("id", "same").agg(
        F.count_if(uses == 0).alias("rows"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("seen") + F.when(F.col("trained") > 0, uses).otherwise(none)).alias("n_known"),
        F.sum(F.col("plain") + F.when(uses > 0, uses * base(F.col("trained"))).otherwise(none)).alias("base_score"),
        F.sum(F.col("total") + F.when(uses > 0, uses * F.col("score")).otherwise(none)).alias("score"))
    # Rows that repeat identifier and text were added together.
    each = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    return summed.select("*", each).select(
        "id", (F.col("n_tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("rows")).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every row of ``documents``, learned from six sevenths of them."""
    scored = score_documents(read_documents(spark, data_dir), ~held_out(F.col("doc_id"), 7, 2))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 7, 2).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
