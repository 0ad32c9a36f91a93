"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text is lower-cased, everything but letters becomes a single space, and each run of 1 to 3
characters is hashed to one of 2^15 features. Training counts the features of every labelled document
per language; tasks send summed counts, never documents. The log-probability matrix has one row per
feature and one column per language, whatever the corpus size, and is broadcast. Scoring multiplies a
document's sparse feature counts with it in numpy.

Defined results for odd input: a text that is null or has no letter is ``und`` with score 0; documents
without a label or letters teach nothing; without any labelled document every text is ``und``; of
languages with equal scores the first by name is taken; the text's length has no limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import payload, read_documents, unpacked

UNKNOWN = "und"
FEATURES = 1 << 15
LONGEST = 3
SMOOTHING = 0.5
MIN_SCORE = 0.5

_OTHER = regex.compile(r"\P{L}+")
_STRETCH = 1 << 16


def feature_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """(features, counts) of a text; None if it has no letter."""
    letters = _OTHER.sub(" ", (text or "").lower()).strip()
    if not letters:
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    total = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(codes), _STRETCH):  # a very long text in stretches that overlap by two
        part = codes[at:at + _STRETCH + LONGEST - 1]
        rolled = np.zeros(len(part), dtype=np.uint32)
        for width in range(1, LONGEST + 1):
            rolled = (rolled[:len(part) - width + 1] * np.uint32(0x01000193)) ^ part[width - 1:]
            new = rolled[:_STRETCH]
            hashed = (new * np.uint32(0x9E3779B1) + np.uint32(width)) * np.uint32(0x85EBCA6B)
            total += np.bincount(hashed >> np.uint32(17), minlength=FEATURES)
    features = np.flatnonzero(total)
    return features, total[features]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, matrix) learned from every row with a label. The matrix has FEATURES + 1 rows: the
    features' log probabilities, then the languages' own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, label in zip(batch.column(0), batch.column(1), strict=True):
                if found := feature_counts(value.as_py()):
                    own = sums.setdefault(label.as_py(), np.zeros(FEATURES + 1, dtype=np.int64))
                    own[found[0]] += found[1]
                    own[FEATURES] += 1
        for label, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array([label] * len(at)), pa.array(at, pa.int32()), pa.array(own[at])],
                                  names=["lang", "feature", "n"])

    summed = (labelled.select(text, lang).where(F.col(lang).isNotNull())
              .mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n"))).toPandas()
    languages = sorted(summed["lang"].unique())
    counts = np.zeros((FEATURES + 1, len(languages)))
    counts[summed["feature"], np.searchsorted(languages, summed["lang"])] = summed["n"]
    grams = counts[:FEATURES] + SMOOTHING
    return languages, np.log(np.vstack([grams / grams.sum(axis=0), counts[FEATURES:] / max(1, counts[FEATURES].sum())]))


def identify(docs: DataFrame, languages: list[str], matrix: np.ndarray, text: str = "text") -> DataFrame:
    """(row, lang_pred, score): each document as a struct, its language and the posterior probability."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast((languages, matrix))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, weights = model.value
        for values in batches:
            labels, scores = [], []
            for value in values:
                found = feature_counts(value) if names else None
                if found is None:
                    labels.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = found[1] @ weights[found[0]] + weights[FEATURES]
                best = int(np.argmax(total))
                labels.append(names[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang_pred": labels, "score": scores})

    predicted = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(payload(docs), predicted(F.col(text)).alias("found")).select("row", "found.*")


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang",
                    min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows whose text is in none of the languages learned from its labels:
    texts without letters, and texts whose best language is less likely than ``min_score``."""
    found = identify(docs, *train(docs, text, lang), text)
    return unpacked(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)), docs.columns)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that a model must not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``, learned from three quarters of them."""
    docs = read_documents(spark, data_dir)
    fold = held_out(F.col("doc_id"), 4, 2)
    model = train(docs.where(~fold))
    return identify(docs.select("doc_id", "text"), *model).select(
        "row.doc_id", held_out(F.col("row.doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
