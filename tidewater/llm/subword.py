"""Sampled subword encoding of documents, and decoding.

A text is cut before every white-space character. Forward filtering sums the probabilities of all
segmentations of a chunk into vocabulary pieces; backward sampling then draws one of them from its end.
The random numbers depend only on the seed, the document's key, the chunk's place and the step, so a
document gets the same segmentation in every run, task and batch. A long word is filtered and sampled in blocks. Decoding joins the pieces' bytes and
gives back the text exactly.

Defined results for odd input: a null or empty text has no pieces, and null stays null after decoding; any
other character, control characters and the word-start mark included, survives; rows that repeat both key
and text get the same pieces; texts may have any length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.lattice import LONG_WORD, LatticeBuilder, Lattices, Vocabulary, default_model, read_vocabulary
from tidewater.llm.shingles import mix
from tidewater.llm.tables import payload, read_documents

# Below 1, unlikely segmentations are drawn more often.
SHARPNESS = 0.5

# White space and the word behind it.
_CHUNK = re.compile(r"\s?\S+|\s")
# Texts are taken up together until they have so many characters or distinct chunks, which take most of the memory.
_CHARACTERS_AT_ONCE = 1 << 20
_CHUNKS_AT_ONCE = 1 << 16
_STRETCH = 1 << 18

# The random numbers are a linear congruential sequence modulo 2^64.
_FACTOR, _STEP = 6364136223846793005, 1442695040888963407


def _runs(chunks: list[str]) -> Iterator[list[str]]:
    """The chunks in order, with each long word by itself."""
    for long, run in groupby(chunks, lambda chunk: len(chunk) > LONG_WORD):
        if long:
            yield from ([chunk] for chunk in run)
        else:
            yield list(run)


def _stretches(text: str) -> Iterator[tuple[int, list[str], int]]:
    """(place of the first chunk, chunks, characters) for stretches of the text, behind the space put before it. A long
    word is a stretch of its own."""
    text, start, place = f" {text}" if text else "", 0, 0
    while start < len(text):
        end = start + _STRETCH
        chunks = _CHUNK.findall(text, start, end)
        if end < len(text):  # the end of the stretch may have cut the last chunk short
            chunks = chunks[:-1] or [_CHUNK.match(text, start).group()]
        for some in _runs(chunks) if max(map(len, chunks)) > LONG_WORD else [chunks]:
            size = sum(map(len, some))
            yield place, some, size
            start, place = start + size, place + len(some)


def _bounds(lattices: Lattices) -> np.ndarray:
    """Node + cumulative probability of its edges: one ascending array for all nodes."""
    first = np.flatnonzero(np.diff(lattices.ends, prepend=-1))
    passed = np.cumsum(lattices.chances)
    passed -= np.repeat((passed - lattices.chances)[first], np.diff(first, append=len(passed)))
    passed[np.append(first[1:], len(passed)) - 1] = 1.0
    return lattices.ends + np.minimum(passed, 1.0)


class Sampler:
    """Draws segmentations for many texts at once."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float = SHARPNESS) -> None:
        self.builder = LatticeBuilder(vocabulary, sharpness * np.array(vocabulary.weights))

    def encode(self, texts: list[str | None], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text. ``keys`` seed the draws. Work space doesn't grow with the texts: they are taken up in
        portions, and long ones are split between chunks."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        portion, size, distinct = [], 0, set()
        for at, text in enumerate(texts):
            for place, chunks, characters in _stretches(text or ""):
                if len(chunks[0]) > LONG_WORD:
                    self._encode_portion(portion, keys, found)
                    portion, size, distinct = [], 0, set()
                    found[at].append(self.draw_long(chunks[0].encode(), keys[at], place))
                    continue
                portion.append((at, place, chunks))
                distinct.update(chunks)
                size += characters
                if size >= _CHARACTERS_AT_ONCE or len(distinct) >= _CHUNKS_AT_ONCE:
                    self._encode_portion(portion, keys, found)
                    portion, size, distinct = [], 0, set()
        self._encode_portion(portion, keys, found)
        return [np.concatenate(parts) if parts else np.empty(0, dtype=np.int32) for parts in found]

    def _encode_portion(self, portion: list[tuple[int, int, list[str]]], keys: list[int],
                        found: list[list[np.ndarray]]) -> None:
        if portion:
            drawn = self._draw([chunks for _, _, chunks in portion], [keys[at] for at, _, _ in portion],
                               [place for _, place, _ in portion])
            for (at, _, _), pieces in zip(portion, drawn, strict=True):
                found[at].append(pieces)

    def _draw(self, chunks: list[list[str]], keys: list[int], places: list[int]) -> list[np.ndarray]:
        """Piece ids of each list of chunks, the first of which has the given place in its text."""
        lengths = np.array([len(found) for found in chunks])
        known: dict[str, int] = defaultdict(count().__next__)  # numbers each distinct chunk
        words = np.fromiter(map(known.__getitem__, chain.from_iterable(chunks)), np.int32, lengths.sum())
        lattices = self.builder.build([word.encode() for word in known])
        bounds = _bounds(lattices)
        place = np.arange(len(words)) + np.repeat(np.array(places) - np.cumsum(lengths) + lengths, lengths)
        seed = mix(np.repeat(np.array(keys, dtype=np.int64).view(np.uint64), lengths) + place.astype(np.uint64))
        # Equal chunks side by side, so that look-ups stay close together in memory.
        active, drawn = np.argsort(words, kind="stable"), []
        node = lattices.last[words[active]]
        steps = np.zeros(len(words), dtype=np.int64)
        seed = seed[active]
        while len(active):
            seed = seed * np.uint64(_FACTOR) + np.uint64(_STEP)
            chance = (seed >> np.uint64(11)) * 2.0 ** -53
            edge = np.searchsorted(bounds, node + chance, side="right")
            drawn.append((active, lattices.pieces[edge]))
            steps[active] += 1
            node = lattices.starts[edge]
            on = node >= 0
            active, node, seed = active[on], node[on], seed[on]
        ends = np.cumsum(steps)
        out = np.empty(ends[-1], dtype=np.int32)
        for step, (at, pieces) in enumerate(drawn, 1):
            out[ends[at] - step] = pieces
        return np.split(out, np.concatenate(([0], ends))[np.cumsum(lengths)][:-1])

    def draw_long(self, word: bytes, key: int, place: int, block_size: int = LONG_WORD) -> np.ndarray:
        """Piece ids of one long word: filtered block by block, then sampled from the last block back to the first."""
        seed = int(mix(np.array([(key + place) % 2 ** 64], dtype=np.uint64))[0])
        node, drawn = len(word) - 1, []
        for block, _ in reversed(list(self.builder.blocks(word, block_size))):
            lattices = self.builder.build([block.data], block.known)
            bounds = _bounds(lattices)
            while node >= block.start + len(block.known):
                seed = (seed * _FACTOR + _STEP) % 2 ** 64
                edge = np.searchsorted(bounds, node - block.start + (seed >> 11) * 2.0 ** -53, side="right")
                drawn.append(lattices.pieces[edge])
                node = block.start + int(lattices.starts[edge])
        return np.array(drawn[::-1], dtype=np.int32)


def decode_pieces(ids: np.ndarray, pieces: list[bytes | None]) -> str:
    """The text that was encoded: the pieces' bytes without the space put before the first word."""
    return b"".join([pieces[i] for i in ids]).decode()[1:]


def encode(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 0,
           sharpness: float = SHARPNESS, model: str | None = None) -> DataFrame:
    """(row, pieces, lossless): each document as a struct, the piece ids of one sampled segmentation, and
    whether decoding them gave back the text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model or default_model()))

    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler, table = Sampler(shared.value, sharpness), shared.value.pieces
        for keys, texts in batches:
            start, waiting = 0, 0
            for at, size in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), 1):
                waiting += size
                if waiting < _CHARACTERS_AT_ONCE and at < len(texts):
                    continue
                some = texts[start:at].to_pylist()
                out = sampler.encode(some, keys[start:at].to_pylist())
                same = [decode_pieces(ids, table) == (value or "") for ids, value in zip(out, some, strict=True)]
                offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in out]))).astype(np.int32)
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, np.concatenate(out)), pa.array(same)],
                                                 names=["pieces", "lossless"])
                start, waiting = at, 0

    sampled = F.arrow_udf(sample, "pieces array<int>, lossless boolean")
    return (docs.select(payload(docs), sampled(F.xxhash64(F.lit(seed), doc_id), text).alias("found"))
            .select("row", "found.*"))


def decode(encoded: DataFrame, pieces: str = "pieces", model: str | None = None) -> Column:
    """Column of the texts that ``pieces`` stand for in the vocabulary of ``model``; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model or default_model()).pieces)

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if ids.as_py() is None else decode_pieces(ids.values.to_numpy(), shared.value)
                            for ids in batch], pa.string())

    return F.arrow_udf(join, "string")(F.col(pieces))


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every row of ``documents``, and whether decoding them gives back the text."""
    return encode(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")
