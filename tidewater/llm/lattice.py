"""The lattice of all segmentations of a string into the pieces of an existing subword vocabulary.

Spaces stand for the vocabulary's word-start mark, so the pieces of a segmentation, joined as bytes, are
always the string itself. A character without a piece of its own is spelled with byte pieces. Lattices are built for many strings at once, in numpy.

A long word is taken up in blocks. The sums of the last positions of a block, as many as the longest piece has bytes, lead
over to the next one, so pieces may lie across the border and work space doesn't grow with the word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import sentencepiece

from tidewater.llm.shingles import PrefixSums

_WORD_START = "▁"
# Log probabilities of pieces that the vocabulary ranks last.
_ZIPF_SHIFT = 10.0

# Words over this length are taken up in blocks of as many bytes.
LONG_WORD = 4096
_BYTES_AT_ONCE = 1 << 20


class Vocabulary(NamedTuple):
    """Pieces of a SentencePiece model by id: their bytes (None for control pieces) and log probabilities."""

    pieces: list[bytes | None]
    weights: list[float]
    byte_ids: list[int]
    end: int


def default_model() -> str:
    """The model named by the environment: piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model: str) -> Vocabulary:
    """Load a model with byte pieces. Unigram models store log probabilities; models built by merges store
    the negative rank of each piece, which gives probabilities by Zipf's law."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(processor.vocab_size())
    plain = [not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))
             for i in ids]
    pieces = [processor.id_to_piece(i).replace(_WORD_START, " ").encode() if plain[i] else None for i in ids]
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    for value, piece in enumerate(byte_ids):
        pieces[piece] = bytes([value])
    scores = [processor.get_score(i) for i in ids]
    if min(scores) < -1000:
        last = len(scores)
        ranks = [min(-score, last) if plain[i] else last for i, score in enumerate(scores)]
        total = sum(1 / (rank + _ZIPF_SHIFT) for rank in ranks)
        scores = [-math.log((rank + _ZIPF_SHIFT) * total) for rank in ranks]
    return Vocabulary(pieces, scores, byte_ids, processor.eos_id())


class Lattices(NamedTuple):
    """The lattices of many chunks as flat arrays. A node is the index of the byte that it follows, in all
    chunks joined; -1 is the start of every chunk. Edges are sorted by the node where they end."""

    ends: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray  # probability of the edge among all segmentations up to its end
    last: np.ndarray  # last node of each chunk
    totals: np.ndarray  # log of the summed probability of all segmentations up to each node
    levels: list[np.ndarray]  # edges by the place of their end in the chunk


class Block(NamedTuple):
    """A stretch of a long word, behind the end of the one before: the place of its first byte in the word, its bytes,
    and the totals of those that belong to the block before."""

    start: int
    data: bytes
    known: np.ndarray


class LatticeBuilder:
    """Finds all pieces in many chunks at once by the hashes of their bytes, and runs the forward recursion
    over all chunks in step."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray) -> None:
        self.weights = np.asarray(weights, dtype=float)
        self.byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        spelled = set(vocabulary.byte_ids)
        own = [i for i, piece in enumerate(vocabulary.pieces) if piece is not None and i not in spelled]
        keys = np.array([self._hashes(PrefixSums(piece), np.array([len(piece)]), len(piece))[0]
                         for piece in map(vocabulary.pieces.__getitem__, own)], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(own, dtype=np.int32)[order]
        # Keys are grouped by their first 20 bits: most strings that are no piece meet an empty group.
        groups = np.bincount(self.keys >> np.uint64(44), minlength=1 << 20)
        self.seen, self.first, self.crowd = groups > 0, (np.cumsum(groups) - groups).astype(np.int32), int(groups.max())
        self.longest = max(len(vocabulary.pieces[i]) for i in own)

    @staticmethod
    def _hashes(sums: PrefixSums, after: np.ndarray, size: int) -> np.ndarray:
        return (sums.between(after - size, after) + np.uint64(size)) * np.uint64(0x9FB21C651E98DF25)

    def _edges(self, data: bytes, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(end, size, piece) of every edge. ``place`` counts the bytes of each chunk from 1."""
        sums, at = PrefixSums(data), np.arange(len(data), dtype=np.int32)
        found = []
        for size in range(1, self.longest + 1):
            at = at[place[at] >= size]
            if not len(at):
                break
            keys = self._hashes(sums, at + 1, size)
            group = (keys >> np.uint64(44)).astype(np.int32)
            likely = np.flatnonzero(self.seen[group])
            keys, slot, end = keys[likely], self.first[group[likely]], at[likely]
            for step in range(self.crowd):
                near = np.minimum(slot + step, len(self.keys) - 1)
                hit = self.keys[near] == keys
                found.append((end[hit], np.full(np.count_nonzero(hit), size, dtype=np.int32), self.ids[near[hit]]))
                if step + 1 < self.crowd:
                    keys, slot, end = keys[~hit], slot[~hit], end[~hit]
        ends, sizes, pieces = map(np.concatenate, zip(*found, strict=True))
        # Characters without a piece of their own are spelled byte by byte.
        first = (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80
        character = np.cumsum(first) - 1
        width = np.bincount(character)
        begin = ends - sizes + 1
        named = np.zeros(len(width), dtype=bool)
        named[character[begin[sizes == width[character[begin]]]]] = True
        spelled = np.flatnonzero(~named[character]).astype(np.int32)
        values = np.frombuffer(data, dtype=np.uint8)[spelled]
        return (np.concatenate([ends, spelled]), np.concatenate([sizes, np.ones(len(spelled), dtype=sizes.dtype)]),
                np.concatenate([pieces, self.byte_ids[values]]))

    def build(self, chunks: list[bytes], known: np.ndarray | None = None) -> Lattices:
        """``chunks`` must not be empty, nor hold an empty chunk. ``known`` are the totals of the first bytes of a single
        chunk that continues a word; the lattice then has only the edges that end behind them."""
        lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        after = np.cumsum(lengths)
        place = (np.arange(1, after[-1] + 1) - np.repeat(after - lengths, lengths)).astype(np.int32)
        ends, sizes, pieces = self._edges(b"".join(chunks), place)
        if known is not None:
            new = ends >= len(known)
            ends, sizes, pieces = ends[new], sizes[new], pieces[new]
        order = np.argsort(ends, kind="stable")
        ends, sizes, pieces = ends[order], sizes[order], pieces[order]
        starts = np.where(sizes == place[ends], -1, ends - sizes)
        weight = self.weights[pieces]
        level = place[ends]
        by_level = np.argsort(level.astype(np.uint16), kind="stable")
        levels = np.split(by_level, np.cumsum(np.bincount(level)[1:])[:-1])
        total = np.zeros(after[-1] + 1)  # the last entry is the start of every chunk
        if known is not None:
            total[:len(known)] = known
        if len(chunks) == 1:
            _sum_alone(total, ends, starts, weight)
        else:
            _sum_together(total, ends, starts, weight, levels)
        return Lattices(ends, starts, pieces, np.exp(total[starts] + weight - total[ends]), after - 1, total, levels)

    def blocks(self, word: bytes, size: int = LONG_WORD) -> Iterator[tuple[Block, float]]:
        """The blocks of a long word in order, each with the total up to its end. ``build`` takes their ``data`` and
        ``known`` in any order. ``size`` must exceed the longest piece by three bytes."""
        start, known = 0, np.empty(0)
        for _, end in pairwise([0, *(_character_start(word, at) for at in range(size, len(word), size)), len(word)]):
            block = Block(start, word[start:end], known)
            totals = self.build([block.data], known).totals[:-1]
            yield block, float(totals[-1])
            start = _character_start(word, end - min(self.longest, end))
            known = totals[start - block.start:]

    def log_totals(self, chunks: list[bytes]) -> np.ndarray:
        """Log of the summed probability of all segmentations of each chunk."""
        found = np.empty(len(chunks))
        for some in _portions(chunks):
            if len(chunks[some[0]]) > LONG_WORD:
                for _, found[some[0]] in self.blocks(chunks[some[0]]):
                    pass
            else:
                lattices = self.build([chunks[at] for at in some])
                found[some] = lattices.totals[lattices.last]
        return found

    def expected_pieces(self, chunks: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when chunk i occurs ``counts[i]`` times, over all its segmentations."""
        uses = np.zeros(len(self.weights))
        for some in _portions(chunks):
            if len(chunks[some[0]]) > LONG_WORD:
                passed = counts[some].astype(float)
                for block, _ in reversed(list(self.blocks(chunks[some[0]]))):
                    lattices = self.build([block.data], block.known)
                    nodes = np.zeros(len(block.data) + 1)
                    nodes[len(block.data) - len(passed):-1] = passed
                    uses += _passed_back(lattices, nodes, len(uses))
                    passed = nodes[:len(block.known)]
            else:
                lattices = self.build([chunks[at] for at in some])
                nodes = np.zeros(len(lattices.totals))
                nodes[lattices.last] = counts[some]
                uses += _passed_back(lattices, nodes, len(uses))
        return uses


def _sum_together(total: np.ndarray, ends: np.ndarray, starts: np.ndarray, weight: np.ndarray,
                  levels: list[np.ndarray]) -> None:
    """Fill in the totals of all chunks in step."""
    for edges in levels:
        if not len(edges):
            continue
        way, end = total[starts[edges]] + weight[edges], ends[edges]
        cut = np.flatnonzero(np.diff(end, prepend=-1))
        most = np.maximum.reduceat(way, cut)
        share = np.exp(way - np.repeat(most, np.diff(cut, append=len(end))))
        total[end[cut]] = most + np.log(np.add.reduceat(share, cut))


def _sum_alone(total: np.ndarray, ends: np.ndarray, starts: np.ndarray, weight: np.ndarray) -> None:
    """Fill in the totals of a single chunk. Its levels hold few edges, for which plain numbers are faster than arrays."""
    sums = total.tolist()
    for end, edges in groupby(zip(ends.tolist(), starts.tolist(), weight.tolist(), strict=True), itemgetter(0)):
        ways = [sums[start] + cost for _, start, cost in edges]
        most = max(ways)
        sums[end] = most + math.log(sum([math.exp(way - most) for way in ways]))
    total[:] = sums


def _character_start(data: bytes, at: int) -> int:
    """``at``, or the start of the UTF-8 character that it lies in."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _portions(chunks: list[bytes]) -> Iterator[list[int]]:
    """Indices of chunks to take up together: short ones up to a number of bytes, a long one alone."""
    some, size = [], 0
    for at, chunk in enumerate(chunks):
        if len(chunk) > LONG_WORD:
            yield [at]
            continue
        if size + len(chunk) > _BYTES_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(at)
        size += len(chunk)
    if some:
        yield some


def _passed_back(lattices: Lattices, nodes: np.ndarray, size: int) -> np.ndarray:
    """Expected uses of each of ``size`` pieces: the backward pass. ``nodes`` holds how often segmentations end at each
    node; those that pass through it are added."""
    uses = np.empty(len(lattices.ends))
    for edges in reversed(lattices.levels):
        uses[edges] = nodes[lattices.ends[edges]] * lattices.chances[edges]
        np.add.at(nodes, lattices.starts[edges], uses[edges])
    return np.bincount(lattices.pieces, uses, minlength=size)
