"""Words longer than a block, against a plain recursion over the whole word."""

import math
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.lattice import LONG_WORD, LatticeBuilder, default_model, read_vocabulary
from tidewater.llm.subword import Sampler, decode_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_model())


def plain_total(vocabulary, word: str) -> float:
    """Log of the summed probability of all segmentations, position by position."""
    spelled = set(vocabulary.byte_ids)
    weights = {piece: vocabulary.weights[i] for i, piece in enumerate(vocabulary.pieces) if piece and i not in spelled}
    longest = max(len(piece.decode()) for piece in weights)
    sums = [0.0]
    for end in range(1, len(word) + 1):
        ways = [sums[start] + weights[word[start:end].encode()] for start in range(max(0, end - longest), end)
                if word[start:end].encode() in weights]
        if word[end - 1].encode() not in weights:
            ways.append(sums[-1] + sum(vocabulary.weights[vocabulary.byte_ids[value]] for value in word[end - 1].encode()))
        most = max(ways)
        sums.append(most + math.log(sum(math.exp(way - most) for way in ways)))
    return sums[-1]


def invented_word(size: int) -> str:
    """Made-up text without spaces: parts of words, accents, Chinese, symbols that need byte pieces."""
    parts = ["national", "ization", "über", "数据", "的", "\U0001F9EE", "0042", "aaaa", "x", "ſ", "www."]
    drawn = np.random.default_rng(size).integers(0, len(parts), size)
    return "".join(parts[i] for i in drawn)[:size]


@pytest.mark.parametrize("size", [1, 63, 64, 200, LONG_WORD + 700])
def test_totals_equal_a_plain_recursion(vocabulary, size):
    word = " " + invented_word(size)
    builder = LatticeBuilder(vocabulary, vocabulary.weights)
    assert builder.log_totals([b" a", word.encode(), b" b"])[1] == pytest.approx(plain_total(vocabulary, word), rel=1e-9)
    *_, (_, total) = builder.blocks(word.encode(), 64)
    assert total == pytest.approx(plain_total(vocabulary, word), rel=1e-9)


def test_expected_pieces_of_a_long_word_spell_it(vocabulary):
    word = (" " + invented_word(2 * LONG_WORD)).encode()
    uses = LatticeBuilder(vocabulary, vocabulary.weights).expected_pieces([b" a", word], np.array([5, 3]))
    sizes = np.array([len(piece or b"") for piece in vocabulary.pieces])
    assert uses @ sizes == pytest.approx(5 * 2 + 3 * len(word))


def test_draws_do_not_depend_on_blocks(vocabulary):
    sampler, word = Sampler(vocabulary), " " + invented_word(3000)
    whole = sampler.encode([word[1:]], [7])[0]
    for size in (64, 1000, LONG_WORD):
        assert np.array_equal(sampler.draw_long(word.encode(), 7, 0, size), whole)
    assert decode_pieces(whole, vocabulary.pieces) == word[1:]


def test_pieces_lie_across_position_64(vocabulary):
    word = "n" * 60 + "national"
    sampler = Sampler(vocabulary, 1.0)
    drawn = Counter(vocabulary.pieces[i] for key in range(50) for i in sampler.encode([word], [key])[0])
    assert drawn[b"national"] or drawn[b"ational"]


def test_long_words_between_short_ones(vocabulary):
    text = f"one {invented_word(2 * LONG_WORD)} two\n{'ab' * LONG_WORD} {'y' * (LONG_WORD + 1)}  three" * 9
    pieces = Sampler(vocabulary).encode([text, None, "", text], [1, 2, 3, 1])
    assert [decode_pieces(ids, vocabulary.pieces) for ids in pieces[::3]] == [text, text]
    assert np.array_equal(pieces[0], pieces[3]) and not len(pieces[1]) and not len(pieces[2])
