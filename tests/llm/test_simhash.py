"""SimHash fingerprints and groups against a comparison of all pairs."""

import re

import numpy as np
import xxhash

from tidewater.llm import simhash

SCHEMA = "doc_id long, text string, id string, print string, component_id int, row string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_in_portions(monkeypatch):
    texts = ["", " \t\n", "One", "one  TWO", "É one\x0btwo three", "a b c d e f g " * 9, " x" * 20, "y " * 3]
    for portion in (1, 2, 3, 7, 1 << 16):
        monkeypatch.setattr(simhash, "_WORDS_AT_ONCE", portion)
        for text in texts:
            assert simhash.fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text), (portion, text)


def test_all_near_fingerprints_share_an_anchor(spark):
    draw = np.random.Generator(np.random.PCG64(3))
    base = draw.integers(-1 << 63, 1 << 63, 40, dtype=np.int64)
    flips = [np.bitwise_xor.reduce(np.left_shift(1, draw.choice(64, size, replace=False))) for size in (1, 2, 2, 3, 4)]
    prints = np.unique(np.concatenate([[0, 1, -1, 1 << 62], base, *(base ^ flip for flip in flips)]))
    found = simhash.links(spark.createDataFrame([(int(p),) for p in prints], "print long")).collect()
    want = {(int(a), int(b)) for at, a in enumerate(prints) for b in prints[at + 1:] if (int(a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {tuple(row) for row in found} == want and len(found) == len(want) > 80
    assert max(map(len, simhash.anchors(prints))) == 32


def test_groups_with_odd_rows(spark):
    words = [f"word{n * n % 97}" for n in range(400)]
    near = " ".join(words)
    texts = [near, near.upper(), near + " end", "alone here now", None, "", " \n", "x" * 100_000, "alone here now"]
    rows = [(9 - at, text, "i", "p", 1, None) for at, text in enumerate(texts)] + [(None, "no identifier", "", "", 0, "r")]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {row.row.doc_id: row for row in simhash.group_similar(docs).collect()}
    assert len(groups) == len(rows)
    prints = {key: plain_fingerprint(text) for key, text, *_ in rows}
    assert {key: row.print % (1 << 64) for key, row in groups.items()} == prints
    reach = {key: {key} for key in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    reach[a] |= reach[b]
    want = {key: min((k for k in keys if k is not None), default=None) for key, keys in reach.items()}
    assert {key: row.component_id for key, row in groups.items()} == want
    assert simhash.group_similar(docs.limit(0)).count() == 0
