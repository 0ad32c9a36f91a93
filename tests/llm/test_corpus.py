"""The corpus operators on small invented tables with odd rows, against plain Python versions."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import (exact_dedup, fingerprint, language, likelihood, mixture, near_dedup, personal_data, shards,
                           subword, url_filter)
from tidewater.llm.graph import components

WORDS = "river stone cloud paper light green winter signal market garden copper window harbor violet thunder".split()
# Column names that an operator might use itself.
SCHEMA = "doc_id long, text string, lang string, source string, row string, copies int, kept boolean, id string"


def prose(seed: int, size: int) -> str:
    return " ".join(WORDS[(seed * 7 + n * n + n * seed) % len(WORDS)] + str((seed * n) % 11) for n in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, repeated and empty rows, nulls, and a very long text."""
    base = prose(3, 200)
    texts = [base, base, base.replace(base.split()[100], "changed", 1), prose(4, 90), prose(5, 3), "", None, " \t\n",
             "▁ \x00 日本   é\r\n\n", prose(6, 40_000), "x" * 100_000, "12 34"]
    rows = [(n, text, "en" if n % 2 else None, "ab"[n % 2] if n % 5 else None, "r", 1, True, "i")
            for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no identifier here at all", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    rows = exact_dedup.mark_duplicates(docs, runs=8, fan_in=2).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r for r in rows}
    assert found[0].keep_id == found[1].keep_id == 1 and found[0].group_size == 2 and not found[0].kept
    assert found[5].keep_id == found[6].keep_id == 6 and found[7].kept
    assert sum(r.kept for r in rows if r.doc_id == 3) == 1
    assert found[6].text_sha256 == hashlib.sha256(b"").hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert exact_dedup.drop_duplicates(empty).count() == exact_dedup.mark_duplicates(empty).count() == 0


def test_shards_are_even_and_whole(docs, empty):
    rows = shards.into_shards(docs, 4, bucket_bytes=100_000).select("row.doc_id", "row.text", "shard", "slot").collect()
    by_shard = [sorted(r.slot for r in rows if r.shard == n) for n in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert shards.into_shards(empty, 4).count() == 0


def test_targets_share_the_excess(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)], "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(totals).collect()}
    total, sizes, weights = 1.5 * 2510, {"a": 10, "b": 1000, "c": 1000, None: 500}, {"a": 5, "b": 2, "c": 1, None: 5}
    want: dict = {}
    while over := [s for s in sizes if s not in want and (total - sum(want.values())) * weights[s]
                   / sum(w for k, w in weights.items() if k not in want) > 2 * sizes[s]]:
        want |= {s: 2.0 * sizes[s] for s in over}
    left, share = total - sum(want.values()), sum(w for k, w in weights.items() if k not in want)
    want |= {s: left * weights[s] / share for s in sizes if s not in want}
    assert got == pytest.approx(want)


def test_mix_is_near_its_targets(spark, docs, empty):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    mixed = mixture.mix_sources(many, weights=(1.0, 1.0), total_share=1.0, block_rows=500)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixture.word_count(F.col("text"))).alias("n")).collect()}
    total = many.agg(F.sum(mixture.word_count(F.col("text")))).first()[0]
    assert words["big"] == pytest.approx(total / 2, rel=0.02) and words["small"] == pytest.approx(total / 2, rel=0.02)
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert sorted(mixed.collect()) == sorted(mixture.mix_sources(many, weights=(1.0, 1.0), total_share=1.0, block_rows=500).collect())
    assert mixture.mix_sources(docs).columns == docs.columns and mixture.mix_sources(empty).count() == 0


def test_language(spark, data_root, docs, empty):
    sample = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01")).join(sample, "doc_id")
    right, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and n > 200
    kept = {r.doc_id for r in language.keep_identified(docs).collect()}
    assert {5, 6, 7, 11}.isdisjoint(kept) and {0, 1, 2, 3, 9} <= kept
    assert language.keep_identified(empty).count() == 0


def test_personal_data(spark, empty):
    # Invented numbers and addresses.
    texts = ["mail a.b@c.example.org, b@x.org_y@z.org; 1.2.3.4.5 and 300.1.1.1", "card 4539 1488 0343 6467 or 4539148803436468",
             "+1 (269) 555-3296", "+" * 50 + "1" * 5000, None, "", "é+49 30 1234567 x@y", "no data"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + n % 2), 10)) for n, c in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15)}
    for row in personal_data.find_personal_data(docs).collect():
        want = {(kind, m.start(), m.end()) for kind, (pattern, good) in rules.items()
                for m in re.finditer(pattern, texts[row.id] or "") if good(m.group())}
        assert {(s.kind, s.start, s.end) for s in row.spans if s.standard} == want
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[2] == "[phone]" and clean[7] == "no data" and clean[4] is None and len(clean) == len(texts)
    assert personal_data.find_personal_data(empty).count() == 0


def test_context_decides_on_local_phone_numbers(spark):
    # Invented numbers.
    texts = [text for n in range(300) for text in (f"please call +1 (269) 555-{1000 + n} today", f"the order {48213377 + n} is ready")]
    texts += ["please call 269 555 3296 today", "the order 123 456 7890 is ready"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[600] == "please call [phone] today" and clean[601] == texts[601]
    assert all(clean[n] == ("please call [phone] today" if n % 2 == 0 else texts[n]) for n in range(600))


def test_the_end_of_a_sentence_is_no_address(spark):
    # Invented addresses in plain prose.
    texts = [f"{prose(n, 30)} the river is green. Stones lie in it, says ann{n}@mail.example.org today" for n in range(1000)]
    texts += ["We will look (at) home. Bring the map.", "write to ann (at) mail (dot) example (dot) org today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[1000] == texts[1000] and clean[1001] == "write to [email] today"
    assert all(clean[n] == texts[n].replace(f"ann{n}@mail.example.org", "[email]") for n in range(1000))


def test_every_span_and_sentence_end_is_learned_from(spark):
    # Invented addresses.
    text = " and ".join(f"ann{n}@mail.example.org" for n in range(25_000))
    docs = spark.createDataFrame([(1, text), (2, "It is so. We go on. They do not. You do."), (3, None)], "doc_id long, text string")
    _, spans, ends = personal_data.proposed(docs, "text", "doc_id")
    counts = {r.label: r.n for r in personal_data.examples(spans, ends).groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    assert counts == {1.0: 25_000, 0.0: 3}


@pytest.mark.parametrize("text", ["½ ² ①", "Ⅷ", "12 _ 3", "", None])
def test_signs_that_are_no_letters_have_no_language(text):
    assert language.feature_counts(text) is None


def test_near_duplicates(docs, empty):
    groups = near_dedup.near_groups(docs).collect()
    assert len(groups) == docs.count()
    found = {r.id: r.component for r in groups}
    assert found[0] == found[1] == found[2] == 0
    assert all(found[n] == n for n in (3, 4, 5, 6, 7, 8, 9, 10, 11)) and found[None] is None
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {1, 2}.isdisjoint(r.doc_id for r in kept.collect())
    assert near_dedup.near_groups(empty).count() == 0


@pytest.mark.parametrize("block_docs", [2048, 100])
def test_near_duplicates_in_a_crowd(spark, monkeypatch, block_docs):
    """Invented texts on one template, most of them just too unlike; a few share enough of their changes."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)
    draw = random.Random(5)
    texts = []
    for n in range(400):
        words = [f"w{i}" for i in range(400)]
        pair = n // 2 if n < 300 else n
        for at in random.Random(pair).sample(range(5, 200, 5), 3):
            words[at] = f"shared{pair}-{at}"
        for at in draw.sample(range(200, 395, 5), 5):
            words[at] = f"own{n}-{at}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(396)} for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if want[a] != want[b] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    assert 150 < len(set(want)) <= 250
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.component for r in near_dedup.near_groups(docs).collect()} == dict(enumerate(want))


def test_components_match_union_find(spark):
    edges = [(n * 37 % 501, n * 91 % 499) for n in range(300)] + [(600 + n, 601 + n) for n in range(60)] + [(None, 1)]
    parent: dict = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges[:-1]:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {node: root(node) for node in parent}


def test_fingerprints(spark, docs, empty):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    order = sorted(((r.doc_id, r.text or "") for r in rows.collect()), reverse=True)
    got = {r.id: r for r in fingerprint.compared_with_next(rows, rows_per_range=3).collect()}
    assert len(got) == len(order)
    for at, (doc, text) in enumerate(order):
        half = len(text) // 2
        edited = text[:len(text) - half] + order[(at + 1) % len(order)][1][:half]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc].n_chars == len(text)
    assert got[0].fingerprint == got[1].fingerprint and got[1].near_next == 1.0
    pairs = fingerprint.similar_pairs(rows.where("doc_id = 0"), rows).collect()
    assert {(r.a, r.b) for r in pairs} == {(0, 1), (0, 2)}
    assert fingerprint.compared_with_next(empty).count() == 0


def test_subword_round_trip(docs, empty):
    encoded = subword.encode(docs)
    rows = encoded.select("row.doc_id", "row.text", "pieces", "lossless", subword.decode(encoded).alias("back")).collect()
    assert len(rows) == docs.count() and all(r.lossless and r.back == (r.text or "") for r in rows)
    again = {r.doc_id: r.pieces for r in subword.encode(docs.repartition(3)).select("row.doc_id", "pieces").collect()}
    assert all(again[r.doc_id] == r.pieces for r in rows)
    assert subword.encode(empty).count() == 0


def test_likelihood(docs, empty):
    rows = likelihood.score_documents(docs, F.col("doc_id") != 4, frequent_words=5).collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    found = {r.id: r for r in rows}
    assert found[5].n_tokens == found[6].n_tokens == 1 and found[0].n_tokens == 201
    whole = {r.id: r for r in likelihood.score_documents(docs, F.col("doc_id") != 4).collect()}
    assert all(whole[i].score == pytest.approx(found[i].score) and whole[i].n_known == found[i].n_known for i in found)
    assert likelihood.score_documents(empty, F.lit(True)).count() == 0


def test_blocks_follow_redirects(spark):
    page = '<link rel="canonical" href="%s">'
    rows = [(1, "https://bad.example/x", None), (2, "http://www.other.example/a?utm_source=q", page % "http://bad.example/x"),
            (3, "http://third.example/", '<meta http-equiv="refresh" content="0; url=http://other.example/a">'),
            (4, "http://good.example/b", page % "http://bad.example/x"), (5, None, None), (6, "nothing", ""),
            (7, "http://free.example/c", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [url_filter.Rule("block", "bad.example", "/")]
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, rules).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    rules.append(url_filter.Rule("allow", "good.example", "/"))
    assert {r.page_id: r.verdict for r in url_filter.judge(pages, rules).collect()} == {
        1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}


def test_blocks_follow_relative_and_escaped_links(spark):
    link, refresh = '<link rel="canonical" href="%s">', '<meta http-equiv="refresh" content="0; url=%s">'
    rows = [(1, "http://a.example/bad/x?id=3&n=4", None), (2, "http://a.example/ok/1", link % "../bad/x?id=3&amp;n=4"),
            (3, "http://a.example/ok/2", refresh % "1"), (4, "http://a.example/ok/3?p=1", link % "?p=2"),
            (5, "http://a.example/ok/3?p=2", link % "/ok/2"), (6, "http://b.example/", '<base href="//a.example/ok/">' + link % "2"),
            (7, "http://a.example/ok/4", link % "http://[bad"), (8, "http://a.example/ok/5", link % "page2.html")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, [url_filter.Rule("block", "a.example", "/bad/")]).collect()}
    assert verdicts == {n: "block" if n < 7 else "allow" for n in range(1, 9)}
