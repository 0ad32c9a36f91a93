"""The corpus pipeline on odd rows: what each stage keeps, and texts that survive encoding."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus import WORDS
from tidewater.llm import subword
from tidewater.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _after_each_stage(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), f"test-{name}")
        yield name, docs


def test_stages_drop_only_what_they_should(spark):
    # Invented texts: 0-39 differ; 40 repeats 0; 41 is 1 with another word; the rest hold no letters.
    texts = [" ".join(random.Random(n).choices(WORDS, k=150 + n)) for n in range(40)]
    changed = texts[1].split()
    changed[70] = "other"
    texts += [texts[0], " ".join(changed), None, "", " \t\n", "12 ½ 34"]
    rows = [(n, text, "en" if n % 3 else None, "ab"[n % 2] if n % 7 else None, 1) for n, text in enumerate(texts)]
    found = dict(_after_each_stage(spark, spark.createDataFrame(rows, SCHEMA)))
    ids = {name: sorted(r.doc_id for r in docs.select("doc_id").collect()) for name, docs in found.items()}
    assert ids["language"] == list(range(42))
    assert ids["exact_dedup"] == list(range(1, 42))
    assert ids["near_dedup"] == list(range(1, 41))
    assert set(ids["mixture"]) <= set(ids["near_dedup"]) and ids["encode"] == ids["mixture"] != []
    assert all(docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
               for name, docs in found.items() if name != "encode")
    last = found["encode"]
    assert {(r.doc_id, r.text) for r in last.select("doc_id", subword.decode(last).alias("text")).collect()} == {
        (n, texts[n]) for n in ids["encode"]}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_nothing_to_keep(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "source", "n_pieces", "pieces"] and result.count() == 0
