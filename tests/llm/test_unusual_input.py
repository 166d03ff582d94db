"""Corpus operators where ids repeat, languages are many, samples are tiny, and the whole pipeline on odd rows. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lodestar.llm import extraction, language, packing, samples, simhash

ARTICLE = "<p>" + "An article with some words, and more. " * 8 + "</p>"
COMMENT = "<div class='comment'><p>" + "I think, as a reader, that this is so. " * 9 + "</p></div>"


def test_texts_that_share_an_id_are_kept_apart(spark):
    docs = spark.createDataFrame([(1, "one text of a few words"), (1, "another thing entirely, not like it"), (2, "a third that nobody has"),
                                  (2, "a third that nobody has"), (None, "without an id"), (None, "without an id")], "doc_id long, text string")
    assert sorted(map(str, simhash.first_of_each_group(docs).collect())) == sorted(map(str, docs.distinct().collect()))


def test_samples_are_never_rounded_to_nothing(spark):
    ids = spark.range(3_000_000).withColumnRenamed("id", "doc_id")
    for share in (1e-2, 3e-6):
        assert 0 < ids.where(samples.sampled(share)).count() < 3_000_000 * share * 5 + 10
    assert ids.where(samples.sampled(1.0)).count() == 3_000_000


def test_more_languages_than_one_table_holds(spark):
    rng = random.Random(3)
    alphabets = ["".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 6)) for _ in range(70)]
    rows = [(i * 70 + k, " ".join("".join(rng.choices(a, k=5)) for _ in range(60)), f"l{k:02}") for i in range(8) for k, a in enumerate(alphabets)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs), ["lang"])
    assert found.where(F.col("lang") == F.col("lang_pred")).count() > 0.95 * len(rows)


def test_added_tokens_stand_for_themselves():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary")
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["x<|endoftext|>", "<|endoftext|>", "a b <|endoftext|> c  d<|endoftext|>", "<|endoftext| > e", "plain words here"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in packing.Encoder(folder).encode(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("html,text", [
    ("<div class=post><p>lead</p><p>Short one.</p><div>" + ARTICLE + "</div><p>End.</p><blockquote>Quoted.</blockquote></div>",
     "lead\nShort one.\n{}\nEnd.\nQuoted."),
    ("<article>" + ARTICLE + "<div class='comments'>" + COMMENT * 8 + "</div></article>", "{}"),
    ("<div class='sidebar'>" + COMMENT * 9 + "</div><article>" + ARTICLE + "</article>", "{}"),
    ("<main><article>" + ARTICLE + "</article><article><h2>Teaser</h2><p>Read more</p></article></main>", "{}"),
    ("<div class='widget'>" + ARTICLE + "<div class='comments'>" + COMMENT + "</div></div>", "{}"),
])
def test_main_text_keeps_short_blocks_and_drops_long_asides(html, text):
    assert extraction.main_text(f"<body>{html}</body>") == text.format(ARTICLE[3:-4].strip())


def test_pipeline_on_odd_rows_and_on_none(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no vocabulary")
    rng = random.Random(9)
    prose = [" ".join("".join(rng.choices(["the", "ing", "er", "on", "st"], k=3)) for _ in range(60)) for _ in range(30)]
    exam = "what is the name of the long river that runs through seven old towns and ends in a cold northern sea"
    texts = [*prose, prose[0], prose[1] + " more", None, "", "123 456", exam, "you blockhead nitwit " * 20, "long text here " * 9000]
    docs = [(i, t, "en", None, 1) for i, t in enumerate(texts)]
    labels = [(i, 1, int("nitwit" in (t or ""))) for i, t in enumerate(texts)]
    for name, rows in (("all", (docs + docs[:3], labels, [(1, exam), (2, None)])), ("none", ([], [], []))):
        for table, data, schema in zip(("documents", "labels", "benchmark"), rows, (
                "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int", "item_id long, text string")):
            spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/all")
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert set(range(2, 30)) <= kept
    assert not kept & {32, 33, 34, 35} and len(kept & {0, 30}) == 1
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
