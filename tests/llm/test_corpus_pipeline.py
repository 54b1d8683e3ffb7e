"""Stages of the corpus pipeline, on documents made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm.queries import LONG_FORM_CHARS

WORDS = "river stone lamp green quiet morning paper window slow bridge garden yellow".split()


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")


def made_up_text(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_small_sources_reach_their_weight(spark):
    # A fifth of the words is long-form, whose target is half.
    docs = documents(spark, [made_up_text(i, 2000 if i < 10 else 200) for i in range(410)])
    mixed = corpus_pipeline.match_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    words = F.size(F.split("text", " "))
    long, total = mixed.select(F.sum(F.when(F.length("text") >= LONG_FORM_CHARS, words)),
                               F.sum(words)).first()
    assert abs(long / total - 0.5) < 0.02
    assert abs(total / 100_000 - 1) < 0.05


def test_only_texts_in_a_known_language_stay(spark):
    # Letters without sense, made up for the test.
    gibberish = ["xqzv kjwq zzxv qpwk vbnx", "aGVsbG8gd29ybGQgdGhpcyBpcyBiYXNl"]
    texts = [made_up_text(i, 30) for i in range(200)] + ["A.", "", "12 !?", None, *gibberish]
    kept = corpus_pipeline.keep_identified(spark, documents(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(201))
    unlabelled = corpus_pipeline.keep_identified(spark, documents(spark, texts, None), "")
    assert sorted(r["doc_id"] for r in unlabelled.collect()) == [*range(201), 204, 205]
