"""Learned genres and the comparison of topic counts, on books made up for the tests."""

import math
import random

import numpy as np
import pytest
from quire.operators.topics import compare_topic_counts

SCHEMA = "file string, book_no bigint, book string"
LEXICON = [("Sea", ["ship"]), ("War", ["sword"]), ("Art", ["paint"])]
OWN_WORDS = {g: [f"{g.lower()}{c}" for c in "abcdefghijklmnop"] for g, _ in LEXICON}


def made_up_book(rng, genre, keyword=""):
    return " ".join([keyword, *rng.choices(OWN_WORDS[genre], k=rng.randint(20, 200))]) + "."


@pytest.fixture(scope="module")
def shelves(spark):
    rng = random.Random(3)
    rows = [(genre, i, made_up_book(rng, genre, keywords[0]))
            for genre, keywords in LEXICON for i in range(12)]
    unknown = [(f"unlabelled {genre}", i, made_up_book(rng, genre))
               for genre, _ in LEXICON for i in range(3)]
    unknown += [("copy", 0, unknown[0][2]), ("odd", 0, "..."), ("odd", 1, "never seen words")]
    return spark.createDataFrame(rows + unknown, SCHEMA)


def test_topic_counts_share_one_split(shelves):
    rows = compare_topic_counts(shelves, (2, 4), max_iter=5).collect()
    assert [r["topics"] for r in rows] == [2, 4]
    assert len({(r["train_books"], r["test_books"], r["test_tokens"]) for r in rows}) == 1
    assert rows[0]["train_books"] + rows[0]["test_books"] == shelves.count()
    assert all(0 < r["log_perplexity"] < math.log(60) for r in rows)


def test_topic_counts_without_shared_words(spark):
    books = spark.createDataFrame([("a", 0, "one"), ("a", 1, "two")], SCHEMA)
    for some in (books, books.limit(0)):
        rows = compare_topic_counts(some, (2, 4)).collect()
        assert [r["topics"] for r in rows] == [2, 4]
        assert {(r["train_books"] + r["test_books"], r["test_tokens"], r["log_perplexity"])
                for r in rows} == {(some.count(), 0, None)}
