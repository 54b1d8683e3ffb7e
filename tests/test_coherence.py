"""Topic coherence against a direct count over all windows. All texts are made up."""

import itertools
import math
import random

import pytest

from quire.operators.coherence import topic_coherence

TOP = {0: ["sea", "ship", "sail"], 1: ["sea", ""], 2: ["bread"], 4: ["oven", "never"]}


def direct(texts, top):
    windows = [set(t[i:i + 10]) for t in texts if t for i in range(max(len(t) - 9, 1))]
    scores = []
    for a, b in itertools.combinations(top, 2):
        pa, pb, both = (sum(s <= w for w in windows) / max(len(windows), 1)
                        for s in ({a}, {b}, {a, b}))
        scores.append(-1 if not both else 1 if both == 1
                      else math.log(both / (pa * pb)) / -math.log(both))
    return sum(scores) / len(scores) if scores else None


def coherence(spark, texts):
    tokens = spark.createDataFrame([(i, t) for i, t in enumerate(texts)],
                                   "book_no long, tokens array<string>").repartition(3)
    terms = spark.createDataFrame([(t, r + 1, w) for t, top in TOP.items() for r, w in enumerate(top)],
                                  "topic_id int, rank int, term string")
    return {r["topic_id"]: r for r in topic_coherence(tokens, terms, 5).collect()}


def test_coherence_matches_a_count_over_all_windows(spark):
    draw = random.Random(3)
    words = ["sea", "ship", "sail", "", "bread", "oven", *"abcdefghijklmnop"]
    texts = [[draw.choice(words) for _ in range(n)] for n in (0, 1, 5, 9, 10, 11, 12, 40, 300, 300)]
    texts += [None, texts[-1], ["sea", "ship"] * 4]
    rows = coherence(spark, texts)
    assert set(rows) == {0, 1, 2, 3, 4}
    for topic, row in rows.items():
        assert row["terms"] == TOP.get(topic, [])
        assert row["coherence"] == pytest.approx(direct(texts, TOP.get(topic, [])))


def test_coherence_at_its_bounds(spark):
    rows = coherence(spark, [["sea", "ship", "sail"], ["sail", "ship", "sea"] * 9])
    assert [rows[t]["coherence"] for t in (0, 1, 2, 3, 4)] == [1, -1, None, None, -1]


def test_coherence_without_texts(spark):
    rows = coherence(spark, [None, []])
    assert [rows[t]["coherence"] for t in range(5)] == [-1, -1, None, None, -1]
