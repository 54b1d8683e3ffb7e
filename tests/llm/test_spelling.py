"""Spelling variants against a direct comparison of all words, made up for the tests."""

import random

import numpy as np
import pytest

from quire.llm import spelling
from quire.llm.spelling import PositionIndex, spelling_variants


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_position_index_finds_single_errors():
    words = ["garden", "gardens", "garten", "gardener", "arden", "sgarden", "gaarden", "harden", "nedrag", "gardem"]
    words = [w for w in words if len(w) in (6, 7)]
    codes = np.array(words, "<U7").view(np.uint32).reshape(-1, 7)
    index = PositionIndex(codes, 6)
    query = np.array(["garden", "gardeé"], "<U6").view(np.uint32).reshape(-1, 6)
    found = {(i, words[j]) for shared in (True, False) for i, j in zip(*index.near(query, 3, shared))}
    assert found == {(i, w) for i, q in enumerate(["garden", "gardeé"]) for w in words
                     if one_letter_apart(q, w)}


@pytest.mark.parametrize("sizes", [(16384, 8192), (50, 20)])
def test_variants_match_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(spelling, "PART_WORDS", sizes[0])
    monkeypatch.setattr(spelling, "INDEX_WORDS", sizes[1])
    draw = random.Random(6)
    bases = ["".join(draw.choices("abcé", k=draw.randint(6, 9))) for _ in range(40)] + ["aaaaaa", "z" * 3000]
    count = {}
    for base in bases:
        word, n = base, draw.choice([2000, 700, 30])
        for _ in range(draw.randint(1, 7)):
            count[word] = count.get(word, 0) + n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "c", "ab"]) + word[at + 1:]
            n = max(n // draw.choice([1, 5, 6]), 3)
    texts = [f"{w.upper() if w.isascii() else w} 12 short" for w, n in count.items() for _ in range(n)]
    texts += [None, "", "-- ×÷ 一二", "Gardena1gardena,GARDENA_gardena-Gardena"]
    draw.shuffle(texts)
    count["gardena"] = 5
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    want = {}
    for w, n in count.items():
        near = sorted((-m, v) for v, m in count.items() if one_letter_apart(w, v))
        good = bool(near) and -near[0][0] >= 5 * n
        want[w] = (near[0][1] if good else None, n, len(near), -near[0][0] if good else None)
    rows = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, size int")
    got = {r["word"]: r for r in spelling_variants(rows).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row["root"] == word
    assert sum(v[0] is not None for v in want.values()) > 30
    assert spelling_variants(rows.limit(0)).count() == 0
