"""Relations between books against direct calculations. All books are made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quire.operators.periods import daily_summaries, period_figures
from quire.operators.trends import trend_breaks
from quire.plans import statistics
from quire.plans.ingest import load_books

SCHEMA = "file string, book_no bigint, book string"
ODD = ["", "...", " \t", "one", "one", "a a a a a a a", "x. y! z?"]


def library(seed, books=60, words=120, vocabulary=25):
    """Random books that share passages, as ``(file, book_no, book)``."""
    draw = random.Random(seed)
    letters = [f"w{i}" for i in range(vocabulary)]
    quotes = [" ".join(draw.choices(letters, k=n)) for n in (3, 9, 20, 21, 45)]
    rows = []
    for i in range(books):
        parts = []
        while len(parts) < words:
            parts += draw.choices([*letters, *draw.choices(quotes, k=2), ". ", "!"], k=3)
        rows.append((f"f{i % 7}", i // 7, " ".join(parts)))
    rows += [("z", i, t) for i, t in enumerate(ODD)] + [("a", 5, rows[3][2]), ("zz", 0, rows[4][2])]
    return rows


def distinct(rows):
    """Texts by their smallest key."""
    first = {}
    for file, no, book in sorted(rows):
        first.setdefault(book, (file, no))
    return {key: book for book, key in first.items()}


def w2(book):
    return [w for w in (re.sub("[.!?]", "", x) for x in book.split()) if w]


def direct_similarities(texts):
    counts = {k: Counter(w2(t)) for k, t in texts.items()}
    held = Counter(w for c in counts.values() for w in c)
    place = {w: i for i, w in enumerate(held)}
    rows = np.zeros((len(counts), len(held)))
    for i, c in enumerate(counts.values()):
        for w, n in c.items():
            rows[i, place[w]] = n * math.log(len(counts) / held[w])
    length = np.sqrt((rows ** 2).sum(axis=1))
    return rows @ rows.T / np.maximum(np.outer(length, length), 1e-300)


def check_similar(got, texts):
    cosine = direct_similarities(texts)
    keys = {k: i for i, k in enumerate(texts)}
    np.fill_diagonal(cosine, 0)
    seen = defaultdict(dict)
    for r in got:
        a, b = keys[r["file"], r["book_no"]], keys[r["similar_file"], r["similar_book_no"]]
        assert r["similarity"] == pytest.approx(cosine[a, b]) and a != b
        seen[a][r["rank"]] = r
    for a in range(len(texts)):
        best = np.sort(cosine[a][cosine[a] > 1e-12])[::-1][:10]
        assert [seen[a][i + 1]["similarity"] for i in range(len(seen[a]))] == pytest.approx(best)
        assert len({(r["similar_file"], r["similar_book_no"]) for r in seen[a].values()}) == len(best)


def direct_passages(texts, size=20):
    runs = defaultdict(set)
    tokens = {k: w2(t) for k, t in texts.items()}
    for key, words in tokens.items():
        for i in range(len(words) - size + 1):
            runs[tuple(words[i:i + size])].add(key)
    out = set()
    for key, words in tokens.items():
        shared = [len(runs[tuple(words[i:i + size])]) > 1 for i in range(len(words) - size + 1)]
        for i, hit in enumerate(shared):
            if hit and (i == 0 or not shared[i - 1]):
                end = next((j for j in range(i, len(shared)) if not shared[j]), len(shared))
                part = words[i:end + size - 1]
                other = min(runs[tuple(words[i:i + size])] - {key})
                out.add((*key, i, len(part), " ".join(part), *other))
    return out


def direct_phrases(texts):
    held, count = defaultdict(set), Counter()
    for key, text in texts.items():
        for piece in re.split("[.!?]", text):
            words = piece.split()
            for i in range(len(words)):
                for j in range(i + 2, len(words) + 1):
                    held[tuple(words[i:j])].add(key)
                    count[tuple(words[i:j])] += 1
    good = {p for p, keys in held.items() if len(keys) >= max(5, 0.01 * len(texts))}
    hidden = {part for p in good for part in (p[1:], p[:-1]) if count[part] == count[p]}
    return sorted((" ".join(p), len(p), len(held[p]), count[p]) for p in good - hidden)


def test_periods(spark):
    draw = random.Random(4)
    start = dt.date(2026, 3, 2)
    days = {f"f{i}": start + dt.timedelta(days=draw.choice([0, 1, 6, 7, 40, 95])) for i in range(7)}
    rows = [r for r in library(5) if r[0] in days]
    lines = [(f, n, "x", dt.datetime.combine(d, dt.time(9)) + dt.timedelta(days=n * 3))
             for f, d in days.items() for n in range(2)]
    summaries = daily_summaries(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(lines, "file string, line_no bigint, line string, landed_at timestamp"))
    got = {(r["last_day"], r["days"]): r for r in period_figures(summaries).collect()}
    assert set(got) == {(d, n) for d in days.values() for n in (7, 30, 90)}
    for (last, n), r in got.items():
        books = [b for f, _, b in rows if last - dt.timedelta(days=n) < days[f] <= last]
        lengths = sorted(max(len(p.split()), 1) for b in books for p in re.split("[.!?]", b.rstrip(".!?")))
        assert r["books"] == len(books)
        assert r["distinct_words_approx"] == pytest.approx(len({w for b in books for w in w2(b)}), rel=0.05)
        rank = [sum(x <= r["median_words"] for x in lengths), sum(x >= r["median_words"] for x in lengths)]
        assert min(rank) >= 0.45 * len(lengths) and r["median_words"] in lengths


def test_longest_period_of_the_tables(spark):
    got = statistics.period_summary(spark, data_dir("sf0.01"))
    books = load_books(spark, data_dir("sf0.01")).count()
    assert got.where("distinct_words_approx is null or books < 1").count() == 0
    assert 0 < got.agg(F.max("books")).first()[0] <= books


def direct_breaks(dated):
    years = sorted({y for y, b in dated if w2(b)})
    total, rows = Counter(), defaultdict(Counter)
    for year, book in dated:
        for w in w2(book):
            total[year] += 1
            rows[w][year] += 1
    out = {}
    for word, seen in rows.items():
        scores = {}
        for year in years[1:]:
            a, c = (sum(n for y, n in t.items() if y < year) for t in (seen, total))
            b, d = (sum(n for y, n in t.items() if y >= year) for t in (seen, total))
            terms = [x * math.log(x * (c + d) / (side * (a + b))) for x, side in ((a, c), (b, d)) if x]
            scores[year] = (2 * sum(terms), a / c, b / d, a + b)
        if scores:
            top = max(s[0] for s in scores.values())
            year = min(y for y, s in scores.items() if s[0] >= top - 1e-6)
            out[word] = (year, *scores[year])
    return out


def test_breaks_match_all_years(spark):
    draw = random.Random(9)
    dated = [(draw.choice([1950, 1951, 1980, 2004]), " ".join(draw.choices("abcdefgh", k=30))) for _ in range(20)]
    dated += [(1980 + i % 2 * 24, "new. new word") for i in range(4)] + [(1900, "..."), (1951, "old old")]
    rows = spark.createDataFrame(dated, "year int, book string")
    want = direct_breaks(dated)
    got = {r["word"]: tuple(r)[1:] for r in trend_breaks(rows).collect()}
    assert set(got) == set(want) and got["new"][0] == 1980
    for word, row in want.items():
        assert got[word] == pytest.approx(row)
    assert trend_breaks(rows.where("year = 1950")).count() == trend_breaks(rows.limit(0)).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
