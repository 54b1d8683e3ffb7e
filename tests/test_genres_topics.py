"""Genre labelling and topic-model invariants on hand-built books."""

import pytest
from pyspark.sql import functions as F

from quire.functions.lexicon import genre_expr, lexicon_from_table
from quire.operators import genres as g
from quire.operators import topics as t

# A small lexicon in the shape of the genre table.
LEXICON_ROWS = [
    ("Fantasy", 1, "dragon"), ("Fantasy", 1, "magic"),
    ("Mystery", 2, "murder"), ("Mystery", 2, "detective"),
    ("Romance", 3, "love"),
    ("Period", 4, "era"),
    ("Help", 5, "self-help"), ("Help", 5, "growth"),
    ("Lives", 6, "memoir"), ("Lives", 6, "life story"),
    ("Memoirs", 7, "memoir"),
    ("Art", 8, "art"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    df = spark.createDataFrame(LEXICON_ROWS + [("Fantasy", 1, "dragon")],
                               "genre string, priority int, keyword string")
    return lexicon_from_table(df)


@pytest.mark.parametrize("book, substring, whole", [
    ("a dragon", "Fantasy", "Fantasy"),
    ("A DRAGON", "Fantasy", "Fantasy"),
    ("several", "Period", "Unknown"),
    ("the era.", "Period", "Period"),
    ("start", "Art", "Unknown"),
    ("self-help", "Help", "Help"),
    ("selfhelp", "Unknown", "Unknown"),
    ("love and murder", "Mystery", "Mystery"),
    ("a life story", "Lives", "Lives"),
    ("my memoir", "Lives", "Lives"),
    ("", "Unknown", "Unknown"),
    (None, None, None),
])
def test_first_genre_wins(spark, lexicon, book, substring, whole):
    df = spark.createDataFrame([(book,)], "book string")
    row = df.select(genre_expr(F.col("book"), lexicon).alias("a"),
                    genre_expr(F.col("book"), lexicon, whole_word=True).alias("b")).first()
    assert (row["a"], row["b"]) == (substring, whole)


def test_lexicon_order_and_shadowing(lexicon):
    names = [name for name, _ in lexicon]
    assert names == ["Fantasy", "Mystery", "Romance", "Period", "Help", "Lives", "Memoirs", "Art"]
    assert dict(lexicon)["Fantasy"] == ["dragon", "magic"]


def test_keyword_hits_and_counts(spark, lexicon):
    books = spark.createDataFrame(
        [("f", 0, "a dragon and love"), ("f", 1, "love"), ("f", 2, "memoir art"),
         ("g", 0, "nothing here"), ("g", 1, "love")],
        "file string, book_no bigint, book string")
    hits = {(r["genre"], r["keyword"]): (r["books"], r["won"])
            for r in g.keyword_hits(books, lexicon).collect()}
    assert hits[("Romance", "love")] == (3, 2)
    assert hits[("Fantasy", "dragon")] == (1, 1)
    assert hits[("Memoirs", "memoir")] == (1, 0)
    assert hits[("Help", "self-help")] == (0, 0)
    assert all(won <= n for n, won in hits.values())
    counts = g.genre_counts(g.label_genres(books, lexicon)).collect()
    assert [(r["genre"], r["count"]) for r in counts] == [
        ("Romance", 2), ("Fantasy", 1), ("Lives", 1), ("Unknown", 1)]


def test_top_words_per_group_is_exact(spark):
    rows = [("a", f"w{i % 7}") for i in range(50)] + [("b", "x"), ("b", "y"), ("b", "x")]
    df = spark.createDataFrame(rows, "genre string, word string")
    got = g.top_words_per_group(df, "genre", n=3, spread=4).orderBy("genre", "rank").collect()
    assert [(r["genre"], r["rank"], r["word"], r["count"]) for r in got] == [
        ("a", 1, "w0", 8), ("a", 2, "w1", 7), ("a", 3, "w2", 7),
        ("b", 1, "x", 2), ("b", 2, "y", 1)]


def test_vocabulary_ties_and_min_df(spark):
    books = spark.createDataFrame(
        [("f", 0, "b a a"), ("f", 1, "a b c"), ("f", 2, "c d")],
        "file string, book_no bigint, book string")
    vocab = t.build_vocabulary(t.tokenize(books), size=2, min_df=2).orderBy("term_id").collect()
    assert [(r["term"], r["tf"], r["df"]) for r in vocab] == [("a", 3, 2), ("b", 2, 2)]


def test_lda_recovers_two_planted_topics(spark):
    sea = ["ship", "sail", "wave", "harbor", "anchor", "tide"]
    sky = ["star", "orbit", "comet", "planet", "moon", "galaxy"]
    rows = []
    for i in range(40):
        words = sea if i % 2 == 0 else sky
        text = " ".join(words[(i + j) % 6] for j in range(30))
        rows.append(("f", i, text))
    rows.append(("f", 99, "zzz"))  # no vocabulary term
    books = spark.createDataFrame(rows, "file string, book_no bigint, book string")
    tm = t.TopicModel(books, k=2, max_iter=40, subsamplingRate=1.0)
    mix = tm.mixtures()
    sums = {(r["book_no"]): r["s"] for r in mix.groupBy("book_no")
            .agg(F.sum("weight").alias("s")).collect()}
    assert sums[99] == 0
    assert all(abs(s - 1) < 1e-6 for b, s in sums.items() if b != 99)
    assert mix.where(F.col("weight") < 0).count() == 0
    dom = {r["book_no"]: r["topic_id"] for r in t.dominant_topic(mix).collect()}
    assert 99 not in dom
    even = {dom[i] for i in range(0, 40, 2)}
    odd = {dom[i] for i in range(1, 40, 2)}
    assert len(even) == 1 and len(odd) == 1 and even != odd
    weights = tm.term_weights().groupBy("topic_id").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in weights)


def test_vocabulary_is_counted_by_term_alone(spark):
    rows = [("a", 1, ["x", "x", "y", ""]), ("a", 2, ["x", "z", "", ""]), ("b", 1, []), ("b", 2, None)]
    found = t.build_vocabulary(spark.createDataFrame(rows, "file string, book_no long, tokens array<string>"))
    assert [tuple(r) for r in found.orderBy("term_id").collect()] == [(0, "", 3, 2), (1, "x", 3, 2)]
    # A table of every book's terms in a task would grow with the corpus, not with its words.
    assert "Aggregate [file" not in found._jdf.queryExecution().optimizedPlan().toString()
