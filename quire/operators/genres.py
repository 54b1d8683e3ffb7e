"""Keyword genres of books and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.lexicon import Lexicon, genre_expr
from quire.operators.stats import words

KEY = ["file", "book_no"]


def label_genres(books: DataFrame, lexicon: Lexicon, col: str = "book",
                 whole_word: bool = False, key: list[str] = KEY) -> DataFrame:
    """key, ``genre``: the first lexicon genre whose keyword occurs in the
    lower-cased text, else ``Unknown``."""
    return books.select(*key, genre_expr(F.col(col), lexicon, whole_word).alias("genre"))


def genre_counts(labelled: DataFrame) -> DataFrame:
    """``genre, count``: books per genre, largest first, ties by genre."""
    return (labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("genre")))


def genre_bars(counts: DataFrame) -> DataFrame:
    """Chart table of the genre histogram: ``genre, count, label``."""
    return (counts.select("genre", "count", F.concat("genre", F.lit("!")).alias("label"))
            .orderBy(F.desc("count"), F.asc("genre")))


def keyword_hits(books: DataFrame, lexicon: Lexicon, col: str = "book") -> DataFrame:
    """``genre, keyword, books, won`` for every lexicon entry.

    ``books`` counts books containing the keyword, ``won`` those of them the
    lexicon labels with the entry's genre. Each distinct keyword is searched once
    per book; the hits are counted by keyword and label before they meet the
    lexicon's rows.
    """
    entries = books.sparkSession.createDataFrame(
        [(g, k) for g, kws in lexicon for k in kws], "genre string, keyword string")
    keywords = sorted({k for _, kws in lexicon for k in kws})
    found = F.filter(F.array(*[F.lit(k) for k in keywords]).cast("array<string>"),
                     lambda k: F.contains(F.col("text"), k))
    hits = (books.select(F.lower(F.col(col)).alias("text"),
                         genre_expr(F.col(col), lexicon).alias("label"))
            .select("label", F.explode(found).alias("keyword"))
            .groupBy("keyword", "label").agg(F.count(F.lit(1)).alias("n")))
    won = F.when(F.col("label") == F.col("genre"), F.col("n"))
    return (entries.join(hits, "keyword", "left").groupBy("genre", "keyword")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("books"),
                 F.coalesce(F.sum(won), F.lit(0)).cast("bigint").alias("won")))


def label_agreement(books: DataFrame, lexicon: Lexicon, col: str = "book") -> DataFrame:
    """``genre, alike, substring_only, whole_word_only``: books that both ways of
    matching keywords give the genre, and those that only one of them does.

    A book with two different labels counts for both genres.
    """
    text = F.col(col)
    labels = books.select(genre_expr(text, lexicon).alias("part"),
                          genre_expr(text, lexicon, whole_word=True).alias("whole"))
    pairs = labels.groupBy("part", "whole").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select("n", F.explode(F.when(
        F.col("part") == F.col("whole"), F.array(F.struct(F.col("part").alias("genre"),
                                                          F.lit("alike").alias("kind"))))
        .otherwise(F.array(F.struct(F.col("part").alias("genre"), F.lit("part").alias("kind")),
                           F.struct(F.col("whole").alias("genre"), F.lit("whole").alias("kind")))))
        .alias("side")).select("n", "side.*")

    def total(kind: str, name: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).cast(
            "bigint").alias(name)

    return sides.groupBy("genre").agg(total("alike", "alike"), total("part", "substring_only"),
                                      total("whole", "whole_word_only"))


def top_per_group(rows: DataFrame, group: str, order: list[Column], n: int,
                  spread: int = 64) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their ``rank``.

    Rows have a ``word``. A group's vocabulary can be huge, so ranking runs in two
    rounds: first within ``spread`` hash slices of each group, keeping each slice's
    first ``n``, then over the at most ``n * spread`` survivors. The result is exact,
    because a word in the group's first ``n`` is in its slice's first ``n``.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("word"), F.lit(spread)))
    firsts = (sliced.withColumn("r", F.row_number().over(
        Window.partitionBy(group, "slice").orderBy(*order)))
        .where(F.col("r") <= n).drop("r", "slice"))
    w = Window.partitionBy(group).orderBy(*order)
    return (firsts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def top_words_per_group(group_words: DataFrame, group: str, n: int = 20,
                        spread: int = 64) -> DataFrame:
    """Per group, the ``n`` most frequent words, ties by word:
    ``group, rank, word, count``."""
    counts = group_words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_per_group(counts, group, [F.desc("count"), F.asc("word")], n, spread)
    return top.select(group, "rank", "word", "count")


def genre_top_words(books: DataFrame, lexicon: Lexicon, n: int = 20) -> DataFrame:
    """``genre, rank, word, count``: the top ``n`` W2 words of each genre."""
    labelled = books.select(genre_expr(F.col("book"), lexicon).alias("genre"), "book")
    return top_words_per_group(words(labelled, ["genre"]), "genre", n)


def distinctive_words(books: DataFrame, lexicon: Lexicon, n: int = 20) -> DataFrame:
    """``genre, rank, word, count, score``: the ``n`` W2 words that most set a genre apart.

    ``score`` is the log-likelihood ratio of a word's use in the genre's books
    against its use in all others; only words that the genre uses more often than
    the others qualify. ``count`` is the word's number of occurrences in the genre.
    """
    labelled = books.select(genre_expr(F.col("book"), lexicon).alias("genre"), "book")
    counts = words(labelled, ["genre"]).groupBy("genre", "word").agg(
        F.count(F.lit(1)).alias("count"))
    # One row per genre of the lexicon; the sums over all genres need no second pass.
    totals = (counts.groupBy("genre").agg(F.sum("count").alias("own_total"))
              .withColumn("total", F.sum("own_total").over(Window.partitionBy(F.lit(0)))))
    a, c = F.col("count"), F.col("own_total")
    b, d = F.col("used") - a, F.col("total") - c
    share = F.col("used") / F.col("total")
    score = 2 * (a * F.log(a / (c * share))
                 + F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0))
    scored = (counts.withColumn("used", F.sum("count").over(Window.partitionBy("word")))
              .join(totals, "genre").where((d > 0) & (a / c > b / d)).withColumn("score", score))
    top = top_per_group(scored, "genre", [F.desc("score"), F.asc("word")], n)
    return top.select("genre", "rank", "word", "count", "score")
