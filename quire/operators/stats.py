"""Word and sentence statistics over a books DataFrame.

Books are ``file, book_no, book``. Per-book results keep the key
``(file, book_no)``; exploded rows never carry the book text along, so
saving them stays linear in the corpus size. Corpus-wide aggregates use
partial (map-side) aggregation, which also absorbs the long-tailed word
distribution: a stop word is pre-counted in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import (
    s1_count, s2_pieces, strip_end_marks, w1_count, w1_words, w3_length,
)

KEY = ["file", "book_no"]


def explode_words(books: DataFrame, key: list[str] = KEY, col: str = "book") -> DataFrame:
    """One row per W2 word occurrence: key, ``pos`` (position among the
    book's W1 words) and ``word``."""
    return (books
            .select(*key, F.posexplode(w1_words(col)).alias("pos", "w1"))
            .select(*key, F.col("pos").cast("bigint").alias("pos"),
                    strip_end_marks("w1").alias("word"))
            .where(F.col("word") != ""))


def words(books: DataFrame, key: list[str] = KEY, col: str = "book") -> DataFrame:
    """W2 word occurrences without positions: key, ``word``."""
    return (books
            .select(*key, F.explode(w1_words(col)).alias("w1"))
            .select(*key, strip_end_marks("w1").alias("word"))
            .where(F.col("word") != ""))


def word_frequencies(books: DataFrame, col: str = "book") -> DataFrame:
    """``word, count``: occurrences of each W2 word over all books."""
    return (words(books, [], col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def book_word_frequencies(books: DataFrame, key: list[str] = KEY, col: str = "book") -> DataFrame:
    """key, ``word, count``: occurrences of each W2 word within each book."""
    return (words(books, key, col).groupBy(*key, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_counts_within(rows: DataFrame, key: list[str] = KEY, col: str = "book") -> DataFrame:
    """key, ``word, count``: occurrences of each W2 word within each row's text.

    For texts whose key is unique. Each row's words are sorted and the lengths of their
    runs taken, so a task holds the words of one text at a time, not those of all.
    """
    ordered = rows.select(*key, F.sort_array(w1_words(strip_end_marks(col))).alias("words")).where(
        F.size("words") > 0)
    starts = ordered.select(*key, "words", F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1))).alias("starts"))
    runs = F.transform("starts", lambda start, i: F.struct(
        F.get("words", start).alias("word"),
        (F.coalesce(F.get("starts", i + 1), F.size("words")) - start).cast("bigint")
        .alias("count")))
    return starts.select(*key, F.inline(runs))


def distinct_words_per_book(books: DataFrame, key: list[str] = KEY,
                            col: str = "book") -> DataFrame:
    """key, ``distinct_words``: distinct W2 words in each book.

    Books arrive partitioned by their key, so both groupings run where the
    words are produced.
    """
    return (book_word_frequencies(books, key, col).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("distinct_words")))


def top_words(frequencies: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word: ``rank, word, count``.

    A top-k: each task keeps its own best ``n`` before one small merge.
    """
    top = frequencies.orderBy(F.desc("count"), F.asc("word")).limit(n)
    # The window sees only the n rows that survive the limit.
    return (top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("count"), F.asc("word"))).cast("int"))
        .select("rank", "word", "count"))


def sentence_lengths(books: DataFrame, key: list[str] = KEY, col: str = "book") -> DataFrame:
    """One row per S2 piece: key, ``sentence_no``, ``sentence`` and
    ``word_count`` (W3: an empty piece counts as one word)."""
    return (books
            .select(*key, F.posexplode(s2_pieces(col)).alias("sentence_no", "sentence"))
            .select(*key, F.col("sentence_no").cast("bigint").alias("sentence_no"), "sentence",
                    w3_length("sentence").alias("word_count")))


def sentence_length_stats(lengths: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row: ``sentences``, ``mean_words`` and an approximate median
    ``median_words`` (an observed value, relative rank error 1/10000).

    Mean and median come from one aggregation pass.
    """
    src = lengths.where(F.col("sentence") != "") if drop_empty else lengths
    return src.agg(
        F.count(F.lit(1)).alias("sentences"),
        F.avg("word_count").alias("mean_words"),
        F.percentile_approx("word_count", 0.5, 10000).cast("int").alias("median_words"))


def sentence_length_distribution(lengths: DataFrame) -> DataFrame:
    """``word_count, sentences``: number of pieces of each length."""
    return lengths.groupBy("word_count").agg(F.count(F.lit(1)).alias("sentences"))


def corpus_summary(books: DataFrame) -> DataFrame:
    """The six headline figures in one row.

    Book-level sums, the distinct word count and the sentence-piece
    statistics are three independent one-row aggregates; their rows are
    stacked and folded into one, so no join is needed.
    """
    per_book = books.agg(
        F.sum(w1_count("book")).cast("bigint").alias("total_words"),
        F.sum(s1_count("book")).cast("bigint").alias("total_sentences"),
        F.count(F.lit(1)).alias("books"))
    distinct = (words(books, []).select("word").distinct()
                .agg(F.count(F.lit(1)).alias("distinct_words")))
    lengths = sentence_length_stats(sentence_lengths(books)).select(
        F.col("mean_words").alias("mean_words_per_sentence"),
        F.col("median_words").alias("median_words_per_sentence"))
    stacked = (per_book.unionByName(distinct, allowMissingColumns=True)
               .unionByName(lengths, allowMissingColumns=True))
    return stacked.agg(
        F.max("total_words").alias("total_words"),
        F.max("total_sentences").alias("total_sentences"),
        F.max("books").alias("books"),
        F.max("distinct_words").alias("distinct_words"),
        F.max("mean_words_per_sentence").alias("mean_words_per_sentence"),
        F.max("median_words_per_sentence").alias("median_words_per_sentence"))


def total_word_occurrences(frequencies: DataFrame) -> DataFrame:
    """One row: ``total_count``, the sum of all W2 word counts."""
    return frequencies.agg(F.sum("count").cast("bigint").alias("total_count"))


def approx_distinct_words(books: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_words_approx``, a HyperLogLog++ estimate of the
    distinct W2 words. With ``rsd=0.01`` the estimate is within a few
    percent of the exact count, from sketches of fixed size per task."""
    return words(books, []).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words_approx"))
