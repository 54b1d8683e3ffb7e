"""Chart-ready series: the data behind the corpus report's charts.

Identical book texts form one point of the word and sentence series; the
x position of a point is the rank of its first copy by ``(file, book_no)``.
Texts are grouped by their SHA-256 digest and length rather than by the
text itself, so the shuffle moves a 40-byte key instead of whole books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import s1_count, w1_count
from quire.operators.ordering import with_position

KEY = ["file", "book_no"]


def text_groups(books: DataFrame, col: str = "book") -> DataFrame:
    """One row per distinct book text: ``first_file, first_book_no``
    (smallest key of the group), ``copies``, ``files``, and the summed W1
    and S1 counts of its copies."""
    keyed = books.select(
        *KEY, F.sha2(F.col(col), 256).alias("digest"), F.length(col).alias("chars"),
        w1_count(col).alias("wc"), s1_count(col).alias("sc"))
    return (keyed.groupBy("digest", "chars")
            .agg(F.min(F.struct(*KEY)).alias("first"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("file").alias("files"),
                 F.sum("wc").cast("bigint").alias("word_count"),
                 F.sum("sc").cast("bigint").alias("sentence_count"))
            .select(F.col("first.file").alias("first_file"),
                    F.col("first.book_no").alias("first_book_no"),
                    "copies", "files", "word_count", "sentence_count"))


def word_sentence_series(books: DataFrame) -> DataFrame:
    """``book_index, word_count, sentence_count`` per distinct text."""
    groups = text_groups(books)
    return (with_position(groups, "first_file", "first_book_no", "book_index")
            .select("book_index", "word_count", "sentence_count"))


def word_count_series(books: DataFrame) -> DataFrame:
    return word_sentence_series(books).select("book_index", "word_count")


def sentence_count_series(books: DataFrame) -> DataFrame:
    return word_sentence_series(books).select("book_index", "sentence_count")


def duplicate_texts(books: DataFrame) -> DataFrame:
    """``first_file, first_book_no, copies, files`` for texts held by two
    or more books."""
    return (text_groups(books).where(F.col("copies") >= 2)
            .select("first_file", "first_book_no", "copies", "files"))


def topic_series(books: DataFrame, mixtures: DataFrame) -> DataFrame:
    """``book_index, topic_id, weight``: each book's topic weights at its
    position in ``(file, book_no)`` order."""
    positions = with_position(books.select(*KEY), "file", "book_no", "book_index")
    return mixtures.join(positions, KEY).select("book_index", "topic_id", "weight")


def word_frequency_bars(frequencies: DataFrame) -> DataFrame:
    """``word, count, label`` for every word, most frequent first."""
    return (frequencies.select("word", "count", F.concat("word", F.lit("!")).alias("label"))
            .orderBy(F.desc("count"), F.asc("word")))
