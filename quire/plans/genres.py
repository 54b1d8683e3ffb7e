"""Keyword genre jobs, and the jobs over the shared documents table.

The lexicon comes from the ``genre_keywords`` table: genres are tried by
ascending priority (ties by name) and the first with a keyword in the
lower-cased text wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.lexicon import UNKNOWN, Lexicon, lexicon_from_table
from quire.functions.text import clean_text
from quire.operators import genres as g
from quire.operators import stats
from quire.operators.registry import file_corpus
from quire.operators.suggestions import (
    fit_genres, labelled_words, suggest_genres, suggestion_accuracy,
)
from quire.plans.ingest import BOOKS_CTE_SQL, load_books, stable_books
from quire.sources.tables import read_documents, read_dump_files, read_genre_keywords
from quire.sources.warehouse import write_table

KEY = ["file", "book_no"]


def load_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return lexicon_from_table(read_genre_keywords(spark, tables_dir))


def book_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, genre`` by substring keyword match."""
    return g.label_genres(load_books(spark, tables_dir), load_lexicon(spark, tables_dir))


def book_genres_whole_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, genre`` counting only whole-word keyword matches."""
    return g.label_genres(load_books(spark, tables_dir), load_lexicon(spark, tables_dir),
                          whole_word=True)


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, count``: books per genre, largest first."""
    return g.genre_counts(book_genres(spark, tables_dir))


def genre_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table of books per genre with a display label."""
    return write_table(g.genre_bars(genre_counts(spark, tables_dir)), "genre_bars").orderBy(
        F.desc("count"), F.asc("genre"))


def genre_counts_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, genre, books``: books per genre within each corpus."""
    labelled = book_genres(spark, tables_dir)
    corpus = file_corpus(read_dump_files(spark, tables_dir))
    return (labelled.join(corpus, "file", "left").groupBy("corpus", "genre")
            .agg(F.count(F.lit(1)).cast("bigint").alias("books")))


def genre_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, keyword, books, won`` for every lexicon entry."""
    return g.keyword_hits(load_books(spark, tables_dir), load_lexicon(spark, tables_dir))


def genre_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, rank, word, count``: top twenty words per genre."""
    return g.genre_top_words(load_books(spark, tables_dir), load_lexicon(spark, tables_dir), 20)


def genre_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, rank, word, count, score``: the twenty words that most set each genre's
    books apart, as candidates for the lexicon."""
    return g.distinctive_words(load_books(spark, tables_dir), load_lexicon(spark, tables_dir), 20)


def genre_whole_word_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, books that substring and whole-word matching label alike or not."""
    return g.label_agreement(load_books(spark, tables_dir), load_lexicon(spark, tables_dir))


def genre_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, genre, confidence``: a learned genre for each book without a keyword.

    The words of the fitted model are written as table ``genre_suggestion_model``, its
    accuracy on held-out labelled books as ``genre_suggestion_accuracy``.
    """
    lexicon = load_lexicon(spark, tables_dir)
    rows = labelled_words(stable_books(spark, tables_dir), lexicon)
    labelled, unknown = rows.where(F.col("genre") != UNKNOWN), rows.where(F.col("genre") == UNKNOWN)
    write_table(suggestion_accuracy(labelled, lexicon), "genre_suggestion_accuracy")
    if labelled.isEmpty():
        return unknown.limit(0).select(*KEY, "genre", F.lit(1.0).alias("confidence"))
    model = fit_genres(labelled, lexicon)
    model.words = write_table(model.words.withColumn("genres", F.array(*map(F.lit, model.genres))),
                              "genre_suggestion_model")
    return suggest_genres(model, unknown).select(*KEY, F.col("suggested").alias("genre"),
                                                 "confidence")


def document_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared documents as stand-in books: ``doc_id, book`` with the
    ingest's cleaning and no marker cutting; blank ones dropped."""
    docs = read_documents(spark, tables_dir)
    return (docs.select("doc_id", clean_text("text").alias("book"))
            .where(F.trim("book") != ""))


def document_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, genre`` for each kept document."""
    return g.label_genres(document_books(spark, tables_dir), load_lexicon(spark, tables_dir),
                          key=["doc_id"])


def document_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count``: W2 word counts over the kept documents."""
    return stats.word_frequencies(document_books(spark, tables_dir))


# DuckDB SQL for the genre jobs: a book's genre is the first (by priority,
# then name) genre with a keyword inside the lower-cased text.
_GENRES_CTE_SQL = r""",
lexicon AS (SELECT DISTINCT genre, priority, keyword FROM genre_keywords),
hits AS (SELECT b.file, b.book_no, l.genre, l.priority FROM books b
         JOIN lexicon l ON contains(lower(b.book), l.keyword)),
firsts AS (SELECT file, book_no, genre FROM (
             SELECT *, row_number() OVER (PARTITION BY file, book_no ORDER BY priority, genre) AS rn
             FROM hits) WHERE rn = 1),
labelled AS (SELECT b.file, b.book_no, coalesce(f.genre, 'Unknown') AS genre
             FROM books b LEFT JOIN firsts f USING (file, book_no))
"""
BOOK_GENRES_SQL = "WITH " + BOOKS_CTE_SQL + _GENRES_CTE_SQL + "SELECT file, book_no, genre FROM labelled"
BOOK_GENRES_WHOLE_WORD_SQL = BOOK_GENRES_SQL.replace(
    "contains(lower(b.book), l.keyword)",
    "regexp_matches(' ' || lower(b.book) || ' ', '[^A-Za-z0-9_]' || "
    "regexp_escape(l.keyword) || '[^A-Za-z0-9_]')")
GENRE_COUNTS_SQL = ("WITH " + BOOKS_CTE_SQL + _GENRES_CTE_SQL
                    + "SELECT genre, count(*)::BIGINT AS count FROM labelled GROUP BY genre "
                      "ORDER BY count DESC, genre")
GENRE_KEYWORD_HITS_SQL = "WITH " + BOOKS_CTE_SQL + _GENRES_CTE_SQL + r"""
SELECT l.genre, l.keyword,
       count(b.book_no)::BIGINT AS books,
       count(b.book_no) FILTER (WHERE lb.genre = l.genre)::BIGINT AS won
FROM lexicon l
LEFT JOIN books b ON contains(lower(b.book), l.keyword)
LEFT JOIN labelled lb ON lb.file = b.file AND lb.book_no = b.book_no
GROUP BY l.genre, l.keyword
"""
GENRE_DISTINCTIVE_WORDS_SQL = "WITH " + BOOKS_CTE_SQL + _GENRES_CTE_SQL + r""",
used AS (
  SELECT genre, regexp_replace(w, '[.!?]', '', 'g') AS word, count(*)::DOUBLE AS a
  FROM (SELECT l.genre, unnest(regexp_extract_all(b.book, '[^\t\n\x0B\f\r ]+')) AS w
        FROM books b JOIN labelled l USING (file, book_no))
  WHERE word <> '' GROUP BY ALL),
sums AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY genre) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY genre) AS d
  FROM used),
scored AS (
  SELECT genre, word, a::BIGINT AS count,
         2 * (a * ln(a / (c * (a + b) / (c + d)))
              + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS score
  FROM sums WHERE d > 0 AND a / c > b / d)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, word))::INT AS rank,
       word, count, score
FROM scored QUALIFY rank <= 20
"""
GENRE_COUNTS_BY_CORPUS_SQL = "WITH " + BOOKS_CTE_SQL + _GENRES_CTE_SQL + r""",
reg AS (SELECT path AS file, CASE WHEN lower(trim(corpus)) = '' THEN NULL
               ELSE lower(trim(corpus)) END AS corpus
        FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY registered_at DESC,
                                           file_id DESC) AS rn FROM dump_files) WHERE rn = 1)
SELECT reg.corpus, labelled.genre, count(*)::BIGINT AS books
FROM labelled LEFT JOIN reg USING (file) GROUP BY ALL
"""
_DOCUMENT_BOOKS_CTE_SQL = r"""
books AS (SELECT doc_id, regexp_replace(lower(text), '[^a-z0-9.!?\t\n\x0B\f\r ]', '', 'g') AS book
          FROM documents WHERE trim(regexp_replace(lower(text), '[^a-z0-9.!?\t\n\x0B\f\r ]', '', 'g'),
                                    ' ') <> '')
"""
DOCUMENT_WORD_FREQUENCIES_SQL = "WITH " + _DOCUMENT_BOOKS_CTE_SQL + r""",
w AS (SELECT regexp_replace(unnest(regexp_extract_all(book, '[^\t\n\x0B\f\r ]+')), '[.!?]', '', 'g')
             AS word FROM books)
SELECT word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY word
"""
DOCUMENT_GENRES_SQL = "WITH " + _DOCUMENT_BOOKS_CTE_SQL + r""",
lexicon AS (SELECT DISTINCT genre, priority, keyword FROM genre_keywords),
firsts AS (SELECT doc_id, genre FROM (
             SELECT b.doc_id, l.genre, row_number() OVER (PARTITION BY b.doc_id
                                                          ORDER BY l.priority, l.genre) AS rn
             FROM books b JOIN lexicon l ON contains(lower(b.book), l.keyword)) WHERE rn = 1)
SELECT b.doc_id, coalesce(f.genre, 'Unknown') AS genre FROM books b LEFT JOIN firsts f USING (doc_id)
"""
