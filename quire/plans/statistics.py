"""Word and sentence statistics jobs over the ingested books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import s1_count, w1_count
from quire.operators import stats
from quire.operators.periods import daily_summaries, period_figures
from quire.operators.registry import file_corpus
from quire.plans.ingest import BOOKS_CTE_SQL, load_books, stable_books
from quire.sources.tables import read_dump_files, read_dump_lines
from quire.sources.warehouse import write_table

KEY = ["file", "book_no"]


def book_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, word_count``: W1 words per book."""
    return load_books(spark, tables_dir).select(*KEY, w1_count("book").alias("word_count"))


def book_sentence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, sentence_count``: S1 sentences per book."""
    return load_books(spark, tables_dir).select(*KEY, s1_count("book").alias("sentence_count"))


def book_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, pos, word``: every W2 word occurrence."""
    return stats.explode_words(load_books(spark, tables_dir))


def book_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, word, count``: W2 word counts within each book."""
    return stats.word_counts_within(load_books(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count``: W2 word counts over the corpus."""
    return stats.word_frequencies(load_books(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, word, count``: the hundred most frequent words."""
    return stats.top_words(stats.word_frequencies(load_books(spark, tables_dir)), 100)


def total_word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``total_count``: all W2 word occurrences."""
    return stats.total_word_occurrences(stats.word_frequencies(load_books(spark, tables_dir)))


def sentence_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, sentence_no, sentence, word_count`` per S2 piece."""
    return stats.sentence_lengths(load_books(spark, tables_dir))


def sentence_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sentences, mean_words, median_words`` over all S2 pieces."""
    return stats.sentence_length_stats(stats.sentence_lengths(load_books(spark, tables_dir)))


def sentence_length_stats_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``sentence_length_stats`` but ignoring empty pieces."""
    return stats.sentence_length_stats(stats.sentence_lengths(load_books(spark, tables_dir)),
                                       drop_empty=True)


def sentence_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word_count, sentences``: pieces per length."""
    return stats.sentence_length_distribution(
        stats.sentence_lengths(load_books(spark, tables_dir)))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six headline figures of the corpus in one row."""
    return stats.corpus_summary(stable_books(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``distinct_words_approx``: a sketch estimate of distinct W2 words."""
    return stats.approx_distinct_words(load_books(spark, tables_dir))


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with books: corpus, books, words, sentences, distinct words."""
    books = stable_books(spark, tables_dir)
    counts = books.groupBy("file").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum(w1_count("book")).cast("bigint").alias("words"),
        F.sum(s1_count("book")).cast("bigint").alias("sentences"))
    distinct = (stats.words(books, ["file"]).distinct()
                .groupBy("file").agg(F.count(F.lit(1)).alias("distinct_words")))
    corpus = file_corpus(read_dump_files(spark, tables_dir))
    return (counts.join(distinct, "file", "left").join(corpus, "file", "left")
            .select("file", "corpus", F.col("books").cast("bigint").alias("books"), "words",
                    "sentences",
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def corpus_summary_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus (null for unregistered files): files, books, words,
    sentences and distinct words."""
    books = stable_books(spark, tables_dir)
    corpus = file_corpus(read_dump_files(spark, tables_dir))
    # Counted per file first, so that no book text takes part in the join.
    per_file = books.groupBy("file").agg(
        F.count(F.lit(1)).alias("books"), F.sum(w1_count("book")).alias("words"),
        F.sum(s1_count("book")).alias("sentences"))
    counts = per_file.join(corpus, "file", "left").groupBy("corpus").agg(
        F.count(F.lit(1)).alias("files"), F.sum("books").alias("books"),
        F.sum("words").cast("bigint").alias("words"),
        F.sum("sentences").cast("bigint").alias("sentences"))
    distinct = (stats.words(books, ["file"]).distinct().join(corpus, "file", "left")
                .select("corpus", "word").distinct()
                .groupBy("corpus").agg(F.count(F.lit(1)).alias("distinct_words")))
    return (counts.join(distinct, counts["corpus"].eqNullSafe(distinct["corpus"]), "left")
            .select(counts["corpus"], F.col("files").cast("bigint").alias("files"),
                    F.col("books").cast("bigint").alias("books"), "words", "sentences",
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def book_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per book: corpus, chars, word and sentence counts,
    distinct words and keyword genre; written as the profile table."""
    from quire.functions.lexicon import genre_expr
    from quire.plans.genres import load_lexicon
    books = stable_books(spark, tables_dir)
    lexicon = load_lexicon(spark, tables_dir)
    per_book = books.select(
        *KEY, F.length("book").cast("bigint").alias("chars"),
        w1_count("book").alias("word_count"), s1_count("book").alias("sentence_count"),
        genre_expr(F.col("book"), lexicon).alias("genre"))
    distinct = stats.distinct_words_per_book(books)
    corpus = file_corpus(read_dump_files(spark, tables_dir))
    profile = (per_book.join(distinct, KEY, "left").join(corpus, "file", "left")
               .select(*KEY, "corpus", "chars", "word_count", "sentence_count",
                       F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
                       "genre"))
    return write_table(profile, "book_profile", sort_within=KEY)


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books, distinct words and median sentence length of the last 7, 30 and 90 days at
    each landing day. The days' summaries are stored as table ``daily_summaries``."""
    summaries = daily_summaries(stable_books(spark, tables_dir), read_dump_lines(spark, tables_dir))
    return period_figures(write_table(summaries, "daily_summaries"))


def book_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``length_bucket, books, words``: books grouped by W1 word count into
    powers of two (bucket ``b`` holds counts from ``2**b`` to
    ``2**(b+1) - 1``; books without words fall in bucket -1), to see how the
    corpus splits between pamphlets and omnibus volumes."""
    counts = load_books(spark, tables_dir).select(w1_count("book").alias("wc"))
    bucket = F.when(F.col("wc") == 0, F.lit(-1)).otherwise(
        F.floor(F.log2(F.col("wc"))).cast("int"))
    return (counts.groupBy(bucket.alias("length_bucket"))
            .agg(F.count(F.lit(1)).alias("books"), F.sum("wc").cast("bigint").alias("words")))


def duplicate_book_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts held by two or more books, with their first copy."""
    from quire.operators.series import duplicate_texts
    return duplicate_texts(load_books(spark, tables_dir))


# DuckDB SQL for the statistics, over the books stated in BOOKS_CTE_SQL.
# W1 words are runs of non-white-space; W2 words drop end marks.
_W1 = r"'[^\t\n\x0B\f\r ]+'"
_W2_CTE = r""",
w1 AS (SELECT file, book_no, regexp_extract_all(book, {w1}) AS ws FROM books),
w1pos AS (SELECT file, book_no, (generate_subscripts(ws, 1) - 1)::BIGINT AS pos,
                 unnest(ws) AS w FROM w1),
words AS (SELECT file, book_no, pos, regexp_replace(w, '[.!?]', '', 'g') AS word FROM w1pos
          WHERE regexp_replace(w, '[.!?]', '', 'g') <> '')
""".replace("{w1}", _W1)
_PIECES_CTE = r""",
bodies AS (SELECT file, book_no, book, regexp_replace(book, '[.!?]+$', '') AS body FROM books),
arrays AS (SELECT file, book_no,
                  CASE WHEN book = '' THEN [''] WHEN body = '' THEN []::VARCHAR[]
                       ELSE string_split_regex(body, '[.!?]') END AS ps FROM bodies),
pieces AS (SELECT file, book_no, (generate_subscripts(ps, 1) - 1)::BIGINT AS sentence_no,
                  regexp_replace(unnest(ps), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sentence
           FROM arrays),
lengths AS (SELECT *, CASE WHEN sentence = '' THEN 1
                           ELSE len(regexp_extract_all(sentence, {w1})) END::BIGINT AS word_count
            FROM pieces)
""".replace("{w1}", _W1)

BOOK_WORD_COUNTS_SQL = ("WITH " + BOOKS_CTE_SQL + "SELECT file, book_no, len(regexp_extract_all(book, "
                        + _W1 + "))::BIGINT AS word_count FROM books")
BOOK_SENTENCE_COUNTS_SQL = ("WITH " + BOOKS_CTE_SQL + r"SELECT file, book_no, "
                            r"len(regexp_extract_all(book, '[^.!?\x00-\x20][^.!?]*'))::BIGINT "
                            r"AS sentence_count FROM books")
BOOK_WORDS_SQL = "WITH " + BOOKS_CTE_SQL + _W2_CTE + "SELECT file, book_no, pos, word FROM words"
BOOK_WORD_FREQUENCIES_SQL = ("WITH " + BOOKS_CTE_SQL + _W2_CTE + "SELECT file, book_no, word, "
                             "count(*)::BIGINT AS count FROM words GROUP BY ALL")
WORD_FREQUENCIES_SQL = ("WITH " + BOOKS_CTE_SQL + _W2_CTE
                        + "SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word")
TOP_WORDS_SQL = ("WITH " + BOOKS_CTE_SQL + _W2_CTE + ", f AS (SELECT word, count(*)::BIGINT AS count "
                 "FROM words GROUP BY word) SELECT (row_number() OVER (ORDER BY count DESC, word))"
                 "::INT AS rank, word, count FROM f ORDER BY rank LIMIT 100")
TOTAL_WORD_OCCURRENCES_SQL = ("WITH " + BOOKS_CTE_SQL + _W2_CTE
                              + "SELECT count(*)::BIGINT AS total_count FROM words")
SENTENCE_LENGTHS_SQL = ("WITH " + BOOKS_CTE_SQL + _PIECES_CTE
                        + "SELECT file, book_no, sentence_no, sentence, word_count FROM lengths")
SENTENCE_LENGTH_DISTRIBUTION_SQL = ("WITH " + BOOKS_CTE_SQL + _PIECES_CTE + "SELECT word_count, "
                                    "count(*)::BIGINT AS sentences FROM lengths GROUP BY word_count")
FILE_SUMMARY_SQL = "WITH " + BOOKS_CTE_SQL + _W2_CTE + r""",
reg AS (SELECT path AS file, CASE WHEN lower(trim(corpus)) = '' THEN NULL
               ELSE lower(trim(corpus)) END AS corpus
        FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY registered_at DESC,
                                           file_id DESC) AS rn FROM dump_files) WHERE rn = 1),
c AS (SELECT file, count(*) AS books,
             sum(len(regexp_extract_all(book, '[^\t\n\x0B\f\r ]+'))) AS words,
             sum(len(regexp_extract_all(book, '[^.!?\x00-\x20][^.!?]*'))) AS sentences
      FROM books GROUP BY file),
d AS (SELECT file, count(DISTINCT word) AS distinct_words FROM words GROUP BY file)
SELECT c.file, reg.corpus, c.books::BIGINT AS books, c.words::BIGINT AS words,
       c.sentences::BIGINT AS sentences, coalesce(d.distinct_words, 0)::BIGINT AS distinct_words
FROM c LEFT JOIN d USING (file) LEFT JOIN reg USING (file)
"""
DUPLICATE_BOOK_TEXTS_SQL = "WITH " + BOOKS_CTE_SQL + r"""
SELECT min(file || chr(1) || lpad(book_no::VARCHAR, 20, '0')) AS k, count(*)::BIGINT AS copies,
       count(DISTINCT file)::BIGINT AS files FROM books GROUP BY book HAVING count(*) >= 2
"""
DUPLICATE_BOOK_TEXTS_SQL = (
    "SELECT split_part(k, chr(1), 1) AS first_file, split_part(k, chr(1), 2)::BIGINT AS "
    "first_book_no, copies, files FROM (" + DUPLICATE_BOOK_TEXTS_SQL + ")")
