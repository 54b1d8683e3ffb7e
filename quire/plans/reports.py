"""Chart tables and the whole corpus report.

Each chart of the corpus report is the table behind it, written under its
own name, ready for any plotting tool; the six headline figures are a
one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.lexicon import Lexicon
from quire.operators import genres as g
from quire.operators import series as s
from quire.operators import stats
from quire.operators.topics import TopicModel
from quire.plans.genres import load_lexicon
from quire.plans.ingest import (BOOKS_CTE_SQL, BOOKS_TABLE, ingest_text_dumps, load_books,
                                stable_books)
from quire.sources.warehouse import export_table, latest_run, new_run, write_table

# The table that completes an export.
CONTENTS = "contents"


def word_count_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table: ``book_index, word_count`` per distinct book text."""
    return write_table(s.word_count_series(stable_books(spark, tables_dir)), "word_count_series")


def sentence_count_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table: ``book_index, sentence_count`` per distinct book text."""
    return write_table(s.sentence_count_series(stable_books(spark, tables_dir)),
                       "sentence_count_series")


def word_sentence_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table: both counts per distinct book text on one axis."""
    return write_table(s.word_sentence_series(stable_books(spark, tables_dir)),
                       "word_sentence_series")


def word_frequency_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table: every word with its count and label, most frequent first."""
    bars = s.word_frequency_bars(stats.word_frequencies(load_books(spark, tables_dir)))
    return write_table(bars, "word_frequency_bars").orderBy(F.desc("count"), F.asc("word"))


def run_report(books: DataFrame, lexicon: Lexicon, **lda_params) -> dict[str, DataFrame]:
    """Write every report table of ``books``; the topic model is fitted once.

    Returns the written tables by name. Each table is read back from its
    files, so every later step starts from durable data rather than from
    the lineage of the ingest.
    """
    books = write_table(books, BOOKS_TABLE, sort_within=["file", "book_no"])
    out: dict[str, DataFrame] = {"ingest_books": books}
    out["corpus_summary"] = write_table(stats.corpus_summary(books), "corpus_summary")
    series = write_table(s.word_sentence_series(books), "word_sentence_series")
    out["word_count_series"] = write_table(series.select("book_index", "word_count"),
                                           "word_count_series")
    out["sentence_count_series"] = write_table(series.select("book_index", "sentence_count"),
                                               "sentence_count_series")
    out["word_sentence_series"] = series
    out["word_frequency_bars"] = write_table(
        s.word_frequency_bars(stats.word_frequencies(books)), "word_frequency_bars")
    tm = TopicModel(books, **lda_params)
    out["topic_series"] = write_table(s.topic_series(books, tm.mixtures()), "topic_series")
    labelled = write_table(g.label_genres(books, lexicon), "book_genres")
    out["book_genres"] = labelled
    counts = write_table(g.genre_counts(labelled), "genre_counts")
    out["genre_counts"] = counts
    out["genre_bars"] = write_table(g.genre_bars(counts), "genre_bars")
    return out


def full_book_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole report and list the written tables: ``report, row_count``."""
    return _row_counts(run_report(load_books(spark, tables_dir), load_lexicon(spark, tables_dir)))


def text_file_report(spark: SparkSession, dumps: str | list[str], tables_dir: str) -> DataFrame:
    """The whole report from plain-text dump files, with the lexicon of ``tables_dir``."""
    return _row_counts(run_report(ingest_text_dumps(spark, dumps),
                                  load_lexicon(spark, tables_dir)))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every report table as CSV and as JSON: ``report, format, row_count``.

    All files of an export lie in one new run of ``report_export``, as
    ``<format>/<table>``. Its list of contents is written last and completes it, so
    readers keep the earlier export until then.
    """
    tables = run_report(load_books(spark, tables_dir), load_lexicon(spark, tables_dir))
    folder = new_run(spark, "report_export")
    rows = [(name, fmt, export_table(df, fmt, f"{folder}/{fmt}/{name}").count())
            for name, df in tables.items() for fmt in ("csv", "json")]
    contents = spark.createDataFrame(rows, "report string, format string, row_count bigint")
    contents.write.parquet(f"{folder}/{CONTENTS}")
    return spark.read.parquet(f"{folder}/{CONTENTS}")


def latest_export(spark: SparkSession) -> str | None:
    """Folder of the newest complete export."""
    return latest_run(spark, "report_export", CONTENTS)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [(name, df.count()) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(counts, "report string, row_count bigint")


# DuckDB SQL for the series: identical texts merged, positioned by their
# smallest (file, book_no).
WORD_SENTENCE_SERIES_SQL = "WITH " + BOOKS_CTE_SQL + r""",
g AS (SELECT min(file || chr(1) || lpad(book_no::VARCHAR, 20, '0')) AS first_key,
             sum(len(regexp_extract_all(book, '[^\t\n\x0B\f\r ]+')))::BIGINT AS word_count,
             sum(len(regexp_extract_all(book, '[^.!?\x00-\x20][^.!?]*')))::BIGINT AS sentence_count
      FROM books GROUP BY book)
SELECT (row_number() OVER (ORDER BY first_key) - 1)::BIGINT AS book_index, word_count,
       sentence_count FROM g
"""
WORD_COUNT_SERIES_SQL = ("SELECT book_index, word_count FROM (" + WORD_SENTENCE_SERIES_SQL + ")")
SENTENCE_COUNT_SERIES_SQL = ("SELECT book_index, sentence_count FROM ("
                             + WORD_SENTENCE_SERIES_SQL + ")")
