"""Ingest jobs: landed dump lines to the books table, plus its audits.

Every job takes the session and the folder holding the input tables
(``dump_lines``, ``dump_files``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import markers
from quire.operators.registry import file_registry
from quire.operators.segment import (
    books_from_lines, clean_lines, cut_layout, distinct_lines, marker_counts, number_lines,
)
from quire.sources.tables import read_dump_files, read_dump_lines
from quire.session import checkpoint_root
from quire.sources.warehouse import write_table

# Lines per file kept by the capped ingest.
CAPPED_LINES = 80_000

BOOKS_TABLE = "ingest_books"


def load_books(spark: SparkSession, tables_dir: str, fold: bool = False,
               max_lines: int | None = None) -> DataFrame:
    """Books (``file, book_no, book``) computed from the landed lines,
    lazily and without writing anything."""
    return books_from_lines(read_dump_lines(spark, tables_dir), fold=fold, max_lines=max_lines)


def stable_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books computed once and checkpointed to the session's checkpoint
    folder, for jobs that read them in several branches: each branch then
    starts from the saved books instead of cutting them again, and the
    lineage behind them is cut, so losing an executor later costs a re-read,
    not a re-ingest."""
    checkpoint_root(spark)
    return load_books(spark, tables_dir).checkpoint(eager=True)


def read_dump_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line once, with its 0-based position in its file:
    ``file, line_no, line, line_index``."""
    return number_lines(read_dump_lines(spark, tables_dir))


def ingest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut the landed lines into books and write the books table."""
    return write_table(load_books(spark, tables_dir), BOOKS_TABLE,
                       sort_within=["file", "book_no"])


def ingest_books_capped(spark: SparkSession, tables_dir: str,
                        max_lines: int = CAPPED_LINES) -> DataFrame:
    """Ingest from only the first ``max_lines`` distinct lines of each file."""
    return write_table(load_books(spark, tables_dir, max_lines=max_lines),
                       f"{BOOKS_TABLE}_capped", sort_within=["file", "book_no"])


def ingest_books_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with accented vowels folded to plain vowels before cleaning."""
    return write_table(load_books(spark, tables_dir, fold=True),
                       f"{BOOKS_TABLE}_folded", sort_within=["file", "book_no"])


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, distinct, repeated, null and blank lines,
    markers, books, landing window and whether the manifest registers it.

    All figures are per-file aggregates of one line table each, so every
    aggregation pre-aggregates inside each task and the per-file tables
    that meet in the final joins hold one row per file.
    """
    lines = read_dump_lines(spark, tables_dir)
    raw = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    dl = distinct_lines(lines.select("file", "line_no", "line"))
    per_line = dl.groupBy("file").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(F.col("line").rlike(r"^\s*\z")).alias("blank_lines"))
    cuts = marker_counts(cut_layout(clean_lines(lines)))
    books = books_from_lines(lines).groupBy("file").agg(F.count(F.lit(1)).alias("books"))
    registered = (read_dump_files(spark, tables_dir).select(F.col("path").alias("file"))
                  .distinct().withColumn("registered", F.lit(True)))
    report = (raw.join(per_line, "file").join(cuts, "file", "left")
              .join(books, "file", "left").join(registered, "file", "left"))
    report = report.select(
        "file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("rows") - F.col("distinct_lines")).cast("bigint").alias("repeated_rows"),
        F.col("null_lines").cast("bigint").alias("null_lines"),
        F.col("blank_lines").cast("bigint").alias("blank_lines"),
        F.coalesce("markers", F.lit(0)).cast("bigint").alias("markers"),
        F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
        "first_landed_at", "last_landed_at",
        F.coalesce("registered", F.lit(False)).alias("registered"))
    return write_table(report, "ingest_quality_report")


def file_marker_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the cuts made by ISBN markers, by copyright years on one line and by
    those that span two lines, to audit the front matter."""
    return markers.marker_kinds(cut_layout(clean_lines(read_dump_lines(spark, tables_dir))))


def book_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copyright year or ISBN that stood where each book was cut, to date and identify
    the books: ``file, book_no, marker, copyright_year, isbn``."""
    layout = cut_layout(clean_lines(read_dump_lines(spark, tables_dir)))
    return markers.catalogue(load_books(spark, tables_dir), markers.book_markers(layout))


def current_file_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current registration per manifest path, with a normalised corpus
    and whether the path has landed lines; written as table ``file_registry``."""
    return write_table(file_registry(read_dump_files(spark, tables_dir),
                                     read_dump_lines(spark, tables_dir)), "file_registry")


# DuckDB SQL stating the ingest directly: join each file's distinct lines in
# order, clean the whole text once and split it at every marker.
BOOKS_CTE_SQL = r"""
lines AS (SELECT DISTINCT file, line_no, line FROM dump_lines),
file_texts AS (
  SELECT file,
         regexp_replace(lower(string_agg(coalesce(line, ''), ' ' ORDER BY line_no)),
                        '[^a-z0-9.!?\t\n\x0B\f\r ]', '', 'g') AS text
  FROM lines GROUP BY file),
file_parts AS (
  SELECT file, regexp_split_to_array(text, 'isbn|copyright [0-9]{4}') AS parts FROM file_texts),
books AS (
  SELECT file, book_no, book FROM (
    SELECT file, (generate_subscripts(parts, 1) - 1)::BIGINT AS book_no, unnest(parts) AS book
    FROM file_parts)
  WHERE trim(book, ' ') <> '')
"""

INGEST_BOOKS_SQL = "WITH " + BOOKS_CTE_SQL + "SELECT file, book_no, book FROM books"

INGEST_BOOKS_FOLDED_SQL = INGEST_BOOKS_SQL.replace(
    "lower(string_agg(coalesce(line, ''), ' ' ORDER BY line_no))",
    "translate(lower(string_agg(coalesce(line, ''), ' ' ORDER BY line_no)), "
    "'àáâãäåèéêëìíîïòóôõöùúûüýÿ', 'aaaaaaeeeeiiiiooooouuuuyy')")

INGEST_BOOKS_CAPPED_SQL = INGEST_BOOKS_SQL.replace(
    "lines AS (SELECT DISTINCT file, line_no, line FROM dump_lines)",
    "lines AS (SELECT file, line_no, line FROM (SELECT *, row_number() OVER "
    "(PARTITION BY file ORDER BY line_no) AS rn FROM (SELECT DISTINCT file, line_no, line "
    "FROM dump_lines)) WHERE rn <= 80000)")

DISTINCT_LINES_SQL = r"""
SELECT file, line_no, line,
       (row_number() OVER (PARTITION BY file ORDER BY line_no) - 1)::BIGINT AS line_index
FROM (SELECT DISTINCT file, line_no, line FROM dump_lines)
"""

FILE_REGISTRY_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY registered_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS registrations
  FROM dump_files)
SELECT path, file_id,
       CASE WHEN lower(trim(corpus)) = '' THEN NULL ELSE lower(trim(corpus)) END AS corpus,
       registered_at, registrations::BIGINT AS registrations,
       path IN (SELECT DISTINCT file FROM dump_lines) AS has_lines
FROM ranked WHERE rn = 1
"""

INGEST_QUALITY_SQL = "WITH " + BOOKS_CTE_SQL + r""",
raw AS (SELECT file, count(*) AS rows, min(landed_at) AS first_landed_at,
               max(landed_at) AS last_landed_at FROM dump_lines GROUP BY file),
dl AS (SELECT file, count(*) AS distinct_lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
              count(*) FILTER (WHERE regexp_full_match(line, '[\t\n\x0B\f\r ]*')) AS blank_lines
       FROM lines GROUP BY file),
mk AS (SELECT file, (len(parts) - 1)::BIGINT AS markers FROM file_parts),
bk AS (SELECT file, count(*) AS books FROM books GROUP BY file)
SELECT raw.file, raw.rows::BIGINT AS rows, dl.distinct_lines::BIGINT AS distinct_lines,
       (raw.rows - dl.distinct_lines)::BIGINT AS repeated_rows, dl.null_lines::BIGINT AS null_lines,
       dl.blank_lines::BIGINT AS blank_lines, coalesce(mk.markers, 0)::BIGINT AS markers,
       coalesce(bk.books, 0)::BIGINT AS books, first_landed_at, last_landed_at,
       raw.file IN (SELECT path FROM dump_files) AS registered
FROM raw JOIN dl USING (file) LEFT JOIN mk USING (file) LEFT JOIN bk USING (file)
"""

# Lines are cleaned one by one and joined by a character that cleaned text never holds, so
# that a year on the next line can be told from one on the same line.
FILE_MARKER_KINDS_SQL = r"""
WITH lines AS (SELECT DISTINCT file, line_no, line FROM dump_lines),
texts AS (
  SELECT file, string_agg(regexp_replace(lower(coalesce(line, '')), '[^a-z0-9.!?\t\n\x0B\f\r ]',
                                         '', 'g'), chr(1) ORDER BY line_no) AS text
  FROM lines GROUP BY file)
SELECT file, len(regexp_extract_all(text, 'isbn'))::BIGINT AS isbn_cuts,
       len(regexp_extract_all(text, 'copyright [0-9]{4}'))::BIGINT AS same_line_year_cuts,
       len(regexp_extract_all(text, 'copyright\x01[0-9]{4}'))::BIGINT AS spanning_year_cuts
FROM texts
"""

BOOK_CATALOGUE_SQL = "WITH " + BOOKS_CTE_SQL + r""",
cuts AS (SELECT file, regexp_extract_all(text, 'isbn|copyright [0-9]{4}') AS found FROM file_texts),
named AS (
  SELECT file, book_no, CASE WHEN book_no > 0 THEN found[book_no] END AS cut,
         list_filter(string_split_regex(regexp_replace(book, '[.!?]', '', 'g'),
                                        '[\t\n\x0B\f\r ]+'), lambda w: w <> '')[1:3] AS words
  FROM books JOIN cuts USING (file))
SELECT file, book_no, split_part(cut, ' ', 1) AS marker,
       CASE WHEN cut <> 'isbn' THEN right(cut, 4)::INT END AS copyright_year,
       CASE WHEN cut = 'isbn' THEN
         list_filter(words, lambda w: regexp_full_match(w, '[0-9]{13}|[0-9]{9}[0-9x]'))[1] END AS isbn
FROM named
"""


def ingest_text_dumps(spark: SparkSession, paths: str | list[str], fold: bool = False,
                      max_lines: int | None = None) -> DataFrame:
    """Books straight from plain-text dump files: ``file, book_no, book``."""
    from quire.sources.text_files import read_text_dumps
    return books_from_lines(read_text_dumps(spark, paths), fold=fold, max_lines=max_lines)
