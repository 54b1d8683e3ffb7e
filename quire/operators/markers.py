"""What stood where a dump file was cut into books: ISBN markers and copyright years.

All functions read the line layout that the books are cut from
(``segment.cut_layout``), so they count exactly the cuts that the books have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import MARKER, strip_end_marks

_SAME_LINE_YEAR = r"copyright [0-9]{4}"
# A 10 or 13 digit number among the first three words of a text without end marks.
_EARLY_ISBN = r"^\s*(?:\S+\s+){0,2}?([0-9]{13}|[0-9]{9}[0-9x])(?!\S)"


def marker_kinds(layout: DataFrame) -> DataFrame:
    """``file, isbn_cuts, same_line_year_cuts, spanning_year_cuts`` per file."""
    isbn, year = (F.regexp_count("text", F.lit(m)) for m in ("isbn", _SAME_LINE_YEAR))
    counts = layout.select("file", isbn.alias("isbn"), year.alias("year"), "line_cuts")
    return counts.groupBy("file").agg(
        F.sum("isbn").cast("bigint").alias("isbn_cuts"),
        F.sum("year").cast("bigint").alias("same_line_year_cuts"),
        F.sum(F.col("line_cuts") - F.col("isbn") - F.col("year")).cast("bigint")
        .alias("spanning_year_cuts"))


def book_markers(layout: DataFrame) -> DataFrame:
    """``file, book_no, marker, copyright_year``: the cut before each book but a file's first.

    A year that begins a line after one that ends in ``copyright`` belongs to the
    cut before that line's first book.
    """
    spans = F.col("prev_ends_cr") & F.col("starts_year")
    found = F.transform(
        F.regexp_extract_all("text", F.lit(MARKER), 0),
        lambda m, i: F.struct((F.col("first_book") + i + 1).alias("book_no"), m.alias("cut")))
    spanning = F.when(spans, F.array(F.struct(
        F.col("first_book").alias("book_no"), F.substring("text", 1, 4).alias("cut")))).otherwise(
        F.array().cast("array<struct<book_no:bigint,cut:string>>"))
    cuts = layout.select("file", F.explode(F.concat(spanning, found)).alias("c")).select("file", "c.*")
    return cuts.select(
        "file", "book_no", F.when(F.col("cut") == "isbn", "isbn").otherwise("copyright").alias("marker"),
        F.when(F.col("cut") != "isbn", F.substring("cut", -4, 4).cast("int")).alias("copyright_year"))


def catalogue(books: DataFrame, markers: DataFrame) -> DataFrame:
    """``file, book_no, marker, copyright_year, isbn`` of every book.

    ``isbn`` is the first number of 10 or 13 digits among the first three words of a
    book that follows an ISBN marker; check digits are not tested.
    """
    number = F.regexp_extract(strip_end_marks("book"), _EARLY_ISBN, 1)
    named = books.select("file", "book_no", F.nullif(number, F.lit("")).alias("number"))
    return named.join(markers, ["file", "book_no"], "left").select(
        "file", "book_no", "marker", "copyright_year",
        F.when(F.col("marker") == "isbn", F.col("number")).alias("isbn"))
