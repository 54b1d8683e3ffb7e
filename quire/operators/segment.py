"""From landed lines to books, without ever joining a whole file in one place.

A dump file is many books run together. Conceptually its lines are joined
with one space in line order, the text is cleaned, and the result is cut at
every book marker (``isbn`` or ``copyright`` plus a space and four digits);
piece ``k`` of the file is book ``k``.

Joining a file on one machine does not scale: one file may hold a third of
all rows. Instead the work is spread over chunks of consecutive line
numbers, ``(file, line_no div chunk_lines)``, each at most ``chunk_lines``
lines however sparse or skewed the numbering is:

1. Lines are cleaned one by one (cleaning is per character, so it commutes
   with joining) and dealt by chunk.
2. The distinct lines of each chunk are joined, in line order, with one space.
3. A small per-chunk table carries the chunk's marker total and its edges to the
   neighbouring chunks, and a running sum over it gives each chunk's offset in the
   file. This table has one row per chunk, so it is thousands of times smaller than
   the lines.
4. Each chunk's text is cut at its markers; piece ``p`` belongs to book
   ``offset + p``.
5. The pieces of each book, one per chunk, are concatenated.

A marker can span two chunks only one way: a chunk's text ends in ``copyright``
and the next starts with four digits (the join space is the marker's space). That
case is repaired from the neighbours in step 3.

Audits of the markers need the lines themselves: ``cut_layout`` gives every line the
number of its first book, by the same steps with windows inside each chunk.

The books come out hash-partitioned by ``(file, book_no)``, so per-book
statistics downstream need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import MARKER, clean_text

# Lines per numbering chunk. Bounds the rows any one window task sorts.
DEFAULT_CHUNK_LINES = 1 << 12
# Chunks per run in the chunk table's own two-level numbering (2**bits).
DEFAULT_SUPER_BITS = 10

# Stands in for a marker that spans two chunks; cleaned text never holds it.
_SPAN_CUT = "\u0001"
_ENDS_WITH_COPYRIGHT = r"copyright\z"
_STARTS_WITH_YEAR = r"^[0-9]{4}"


def _chunk_bits(chunk_lines: int) -> int:
    """Chunks are powers of two so that ``chunk`` is a shift of a non-null
    column, which Spark knows is never null."""
    bits = int(chunk_lines).bit_length() - 1
    if chunk_lines < 1 or (1 << bits) != chunk_lines:
        raise ValueError("chunk_lines must be a power of two")
    return bits


def chunked_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``lines`` with their ``chunk``, hash-partitioned by ``(file, chunk)``.

    Rows without a file or line number cannot be placed and are left out; the null
    checks are explicit so that every branch reading these rows plans the same
    shuffle and Spark computes it once.
    """
    return (lines
            .where(F.col("file").isNotNull() & F.col("line_no").isNotNull())
            .withColumn("chunk", F.shiftright("line_no", _chunk_bits(chunk_lines)))
            .where(F.col("chunk").isNotNull())
            .repartition("file", "chunk"))


def distinct_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per ``(file, line_no)``, repeated deliveries dropped.

    The rows keep the layout of ``chunked_lines``, which the numbering windows need,
    so the deduplication and the windows share one shuffle.
    """
    return chunked_lines(lines, chunk_lines).dropDuplicates(["file", "chunk", "line_no"])


def _run_of(order: str, bits: int) -> Column:
    """The run of ``2**bits`` consecutive values that ``order`` falls into.

    Never null, so that a join on it adds no null filter below the shuffle of
    the lines, and all branches read that one shuffle.
    """
    return F.coalesce(F.shiftright(order, bits), F.lit(0))


def running_total_before(per_chunk: DataFrame, order: str, value: str, out: str,
                         super_bits: int = DEFAULT_SUPER_BITS) -> DataFrame:
    """``file, <order>, <out>``: per file, the sum of ``value`` over rows
    with a smaller ``order``. Two levels: windows within runs of
    ``2**super_bits`` consecutive ``order`` values, plus one row per run."""
    pc = per_chunk.withColumn("_super", _run_of(order, super_bits))
    w = Window.partitionBy("file", "_super").orderBy(order)
    local = pc.withColumn("_local", F.coalesce(
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    runs = pc.groupBy("file", "_super").agg(F.sum(value).alias("_run"))
    runs = runs.select("file", "_super", F.coalesce(F.sum("_run").over(
        Window.partitionBy("file").orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_runs_before"))
    return (local.join(runs, ["file", "_super"])
            .select("file", order, (F.col("_runs_before") + F.col("_local")).alias(out)))


def number_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                 super_bits: int = DEFAULT_SUPER_BITS) -> DataFrame:
    """Distinct lines with ``line_index``, the 0-based rank of ``line_no``
    within its file.

    Row numbers inside each chunk plus the number of lines in earlier
    chunks of the file, itself counted in two levels.
    """
    dl = distinct_lines(lines.select("file", "line_no", "line"), chunk_lines)
    in_chunk = Window.partitionBy("file", "chunk").orderBy("line_no")
    local = dl.withColumn("rn", F.row_number().over(in_chunk))
    per_chunk = dl.groupBy("file", "chunk").agg(F.count(F.lit(1)).alias("n"))
    offsets = running_total_before(per_chunk, "chunk", "n", "lines_before", super_bits)
    return (local.join(offsets, ["file", "chunk"])
            .select("file", "line_no", "line",
                    (F.col("lines_before") + F.col("rn") - 1).cast("bigint").alias("line_index")))


def _chunk_context(per_chunk: DataFrame, super_bits: int = DEFAULT_SUPER_BITS) -> DataFrame:
    """For each chunk: whether the previous chunk's last line ends in
    ``copyright``, whether the next chunk's first line starts with a year,
    whether it is the file's first chunk, and the cuts in earlier chunks.

    The chunk table is numbered the same two-level way as the lines: a
    window inside runs of ``2**super_bits`` consecutive chunks, plus a table
    with one row per run, so no window sorts more than one run of chunks
    or one file's runs, however large a file is.
    """
    pc = per_chunk.withColumn("super", _run_of("chunk", super_bits))
    w = Window.partitionBy("file", "super").orderBy("chunk")
    local = (pc
             .withColumn("crn", F.row_number().over(w))
             .withColumn("prev_last", F.lag("last_ends_cr").over(w))
             .withColumn("next_first", F.lead("first_starts_year").over(w)))
    local = local.withColumn(
        "edge", (F.col("last_ends_cr") & F.coalesce("next_first", F.lit(False))).cast("int"))
    local = local.withColumn("cuts_before", F.coalesce(
        F.sum(F.col("inner_cuts") + F.col("edge")).over(
            w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_super = local.groupBy("file", "super").agg(
        F.min_by("first_starts_year", "chunk").alias("s_first"),
        F.max_by("last_ends_cr", "chunk").alias("s_last"),
        F.sum(F.col("inner_cuts") + F.col("edge")).alias("s_cuts"))
    ws = Window.partitionBy("file").orderBy("super")
    supers = (per_super
              .withColumn("prev_s_last", F.lag("s_last").over(ws))
              .withColumn("next_s_first", F.lead("s_first").over(ws))
              .withColumn("is_first_super", F.lag("super").over(ws).isNull()))
    supers = supers.withColumn(
        "s_edge", (F.col("s_last") & F.coalesce("next_s_first", F.lit(False))).cast("int"))
    supers = supers.select(
        "file", "super", "prev_s_last", "next_s_first", "is_first_super",
        F.coalesce(F.sum(F.col("s_cuts") + F.col("s_edge")).over(
            ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("s_cuts_before"))
    first_in_run = F.col("crn") == 1
    return (local.join(supers, ["file", "super"])
            .select("file", "chunk",
                    F.when(first_in_run, F.col("prev_s_last")).otherwise(F.col("prev_last"))
                    .alias("prev_last_ends_cr"),
                    F.coalesce("next_first", "next_s_first").alias("next_first_starts_year"),
                    (first_in_run & F.col("is_first_super")).alias("is_first_chunk"),
                    (F.col("s_cuts_before") + F.col("cuts_before")).alias("chunk_cuts_before")))


def cut_layout(cleaned: DataFrame, marker: str = MARKER,
               super_bits: int = DEFAULT_SUPER_BITS) -> DataFrame:
    """Per line, the book number of its first piece and whether its edges belong to a
    line-spanning marker."""
    in_chunk = Window.partitionBy("file", "chunk").orderBy("line_no")
    before_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, -1)

    flagged = (cleaned
               .withColumn("ends_cr", F.col("text").rlike(_ENDS_WITH_COPYRIGHT))
               .withColumn("starts_year", F.col("text").rlike(_STARTS_WITH_YEAR))
               .withColumn("own_cuts", F.regexp_count("text", F.lit(marker))))
    local = (flagged
             .withColumn("rn", F.row_number().over(in_chunk))
             .withColumn("prev_ends_cr", F.lag("ends_cr").over(in_chunk))
             .withColumn("next_starts_year", F.lead("starts_year").over(in_chunk)))
    # A spanning marker is charged to the earlier of its two lines.
    local = local.withColumn(
        "span_cut",
        (F.col("ends_cr") & F.coalesce("next_starts_year", F.lit(False))).cast("int"))
    local = local.withColumn("line_cuts", F.col("own_cuts") + F.col("span_cut"))
    local = local.withColumn(
        "cuts_before", F.coalesce(F.sum("line_cuts").over(before_in_chunk), F.lit(0)))

    # One row per chunk; grouping keeps the (file, chunk) layout, no shuffle.
    per_chunk = local.groupBy("file", "chunk").agg(
        F.min_by("starts_year", "line_no").alias("first_starts_year"),
        F.max_by("ends_cr", "line_no").alias("last_ends_cr"),
        F.sum("line_cuts").alias("inner_cuts"))
    chunks = _chunk_context(per_chunk, super_bits)

    is_first_in_chunk = F.col("rn") == 1
    return (local.join(chunks, ["file", "chunk"])
            .select(
                "file", "chunk", "line_no", "text", "ends_cr", "starts_year",
                F.when(is_first_in_chunk, F.coalesce("prev_last_ends_cr", F.lit(False)))
                 .otherwise(F.col("prev_ends_cr")).alias("prev_ends_cr"),
                F.coalesce("next_starts_year", "next_first_starts_year", F.lit(False))
                 .alias("next_starts_year"),
                (is_first_in_chunk & F.col("is_first_chunk")).alias("is_file_start"),
                (F.col("chunk_cuts_before") + F.col("cuts_before")).cast("bigint").alias("first_book"),
                (F.col("own_cuts") + F.coalesce(
                    F.col("ends_cr") & F.coalesce("next_starts_year", "next_first_starts_year"),
                    F.lit(False)).cast("int")).alias("line_cuts")))


def _cut_text(prev_ends_cr: Column, next_starts_year: Column) -> Column:
    """The chunk's share of the joined text, ready to be cut.

    Normally the join space followed by the chunk's text. If the marker spans from
    the previous line, the space and the four digits belong to it and go.
    If it spans into the next line, the trailing ``copyright`` becomes a
    cut of its own.
    """
    text = F.col("text")
    head = (F.when(prev_ends_cr & F.col("starts_year"), F.expr("substring(text, 5)"))
            .when(F.col("is_file_start"), text)
            .otherwise(F.concat(F.lit(" "), text)))
    return F.when(next_starts_year & F.col("ends_cr"),
                  F.regexp_replace(head, _ENDS_WITH_COPYRIGHT, _SPAN_CUT)).otherwise(head)


def chunk_texts(chunked: DataFrame) -> DataFrame:
    """``file, chunk, text``: the distinct lines of each chunk, joined with one space.

    ``chunked`` holds cleaned lines (``file, chunk, line_no, text``). The lines of a
    chunk are ordered by number alone, within its own row.
    """
    lines = chunked.groupBy("file", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    once = F.filter("lines", lambda line, i: ~line["line_no"].eqNullSafe(
        F.get("lines", i - 1)["line_no"]))
    return lines.select("file", "chunk", F.array_join(
        F.transform(once, lambda line: line["text"]), " ").alias("text"))


def books_from_chunks(texts: DataFrame, marker: str = MARKER,
                      super_bits: int = DEFAULT_SUPER_BITS) -> DataFrame:
    """Steps 3 to 5: cut each chunk's text and assemble the books.

    Returns ``file, book_no, book`` with empty and space-only books dropped; other
    books stay untrimmed.
    """
    edges = texts.withColumns({
        "ends_cr": F.endswith("text", F.lit("copyright")),
        "starts_year": F.substring("text", 1, 4).rlike(_STARTS_WITH_YEAR)})
    context = _chunk_context(edges.select(
        "file", "chunk", F.col("starts_year").alias("first_starts_year"),
        F.col("ends_cr").alias("last_ends_cr"),
        F.regexp_count("text", F.lit(marker)).alias("inner_cuts")), super_bits)
    laid_out = edges.join(context, ["file", "chunk"]).withColumnRenamed(
        "is_first_chunk", "is_file_start")
    cut = F.split(_cut_text(F.coalesce("prev_last_ends_cr", F.lit(False)),
                            F.coalesce("next_first_starts_year", F.lit(False))),
                  f"{marker}|{_SPAN_CUT}", -1)
    pieces = (laid_out
              .select("file", "chunk", "chunk_cuts_before", F.posexplode(cut).alias("p", "part"))
              .where(F.col("part") != "")
              .select("file", "chunk", (F.col("chunk_cuts_before") + F.col("p")).cast("bigint")
                      .alias("book_no"), "part"))
    books = (pieces.groupBy("file", "book_no")
             .agg(F.array_join(
                 F.transform(F.array_sort(F.collect_list(F.struct("chunk", "part"))),
                             lambda s: s["part"]), "").alias("book")))
    return books.where(F.trim("book") != "")


def cleaned_chunks(lines: DataFrame, fold: bool = False,
                   chunk_lines: int = DEFAULT_CHUNK_LINES,
                   max_lines: int | None = None) -> DataFrame:
    """Chunked, cleaned lines, repeated deliveries included: ``file, chunk, line_no, text``.

    A null line reads as empty. Cleaning runs before the shuffle, so that every line
    is cleaned once, whatever reads the shuffled lines, and fewer bytes move. With
    ``max_lines``, each file keeps only its first ``max_lines`` distinct lines by line
    number.
    """
    src = lines.select("file", "line_no", "line")
    if max_lines is not None:
        src = (number_lines(src, chunk_lines).where(F.col("line_index") < max_lines)
               .select("file", "line_no", "line"))
    text = clean_text(F.coalesce(F.col("line"), F.lit("")), fold=fold)
    return chunked_lines(src.select("file", "line_no", text.alias("text")), chunk_lines)


def clean_lines(lines: DataFrame, fold: bool = False,
                chunk_lines: int = DEFAULT_CHUNK_LINES,
                max_lines: int | None = None) -> DataFrame:
    """``cleaned_chunks`` with each line once, however often it was delivered."""
    return (cleaned_chunks(lines, fold, chunk_lines, max_lines)
            .dropDuplicates(["file", "chunk", "line_no"])
            .select("file", "chunk", "line_no", "text"))


def marker_counts(laid_out: DataFrame) -> DataFrame:
    """``file, markers``: marker matches the ingest cuts at in each file."""
    return laid_out.groupBy("file").agg(F.sum("line_cuts").cast("bigint").alias("markers"))


def books_from_lines(lines: DataFrame, fold: bool = False, marker: str = MARKER,
                     chunk_lines: int = DEFAULT_CHUNK_LINES,
                     max_lines: int | None = None,
                     super_bits: int = DEFAULT_SUPER_BITS) -> DataFrame:
    """The whole ingest: landed lines (``file, line_no, line``) to books.

    Repeated deliveries count once; a null line reads as empty. With
    ``max_lines``, each file keeps only its first ``max_lines`` distinct
    lines by line number.
    """
    chunked = cleaned_chunks(lines, fold, chunk_lines, max_lines)
    return books_from_chunks(chunk_texts(chunked), marker, super_bits)
