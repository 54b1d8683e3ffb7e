"""Word, sentence, cleaning and segmentation rules on small hand-built rows."""

import time

import pytest
from pyspark.sql import functions as F

from quire.functions import text as tx
from quire.operators import segment, stats


def one_col(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("raw, plain, folded", [
    ("Café, ÉTÉ!", "caf t!", "cafe ete!"),
    ("Don't self-help", "dont selfhelp", "dont selfhelp"),
    ("garçon niño", "garon nio", "garon nio"),
    ("a - b", "a  b", "a  b"),
    ("Tab\there\r", "tab\there\r", "tab\there\r"),
    ("no break　space", "nobreakspace", "nobreakspace"),
])
def test_cleaning(spark, raw, plain, folded):
    row = one_col(spark, [raw]).select(tx.clean_text("t").alias("a"),
                                       tx.clean_text("t", fold=True).alias("b")).first()
    assert (row["a"], row["b"]) == (plain, folded)


def test_cleaning_takes_about_as_long_as_a_search_for_end_marks(spark):
    def seconds(pattern):
        search = spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern).matcher(
            "only plain words " * 100_000)
        times = []
        for _ in range(8):
            start = time.perf_counter()
            assert not search.reset().find()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(tx._DELETED_BY_CLEANING) < 8 * seconds("[.!?]")


def test_cleaning_is_idempotent(spark):
    df = one_col(spark, ["Ünïcode — “quotes” and ß!", "plain text. ok?"])
    once = df.select(tx.clean_text("t").alias("t"))
    twice = once.select(tx.clean_text("t").alias("t"))
    assert once.collect() == twice.collect()


WORDS_AND_SENTENCES = [
    # book, W1 count, S1 count, S2 pieces, W3 lengths
    ("a b. c.", 3, 2, ["a b", "c"], [2, 1]),
    ("a b . c . ", 5, 2, ["a b", "c", ""], [2, 1, 1]),
    ("a.b  c . ", 3, 2, ["a", "b  c", ""], [1, 2, 1]),
    ("wait... what?!", 2, 2, ["wait", "", "", "what"], [1, 1, 1, 1]),
    ("...", 1, 0, [], []),
    (".a", 1, 1, ["", "a"], [1, 1]),
    ("a.\n", 1, 1, ["a", ""], [1, 1]),
    ("\t", 0, 0, [""], [1]),
    ("", 0, 0, [""], [1]),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("book, w1, s1, pieces, lengths", WORDS_AND_SENTENCES)
def test_words_and_sentences(spark, book, w1, s1, pieces, lengths):
    df = one_col(spark, [book], "book")
    row = df.select(tx.w1_count("book").alias("w1"), tx.s1_count("book").alias("s1"),
                    tx.s2_pieces("book").alias("p")).first()
    assert (row["w1"], row["s1"], row["p"]) == (w1, s1, pieces)
    if pieces is not None:
        got = (stats.sentence_lengths(df.withColumn("file", F.lit("f"))
                                      .withColumn("book_no", F.lit(0)))
               .orderBy("sentence_no").collect())
        assert [r["word_count"] for r in got] == lengths


def test_w2_words_and_tokens(spark):
    df = one_col(spark, ["a.b  c . "], "book").withColumn("file", F.lit("f")).withColumn(
        "book_no", F.lit(0))
    assert [r["word"] for r in stats.explode_words(df).orderBy("pos").collect()] == ["ab", "c"]
    assert df.select(tx.w4_tokens("book")).first()[0] == ["a.b", "", "c", "."]
    assert one_col(spark, ["\t\t"]).select(tx.w4_tokens("t")).first()[0] == []


# A seven-line file: a preface, a marker spanning two lines, a five-digit
# year, adjacent markers and a near miss.
SMALL_FILE = [
    "Preface.",
    "ISBN 123 A Dragon!",
    "Copyright",
    "20145 Café time.",
    "isbnisbn",
    "Copyright © 2015 stays.",
    "Copyright, 1999 End",
]
SMALL_BOOKS = [
    (0, "preface. "),
    (1, " 123 a dragon! "),
    (2, "5 caf time. "),
    (4, " copyright  2015 stays. "),
    (5, " end"),
]


def lines_df(spark, files):
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


@pytest.mark.parametrize("chunk_lines, super_bits", [(1, 1), (1, 10), (2, 1), (4, 0), (1 << 12, 10)])
def test_small_file_books(spark, chunk_lines, super_bits):
    books = segment.books_from_lines(lines_df(spark, {"f": SMALL_FILE}), chunk_lines=chunk_lines,
                                     super_bits=super_bits)
    got = sorted((r["book_no"], r["book"]) for r in books.collect())
    assert got == SMALL_BOOKS


def test_small_file_summary(spark):
    books = segment.books_from_lines(lines_df(spark, {"f": SMALL_FILE}))
    row = stats.corpus_summary(books).first()
    assert (row["books"], row["total_words"], row["total_sentences"], row["distinct_words"]) == (
        5, 11, 5, 11)
    assert row["mean_words_per_sentence"] == pytest.approx(15 / 9)
    assert row["median_words_per_sentence"] == 1


def test_capped_lines_cut_the_spanning_marker(spark):
    books = segment.books_from_lines(lines_df(spark, {"f": SMALL_FILE}), max_lines=3)
    got = sorted((r["book_no"], r["book"]) for r in books.collect())
    assert got == [(0, "preface. "), (1, " 123 a dragon! copyright")]


def test_books_never_span_files_and_duplicates_stay(spark):
    books = segment.books_from_lines(lines_df(spark, {"f": SMALL_FILE, "g": SMALL_FILE}))
    assert books.count() == 10
    from quire.operators.series import word_count_series
    series = sorted(tuple(r) for r in word_count_series(books).collect())
    assert [wc for _, wc in series] == [2, 6, 6, 6, 2]


def test_repeats_gaps_nulls_and_late_rows(spark):
    rows = [("f", 10, "Hello"), ("f", 30, None), ("f", 20, "isbn world"),
            ("f", 10, "Hello"), ("f", 5, "é")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = sorted((r["book_no"], r["book"]) for r in segment.books_from_lines(df).collect())
    # Joined: "" + " hello" + " isbn world" + " " -> cut at isbn.
    assert got == [(0, " hello "), (1, " world ")]


def test_empty_input_gives_no_books(spark):
    df = spark.createDataFrame([], "file string, line_no bigint, line string")
    assert segment.books_from_lines(df).count() == 0
    assert stats.corpus_summary(segment.books_from_lines(df)).first()["books"] == 0


def test_line_numbering_with_small_chunks(spark):
    rows = [("f", n, str(n)) for n in (3, 9, 10, 11, 40, 41, 100)] + [("g", 5, "x"), ("f", 9, "9")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = sorted((r["file"], r["line_no"], r["line_index"])
                 for r in segment.number_lines(df, chunk_lines=2, super_bits=1).collect())
    assert got == [("f", 3, 0), ("f", 9, 1), ("f", 10, 2), ("f", 11, 3), ("f", 40, 4),
                   ("f", 41, 5), ("f", 100, 6), ("g", 5, 0)]


def test_text_files_round_trip(spark):
    import os
    import tempfile
    from quire.plans.ingest import ingest_text_dumps
    from quire.sources.text_files import read_text_dumps
    folder = tempfile.mkdtemp(prefix="quire-text-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(SMALL_FILE) + "\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("\r\n".join(["x ISBN y", "z"] * 3000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_dumps(spark, folder)
        b = sorted((r["line_no"], r["line"]) for r in lines.collect() if r["file"].endswith("b.txt"))
        assert b == [(i, "x ISBN y" if i % 2 == 0 else "z") for i in range(6000)]
        books = ingest_text_dumps(spark, os.path.join(folder, "a.txt"))
        assert sorted((r["book_no"], r["book"]) for r in books.collect()) == SMALL_BOOKS
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
