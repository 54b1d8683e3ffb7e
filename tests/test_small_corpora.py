"""Jobs on small corpora whose results can be worked out by hand."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quire.functions.lexicon import lexicon_from_table
from quire.functions.text import s2_pieces, w4_tokens
from quire.operators import genres as g
from quire.operators import series, stats, topics
from quire.operators.topics import TopicModel, dominant_topic, training_partitions
from quire.plans import reports, statistics
from quire.plans.topics import genre_profile
from quire.sources.warehouse import export_table, read_export, read_table, write_table

LEXICON = [("Sea", ["ship", "sea"]), ("Art", ["art"])]
BOOKS = [("a", 0, "the ship. the party"), ("a", 1, "art art"), ("b", 0, "a party"), ("b", 1, "x")]


@pytest.fixture()
def books(spark):
    return spark.createDataFrame(BOOKS, "file string, book_no bigint, book string")


def write_tables(spark, folder, lines, keywords=(("Sea", 1, "ship"),), files=()):
    spark.createDataFrame(lines, "file string, line_no bigint, line string, landed_at timestamp"
                          ).write.parquet(f"{folder}/dump_lines.parquet")
    spark.createDataFrame(keywords, "genre string, priority int, keyword string").write.parquet(
        f"{folder}/genre_keywords.parquet")
    spark.createDataFrame(files, "file_id bigint, path string, corpus string, "
                                 "registered_at timestamp").write.parquet(
        f"{folder}/dump_files.parquet")
    return str(folder)


def test_one_book_has_no_topics(spark, books):
    model = TopicModel(books.where("file = 'a' and book_no = 0"))
    assert model.term_weights().count() == 0
    weights = model.mixtures().collect()
    assert sorted(r["topic_id"] for r in weights) == list(range(15))
    assert {r["weight"] for r in weights} == {0.0}
    assert dominant_topic(model.mixtures()).count() == 0


def test_training_partitions_follow_the_books():
    assert training_partitions(10) == 16
    assert training_partitions(1_000_000) == 1000


def test_large_lexicon(spark, books):
    rows = [("Many", 2, f"word{i:05d}") for i in range(6000)] + [("Sea", 1, "ship")]
    lexicon = lexicon_from_table(spark.createDataFrame(
        rows, "genre string, priority int, keyword string"))
    more = books.withColumn("book", F.when(F.col("book") == "x", "a word05999").otherwise(
        F.col("book")))
    got = {(r["file"], r["book_no"]): r["genre"] for r in g.label_genres(more, lexicon).collect()}
    assert got == {("a", 0): "Sea", ("a", 1): "Unknown", ("b", 0): "Unknown", ("b", 1): "Many"}


def test_keyword_hits_and_agreement(spark, books):
    hits = {tuple(r) for r in g.keyword_hits(books, LEXICON).collect()}
    assert hits == {("Sea", "ship", 1, 1), ("Sea", "sea", 0, 0), ("Art", "art", 3, 2)}
    agreement = {tuple(r) for r in g.label_agreement(books, LEXICON).collect()}
    assert agreement == {("Sea", 1, 0, 0), ("Art", 1, 1, 0), ("Unknown", 1, 0, 1)}


def test_top_words_and_bars(spark, books):
    top = {tuple(r) for r in g.genre_top_words(books, LEXICON, 1).collect()}
    assert top == {("Sea", 1, "the", 2), ("Art", 1, "art", 2), ("Unknown", 1, "x", 1)}
    bars = g.genre_bars(g.genre_counts(g.label_genres(books, LEXICON))).collect()
    assert [tuple(r) for r in bars] == [("Art", 2, "Art!"), ("Sea", 1, "Sea!"),
                                        ("Unknown", 1, "Unknown!")]


def test_word_bars(spark, books):
    bars = series.word_frequency_bars(stats.word_frequencies(books)).collect()
    assert [tuple(r) for r in bars] == [
        ("art", 2, "art!"), ("party", 2, "party!"), ("the", 2, "the!"), ("a", 1, "a!"),
        ("ship", 1, "ship!"), ("x", 1, "x!")]


def test_topic_reports(spark, books):
    mixtures = spark.createDataFrame(
        [(f, n, t, w) for (f, n, _), own in zip(BOOKS, [(1.0, 0.0), (0.5, 0.5), (0.25, 0.75), (0.0, 0.0)])
         for t, w in enumerate(own)], "file string, book_no bigint, topic_id int, weight double")
    placed = {tuple(r) for r in series.topic_series(books, mixtures).collect()}
    assert placed == {(0, 0, 1.0), (0, 1, 0.0), (1, 0, 0.5), (1, 1, 0.5), (2, 0, 0.25), (2, 1, 0.75),
                      (3, 0, 0.0), (3, 1, 0.0)}
    profile = {tuple(r) for r in genre_profile(g.label_genres(books, LEXICON), mixtures).collect()}
    assert profile == {("Sea", 0, 1, 1.0), ("Sea", 1, 1, 0.0), ("Art", 0, 2, 0.375),
                       ("Art", 1, 2, 0.625), ("Unknown", 0, 1, 0.0), ("Unknown", 1, 1, 0.0)}
    terms = spark.createDataFrame([(0, 0, "a", 0.2), (0, 1, "b", 0.4), (0, 2, "c", 0.4)],
                                  "topic_id int, term_id int, term string, weight double")
    assert [tuple(r) for r in topics.topic_top_terms(terms, 2).orderBy("rank").collect()] == [
        (0, 1, 1, "b", 0.4), (0, 2, 2, "c", 0.4)]


def test_term_counts(spark, books):
    vocabulary = spark.createDataFrame([(0, "art"), (1, "party")], "term_id int, term string")
    got = {tuple(r) for r in topics.term_counts(topics.tokenize(books), vocabulary).collect()}
    assert got == {("a", 0, 1, 1), ("a", 1, 0, 2), ("b", 0, 1, 1)}


def test_empty_sentences_can_be_left_out(spark):
    book = spark.createDataFrame([("a", 0, "one two..three")], "file string, book_no bigint, book string")
    lengths = stats.sentence_lengths(book)
    assert tuple(stats.sentence_length_stats(lengths).first()) == (3, pytest.approx(4 / 3), 1)
    assert tuple(stats.sentence_length_stats(lengths, drop_empty=True).first()) == (2, 1.5, 1)


def test_long_runs_take_linear_time(spark):
    text = "one." + "." * 1_000_000 + " " * 1_000_000 + "two . \n\t "
    row = spark.createDataFrame([(text,)], "t string").select(
        F.size(s2_pieces("t")).alias("pieces"), F.size(w4_tokens("t")).alias("tokens")).first()
    assert row["pieces"] == 1_000_003
    assert row["tokens"] == 1_000_002


def test_summary_by_corpus(spark, tmp_path):
    noon = dt.datetime(2026, 3, 2, 12)
    lines = [("a", 0, "One two. Two", noon), ("b", 0, "Three", noon), ("c", 0, "four four", noon)]
    folder = write_tables(spark, tmp_path, lines, files=[(1, "a", "Alpha ", noon),
                                                         (2, "b", "alpha", noon)])
    got = {tuple(r) for r in statistics.corpus_summary_by_corpus(spark, folder).collect()}
    assert got == {("alpha", 2, 2, 4, 3, 3), (None, 1, 1, 2, 1, 1)}


@pytest.fixture()
def output_dir(spark, tmp_path):
    previous = spark.conf.get("quire.output.dir")
    spark.conf.set("quire.output.dir", str(tmp_path / "out"))
    yield tmp_path / "out"
    spark.conf.set("quire.output.dir", previous)


def test_readers_keep_a_table_while_it_is_replaced(spark, output_dir):
    before = write_table(spark.range(2), "numbers")
    os.makedirs(output_dir / "numbers" / "run=9999")  # what a write that never finished leaves behind
    assert read_table(spark, "numbers").count() == 2
    assert write_table(spark.range(3), "numbers").count() == 3
    assert (before.count(), read_table(spark, "numbers").count()) == (2, 3)
    with pytest.raises(FileNotFoundError):
        read_table(spark, "letters")


ODD_TEXTS = ["a\r", " x ", "", None, 'a\nb\r\nc\td,"q"\\', "\x0b\x0c", "\r\n", '"', "\\", "null", "#"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_keep_every_value(spark, tmp_path, fmt):
    rows = [(t, i or None, 10.0 ** i / 3) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, "text string, n bigint, share double")
    back = export_table(table, fmt, str(tmp_path / "full"))
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))
    assert export_table(table.limit(0), fmt, str(tmp_path / "none")).count() == 0


def test_reports_at_the_same_time(spark, tmp_path, output_dir):
    noon = dt.datetime(2026, 3, 2, 12)
    lines = [("a", 0, "A ship sails.\r", noon), ("a", 1, "ISBN: 978", noon), ("a", 2, "It lands.", noon)]
    folder = write_tables(spark, tmp_path / "in", lines)
    with ThreadPoolExecutor(3) as pool:
        jobs = [pool.submit(lambda job: job(spark, folder).collect(), job)
                for job in (reports.full_book_report, reports.full_book_report, reports.report_export)]
        one, other, exported = [sorted(map(tuple, job.result())) for job in jobs]
    assert one == other and len(one) == 10 and ("topic_series", 30) in one
    assert exported == sorted((name, fmt, n) for name, n in one for fmt in ("csv", "json"))
    for name, count in one:
        table = read_table(spark, name)
        assert table.count() == count
        for fmt in ("csv", "json"):
            path = f"{reports.latest_export(spark)}/{fmt}/{name}"
            assert read_export(spark, table.drop("run").schema, fmt, path).count() == count


def test_report_from_text_files(spark, tmp_path, output_dir):
    folder = write_tables(spark, tmp_path / "in", [])
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "one.txt").write_text("A ship sails.\r\nISBN: 978\nIt comes home.\n")
    rows = reports.text_file_report(spark, str(tmp_path / "dumps" / "*.txt"), folder).collect()
    got = {r["report"]: r["row_count"] for r in rows}
    assert got["ingest_books"] == 2 and got["topic_series"] == 30
    assert got["corpus_summary"] == 1 and got["book_genres"] == 2
    assert all(read_table(spark, name).count() == count for name, count in got.items())
