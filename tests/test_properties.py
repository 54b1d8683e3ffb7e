"""Cross-job invariants and plan checks on the smallest table set."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quire.operators import stats
from quire.plans import genres, ingest, reports, statistics


@pytest.fixture(scope="module")
def sf(spark):
    return data_dir("sf0.001")


def test_totals_agree(spark, sf):
    summary = statistics.corpus_summary(spark, sf).first()
    total = statistics.total_word_occurrences(spark, sf).first()["total_count"]
    assert total <= summary["total_words"]
    series = reports.word_sentence_series(spark, sf).agg(
        F.sum("word_count").alias("w"), F.sum("sentence_count").alias("s")).first()
    assert (series["w"], series["s"]) == (summary["total_words"], summary["total_sentences"])
    counts = genres.genre_counts(spark, sf).agg(F.sum("count")).first()[0]
    assert counts == summary["books"]
    by_corpus = statistics.corpus_summary_by_corpus(spark, sf).agg(
        F.sum("books"), F.sum("words")).first()
    assert tuple(by_corpus) == (summary["books"], summary["total_words"])
    lengths = statistics.book_length_distribution(spark, sf).agg(
        F.sum("books"), F.sum("words")).first()
    assert tuple(lengths) == (summary["books"], summary["total_words"])
    approx = statistics.approx_distinct_words(spark, sf).first()[0]
    assert abs(approx - summary["distinct_words"]) <= 0.05 * summary["distinct_words"]


def test_books_do_not_depend_on_layout(spark, sf):
    from quire.operators.segment import books_from_lines
    from quire.sources.tables import read_dump_lines
    lines = read_dump_lines(spark, sf)
    a = sorted(tuple(r) for r in books_from_lines(lines, chunk_lines=1 << 12).collect())
    b = sorted(tuple(r) for r in books_from_lines(lines.repartition(7), chunk_lines=8,
                                                  super_bits=2).collect())
    assert a == b


@pytest.mark.parametrize("job", [ingest.ingest_books, statistics.corpus_summary,
                                 statistics.book_profile, genres.genre_keyword_hits,
                                 reports.word_sentence_series])
def test_no_python_in_plans(spark, sf, job):
    plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_ingest_scans_shuffles_and_cleans_lines_once(spark, sf):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        books = ingest.load_books(spark, sf)
        books.collect()
        plan = books._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("FileScan parquet") == 1
    shuffles = [line for line in plan.splitlines() if "REPARTITION" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
    assert plan.count("regexp_replace(lower(") == 1


def test_ingest_orders_lines_within_their_chunk(spark, sf):
    books = ingest.load_books(spark, sf)
    books.collect()
    plan = books._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_line = [line for line in plan.splitlines()
               if "line_no" in line and re.search(r"[-*)] *(Sort|SortAggregate|Window)\b", line)]
    assert by_line == []


def test_book_words_are_counted_within_their_row(spark):
    texts = spark.createDataFrame([("f", 0, "b a. a! ... !a"), ("f", 1, " .. "), ("f", 2, None),
                                   ("g", 0, "a")], "file string, book_no bigint, book string")
    counts = stats.word_counts_within(texts)
    assert sorted(map(tuple, counts.collect())) == [("f", 0, "a", 3), ("f", 0, "b", 1), ("g", 0, "a", 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_jobs_count_book_words_without_a_table_of_all_books(spark, sf):
    plan = statistics.book_word_frequencies(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "word#" in line]
