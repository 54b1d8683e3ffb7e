"""Each job against DuckDB SQL that states its result independently."""

import pytest

from conftest import data_dir, normalise
from quire.plans import genres, ingest, reports, statistics, topics

CASES = {
    "ingest_books": (ingest.ingest_books, ingest.INGEST_BOOKS_SQL),
    "ingest_books_folded": (ingest.ingest_books_folded, ingest.INGEST_BOOKS_FOLDED_SQL),
    "ingest_books_capped": (ingest.ingest_books_capped, ingest.INGEST_BOOKS_CAPPED_SQL),
    "sentence_count_series": (reports.sentence_count_series, reports.SENTENCE_COUNT_SERIES_SQL),
    "read_dump_lines": (ingest.read_dump_lines_job, ingest.DISTINCT_LINES_SQL),
    "current_file_registry": (ingest.current_file_registry, ingest.FILE_REGISTRY_SQL),
    "ingest_quality_report": (ingest.ingest_quality_report, ingest.INGEST_QUALITY_SQL),
    "file_marker_kinds": (ingest.file_marker_kinds, ingest.FILE_MARKER_KINDS_SQL),
    "book_catalogue": (ingest.book_catalogue, ingest.BOOK_CATALOGUE_SQL),
    "genre_distinctive_words": (genres.genre_distinctive_words, genres.GENRE_DISTINCTIVE_WORDS_SQL),
    "book_word_counts": (statistics.book_word_counts, statistics.BOOK_WORD_COUNTS_SQL),
    "book_sentence_counts": (statistics.book_sentence_counts, statistics.BOOK_SENTENCE_COUNTS_SQL),
    "book_words": (statistics.book_words, statistics.BOOK_WORDS_SQL),
    "book_word_frequencies": (statistics.book_word_frequencies,
                              statistics.BOOK_WORD_FREQUENCIES_SQL),
    "word_frequencies": (statistics.word_frequencies, statistics.WORD_FREQUENCIES_SQL),
    "top_words": (statistics.top_words, statistics.TOP_WORDS_SQL),
    "total_word_occurrences": (statistics.total_word_occurrences,
                               statistics.TOTAL_WORD_OCCURRENCES_SQL),
    "sentence_lengths": (statistics.sentence_lengths, statistics.SENTENCE_LENGTHS_SQL),
    "sentence_length_distribution": (statistics.sentence_length_distribution,
                                     statistics.SENTENCE_LENGTH_DISTRIBUTION_SQL),
    "file_summary": (statistics.file_summary, statistics.FILE_SUMMARY_SQL),
    "duplicate_book_texts": (statistics.duplicate_book_texts, statistics.DUPLICATE_BOOK_TEXTS_SQL),
    "book_genres": (genres.book_genres, genres.BOOK_GENRES_SQL),
    "book_genres_whole_word": (genres.book_genres_whole_word, genres.BOOK_GENRES_WHOLE_WORD_SQL),
    "genre_counts": (genres.genre_counts, genres.GENRE_COUNTS_SQL),
    "genre_keyword_hits": (genres.genre_keyword_hits, genres.GENRE_KEYWORD_HITS_SQL),
    "genre_counts_by_corpus": (genres.genre_counts_by_corpus, genres.GENRE_COUNTS_BY_CORPUS_SQL),
    "document_word_frequencies": (genres.document_word_frequencies,
                                  genres.DOCUMENT_WORD_FREQUENCIES_SQL),
    "document_genres": (genres.document_genres, genres.DOCUMENT_GENRES_SQL),
    "topic_vocabulary": (topics.topic_vocabulary, topics.TOPIC_VOCABULARY_SQL),
    "word_sentence_series": (reports.word_sentence_series, reports.WORD_SENTENCE_SERIES_SQL),
    "word_count_series": (reports.word_count_series, reports.WORD_COUNT_SERIES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck_views, name, scale):
    job, sql = CASES[name]
    got = job(spark, data_dir(scale))
    con = duck_views(scale)
    rel = con.sql(sql)
    assert got.columns == list(rel.columns)
    assert normalise(got.collect()) == normalise(rel.fetchall())
