"""Topic model jobs: tokens, vocabulary, LDA fit and what is read off it.

Each job that needs the fitted model ingests the books once, checkpoints
them (they feed the vocabulary, the training vectors and the inference),
fits once and derives its table from that single model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import coherence
from quire.operators import topics as t
from quire.operators.genres import label_genres
from quire.operators.series import topic_series as series_of_topics
from quire.plans.genres import load_lexicon
from quire.plans.ingest import BOOKS_CTE_SQL, load_books, stable_books
from quire.session import checkpoint_root
from quire.sources.warehouse import new_run, write_table

KEY = ["file", "book_no"]


def fitted_model(spark: SparkSession, tables_dir: str,
                 books: DataFrame | None = None, **lda_params) -> t.TopicModel:
    """The corpus's topic model, fitted once on all books."""
    return t.TopicModel(books if books is not None else stable_books(spark, tables_dir),
                        **lda_params)


def book_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, tokens``: W4 tokens of every book."""
    return t.tokenize(load_books(spark, tables_dir))


def topic_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term_id, term, tf, df``: the topic model's vocabulary."""
    return t.build_vocabulary(t.tokenize(load_books(spark, tables_dir)))


def book_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, term_id, count``: vocabulary term counts per book."""
    tokens = t.tokenize(stable_books(spark, tables_dir))
    vocab = t.build_vocabulary(tokens).checkpoint(eager=True)
    return t.term_counts(tokens, vocab)


def topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic_id, term_id, term, weight``: every topic's term weights.

    The fitted model is saved next to the report tables.
    """
    tm = fitted_model(spark, tables_dir)
    if tm.model is not None:
        tm.model.save(new_run(spark, "topic_model_lda"))
    return tm.term_weights()


def topic_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic_id, rank, term_id, term, weight``: ten heaviest terms per topic."""
    return t.topic_top_terms(fitted_model(spark, tables_dir).term_weights(), 10)


def book_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, topic_id, weight``: 15 topic weights per book."""
    return fitted_model(spark, tables_dir).mixtures()


def book_dominant_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, book_no, topic_id, weight``: each book's heaviest topic."""
    return t.dominant_topic(fitted_model(spark, tables_dir).mixtures())


def topic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table: ``book_index, topic_id, weight`` for every book."""
    books = stable_books(spark, tables_dir)
    tm = fitted_model(spark, tables_dir, books=books)
    return write_table(series_of_topics(books, tm.mixtures()), "topic_series")


def genre_topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genre, topic_id, books, mean_weight``: mean topic mixture per genre."""
    books = stable_books(spark, tables_dir)
    tm = fitted_model(spark, tables_dir, books=books)
    labelled = label_genres(books, load_lexicon(spark, tables_dir))
    return genre_profile(labelled, tm.mixtures())


def topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic_id, terms, coherence``: how well each topic's ten heaviest terms belong
    together, to tell meaningful topics from noise."""
    tm = fitted_model(spark, tables_dir)
    return coherence.topic_coherence(tm.tokens, t.topic_top_terms(tm.term_weights(), 10), tm.k)


def topic_count_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topics, train_books, test_books, test_tokens, log_perplexity``: how well models
    with 5 to 30 topics predict unseen books, to choose the number of topics."""
    return t.compare_topic_counts(stable_books(spark, tables_dir))


def genre_profile(labelled: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Mean topic weight per genre; ``books`` counts the genre's books."""
    return (mixtures.join(labelled, KEY).groupBy("genre", "topic_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("books"),
                 F.avg("weight").alias("mean_weight")))


# DuckDB SQL for the topic vocabulary: W4 tokens cut at single white-space
# characters, trailing empty tokens dropped; top 5,000 by corpus count among
# tokens in at least two books.
TOPIC_VOCABULARY_SQL = "WITH " + BOOKS_CTE_SQL + r""",
bodies AS (SELECT file, book_no, regexp_replace(lower(book), '[\t\n\x0B\f\r ]+$', '') AS body
           FROM books),
tokens AS (SELECT file, book_no, unnest(CASE WHEN body = '' THEN []::VARCHAR[]
                                             ELSE string_split_regex(body, '[\t\n\x0B\f\r ]') END)
                  AS term FROM bodies),
per_term AS (SELECT term, count(*)::BIGINT AS tf, count(DISTINCT (file, book_no))::BIGINT AS df
             FROM tokens GROUP BY term HAVING count(DISTINCT (file, book_no)) >= 2)
SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INT AS term_id, term, tf, df
FROM per_term ORDER BY tf DESC, term LIMIT 5000
"""
