"""Topic modelling: tokens, vocabulary, term counts, LDA and mixtures.

The vocabulary is computed with DataFrame aggregations and an explicit
tie-break, so it does not depend on partitioning the way
``CountVectorizer.fit`` does. Only the vocabulary (bounded by its size
parameter) and the fitted model (k x vocabulary) ever reach the driver.

LDA results depend on the data layout even with a fixed seed, so the
training input is laid out deterministically (hash-partitioned by book key,
sorted within partitions) and checkpointed before fitting. The number of
partitions follows the number of books alone, so refits agree on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import w4_tokens
from quire.session import checkpoint_root

KEY = ["file", "book_no"]

VOCAB_SIZE = 5000
MIN_DF = 2
TOPICS = 15
MAX_ITER = 10
SEED = 42
# The training input has one partition for so many books, and at least so many.
BOOKS_PER_PARTITION = 1000
LEAST_PARTITIONS = 16
# Topic counts that a comparison tries, and the part of the texts it tests them on.
TOPIC_COUNTS = (5, 10, 15, 20, 30)
TEST_PART = 5


def tokenize(books: DataFrame, key: list[str] = KEY, col: str = "book") -> DataFrame:
    """key, ``tokens``: W4 tokens of each book."""
    return books.select(*key, w4_tokens(col).alias("tokens"))


def build_vocabulary(tokens: DataFrame, size: int = VOCAB_SIZE, min_df: int = MIN_DF,
                     key: list[str] = KEY) -> DataFrame:
    """``term_id, term, tf, df``: the ``size`` most frequent terms among
    those held by at least ``min_df`` books, ties by term.

    Each book gives its tokens twice, once all and once without repeats, so that one
    count by term yields both figures and no task holds the terms of every book. The
    top-k keeps each task's best ``size`` rows before the final merge.
    """
    lists = F.array(F.struct(F.lit(False).alias("once"), F.col("tokens").alias("terms")),
                    F.struct(F.lit(True).alias("once"), F.array_distinct("tokens").alias("terms")))
    per_term = (tokens.select(F.explode(lists).alias("list"))
                .select("list.once", F.explode("list.terms").alias("term"))
                .groupBy("term")
                .agg(F.count_if(~F.col("once")).alias("tf"), F.count_if("once").alias("df"))
                .where(F.col("df") >= min_df))
    top = per_term.orderBy(F.desc("tf"), F.asc("term")).limit(size)
    # The window sees at most ``size`` rows.
    return (top.withColumn("term_id", (F.row_number().over(
        Window.orderBy(F.desc("tf"), F.asc("term"))) - 1).cast("int"))
        .select("term_id", "term", "tf", "df"))


def vocabulary_terms(vocabulary: DataFrame, size: int = VOCAB_SIZE) -> list[str]:
    """The vocabulary as a Python list in ``term_id`` order (bounded)."""
    rows = vocabulary.orderBy("term_id").limit(size).collect()
    return [r["term"] for r in rows]


def term_counts(tokens: DataFrame, vocabulary: DataFrame, key: list[str] = KEY) -> DataFrame:
    """key, ``term_id, count``: raw counts of vocabulary terms per book.

    The vocabulary is at most ``VOCAB_SIZE`` rows, a proven bound, so it is
    broadcast and the join runs where the tokens are.
    """
    vocab = F.broadcast(vocabulary.select("term", "term_id"))
    return (tokens.select(*key, F.explode("tokens").alias("term"))
            .join(vocab, "term")
            .groupBy(*key, "term_id").agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def features(tokens: DataFrame, terms: list[str], key: list[str] = KEY) -> DataFrame:
    """key, ``features``: sparse term-count vectors over ``terms``."""
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    return cv.transform(tokens).select(*key, "features")


def training_partitions(books: int) -> int:
    """Partitions of the training input for a corpus of ``books`` books."""
    return max(LEAST_PARTITIONS, -(-books // BOOKS_PER_PARTITION))


def training_layout(feats: DataFrame, partitions: int, key: list[str] = KEY) -> DataFrame:
    """A reproducible, checkpointed layout of the training vectors.

    The checkpoint goes to the session's checkpoint folder, which also cuts
    the lineage the ten training passes would otherwise recompute.
    """
    checkpoint_root(feats.sparkSession)
    laid = feats.repartition(partitions, *key).sortWithinPartitions(*key)
    return laid.checkpoint(eager=True)


def fit_topics(train: DataFrame, k: int = TOPICS, max_iter: int = MAX_ITER, seed: int = SEED,
               **lda_params) -> LocalLDAModel:
    """Online variational LDA with the corpus report's settings: 5%
    mini-batches, learning offset 1024, decay 0.51, symmetric priors."""
    params = dict(k=k, maxIter=max_iter, seed=seed, optimizer="online",
                  subsamplingRate=0.05, learningOffset=1024.0, learningDecay=0.51,
                  featuresCol="features")
    params.update(lda_params)
    return LDA(**params).fit(train)


def topic_terms(model: LocalLDAModel, vocabulary: DataFrame) -> DataFrame:
    """``topic_id, term_id, term, weight``: every topic's normalised term
    weights. The model holds k x V numbers, bounded by the vocabulary."""
    v = model.vocabSize()
    described = model.describeTopics(maxTermsPerTopic=v)
    exploded = described.select(
        F.col("topic").cast("int").alias("topic_id"),
        F.explode(F.arrays_zip("termIndices", "termWeights")).alias("tw"))
    return (exploded.select("topic_id", F.col("tw.termIndices").cast("int").alias("term_id"),
                            F.col("tw.termWeights").alias("weight"))
            .join(F.broadcast(vocabulary.select("term_id", "term")), "term_id")
            .select("topic_id", "term_id", "term", "weight"))


def topic_top_terms(terms: DataFrame, n: int = 10) -> DataFrame:
    """``topic_id, rank, term_id, term, weight``: each topic's ``n``
    heaviest terms, ties by term id."""
    w = Window.partitionBy("topic_id").orderBy(F.desc("weight"), F.asc("term_id"))
    return (terms.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("topic_id", "rank", "term_id", "term", "weight"))


def topic_mixtures(model: LocalLDAModel, feats: DataFrame, key: list[str] = KEY) -> DataFrame:
    """key, ``topic_id, weight``: the inferred topic weights of every book,
    k rows per book. All zero for a book without vocabulary terms."""
    inferred = model.transform(feats).select(
        *key, vector_to_array("topicDistribution").alias("dist"))
    return inferred.select(*key, F.posexplode("dist").alias("topic_id", "weight")).select(
        *key, F.col("topic_id").cast("int").alias("topic_id"), "weight")


def dominant_topic(mixtures: DataFrame, key: list[str] = KEY) -> DataFrame:
    """key, ``topic_id, weight``: each book's heaviest topic, ties by the
    lower id; books whose weights are all zero are absent."""
    best = (mixtures.where(F.col("weight") > 0)
            .groupBy(*key)
            .agg(F.min_by(F.struct("topic_id", "weight"),
                          F.struct((-F.col("weight")).alias("nw"), F.col("topic_id"))).alias("b")))
    return best.select(*key, F.col("b.topic_id").alias("topic_id"), F.col("b.weight").alias("weight"))


class TopicModel:
    """Vocabulary, training input and fitted model of one corpus, built once
    and shared by every topic report.

    If no token is shared by ``min_df`` books there is nothing to fit: ``model``
    is None, no topic has terms and every book's weights are 0.
    """

    def __init__(self, books: DataFrame, k: int = TOPICS, vocab_size: int = VOCAB_SIZE,
                 min_df: int = MIN_DF, max_iter: int = MAX_ITER, seed: int = SEED,
                 **lda_params):
        self.tokens = tokenize(books)
        checkpoint_root(books.sparkSession)
        self.vocabulary = build_vocabulary(self.tokens, vocab_size, min_df).checkpoint(eager=True)
        self.terms = vocabulary_terms(self.vocabulary, vocab_size)
        self.k = k
        self.model = None
        if self.terms:
            self.train = training_layout(features(self.tokens, self.terms),
                                         training_partitions(books.count()))
            self.model = fit_topics(self.train, k, max_iter, seed, **lda_params)

    def term_weights(self) -> DataFrame:
        if self.model is None:
            return self.vocabulary.select(F.lit(0).alias("topic_id"), "term_id", "term",
                                          F.lit(0.0).alias("weight")).limit(0)
        return topic_terms(self.model, self.vocabulary)

    def mixtures(self) -> DataFrame:
        if self.model is None:
            return self.tokens.select(
                *KEY, F.explode(F.sequence(F.lit(0), F.lit(self.k - 1))).alias("topic_id"),
                F.lit(0.0).alias("weight"))
        return topic_mixtures(self.model, self.train)


def compare_topic_counts(books: DataFrame, counts: Sequence[int] = TOPIC_COUNTS,
                         vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF, seed: int = SEED,
                         **lda_params) -> DataFrame:
    """How well models with several topic counts predict the tokens of unseen books.

    One row per count: ``topics, train_books, test_books, test_tokens,
    log_perplexity``. One text in ``TEST_PART``, drawn by its hash so that copies stay
    together, is kept for testing; vocabulary and models come from the others.
    ``log_perplexity`` is minus the mean log probability of the test books' vocabulary
    tokens, lower being better, and null without any.
    """
    split = F.pmod(F.xxhash64("book", F.lit(seed)), F.lit(TEST_PART)) == 0
    tokens = books.select(*KEY, w4_tokens("book").alias("tokens"), split.alias("test"))
    train, test = tokens.where("not test"), tokens.where("test")
    sizes = tokens.agg(F.count_if(~F.col("test")), F.count_if("test")).first()
    sized = [F.lit(n).cast("bigint").alias(name)
             for n, name in zip(sizes, ("train_books", "test_books"))]
    checkpoint_root(books.sparkSession)
    terms = vocabulary_terms(build_vocabulary(train, vocab_size, min_df), vocab_size)
    if not terms:
        return books.sparkSession.createDataFrame([(k,) for k in counts], "topics int").select(
            "topics", *sized, F.lit(0).cast("bigint").alias("test_tokens"),
            F.lit(None).cast("double").alias("log_perplexity"))
    laid = training_layout(features(train, terms), training_partitions(sizes[0]))
    unseen = features(test, terms).checkpoint()
    rows = [unseen_likelihood(fit_topics(laid, k, seed=seed, **lda_params), unseen)
            .select(F.lit(k).alias("topics"), *sized, "test_tokens", "log_perplexity")
            for k in counts]
    return reduce(DataFrame.unionByName, rows)


def unseen_likelihood(model: LocalLDAModel, feats: DataFrame) -> DataFrame:
    """One row: ``test_tokens`` and ``log_perplexity`` of the books behind ``feats``.

    A token's probability is the sum over topics of the book's topic weight times
    the topic's weight for the term. The table of term weights (vocabulary x topics)
    is broadcast.
    """
    weights = (model.describeTopics(maxTermsPerTopic=model.vocabSize())
               .select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t"))
               .groupBy(F.col("t.termIndices").alias("term_id"))
               .agg(F.array_sort(F.collect_list(F.struct("topic", "t.termWeights"))).alias("by_topic"))
               .select("term_id", F.col("by_topic.termWeights").alias("term_weights")))
    held = (model.transform(feats)
            .select(vector_to_array("topicDistribution").alias("mixture"),
                    F.posexplode(vector_to_array("features")).alias("term_id", "n"))
            .where("n > 0").join(F.broadcast(weights), "term_id"))
    chance = F.aggregate(F.zip_with("mixture", "term_weights", lambda m, w: m * w), F.lit(0.0),
                         lambda a, b: a + b)
    return held.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("test_tokens"),
                    (-F.sum(F.col("n") * F.log(chance)) / F.sum("n")).alias("log_perplexity"))
