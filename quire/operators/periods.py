"""Figures of any range of landing days, from one stored summary per day.

A day's summary holds sketches of fixed size instead of words and sentences. Sketches
merge, so a period of any length is made of its days without reading text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.stats import sentence_lengths, words

PERIOD_DAYS = (7, 30, 90)
#: 2**14 registers estimate a count within about 0.8 % (one standard deviation).
WORD_SKETCH_BITS = 14


def daily_summaries(books: DataFrame, lines: DataFrame) -> DataFrame:
    """``day, books`` and the sketches ``words`` and ``lengths`` of the books landed that day.

    A book lands on the date of the earliest line of its file.
    """
    landed = lines.groupBy("file").agg(F.to_date(F.min("landed_at")).alias("day"))
    dated = books.join(landed, "file").select("day", "book")
    counts = dated.groupBy("day").agg(F.count("*").alias("books"))
    distinct = words(dated, ["day"]).groupBy("day").agg(
        F.hll_sketch_agg("word", WORD_SKETCH_BITS).alias("words"))
    lengths = sentence_lengths(dated, ["day"]).groupBy("day").agg(
        F.kll_sketch_agg_bigint("word_count").alias("lengths"))
    return counts.join(distinct, "day", "left").join(lengths, "day", "left")


def period_figures(summaries: DataFrame, periods: tuple[int, ...] = PERIOD_DAYS) -> DataFrame:
    """``last_day, days, books, distinct_words_approx, median_words`` per day and period.

    Each summary is sent to every period that holds its day, at most the sum of
    ``periods`` times; days without landed books end no period.
    """
    ends = summaries.select(F.col("day").alias("last_day"))
    spread = summaries.select(
        "*", F.explode(F.array(*map(F.lit, periods))).alias("days")).select(
        "*", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day"))
    merged = spread.join(ends, "last_day").groupBy("last_day", "days").agg(
        F.sum("books").alias("books"),
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("distinct_words_approx"),
        F.kll_merge_agg_bigint("lengths").alias("lengths"))
    median = F.when(F.kll_sketch_get_n_bigint("lengths") > 0,
                    F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)))
    return merged.select("last_day", "days", "books",
                         F.coalesce("distinct_words_approx", F.lit(0)).alias("distinct_words_approx"),
                         median.cast("int").alias("median_words"))
