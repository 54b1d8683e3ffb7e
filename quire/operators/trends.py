"""When the use of each word changed most, by the copyright years of books."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.stats import words
from quire.session import checkpoint_root

#: Scores this close count as equal; the earliest year then stands.
SAME_SCORE = 1e-6


def _evidence(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def trend_breaks(dated: DataFrame) -> DataFrame:
    """``word, break_year, score, share_before, share_after, count`` of every W2 word.

    ``dated`` holds ``year`` (four digits) and ``book``. For every year but the first,
    the likelihood of two shares of the word, before that year and from it on, is
    compared with that of one share throughout. The year with the highest score wins.
    There are no rows with fewer than two years.
    """
    checkpoint_root(dated.sparkSession)
    counts = words(dated, ["year"]).groupBy("year", "word").agg(F.count("*").alias("n")).checkpoint()
    # One row per year: the calendar bounds it, not the data.
    totals = sorted(map(tuple, counts.groupBy("year").agg(F.sum("n")).collect()))
    schema = ("word string, break_year int, score double, share_before double, share_after double, "
              "count bigint")
    if len(totals) < 2:
        return dated.sparkSession.createDataFrame([], schema)
    whole = sum(n for _, n in totals)
    calendar = F.arrays_zip(F.lit([y for y, _ in totals]).alias("year"),
                            F.lit([0, *accumulate(n for _, n in totals[:-1])]).cast("array<bigint>")
                            .alias("before"))
    seen = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("seen"),
                                      F.sum("n").alias("count"))
    # The grouping has dealt the rows by word, so the window needs no further shuffle.
    earlier = Window.partitionBy("word").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sides = (seen.select("word", "count", "seen", F.inline(calendar))
             .withColumn("a", F.sum(F.coalesce(F.try_element_at("seen", F.col("year")), F.lit(0))).over(earlier))
             .where("before > 0"))
    a, c, n = F.col("a"), F.col("before"), F.col("count")
    b, d = n - a, F.lit(whole) - c
    score = 2 * (_evidence(a, c * n / whole) + _evidence(b, d * n / whole))
    tried = sides.groupBy("word", "count").agg(F.array_sort(F.collect_list(F.struct(
        F.col("year").cast("int").alias("year"), score.alias("score"), (a / c).alias("share_before"),
        (b / d).alias("share_after")))).alias("tried"))
    best = F.array_max(F.transform("tried", lambda t: t["score"])) - SAME_SCORE
    return tried.withColumn("best", F.filter("tried", lambda t: t["score"] >= best)[0]).select(
        "word", F.col("best.year").alias("break_year"), "best.score", "best.share_before",
        "best.share_after", "count")
