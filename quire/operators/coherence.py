"""How well the top terms of a topic belong together in the texts.

Terms belong together if windows of a few tokens hold both more often than chance
would have it. Only the topics' top terms are counted, where the tokens are; what is
shuffled is one small table of counts for each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10


def _windows(held: np.ndarray, size: int) -> np.ndarray:
    """Union of the bit sets of every ``size`` consecutive tokens; of all, if there are fewer."""
    size, width = min(size, len(held)), 1
    while width < size:
        step = min(width, size - width)
        held, width = held[:-step] | held[step:], width + step
    return held


def window_counts(tokens: DataFrame, topics: dict[int, list[str]],
                  size: int = WINDOW) -> DataFrame:
    """``topic_id, a, b, held, windows``: windows that hold terms ``a`` and ``b`` of a topic.

    Terms are numbered from 0 as in ``topics``, with a <= b. ``windows`` counts all windows.
    """
    terms = sorted({t for top in topics.values() for t in top})
    bits = {}
    for topic, top in topics.items():
        bits[topic] = np.zeros(len(terms) + 1, np.int32)
        for place, term in enumerate(top):
            bits[topic][terms.index(term)] |= 1 << place

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {topic: np.zeros(1 << len(top), np.int64) for topic, top in topics.items()}
        for batch in batches:
            lists = batch.column(0)
            ids = pc.fill_null(pc.index_in(lists.flatten(), pa.array(terms, pa.string())),
                               len(terms)).to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(
                zero_copy_only=False))
            for text in np.split(ids, ends[:-1]):
                for topic in topics if len(text) else ():
                    seen[topic] += np.bincount(_windows(bits[topic][text], size),
                                               minlength=len(seen[topic]))
        rows = []
        for topic, sets in seen.items():
            holds = [np.arange(len(sets)) >> place & 1 for place in range(len(topics[topic]))]
            rows += [(topic, a, b, int(sets @ (holds[a] * holds[b])), int(sets.sum()))
                     for a in range(len(holds)) for b in range(a, len(holds))]
        names = ["topic_id", "a", "b", "held", "windows"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, r)) for r in rows],
            pa.schema([(n, pa.int32() if i < 3 else pa.int64()) for i, n in enumerate(names)]))

    return (tokens.select("tokens")
            .mapInArrow(count, "topic_id int, a int, b int, held long, windows long")
            .groupBy("topic_id", "a", "b").agg(F.sum("held").alias("held"),
                                               F.sum("windows").alias("windows")))


def topic_coherence(tokens: DataFrame, top_terms: DataFrame, topics: int,
                    size: int = WINDOW) -> DataFrame:
    """``topic_id, terms, coherence`` for each of so many ``topics``.

    ``coherence`` is the mean normalised pointwise mutual information of all pairs of
    the topic's terms, from -1 (never in one window) to 1 (always together). It is null
    with fewer than two terms. ``top_terms`` holds a few ranked terms per topic and is
    collected; ``tokens`` holds one array of tokens per text. Null and empty texts have
    no window, and a text shorter than a window is one.
    """
    spark = tokens.sparkSession
    found: dict[int, list[str]] = {topic: [] for topic in range(topics)}
    for row in top_terms.orderBy("topic_id", "rank").collect():
        found[row["topic_id"]].append(row["term"])
    named = spark.createDataFrame(list(found.items()), "topic_id int, terms array<string>")
    counts = window_counts(tokens, found, size).withColumn(
        "p", F.try_divide("held", "windows"))
    # The counts by topic and pair of terms are few, so one row can hold a topic's.
    alone = counts.where("a = b").groupBy("topic_id").agg(
        F.map_from_entries(F.collect_list(F.struct("a", "p"))).alias("alone"))
    pairs = counts.where("a < b").join(alone, "topic_id")
    score = (F.when(F.col("held") == 0, -1.0).when(F.col("held") == F.col("windows"), 1.0)
             .otherwise(F.log(F.col("p") / (F.col("alone")[F.col("a")] * F.col("alone")[F.col("b")]))
                        / -F.log("p")))
    return named.join(pairs.groupBy("topic_id").agg(F.avg(score).alias("coherence")),
                      "topic_id", "left").select("topic_id", "terms", "coherence")
