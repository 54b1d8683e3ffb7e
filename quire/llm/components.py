"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` (comparable, of one type); a link
    counts both ways, repeats and self-links are harmless, null ends drop out.
    Returns one row per node with a link to another: ``node``, ``root``.

    Each pass hangs the larger neighbours of a node under its smallest one,
    then does the same with the smaller neighbours. The number of passes grows
    with the logarithm of the longest chain. Every pass is checkpointed to the
    shared folder, so a lost executor costs at most one pass.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        links = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), "low")
                 .unionByName(lowest).select("a", F.col("low").alias("b")).distinct().checkpoint())
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = seen
