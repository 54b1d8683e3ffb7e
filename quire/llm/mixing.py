"""Choose documents so that their sources match target weights.

Sources form a tree, for example domain, then language, then source. A token
budget flows down from the root: every node shares its budget among its children
by their weights. A child that has too few tokens, even when its documents are
repeated for several epochs, gives the shortage to its siblings first. Since a
node's capacity is the sum of its children's, only a shortage that no sibling can
take up reaches the level above. Each leaf then takes whole epochs of its
documents and, in a seeded order, the beginning of one more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quire.session import checkpoint_root

#: Name of the node that holds the rows whose level column is null.
NO_VALUE = "(none)"
#: Documents of one leaf that are put in order together, about.
DOCS_PER_BUCKET = 4096
#: A leaf table of at most so many rows is sent to every executor; a longer one is joined.
BROADCAST_LEAVES = 20_000


def word_count(text: Column) -> Column:
    """Words of a text as runs of characters other than white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its ``nodes`` by ``weight``, up to ``capacity``.

    ``budget`` holds the parent's budget on the way in and the node's own on the
    way out. What a full node cannot take goes to its siblings by weight.
    """
    siblings = W.partitionBy(*parents)
    fullest = siblings.orderBy("fill_at", *[c for c in nodes.columns if c.startswith("level_")])
    before = F.coalesce(F.sum("capacity").over(fullest.rowsBetween(W.unboundedPreceding, -1)),
                        F.lit(0.0))
    rest = F.sum("weight").over(fullest.rowsBetween(0, W.unboundedFollowing))
    full = F.col("weight") * (F.col("budget") - before) >= F.col("weight") * F.col("fill_at") * rest
    nodes = (nodes.withColumn("fill_at", F.when(F.col("weight") > 0,
                                                F.col("capacity") / F.col("weight"))
                              .otherwise(F.lit(float("inf"))))
             .withColumn("full", (F.col("weight") > 0) & full))
    spare = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(
        siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    own = F.when(F.col("full"), F.col("capacity")).when(
        open_weight > 0, F.col("weight") * spare / open_weight).otherwise(0.0)
    return nodes.withColumn("own", own).drop("budget", "full", "fill_at").withColumnRenamed(
        "own", "budget")


def leaf_budgets(leaves: DataFrame, levels: int, weights: Sequence[Mapping[str, float]],
                 budget_share: float, max_epochs: int) -> DataFrame:
    """Token budget of every leaf; ``leaves`` has ``level_0``... and ``tokens``."""
    names = [f"level_{i}" for i in range(levels)]
    plan = leaves.agg((F.sum("tokens") * float(budget_share)).alias("budget")).withColumn(
        "root", F.lit(0))
    parents: list[str] = []
    for i, name in enumerate(names):
        nodes = leaves.groupBy(*names[:i + 1]).agg(
            (F.sum("tokens") * float(max_epochs)).alias("capacity"))
        weight = F.lit(1.0)
        for value, share in weights[i].items():
            weight = F.when(F.col(name) == value, float(share)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight).withColumn("root", F.lit(0))
        plan = share_out(nodes.join(plan, ["root", *parents]), ["root", *parents])
        parents.append(name)
        plan = plan.select("root", *parents, "budget")
    return plan.drop("root")


def mix_sources(docs: DataFrame, levels: Sequence[Column],
                weights: Sequence[Mapping[str, float]], id_col: str = "doc_id",
                text_col: str = "text", budget_share: float = 1.0, max_epochs: int = 4,
                seed: int = 0) -> DataFrame:
    """The chosen rows of ``docs`` with all their columns, and ``epochs``.

    ``levels`` names the tree from the root down, one column expression each;
    ``weights`` gives the weight of a value among its siblings, 1 where it is not
    listed. The budget is ``budget_share`` times the tokens (words) of ``docs``.
    ``epochs`` says how often a document is to be used, ``max_epochs`` at most. The
    document that reaches a leaf's budget is still taken.

    Documents without words are never chosen. A null level value is a node of its
    own. Rows that repeat an id are taken or left together. An input column named
    ``epochs`` is replaced. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    names = [f"level_{i}" for i in range(len(levels))]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "epochs"]).alias("doc"),
        F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("tokens"),
        *[F.coalesce(c.cast("string"), F.lit(NO_VALUE)).alias(n) for c, n in zip(levels, names)])
    sizes = rows.select("id", "tokens", *names).where("tokens > 0").checkpoint()
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"),
                                       F.count("*").alias("docs")).checkpoint()
    small = leaves.count() <= BROADCAST_LEAVES

    def by_leaf(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(F.broadcast(right) if small else right, names)

    whole = F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(max_epochs)).cast("int")
    plan = (leaves.join(leaf_budgets(leaves, len(levels), weights, budget_share, max_epochs), names)
            .withColumn("whole", whole)
            .withColumn("rest", F.when(F.col("whole") < max_epochs,
                                       F.col("budget") - F.col("whole") * F.col("tokens"))
                        .otherwise(0.0))
            .select(*names, "whole", "rest",
                    F.ceil(F.col("docs") / DOCS_PER_BUCKET).alias("buckets")).checkpoint())

    # The partial epoch: sum tokens by ranges of the order, then order only the range of the cut.
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "id"), 1)
    drawn = (by_leaf(sizes, plan.where("rest > 0")).withColumn("at", order)
             .withColumn("bucket", F.floor(F.col("at") / float(1 << 63) * F.col("buckets"))))
    so_far = F.sum("tokens").over(W.partitionBy(*names).orderBy("bucket"))
    cut = (drawn.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
           .withColumn("before", so_far - F.col("tokens"))
           .where("before < rest and before + tokens >= rest")
           .select(*names, "bucket", "before"))
    within = F.sum("tokens").over(W.partitionBy(*names).orderBy("at"))
    last = (by_leaf(drawn, cut.withColumnRenamed("bucket", "cut")).where("bucket = cut")
            .withColumn("sum", F.col("before") + within).where("sum >= rest")
            .groupBy(*names).agg(F.min("at").alias("last")))
    plan = plan.join(last, names, "left").select(*names, "whole", "last").checkpoint()

    extra = F.when(order <= F.col("last"), 1).otherwise(0)
    return (by_leaf(rows.where("tokens > 0"), plan)
            .withColumn("epochs", (F.col("whole") + extra).cast("int")).where("epochs > 0")
            .select("doc.*", "epochs"))
