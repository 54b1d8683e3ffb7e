"""Exact nearest neighbours by inner product, as a join over Voronoi cells.

A few vectors serve as pivots; every vector belongs to the cell of its nearest
one. A cell is summed up by its pivot, its radius and its size. From these follow
a score that each query is sure to reach, and the best score that a cell could
hold for it. A query travels only to the cells that could improve its result, is
solved there exactly, and the cells' answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quire.session import checkpoint_root

#: Pivot vectors, picked by a hash of their ids.
PIVOTS = 64
#: Most vectors and most queries, about, that one task compares at a time.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, short rows filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = column.flatten().to_numpy(
        zero_copy_only=False)
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; beyond 64 bits the nearest long stands."""
    reach = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if reach < 2.0 ** 53:
        return (left @ right.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(left) @ whole(right).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int
         ) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the places of its ``k`` best scores without its own id; ties by id."""
    for row, (line, name) in enumerate(zip(scores, own)):
        allowed = np.flatnonzero(ids != name)
        if len(allowed) > k:
            line_allowed = line[allowed]
            least = np.partition(line_allowed, len(allowed) - k)[len(allowed) - k]
            allowed = allowed[line_allowed >= least]
        # ~x reverses the order of longs without leaving their range.
        yield row, allowed[np.lexsort((ids[allowed], ~line[allowed]))[:k]]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Components are turned into ``floor(scale * x)`` first. Returns ``query_id``,
    ``rank`` (from 1), the neighbour's id and ``score``. A query never finds its own
    id. Ties go to the smaller id; with fewer than ``k`` candidates all are returned.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, take no part. Shorter vectors count as filled up with zeros. Ids are
    expected to be unique; exact repeats of a row count once.
    """
    checkpoint_root(vectors.sparkSession)
    real = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(real))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    result = "query_id long, id long, score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result).select(
            "query_id", F.lit(1).alias("rank"), F.col("id").alias(id_col), "score")
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.unique(np.floor(scale * np.array([r[0] + [0.0] * (width - len(r[0]))
                                                  for r in picked])), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.floor(scale * matrix(batch.column(1), width))
            square = (points ** 2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots ** 2).sum(1)
            cell = square.argmin(axis=1) if len(points) else np.zeros(0, np.int64)
            away = np.sqrt(((points - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(points), pa.list_(pa.float64())), batch.column(2),
                 pa.array(cell.astype(np.int32)), pa.array(away)],
                names=["id", "vector", "query", "cell", "away"])

    placed = rows.mapInArrow(assign, "id long, vector array<double>, query boolean, cell int, "
                                     "away double").checkpoint()
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"),
                                       F.count_distinct("id").alias("size")).toPandas()
    centres = pivots[cells["cell"]]
    radius, size = cells["radius"].to_numpy(float), cells["size"].to_numpy(np.int64)
    names = cells["cell"].to_numpy(np.int32)

    @F.arrow_udf("array<int>")
    def worth_visiting(points: pa.Array) -> pa.Array:
        queries = matrix(points, width)
        middle = queries @ centres.T
        spread = np.sqrt((queries ** 2).sum(axis=1))[:, None] * radius * (1 + 1e-9) + 1
        order = np.argsort(-(middle - spread), axis=1)
        # The worst score in the cells that surely hold k vectors besides the query itself.
        enough = (np.cumsum(size[order], axis=1) <= k).sum(axis=1)
        sure = np.where(enough < len(size), np.take_along_axis(
            middle - spread, order[np.arange(len(order)), np.minimum(enough, len(size) - 1)][:, None],
            axis=1)[:, 0], -np.inf)
        return pa.array([names[row] for row in middle + spread >= sure[:, None]],
                        pa.list_(pa.int32()))

    visits = (placed.where("query").dropDuplicates(["id"])
              .select(F.col("id").alias("query_id"), "vector",
                      F.explode(worth_visiting("vector")).alias("cell")))
    asked = {r["cell"]: r["count"] for r in visits.groupBy("cell").count().collect()}

    def parts(sizes: dict[int, int], most: int) -> Column:
        table = F.create_map(*[F.lit(int(x)) for c in names
                               for x in (c, -(-sizes.get(int(c), 0) // most) or 1)])
        return table[F.col("cell")]

    blocks = parts(dict(zip(names.tolist(), size.tolist())), BLOCK_VECTORS)
    groups = parts(asked, BLOCK_QUERIES)
    visits = visits.select(
        "query_id", "vector", "cell",
        F.pmod(F.xxhash64("query_id"), groups).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    held = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), blocks).cast("int")
                         .alias("block"),
                         F.explode(F.sequence(F.lit(0), groups - 1)).alias("part"))

    def solve(queries: pa.Table, points: pa.Table) -> pa.Table:
        ids, at = np.unique(points.column("id").to_numpy(), return_index=True)
        own = queries.column("query_id").to_numpy()
        found: list[list] = [[], [], []]
        if len(ids) and len(own):
            scores = products(matrix(queries.column("vector").combine_chunks(), width),
                              matrix(points.column("vector").combine_chunks(), width)[at])
            for row, places in best(scores, ids, own, k):
                found[0] += [own[row]] * len(places)
                found[1] += ids[places].tolist()
                found[2] += scores[row, places].tolist()
        return pa.table([pa.array(f, pa.int64()) for f in found],
                        names=["query_id", "id", "score"])

    keys = ["cell", "block", "part"]
    answers = visits.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(solve, result)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
