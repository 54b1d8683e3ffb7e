"""Near-duplicate vectors by a subspace pigeonhole join.

For vectors of length one, a cosine bound is a bound on their squared distance. The
vectors are rotated onto the principal axes of the corpus, which are dealt out to
blocks of a few axes each. Two close vectors must be close in at least one block: not
all blocks can exceed their share of the squared distance. Each block is therefore
joined by itself, over ranges of its strongest axis, and every pair within the block's
share is a candidate. Candidates are checked by their exact cosine.

Only vectors with the same label are compared. Copies of a vector count without being
compared. Tasks return one row per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.knn_join import matrix
from quire.operators.tiles import in_tiles
from quire.session import checkpoint_root

#: Axes in one block, about.
BLOCK_AXES = 8
#: Most vectors, about, that one task compares with as many others.
TILE_VECTORS = 8192
#: Rows that are joined with a range at a time, and candidates checked at a time.
_STEP_ROWS = 256
_STEP_PAIRS = 1 << 15


def unit_rows(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, also if their squares would leave the range of doubles."""
    points = points / np.abs(points).max(axis=1, initial=0, keepdims=True)
    return points / np.sqrt((points ** 2).sum(axis=1, keepdims=True))


def turned_into_blocks(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates of each row along ``axes``, as (row, block, place in the block).

    The strongest axes, which come first, go to different blocks. Missing places hold zeros.
    """
    blocks = -(-axes.shape[1] // BLOCK_AXES)
    turned = np.zeros((len(points), blocks * BLOCK_AXES))
    turned[:, :axes.shape[1]] = points @ axes
    return turned.reshape(len(points), BLOCK_AXES, blocks).transpose(0, 2, 1).copy()


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least_cosine: float
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``left``, row of ``right``) of unit vectors with at least that cosine.

    Every pair comes once, from the first block that it is close in.
    """
    turned, others = turned_into_blocks(left, axes), turned_into_blocks(right, axes)
    # A little more than a block's part of the squared distance, so that rounding loses no pair.
    share = (2 - 2 * least_cosine) / turned.shape[1] * (1 + 1e-9) + 1e-12
    reach = np.sqrt(share) * (1 + 1e-9)
    for block in range(turned.shape[1]):
        ask, held = np.argsort(turned[:, block, 0]), np.argsort(others[:, block, 0])
        a, b = turned[ask, block], others[held, block]
        for start in range(0, len(a), _STEP_ROWS):
            some = a[start:start + _STEP_ROWS]
            low, high = np.searchsorted(b[:, 0], [some[0, 0] - reach, some[-1, 0] + reach])
            near = b[low:high]
            away = (some ** 2).sum(axis=1)[:, None] - 2 * some @ near.T + (near ** 2).sum(axis=1)
            i, j = np.nonzero(away <= share + 1e-12)
            for at in range(0, len(i), _STEP_PAIRS):
                x = ask[start + i[at:at + _STEP_PAIRS]]
                y = held[low + j[at:at + _STEP_PAIRS]]
                close = ((turned[x] - others[y]) ** 2).sum(axis=2) <= share
                first = close[:, block] & (close.argmax(axis=1) == block)
                x, y = x[first], y[first]
                link = np.einsum("ij,ij->i", left[x], right[y]) >= least_cosine
                yield x[link], y[link]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked rows; ``root`` names each row's group by its first row."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def near_vectors(vectors: DataFrame, least_cosine: float, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link the vectors of each label whose cosine is at least ``least_cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links lead to, its own included) and ``kept``
    (whether that is its own id).

    A null label or vector, a vector of zeros, and one that holds a null or non-finite
    component link with nothing. Shorter vectors count as filled up with zeros. Rows
    that repeat an id are linked like any others. Null ids are kept but never name a
    component.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    real = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
            & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    width = rows.where(real).agg(F.max(F.size("vector"))).first()[0]
    alone = rows.where(~F.coalesce(real, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if width is None:
        return _named(alone, id_col)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(matrix(batch.column(2), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(units), pa.list_(pa.float64()))],
                names=["id", "label", "unit"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    units = rows.where(real).mapInArrow(
        scale, f"id {kinds['id']}, label {kinds['label']}, unit array<double>").checkpoint()
    distinct = (units.groupBy("label", "unit").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    # Any rotation finds all pairs; the principal axes leave the fewest candidates.
    axes = np.eye(width)
    if distinct.count() > 1:
        axes = PCA(k=width, inputCol="v", outputCol="p").fit(
            distinct.select(array_to_vector("unit").alias("v"))).pc.toArray()

    def link(tile: pa.Table) -> pa.Table:
        node, copies = tile.column("node").to_numpy(), tile.column("copies").to_numpy()
        points = matrix(tile.column("unit").combine_chunks(), width)
        ask = np.flatnonzero(tile.column("asks").to_numpy())
        held = np.flatnonzero(tile.column("held").to_numpy())
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for x, y in close_pairs(points[ask], points[held], axes, least_cosine):
            x, y = ask[x], held[y]
            other = x != y
            np.add.at(links, x[other], copies[y[other]])
            join_roots(root, x, y)
        found = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    tiles = in_tiles(distinct.drop("first"), ["label"], "node", F.lit(True), TILE_VECTORS)
    links = tiles.groupBy("label", "tile").applyInArrow(
        link, "node long, links long, root long").checkpoint()
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    lowest = (roots.join(distinct.select("node", "first"), "node").groupBy("root")
              .agg(F.min("first").alias("lowest")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    # Only vectors with links or copies differ from a row that stands alone.
    groups = (distinct.join(counts, "node", "left")
              .join(roots.join(lowest, "root").select("node", "lowest"), "node", "left")
              .where("copies > 1 or links > 0")
              .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("lowest", "first").alias("component_id")))
    joined = units.join(groups, ["label", "unit"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return _named(joined.unionByName(alone), id_col)


def _named(rows: DataFrame, id_col: str) -> DataFrame:
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return rows.select(F.col("id").alias(id_col), "n_links", "component_id", kept.alias("kept"))
