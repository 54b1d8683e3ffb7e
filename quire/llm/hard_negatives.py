"""Hard negatives for contrastive training, found by pruning coordinates.

An anchor's positives are the vectors of its own label with the largest inner product.
A hard negative has another label and a score just below a positive's. Both searches ask
for the best scores inside a band, and use the same index: vectors sorted by length and
cut into buckets, each with a sorted list of values for every coordinate of its
directions. From the least score that still matters follows how far a vector's
direction may be from the anchor's, and so which values its coordinates may have. For
the anchor's largest coordinates these ranges are looked up in the sorted lists. Only
vectors in all ranges are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quire.llm.knn_join import matrix, products
from quire.operators.tiles import in_tiles
from quire.session import checkpoint_root

#: Most vectors, about, that one task searches, and most anchors it searches for.
TILE_VECTORS = 16384
BUCKET_VECTORS = 2048
#: Largest coordinates of an anchor whose ranges are looked up.
FOCUS = 4
#: From this part of a bucket on, scoring all of it costs less than cutting sets.
_MOST = 0.25
_ANY = 1 << 62


def feasible(directions: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of each coordinate of unit vectors that have at least ``cosine`` with each row."""
    own, spread = np.arccos(np.clip(directions, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
    return (np.cos(np.minimum(own + spread, np.pi)) - 1e-7,
            np.cos(np.maximum(own - spread, 0)) + 1e-7)


def buckets(points: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
    """(greatest length, rows, order of each coordinate, sorted coordinates), longest first."""
    length = np.sqrt((points ** 2).sum(axis=1))
    rows = np.argsort(-length, kind="stable")
    for start in range(0, len(rows), BUCKET_VECTORS):
        part = rows[start:start + BUCKET_VECTORS]
        directions = points[part] / np.maximum(length[part], 1e-300)[:, None]
        order = np.argsort(directions, axis=0)
        yield length[part[0]], part, order, np.take_along_axis(directions, order, axis=0)


def candidates(anchors: np.ndarray, length: np.ndarray, least: np.ndarray, longest: float,
               order: np.ndarray, lists: np.ndarray) -> list[np.ndarray | None]:
    """Places in a bucket that may reach the ``least`` score of each anchor; None for all."""
    size = len(order)
    cosine = least / np.maximum(length * longest, 1e-300) * (1 - 1e-9)
    low, high = feasible(anchors / np.maximum(length, 1e-300)[:, None], cosine)
    out: list[np.ndarray | None] = []
    for row, focus in enumerate(np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]):
        if cosine[row] <= 0 or cosine[row] > 1:
            out.append(None if cosine[row] <= 0 else np.zeros(0, np.int64))
            continue
        ranges = sorted((np.subtract(*(ends := (np.searchsorted(lists[:, f], high[row, f], "right"),
                                                np.searchsorted(lists[:, f], low[row, f])))), f, ends)
                        for f in focus)
        if ranges[0][0] > _MOST * size:
            out.append(None)
            continue
        inside = np.zeros(size, np.int8)
        for _, f, (end, start) in ranges:
            inside[order[start:end, f]] += 1
        out.append(np.flatnonzero(inside == len(ranges)))
    return out


def best_in_bands(anchors: np.ndarray, names: np.ndarray, labels: np.ndarray, bands: list,
                  points: np.ndarray, ids: np.ndarray, kinds: np.ndarray, same: bool, k: int
                  ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, band, ids, scores) of the ``k`` best rows in each ``(low, high)`` band.

    Only rows of the anchor's label count if ``same``, else only those of others. An
    anchor's own id never counts. Ties go to the smaller id.
    """
    length = np.sqrt((anchors ** 2).sum(axis=1))
    found = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(b) for b in bands]
    least = np.array([min(low for low, _ in b) for b in bands], float)
    for longest, part, order, lists in buckets(points):
        chosen = candidates(anchors, length, least, longest, order, lists)
        whole = [row for row, some in enumerate(chosen) if some is None]
        all_scores = dict(zip(whole, products(anchors[whole], points[part]))) if whole else {}
        for row, some in enumerate(chosen):
            at = part if some is None else part[some]
            if not len(at):
                continue
            scores = all_scores[row] if some is None else products(anchors[row:row + 1], points[at])[0]
            fits = ((kinds[at] == labels[row]) == same) & (ids[at] != names[row]) & (scores >= least[row])
            at, scores = ids[at[fits]], scores[fits]
            reached = []
            for band, (low, high) in enumerate(bands[row]):
                inside = (scores >= low) & (scores <= high)
                old_ids, old_scores = found[row][band]
                new = np.concatenate([old_ids, at[inside]]), np.concatenate([old_scores, scores[inside]])
                top = np.lexsort((new[0], -new[1]))[:k]
                found[row][band] = new[0][top], new[1][top]
                reached.append(low if len(top) < k else new[1][top[-1]])
            least[row] = min(reached)
    for row, parts in enumerate(found):
        for band, (at, scores) in enumerate(parts):
            yield row, band, at, scores


def _search(rows: DataFrame, group: list[str], same: bool, k: int, width: int) -> DataFrame:
    """``anchor, band, id, score`` and ``rank`` of the ``k`` best rows in each anchor's ``bands``."""

    def solve(tile: pa.Table) -> pa.Table:
        ask = np.flatnonzero(tile.column("asks").to_numpy())
        held = np.flatnonzero(tile.column("held").to_numpy())
        ids, labels = tile.column("id").to_numpy(), tile.column("kind").to_numpy()
        points = matrix(tile.column("vector").combine_chunks(), width)
        bands = [[(b["low"], b["high"]) for b in row.as_py()] for row in tile.column("bands").take(ask)]
        out: list[list] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(ask):
            for row, band, at, scores in best_in_bands(points[ask], ids[ask], labels[ask], bands,
                                                       points[held], ids[held], labels[held], same, k):
                for column, values in zip(out, (np.full(len(at), ids[ask[row]]), np.full(len(at), band),
                                                at, scores)):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["anchor", "band", "id", "score"])

    tiles = in_tiles(rows, group, "id", F.size("bands") > 0, TILE_VECTORS)
    found = tiles.groupBy(*group, "tile").applyInArrow(solve, "anchor long, band long, id long, score long")
    order = W.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: float = 256.0,
                   id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    Components are turned into ``floor(scale * x)``; a score is an inner product. An
    anchor's positives are the ``positives`` best other rows of its label. Its negatives
    are the ``negatives`` best rows of other labels that score from ``least_percent`` to
    ``most_percent`` of the positive's score. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``; nothing for a positive without such negatives, as any that scores
    below zero. Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as filled up with zeros. Of rows that
    repeat an id, that with the smallest label and vector counts.
    """
    checkpoint_root(vectors.sparkSession)
    real = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where("id is not null and label is not null and vector is not null").where(real))
    single = kept.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    whole = F.transform("row.vector", lambda x: F.floor(scale * x).cast("double"))
    rows = single.select("id", "row.label", F.xxhash64("row.label").alias("kind"), whole.alias("vector"),
                         "row.anchor").checkpoint()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    band = "array<struct<low:bigint,high:bigint>>"
    every = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"))).cast(band)
    none = F.array().cast(band)
    best = _search(rows.withColumn("bands", F.when(F.col("anchor"), every).otherwise(none)).drop("anchor"),
                   ["label"], True, positives, width).checkpoint()
    # Exact bounds in whole numbers: least * positive <= 100 * negative <= most * positive.
    low = F.expr(f"-((-{least_percent} * score - pmod(-{least_percent} * score, 100)) div 100)")
    high = F.expr(f"({most_percent} * score - pmod({most_percent} * score, 100)) div 100")
    best = best.where("score >= 0").select(
        "anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("band"), F.struct(low.alias("low"), high.alias("high")).alias("range"))
    asked = best.groupBy(F.col("anchor").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("band", "range"))), lambda b: b["range"])
        .cast(band).alias("bands"))
    found = _search(rows.drop("anchor").join(asked, "id", "left")
                    .withColumn("bands", F.coalesce("bands", none)), [], False, negatives, width)
    return found.join(best, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
