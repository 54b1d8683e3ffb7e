"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the XXH64 hashes of the
text's word shingles. Texts that differ in a few words get fingerprints that
differ in a few bits. Fingerprints within ``max_bits`` of each other are linked,
and linked documents form one group.

Candidate pairs come from pigeonhole blocks: with the 64 bits cut into
``max_bits + 2`` blocks, fingerprints that differ in at most ``max_bits`` bits
agree on two whole blocks or more. Each pair of blocks is therefore a join key,
and every candidate is then checked by its exact distance. Only distinct
fingerprints take part, so copies of one text cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.session import checkpoint_root

HASH_SEED = 42
_VOTES = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _VOTES):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + _VOTES], ends[i:i + _VOTES])], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str,
                      shingle_words: int) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).fill_null(b"")
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             names=["id", "bits"])

    return docs.mapInArrow(votes, f"id {docs.schema['id'].dataType.simpleString()}, bits long")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``bits`` at most ``max_bits`` apart."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]

    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    keys = F.array(*[F.struct(F.lit(i).alias("pair"),
                              F.col("bits").bitwiseAND(F.lit(signed(m | n))).alias("part"))
                     for i, (m, n) in enumerate(combinations(masks, 2))])
    keyed = prints.select("bits", F.explode(keys).alias("key")).select("bits", "key.*")
    left, right = keyed.withColumnRenamed("bits", "a"), keyed.withColumnRenamed("bits", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, ["pair", "part"]).where((F.col("a") < F.col("b")) & near).select(
        "a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the rows of ``docs`` whose texts are nearly the same.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group. Texts are lower-cased (A-Z)
    and cut at ASCII white space. A text with fewer words than a shingle is one
    shingle; null, empty and blank texts have fingerprint zero and group
    together. Rows that repeat an id stay separate rows of the same group. Null
    ids are kept but never name a group. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first"))
    roots = connected_components(close_pairs(distinct.select("bits"), max_bits))
    roots = roots.withColumnRenamed("node", "bits")
    linked = distinct.join(roots, "bits")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    groups = distinct.join(roots.join(lowest, "root").select("bits", "lowest"), "bits", "left")
    groups = groups.select("bits", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs``, with all its columns, of each near-duplicate group.

    The row with the smallest id stays; null ids come last. Rows are told apart by
    id and text, so different texts under one id are judged each for itself, and of
    rows that repeat both, any one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("text_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(text_col).alias("text"), key.alias("key"))
    groups = near_duplicates(rows, "key", "text", shingle_words, max_bits)
    # Only keys whose rows do not simply stay.
    marked = (groups.groupBy("key").agg(F.min("component_id").alias("first"),
                                        F.count("*").alias("times"))
              .select("key", (F.col("key") != F.col("first")).alias("copy"), "times")
              .where("copy or times > 1").checkpoint())
    kept = rows.join(marked.select("key"), "key", "left_anti").select("doc.*")
    repeated = marked.where("not copy").select("key")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
                            .select("doc.*"))
