"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds a polynomial hash, modulo a prime, of each of its
beginnings. The hash of any span follows from two entries, so spans compare in
constant time, and the longest common extension of two places is found by binary
search. A text's fingerprint samples the hashes of all its short spans: texts that
share spans share a like part of their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
_BASES = (1_000_003, 1_812_433_253 % PRIME)
#: Code points of the spans that a fingerprint samples.
SPAN_CHARS = 16
#: Texts of fewer code points (first) sample shorter spans (second) too.
SHORTER_SPANS = ((128, 4), (32, 2))
#: Samples in a fingerprint; each holds the least of its share of the span hashes.
SAMPLES = 64
_EMPTY = 0xFFFF

_tables: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of both bases, then of their inverses, modulo the prime."""
    if not _tables or len(_tables[0]) < size:
        size = max(size, 1 << 17)
        _tables.clear()
        for base in (*_BASES, *[pow(b, -1, PRIME) for b in _BASES]):
            table = np.ones(1, np.uint64)
            while len(table) < size:  # doubled by multiplying with the next power
                step = np.uint64(pow(base, len(table), PRIME))
                table = np.concatenate([table, table * step % np.uint64(PRIME)])
            _tables.append(table)
    return _tables


class PrefixHashes:
    """The prefix array of one text, over its code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size = len(points)
        points = points.astype(np.uint64) + np.uint64(1)
        tables = _powers(self.size + 1)
        self.sums = [np.zeros(self.size + 1, np.uint64) for _ in _BASES]
        for sums, power in zip(self.sums, tables):
            # Terms stay below 2**31, so a running sum of 2**32 of them fits 64 bits.
            np.cumsum(points * power[:self.size] % np.uint64(PRIME), out=sums[1:])
            sums %= np.uint64(PRIME)

    def spans(self, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
        """Hashes of the spans ``text[start:end]`` under one of the two bases."""
        inverse = _powers(self.size + 1)[len(_BASES) + base]
        part = self.sums[base][ends] + np.uint64(PRIME) - self.sums[base][starts]
        return part % np.uint64(PRIME) * inverse[starts] % np.uint64(PRIME)

    def span(self, start: int, end: int) -> int:
        """One hash of 62 bits of ``text[start:end]``; equal spans have equal hashes."""
        high, low = (int(self.spans(np.array([start]), np.array([end]), b)[0]) for b in (0, 1))
        return high << 31 | low

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def samples(self) -> np.ndarray:
        """The least span hash in each of ``SAMPLES`` classes, as 16 bits."""
        out = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
        sizes = [SPAN_CHARS, *[chars for below, chars in SHORTER_SPANS if self.size < below]]
        for chars in sizes if self.size else []:
            starts = np.arange(max(1, self.size - chars + 1))
            spans = self.spans(starts, np.minimum(starts + chars, self.size))
            spans = spans * np.uint64(0x9E3779B97F4A7C15)
            np.minimum.at(out, (spans >> np.uint64(58)).astype(np.int64), spans)
        kept = (out >> np.uint64(20)).astype(np.int64) % _EMPTY
        return np.where(out == np.iinfo(np.uint64).max, _EMPTY, kept).astype(np.uint16)

    def fingerprint(self) -> str:
        """Hash of the whole text, then its samples, in hex digits."""
        return f"{self.span(0, self.size):016x}" + self.samples().astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of spans that two fingerprints' texts have in common, 0 to 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(f[16:]), ">u2") for f in (one, other))
    used = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[used].mean()) if used.any() else 0.0


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                      ) -> DataFrame:
    """Fingerprint every text, and what it becomes when its end is overwritten.

    In the edited text, the last half of the code points (rounded down) is replaced
    by as many of the beginning of the next document, or all it has. Documents
    follow one another by descending id, the first again after the last.

    Returns the id, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text's and the next document's fingerprint) and ``kept_chars``, the
    code points that text and edited text share from the start. Null texts count
    as empty. Null ids come last; rows that repeat an id follow each other by text.
    Other columns are ignored.

    Documents are dealt to ranges of ids. The first one of each range also goes to
    the range before it, so every task finds each document's successor at hand.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    lowest = -(1 << 63)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("at"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)] or [0.5],
                                        10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def range_of(at: pa.Array) -> pa.Array:
        # Range 0 holds the largest ids.
        return pa.array((len(cuts) - np.searchsorted(cuts, at.to_numpy())).astype(np.int32))

    heads = {r["range"]: r["head"] for r in docs.select("at").withColumn("range", range_of("at"))
             .groupBy("range").agg(F.max("at").alias("head")).collect()}
    order = sorted(heads)
    before = {heads[r]: order[i - 1] for i, r in enumerate(order)}

    @F.arrow_udf("array<int>")
    def ranges_of(at: pa.Array) -> pa.Array:
        own = len(cuts) - np.searchsorted(cuts, at.to_numpy())
        # The successor of a range's last document is marked by a number below zero.
        return pa.array([[int(r), -1 - before[x]] if x in before else [int(r)]
                         for r, x in zip(own, at.to_pylist())], pa.list_(pa.int32()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last document, until its successor comes

        def rows(items: Iterator[tuple]) -> Iterator[tuple]:
            nonlocal waiting
            for part, follows, name, text in items:
                if waiting is None and follows:
                    continue
                here = (part, name, text, prefix := PrefixHashes(text), prefix.fingerprint())
                if waiting is not None and waiting[0] == part:
                    yield edited(*waiting[1:], text, here[-1])
                waiting = None if follows else here

        def edited(name: object, text: str, prefix: PrefixHashes, own: str, after: str,
                   following: str) -> tuple:
            half = prefix.size // 2
            new = text[:prefix.size - half] + after[:half]
            other = PrefixHashes(new)
            changed = other.fingerprint()
            return (name, prefix.size, new, own, changed, likeness(own, changed),
                    likeness(own, following), prefix.common_extension(0, other, 0))

        for batch in batches:
            done = list(rows(zip(*[c.to_pylist() for c in batch.columns])))
            columns = zip(*done) if done else [[]] * 8
            types = [batch.column(2).type, pa.int64(), pa.string(), pa.string(), pa.string(),
                     pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)],
                names=["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next", "kept_chars"])

    dealt = (docs.select("id", "text", "at", F.explode(ranges_of("at")).alias("range"))
             .select(F.when(F.col("range") < 0, -1 - F.col("range")).otherwise(F.col("range"))
                     .alias("part"), (F.col("range") < 0).alias("follows"), "id", "text", "at"))
    return (dealt.repartitionById(len(cuts) + 1, "part")
            .sortWithinPartitions("part", "follows", F.desc("at"), "text")
            .select("part", "follows", "id", "text")
            .mapInArrow(compare, f"id {kind}, n_chars long, edited_text string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, "
                                 "near_next double, kept_chars long")
            .withColumnRenamed("id", id_col))
