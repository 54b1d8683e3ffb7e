"""Spelling variants: words of a corpus that differ by one letter, grouped by frequency.

Near words are found with a bit-sliced position index. For every position and letter it
holds one bit per word of the vocabulary. A word is looked up letter by letter, for all
other words at once: one set keeps the words without an error so far, others those
with one error, which from there on are compared at the same or at the next position.

Two words that differ by one letter share their first or their second half. The
vocabulary is therefore dealt out by halves, and each pair is compared only where it
can be found. Halves that very many words share are cut into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.tiles import in_tiles
from quire.session import checkpoint_root

#: Letters that words are made of.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Distinct words of the corpus for each part that the halves are dealt to.
PART_WORDS = 16384
#: Most words, about, that one index holds.
INDEX_WORDS = 8192
_STEP_WORDS = 512


def count_words(texts: DataFrame, text_col: str, least_length: int, least_count: int) -> DataFrame:
    """``word, n``: runs of at least ``least_length`` letters, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}"), 0)
    return (texts.select(F.explode(runs).alias("run"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


class PositionIndex:
    """Bits of the words that hold a letter at a position, for words of ``size`` or
    ``size + 1`` letters, given as rows of code points that end in zeros."""

    def __init__(self, codes: np.ndarray, size: int):
        self.size = size
        self.letters, places = np.unique(codes[:, :size + 1], return_inverse=True)
        places = places.reshape(len(codes), size + 1)
        # The last letter stands for all that no word holds.
        self.bits = np.stack([self._pack(places[:, p] == np.arange(len(self.letters) + 1)[:, None])
                              for p in range(size + 1)])
        self.longer = self._pack(codes[None, :, size] != 0)[0]

    @staticmethod
    def _pack(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

    def near(self, codes: np.ndarray, half: int, shared: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``codes``, word of the index) that differ by one letter.

        The rows have ``size`` letters each. Only pairs that share their first ``half``
        letters are returned, or only those that do not.
        """
        at = np.searchsorted(self.letters, codes)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == codes
        at = np.where(known, at, len(self.letters))
        exact = np.full((len(codes), self.bits.shape[2]), ~np.uint64(0))
        replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
        for place in range(self.size):
            if place == half:
                start = exact if shared else ~exact
            here, next_place = self.bits[place, at[:, place]], self.bits[place + 1, at[:, place]]
            replaced = (replaced & here) | (exact & ~here)
            inserted = (inserted | exact) & next_place
            exact = exact & here
        found = start & ((replaced & ~self.longer) | ((inserted | exact) & self.longer))
        row, block = np.nonzero(found)
        bit = np.unpackbits(found[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, offset = np.nonzero(bit)
        return row[which], block[which] * 64 + offset


def code_points(words: pa.Array, width: int) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    return np.array(words.to_pylist(), f"<U{width}").view(np.uint32).reshape(len(words), width)


def near_words(counts: DataFrame, least_length: int) -> DataFrame:
    """``word, n_near`` and ``best``, the near word of largest ``n``, for words that have any."""
    size = F.char_length("word").cast("int")
    parts = -(-counts.count() // PART_WORDS) or 1
    # Words of one length meet those of the same length and of one letter more.
    places = (counts.withColumn("size", F.explode(F.filter(F.array(size, size - 1), lambda s: s >= least_length)))
              .withColumn("second", F.explode(F.array(F.lit(False), F.lit(True)))))
    half = F.floor(F.col("size") / 2).cast("int")
    shared = F.when(F.col("second"), F.right("word", half)).otherwise(F.left("word", half))
    places = places.withColumn("part", F.pmod(F.xxhash64(shared), F.lit(parts)))

    def compare(tile: pa.Table) -> pa.Table:
        length, second = tile.column("size")[0].as_py(), tile.column("second")[0].as_py()
        words, n = tile.column("word").combine_chunks(), tile.column("n").to_numpy()
        codes = code_points(words, length + 1)
        ask = np.flatnonzero(tile.column("asks").to_numpy())
        held = np.flatnonzero(tile.column("held").to_numpy())
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        if len(ask) and len(held):
            index = PositionIndex(codes[held], length)
            for start in range(0, len(ask), _STEP_WORDS):
                some = ask[start:start + _STEP_WORDS]
                a, b = index.near(codes[some, :length], length // 2, not second)
                pairs.append((some[a], held[b]))
        a, b = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, np.int64)]) for i in (0, 1))
        # Longer words ask elsewhere, so these pairs are told to both.
        longer = codes[b, length] != 0
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        place = np.empty(len(words), np.int64)
        place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort((place[b], -n[b], a))
        owner, first, times = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][first]
        return pa.table({"word": words.take(pa.array(owner)), "n_near": times, "less": -n[best],
                         "near": words.take(pa.array(best))})

    group = ["size", "second", "part"]
    found = (in_tiles(places, group, "word", size == F.col("size"), INDEX_WORDS)
             .groupBy(*group, "tile").applyInArrow(compare, "word string, n_near long, less long, near string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("less", "near")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where a chain of ``word, form`` ends. Chains must not close to rings."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", "root", "next").checkpoint()
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots


def spelling_variants(texts: DataFrame, text_col: str = "text", least_length: int = 6,
                      least_count: int = 5, dominance: int = 5) -> DataFrame:
    """Group the words of all texts with the more frequent words they may be misspelt from.

    Words are runs of Latin letters, with A-Z lower-cased, of at least ``least_length``
    letters and ``least_count`` occurrences. Two are near if one inserted, deleted or
    replaced letter leads from one to the other. A word's ``form`` is its most frequent
    near word (ties: first in code-point order), if that is at least ``dominance`` times
    as frequent.

    Returns ``word, form, root`` (the last form of forms, or the word itself), ``n``
    (occurrences), ``n_near`` (near words) and ``form_n`` (the form's occurrences). Null
    texts hold no words. Repeated rows count each time. Other columns are ignored.
    """
    checkpoint_root(texts.sparkSession)
    counts = count_words(texts, text_col, least_length, least_count).checkpoint()
    frequent = -F.col("best.less") >= dominance * F.col("n")
    words = counts.join(near_words(counts, least_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = last_forms(words.where("form is not null").select("word", "form"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
