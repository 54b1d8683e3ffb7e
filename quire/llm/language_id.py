"""Language identification with one Bloom filter per language, read side by side.

The filters are bit-sliced: slot ``i`` of the table holds bit ``i`` of every
language's filter, so the slots of an n-gram, combined by AND, give the mask of
all languages that contain it. A text's languages are counted over its n-grams,
each count is corrected for the filter's false positives, and the largest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import mixed, row_sums, text_slices

UNDETERMINED = "und"
GRAM_BYTES = 4
#: Labelled texts per language that the filters are learned from, about.
TEXTS_PER_LANGUAGE = 10_000
#: An n-gram seen less often than this says nothing about a language.
LEAST_SEEN = 3
#: A language contains an n-gram if it uses it at this share of the top user's rate or more.
TYPICAL_SHARE = 0.5
SLOTS_PER_GRAM = 16
#: One labelled text in so many is held out to learn how much of a text is known.
HELD_OUT_PART = 10

# ASCII bytes other than letters separate words; bytes of other characters count as letters.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, n-grams as numbers, n-gram offsets of each row), slice by slice."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), " ", "")
    for first, data, offsets in text_slices(padded):
        data = _LETTER[data]
        count = max(len(data) - GRAM_BYTES + 1, 0)
        grams, inner = np.zeros(count, np.uint64), np.ones(count, bool)
        for k in range(GRAM_BYTES):
            part = data[k:k + count]
            grams = (grams << np.uint64(8)) | part
            if 0 < k < GRAM_BYTES - 1:
                inner &= part != 0x20
        at = np.flatnonzero(inner)
        yield first, grams[at], np.searchsorted(at, offsets)


@dataclass(frozen=True)
class LanguageFilters:
    """The languages, the bit-sliced table (64 languages a column) and false positive rates."""

    languages: list[str]
    table: np.ndarray
    false_rates: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that contain each n-gram."""
        spread = mixed(grams)
        last = np.uint64(len(self.table) - 1)
        return self.table[spread & last] & self.table[(spread >> np.uint64(32)) & last]

    def shares(self, masks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Corrected share of each row's n-grams that each language contains."""
        total = np.maximum(np.diff(rows), 1)
        shares = np.zeros((len(rows) - 1, len(self.languages)))
        for k, rate in enumerate(self.false_rates):
            hits = row_sums((masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1), rows)
            shares[:, k] = np.maximum(hits / total - rate, 0) / (1 - rate)
        return shares


def fit_language_filters(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang",
                         texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Learn the filters from labelled texts.

    Each language gives about ``texts_per_language`` texts, chosen by a hash of
    the id, so the model's size does not grow with the corpus. Rows without a
    text or language teach nothing; without any labelled row there is no
    language to predict.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                               F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint64), np.zeros(0))
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1.0, texts_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < share[F.col("lang")]).select(
        "text", number[F.col("lang")].alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint64)
            for first, grams, rows in _grams(batch.column(0)):
                owner = np.repeat(langs[first:first + len(rows) - 1], np.diff(rows))
                keys, seen = np.unique((owner << np.uint64(32)) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)),
                                                  pa.array(seen)], names=["key", "seen"])

    counts = (sample.mapInArrow(count, "key long, seen long").groupBy("key")
              .agg(F.sum("seen").alias("seen")).where(F.col("seen") >= LEAST_SEEN).toPandas())
    keys, seen = counts["key"].to_numpy(np.uint64), counts["seen"].to_numpy(float)
    lang, gram = (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF)
    rate = seen / np.maximum(np.bincount(lang, seen, len(languages)), 1)[lang]
    names, owner = np.unique(gram, return_inverse=True)
    top = np.zeros(len(names))
    np.maximum.at(top, owner, rate)
    typical = rate >= TYPICAL_SHARE * top[owner]
    slots = 1 << max(10, int(len(names) * SLOTS_PER_GRAM - 1).bit_length())
    table = np.zeros((slots, (len(languages) + 63) // 64), np.uint64)
    spread, last = mixed(gram[typical]), np.uint64(slots - 1)
    owner = lang[typical]
    bit = np.uint64(1) << (owner % 64).astype(np.uint64)
    for at in (spread & last, (spread >> np.uint64(32)) & last):
        np.bitwise_or.at(table, (at.astype(np.int64), owner // 64), bit)
    filled = [((table[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean()
              for k in range(len(languages))]
    return LanguageFilters(languages, table, np.array(filled) ** 2)


def language_of(text: Column | str, model: LanguageFilters) -> Column:
    """The language of each text, as a struct of ``lang``, ``score`` and ``share``.

    ``score`` is the winner's part of all languages' evidence, from 0 to 1. A
    null text or one without letters is ``und`` with score 0. A text with
    letters always gets a learned language (the first by name on a tie, with
    score 0 if no n-gram is known), unless there is none to learn from. ``share``
    is the part of the text's n-grams that the winner contains, and null for a text
    too short to have any.
    """
    languages = model.languages

    @F.arrow_udf("lang string, score double, share double")
    def judge(texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        share, judged = np.zeros(len(texts)), np.zeros(len(texts), bool)
        if languages:
            for first, grams, rows in _grams(texts):
                shares = model.shares(model.masks(grams), rows)
                part = slice(first, first + len(rows) - 1)
                best[part] = shares.argmax(axis=1)
                share[part], judged[part] = shares.max(axis=1), np.diff(rows) > 0
                score[part] = share[part] / np.maximum(shares.sum(axis=1), 1e-9)
        known = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(
            zero_copy_only=False) & bool(languages)
        names = np.array([*languages, UNDETERMINED], object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(known, best, len(languages))], pa.string()),
             pa.array(np.where(known, score, 0.0)), pa.array(share, mask=~judged)],
            names=["lang", "score", "share"])

    return judge(text)


def least_share(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang") -> float:
    """The ``share`` below which a text is in none of the languages of ``labelled``.

    It is half of what 99 in 100 labelled texts reach that the filters have not
    seen, so that clean texts stay well above it; 0 if no text can be held out.
    """
    held_out = F.pmod(F.xxhash64(id_col, F.lit("held out")), F.lit(HELD_OUT_PART)) == 0
    model = fit_language_filters(labelled.where(~held_out), id_col, text_col, lang_col)
    share = language_of(text_col, model)["share"]
    reached = labelled.where(held_out & F.col(lang_col).isNotNull()).select(share.alias("share"))
    return (reached.agg(F.percentile_approx("share", 0.01)).first()[0] or 0.0) / 2
