"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learned from toxic texts, one from ordinary texts. Each gives the
probability of a word after the word before it. Both discount their counts of word
pairs and fall back on single words, and those on shared counts (the number of
different words that a word follows), so an expression that is rare in both classes
says nothing either way. A text is judged by the mean log-likelihood ratio of its
words and by that of its most telling word, so that an insult weighs as much in a
long text as in a short one. A logistic curve, fitted on labelled texts that the
counts have not seen, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import find, mixed, row_sums, text_slices, word_hashes

#: Labelled texts per class that the models are learned from, about.
TEXTS_PER_CLASS = 10_000
#: One labelled text in so many calibrates the score instead of being counted.
CALIBRATION_PART = 5
#: Taken off every count before it speaks for a class.
DISCOUNT = 2.0
#: Taken off the counts of word pairs. A pair seen in few texts tells of these texts alone.
PAIR_DISCOUNT = 50.0
#: Sightings that every word has in the shared counts besides its own. As unknown words
#: have them too, single words' rates only compare the classes and do not add up to 1.
SHARED_WEIGHT = 200.0
#: Sightings after a word that a class takes over from both classes together.
SHARED_AFTER = 200.0
TOXIC_AT = 0.7

_CLASSES = ("plain", "toxic")


def _expressions(texts: pa.Array
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words, words before them or 0, word pairs, word offsets), slice by slice."""
    for first, data, offsets in text_slices(texts):
        words, rows = word_hashes(data, offsets)
        before = np.zeros(len(words), np.uint64)
        before[1:] = words[:-1]
        before[rows[:-1][np.diff(rows) > 0]] = 0
        yield first, words, before, mixed(before * np.uint64(3) + words), rows


@dataclass(frozen=True)
class ToxicityModel:
    """Probabilities of words and word pairs in both classes, by sorted hashes.

    Per word: its probability in each class, and the share of the pairs it begins that
    is left to the next word's own probability. Per pair: the part of the next word's
    conditional probability that comes from sightings of the pair. Every table ends
    with the values of words and pairs that are not in it.
    """

    words: np.ndarray
    word_rates: np.ndarray
    left: np.ndarray
    pairs: np.ndarray
    pair_rates: np.ndarray
    weights: tuple[float, float, float] = (0.0, 0.0, -30.0)

    def _ratios(self, words: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """log P(word | word before, toxic) - log P(word | word before, ordinary)."""
        alone = self.word_rates[find(self.words, words)]
        left = self.left[find(self.words, before)]
        rates = self.pair_rates[find(self.pairs, pairs)] + left[:, None] * alone
        return np.log(rates[:, 1] / rates[:, 0])

    def contrasts(self, texts: pa.Array) -> np.ndarray:
        """Per text: the largest and the mean log-likelihood ratio of its words."""
        out = np.zeros((len(texts), 2))
        for first, words, before, pairs, rows in _expressions(texts):
            ratio = self._ratios(words, before, pairs)
            full = np.flatnonzero(np.diff(rows))
            if len(full):
                out[first + full, 0] = np.maximum.reduceat(ratio, rows[full])
                out[first + full, 1] = (row_sums(ratio, rows) / np.maximum(np.diff(rows), 1))[full]
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        z = self.contrasts(texts) @ np.array(self.weights[:2]) + self.weights[2]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from the ``docs`` whose id has label 1 (toxic) or 0 (ordinary) in ``labels``.

    Each class gives about ``texts_per_class`` texts, chosen by a hash of the
    id, so neither the model nor the list of chosen ids grows with the corpus.
    Calibration weights each text by how many it stands for, so that the scores
    follow the classes' natural ratio whatever the size of the sample.
    Rows with other labels, null ids or null texts are passed over. If a class
    has no label, every text scores about 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    labels = labels.where("id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return _UNTAUGHT
    shares = np.array([min(1.0, texts_per_class / sizes[c]) for c in (0, 1)])
    share = F.when(F.col("toxic") == 1, float(shares[1])).otherwise(float(shares[0]))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(CALIBRATION_PART))
    chosen = labels.where(draw < share).dropDuplicates(["id"]).withColumn("fold", fold)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "text is not null").join(F.broadcast(chosen), "id")
    model = learn_models(sample.where("fold > 0").select("text", "toxic"))

    @F.arrow_udf("array<double>")
    def contrasts(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.contrasts(texts)), pa.list_(pa.float64()))

    held = sample.where("fold = 0").select(contrasts("text").alias("x"), "toxic").toPandas()
    if held["toxic"].nunique() < 2:
        return replace(model, weights=(4.0, 0.0, -4.0))
    toxic = held["toxic"].to_numpy(np.int64)
    return replace(model, weights=_logistic(np.stack(held["x"]), toxic, 1 / shares[toxic]))


#: Knows no expression, so that nothing speaks for a class.
_UNTAUGHT = ToxicityModel(np.zeros(0, np.uint64), np.ones((1, 2)), np.ones(1),
                          np.zeros(0, np.uint64), np.zeros((1, 2)))


def learn_models(texts: DataFrame) -> ToxicityModel:
    """Count in how many texts of each class a word pair stands, and derive both models.

    A word's count is that of the pairs it ends, so a text speaks once for each
    surrounding of a word, however often it repeats it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for first, words, before, pairs, rows in _expressions(batch.column(0)):
                text = np.repeat(np.arange(first, first + len(rows) - 1), np.diff(rows))
                own = mixed(text.astype(np.uint64) * np.uint64(3) + pairs)
                once = np.unique(own, return_index=True)[1]
                names, at, where = np.unique(pairs[once], return_index=True, return_inverse=True)
                seen = np.bincount(where * 2 + labels[text[once]], minlength=2 * len(names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (names.view(np.int64), before[once[at]].view(np.int64),
                                           words[once[at]].view(np.int64), seen[0::2], seen[1::2])],
                    names=["pair", "before", "word", *_CLASSES])

    def kept(c: str, discount: float) -> Column:
        return F.greatest(F.col(c) - discount, F.lit(0.0))

    counts = (texts.mapInArrow(count, "pair long, before long, word long, plain long, toxic long")
              .groupBy("pair").agg(F.min("before").alias("before"), F.min("word").alias("word"),
                                   *[F.sum(c).alias(c) for c in _CLASSES]).persist())
    words = counts.groupBy("word").agg(F.count("*").alias("contexts"),
                                       *[F.sum(c).alias(c) for c in _CLASSES])
    sums = words.agg(F.sum("contexts"), *[F.sum(c) for c in _CLASSES],
                     *[F.sum(kept(c, DISCOUNT)) for c in _CLASSES]).first()
    if not sums[0]:
        counts.unpersist()
        return _UNTAUGHT
    kinds, totals, held = sums[0], np.array(sums[1:3], float), np.array(sums[3:5], float)
    begun = counts.groupBy(F.col("before").alias("word")).agg(
        F.sum(F.col("plain") + F.col("toxic")).alias("begun"),
        *[F.sum(kept(c, PAIR_DISCOUNT)).alias(f"kept_{c}") for c in _CLASSES])
    ends = words.where(F.greatest(*_CLASSES) > DISCOUNT)
    known = ends.join(begun.where("kept_plain + kept_toxic > 0"), "word", "full").fillna(
        0).toPandas().sort_values("word", key=lambda w: w.to_numpy(np.int64).view(np.uint64))
    told = counts.where(F.greatest(*_CLASSES) > PAIR_DISCOUNT).select(
        "pair", "before", *_CLASSES).toPandas().sort_values(
        "pair", key=lambda p: p.to_numpy(np.int64).view(np.uint64))
    counts.unpersist()

    # What the discounts take from words is spread by the shared counts, alike for both classes.
    spread = np.mean(1 - held / np.maximum(totals, 1)) / (kinds + SHARED_WEIGHT)
    own = np.maximum(known[list(_CLASSES)].to_numpy(float) - DISCOUNT, 0) / np.maximum(totals, 1)
    contexts = np.append(known["contexts"].to_numpy(float), 0)
    word_rates = np.vstack([own, np.zeros(2)]) + (spread * (contexts + SHARED_WEIGHT))[:, None]
    kept_after = np.vstack([known[[f"kept_{c}" for c in _CLASSES]].to_numpy(float), np.zeros(2)])
    seen_after = kept_after.sum(1) / np.maximum(np.append(known["begun"].to_numpy(float), 0), 1)

    # A class that has seen little after a word expects there what both have seen.
    keys = known["word"].to_numpy(np.int64).view(np.uint64)
    at = find(keys, told["before"].to_numpy(np.int64).view(np.uint64))
    pairs = np.maximum(told[list(_CLASSES)].to_numpy(float) - PAIR_DISCOUNT, 0)
    both = pairs.sum(1) / kept_after[at].sum(1)
    pair_rates = seen_after[at, None] * ((pairs + SHARED_AFTER * both[:, None])
                                         / (kept_after[at] + SHARED_AFTER))
    return ToxicityModel(keys, word_rates, 1 - seen_after,
                         told["pair"].to_numpy(np.int64).view(np.uint64),
                         np.vstack([pair_rates, np.zeros(2)]))


def _logistic(x: np.ndarray, y: np.ndarray, stands_for: np.ndarray
              ) -> tuple[float, float, float]:
    """Weights of the two comparisons and the constant, by damped Newton steps.

    Each row counts ``stands_for`` times.
    """
    weights, inputs = np.zeros(3), np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = inputs.T @ (inputs * (stands_for * p * (1 - p))[:, None]) + 0.01 * np.eye(3)
        weights += np.linalg.solve(bend, inputs.T @ (stands_for * (y - p)) - 0.01 * weights)
    return tuple(weights.tolist())


def toxicity_of(text: Column | str, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that each text is toxic.

    Null and empty texts score like a text of unknown words, for which nothing
    speaks either way.
    """

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return judge(text)
