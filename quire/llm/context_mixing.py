"""Text probabilities by online logistic mixing of context predictors.

Every token (a word, or the end of the text) has an eight-bit class, taken from
its last letters. The class is predicted bit by bit: several hashed contexts (the
words and classes before the token) each give a probability for the next bit,
from what followed them in the corpus. A logistic mixer combines these with
weights that are gated by the bit's place. Weights and a final table of
corrections are adapted after every token, through the whole text. Given its class, a
token is predicted by its corpus count. The letters of a word that the corpus does not
hold are predicted bit by bit in the same way, from the letters before them. All
together give the text's probability and bits per byte.

Corpus counts cover every learning text. They stay in a distributed table; only
tokens that make up at least one part in ``FREQUENT_TOKENS`` of the corpus, of
which there cannot be more than that number, are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import _LOWER, find, mixed, row_sums, span_hashes, text_slices, word_spans
from quire.session import checkpoint_root

CLASSES = 256
BITS = 8
#: Classes this many tokens back are contexts, each for itself.
LAGS = 4
#: Hash buckets of the context that is the whole word before.
WORD_CONTEXTS = 4096
FREQUENT_TOKENS = 1 << 20
#: Letters before a letter that are contexts, and hash buckets for each number of two or more.
LETTER_LAGS = 3
LETTER_CONTEXTS = 4096
#: Taken from every token's count and left to the words that its class does not hold yet.
DISCOUNT = 0.75
#: Added to the curvature of the weights, so that little text moves them little.
STEADINESS = 10.0
LEARNING_RATE = 0.004
CORRECTION_RATE = 0.02
_CORRECTIONS = 24
#: Bytes of text that are scored together; long texts cost less the more there are of them.
_SCORED_BYTES = 1 << 22
#: Tokens whose predictions are looked up at a time.
_STEP_TOKENS = 1 << 16
#: Tokens whose slopes are summed at a time; their numbers fit a processor's cache.
_SUMMED_TOKENS = 1 << 14

_END = np.uint64(0x5851F42D4C957F2D)
_CONTEXTS = LAGS + 2
_ROWS = 1 + LAGS * CLASSES + WORD_CONTEXTS
_LETTER_ROWS = 1 + CLASSES + (LETTER_LAGS - 1) * LETTER_CONTEXTS


def tokens_of(data: np.ndarray, offsets: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token hashes, token classes, token offsets of the rows) of a slice of texts."""
    starts, ends, rows = word_spans(data, offsets)
    lower = _LOWER[data]
    last = lower[ends - 1].astype(np.uint64)
    older = np.where(ends - starts > 1, lower[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
    kind = 1 + mixed(last * np.uint64(257) + older) % np.uint64(CLASSES - 1)
    return (np.insert(span_hashes(lower, starts, ends), rows[1:], _END),
            np.insert(kind.astype(np.int64), rows[1:], 0), rows + np.arange(len(rows)))


def contexts_of(words: np.ndarray, kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Row in the context table of each of a token's contexts: none, classes, word before."""
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    out = np.zeros((len(words), _CONTEXTS), np.int64)
    for lag in range(1, LAGS + 1):
        older = np.zeros(len(words), np.int64)
        older[lag:] = kinds[:-lag]
        out[:, lag] = 1 + (lag - 1) * CLASSES + np.where(place >= lag, older, 0)
    before = np.zeros(len(words), np.uint64)
    before[1:] = words[:-1]
    out[:, -1] = 1 + LAGS * CLASSES + (np.where(place > 0, before, 0) % np.uint64(
        WORD_CONTEXTS)).astype(np.int64)
    return out


def letters_of(data: np.ndarray, offsets: np.ndarray, tokens: np.ndarray, rows: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters, their contexts, letter offsets of the tokens) of some tokens of a slice.

    Letters are bytes; a zero ends each token. Contexts are rows of a table: none, and the
    last one to ``LETTER_LAGS`` letters.
    """
    starts, ends, _ = word_spans(data, offsets)
    starts, ends = (np.insert(x, (rows - np.arange(len(rows)))[1:], 0)[tokens] for x in (starts, ends))
    first = np.concatenate(([0], np.cumsum(ends - starts + 1)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    inside = place < np.repeat(ends - starts, np.diff(first))
    letters = np.zeros(len(place), np.int64)
    letters[inside] = _LOWER[data[(place + np.repeat(starts, np.diff(first)))[inside]]]
    contexts, older = np.zeros((len(place), LETTER_LAGS + 1), np.int64), np.zeros(
        len(place), np.uint64)
    for lag in range(1, LETTER_LAGS + 1):
        before = np.zeros(len(place), np.int64)
        before[lag:] = letters[:-lag]
        older = older * np.uint64(257) + np.where(place >= lag, before, 256).astype(np.uint64)
        contexts[:, lag] = 1 + np.where(place > 0, before, 0) if lag == 1 else (
            1 + CLASSES + (lag - 2) * LETTER_CONTEXTS
            + (mixed(older) % np.uint64(LETTER_CONTEXTS)).astype(np.int64))
    return letters, contexts, first


def bit_predictors(seen: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 at each node of the class code, from class counts per context."""
    odds = np.zeros(seen.shape, np.float32)
    level = seen.astype(float)
    for depth in reversed(range(BITS)):
        zero, one = level[:, 0::2], level[:, 1::2]
        odds[:, 1 << depth:2 << depth] = np.log((one + 0.4) / (zero + 0.4))
        level = zero + one
    return odds


def mix_bits(kinds: np.ndarray, contexts: np.ndarray, rows: np.ndarray, odds: np.ndarray,
             weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log probability of each row's classes, mean weights after the last tokens).

    All rows advance together, token by token. The bits of one token use different
    weights, chosen by their place, and so are predicted and learned at once.
    """
    first, length = rows[:-1], np.diff(rows)
    order = np.argsort(-length, kind="stable")
    # Tokens in the order of their turn, so that each turn is one stretch of every array.
    turn = np.arange(len(kinds)) - np.repeat(first, length)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    turns = np.concatenate(([0], np.cumsum(np.bincount(turn))))
    token = np.empty(len(kinds), np.int64)
    token[turns[turn] + np.repeat(rank, length)] = np.arange(len(kinds))

    shifts = np.arange(BITS)[::-1]
    # Longest rows first: those that still have tokens are always at the start.
    own = [np.repeat(w[None], len(first), axis=0) for w in weights.T]
    middle = (np.arange(_CORRECTIONS) - _CORRECTIONS / 2 + 0.5) / 2
    corrections = np.tile((1 / (1 + np.exp(-middle))).astype(np.float32), len(first) * BITS)
    slots = (np.arange(len(first) * BITS) * _CORRECTIONS).reshape(-1, BITS)
    right = np.empty(len(kinds))
    start = 0
    while start < len(turns) - 1:
        stop = max(start + 1, int(np.searchsorted(turns, turns[start] + _STEP_TOKENS, "right")) - 1)
        some = token[turns[start]:turns[stop]]
        code = kinds[some, None] + CLASSES
        bits, nodes = ((code >> shifts) & 1).astype(np.float32), code >> (shifts + 1)
        inputs = [odds.ravel().take(c[:, None] * CLASSES + nodes) for c in contexts[some].T]
        final = np.empty_like(bits)
        ends = (turns[start:stop + 1] - turns[start]).tolist()
        for a, b in zip(ends, ends[1:]):
            bit, parts, mine = bits[a:b], [x[a:b] for x in inputs], [w[:b - a] for w in own]
            mix = parts[0] * mine[0]
            for x, w in zip(parts[1:], mine[1:]):
                mix += x * w
            np.minimum(np.maximum(mix, -11, out=mix), 11, out=mix)
            p = 1 / (1 + np.exp(-mix))
            step = np.minimum(np.maximum(mix * 2 + _CORRECTIONS / 2, 0), _CORRECTIONS - 1)
            slot = slots[:b - a] + step.astype(np.int64)
            seen = corrections.take(slot)
            final[a:b] = 0.75 * p + 0.25 * seen
            corrections[slot] = seen + CORRECTION_RATE * (bit - seen)
            error = LEARNING_RATE * (bit - p)
            for x, w in zip(parts, mine):
                w += error * x
        right[some] = np.log(np.where(bits > 0, final, 1 - final)).sum(axis=1, dtype=float)
        start = stop
    return row_sums(right, rows), np.stack([w.mean(axis=0) for w in own], axis=1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """``token``, ``class`` and ``seen`` of every distinct token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, kinds, _ = tokens_of(data, offsets)
                names, at, seen = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(kinds[at]), pa.array(seen)],
                    names=["token", "class", "seen"])

    return texts.mapInArrow(count, "token long, class long, seen long").groupBy("token").agg(
        F.min("class").alias("class"), F.sum("seen").alias("seen"))


def _count_contexts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each class followed each context, and each letter the letters before it.

    Both cover all texts. Letters are counted once for each distinct word of a slice, as
    they are to predict words that are new.
    """
    size = _ROWS + _LETTER_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * CLASSES, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, kinds, rows = tokens_of(data, offsets)
                pairs = contexts_of(words, kinds, rows) * CLASSES + kinds[:, None]
                seen[:_ROWS * CLASSES] += np.bincount(pairs.ravel(), minlength=_ROWS * CLASSES)
                letters, before, _ = letters_of(data, offsets, np.unique(words, return_index=True)[1],
                                                rows)
                pairs = before * CLASSES + letters[:, None]
                seen[_ROWS * CLASSES:] += np.bincount(pairs.ravel(), minlength=_LETTER_ROWS * CLASSES)
        used = np.flatnonzero(seen.reshape(size, CLASSES).any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(list(seen.reshape(size, CLASSES)[used]),
                                      pa.list_(pa.int64()))], names=["context", "seen"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for part in parts:
            total += part.column("seen").flatten().to_numpy().reshape(-1, CLASSES).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]),
                                          pa.array([total], pa.list_(pa.int64()))],
                                         names=["context", "seen"])

    table = np.zeros((size, CLASSES), np.int64)
    schema = "context long, seen array<long>"
    for row in texts.mapInArrow(count, schema).groupBy("context").applyInArrow(
            add, schema).toLocalIterator():
        table[row["context"]] = row["seen"]
    return table[:_ROWS], table[_ROWS:]


def other_predictors(seen: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 from all counts but one, by the bits up to and with the one predicted.

    The count left out is that of the token itself, which would speak for what it did.
    """
    odds = np.zeros((len(seen), 2 * CLASSES), np.float32)
    level = seen.astype(float)
    for depth in reversed(range(BITS)):
        zero, one = level[:, 0::2], level[:, 1::2]
        nodes = odds[:, 2 << depth:4 << depth]
        nodes[:, 0::2] = np.log((one + 0.4) / (np.maximum(zero - 1, 0) + 0.4))
        nodes[:, 1::2] = np.log((np.maximum(one - 1, 0) + 0.4) / (zero + 0.4))
        level = zero + one
    return odds


def slopes(kinds: np.ndarray, contexts: np.ndarray, odds: np.ndarray, weights: np.ndarray
           ) -> np.ndarray:
    """Slope and curvature of the log probability of all bits at ``weights``.

    One table for each bit's place: a row of slopes above the matrix of curvatures.
    """
    size = contexts.shape[1]
    found = np.zeros((BITS, size + 1, size))
    for start in range(0, len(kinds), _SUMMED_TOKENS):
        code = kinds[start:start + _SUMMED_TOKENS] + CLASSES
        rows = np.ascontiguousarray(contexts[start:start + _SUMMED_TOKENS].T) * (2 * CLASSES)
        for place in range(BITS):
            nodes = code >> (BITS - 1 - place)
            inputs = odds.ravel().take(rows + nodes)
            p = 1 / (1 + np.exp(-np.clip(weights[place] @ inputs, -11, 11)))
            found[place, 0] += inputs @ ((nodes & 1).astype(np.float32) - p)
            found[place, 1:] += (inputs * (p * (1 - p))) @ inputs.T
    return found


def _first_weights(texts: DataFrame, seen: np.ndarray, letters_seen: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Weights to start every text, and every new word, with.

    They are one Newton step from equal weights towards those that suit all texts, and
    their distinct words, best.
    """
    starts = [np.full((BITS, n), 0.25, np.float32) for n in (_CONTEXTS, LETTER_LAGS + 1)]
    odds, letter_odds = other_predictors(seen), other_predictors(letters_seen)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_found, letters_found = (np.zeros((BITS, w.shape[1] + 1, w.shape[1])) for w in starts)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, kinds, rows = tokens_of(data, offsets)
                words_found += slopes(kinds, contexts_of(words, kinds, rows), odds, starts[0])
                letters, before, _ = letters_of(data, offsets, np.unique(words, return_index=True)[1],
                                                rows)
                letters_found += slopes(letters, before, letter_odds, starts[1])
        parts = np.concatenate([words_found.ravel(), letters_found.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(parts)],
                                         names=["place", "part"])

    sums = texts.mapInArrow(learn, "place long, part double").groupBy("place").agg(
        F.sum("part").alias("part")).toPandas().sort_values("place")["part"].to_numpy()
    if not len(sums):
        return starts[0], starts[1]
    tables = np.split(sums, [BITS * (_CONTEXTS + 1) * _CONTEXTS])
    weights = []
    for start, table in zip(starts, tables):
        table = table.reshape(BITS, -1, start.shape[1])
        curve = table[:, 1:] + STEADINESS * np.eye(start.shape[1])
        weights.append((start + np.linalg.solve(curve, table[:, 0, :, None])[:, :, 0]).astype(np.float32))
    return weights[0], weights[1]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``learn`` is true.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that occur in a learning
    text), ``train_tokens``, ``base_score`` (by add-one token counts alone),
    ``score`` (by the mixed model) and ``bits_per_byte``. Both scores count a word
    that no learning text holds as one outcome, whatever its letters, so that they
    compare. ``bits_per_byte`` adds what its letters take, and so covers the whole
    text.

    A null text counts as empty: its only token is the end. Rows that repeat an id
    are scored each for itself. Without learning texts a token is as likely as its
    class alone.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    texts = docs.where("learn").select("text")
    counts = _count_tokens(texts).checkpoint()
    by_class = counts.groupBy("class").agg(F.sum("seen").alias("seen"),
                                           F.count("*").alias("kinds")).toPandas()
    # A class's counts, one more for the unknown, and what of them is left to new words.
    room, spare = np.ones(CLASSES), np.ones(CLASSES)
    room[by_class["class"].to_numpy(np.int64)] += by_class["seen"].to_numpy(float)
    spare[by_class["class"].to_numpy(np.int64)] += DISCOUNT * by_class["kinds"].to_numpy(float)
    # The class has told part of a new word's letters: as much as its share of all words.
    told = spare / spare.sum()
    train_tokens, kinds_known = int(by_class["seen"].sum()), int(by_class["kinds"].sum())
    least = max(1, math.ceil(train_tokens / FREQUENT_TOKENS))
    frequent = counts.where(F.col("seen") >= least).select("token", "seen").toPandas()
    names = frequent["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    names = names[order]
    seen = frequent["seen"].to_numpy(float)[order]
    logs, model_logs = (np.append(np.log10(seen + x), 0.0) for x in (1, -DISCOUNT))
    followers = _count_contexts(texts)
    odds, letter_odds = map(bit_predictors, followers)
    weights, letter_weights = _first_weights(texts, *followers)
    log_room, log_spare, log_told = np.log10(room), np.log10(spare), np.log10(told)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), _SCORED_BYTES):
                words, kinds, rows = tokens_of(data, offsets)
                at = find(names, words)
                known = at < len(names)
                model = mix_bits(kinds, contexts_of(words, kinds, rows), rows, odds, weights)[0]
                model = model / math.log(10) + row_sums(model_logs[at] - log_room[kinds], rows)
                rare = np.flatnonzero(~known)
                new = log_spare[kinds[rare]]
                count = len(rows) - 1
                # The corpus holds every word of a learning text, so none of these is spelt.
                learnt = batch.column(2).slice(first, count).to_numpy(zero_copy_only=False)
                spell = np.flatnonzero(~np.repeat(learnt, np.diff(rows))[rare])
                letters = np.zeros(len(rare))
                if len(spell):
                    _, once, which = np.unique(words[rare[spell]], return_index=True, return_inverse=True)
                    spelt = mix_bits(*letters_of(data, offsets, rare[spell[once]], rows), letter_odds,
                                     letter_weights)[0]
                    letters[spell] = np.minimum(
                        spelt[which] / math.log(10) - log_told[kinds[rare[spell]]], 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number + np.arange(count)), batch.column(0).slice(first, count),
                     pa.array(np.diff(offsets)), pa.array(np.diff(rows)),
                     pa.array(row_sums(known, rows).astype(np.int64)),
                     pa.array(row_sums(logs[at], rows)), pa.array(model),
                     pa.ListArray.from_arrays(
                         pa.array(np.searchsorted(rare, rows).astype(np.int32)),
                         pa.StructArray.from_arrays(
                             [pa.array(words[rare].view(np.int64)), pa.array(new), pa.array(letters)],
                             names=["token", "new", "letters"]))],
                    names=["row", "id", "bytes", "n_tokens", "known", "logs", "model", "rare"])
                number += count

    kind = docs.schema["id"].dataType.simpleString()
    scored = docs.select("id", "text", "learn").mapInArrow(
        score, f"row long, id {kind}, bytes long, n_tokens long, known long, logs double, "
               "model double, rare array<struct<token:long,new:double,letters:double>>").checkpoint()
    # Tokens too rare to be sent around meet their counts in a join; the rest is new.
    rare = (scored.select("row", F.explode("rare").alias("one")).select("row", "one.*")
            .join(counts.where(F.col("seen") < least).select("token", "seen"), "token", "left")
            .groupBy("row").agg(
                F.count("seen").alias("more"),
                F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 1)).alias("more_logs"),
                F.sum(F.coalesce(F.log10(F.col("seen") - DISCOUNT), "new")).alias("more_model"),
                F.sum(F.when(F.col("seen").isNull(), F.col("letters"))).alias("letters")))
    logs_seen = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    base = math.log10(train_tokens + kinds_known + 1)
    return (scored.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_tokens",
                    (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (logs_seen - F.col("n_tokens") * base).alias("base_score"),
                    (F.col("model") + F.coalesce("more_model", F.lit(0.0))).alias("score"), "bytes",
                    F.coalesce("letters", F.lit(0.0)).alias("letters"))
            .withColumn("bits_per_byte", F.when(F.col("bytes") > 0, -(F.col("score") + F.col("letters"))
                                                / F.lit(math.log10(2)) / F.col("bytes")))
            .drop("bytes", "letters"))
