"""Pack tokenized documents into training sequences of a fixed capacity.

Pieces fall into harmonic classes: class k holds pieces of which k, and not
k + 1, fit into a sequence, and its sequences are filled with exactly k pieces.
Every task packs its own rows, so no document moves between machines. A document
is cut so that nearly all of it fills its class without a gap: first whole
sequences, then halves, quarters and so on down to ``SMALLEST_CUT`` tokens. The
short end stays in one piece.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import span_hashes, text_slices

CAPACITY = 1024
END_OF_DOCUMENT = 0
#: Documents are not cut into pieces shorter than this, save for their last one.
SMALLEST_CUT = 64
#: Encoded text pieces that a task keeps for reuse.
REMEMBERED = 200_000

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_GRAPH = np.zeros(256, bool)
_GRAPH[0x21:0x7F] = True
_SOLID = _GRAPH.copy()
_SOLID[0x80:] = True
_SOLID[[0xC2, 0xE1, 0xE2, 0xE3]] = False  # lead bytes that may begin a white-space character
_LETTER = np.zeros(256, bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?)\"")] = True


def read_tokenizer(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the text of its JSON definition.

    Merges are looked up by token rank, which gives the ids of the definition's
    own merge list. Special tokens in a text get their ids.
    """
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a text can be cut without changing its tokens.

    A cut stands before a space that leads a word, around a single line break,
    and between a letter and a punctuation mark. Where a white-space character
    outside ASCII might be involved, there is none.
    """
    size = len(data)
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    older, old, here, after = (padded[k:k + size] for k in range(4))
    cut = (here == 0x20) & _SOLID[after]
    cut |= (here == 0x0A) & _GRAPH[old]
    cut |= (old == 0x0A) & _GRAPH[older] & _SOLID[here]
    cut |= _LETTER[old] & _MARK[here]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(one place of each distinct span, the distinct span of each place).

    Spans follow each other without gaps. Their hashes are only a guess, which is
    checked byte by byte.
    """
    _, at, where = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    size, first = ends - starts, at[where]
    if (size == size[first]).all():
        shift = np.repeat(starts[first] - starts, size)
        begin = int(starts[0]) if len(starts) else 0
        if (data[begin:] == data[np.arange(begin, begin + len(shift)) + shift]).all():
            return at, where
    known: dict[bytes, int] = {}
    text = data.tobytes()
    where = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip(starts, ends)])
    return np.unique(where, return_index=True)[1], where


class Encoder:
    """Encodes slices of texts, each distinct chunk once."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        self._tokenizer = tokenizer
        self._known: dict[bytes, list[int]] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all rows, each row's with its end token; token offsets of the rows)."""
        starts = chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        at, where = distinct_spans(data, starts, ends)
        text = data.tobytes()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, encode, found = self._known, self._tokenizer.encode, []
        for a, b in zip(starts[at].tolist(), ends[at].tolist()):
            chunk = text[a:b]
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = encode(chunk.decode(errors="replace"), allowed_special="all")
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        first, size = (np.cumsum(sizes) - sizes)[where], sizes[where]
        sums = np.concatenate(([0], np.cumsum(size)))
        ids = flat[np.repeat(first - sums[:-1], size) + np.arange(sums[-1])]
        rows = sums[np.searchsorted(starts, offsets)]
        return (np.insert(ids, rows[1:], np.uint32(END_OF_DOCUMENT)),
                rows + np.arange(len(rows)))


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut a document: whole sequences, halves, quarters..., and a short end."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while size >= SMALLEST_CUT:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


class HarmonicPacker:
    """Fills the sequences of one task; ``add`` and ``close`` return finished ones."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, piece: tuple, length: int) -> list[list[tuple]]:
        """Put a piece (its length comes last in the tuple) into its class."""
        count = self._capacity // length
        pieces = self._open[count]
        pieces.append(piece)
        return [self._open.pop(count)] if len(pieces) == count else []

    def close(self) -> list[list[tuple]]:
        """Join what is left of all classes, longest first; only the last ones stay short.

        A last sequence made of halves, quarters and so on is taken apart again,
        as sequences whose length is a power of two need no padding.
        """
        done: list[list[tuple]] = []
        room = 0
        for piece in sorted(chain.from_iterable(self._open.values()), key=lambda p: -p[-1]):
            if piece[-1] > room:
                done.append([])
                room = self._capacity
            done[-1].append(piece)
            room -= piece[-1]
        self._open.clear()
        if done and room and all(p[-1] & (p[-1] - 1) == 0 for p in done[-1]):
            done += [[p] for p in done.pop()]
        return done


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack all tokens into sequences of at most ``capacity``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Returns one row
    per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.

    Each document ends with token 0. A null or empty text is that token alone.
    Rows that repeat an id are packed each for itself. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(read_tokenizer(tokenizer)), HarmonicPacker(capacity)
        number = TaskContext.get().partitionId() << 40
        id_type = None

        def written(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for name, start, ids, total, length in pieces:
                    for column, value in zip(columns, (name, start, length, ids, total, number,
                                                       offset)):
                        column.append(value)
                    offset += length
                number += 1
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            names, id_type = batch.column(0).to_pylist(), batch.column(0).type
            for first, data, offsets in text_slices(batch.column(1)):
                ids, rows = encoder.encode(data, offsets)
                full = []
                for name, a, b in zip(names[first:], rows[:-1].tolist(), rows[1:].tolist()):
                    start = 0
                    for length in piece_lengths(b - a, capacity):
                        part = ids[a + start:a + start + length].astype("<u4").tobytes()
                        full += packer.add((name, start, part, b - a, length), length)
                        start += length
                yield written(full)
        if id_type is not None:
            yield written(packer.close())

    return docs.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
