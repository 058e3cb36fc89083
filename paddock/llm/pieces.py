"""SentencePiece encoding and decoding of byte-pair models.

The pieces in a batch of texts are found with a suffix array: the distinct
words of the batch are written one after another, the positions of that text
are sorted by what follows them, and every piece of the vocabulary is looked
up by binary search, which gives all places where it occurs as one range.
Each occurrence is an edge from its first to its last character. The edges
are sorted by position and relaxed from left to right: an edge extends the
encoding that ends where it starts if its piece can follow that encoding's
last piece, which byte-pair merging allows for at most one encoding up to each
position. The result equals merging the pairs one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import texts

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Texts encoded at a time, fewer than usual as what is remembered takes memory too.
ENCODED_BYTES = 5 << 19
# Bytes of distinct words that are matched at a time, which bounds the edges held in memory.
MATCHED_BYTES = 1 << 18
NO_MERGE, NEVER = -1, 1 << 62
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 1_000_000


class Vocabulary(NamedTuple):
    """``ids``: number of each piece (spaces as spaces). ``bytes``: number of each single byte.
    ``order``: when a piece is merged, first is 0; single characters are never merged.
    ``halves``: the two pieces that a merged piece was made of. ``spelled``: bytes of each number."""

    ids: dict[str, int]
    bytes: np.ndarray
    order: dict[str, int]
    halves: dict[str, tuple[str, str]]
    spelled: list[bytes]


def read_vocabulary(model: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback, such as a ``.model`` file holds."""
    loaded = sentencepiece.SentencePieceProcessor(model_file=model)
    ids, byte_ids, score, spelled = {}, np.zeros(256, np.int32), {}, []
    for i in range(loaded.vocab_size()):
        piece = loaded.id_to_piece(i)
        if loaded.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece[1:-1], 16)]))
        elif loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i):
            spelled.append(b"")
        else:
            piece = piece.replace(SPACE_MARK, " ")
            if "\n" in piece or " " in piece.lstrip(" "):
                raise ValueError(f"pieces may hold spaces only at their start, and no line break: {piece!r}")
            ids[piece], score[piece] = i, loaded.get_score(i)
            spelled.append(piece.encode())
    ranks = {value: rank for rank, value in enumerate(sorted(set(score.values()), reverse=True))}
    order = {piece: ranks[value] for piece, value in score.items() if len(piece) > 1}
    halves = {piece: made for piece in order if (made := _last_merge(piece, order))}
    return Vocabulary(ids, byte_ids, {piece: order[piece] for piece in halves}, halves, spelled)


def _last_merge(piece: str, order: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that byte-pair merging joins last to make ``piece``, or None if it never gets there."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = [(order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        rank, i = min(pairs)
        if rank == NEVER:
            return None
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def can_follow(vocabulary: Vocabulary, left: str, right: str) -> bool:
    """Whether merging leaves ``left`` and ``right`` side by side.

    Undoes the merges that made the two, latest first, and looks at each step
    whether the pieces that met at the border then would have been merged.
    """
    order, halves = vocabulary.order, vocabulary.halves
    before = NEVER
    while order.get(left + right, before) >= before:
        a, b = order.get(left, NO_MERGE), order.get(right, NO_MERGE)
        if a == b == NO_MERGE:
            return True
        if a > b:
            before, left = a, halves[left][1]
        else:
            # Of equal merges the one further left comes first.
            before, right = b + 1, halves[right][0]
    return False


class Matcher:
    """Finds every occurrence of the vocabulary's pieces in a run of words."""

    def __init__(self, vocabulary: Vocabulary):
        usable = [p for p in vocabulary.ids if len(p) == 1 or p in vocabulary.order]
        self.pieces = usable
        coded = [p.encode() for p in usable]
        self.lengths = np.array([len(c) for c in coded])
        self.levels = -(-int(self.lengths.max()) // 8)
        padded = lambda fill: np.frombuffer(b"".join(c.ljust(8 * self.levels, fill) for c in coded), ">u8").astype(
            np.uint64).reshape(-1, self.levels)
        self.low, self.high = padded(b"\0"), padded(b"\xff")

    def suffixes(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions sorted by the text from there to the end of the word, and that text in 8-byte keys."""
        n, width = len(data), 8 * self.levels
        padded = np.concatenate((data, np.zeros(width + 8, np.uint8)))
        left = ends - np.arange(n)
        key = np.zeros(n + width, np.uint64)
        for k in range(8):
            key[:n] = (key[:n] << np.uint64(8)) | np.where(left > k, padded[k:n + k], 0).astype(np.uint64)
        order = np.argsort(key[:n])
        rank, known = np.zeros(n + width, np.int64), 8
        fresh = np.concatenate(([True], np.diff(key[order]) != 0))
        while known < width and not fresh.all():
            rank[order] = np.cumsum(fresh)
            after = np.where(left > known, rank[known:n + known], 0)
            both = rank[:n] * (n + 1) + after
            order = np.argsort(both)
            fresh = np.concatenate(([True], np.diff(both[order]) != 0))
            known *= 2
        keys = np.stack([np.where(left > 8 * k, key[8 * k:n + 8 * k], 0)[order] for k in range(self.levels)])
        return order, keys

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence."""
        order, keys = self.suffixes(data, ends)
        low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(order))
        for level in range(self.levels):
            open_ = np.flatnonzero((self.lengths > 8 * level) & (low < high))
            a, b = low[open_], high[open_]
            low[open_] = _search(keys[level], a, b, self.low[open_, level], False)
            high[open_] = _search(keys[level], a, b, self.high[open_, level], True)
        counts = high - low
        piece = np.repeat(np.arange(len(self.pieces)), counts)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return order[at], piece


def _search(keys: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of many values at once, each in its own range of ``keys``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = keys[np.minimum(middle, len(keys) - 1)]
        right = open_ & ((found <= wanted) if after else (found < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


class Encoder:
    """Encodes words and remembers the encodings of many of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.matcher = vocabulary, Matcher(vocabulary)
        self.pieces = list(self.matcher.pieces)
        self.numbers = [[vocabulary.ids[piece]] for piece in self.pieces]
        self.unknown: dict[bytes, int] = {}
        self.follows: dict[int, bool] = {}
        self.known: dict[bytes, list[int]] = {}
        self.older: dict[bytes, list[int]] = {}

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The piece numbers of each word; characters without a piece become single bytes."""
        # Forgetting costs time, never results. Words in use move on to the new memory.
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        if len(self.follows) > REMEMBERED_PAIRS:
            self.follows.clear()
        known, older = self.known, self.older
        new = []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new.append(word)
        at = 0
        while at < len(new):
            to, size = at, 0
            while to < len(new) and (to == at or size + len(new[to]) <= MATCHED_BYTES):
                size, to = size + len(new[to]), to + 1
            known.update(zip(new[at:to], self._encode(new[at:to])))
            at = to
        return [known[word] for word in words]

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(word) for word in words])
        stops = np.cumsum(sizes)
        start, piece, length = self._edges(data, np.repeat(stops, sizes))
        first = np.searchsorted(start, np.arange(len(data) + 1)).tolist()
        return self._relax(stops.tolist(), first, piece.tolist(), length.tolist())

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, piece and length of every edge, sorted by start, longest first."""
        start, piece = self.matcher.edges(data, ends)
        length = self.matcher.lengths[piece]
        size = np.where(data < 0x80, 1, np.where(data < 0xC0, 0, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4))))
        alone = size > 0
        alone[start[length == size[start]]] = False
        if alone.any():
            # Characters that are no piece get an edge of their own.
            extra = np.flatnonzero(alone)
            chars = [data[a:a + n].tobytes() for a, n in zip(extra.tolist(), size[extra].tolist())]
            start, length = np.concatenate((start, extra)), np.concatenate((length, size[extra]))
            piece = np.concatenate((piece, [self._unknown(char) for char in chars]))
        place = start * (int(length.max(initial=0)) + 1) - length
        # Half as wide numbers are sorted faster.
        order = np.argsort(place.astype(np.int32) if place.max(initial=0) < 1 << 31 else place)
        return start[order], piece[order], length[order]

    def _unknown(self, char: bytes) -> int:
        if char not in self.unknown:
            self.unknown[char] = len(self.pieces)
            self.pieces.append(char.decode())
            self.numbers.append(self.vocabulary.bytes[list(char)].tolist())
        return self.unknown[char]

    def _relax(self, stops: list[int], first: list[int], piece: list[int], length: list[int]) -> list[list[int]]:
        """Follow edges through each word, every one fitting the one before.

        An encoding that gets to a position is the only one that can, so a
        position that leads nowhere is never entered again.
        """
        pieces, numbers, follows, size = self.pieces, self.numbers, self.follows, 1 << 32
        closed, out, begin = set(), [], 0
        for stop in stops:
            path: list[int] = []
            at, edge = begin, first[begin]
            while at < stop:
                end = first[at + 1]
                before = piece[path[-1]] if path else -1
                while edge < end:
                    if not closed or at + length[edge] not in closed:
                        if before < 0:
                            break
                        pair = before * size + piece[edge]
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = can_follow(self.vocabulary, pieces[before], pieces[piece[edge]])
                        if fits:
                            break
                    edge += 1
                if edge < end:
                    path.append(edge)
                    at += length[edge]
                    edge = first[at]
                else:
                    closed.add(at)
                    edge = path.pop()
                    at -= length[edge]
                    edge += 1
            out.append([number for edge in path for number in numbers[piece[edge]]])
            begin = stop
            if closed:
                closed.clear()
        return out


def _words_with_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where no piece can lie across: before spaces that follow something else, and around line breaks."""
    cut = np.zeros(len(data) + 1, bool)
    space, line = data == 0x20, data == 0x0A
    cut[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:], np.searchsorted(edges, offsets)


def encode_batch(encoder: Encoder, column: pa.Array) -> pa.ListArray:
    marked = [" " + text if text else "" for text in column.to_pylist()]
    data, offsets = texts.utf8(pa.array(marked, pa.string()))
    if not len(data):
        return pa.array([[]] * len(column), pa.list_(pa.int32()))
    start, end, first = _words_with_spaces(data, offsets)
    words, which = texts.distinct(data, start, end)
    coded = encoder.encode_words(words)
    sizes = np.array([len(c) for c in coded])
    flat = np.fromiter(chain.from_iterable(coded), np.int32, int(sizes.sum()))
    base, counts = (np.cumsum(sizes) - sizes)[which], sizes[which]
    ends = np.concatenate(([0], np.cumsum(counts)))
    numbers = flat[np.arange(ends[-1]) + np.repeat(base - ends[:-1], counts)]
    return pa.ListArray.from_arrays(pa.array(ends[first].astype(np.int32)), pa.array(numbers))


def decode_batch(spelled: list[bytes], tokens: pa.ListArray) -> pa.Array:
    """The texts of lists of piece numbers; bytes that are no valid text become replacement marks."""
    sizes = np.array([len(s) for s in spelled])
    table, base = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes
    numbers = tokens.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(sizes[numbers])))
    data = table[np.arange(ends[-1]) + np.repeat(base[numbers] - ends[:-1], sizes[numbers])].tobytes()
    lists = np.concatenate(([0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    at = ends[lists].tolist()
    # The space that encoding puts before a text is not part of it.
    return pa.array([data[a + data.startswith(b" ", a, b):b].decode(errors="replace") for a, b in zip(at, at[1:])], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: the id, ``tokens`` (piece numbers) and ``n_tokens``, one row per input row.

    Null and empty texts have an empty list. Texts are taken as they are, with
    one space put in front; nothing is cut, folded or normalized.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    held: list[Encoder] = []

    def run(column: pa.Array) -> list[pa.Array]:
        if not held:
            held.append(Encoder(shared.value))
        tokens = encode_batch(held[0], column)
        return [tokens, tokens.value_lengths()]

    return texts.append_text_columns(docs, text, [id], "tokens array<int>, n_tokens int", run, ENCODED_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Add the column ``text`` with what the piece numbers spell; a null list spells an empty text.

    A column already named like ``text`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.spelled)
    kept = [name for name in encoded.columns if name.lower() != text.lower()]
    schema = encoded.select(*kept, F.lit("").alias(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                column = part.column(kept.index(tokens))
                yield pa.RecordBatch.from_arrays([*part.columns, decode_batch(shared.value, column)], names=schema.names)

    return encoded.select(*kept).mapInArrow(run, schema)


def encode_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode it again; ``restored`` says that the text came back unchanged."""
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    shared = spark.sparkContext.broadcast(vocabulary)
    held: list[Encoder] = []

    def run(column: pa.Array) -> list[pa.Array]:
        if not held:
            held.append(Encoder(shared.value))
        tokens = encode_batch(held[0], column)
        back = decode_batch(shared.value.spelled, tokens)
        return [tokens, tokens.value_lengths(), pa.compute.equal(back, column)]

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return texts.append_text_columns(docs, "text", ["doc_id"], "tokens array<int>, n_tokens int, restored boolean", run, ENCODED_BYTES)
