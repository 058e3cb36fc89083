"""Lines up the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes. For each of them a dictionary leads from the
byte where a token ends to the token's number; here it is an array addressed by
that byte. The ends that both have, in order, cut the two token lists into
groups: the shortest runs of tokens that cover the same bytes. Within a group a
token is linked to every token of the other list that it shares a byte with.

How often two ids are linked in the whole corpus shows which of them stand for
each other, so these counts come back to every text. Texts are handled in
blocks of a few megabytes. A block sends each of its distinct pairs of ids once,
and gets back the counts of those pairs alone.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paddock.llm import texts
from paddock.session import shared_dir

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level tokenizers of this kind part a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
# Words that are encoded in one call.
TOGETHER = 1000
# Texts are aligned in blocks of this size, as each of their bytes has an entry in both dictionaries.
BLOCK_BYTES = 2 << 20


class Files(NamedTuple):
    """The contents of a byte-level tokenizer's JSON file and of a SentencePiece model."""

    bytes_json: bytes
    pieces_model: bytes


def read_files(folder: str, byte_tokenizer: str = BYTE_TOKENIZER, piece_model: str = PIECE_MODEL) -> Files:
    return Files(*[open(os.path.join(folder, name), "rb").read() for name in (byte_tokenizer, piece_model)])


def byte_alphabet() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Table(NamedTuple):
    """Byte strings one after the other, and where each starts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Table:
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)]))

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.offsets[ids], self.offsets[ids + 1])]


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, range by range."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Encoded(NamedTuple):
    """For both tokenizers the ids of all strings and how many each string has; ``right``: whether they join to the string."""

    ids: list[np.ndarray]
    counts: list[np.ndarray]
    right: np.ndarray

    def then(self, other: Encoded) -> Encoded:
        return Encoded(*[[np.concatenate(both) for both in zip(x, y)] for x, y in zip(self[:2], other[:2])], np.concatenate((self.right, other.right)))


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, files: Files):
        letters, model = byte_alphabet(), json.loads(files.bytes_json)["model"]
        ranks = {bytes(map(letters.__getitem__, token)): id for token, id in model["vocab"].items() if set(token) <= letters.keys()}
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer do not follow the order of its merges")
        self.by_bytes = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces_model)
        of_id = {id: token for token, id in ranks.items()}
        piece = self.by_pieces
        names = [piece.id_to_piece(id) for id in range(piece.get_piece_size())]
        strings = ([of_id.get(id, b"") for id in range(max(of_id) + 1)],
                   [bytes([int(name[3:5], 16)]) if piece.is_byte(id) else name.replace(SPACE, " ").encode() for id, name in enumerate(names)])
        self.tables = [Table.of(tokens) for tokens in strings]
        self.lengths = [np.diff(table.offsets) for table in self.tables]
        # No piece has a space after another letter, so words can be encoded without the rest of their text.
        self.word_by_word = not any(SPACE in name.lstrip(SPACE) for name in names)
        # Ids in decimal with the mark after them: first those that end a group, then the others.
        self.decimals = [Table.of([b"%d" % id + mark for mark in (last, b",") for id in range(len(tokens))]) for tokens, last in zip(strings, (b"|", b";"))]

    def encode(self, words: list[bytes]) -> Encoded:
        """Encode strings that start with a space and hold whole words."""
        # A string that ends in white space would join it with the next one's, so it is the last of its call.
        closing = [i + 1 for i, word in enumerate(words) if (last := word.decode()[-1]).isspace() or last == SPACE]
        edges = sorted({*range(0, len(words), TOGETHER), *closing, len(words)})
        parts = [self._encode(words[a:b]) for a, b in zip(edges, edges[1:])]
        none = np.zeros(0, np.int64)
        ids, counts = ([np.concatenate([none, *[part[field][k] for part in parts]]) for k in (0, 1)] for field in (0, 1))
        return Encoded(ids, counts, np.concatenate([none.astype(bool), *[part.right for part in parts]]))

    def _encode(self, words: list[bytes]) -> Encoded:
        # One call for many words; only if their tokens don't join to them, the two halves are tried alone.
        text = b"".join(words)
        ids = [np.array(self.by_bytes.encode_ordinary(text.decode()), np.int64), np.array(self.by_pieces.encode(text[1:].decode()), np.int64)]
        if all(table.joined(part).tobytes() == text for table, part in zip(self.tables, ids)):
            until = np.cumsum([0, *map(len, words)])
            ends = [np.cumsum(lengths[part]) for lengths, part in zip(self.lengths, ids)]
            return Encoded(ids, [np.diff(np.searchsorted(end, until, side="right")) for end in ends], np.ones(len(words), bool))
        if len(words) == 1:
            return Encoded([ids[0][:0]] * 2, [np.zeros(1, np.int64)] * 2, np.zeros(1, bool))
        return self.encode(words[:len(words) // 2]).then(self.encode(words[len(words) // 2:]))


@lru_cache(1)
def tokenizers(files: Files) -> Tokenizers:
    return Tokenizers(files)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a space follows something that surely is no white space, and where texts start.

    Neither tokenizer has a token across such a place. What follows other white
    space stays with it; letters from U+1000 on count as white space here, as
    some of them are. A last space stays with the word before it, as
    SentencePiece has no tokens for an empty string.
    """
    before = np.concatenate((np.zeros(3, np.uint8), data))[:len(data) + 2]
    last, second, third = before[2:], before[1:-1], before[:-2]
    blank = ~texts.IN_WORD[last] | (last >= 0x1C) & (last <= 0x1F) | (third >= 0xE1) & (third <= 0xE3) | (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    starts = (data == 0x20) & ~blank
    starts[offsets[1:] - 1] = False
    starts[offsets[:-1]] = True
    return np.flatnonzero(starts)


class Aligned(NamedTuple):
    """Tokens, groups and links of consecutive texts.

    ``ids``: of both tokenizers. ``tokens``, ``groups`` and ``links``: n + 1
    offsets of the texts in each list. ``ends``: for each tokenizer, the token
    after the last one of each group. ``linked``: the two tokens of each link.
    """

    ids: list[np.ndarray]
    tokens: list[np.ndarray]
    ends: list[np.ndarray]
    groups: np.ndarray
    linked: list[np.ndarray]
    links: np.ndarray


def align(column: pa.Array, both: Tokenizers) -> Aligned:
    """Encode texts with both tokenizers and line up the tokens; texts that are empty or can't be joined again have none."""
    data, offsets = texts.utf8(pc.binary_join_element_wise("", column, " "))
    start = word_starts(data, offsets) if both.word_by_word else offsets[:-1]
    words, which = texts.distinct(data, start, np.append(start[1:], len(data)))
    encoded = both.encode(words)
    text = np.searchsorted(offsets, start, side="right") - 1
    whole = np.diff(offsets) > 1
    whole[text[~encoded.right[which]]] = False
    which, text = which[whole[text]], text[whole[text]]
    at_text = np.searchsorted(text, np.arange(len(column) + 1))
    ids, tokens, ends = [], [], []
    for flat, counts, lengths in zip(encoded.ids, encoded.counts, both.lengths):
        at = np.concatenate(([0], np.cumsum(counts)))
        ids.append(flat[ranges(at[which], at[which + 1])])
        tokens.append(np.concatenate(([0], np.cumsum(counts[which])))[at_text])
        ends.append(np.cumsum(lengths[ids[-1]]))
    # From each byte to the number of the token that ends there, counted from one; 0 where none does.
    index = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), np.int32)
    for row, end in zip(index, ends):
        row[end] = np.arange(1, len(end) + 1)
    common = np.flatnonzero((index[0] > 0) & (index[1] > 0))
    # Within a group every end of either list starts another link, but for the last.
    cuts = np.flatnonzero((index[0] > 0) | (index[1] > 0))
    linked = [np.searchsorted(end, cuts) for end in ends]
    text_ends = np.concatenate(([0], ends[0]))[tokens[0]]
    return Aligned(ids, tokens, [row[common] for row in index], np.searchsorted(common, text_ends, side="right"), linked,
                   np.searchsorted(cuts, text_ends, side="right"))


def spelled_groups(found: Aligned, both: Tokenizers) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all texts as ``a1,a2|b1;a3|b2;``, and the n + 1 offsets of the texts."""
    sizes = [np.diff(end, prepend=0) for end in found.ends]
    before = [found.ends[1] - sizes[1], found.ends[0]]
    size = len(found.ids[0]) + len(found.ids[1])
    start, length = np.zeros(size, np.int64), np.zeros(size, np.int64)
    tables = both.decimals
    for ids, group_size, shift, end, table, skipped in zip(found.ids, sizes, before, found.ends, tables, (0, len(tables[0].data))):
        last = np.zeros(len(ids), bool)
        last[end - 1] = True
        entry = np.where(last, ids, ids + len(table.offsets) // 2)
        place = np.arange(len(ids)) + np.repeat(shift, group_size)
        start[place], length[place] = table.offsets[entry] + skipped, table.offsets[entry + 1] - table.offsets[entry]
    data = np.concatenate([table.data for table in tables])[ranges(start, start + length)]
    return data, np.concatenate(([0], np.cumsum(length)))[found.tokens[0] + found.tokens[1]]


DIGEST = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCKS = "block long, texts binary, pairs array<long>, n array<long>, links binary, n_links_in_all long"
COUNTS = "n_best long, count_sum long"


def _blocks(batches: Iterator[pa.RecordBatch], files: Callable[[], Files]) -> Iterator[pa.RecordBatch]:
    """Write each few megabytes of texts as one row: every text's digest, the distinct pairs of linked ids and each link's pair."""
    block, both = TaskContext.get().partitionId() << 32, tokenizers(files())
    for batch in batches:
        for piece in texts.pieces(batch, 1, BLOCK_BYTES):
            found = align(texts.filled(piece.column(1)), both)
            pair = found.ids[0][found.linked[0]] << 32 | found.ids[1][found.linked[1]]
            pairs, which, n = np.unique(pair, return_inverse=True, return_counts=True)
            # Frequent pairs get small numbers, which compress well.
            order = np.argsort(-n, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            data, ends = spelled_groups(found, both)
            raw = data.tobytes()
            hashes = [sha256(raw[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            digest = [*map(np.diff, (*found.tokens, found.groups, found.links)), hashes]
            rows = pa.record_batch([piece.column(0), *map(pa.array, digest)], names=["id", *names(DIGEST)])
            row = [block, texts.to_ipc(rows), pairs[order], n[order], texts.pack(place[which]), len(which)]
            yield pa.record_batch([pa.array([value]) for value in row], names=names(BLOCKS))
            block += 1


def align_tokens(docs: DataFrame, files: Files, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of both tokenizers line up in every text, and how usual its links are.

    Both encode a space and the text, without special tokens: their strings in
    a text are plain text. Returns one row per input row: the id, ``n_a`` and
    ``n_b`` (tokens of the byte-level tokenizer and of the SentencePiece
    model), ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups' ids,
    written ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose pair of ids is
    linked as often as any pair with that SentencePiece id, in the whole
    corpus) and ``count_sum`` (over the links, how often their pair is linked
    in the corpus). Texts that are null or empty, or whose tokens don't join to
    the text, have no tokens: zeros, and an empty string for the hash.
    """
    shared_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(files)
    source = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    blocks = source.mapInArrow(lambda batches: _blocks(batches, lambda: shared.value), BLOCKS).checkpoint(eager=True)
    sent = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n"))).select(F.col("block").alias("sender"), F.col("pos").alias("place"), "col.pairs", "col.n")
    # A SentencePiece id has at most as many pairs as the other vocabulary has ids.
    partners = Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF))
    counts = (sent.groupBy("pairs").agg(F.sum("n").alias("linked"))
              .withColumn("best", F.col("linked") == F.max("linked").over(partners)))
    back = sent.join(counts, "pairs").select("sender", "place", "linked", "best")

    def add_up(block: pa.Table, counted: pa.Table) -> pa.Table:
        row = block.drop_columns(["pairs", "n"]).to_pylist()[0]
        rows = texts.from_ipc(row["texts"])
        linked, best = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
        place = counted["place"].to_numpy()
        linked[place], best[place] = counted["linked"].to_numpy(), counted["best"].to_numpy()
        links = texts.unpack(row["links"], row["n_links_in_all"], np.int32)
        offsets = np.concatenate(([0], np.cumsum(rows["n_links"].to_numpy())))
        sums = [pa.array(texts.sums(values[links], offsets).astype(np.int64)) for values in (best, linked)]
        return pa.table([*rows.columns, *sums], names=["id", *names(DIGEST), *names(COUNTS)])

    aligned = blocks.groupBy("block").cogroup(back.groupBy("sender")).applyInArrow(add_up, f"id string, {DIGEST}, {COUNTS}")
    return aligned.withColumn("id", F.col("id").cast(docs.schema[id].dataType)).withColumnRenamed("id", id)


def names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line up the tokens of every document, with the tokenizers in the folder ``TOKENIZER_DIR``."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_files(os.environ["TOKENIZER_DIR"]))
