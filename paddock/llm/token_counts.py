"""Word-piece token counts without tokenizing.

A word's greedy longest-match pieces are counted by one pass over its
characters through a trie of the vocabulary. Where the trie has no next
character, a failure link leads to the state reached after cutting off the
pieces matched so far, and the number of pieces cut is stored with the link.
So a character is never looked at again and no piece is ever built.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from paddock.llm import texts

WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"


class Automaton(NamedTuple):
    """States are numbers, 0 the root. ``follow``: by state, next state by character.
    ``fail``: state after cutting pieces off, or -1 where no piece fits. ``cut``: pieces cut."""

    follow: list[dict[str, int]]
    fail: list[int]
    cut: list[int]


def build_automaton(pieces: list[str]) -> Automaton:
    follow: list[dict[str, int]] = [{}]
    ends = set()
    for piece in pieces:
        state = 0
        for char in piece:
            if char not in follow[state]:
                follow[state][char] = len(follow)
                follow.append({})
            state = follow[state][char]
        ends.add(state)
    ends.discard(0)
    fail, cut = [-1] * len(follow), [0] * len(follow)
    level = [0]
    while level:
        below = []
        for parent in level:
            for char, state in follow[parent].items():
                below.append(state)
                if state in ends:
                    fail[state], cut[state] = 0, 1
                    continue
                back, n = fail[parent], cut[parent]
                while back >= 0 and char not in follow[back]:
                    back, n = fail[back], n + cut[back]
                if back >= 0:
                    fail[state], cut[state] = follow[back][char], n
        level = below
    return Automaton(follow, fail, cut)


def count_pieces(automaton: Automaton, word: str) -> int:
    """Pieces of the greedy longest match of ``word``, or 0 if a part of it matches none."""
    follow, fail, cut = automaton
    state = n = 0
    for char in word:
        while char not in follow[state]:
            n += cut[state]
            state = fail[state]
            if state < 0:
                return 0
        state = follow[state][char]
    while state:
        n += cut[state]
        state = fail[state]
        if state < 0:
            return 0
    return n


def read_pieces(model: str) -> list[str]:
    """The text pieces of a SentencePiece model file."""
    loaded = sentencepiece.SentencePieceProcessor(model_file=model)
    return [loaded.id_to_piece(i) for i in range(loaded.vocab_size())
            if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]


def count_tokens(docs: DataFrame, pieces: list[str], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the word-piece tokens of every text.

    Words are runs of characters other than space, tab and line breaks. The
    pieces that begin a word start with the word-start mark. A word that the
    vocabulary cannot spell is one token and counts in ``n_unknown``. Null and
    empty texts have no words and no tokens. Returns one row per input row:
    the id, ``n_words``, ``n_tokens`` and ``n_unknown``.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))

    def count(column: pa.Array) -> list[pa.Array]:
        data, offsets = texts.utf8(column)
        words = texts.words(data, offsets)
        found, which = texts.distinct(data, words.start, words.end)
        lengths = np.array([count_pieces(automaton.value, WORD_START + word.decode()) for word in found], np.int64)[which]
        return [pa.array(words.counts), pa.array(texts.sums(np.maximum(lengths, 1), words.offsets)),
                pa.array(texts.sums(lengths == 0, words.offsets))]

    return texts.append_text_columns(docs, text, [id], "n_words long, n_tokens long, n_unknown long", count)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    model = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_pieces(model))
