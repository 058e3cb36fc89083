"""Line-first cleaning of documents.

Every line is judged by itself: lines of navigation, of symbols, in capitals,
of stuttered words, with boilerplate phrases, and short ones without end
punctuation are removed.
A document that loses too much of its text that way, that is nearly empty, or
that mostly repeats itself is rejected as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.llm import texts
from paddock.llm.quality import LETTERS, UPPER

LEAST_WORDS = 10
REPEAT_WINDOW, MOST_REPEATED = 5, 0.20
# Of the text without notices, and of the whole text.
MOST_REMOVED, MOST_LOST = 0.50, 0.90
MOST_SYMBOLS, MOST_BARS, MOST_CAPITALS, MOST_ECHOES = 0.15, 0.20, 0.60, 0.50
SHORT_LINE = 3
# Phrases of notices that sites put around or under their texts.
BOILERPLATE = ("all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy",
               "cookie policy", "use of cookies", "enable javascript", "sign up for our newsletter", "powered by")
# A line is a notice if such phrases are at least this part of it; prose may mention them.
LEAST_NOTICE = 0.10
# Characters that end a sentence or a quotation.
CLOSING = ".!?:;\"')”’…»؟。！？।"

_PHRASES = re.compile("|".join(map(re.escape, BOILERPLATE)).encode(), re.IGNORECASE)
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_BARS = np.zeros(256, bool)
_BARS[[ord(c) for c in "|>"]] = True
_CLOSING = np.array([int.from_bytes(character.encode()) for character in CLOSING])

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_removed_words long, cleaned string")


def judge(column: pa.Array) -> list[pa.Array]:
    data, offsets = texts.utf8(column)
    words = texts.words(data, offsets)
    n_words = words.counts
    hashes = texts.range_hashes(data, words.start, words.end)
    characters = (data & 0xC0) != 0x80
    word_chars = texts.sums(characters & texts.IN_WORD[data], offsets)
    n_symbols = texts.sums(_SYMBOLS[data], offsets)
    repeated = texts.sums(_repeated(hashes, words.offsets), words.offsets)

    start, end, first = lines(data, offsets)
    at = np.searchsorted(words.start, np.append(start, len(data)))
    in_line = np.diff(at)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    filled = in_line > 0
    phrases = np.array([found.span() for found in _PHRASES.finditer(data.tobytes())], np.int64).reshape(-1, 2)
    in_phrases = np.bincount(np.searchsorted(start, phrases[:, 0], side="right") - 1, phrases[:, 1] - phrases[:, 0], len(start))
    notice = (in_phrases > 0) & (in_phrases >= LEAST_NOTICE * (end - start))
    echo = np.zeros(len(hashes), bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    fails = _fails(data, start, end, in_line, words.end[np.maximum(at[1:] - 1, 0)] if len(words.end) else np.zeros(len(start), int))
    fails |= texts.sums(echo, at) > MOST_ECHOES * np.maximum(in_line, 1)
    removed = (fails | notice) & filled
    copies = filled & _seen_before(texts.range_hashes(data, start, end), owner, filled)
    lost = texts.sums(np.where(removed, in_line, 0), first)
    # A notice is no part of the text, so its words are not missed, unless there is hardly anything else.
    notices = texts.sums(np.where(notice, in_line, 0), first)
    failed = (n_words < LEAST_WORDS) | (repeated > MOST_REPEATED * n_words)
    kept = ~failed & (lost <= MOST_LOST * n_words) & (lost - notices <= MOST_REMOVED * (n_words - notices))
    return [*(pa.array(np.asarray(v, np.int64)) for v in (n_words, word_chars, n_symbols, texts.sums(copies, first), repeated)),
            pa.array(failed), pa.array(kept), pa.array(np.asarray(lost, np.int64)), _without(data, start, end, removed, first)]


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all lines, and for each text the first of its lines; every text has at least one."""
    breaks = np.flatnonzero(data == 0x0A)
    before = np.searchsorted(breaks, offsets)
    first = before + np.arange(len(offsets))
    start = np.empty(first[-1], np.int64)
    opens = np.zeros(len(start), bool)
    opens[first[:-1]] = True
    start[opens], start[~opens] = offsets[:-1], breaks + 1
    end = np.empty_like(start)
    closes = np.zeros(len(start), bool)
    closes[first[1:] - 1] = True
    end[closes], end[~closes] = offsets[1:], breaks
    return start, end, first


def _repeated(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the words that are in a window found more than once in their text."""
    runs, at = texts.shingles(hashes, offsets, REPEAT_WINDOW)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), np.diff(at))
    begin = np.arange(len(runs)) + (offsets[:-1] - at[:-1])[owner]
    whole = (counts >= REPEAT_WINDOW)[owner]
    keys = texts.mixed(runs[whole] ^ texts.mixed(owner[whole].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    open_windows = np.zeros(len(hashes) + 1, np.int64)
    begin = begin[whole][twice]
    open_windows[begin] += 1
    np.subtract.at(open_windows, begin + REPEAT_WINDOW, 1)
    return np.cumsum(open_windows)[:-1] > 0


def _seen_before(hashes: np.ndarray, owner: np.ndarray, among: np.ndarray) -> np.ndarray:
    keys = texts.mixed(hashes ^ texts.mixed(owner.astype(np.uint64)))
    at = np.flatnonzero(among)
    again = np.ones(len(keys), bool)
    again[at[np.unique(keys[at], return_index=True)[1]]] = False
    return again


def _fails(data: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which lines look like no prose; ``last`` is where each line's last word ends."""
    def within(table: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(table[data])))
        return total[end] - total[start]

    size = np.maximum(within(texts.IN_WORD), 1)
    fails = (within(_SYMBOLS) > MOST_SYMBOLS * size) | (within(_BARS) > MOST_BARS * np.maximum(words, 1))
    fails |= (words >= SHORT_LINE) & (within(UPPER) > MOST_CAPITALS * np.maximum(within(LETTERS), 1))
    if len(data):
        fails |= (words < SHORT_LINE) & ~np.isin(_characters_before(data, last), _CLOSING)
    return fails


def _characters_before(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The last character before each place as a number made of its UTF-8 bytes, of which at most three count."""
    last, second, third = (data[np.maximum(end - back, 0)].astype(np.int64) for back in (1, 2, 3))
    return np.where(last < 0x80, last, np.where(second >= 0xC0, second << 8 | last, third << 16 | second << 8 | last))


def _without(data: np.ndarray, start: np.ndarray, end: np.ndarray, removed: np.ndarray, first: np.ndarray) -> pa.Array:
    raw, left = data.tobytes(), np.flatnonzero(~removed)
    parts = [raw[a:b] for a, b in zip(start[left].tolist(), end[left].tolist())]
    at = np.searchsorted(left, first).tolist()
    return pa.array([b"\n".join(parts[a:b]).decode() for a, b in zip(at, at[1:])], pa.string())


def clean(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Judge every text and clean its lines; one row per input row.

    Adds to the columns ``keep``: ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in a window of five that is in the text more than
    once), ``base_failed`` (too few words or too many repeated), ``kept``,
    ``n_removed_words`` and ``cleaned``, the text without the removed lines.
    Null counts as empty, and an empty text is not kept.
    """
    return texts.append_text_columns(docs, text, keep, SCHEMA, judge)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document and the counts behind it."""
    return clean(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"]).drop("cleaned")
