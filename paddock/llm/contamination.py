"""Finds passages of a benchmark in documents.

A window as long as a benchmark item slides over each document and gets a
SimHash of its words: similar windows differ in few of 64 bits. The
fingerprints of the items are cut into four blocks, each in a table of its own.
Two fingerprints within seven bits agree in one block up to one bit, so looking
up every block and its neighbours finds all of them. Candidates are then
compared word run by word run.

Items of about equal length share a window a little shorter than they are.
Each item has the fingerprints of all places where the window fits in it, and
documents have a window at every word. So an edited passage is found by any of
its windows that the edits changed little.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm import texts

WIDTH, THRESHOLD = 5, 0.8
RADIUS, BLOCKS, BLOCK_BITS = 7, 4, 16
# Items are looked for in groups of at most this many, which bounds what is broadcast.
ITEMS_AT_ONCE = 10_000
# Texts are searched in pieces of this size, as windows take 64 counters for each word.
SEARCHED_BYTES = 1 << 20
# Windows that are looked up together, which bounds the candidates held at a time.
WINDOWS_AT_ONCE = 1 << 13


class Windows(NamedTuple):
    """Fingerprints of one window size: of which item and from which word on.
    ``tables``: for each block, whether a value has fingerprints, and where they start in a list of them."""

    size: int
    prints: np.ndarray
    item: np.ndarray
    shift: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Index(NamedTuple):
    """``runs``: sorted hashes of each item's word runs, ``lengths``: its words."""

    ids: list
    runs: list[np.ndarray]
    lengths: np.ndarray
    windows: list[Windows]


def fingerprints(before: np.ndarray, after: np.ndarray, size: int) -> np.ndarray:
    """SimHashes of windows of ``size`` words, from the running sums of bits before and after each."""
    return np.packbits(after - before > size // 2, axis=1).view(np.uint64).ravel()


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How often each of 64 bits is set in the words before each word; differences are right modulo 2**16."""
    sums = np.zeros((64, len(hashes) + 1), np.uint16)
    # Summed bit by bit, along memory, which is several times as fast as word by word.
    for k, part in enumerate(np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)):
        for bit in range(8):
            np.cumsum(part >> np.uint8(7 - bit) & np.uint8(1), dtype=np.uint16, out=sums[8 * k + bit, 1:])
    return np.ascontiguousarray(sums.T)


def _window_size(length: int) -> int:
    """The largest of a row of sizes, each a fifth longer than the one before, that leaves room in an item."""
    size = 1
    while (longer := max(size + 1, size * 6 // 5)) <= max(1, length * 4 // 5):
        size = longer
    return size


def _blocks(prints: np.ndarray) -> np.ndarray:
    return prints.view(np.uint16).reshape(-1, BLOCKS).T


def _table(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each block value, the fingerprints whose block differs from it in one bit or none."""
    near = np.concatenate([values, *(values ^ np.uint16(1 << bit) for bit in range(BLOCK_BITS))])
    listed = np.tile(np.arange(len(values)), BLOCK_BITS + 1)
    order = np.argsort(near, kind="stable")
    first = np.searchsorted(near[order].astype(np.int64), np.arange((1 << BLOCK_BITS) + 1))
    return np.diff(first) > 0, first, listed[order]


def build_index(items: list[tuple[object, str]], width: int = WIDTH) -> Index:
    """Index the items that have words; a null text has none."""
    column = texts.filled(pa.array([text for _, text in items], pa.string()))
    data, offsets = texts.utf8(column)
    words = texts.words(data, offsets)
    hashes = texts.range_hashes(data, words.start, words.end)
    runs, at = texts.shingles(hashes, words.offsets, width)
    lengths, sums = words.counts, bit_sums(hashes)
    groups: dict[int, list[int]] = {}
    for i, length in enumerate(lengths.tolist()):
        if length:
            groups.setdefault(_window_size(length), []).append(i)
    windows = []
    for size, group in sorted(groups.items()):
        room = lengths[group] - size + 1
        item = np.repeat(group, room)
        shift = np.arange(len(item)) - np.repeat(np.cumsum(room) - room, room)
        begin = words.offsets[item] + shift
        prints = fingerprints(sums[begin], sums[begin + size], size)
        windows.append(Windows(size, prints, item, shift, [_table(values) for values in _blocks(prints)]))
    return Index([id for id, _ in items], [np.sort(runs[a:b]) for a, b in zip(at, at[1:])], lengths, windows)


def _near(window: Windows, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a document window and an item fingerprint within the radius."""
    found = []
    for values, (known, first, listed) in zip(_blocks(prints), window.tables):
        some = np.flatnonzero(known[values])
        start = first[values[some]]
        counts = first[values[some].astype(np.int64) + 1] - start
        left = np.repeat(some, counts)
        right = listed[np.arange(len(left)) + np.repeat(start - np.cumsum(counts) + counts, counts)]
        close = np.bitwise_count(prints[left] ^ window.prints[right]) <= RADIUS
        found.append(left[close] * len(window.prints) + right[close])
    return np.divmod(np.unique(np.concatenate(found)), len(window.prints))


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted lists of runs; a run weighs as often as it occurs."""
    both = np.concatenate((left, right))
    found, which = np.unique(both, return_inverse=True)
    a, b = np.bincount(which[:len(left)], minlength=len(found)), np.bincount(which[len(left):], minlength=len(found))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def search(column: pa.Array, index: Index, width: int, threshold: float) -> dict[tuple[int, int], tuple[float, int]]:
    """The best similarity and its first word, by text and item, where it reaches the threshold."""
    data, offsets = texts.utf8(column)
    words = texts.words(data, offsets)
    hashes = texts.range_hashes(data, words.start, words.end)
    sums, owner, best = bit_sums(hashes), words.text, {}
    # Runs from every word on, as if all texts were one; a passage has those that end in it.
    all_runs = texts.shingles(hashes, np.array([0, len(hashes)]), width)[0]
    for window in index.windows:
        passages = [np.zeros((0, 3), np.int64)]
        last = len(hashes) - window.size + 1
        for first in range(0, last, WINDOWS_AT_ONCE):
            to = min(first + WINDOWS_AT_ONCE, last)
            at, which = _near(window, fingerprints(sums[first:to], sums[first + window.size:to + window.size], window.size))
            at += first
            inside = owner[at] == owner[at + window.size - 1]
            at, which = at[inside], which[inside]
            text, item = owner[at], window.item[which]
            begin = np.maximum(at - window.shift[which], words.offsets[text])
            passages.append(np.unique(np.stack((text, item, begin), axis=1), axis=0))
        for text, item, begin in np.unique(np.concatenate(passages), axis=0).tolist():
            end = min(begin + int(index.lengths[item]), int(words.offsets[text + 1]))
            wanted = index.runs[item]
            runs = all_runs[begin:end - width + 1] if end - begin >= width else texts.shingles(hashes[begin:end], np.array([0, end - begin]), width)[0]
            shared = np.count_nonzero(wanted[np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)] == runs)
            if shared < threshold * max(len(runs), len(wanted)):
                continue
            found = similarity(runs, wanted)
            if found >= threshold and found > best.get((text, item), (0.0, 0))[0]:
                best[text, item] = found, begin - int(words.offsets[text])
    return best


MATCHES = "matches array<struct<item: int, similarity: double, first_word: int>>"


def with_matches(docs: DataFrame, index: Index, keep: list[str], text: str = "text", width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``matches`` to the columns ``keep``: the items found in each text, by their place in the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(column: pa.Array) -> list[pa.Array]:
        found: list[list[dict]] = [[] for _ in range(len(column))]
        table = pa.record_batch([column], names=["text"])
        at = 0
        for piece in texts.pieces(table, 0, SEARCHED_BYTES):
            for (text, item), (share, first) in sorted(search(piece.column(0), shared.value, width, threshold).items()):
                found[at + text].append({"item": item, "similarity": share, "first_word": first})
            at += piece.num_rows
        return [pa.array(found, pa.list_(pa.struct([("item", pa.int32()), ("similarity", pa.float64()), ("first_word", pa.int32())])))]

    return texts.append_text_columns(docs, text, keep, MATCHES, run)


def indexes(items: DataFrame, id: str = "item_id", text: str = "text", at_once: int = ITEMS_AT_ONCE) -> list[DataFrame]:
    """The different benchmark items in groups of about ``at_once`` rows, by their hash."""
    items = items.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull()).distinct()
    parts = -(-items.count() // at_once) or 1
    return [items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part) for part in range(parts)]


def find_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", item_id: str = "item_id", text: str = "text",
               width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document and item whose passage in it has the threshold's similarity to the item or more.

    Has both ids, ``similarity`` (weighted Jaccard of ``width``-word runs) and
    ``first_word``, where the passage starts. Null texts and texts without
    words hold nothing, and such items are found nowhere. An item with fewer
    than ``width`` words is one run of all of them.
    """
    found = None
    for group in indexes(items, item_id, text):
        rows = sorted(group.toArrow().to_pylist(), key=lambda row: (str(row["id"]), row["text"]))
        index = build_index([(row["id"], row["text"]) for row in rows], width)
        names = F.array(*[F.lit(name) for name in index.ids]) if index.ids else F.array().cast("array<string>")
        part = (with_matches(docs, index, [id], text, width, threshold).select(id, F.inline("matches"))
                .select(id, F.element_at(names, F.col("item") + 1).cast(items.schema[item_id].dataType).alias(item_id), "similarity", "first_word"))
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; they stay as they are."""
    for group in indexes(items, item_id, "text"):
        index = build_index([(row["id"], row["text"]) for row in group.toArrow().to_pylist()])
        whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
        docs = with_matches(whole, index, ["row"]).where(F.size("matches") == 0).select("row.*")
    return docs


def find_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
