"""Language-model scores from a weighted backoff automaton.

Every word of the training texts has its discounted share of all tokens, and
what the discounts free is the chance of meeting a word never seen. All runs of
two and three words count too, however rare their words are. They make the
states of an automaton: a state has an arc for each word known to follow it, and
a failure arc, at a cost, to the state without its first word. A run met n times
keeps n parts of the chance for the words that followed it and passes on a fixed
number of parts, so the chances after any run add up to one. A text is read once
from left to right, which carries the state along and adds up the logs of the
arcs taken.

No task and no driver ever holds the runs of the whole corpus. Texts are cut
into blocks of a few megabytes. The hashes of a block's distinct runs are dealt
by their value, so that each task counts one range of them, and a block gets
back the counts of its own runs alone. From these it builds the part of the
automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm import texts
from paddock.llm.language import id_remainder
from paddock.session import shared_dir

LONGEST = 3
# Parts of the chance after a run of one word, of two words, that go to the shorter run.
PASSED_ON = (20.0, 5.0)
# Runs that are counted together, which bounds the memory of a task.
COUNTED_TOGETHER = 4_000_000
# Hashes have so many bits more than it takes to number all runs, so fewer than one in 65,000 shares its hash with another one.
SPARE_BITS, FEWEST_BITS = 16, 44
# Larger blocks repeat fewer runs of each other.
BLOCK_BYTES = 6 << 20
# Words that one lane of a traversal reads.
LANE = 256
# Hashes of words are odd, all others even.
TEXT_START, TEXT_END = np.uint64(2), np.uint64(4)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Totals(NamedTuple):
    """Training tokens with text ends, distinct ones, text ends, and how many words were seen once, twice and so on."""

    tokens: int
    distinct: int
    texts: int
    seen: tuple[int, ...]


class Runs(NamedTuple):
    """``found``: sorted hashes of a block's distinct runs. ``places``: for each length, which of them ends at each token,
    or ``len(found)`` where the text has fewer tokens up to there. ``offsets``: of the texts, each with its start and end."""

    found: np.ndarray
    places: list[np.ndarray]
    offsets: np.ndarray


BLOCKS = ("block long, ids array<string>, learn array<boolean>, counts array<int>, spelled binary, n_spelled long, "
          "tokens binary, n_tokens long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each few megabytes of texts as one row: its distinct words and each text's words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for piece in texts.pieces(batch, 1, BLOCK_BYTES):
            data, offsets = texts.utf8(texts.filled(piece.column(1)))
            data = _LOWER[data]
            words = texts.words(data, offsets)
            found, which = texts.distinct(data, words.start, words.end)
            learn = piece.column(2).to_numpy(zero_copy_only=False).astype(bool)
            # Frequent words get small numbers, which compress well.
            order = np.argsort(-np.bincount(which, minlength=len(found)), kind="stable")
            which = np.argsort(order)[which]
            spelled = b"\n".join([found[i] for i in order.tolist()])
            row = [block, piece.column(0).to_pylist(), learn, words.counts.astype(np.int32), pa.compress(spelled, "zstd", asbytes=True),
                   len(spelled), texts.pack(which.astype(np.int32)), len(which)]
            yield pa.record_batch([pa.array([value]) for value in row], names=[part.split()[0] for part in BLOCKS.split(", ")])
            block += 1


def block_runs(row: dict, bits: int = 64) -> Runs:
    """All runs of tokens in a block's texts, with hashes of so many bits."""
    spelled = np.frombuffer(pa.decompress(row["spelled"], row["n_spelled"], "zstd", asbytes=True), np.uint8)
    words = texts.words(spelled, np.array([0, len(spelled)]))
    hashes = texts.range_hashes(spelled, words.start, words.end) >> np.uint64(64 - bits) | np.uint64(1)
    sizes = np.array(row["counts"], np.int64) + 2
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    line = np.zeros(offsets[-1], np.uint64)
    line[offsets[:-1]], line[offsets[1:] - 1] = TEXT_START, TEXT_END
    line[line == 0] = hashes[texts.unpack(row["tokens"], row["n_tokens"], np.int32)]
    return find_runs(line, offsets, bits)


def find_runs(line: np.ndarray, offsets: np.ndarray, bits: int = 64) -> Runs:
    """All runs of one to ``LONGEST`` tokens in texts given as hashes."""
    before = np.arange(len(line)) - np.repeat(offsets[:-1], np.diff(offsets))
    run, runs = line, [line]
    for length in range(1, LONGEST):
        run = texts.mixed(np.append(np.uint64(0), run[:-1]) * texts.MULTIPLIER + line)
        runs.append((run >> np.uint64(64 - bits) & ~np.uint64(1))[before >= length])
    found, which = np.unique(np.concatenate(runs), return_inverse=True)
    places, at = [], 0
    for length, part in enumerate(runs):
        places.append(np.full(len(line), len(found)))
        places[-1][before >= length] = which[at:at + len(part)]
        at += len(part)
    return Runs(found, places, offsets)


DEALT = "part long, block long, size long, runs binary, n binary"


def _deal(batches: Iterator[pa.RecordBatch], parts: int, bits: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct runs with their training counts, in one row for each range of hashes."""
    for batch in batches:
        for row in batch.to_pylist():
            found, places, offsets = block_runs(row, bits)
            learn = np.repeat(np.array(row["learn"], bool), np.diff(offsets))
            n = sum(np.bincount(place[learn], minlength=len(found) + 1) for place in places)
            part = ((found >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(found)]
            spans = list(zip(edges, edges[1:]))
            yield pa.record_batch([pa.array(part[edges[:-1]]), pa.array([row["block"]] * len(spans), pa.int64()), pa.array(np.diff(edges)),
                                   pa.array([texts.pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                                   pa.array([texts.pack(n[a:b]) for a, b in spans], pa.binary())], names=[part.split()[0] for part in DEALT.split(", ")])


COUNTED = "part long, block long, size long, n binary, words array<long>"


def _count(dealt: pa.Table) -> pa.Table:
    """Each block's runs of one range with their counts in all blocks.

    The first row has, of the range's words, how many tokens they are, how many
    are distinct, and how many were seen once, twice and so on.
    """
    sizes, runs, counts = (dealt[name].to_pylist() for name in ("size", "runs", "n"))
    found, which = np.unique(np.concatenate([np.cumsum(texts.unpack(packed, size, np.uint64), dtype=np.uint64) for packed, size in zip(runs, sizes)]),
                             return_inverse=True)
    total = np.zeros(len(found), np.int64)
    ends = np.cumsum([0, *sizes]).tolist()
    spans = list(zip(ends, ends[1:]))
    for (a, b), packed in zip(spans, counts):
        # A block has each run once.
        total[which[a:b]] += texts.unpack(packed, b - a, np.int64)
    words = total[(found & np.uint64(1) == 1) & (total > 0)]
    seen = [int(words.sum()), len(words), *(int((words == k).sum()) for k in range(1, 5))]
    return pa.table([dealt["part"], dealt["block"], dealt["size"], pa.array([texts.pack(total[which[a:b]]) for a, b in spans], pa.binary()),
                     pa.array([seen, *[None] * (len(spans) - 1)], pa.list_(pa.int64()))], names=[part.split()[0] for part in COUNTED.split(", ")])


def discounts(seen: tuple[int, ...]) -> np.ndarray:
    """What to take off counts of one, two, and three or more, from how many words have each count."""
    once, twice, thrice, four = (max(n, 0) for n in seen)
    if not (once and twice and thrice and four):
        return np.array([0.5, 0.75, 0.9])
    share = once / (once + 2 * twice)
    raw = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return np.clip(raw, 0.1, [0.9, 1.8, 2.7])


def word_log10(counts: np.ndarray, totals: Totals) -> np.ndarray:
    """Log10 chance of words on their own by training count; 0 stands for any word never seen."""
    if not totals.tokens:
        return np.zeros(len(counts))
    off = discounts(totals.seen)
    taken = off[np.clip(counts.astype(np.int64), 1, 3) - 1]
    words = totals.distinct - (totals.texts > 0)
    freed = off @ [totals.seen[0], totals.seen[1], max(0, words - totals.seen[0] - totals.seen[1])]
    return np.log10(np.where(counts > 0, counts - taken, max(freed, 0.5)) / totals.tokens)


def end_chance(totals: Totals) -> float:
    return totals.texts / totals.tokens if totals.tokens else 1.0


class Automaton(NamedTuple):
    """States are runs of a block by their number; the last state is the empty one.

    ``keys``: sorted, state and word of each arc. ``weights`` and ``targets``:
    the arc's log10 chance and the state it leads to. ``costs`` and ``shorter``:
    the failure arc of each state.
    """

    keys: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    costs: np.ndarray
    shorter: np.ndarray


def build_automaton(runs: Runs, n: np.ndarray, alone: np.ndarray) -> Automaton:
    """The states and arcs that a block's texts can reach.

    ``n`` has the training count of each run, and ``alone`` the log10 chance of
    each single token after the empty state.
    """
    empty = len(runs.found)
    seen = np.append(n > 0, True)
    chance, costs, shorter = np.ones(empty + 1), np.zeros(empty + 1), np.full(empty + 1, empty)
    words = np.unique(runs.places[0])
    chance[words] = 10 ** alone[words]
    keys, weights, targets = [empty << 32 | words], [alone[words]], [np.where(seen[words], words, empty)]
    for length in range(1, LONGEST):
        place, passed_on = runs.places[length], PASSED_ON[length - 1]
        run, at = np.unique(place, return_index=True)
        run, at = run[run < empty], at[run < empty]
        # An occurrence tells the run's parts: what is before its last word, and what is left without its first.
        before, word, rest = runs.places[length - 1][at - 1], runs.places[0][at], runs.places[length - 1][at]
        chance[run] = (n[run] + passed_on * chance[rest]) / (n[before] + passed_on)
        costs[before] = np.log10(passed_on / (n[before] + passed_on))
        if length < LONGEST - 1:
            shorter[run] = rest
        known = seen[run]
        keys.append((before << 32 | word)[known])
        weights.append(np.log10(chance[run[known]]))
        targets.append((run if length < LONGEST - 1 else rest)[known])
    order = np.argsort(keys := np.concatenate(keys))
    return Automaton(keys[order], np.concatenate(weights)[order], np.concatenate(targets)[order], costs, shorter)


def traverse(automaton: Automaton, line: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Read texts from left to right; returns the log10 chance of every token, 0 for a text's start.

    Many lanes read at once. A state remembers ``LONGEST - 1`` tokens at most, so
    a lane that starts within a text finds its state by reading those before.
    """
    keys, weights, targets, costs, shorter = automaton
    lanes = -(-(np.diff(offsets) - 1) // LANE)
    text = np.repeat(np.arange(len(lanes)), lanes)
    begin = offsets[text] + 1 + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    end = np.minimum(begin + LANE, offsets[text + 1])
    at = np.maximum(begin - LONGEST + 1, offsets[text])
    state, total = np.full(len(at), len(shorter) - 1), np.zeros(len(line))
    while len(at):
        spent, waiting = np.zeros(len(at)), np.arange(len(at))
        while len(waiting):
            key = state[waiting] << 32 | line[at[waiting]]
            arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            taken = keys[arc] == key
            moved, arc, waiting = waiting[taken], arc[taken], waiting[~taken]
            spent[moved] += weights[arc]
            state[moved] = targets[arc]
            spent[waiting] += costs[state[waiting]]
            state[waiting] = shorter[state[waiting]]
        own = at >= begin
        total[at[own]] = spent[own]
        at = at + 1
        left = at < end
        at, begin, end, state = at[left], begin[left], end[left], state[left]
    return total


SCORED = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the texts for which ``learn`` is true.

    Letters A to Z are lower-cased; the tokens of a text are its words and one
    end. Null counts as empty: such a text has only its end. Returns one row
    per input row: the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (all tokens in training), ``base_score`` (log10 probability
    with words on their own and one added to each count) and ``score`` (log10
    probability under the backoff model). Both take any word never seen as the
    same token. Without training texts ``score`` is 0.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    source = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = source.mapInArrow(_blocks, BLOCKS).checkpoint(eager=True)
    size, ends = blocks.agg(F.coalesce(F.sum(F.col("n_tokens") + 2 * F.size("ids")), F.lit(0)),
                            F.coalesce(F.sum(F.size(F.filter("learn", lambda x: x))), F.lit(0))).first()
    parts = -(-LONGEST * size // COUNTED_TOGETHER) or 1
    bits = min(64, max(FEWEST_BITS, (LONGEST * size).bit_length() + SPARE_BITS))
    counted = (blocks.drop("ids").mapInArrow(lambda batches: _deal(batches, parts, bits), DEALT)
               .groupBy("part").applyInArrow(_count, COUNTED).checkpoint(eager=True))
    tokens, distinct, *seen = counted.where(F.col("words").isNotNull()).agg(*[F.coalesce(F.sum(F.col("words")[k]), F.lit(0)) for k in range(6)]).first()
    totals = Totals(tokens + ends, distinct + (ends > 0), ends, tuple(seen))

    def add_up(block: pa.Table, counted: pa.Table) -> pa.Table:
        row, answers = block.to_pylist()[0], counted.sort_by("part").to_pylist()
        runs = block_runs(row, bits)
        line, offsets = runs.places[0], runs.offsets
        n = np.concatenate([*(texts.unpack(answer["n"], answer["size"], np.int64) for answer in answers), [0]])
        counts = n[line]
        # Only what lies between a text's start and its end is a word.
        inside = np.ones(len(line), bool)
        inside[offsets[:-1]] = inside[offsets[1:] - 1] = False
        alone = word_log10(n, totals)
        alone[line[offsets[:-1]]], alone[line[offsets[1:] - 1]] = 0, np.log10(end_chance(totals) or 1)
        costs = traverse(build_automaton(runs, n, alone), line, offsets)
        rare = np.log10(totals.tokens + totals.distinct + 1)
        base = texts.sums(np.where(inside, np.log10(counts + 1) - rare, 0), offsets) + np.log10(totals.texts + 1) - rare
        known = texts.sums(inside & (counts > 0), offsets) + (totals.texts > 0)
        columns = [np.diff(offsets) - 1, known, np.full(len(known), totals.tokens, np.int64), base, texts.sums(costs, offsets)]
        return pa.table([pa.array(row["ids"], pa.string()), *map(pa.array, columns)], names=["id", *(part.split()[0] for part in SCORED.split(", "))])

    scored = blocks.groupBy("block").cogroup(counted.drop("words").groupBy("block")).applyInArrow(add_up, f"id string, {SCORED}")
    return scored.withColumn("id", F.col("id").cast(docs.schema[id].dataType)).withColumnRenamed("id", id)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from six of seven; ``held_out`` marks the others."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = score(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[name for name in scored.columns if name != "doc_id"])
