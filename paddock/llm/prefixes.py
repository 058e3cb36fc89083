"""The trie of all conversations: every distinct beginning once, with what lies below it.

The trie is built by halving depths, as in the layout of van Emde Boas trees. A
sequence of turns is cut at half the greatest depth, and what lies above the cut
gets a name. Sequences down to the cut form an upper trie, and what follows each
name forms a lower one; equal rows become one, and all these tries are cut again
at half their depth, together. After about log2(depth) rounds every row is one
turn under a named beginning: a node.

Each round also tells which named beginnings lie a power of two turns apart. Over
these links the totals of lower tries are added up, and then grafted onto the
nodes above them, again a round for each power of two. So a conversation of
hundreds of turns takes few rounds, and no node's members ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paddock.session import shared_dir

ROOT = ""
TOTALS = ("n_leaves", "saved_chars")
# Ids of one node's conversations are listed in ranges of 2**12.
LISTED_BITS = 12


def sequences(turns: DataFrame, ids: DataFrame | None, id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation: its id, and the digest and code points of each of its turns in order."""
    said = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text)]
    digest = F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said))
    rows = turns.select(F.col(id).alias("id"), F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.length(said[1]).alias("chars")).alias("said"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id).alias("id")), allowMissingColumns=True)
    return (rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("id", F.transform("said", lambda x: F.struct(x["digest"].alias("digest"), x["chars"].alias("chars"))).alias("run")))


def _name(top: Column, run: Column) -> Column:
    return F.md5(F.concat(top, F.array_join(F.transform(run, lambda x: x["digest"]), "")))


def _cut(runs: DataFrame, half: int) -> DataFrame:
    """Cut runs longer than ``half`` there, name what is above the cut, and make equal rows one."""
    size, upper = F.size("run"), F.slice("run", 1, half)
    named = runs.withColumn("cut", F.when(size >= half, _name(F.col("top"), upper)))

    def part(*values: Column | str) -> Column:
        return F.struct(*[(F.col(value) if isinstance(value, str) else value).alias(key) for key, value in zip(("top", "depth", "run", "end", "whole"), values)])

    uncut = part("top", "depth", "run", F.coalesce("end", F.when(size == half, F.col("cut"))), "whole")
    above = part("top", "depth", upper, "cut", F.lit(None).cast("string"))
    below = part("cut", F.col("depth") + half, F.slice("run", half + 1, F.greatest(size - half, F.lit(0))), "end", "whole")
    parts = F.when(size > half, F.array(above, below)).otherwise(F.array(uncut))
    return (named.select("n_convs", "first_id", F.explode(parts).alias("part")).select("n_convs", "first_id", "part.*")
            .groupBy("top", "depth", "run")
            .agg(F.sum("n_convs").alias("n_convs"), F.min("first_id").alias("first_id"), F.max("end").alias("end"), F.max("whole").alias("whole")))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "depth").agg(*[F.sum(total).alias(total) for total in TOTALS])


def _graft(values: DataFrame, links: dict[int, DataFrame]) -> DataFrame:
    """The totals of all nodes below each node; ``values`` has what each node counts itself.

    ``links`` has, by distance, pairs of a node and one that many turns below it.
    """
    def carried(distance: int, totals: DataFrame) -> DataFrame:
        return links[distance].join(totals.drop("depth"), F.col("end") == F.col("name")).select(F.col("top").alias("name"), "depth", *TOTALS)

    nothing = values.select("name", "depth", *[F.lit(0).cast("long").alias(total) for total in TOTALS])
    reach, within = _summed(nothing.unionByName(carried(1, values))).checkpoint(eager=True), {}
    for distance in sorted(links):
        # Totals as far below a node as the distance go on to nodes at a multiple of twice the distance.
        within[distance] = reach.where(F.col("depth") % (2 * distance) == distance)
        reach = _summed(reach.where(F.col("depth") % (2 * distance) == 0).unionByName(carried(distance, within[distance]))).checkpoint(eager=True)
    for distance in sorted(links, reverse=True):
        # Below such a node lies what is within the distance, and what lies below the nodes at its end, which are done.
        reach = reach.unionByName(_summed(within[distance].unionByName(carried(distance, reach)))).checkpoint(eager=True)
    return reach


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows with the same key, of their texts joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for name, listed in zip(batch["whole"].to_pylist(), batch["listed"].to_pylist()):
            if name == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = name, sha256()
            digest.update(listed.encode())
        yield pa.record_batch([pa.array(column, pa.string()) for column in zip(*done)] or [pa.array([], pa.string())] * 2, names=["whole", "ends_sha256"])
    if key is not None:
        yield pa.record_batch([pa.array([key]), pa.array([digest.hexdigest()])], names=["whole", "ends_sha256"])


def _ends(known: DataFrame) -> DataFrame:
    """For each sequence the hash of the ids of all conversations that are just this sequence."""
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda x: x.cast("string")), ",")
    return (known.groupBy("whole", F.shiftright("id", LISTED_BITS).alias("range")).agg(listed.alias("listed"))
            .repartition("whole").sortWithinPartitions("whole", "range").select("whole", "listed").mapInArrow(_hash_lists, "whole string, ends_sha256 string"))


def build_trie(turns: DataFrame, ids: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation, down from the empty one at depth 0.

    A conversation is its turns in the order of ``turn``, null first; turns with
    the same number are ordered by a digest of what they say. Turns are equal if
    role and text are; null counts as empty. ``id`` is a whole number; rows
    without it belong to no conversation. ``ids`` may name conversations that
    have no turns, which are members of the root alone. Without conversations
    there is no root.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (the parent's ``conv_id``), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes from this one down), ``saved_tokens`` (code
    points of turns that need no second copy: from this node down, those of
    each last turn for every member but one), ``ends_sha256`` (of the ids,
    joined by commas, of the conversations that end here), and ``name`` and
    ``parent``, which identify the node and its parent. The turns of one
    conversation (their digests, not their texts) are held in one row.
    """
    shared_dir(turns.sparkSession)
    known = sequences(turns, ids, id, turn, role, text).withColumn("whole", _name(F.lit(ROOT), F.col("run"))).checkpoint(eager=True)
    longest, n_convs = known.agg(F.max(F.size("run")), F.count("*")).first()
    runs = known.groupBy("whole", "run").agg(F.count("*").alias("n_convs"), F.min("id").alias("first_id")).select(
        F.lit(ROOT).alias("top"), F.lit(0).alias("depth"), "run", F.lit(None).cast("string").alias("end"), "whole", "n_convs", "first_id").where(F.size("run") > 0)
    links, half = {}, 1 << max((longest or 1).bit_length() - 1, 0)
    while half:
        runs = _cut(runs, half).checkpoint(eager=True)
        links[half] = runs.where(F.size("run") == half).select("top", "depth", "end")
        half //= 2
    root = (known.agg(F.count("*").alias("n_convs"), F.min("id").alias("first_id"), F.max(F.when(F.size("run") == 0, F.col("whole"))).alias("whole")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("name"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("chars"), "n_convs", "first_id", "whole"))
    nodes = runs.select(F.col("end").alias("name"), F.col("top").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("run")[0]["chars"].alias("chars"),
                        "n_convs", "first_id", "whole").unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint(eager=True)
    values = nodes.select("name", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    below = _graft(values, links).select("name", *[F.col(total).alias(f"{total}_below") for total in TOTALS])
    parents = nodes.select(F.col("name").alias("parent"), F.col("first_id").alias("parent_conv_id"))
    return (nodes.join(below, "name").join(_ends(known), "whole", "left").join(parents, "parent", "left")
            .select(F.col("first_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    (F.col("n_leaves_below") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                    (F.col("saved_chars_below") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"), "name", "parent"))
