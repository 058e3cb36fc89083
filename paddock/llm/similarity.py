"""Joins texts whose word n-gram sets have a high Jaccard similarity.

Texts get a MinHash signature, cut into bands. The number of bands and of rows
in each is chosen so that a pair at the threshold shares a band with the wanted
recall. Texts meet where a band's hash is equal, and there their whole n-gram
sets are compared, so every link reported is exact.

Equal texts are one class from the start and travel once. A bucket with many
texts is cut into blocks whose pairs are compared in separate tasks, and only
counts and a tree of links leave a task, never all its pairs. A pair that
shares several buckets is counted in the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm import texts
from paddock.operators.components import connected_components
from paddock.session import shared_dir

WIDTH, THRESHOLD, RECALL = 5, 0.8, 0.999
MOST_HASHES = 128
# A block of a bucket holds about this many texts and bytes at most.
BLOCK_TEXTS, BLOCK_BYTES = 512, 2 << 20
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most rows, which keeps strangers apart, that reach the recall at the threshold."""
    for rows in range(hashes, 0, -1):
        found = threshold ** rows
        bands = 1 if found >= recall else np.ceil(np.log1p(-recall) / np.log1p(-found))
        if bands * rows <= hashes:
            return int(bands), rows
    raise ValueError(f"no banding with {hashes} hashes reaches recall {recall} at {threshold}")


def signatures(runs: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """The MinHash signature of each set of runs, by set and hash; the sets must not be empty."""
    random = np.random.default_rng(11)
    factors = random.integers(1, 2**63, hashes, dtype=np.uint64) | np.uint64(1)
    shifts = random.integers(0, 2**63, hashes, dtype=np.uint64)
    out = np.empty((len(offsets) - 1, hashes), np.uint64)
    if len(out):
        for k in range(hashes):
            out[:, k] = np.minimum.reduceat(runs * factors[k] + shifts[k], offsets[:-1])
    return out


def band_hashes(column: pa.Array, width: int, bands: int, rows: int) -> pa.ListArray:
    """A hash for each band of each text, or an empty list for a text without words."""
    data, offsets = texts.utf8(column)
    words = texts.words(data, offsets)
    runs, at = texts.shingles(texts.range_hashes(data, words.start, words.end), words.offsets, width)
    filled = np.diff(at) > 0
    signed = signatures(runs, np.append(at[:-1][filled], at[-1]), bands * rows).reshape(-1, bands, rows)
    keys = np.tile(texts.mixed(np.arange(1, bands + 1, dtype=np.uint64)), (len(signed), 1))
    for row in range(rows):
        keys = texts.mixed(keys * texts.MULTIPLIER + signed[:, :, row])
    ends = np.concatenate(([0], np.cumsum(filled * bands))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))


def overlaps(sets: list[np.ndarray], left: int) -> np.ndarray:
    """Sizes of the intersections of the first ``left`` sets with all sets."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((left, len(sets)), np.float32)
    # A matrix of sets by some thousand values at a time bounds the memory.
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) - first + 1)), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part[:left] @ part.T
    return common


def compare(sets: list[np.ndarray], shared: list[np.ndarray], bucket: int, side: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of texts, by their places, are linked and to be counted in this bucket.

    ``shared`` has the buckets of each text, ``side`` 0 or 1 for two different
    blocks, whose texts are only compared across, or only 0 within one block.
    """
    sizes = np.array([len(s) for s in sets])
    left = int((side == 0).sum())
    common = overlaps(sets, left)
    linked = common >= threshold * (sizes[:left, None] + sizes[None, :] - common) - 1e-4
    if left < len(sets):
        linked[:, :left] = False
    else:
        linked = np.triu(linked, 1)
    a, b = np.nonzero(linked)
    smaller = [s[s < bucket] for s in shared]
    if len(a) and any(len(s) for s in smaller):
        # Pairs that also meet in a smaller bucket are counted there.
        earlier = overlaps([np.append(s, -1 - i) for i, s in enumerate(smaller)], left)
        here = earlier[a, b] == 0
        a, b = a[here], b[here]
    return np.stack((a, b), axis=1)


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest place that each place is linked to, over any number of links."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, pairs[:, 0], root[pairs[:, 1]])
        np.minimum.at(root, pairs[:, 1], root[pairs[:, 0]])
        root = root[root]
        if (root == before).all():
            return root


def _verify(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each group; rows come sorted by bucket, low and high block, and side."""
    names = ["key", "root", "links"]
    held: list[pa.RecordBatch] = []

    def settle(table: pa.Table) -> pa.RecordBatch | None:
        group = table.combine_chunks()
        column = texts.filled(group["text"].combine_chunks())
        data, offsets = texts.utf8(column)
        words = texts.words(data, offsets)
        runs, at = texts.shingles(texts.range_hashes(data, words.start, words.end), words.offsets, width)
        edges = _group_edges(group)
        keys, copies, out = group["key"].to_numpy(), group["copies"].to_numpy(), []
        side, bucket, low, high = (group[name].to_numpy() for name in ("side", "bucket", "low", "high"))
        buckets = group["buckets"].to_pylist()
        for a, b in zip(edges, edges[1:]):
            # Two blocks are only compared across, so there is nothing to do if one is empty.
            if b - a < 2 or (low[a] != high[a] and side[a] == side[b - 1]):
                continue
            sets = [np.unique(runs[at[i]:at[i + 1]]) for i in range(a, b)]
            pairs = compare(sets, [np.array(buckets[i], np.int64) for i in range(a, b)], int(bucket[a]), side[a:b], threshold)
            if len(pairs):
                links = np.bincount(pairs[:, 0], copies[a + pairs[:, 1]], b - a) + np.bincount(pairs[:, 1], copies[a + pairs[:, 0]], b - a)
                met = np.flatnonzero(links)
                out.append((keys[a + met], keys[a + _roots(b - a, pairs)[met]], links[met].astype(np.int64)))
        if out:
            return pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*out)], names=names)
        return None

    for batch in (piece for batch in batches for piece in texts.pieces(batch, batch.schema.get_field_index("text"))):
        # The last group of a batch may go on in the next one.
        edges = _group_edges(batch)
        whole = edges[-2] if len(edges) > 1 else 0
        if held and not _same_group(held[-1], batch):
            if done := settle(pa.Table.from_batches(held)):
                yield done
            held = []
        if whole:
            if done := settle(pa.Table.from_batches([*held, batch.slice(0, whole)])):
                yield done
            held = []
        held.append(batch.slice(whole))
    if held:
        if done := settle(pa.Table.from_batches(held)):
            yield done


GROUP = ["bucket", "low", "high"]


def _group_edges(rows: pa.RecordBatch | pa.Table) -> list[int]:
    columns = [np.asarray(rows.column(rows.schema.get_field_index(name))) for name in GROUP]
    fresh = np.zeros(max(0, rows.num_rows - 1), bool)
    for column in columns:
        fresh |= column[1:] != column[:-1]
    return [0, *(np.flatnonzero(fresh) + 1).tolist(), rows.num_rows] if rows.num_rows else [0]


def _same_group(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
    return not after.num_rows or all(before.column(name)[-1].as_py() == after.column(name)[0].as_py() for name in GROUP)


def join_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                 width: int = WIDTH, recall: float = RECALL) -> DataFrame:
    """Link texts whose sets of ``width``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``class_id`` (the smallest id that
    links lead to), ``n_links`` (other rows it is linked with, equal texts among
    them), ``text_key`` (the same for equal texts) and ``first_key`` (the key of
    the class's text to keep: the one with the smallest id). A text with fewer
    words has one run of all its words. Null texts and texts without words are
    linked with nothing; each of them is a class of its own with its own id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    bands, rows = choose_bands(threshold, recall)
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    key = _text_key("text")
    signed = texts.append_text_columns(keyed.where(F.col("text").isNotNull()).withColumns({"key": key, "size": F.octet_length("text")}),
                                       "text", ["id", "key", "size"], "bands array<long>",
                                       lambda column: [band_hashes(column, width, bands, rows)])
    # One row for each different text that has words.
    classes = (signed.where(F.size("bands") > 0).groupBy("key")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"))
               .checkpoint(eager=True))
    members = classes.select("key", "size", F.explode("bands").alias("bucket"))
    met = _distinct_buckets(members).checkpoint(eager=True)
    links = _links(keyed.withColumn("key", key), classes, members.join(met, "bucket"), width, threshold).checkpoint(eager=True)

    roots = connected_components(links.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    placed = (classes.select("key", "first", "copies").join(counted, "key", "left")
              .join(roots.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    heads = placed.groupBy("component").agg(F.min(F.struct(F.col("first").isNull().alias("none"), "first", "key")).alias("head"))
    answer = (placed.join(heads, "component")
              .select("key", F.col("head.first").alias("class_id"), F.col("head.key").alias("first_key"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (keyed.select("id", key.alias("text_key")).join(answer.withColumnRenamed("key", "text_key"), "text_key", "left")
            .select(F.col("id").alias(id), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_key", "first_key"))


def _distinct_buckets(members: DataFrame) -> DataFrame:
    """Buckets with two texts or more; of buckets with the same texts, the one with the smallest hash."""
    same = [F.count("*").alias("texts"), F.bit_xor("key").alias("mark"), F.bit_xor(F.xxhash64("key")).alias("other_mark")]
    buckets = members.groupBy("bucket").agg(*same, F.sum("size").alias("bytes")).where(F.col("texts") > 1)
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    return (buckets.groupBy("texts", "mark", "other_mark").agg(F.min("bucket").alias("bucket"), F.first("bytes").alias("bytes"))
            .select("bucket", blocks.alias("blocks")))


def _links(keyed: DataFrame, classes: DataFrame, members: DataFrame, width: int, threshold: float) -> DataFrame:
    """For each text with a link in some bucket: a text that its links there lead to, and the number of rows linked."""
    places = members.groupBy("key").agg(F.collect_list(F.struct("bucket", "blocks")).alias("places"))
    known = places.join(classes.select("key", "first", "copies"), "key")
    one = (keyed.join(known, "key").where(F.col("id").eqNullSafe(F.col("first")))
           .select("key", "copies", "places", "text").dropDuplicates(["key"]))
    block = F.pmod(F.xxhash64("key", "bucket"), F.col("blocks")).cast("int")
    spread = (one.select("key", "copies", "text", F.col("places.bucket").alias("buckets"), F.inline("places"))
              .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      (F.col("block") > F.col("other")).cast("int").alias("side"), "key", "copies", "buckets", "text"))
    groups = spread.repartition(*GROUP).sortWithinPartitions(*GROUP, "side")
    return groups.mapInArrow(lambda batches: _verify(batches, width, threshold), "key long, root long, links long")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-equal documents that each document is in, and how many it is linked with."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of similar texts, the one with the smallest id; texts without words all stay."""
    found = join_similar(docs, id, text).where(F.col("first_key").isNotNull()).select("text_key", "first_key", "class_id")
    kept = found.where(F.col("text_key") == F.col("first_key")).select("text_key", "class_id").distinct()
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(id).alias("id"), _text_key(text).alias("text_key"),
                        F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    chosen = (whole.where("worded").join(kept, "text_key").where(F.col("id").eqNullSafe(F.col("class_id")))
              .dropDuplicates(["text_key"]).select("row.*"))
    return chosen.unionByName(whole.where(~F.col("worded")).select("row.*"))


def _text_key(text: str) -> Column:
    return F.xxhash64(F.col(text))
