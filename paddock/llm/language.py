"""Language identification with naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of characters that are no letters counts
as one gap. The runs of one to four characters of a text are hashed into a
fixed number of features. Training counts features by language; the matrix of
their log-probabilities has one row for each feature and is small enough to
broadcast whatever the corpus is. A text's score for a language is the sum of
that language's log-probabilities over the features of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm import texts

FEATURES = 1 << 16
LONGEST = 4
# A few thousand texts of each language settle the frequencies of character
# n-grams, so training reads about this many rows of each; rarer languages are read whole.
TRAINING_ROWS = 5_000
UNKNOWN = "und"


class Model(NamedTuple):
    """``weights``: log-probability by feature and language; ``prior``: log share of each language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and the n + 1 offsets of each text's."""
    lower = [text.lower() for text in column.to_pylist()]
    ends = np.concatenate(([0], np.cumsum([len(text) + 1 for text in lower])))
    # A line break closes each text; as a gap it belongs to the text before it.
    codes = np.frombuffer(("\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[ends[:-1]] = letter[ends[:-1]]
    codes = np.where(letter, codes, 0)[keep].astype(np.uint32)
    offsets = np.concatenate(([0], np.cumsum(keep)))[ends]
    first = np.repeat(offsets[:-1], np.diff(offsets))
    at, run, found, owner = np.arange(len(codes)), np.zeros(len(codes), np.uint32), [], []
    for length in range(1, LONGEST + 1):
        before = at - (length - 1)
        run = run * np.uint32(0x01000193) + np.where(before >= first, codes[np.maximum(before, 0)], 0).astype(np.uint32) + np.uint32(length)
        mixed = (run ^ (run >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found.append(mixed >> np.uint32(16))
    # Each character contributes its runs next to each other, so a text's features stay together.
    return np.stack(found, axis=1).ravel().astype(np.int64), offsets * LONGEST


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> Model:
    """Learn from about ``rows`` texts of each known language, chosen by their hash, and from how many there are.

    Null texts and null languages are left out. Without any labelled text the
    model has no languages.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = docs.sparkSession.createDataFrame([(name, min(1.0, rows / n)) for name, n in sizes.items()], "lang string, share double")
    chosen = (labelled.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 40)) < F.col("share") * (1 << 40)).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in texts.pieces(batch, 0):
                found, offsets = features(texts.filled(piece.column(0)))
                langs = piece.column(1).to_pylist()
                for name in set(langs):
                    mine = np.repeat([other == name for other in langs], np.diff(offsets))
                    counts = totals.setdefault(name, np.zeros(FEATURES + 1, np.int64))
                    counts += np.bincount(found[mine], minlength=FEATURES + 1)
                    counts[FEATURES] += langs.count(name)
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])],
                                  names=["lang", "feature", "n"])

    counted = chosen.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    return _model(counted.toArrow(), sizes)


def _model(counted: pa.Table, sizes: dict[str, int]) -> Model:
    """``sizes``: how many texts each language has in all."""
    languages = sorted(set(counted["lang"].to_pylist()))
    counts = np.zeros((FEATURES + 1, len(languages)))
    column = np.searchsorted(np.array(languages, dtype=object), np.array(counted["lang"].to_pylist(), dtype=object)) if languages else []
    counts[counted["feature"].to_numpy(), column] = counted["n"].to_numpy()
    smoothed = counts[:FEATURES] + 0.5
    prior = np.array([sizes[name] + 1 for name in languages], float)
    return Model(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()))


def identify(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's probability of that language, to the columns ``keep``.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text if the model has no languages. Equal scores go to the language
    that is first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> list[pa.Array]:
        languages, weights, prior = shared.value
        found, offsets = features(column)
        sizes = np.diff(offsets)
        named = sizes > 0
        if not languages:
            named[:] = False
        total = np.zeros((len(column), max(1, len(languages))))
        if named.any():
            starts = offsets[:-1][named]
            for k in range(len(languages)):
                total[named, k] = np.add.reduceat(weights[:, k][found], starts, dtype=np.float64) + prior[k]
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), named.tolist())]
        return [pa.array(names, pa.string()), pa.array(np.where(named, score, 0.0))]

    return texts.append_text_columns(docs, text, keep, "lang_pred string, score double", run)


def id_remainder(id: str, parts: int) -> Column:
    """A stable number from 0 to ``parts`` - 1 for each id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit(""))) % parts


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model, ["doc_id", "held_out"])
